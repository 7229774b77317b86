"""Health metrics for the processing queue and its workers, computed from the job log."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.ratios import ratio_or_zero, wide
from crashlens.functions.times import (
    MICROS_PER_SECOND,
    as_utc,
    micros_between,
    period_number,
    period_start,
    step_to_timestamp,
    steps_since_origin,
)
from crashlens.plans.joins import broadcast_if_small
from crashlens.plans.scratch import materialize

# Exclusive upper bound for each grade on the mean seconds from enqueue to completion.
GRADE_THRESHOLDS = {"happy": 300, "grumpy": 600}
WORST_GRADE = "deathly"

_MINUTE = timedelta(minutes=1)
_PROCESSORS_PER_BLOCK = 1000


def _mean_seconds(start_col: str) -> Column:
    return F.avg(micros_between(start_col, "completed_at")) / MICROS_PER_SECOND


def processing_health(
    jobs: DataFrame, start: datetime, end: datetime, step: timedelta
) -> DataFrame:
    """Compute the queue's backlog, latency and health grade at every tick in the interval (`start`, `end`].

    Each job is mapped to its enqueue tick and its completion tick. The state at each tick is then derived from
    running totals over the ticks, so the window input size is independent of the number of jobs.
    """
    last_tick = (as_utc(end) - as_utc(start)) // step
    if last_tick < 1:
        raise ValueError("there is no tick between start and end")

    def to_tick_index(column: str) -> Column:
        tick_index = F.coalesce(
            steps_since_origin(column, start, step), F.lit(last_tick + 1)
        )
        return F.least(F.greatest(tick_index, F.lit(0)), F.lit(last_tick + 1))

    job_ticks = jobs.withColumns(
        {"joins": to_tick_index("queued_at"), "leaves": to_tick_index("completed_at")}
    )
    enters_backlog = F.col("joins") < F.col("leaves")
    arrivals = (
        job_ticks.where(enters_backlog)
        .groupBy(F.col("joins").alias("id"))
        .agg(F.count("*").alias("arrived"))
    )
    departures = job_ticks.groupBy(F.col("leaves").alias("id")).agg(
        F.count_if(enters_backlog).alias("departed"),
        F.min("queued_at").alias("oldest"),
        F.max("completed_at").alias("latest"),
        F.count_distinct("processor_id").alias("processor_count"),
        _mean_seconds("started_at").alias("avg_process_sec"),
        _mean_seconds("queued_at").alias("avg_wait_sec"),
    )
    ticks = (
        jobs.sparkSession.range(last_tick + 2)
        .join(arrivals, "id", "left")
        .join(departures, "id", "left")
        .fillna(0)
    )
    cumulative_window = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    later_ticks_window = Window.orderBy(F.desc("id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    backlog = F.sum(F.col("arrived") - F.col("departed")).over(cumulative_window)
    grades = [
        F.when(F.col("avg_wait_sec") < threshold, grade)
        for grade, threshold in GRADE_THRESHOLDS.items()
    ]
    queue_states = ticks.select(
        "id",
        step_to_timestamp(F.col("id"), start, step).alias("tick"),
        F.max("latest").over(cumulative_window).alias("last_completed"),
        F.when(backlog > 0, F.min("oldest").over(later_ticks_window)).alias(
            "oldest_waiting"
        ),
        backlog.alias("waiting_jobs"),
        "processor_count",
        "avg_process_sec",
        "avg_wait_sec",
        F.coalesce(*grades, F.lit(WORST_GRADE)).alias("grade"),
    )
    return queue_states.where(F.col("id").between(1, last_tick)).drop("id")


def compute_rolling_throughput(jobs: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Compute each processor's job count and mean duration per minute over the preceding `window_minutes`.

    Minutes whose window contains no completed jobs are omitted. A processor is lagging if its count is more than one
    standard deviation below the mean across all processors, including idle ones.
    """
    duration = micros_between("started_at", "completed_at")
    measures = ("jobs", "timed_jobs", "micros")
    window_totals = materialize(
        jobs.where("processor_id IS NOT NULL AND completed_at IS NOT NULL")
        .groupBy("processor_id", period_number("completed_at", _MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("jobs"),
            F.count(duration).alias("timed_jobs"),
            F.sum(duration).alias("micros"),
        )
        .withColumn(
            "minute",
            F.explode(
                F.sequence(F.col("minute") + 1, F.col("minute") + window_minutes)
            ),
        )
        .groupBy("minute", "processor_id")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    processors = materialize(window_totals.select("processor_id").distinct())
    processor_count = processors.count()

    # Idle processors need a row too. Replicate each minute across blocks of processors to distribute the cross join.
    num_blocks = processor_count // _PROCESSORS_PER_BLOCK + 1
    grid = (
        window_totals.groupBy("minute")
        .agg(
            F.sum("jobs").alias("total"),
            F.sum(wide("jobs") * wide("jobs")).alias("squares"),
        )
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .join(
            broadcast_if_small(
                processors.withColumn(
                    "block", F.pmod(F.hash("processor_id"), num_blocks)
                )
            ),
            "block",
        )
    )
    # Scale the shortfall by the processor count and the variance by its square to compare them in integer arithmetic.
    shortfall = (F.col("total") - F.col("jobs") * processor_count).cast("decimal(18,0)")
    variance = F.col("squares") * processor_count - wide("total") * wide("total")
    return (
        grid.join(window_totals, ["minute", "processor_id"], "left")
        .fillna(0, list(measures))
        .select(
            period_start(F.col("minute"), _MINUTE).alias("minute_start"),
            "processor_id",
            F.col("jobs").alias("job_count"),
            ratio_or_zero(
                F.col("micros") / MICROS_PER_SECOND, F.col("timed_jobs")
            ).alias("mean_seconds"),
            ((shortfall > 0) & (shortfall * shortfall > variance)).alias("is_lagging"),
        )
    )
