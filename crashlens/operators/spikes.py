"""Detect signatures whose share of a product's crashes spikes above a rolling baseline."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crashlens.plans.joins import broadcast_if_small, join_lookup
from crashlens.plans.ranking import deduplicate_by_key
from crashlens.plans.scratch import materialize


@dataclass(frozen=True)
class SpikeRule:
    """Flag a signature whose daily crash count is at least `least_count` and at least `factor` times the expected count.

    The expected count is the signature's share of the product's crashes over the preceding `baseline_days`, multiplied
    by the day's total. A uniform increase across signatures is therefore not flagged, and a new signature can spike on
    its first day.
    """

    baseline_days: int = 7
    least_count: int = 10
    factor: float = 3

    def __post_init__(self) -> None:
        if self.baseline_days < 1 or self.factor <= 0:
            raise ValueError(
                "the baseline needs at least one day, and the factor must be positive"
            )

    def is_met(self) -> Column:
        """Return the spike predicate. Integer arithmetic keeps rounding from excluding counts exactly at the threshold."""
        factor = Fraction(self.factor).limit_denominator(10**6)
        observed = (
            F.col("crash_count").cast("decimal(38,0)")
            * F.col("baseline_total")
            * factor.denominator
        )
        threshold = (
            F.col("day_total").cast("decimal(38,0)")
            * F.col("baseline_count")
            * factor.numerator
        )
        return (
            (F.col("baseline_total") > 0)
            & (F.col("crash_count") >= self.least_count)
            & (observed >= threshold)
        )


def _daily_series_window(*partition_keys: str) -> WindowSpec:
    """Return a date-ordered window. Partitions have one row per day, so they stay small regardless of crash volume."""
    return Window.partitionBy(*partition_keys).orderBy(F.unix_date("report_date"))


def detect_spikes(
    signature_counts: DataFrame, catalog: DataFrame, rule: SpikeRule
) -> DataFrame:
    """Return the crash count, baseline and spike flag per product, day and signature.

    `spike_start` is the first date of the current run of consecutive spike days.
    """

    def baseline_sum(column: str, *keys: str) -> Column:
        return F.zeroifnull(
            F.sum(column).over(
                _daily_series_window(*keys).rangeBetween(-rule.baseline_days, -1)
            )
        )

    products = broadcast_if_small(catalog.select("product_version_id", "product_name"))
    day_keys = ["product_name", "report_date"]
    series_keys = ["product_name", "signature"]
    counts = signature_counts.join(products, "product_version_id").groupBy(
        *day_keys, "signature"
    )
    counts = materialize(counts.agg(F.sum("report_count").alias("crash_count")))
    totals = counts.groupBy(*day_keys).agg(F.sum("crash_count").alias("day_total"))
    totals = totals.withColumn(
        "baseline_total", baseline_sum("day_total", "product_name")
    )

    spike_day = F.when(F.col("is_spike"), F.col("report_date"))
    is_continuation = (
        F.lag(spike_day)
        .over(_daily_series_window(*series_keys))
        .eqNullSafe(F.date_sub("report_date", 1))
    )
    expected = F.try_divide(
        F.col("day_total").cast("double") * F.col("baseline_count"),
        F.col("baseline_total"),
    )
    return (
        join_lookup(counts, totals, day_keys, "signature")
        .withColumn("baseline_count", baseline_sum("crash_count", *series_keys))
        .withColumn("is_spike", rule.is_met())
        .withColumn("started", F.when(~is_continuation, spike_day))
        .select(
            *day_keys,
            "signature",
            "crash_count",
            "day_total",
            "baseline_count",
            "baseline_total",
            expected.alias("expected_count"),
            "is_spike",
            F.when(
                F.col("is_spike"),
                F.max("started").over(_daily_series_window(*series_keys)),
            ).alias("spike_start"),
        )
    )


def get_spike_alerts(detections: DataFrame) -> DataFrame:
    """Return the earliest row of each spike in the given `detect_spikes` output."""
    return deduplicate_by_key(
        detections.where("is_spike"),
        ["product_name", "signature", "spike_start"],
        ["report_date"],
    )
