"""Submission volume and payload size statistics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.stack_text import frame_lines, frame_threads
from crashlens.functions.text import has_content
from crashlens.functions.times import iso_seconds, period_number, period_start, utc_day
from crashlens.operators.forms import parse_seconds_field
from crashlens.operators.sampling import SamplingPolicy, with_sampling_decision
from crashlens.operators.submissions import deduplicate_submissions, form_field
from crashlens.plans.quantiles import summarize_values

# The only form fields these statistics need.
FORM_FIELDS = ("ProductName", "Version", "CrashTime", "ProcessType", "HangID")
QUARTILES = {"q1_bytes": 0.25, "median_bytes": 0.5, "q3_bytes": 0.75}

_MINUTE = timedelta(minutes=1)
# Length of the ISO timestamp prefix used as the period label for each grain.
_LABEL_LENGTH_BY_GRAIN = {"minute": 16, "hour": 13, "day": 10, "month": 7, "year": 4}


def submission_minute() -> Column:
    return period_start(period_number("submitted_at", _MINUTE), _MINUTE)


def out_of_process_kind() -> Column:
    """Classify out-of-process submissions as 'hang', 'plugin', 'content' or 'other'; null for the main process."""
    process_type = form_field("ProcessType")
    kind = F.when(form_field("HangID").isNotNull(), "hang").when(
        process_type.isin("plugin", "content"), process_type
    )
    return F.when(process_type != "default", kind.otherwise("other"))


def submission_counters(valid_df: DataFrame, policy: SamplingPolicy) -> DataFrame:
    """Deduplicate `filter_valid_submissions` output, count it per minute and roll the counts up to coarser grains."""
    derived_cols = {"minute": submission_minute(), "kind": out_of_process_kind()}
    crashes_df = deduplicate_submissions(
        with_sampling_decision(valid_df, policy).withColumns(derived_cols)
    )
    kind = F.col("kind")
    counters = {
        "submitted": F.lit(True),
        "accepted": F.col("decision") == "ACCEPT",
        "deferred": F.col("decision") == "DEFER",
        "hang_pair_count": kind == "hang",
        **{
            f"{process_type}_crashes": kind == process_type
            for process_type in ("plugin", "content", "other")
        },
    }
    minute_counts_df = crashes_df.groupBy("minute").agg(
        *(F.count_if(condition).alias(name) for name, condition in counters.items())
    )
    iso_timestamp = iso_seconds("minute")
    labels_by_grain = F.map_from_arrays(
        F.lit(list(_LABEL_LENGTH_BY_GRAIN)),
        F.array(
            *(
                iso_timestamp.substr(1, length)
                for length in _LABEL_LENGTH_BY_GRAIN.values()
            )
        ),
    )
    return (
        minute_counts_df.select(
            F.explode(labels_by_grain).alias("grain", "period_label"), *counters
        )
        .groupBy("grain", "period_label")
        .agg(*(F.sum(name).alias(name) for name in counters))
    )


def _client_reported_columns() -> list[Column]:
    """Return `crash_date`, `product` and `version` as reported by the client, without plausibility checks."""
    return [
        utc_day(F.timestamp_seconds(parse_seconds_field("CrashTime"))).alias(
            "crash_date"
        ),
        form_field("ProductName").alias("product"),
        form_field("Version").alias("version"),
    ]


def extract_crash_attributes(crashes_df: DataFrame) -> DataFrame:
    """Select the attributes of each stored crash that the statistics need. `crash_date` is null if unparseable."""
    return crashes_df.select(
        "uuid",
        *_client_reported_columns(),
        (F.lower(form_field("ProcessType")) == "plugin").alias("is_plugin"),
        has_content(form_field("HangID")).alias("is_hang"),
    )


def submission_stats(attributes_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Count `extract_crash_attributes` rows per crash date, product and version, with a totals row for each date."""
    processed_df = (
        reports_df.select("uuid").distinct().withColumn("is_processed", F.lit(True))
    )
    group_cols = ["crash_date", "product", "version"]
    count_aggs = {
        "submitted": F.count("*"),
        "plugin_crashes": F.count_if("is_plugin"),
        "hangs": F.count_if("is_hang"),
        "processed": F.count_if("is_processed"),
    }
    return (
        attributes_df.where("crash_date IS NOT NULL")
        .join(processed_df, "uuid", "left")
        .groupingSets([group_cols, ["crash_date"]], *group_cols)
        .agg(
            (F.grouping("product") == 1).alias("is_total"),
            *(agg.alias(name) for name, agg in count_aggs.items()),
        )
        .select("crash_date", "is_total", "product", "version", *count_aggs)
    )


def payload_sizes(crashes_df: DataFrame, stack_dumps_df: DataFrame) -> DataFrame:
    """Return two rows per stored crash with the `bytes` of its 'raw' dump and 'processed' stack text, null if absent."""
    text_sizes_df = stack_dumps_df.select(
        "uuid", F.octet_length("stack_text").cast("bigint").alias("text_bytes")
    )
    return crashes_df.join(text_sizes_df, "uuid", "left").select(
        *_client_reported_columns(),
        F.expr(
            "stack(2, 'raw', dump_bytes, 'processed', text_bytes) AS (payload, bytes)"
        ),
    )


def size_trends(sizes_df: DataFrame) -> DataFrame:
    """Compute the count, exact median and total of `payload_sizes` per crash date, product, version and payload."""
    group_cols = ["crash_date", "product", "version", "payload"]
    summary_df = summarize_values(
        sizes_df.dropna(subset=["crash_date", "bytes"]),
        group_cols,
        "bytes",
        {"median_bytes": 0.5},
    )
    return summary_df.selectExpr(
        *group_cols, "count AS crash_count", "median_bytes", "sum AS total_bytes"
    )


def size_distribution(sizes_df: DataFrame) -> DataFrame:
    """Compute exact summary statistics of `payload_sizes` per payload type."""
    return summarize_values(
        sizes_df.where("bytes IS NOT NULL"), ["payload"], "bytes", QUARTILES
    ).selectExpr(
        "payload",
        "count AS crash_count",
        "min AS min_bytes",
        "max AS max_bytes",
        "sum / count AS mean_bytes",
        *QUARTILES,
        "sum AS total_bytes",
    )


def approximate_quartiles(sizes_df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate `payload_sizes` quartiles per product and payload with mergeable sketches, within `rank_error` in rank."""
    summary_df = (
        sizes_df.where("bytes IS NOT NULL")
        .groupBy("product", "payload")
        .agg(
            F.count("*").alias("crash_count"),
            F.min("bytes").alias("min_bytes"),
            F.max("bytes").alias("max_bytes"),
            F.percentile_approx(
                "bytes", list(QUARTILES.values()), round(1 / rank_error)
            ).alias("quartiles"),
        )
    )
    quartile_cols = {
        name: F.get("quartiles", index) for index, name in enumerate(QUARTILES)
    }
    return summary_df.withColumns(quartile_cols).drop("quartiles")


def dump_size_by_thread_count(
    crashes_df: DataFrame, stack_dumps_df: DataFrame
) -> DataFrame:
    """Summarize dump sizes by the number of threads in the stack text."""
    thread_count = F.size(F.array_distinct(frame_threads(frame_lines("stack_text"))))
    return (
        crashes_df.where("dump_bytes IS NOT NULL")
        .join(stack_dumps_df.select("uuid", thread_count.alias("thread_count")), "uuid")
        .groupBy("thread_count")
        .agg(
            F.count("*").alias("crash_count"),
            F.min("dump_bytes").alias("min_bytes"),
            F.max("dump_bytes").alias("max_bytes"),
            F.avg("dump_bytes").alias("mean_bytes"),
        )
    )
