"""Jobs that enforce data retention, compact small files, and extract recent rows for another system."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.times import (
    DAY,
    Days,
    as_utc,
    day_start,
    seconds_between,
    utc_day,
    week_start,
)
from crashlens.jobs.facts import URL_TABLES, read_url_facts
from crashlens.operators.reports import filter_submitted_between
from crashlens.plans.actions import run_concurrently
from crashlens.plans.joins import join_null_safe
from crashlens.plans.projection import union_all
from crashlens.plans.scratch import materialize
from crashlens.sources import tables
from crashlens.sources.filesystem import is_same_location
from crashlens.sources.indexed_table import CompactionPolicy, IndexedTable
from crashlens.sources.inputs import InputTables, table_path
from crashlens.sources.store import Store


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention period of each table, in days.

    Reports expire a whole week at a time, with age measured from that week's Monday. Signature window age is measured
    against the version's end date once that has passed, so that a retired version retains its final weeks.
    """

    reports: int = 62
    usage: int = 60
    url_facts: int = 60
    signature_windows: int = 56


def _count_rows_per_day(store: Store, count_col: str) -> DataFrame:
    sources = {
        "reports": (store[tables.REPORTS].read(), F.col("report_date")),
        "raw_adu": (store[tables.RAW_USAGE].read(), F.col("adu_date")),
        "url_facts": (read_url_facts(store), F.col("report_date")),
        "signature_windows": (
            store[tables.SIGNATURE_WINDOWS].read(),
            utc_day("window_end"),
        ),
    }
    row_dates = (
        df.select(F.lit(table).alias("table_name"), date_col.alias("row_date"))
        for table, (df, date_col) in sources.items()
    )
    return (
        union_all(*row_dates)
        .groupBy("table_name", "row_date")
        .agg(F.count("*").alias(count_col))
    )


def apply_retention(
    store: Store, catalog: DataFrame, as_of: datetime, retention: RetentionPolicy
) -> DataFrame:
    """Delete expired rows from the store's tables. Return the row counts per table and day, before and after."""
    counts_before = materialize(_count_rows_per_day(store, "rows_before"))

    def is_older_than(date_col: Column, days: int) -> Column:
        return date_col < as_utc(as_of).date() - days * DAY

    window_age = seconds_between(
        "window_end", F.least(F.lit(as_utc(as_of)), day_start("end_date"))
    )
    run_concurrently(
        store.spark,
        partial(
            store[tables.REPORTS].drop_rows,
            is_older_than(week_start(F.col("report_date")), retention.reports),
        ),
        partial(
            store[tables.RAW_USAGE].drop_rows,
            is_older_than(F.col("adu_date"), retention.usage),
        ),
        *(
            partial(
                store[spec].drop_rows,
                is_older_than(F.col("report_date"), retention.url_facts),
            )
            for spec in URL_TABLES
        ),
        partial(
            store[tables.SIGNATURE_WINDOWS].drop_rows,
            window_age > (retention.signature_windows * DAY).total_seconds(),
            catalog.select("product_version_id", "end_date"),
        ),
    )
    return join_null_safe(
        counts_before,
        _count_rows_per_day(store, "rows_kept"),
        ["table_name", "row_date"],
        "left",
    ).fillna(0)


def _compact_table(
    table: IndexedTable, crowding: CompactionPolicy, days: Days
) -> DataFrame:
    files_before = table.file_counts(days)
    files_after = table.file_counts(table.compact(crowding, days))
    file_counts = table.spark.createDataFrame(
        [
            (table.spec.name, day, files_before.get(day, 0), count)
            for day, count in files_after.items()
        ],
        "table_name string, row_date date, files_before int, files_after int",
    )
    row_counts = (
        table.read_days(set(files_after))
        .groupBy(F.col(table.spec.day).alias("row_date"))
        .count()
    )
    return join_null_safe(
        file_counts,
        row_counts.withColumnRenamed("count", "row_count"),
        ["row_date"],
        "left",
    ).fillna(0)


def compact(store: Store, crowding: CompactionPolicy, days: Days) -> DataFrame:
    """Compact the indexed tables. Return each rewritten partition's file counts, and its row count as read back."""
    tasks = (
        partial(_compact_table, store[spec], crowding, days)
        for spec in tables.INDEXED_TABLES
    )
    return union_all(*run_concurrently(store.spark, *tasks))


def compute_extract_cutoff(as_of: date, weeks: int) -> date:
    """Return the first Monday on or after the date `weeks` weeks before `as_of`."""
    earliest = as_of - timedelta(weeks=weeks)
    return earliest + (-earliest.weekday() % 7) * DAY


def extract_recent(inputs: InputTables, target: str, cutoff: date) -> DataFrame:
    """Copy the rows from `cutoff` onward, and the reference tables in full, so that `target` is a valid input folder.

    Return each table's source and extracted row counts, and its date range as read back from the copy.
    """
    spark = inputs.spark
    if is_same_location(spark, inputs.folder, target):
        raise ValueError("the extract would overwrite its own input")
    reports = filter_submitted_between(
        inputs.as_written("reports"), as_utc(cutoff), None
    )
    jobs = inputs.as_written("processor_jobs")
    null_date = F.lit(None).cast("date")
    extracts = {
        "reports": (reports, utc_day("date_processed")),
        "raw_adu": (
            inputs.as_written("raw_adu").where(F.col("adu_date") >= cutoff),
            F.col("adu_date"),
        ),
        "processor_jobs": (
            jobs.join(reports, "uuid", "left_semi").select(*jobs.columns),
            utc_day("queued_at"),
        ),
        **{
            name: (inputs.as_written(name), null_date)
            for name in ("product_versions", "top_sites", "lookups")
        },
    }
    writes = (
        partial(df.write.parquet, table_path(target, name), "overwrite")
        for name, (df, _) in extracts.items()
    )
    run_concurrently(spark, *writes)

    def summarize_table(name: str, date_col: Column) -> DataFrame:
        source = getattr(inputs, name).select(
            F.lit(False).alias("copied"), null_date.alias("day")
        )
        return source.union(
            getattr(InputTables(spark, target), name).select(F.lit(True), date_col)
        ).agg(
            F.lit(name).alias("table_name"),
            F.count_if(~F.col("copied")).alias("source_rows"),
            F.count_if("copied").alias("extracted_rows"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )

    return union_all(
        *(summarize_table(name, date_col) for name, (_, date_col) in extracts.items())
    )
