"""The storage root for job tables, exports and progress checkpoints."""

import logging
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.times import ALL_DAYS, Days, as_utc
from crashlens.plans.actions import get_max_timestamp
from crashlens.plans.scratch import create_temp_folder
from crashlens.sources.filesystem import (
    exists,
    resolve_path,
    glob_names,
    read_json_file,
    write_json_file,
)
from crashlens.sources.indexed_table import IndexedTable
from crashlens.sources.inputs import table_path
from crashlens.sources.stored_table import StoredTable, TableSpec

log = logging.getLogger(__name__)


class Store:
    """A folder of stored tables, exports and job metadata. Uses a temporary folder if `root` is not given."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_temp_folder(spark)

    def __getitem__(self, spec: TableSpec) -> StoredTable:
        if spec.bucket:
            return IndexedTable(self.spark, self.root, spec)
        return StoredTable(self.spark, table_path(self.root, spec.name), spec)

    def require(self, spec: TableSpec, days: Days = ALL_DAYS) -> DataFrame:
        """Read the given days of an upstream table, raising `FileNotFoundError` if no job has written it."""
        table = self[spec]
        if not exists(self.spark, table.path) or table.is_half_made():
            raise FileNotFoundError(f"no job has written {table.path}")
        return table.read().where(days.cover(F.col(spec.day)))

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def progress(self, job: str) -> datetime | None:
        """Return the job's watermark: the time up to which it has processed its input."""
        folder = self.folder(f"progress/{job}")
        if not exists(self.spark, folder):
            return None
        return get_max_timestamp(
            self.spark.read.schema("reached timestamp").parquet(folder), "reached"
        )

    def save_progress(self, job: str, watermark: datetime | None) -> None:
        if watermark:
            watermark_df = self.spark.range(1, numPartitions=1).select(
                F.lit(as_utc(watermark)).alias("reached")
            )
            watermark_df.write.mode("append").parquet(self.folder(f"progress/{job}"))

    def note(self, name: str) -> dict[str, Any]:
        """Return the state a job saved for its next run, or an empty dict if it is missing or partially written."""
        return read_json_file(self.spark, self.folder(f"notes/{name}.json"))

    def save_note(self, name: str, state: dict[str, Any]) -> None:
        write_json_file(self.spark, self.folder(f"notes/{name}.json"), state)

    def pin_setting(self, name: str, value: str) -> None:
        """On first use, persist a setting that a table depends on. Raise `ValueError` if a later value differs."""
        filesystem, path = resolve_path(
            self.spark, self.folder(f"settings/{name}/{value}")
        )
        if conflicts := set(
            glob_names(self.spark, self.folder(f"settings/{name}"), "*")
        ) - {value}:
            raise ValueError(
                f"{name} is {conflicts.pop()} in {self.root}; use another store for {value}"
            )
        filesystem.mkdirs(path)

    def save_counts(
        self, job: str, df: DataFrame, label: Column, weight: Column | int = 1
    ) -> None:
        """Save weighted row counts per label for a job's latest run. Rows with a null label are not counted."""
        labelled = df.select(
            label.alias("label"), F.lit(weight).alias("weight")
        ).dropna()
        totals = labelled.groupBy("label").agg(F.sum("weight").alias("total"))
        totals.write.mode("overwrite").json(self.folder(f"job_counts/{job}"))
        if log.isEnabledFor(logging.INFO):
            log.info("%s counted %s", job, self.counts(job))

    def counts(self, job: str) -> dict[str, int]:
        totals = self.spark.read.schema("label string, total bigint").json(
            self.folder(f"job_counts/{job}")
        )
        return dict(totals.collect())
