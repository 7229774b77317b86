"""Parquet tables maintained by jobs, and the write operations they support.

Every change is safe to retry. Overwrites use Spark's dynamic partition overwrite, which replaces a partition only
after all tasks have succeeded, so a job may read the partitions that it overwrites. A table must have a single
writer at a time.

Use `replace` for data derived from a job's input, which can be recomputed after a failure. Use `rewrite` for data
derived from the table itself, which cannot: it keeps a backup of the new rows until all partitions are replaced.

Jobs seed a table from their input only if it does not exist, so its first overwrite is visible only once complete.
"""

from collections.abc import Container
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.functions.times import ALL_DAYS
from crashlens.plans.actions import run_concurrently
from crashlens.plans.joins import broadcast_if_small, join_null_safe
from crashlens.plans.scratch import materialize, scratch_scope
from crashlens.sources.filesystem import (
    find_data_file,
    exists,
    glob_names,
    read_json_file,
    write_json_file,
)
from crashlens.sources.inputs import create_empty_df
from crashlens.sources.upkeep import PartitionBackup

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Tables without a date column use this single partition, so they too are replaced only after the write completes.
_EDITION, _CURRENT = "edition", "current"


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its DDL schema, key columns and date partition column.

    Files are sorted by the `sought_by` column and have a Bloom filter on it, so selective filters skip non-matching
    row groups and pages. Setting `bucket`, a SQL expression that maps each key to one of a bounded set of bucket IDs,
    enables a key index. Keys that arrive together should fall into few buckets.

    `codec` overrides the session's Parquet compression codec, for large tables. Set `come_by_day` if the producing job
    has already clustered the rows by day, so they are written without another shuffle.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    day: str | None = None
    sought_by: str | None = None
    bucket: str | None = None
    codec: str | None = None
    come_by_day: bool = False


def _bloom_filter_options(column: str) -> dict[str, str]:
    """Return Parquet options for an adaptively sized Bloom filter, with row groups small enough for data skipping."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.candidates.number#{column}": "8",
        "parquet.bloom.filter.max.bytes": str(2**18),
        "parquet.block.row.count.limit": "100000",
    }


class StoredTable:
    """A Parquet table in a store. DataFrames written to it must have its columns; extra columns are ignored."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._schema = StructType.fromDDL(spec.columns)
        self._partition = spec.day or _EDITION
        self._first_write = f"{path}/_first_write.json"
        self._spare = PartitionBackup(
            spark, path.rpartition("/")[0], spec.name, spec.columns
        )

    def exists(self) -> bool:
        return bool(self.days())

    def is_half_made(self) -> bool:
        """Check if the first overwrite was interrupted. Reads ignore its output, and the next write replaces it."""
        return bool(read_json_file(self.spark, self._first_write))

    def days(self) -> set[date | None]:
        """Return the dates of all written partitions, including empty ones."""
        return set(self._folders()) | self._spare.days()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        if self._spare.days():
            return self._read_days(ALL_DAYS)
        return self._read(
            [self.path]
            if exists(self.spark, self.path) and not self.is_half_made()
            else []
        )

    def read_or(self, initial: DataFrame) -> DataFrame:
        """Return the stored rows, or `initial` if the table does not exist yet."""
        return self.read() if self.exists() else self.conform(initial)

    def on_days(self, days: set[date | None]) -> Column:
        """Return a predicate, never null, that matches rows in the given partitions."""
        day = F.col(self.spec.day)
        return (day.isNotNull() & day.isin(sorted(days - {None}))) | (
            day.isNull() & F.lit(None in days)
        )

    def read_days(self, days: Container[date | None]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._read_days(days)

    def days_in(self, df: DataFrame) -> set[date | None]:
        return {row[0] for row in df.select(self.spec.day).distinct().collect()}

    def append(self, df: DataFrame) -> None:
        if self.is_half_made():
            self.replace(df)
        else:
            self.finish_rewrite()
            self._writer(df).mode("append").parquet(self.path)

    def append_new(self, df: DataFrame, days: set[date | None] | None = None) -> None:
        """Append the rows whose key is not stored yet. Pass `days` if existing keys can only be in those partitions."""
        stored = self.read() if days is None else self.read_days(days)
        self.append(
            join_null_safe(
                df, stored.select(*self.spec.key), self.spec.key, "left_anti"
            )
        )

    def replace(self, df: DataFrame, days: Container[date | None] = ALL_DAYS) -> None:
        """Overwrite the partitions in `days` with `df`, truncating any existing ones that receive no rows."""
        self.finish_rewrite()
        self._swap_in(df, days)

    @scratch_scope()
    def rewrite(self, df: DataFrame, days: Container[date | None] = ALL_DAYS) -> None:
        """Atomic `replace`, at the cost of writing twice. After a failure, readers see all old or all new data."""
        if self.finish_rewrite():
            # `df` may read from the backup, which is about to be overwritten.
            df = materialize(self.conform(df))
        if not (stored_days := {day for day in self.days() if day in days}):
            self._swap_in(df, days)
            return
        self._spare.fill(self.conform(df))
        self._spare.begin(
            stored_days | (self.days_in(self._spare.read()) if self.spec.day else set())
        )
        self.finish_rewrite()
        self._spare.fill(create_empty_df(self.spark, self.spec.columns))

    def finish_rewrite(self) -> bool:
        """Apply any pending rewrite from the backup, keeping the backup files for DataFrames that still read them."""
        if days := self._spare.days():
            self._swap_in(self._spare.read(), days)
            self._spare.end()
        return bool(days)

    def _swap_in(self, df: DataFrame, days: Container[date | None]) -> None:
        writer = self._writer(df)
        is_first_write = not self.exists()
        target_folders = (
            folder
            for day, folder in self._listed_folders().items()
            if is_first_write or day in days
        )
        # Every write generates new file names, so a partition that still has an old file was not overwritten.
        old_files = {
            folder: name
            for folder in target_folders
            if (name := find_data_file(self.spark, folder))
        }
        if is_first_write:
            write_json_file(self.spark, self._first_write, {"unfinished": True})
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        stale_folders = (
            folder
            for folder, name in old_files.items()
            if exists(self.spark, f"{folder}/{name}")
        )
        run_concurrently(
            self.spark,
            *(partial(self._write_empty, folder) for folder in stale_folders),
        )
        if is_first_write:
            write_json_file(self.spark, self._first_write, {})

    def upsert(self, df: DataFrame, initial: DataFrame | None = None) -> None:
        """Upsert rows by key, rewriting the whole table.

        This suits small tables; large ones use `IndexedTable`. A table that does not exist is seeded with `initial`.
        """
        stored = self.read() if initial is None else self.read_or(initial)
        key = self.spec.key
        self.rewrite(
            join_null_safe(stored, df.select(*key), key, "left_anti").unionByName(
                self.conform(df)
            )
        )

    def update(self, changes: DataFrame, initial: DataFrame) -> None:
        """Update columns of stored rows, rewriting only their partitions. A new table is seeded with `initial`.

        `changes` contains the key columns, the partition column and the new values.
        """
        key = list(self.spec.key)
        value_cols = [
            name for name in changes.columns if name not in (*key, self.spec.day)
        ]
        if self.exists():
            days = self.days_in(changes)
            stored = self.read_days(days)
        else:
            stored, days = initial, ALL_DAYS
        updated = stored.join(
            changes.select(*key, F.struct(*value_cols).alias("_new")), key, "left"
        ).withColumns(
            {
                name: F.when(F.isnull("_new"), F.col(name)).otherwise(
                    F.col("_new")[name]
                )
                for name in value_cols
            }
        )
        self.rewrite(updated, days)

    def drop_rows(self, condition: Column, lookup_df: DataFrame | None = None) -> None:
        """Delete the rows matching `condition` by rewriting their partitions. Rows for which it is null are kept.

        The condition may reference columns of `lookup_df`, whose first column is the join key.
        """

        def flag_for_deletion(df: DataFrame) -> DataFrame:
            df = (
                df
                if lookup_df is None
                else df.join(
                    broadcast_if_small(lookup_df), lookup_df.columns[0], "left"
                )
            )
            return df.withColumn("_unwanted", F.coalesce(condition, F.lit(False)))

        flagged = flag_for_deletion(self.read())
        if not self.spec.day:
            self.rewrite(flagged.where("NOT _unwanted"))
        elif days := self.days_in(flagged.where("_unwanted")):
            self.rewrite(
                flag_for_deletion(self.read_days(days)).where("NOT _unwanted"), days
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to the schema's types."""
        return df.selectExpr(
            *(
                f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._schema
            )
        )

    def _read_days(self, days: Container[date | None]) -> DataFrame:
        pending = {day for day in self._spare.days() if day in days}
        stored = self._read(
            [
                folder
                for day, folder in self._folders().items()
                if day in days and day not in pending
            ]
        )
        if not pending:
            return stored
        return stored.unionByName(
            self._spare.read().where(
                self.on_days(pending) if self.spec.day else F.lit(True)
            )
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.spec.columns)
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*folders).selectExpr(*self._schema.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if find_data_file(self.spark, self.path):
            raise ValueError(
                f"{self.path} holds data that no job of this library has laid out"
            )
        df = self.conform(df)
        if not self.spec.day:
            df = df.withColumn(_EDITION, F.lit(_CURRENT))
        elif (
            not self.spec.come_by_day
            and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            # Rebalance so that a small partition gets one file and a large one is split across tasks.
            df = df.hint("rebalance", self.spec.day)
        options = {"compression": self.spec.codec} if self.spec.codec else {}
        if sort_col := self.spec.sought_by:
            df = df.sortWithinPartitions(self._partition, sort_col)
            options = options | _bloom_filter_options(sort_col)
        return df.write.options(**options).partitionBy(self._partition)

    def _folders(self) -> dict[date | None, str]:
        return {} if self.is_half_made() else self._listed_folders()

    def _listed_folders(self) -> dict[date | None, str]:
        """Return partition folders by date. The key is None for the null partition or a table with no date column."""
        folders = {}
        for name in glob_names(self.spark, self.path, f"{self._partition}=*"):
            value = name.partition("=")[2]
            folders[
                (
                    None
                    if value in (_NULL_PARTITION, _CURRENT)
                    else date.fromisoformat(value)
                )
            ] = f"{self.path}/{name}"
        return folders

    def _write_empty(self, folder: str) -> None:
        create_empty_df(self.spark, self.spec.columns).drop(self._partition).write.mode(
            "overwrite"
        ).parquet(folder)
