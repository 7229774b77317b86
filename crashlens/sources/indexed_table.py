"""Date-partitioned tables with a key index, so lookups and upserts scan only the partitions that hold their keys.

The index maps keys to partitions. It is written before the data, so it may list extra partitions but never misses one.
"""

from collections.abc import Container
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.functions.times import ALL_DAYS
from crashlens.plans.actions import run_concurrently
from crashlens.plans.joins import join_null_safe, anti_join_keys
from crashlens.plans.projection import union_all
from crashlens.plans.scratch import materialize, scratch_scope
from crashlens.sources.filesystem import (
    get_folder_stats,
    glob_names,
    read_json_file,
    write_json_file,
)
from crashlens.sources.inputs import table_path
from crashlens.sources.stored_table import StoredTable, TableSpec
from crashlens.sources.upkeep import (
    PartitionChangeLog,
    PendingRowMoves,
    table_metadata_folder,
)


@dataclass(frozen=True)
class CompactionPolicy:
    """Thresholds for compacting a folder: more than `most_files` files, averaging under `small_bytes` each."""

    most_files: int = 8
    small_bytes: int = 4 * 2**20

    def applies_to(self, file_count: int, total_bytes: int) -> bool:
        return (
            file_count > self.most_files and total_bytes < file_count * self.small_bytes
        )


def _filter_by_keys(
    df: DataFrame, keys: DataFrame, spec: TableSpec, how: str = "left_semi"
) -> DataFrame:
    join_keys = [name for name in spec.key if name in keys.columns]
    return join_null_safe(df, keys.select(*join_keys), join_keys, how)


class KeyIndex:
    """An index of (key, partition date) pairs, partitioned by key bucket."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self._spark = spark
        self._spec = spec
        self._folder = f"{table_metadata_folder(root, spec.name)}/index"
        self._schema = StructType(
            [
                f
                for f in StructType.fromDDL(spec.columns)
                if f.name in (*spec.key, spec.day)
            ]
        )

    def is_complete(self) -> bool:
        return (
            read_json_file(self._spark, f"{self._folder}.json").get("bucket")
            == self._spec.bucket
        )

    def build(self, table_df: DataFrame) -> None:
        """Rebuild the index from the full table, which also drops stale entries."""
        self._overwrite(table_df, "static")

    def add(self, df: DataFrame) -> None:
        self._write(df, "append")

    def days_of(self, keys: DataFrame) -> set[date | None]:
        buckets = {
            f"bucket={bucket_id}"
            for (bucket_id,) in keys.selectExpr(self._spec.bucket).distinct().collect()
        }
        if not (
            existing_buckets := buckets.intersection(
                glob_names(self._spark, self._folder, "bucket=*")
            )
        ):
            return set()
        entries = _filter_by_keys(self._read(existing_buckets), keys, self._spec)
        return {day for (day,) in entries.select(self._spec.day).distinct().collect()}

    def compact(self, policy: CompactionPolicy) -> None:
        """Compact buckets with many small files. A failure leaves the index marked incomplete, forcing a rebuild."""
        buckets = glob_names(self._spark, self._folder, "bucket=*")
        sizes = {
            name: get_folder_stats(self._spark, f"{self._folder}/{name}")
            for name in buckets
        }
        if self.is_complete() and (
            to_compact := {
                name for name, size in sizes.items() if policy.applies_to(*size)
            }
        ):
            self._overwrite(self._read(to_compact).distinct(), "dynamic")

    def _read(self, buckets: set[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._folder}/{name}" for name in buckets)
        )

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        write_json_file(self._spark, f"{self._folder}.json", {})
        self._write(df, "overwrite", overwrite_mode)
        write_json_file(
            self._spark, f"{self._folder}.json", {"bucket": self._spec.bucket}
        )

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str = "static") -> None:
        entries = df.selectExpr(
            *self._schema.names, f"{self._spec.bucket} AS bucket"
        ).hint("rebalance", "bucket")
        writer = entries.sortWithinPartitions(
            "bucket", *self._spec.key
        ).write.partitionBy("bucket")
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self._folder, mode
        )


class IndexedTable(StoredTable):
    """A stored table with a key-to-partition index and a log of changed partitions for downstream jobs."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        super().__init__(spark, table_path(root, spec.name), spec)
        self._files = StoredTable(spark, self.path, spec)
        self._index = KeyIndex(spark, root, spec)
        self._moving = PendingRowMoves(spark, root, spec.name)
        self._changes = PartitionChangeLog(spark, root, spec.name)

    def exists(self) -> bool:
        return self._files.exists() or self._moving.is_unfinished()

    def read(self) -> DataFrame:
        return self._moving.laid_over(self._files.read())

    def read_days(self, days: set[date | None]) -> DataFrame:
        return self._moving.laid_over(self._files.read_days(days)).where(
            self.on_days(days)
        )

    def days_holding(self, keys: DataFrame) -> set[date | None]:
        """Return the partitions that may contain `keys`. Key columns not used for bucketing may be omitted."""
        return self._index.days_of(keys) if self._index.is_complete() else self.days()

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, scanning only the partitions given by `days_holding`."""
        return _filter_by_keys(self.read_days(self.days_holding(keys)), keys, self.spec)

    def changed_days(self, consumer: str) -> set[date | None]:
        """Return the partitions changed since `consumer` last called `mark_followed`, or all of them if it never has.

        Inserts, updates and deletes count as changes. Expiry through `drop_rows` does not, so derived data is retained.
        """
        logged_days = self._changes.of(consumer)
        return self.days() if logged_days is None else logged_days

    def mark_followed(self, consumer: str) -> None:
        if self.exists():
            self._changes.clear(consumer)

    @scratch_scope()
    def append(self, df: DataFrame) -> None:
        self._files.append(self._announced(df, set()))
        self._complete_index()

    @scratch_scope()
    def append_new(self, df: DataFrame, days: set[date | None] | None = None) -> None:
        if days is None and self.exists():
            df = materialize(self.conform(df))
            days = self.days_holding(df)
        super().append_new(df, days)

    @scratch_scope()
    def replace(self, df: DataFrame, days: Container[date | None] = ALL_DAYS) -> None:
        self._files.replace(
            self._announced(df, {day for day in self.days() if day in days}), days
        )
        self._complete_index()

    @scratch_scope()
    def rewrite(self, df: DataFrame, days: Container[date | None] = ALL_DAYS) -> None:
        self._files.rewrite(
            self._announced(df, {day for day in self.days() if day in days}), days
        )
        self._complete_index()

    def upsert(
        self,
        df: DataFrame,
        initial: DataFrame | None = None,
        removed: DataFrame | None = None,
    ) -> set[date | None]:
        """Upsert rows by key, delete the `removed` keys, and return the rewritten partitions.

        Only partitions that contain one of the keys are read; new keys are appended. `df` is evaluated more than once
        and must not be derived from this table. If the table does not exist yet, it is seeded with `initial`.

        After a failure, readers see each stored key exactly once, with either its old or its new row.
        """
        df = self.conform(df)
        if not self.exists():
            if initial is not None:
                df = anti_join_keys(
                    self.conform(initial), df.select(*self.spec.key)
                ).unionByName(df)
            self.rewrite(df)
            return set()
        self._recover()
        return self._merge(df, removed)

    def update(self, changes: DataFrame, initial: DataFrame) -> None:
        self._recover()
        self._changes.add(self.days_in(changes))
        self._files.update(changes, initial)
        self._complete_index()

    def drop_rows(self, condition: Column, lookup_df: DataFrame | None = None) -> None:
        """Delete the rows matching `condition`, then rebuild the index so that it shrinks with the table."""
        self._recover()
        self._files.drop_rows(condition, lookup_df)
        if self.exists():
            self._index.build(self._files.read())

    def file_counts(
        self, days: Container[date | None] = ALL_DAYS
    ) -> dict[date | None, int]:
        return {day: file_count for day, (file_count, _) in self._sizes(days).items()}

    def compact(
        self, policy: CompactionPolicy, days: Container[date | None] = ALL_DAYS
    ) -> set[date | None]:
        """Compact small files in the given partitions and in the index, and return the rewritten partitions.

        Each append adds a file that spans the whole key range, so a lookup has to open all of them. Compaction changes
        no rows and is not recorded in the change log.
        """
        self._recover()
        if to_compact := {
            day for day, size in self._sizes(days).items() if policy.applies_to(*size)
        }:
            self._files.rewrite(self._files.read_days(to_compact), to_compact)
        self._index.compact(policy)
        return to_compact

    def _sizes(
        self, days: Container[date | None]
    ) -> dict[date | None, tuple[int, int]]:
        return {
            day: get_folder_stats(self.spark, folder)
            for day, folder in self._folders().items()
            if day in days
        }

    def _complete_index(self) -> None:
        if self.exists() and not self._index.is_complete():
            self._index.build(self._files.read())

    def _recover(self) -> None:
        """Complete any rewrite, index build or row moves left pending by a failed write."""
        self._files.finish_rewrite()
        self._complete_index()
        if (pending_moves := self._moving.read()) is not None:
            self._merge(self.conform(pending_moves), is_recorded=True)
            self._moving.end()

    def _announced(self, df: DataFrame, extra_days: set[date | None]) -> DataFrame:
        """Record `df` in the index and change log, unless this is the first write, and return the rows to write."""
        if self.exists():
            df = materialize(self.conform(df))
            self._recover()
            self._announce(df, extra_days)
        return df

    def _announce(self, df: DataFrame, extra_days: set[date | None]) -> None:
        days, _ = run_concurrently(
            self.spark, lambda: self.days_in(df), lambda: self._index.add(df)
        )
        self._changes.add(days | extra_days)

    @scratch_scope()
    def _merge(
        self, df: DataFrame, removed: DataFrame | None = None, is_recorded: bool = False
    ) -> set[date | None]:
        spec = self.spec
        day_struct = F.struct(self.spec.day)
        targets = df.select(*spec.key, day_struct.alias("_target"))
        if removed is not None:
            targets = union_all(targets, removed.select(*spec.key))
        candidates = self._files.read_days(self._index.days_of(targets)).select(
            *spec.key, spec.day
        )
        stored = materialize(join_null_safe(candidates, targets, spec.key))
        unmoved = day_struct == F.col("_target")
        moved = day_struct != F.col("_target")
        has_moves_by_day = dict(
            stored.groupBy(spec.day).agg(F.bool_or(moved)).collect()
        )
        days = set(has_moves_by_day)
        must_record_moves = any(has_moves_by_day.values()) and not is_recorded
        updates, inserts = (
            _filter_by_keys(df, stored.where(unmoved), spec, how)
            for how in ("left_semi", "left_anti")
        )

        self._announce(inserts, days)
        if must_record_moves:
            self._moving.begin(_filter_by_keys(df, stored.where(moved), spec), spec.key)
        if days:
            unchanged = _filter_by_keys(
                self._files.read_days(days), stored, spec, "left_anti"
            )
            self._files.rewrite(unchanged.unionByName(updates), days)
        self._files.append(inserts)
        if must_record_moves:
            self._moving.end()
        return days
