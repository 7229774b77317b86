"""Write-ahead state recorded before a table changes, so that it can recover from a failure at any point."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans.joins import join_null_safe
from crashlens.sources.filesystem import glob_names, read_json_file, write_json_file


def table_metadata_folder(root: str, table_name: str) -> str:
    return f"{str(root).rstrip('/')}/upkeep/{table_name}"


def _read_days(spark: SparkSession, path: str) -> set[date | None] | None:
    days = read_json_file(spark, path).get("days")
    return None if days is None else {day and date.fromisoformat(day) for day in days}


def _write_days(spark: SparkSession, path: str, days: set[date | None]) -> None:
    write_json_file(spark, path, {"days": [day and day.isoformat() for day in days]})


class PartitionBackup:
    """A full copy of the new contents of the date partitions being overwritten.

    Spark overwrites a partition by deleting its folder and then renaming the new one, so a crash in between leaves
    neither. From `begin` to `end`, this copy is the source of truth for those partitions, whatever their folders hold.
    """

    def __init__(
        self, spark: SparkSession, root: str, table_name: str, columns: str
    ) -> None:
        self._spark = spark
        self._columns = columns
        self._folder = f"{table_metadata_folder(root, table_name)}/spare"
        self._note = f"{self._folder}.json"

    def days(self) -> set[date | None]:
        return _read_days(self._spark, self._note) or set()

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._columns).parquet(self._folder)

    def fill(self, df: DataFrame) -> None:
        df.write.parquet(self._folder, "overwrite")

    def begin(self, days: set[date | None]) -> None:
        _write_days(self._spark, self._note, days)

    def end(self) -> None:
        write_json_file(self._spark, self._note, {})


class PendingRowMoves:
    """Rows that an in-progress write is moving to a different date partition.

    Each row is deleted from its old partition before it is inserted into the new one, so the table's files never
    contain a duplicate key. In between, the row is staged here.
    """

    def __init__(self, spark: SparkSession, root: str, table_name: str) -> None:
        self._spark = spark
        self._folder = f"{table_metadata_folder(root, table_name)}/moving"
        self._note = f"{self._folder}.json"

    def is_unfinished(self) -> bool:
        return bool(read_json_file(self._spark, self._note))

    def read(self) -> DataFrame | None:
        return self._spark.read.parquet(self._folder) if self.is_unfinished() else None

    def laid_over(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows with the pending moves applied."""
        if not (key_columns := read_json_file(self._spark, self._note).get("key")):
            return stored_df
        pending_df = self._spark.read.parquet(self._folder).select(*stored_df.columns)
        return join_null_safe(
            stored_df, pending_df.select(*key_columns), key_columns, "left_anti"
        ).unionByName(pending_df)

    def begin(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        df.write.parquet(self._folder, "overwrite")
        write_json_file(self._spark, self._note, {"key": list(key_columns)})

    def end(self) -> None:
        write_json_file(self._spark, self._note, {})
        self._spark.range(0).write.parquet(self._folder, "overwrite")


class PartitionChangeLog:
    """Tracks, for each downstream consumer of a table, the date partitions changed since it last caught up."""

    def __init__(self, spark: SparkSession, root: str, table_name: str) -> None:
        self._spark = spark
        self._folder = f"{table_metadata_folder(root, table_name)}/changed_days"

    def of(self, consumer: str) -> set[date | None] | None:
        """Return the changed days for `consumer`, or None if they are unknown, as for a new consumer."""
        return _read_days(self._spark, f"{self._folder}/{consumer}")

    def add(self, days: set[date | None]) -> None:
        for consumer in glob_names(self._spark, self._folder, "*"):
            if (
                logged_days := self.of(consumer)
            ) is not None and not days <= logged_days:
                self._save(consumer, logged_days | days)

    def clear(self, consumer: str) -> None:
        self._save(consumer, set())

    def _save(self, consumer: str, days: set[date | None]) -> None:
        _write_days(self._spark, f"{self._folder}/{consumer}", days)
