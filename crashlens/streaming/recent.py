"""Buffer the changes from a stream's latest micro-batches, so that the cost of a batch does not grow with its table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans.joins import split_by_candidate_keys
from crashlens.plans.projection import union_all
from crashlens.sources.filesystem import exists
from crashlens.sources.inputs import create_empty_df
from crashlens.sources.store import Store
from crashlens.sources.stored_table import TableSpec

# Ring buffer size. It must not change while a store has unmerged changes.
BATCHES_PER_MERGE = 30


class BatchRingBuffer:
    """A ring buffer with one folder per micro-batch. The job merges it into its table whenever the buffer is full.

    A retried batch overwrites its own folder. Merged changes remain until their folder is reused, so applying them
    must be idempotent.
    """

    def __init__(self, store: Store, name: str, columns: str) -> None:
        self._spark = store.spark
        self._folder = store.folder(f"recent/{name}")
        self._columns = columns

    def add(self, df: DataFrame, batch_id: int) -> None:
        conformed_df = df.to(create_empty_df(self._spark, self._columns).schema)
        conformed_df.write.parquet(
            f"{self._folder}/{batch_id % BATCHES_PER_MERGE}", "overwrite"
        )

    def is_full_after(self, batch_id: int) -> bool:
        return (batch_id + 1) % BATCHES_PER_MERGE == 0

    def read(self) -> DataFrame:
        if not exists(self._spark, self._folder):
            return create_empty_df(self._spark, self._columns)
        return self._spark.read.schema(self._columns).parquet(
            self._folder, recursiveFileLookup=True
        )


class RunningCounts:
    """A date-partitioned table whose columns, other than its key and `batch_id`, are summed across micro-batches.

    Keys must be unique within a batch. If `group_columns`, a subset of the key shared by many rows, is given, groups
    that appear in only one batch pass through unchanged, and only the rest are shuffled and aggregated.
    """

    def __init__(
        self, store: Store, spec: TableSpec, group_columns: Sequence[str] = ()
    ) -> None:
        self._table = store[spec]
        self._spec = spec
        self._group = group_columns
        self._recent = BatchRingBuffer(store, spec.name, spec.columns)

    def _with_recent(self, merged_df: DataFrame) -> DataFrame:
        """Add the unmerged buffered counts to `merged_df`. Each merged partition records the ID of its last batch."""
        last_batch_df = F.broadcast(
            merged_df.groupBy(self._spec.day).agg(F.max("batch_id").alias("reached"))
        )
        unmerged_df = (
            self._recent.read()
            .join(last_batch_df, self._spec.day, "left")
            .where("batch_id > coalesce(reached, -1)")
        )
        parts = union_all(merged_df, unmerged_df.drop("reached"))
        if not self._group:
            return self._added_up(parts)
        groups_df = parts.groupBy(*self._group).agg(
            (F.min("batch_id") < F.max("batch_id")).alias("is_shared")
        )
        multi_batch_df, single_batch_df = split_by_candidate_keys(
            parts, groups_df.where("is_shared").select(*self._group)
        )
        return self._added_up(multi_batch_df).unionByName(
            single_batch_df.drop("batch_id")
        )

    def _added_up(self, parts: DataFrame) -> DataFrame:
        count_columns = parts.drop(*self._spec.key, "batch_id").columns
        return parts.groupBy(*self._spec.key).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    def add(self, counts_df: DataFrame, batch_id: int) -> None:
        """Add the counts of one batch. This is idempotent, so it is safe to retry after a failure."""
        batch_id_column = {"batch_id": F.lit(batch_id)}
        self._recent.add(counts_df.withColumns(batch_id_column), batch_id)
        if self._recent.is_full_after(batch_id):
            days = self._table.days_in(self._recent.read())
            self._table.rewrite(
                self._with_recent(self._table.read_days(days)).withColumns(
                    batch_id_column
                ),
                days,
            )

    def read(self) -> DataFrame:
        return self._with_recent(self._table.read())
