"""Storage for late-arriving reports that missed their window in a streaming job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crashlens.sources.filesystem import glob_names
from crashlens.sources.inputs import create_empty_df
from crashlens.sources.store import Store

_SCHEMA = "uuid string, date_processed timestamp, completed_datetime timestamp, window_end timestamp"


class LateReports:
    """Stores late reports in one folder per micro-batch, so a replayed batch overwrites its own output."""

    def __init__(self, store: Store, job: str) -> None:
        self._spark = store.spark
        self._folder = store.folder(f"late/{job}")

    def add(self, df: DataFrame, batch_id: int) -> None:
        df.hint("rebalance").write.parquet(f"{self._folder}/{batch_id}", "overwrite")

    def batches(self) -> list[int]:
        return sorted(map(int, glob_names(self._spark, self._folder, "[0-9]*")))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        folders = [
            f"{self._folder}/{batch_id}"
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        return (
            self._spark.read.schema(_SCHEMA).parquet(*folders)
            if folders
            else create_empty_df(self._spark, _SCHEMA)
        )
