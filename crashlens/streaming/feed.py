"""A streaming file source, the clock that drives its watermark, and replay of a stored table through it."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crashlens.functions.times import DAY, EPOCH, as_utc, seconds_between
from crashlens.plans.actions import get_max_timestamp, run_concurrently
from crashlens.plans.projection import union_all
from crashlens.session import overridden
from crashlens.sources.filesystem import resolve_path
from crashlens.sources.inputs import SCHEMAS

BATCH_BYTES = 2**30
CLOCK_COLUMN = "feed_clock"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Keep state on executor disks behind a bounded cache, and checkpoint only what each batch changed. Join state format 3
# keeps both sides in one state store per task, whereas the older format opens four.
_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_PAYLOAD_COLUMNS = {"dump", "meta_json"}


def _validated_completion_time() -> Column:
    """Return a report's completion time, or null if it is more than a day after submission.

    This keeps a single bad timestamp from closing windows early.
    """
    is_plausible = (
        seconds_between("date_processed", "completed_datetime") <= DAY.total_seconds()
    )
    return F.when(is_plausible, F.col("completed_datetime")).alias(CLOCK_COLUMN)


class Feed:
    """A streaming source for an input table whose rows arrive as Parquet files in `folder`/rows.

    Each micro-batch reads the oldest files up to `batch_bytes`, so a backlog is processed in bounded steps. The files
    of one delivery may be out of order, so they do not advance the feed's clock; a tick (a heartbeat row) written
    after them does. A file added by an external producer counts as a separate delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_name: str,
        batch_bytes: int = BATCH_BYTES,
    ) -> None:
        self.spark, self._folder = spark, f"{folder}/rows"
        filesystem, path = resolve_path(spark, self._folder)
        filesystem.mkdirs(path)
        reader = spark.readStream.schema(
            f"{SCHEMAS[table_name]}, {CLOCK_COLUMN} timestamp"
        )
        self._files = reader.option("maxBytesPerTrigger", batch_bytes).parquet(
            self._folder
        )

    def deliver(self, df: DataFrame) -> None:
        """Append `df` to the feed as Parquet files. Missing columns are read as null.

        Payloads are expensive to parse, so they are written in small row groups, which lets even a few files be split
        across all cores.
        """
        options = (
            {"parquet.block.row.count.limit": 2_000}
            if _PAYLOAD_COLUMNS & set(df.columns)
            else {}
        )
        writer = (
            df.withColumn(CLOCK_COLUMN, F.lit(EPOCH))
            .write.mode("append")
            .options(**options)
        )
        _, max_completion_time = run_concurrently(
            self.spark,
            lambda: writer.parquet(self._folder),
            lambda: "completed_datetime" in df.columns
            and get_max_timestamp(
                df.select(_validated_completion_time()), CLOCK_COLUMN
            ),
        )
        if max_completion_time:
            self.advance_clock(max_completion_time)

    def advance_clock(self, timestamp: datetime) -> None:
        """Signal that every report completed before `timestamp` has arrived, so that an idle feed's windows close."""
        if as_utc(timestamp) > EPOCH:
            tick_df = self.spark.range(1, numPartitions=1).select(
                F.lit(as_utc(timestamp)).alias(CLOCK_COLUMN)
            )
            tick_df.write.mode("append").parquet(self._folder)

    def stream(self) -> DataFrame:
        return self._files.where(
            F.isnull(CLOCK_COLUMN) | (F.col(CLOCK_COLUMN) == EPOCH)
        ).drop(CLOCK_COLUMN)

    def clock(self) -> DataFrame:
        """Return the stream of timestamps up to which reports are known to have arrived."""
        return self._files.select(
            F.coalesce(CLOCK_COLUMN, _validated_completion_time()).alias(CLOCK_COLUMN)
        ).where(F.col(CLOCK_COLUMN) > EPOCH)

    def watermarked(
        self, df: DataFrame, event_time_column: str, delay: timedelta
    ) -> DataFrame:
        """Set the event time of a report stream to `event_time_column`, with a watermark `delay` behind the feed's clock.

        Reports arrive in `completed_datetime` order, so only that column bounds what can still arrive. A watermark
        based on submission times would jump ahead on one bad timestamp and drop on-time reports. Rows are packed into
        a struct across the watermark, which keeps later filters from being pushed below it and dropping the clock ticks.
        """
        packed_df = union_all(
            df.select(F.lit(EPOCH).alias(CLOCK_COLUMN), F.struct("*").alias("row")),
            self.clock(),
        )
        watermarked_df = packed_df.withWatermark(
            CLOCK_COLUMN, f"{delay // timedelta(milliseconds=1)} milliseconds"
        )
        unpacked_df = watermarked_df.select(F.inline(F.array_compact(F.array("row"))))
        return unpacked_df.withMetadata(
            event_time_column, watermarked_df.schema[CLOCK_COLUMN].metadata
        )


def start(
    spark: SparkSession, writer: DataStreamWriter, **trigger_options: str | bool
) -> StreamingQuery:
    """Start a query from its checkpoint. State is kept in RocksDB unless the session configures another provider."""
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in _STATE_SETTINGS.items()
    }
    with overridden(
        spark,
        (
            settings
            if settings[_STATE_STORE_PROVIDER_KEY]
            == _STATE_SETTINGS[_STATE_STORE_PROVIDER_KEY]
            else {}
        ),
    ):
        return writer.trigger(**trigger_options).start()


def run_available_batches(
    spark: SparkSession, writers: Sequence[DataStreamWriter], flush: bool = True
) -> list[StreamingQuery]:
    """Start queries from their checkpoints, process all available data, and stop them.

    Without `flush`, windows closed by the last batch are written by the next run instead of by an extra no-data batch.
    """
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": str(flush).lower()}
    queries = []
    try:
        with overridden(spark, settings):
            queries.extend(
                start(spark, writer, availableNow=True) for writer in writers
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return queries


def replay(
    df: DataFrame,
    arrival_column: str,
    feed: Feed,
    writers: Sequence[DataStreamWriter],
    num_deliveries: int,
    close_at: datetime | None = None,
) -> None:
    """Replay a stored table through streaming jobs in `arrival_column` order, in deliveries of similar size.

    The jobs are stopped after each delivery and restarted from their checkpoints. With `close_at`, the feed's clock
    is advanced to that time at the end; without it, any open windows are left for a live run to close.
    """
    if num_deliveries < 1:
        raise ValueError("a replay needs at least one delivery")
    arrival_time = F.col(arrival_column)
    quantiles = [i / num_deliveries for i in range(num_deliveries)]
    quantile_seconds = df.agg(
        F.percentile_approx(F.unix_seconds(arrival_time), quantiles, 100)
    ).first()[0] or [0]
    boundaries = [
        EPOCH + timedelta(seconds=seconds) for seconds in quantile_seconds[1:]
    ]
    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        within_upper_bound = arrival_time <= upper_bound if upper_bound else F.lit(True)
        feed.deliver(
            df.where(
                (arrival_time > lower_bound) & within_upper_bound
                if lower_bound
                else arrival_time.isNull() | within_upper_bound
            )
        )
        should_close = close_at is not None and upper_bound is None
        if should_close:
            feed.advance_clock(close_at)
        run_available_batches(feed.spark, writers, flush=should_close)
