"""Distributed listing and reading of directory trees with very many small files.

Spark's built-in readers first collect every path on the driver. Here each level of a tree is a DataFrame whose folders
are listed on the executors, so the driver holds only the root path, and files can be joined or filtered by name before
any is read.

Executors access the tree through Arrow, which takes its credentials from their environment. Locations that only Hadoop
supports, such as s3a://, fall back to Spark's reader, with Spark's configuration and driver-side listing.
"""

from collections.abc import Iterator, Sequence

import pyarrow
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashlens.plans.projection import union_all
from crashlens.plans.scratch import lasting_result, materialize
from crashlens.sources.filesystem import resolve_path
from crashlens.sources.inputs import create_string_df

ARROW_SCHEMES = ("file", "hdfs", "s3", "gs")

_LISTING_SCHEMA = "path string, is_folder boolean, length bigint, modified timestamp"
_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 * 2**20


class ExecutorFileTree:
    """A directory tree listed and read on the executors. Names starting with a dot or an underscore are skipped."""

    def __init__(
        self,
        spark: SparkSession,
        filesystem: fs.FileSystem,
        root: str,
        suffixes: Sequence[str],
    ) -> None:
        self._spark = spark
        self._filesystem = filesystem
        self._root = root
        self._suffixes = tuple(suffixes)

    def _spread(self, df: DataFrame, column: str) -> DataFrame:
        """Repartition to a fixed count. Path rows are small but costly to process, so AQE must not coalesce them."""
        return df.repartition(
            int(self._spark.conf.get("spark.sql.shuffle.partitions")), column
        )

    def files(self) -> DataFrame:
        """Return `path`, `length` and `modified` for every file with a matching suffix, including empty files."""
        filesystem = self._filesystem
        suffixes = self._suffixes
        schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))

        def list_folders(
            batches: Iterator[pyarrow.RecordBatch],
        ) -> Iterator[pyarrow.RecordBatch]:
            for folder in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                entries = [
                    (entry.path, not entry.is_file, entry.size, entry.mtime)
                    for entry in filesystem.get_file_info(fs.FileSelector(folder))
                    if entry.type == fs.FileType.Directory
                    or (entry.is_file and entry.path.endswith(suffixes))
                    if not entry.base_name.startswith((".", "_"))
                ]
                for offset in range(0, len(entries), _ROWS_PER_BATCH):
                    columns = zip(
                        *entries[offset : offset + _ROWS_PER_BATCH], strict=True
                    )
                    yield pyarrow.record_batch(list(columns), schema=schema)

        with lasting_result(self._spark) as persist_result:
            level_dfs, folders_df = [], create_string_df(
                self._spark, "path", [self._root]
            )
            while not level_dfs or not folders_df.isEmpty():
                level_dfs.append(
                    materialize(
                        self._spread(folders_df, "path").mapInArrow(
                            list_folders, _LISTING_SCHEMA
                        )
                    )
                )
                folders_df = level_dfs[-1].where("is_folder")
            return persist_result(
                union_all(*level_dfs).where("NOT is_folder").drop("is_folder")
            )

    def with_contents(self, df: DataFrame, **path_columns: str) -> DataFrame:
        """Add a binary column per keyword with the contents of the file in its path column. Null paths yield null."""
        filesystem = self._filesystem

        def read_bytes(path: str | None) -> bytes | None:
            if path is None:
                return None
            with filesystem.open_input_stream(path, compression=None) as stream:
                return stream.read()

        def read_files(
            batches: Iterator[pyarrow.RecordBatch],
        ) -> Iterator[pyarrow.RecordBatch]:
            for batch in batches:
                buffer, buffered_bytes = [], 0
                for end, row_paths in enumerate(
                    zip(
                        *(batch[name].to_pylist() for name in path_columns.values()),
                        strict=True,
                    ),
                    1,
                ):
                    buffer.append([read_bytes(path) for path in row_paths])
                    buffered_bytes += sum(len(content or b"") for content in buffer[-1])
                    if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                        content_arrays = [
                            pyarrow.array(column, pyarrow.binary())
                            for column in zip(*buffer, strict=True)
                        ]
                        input_slice = batch.slice(end - len(buffer), len(buffer))
                        yield pyarrow.record_batch(
                            [*input_slice.columns, *content_arrays],
                            [*batch.column_names, *path_columns],
                        )
                        buffer, buffered_bytes = [], 0

        schema = df.withColumns(
            {name: F.lit(None).cast("binary") for name in path_columns}
        ).schema
        return self._spread(df, next(iter(path_columns.values()))).mapInArrow(
            read_files, schema
        )


class HadoopFileTree:
    """The `ExecutorFileTree` interface backed by Spark's reader, which lists empty files but returns no rows for them."""

    def __init__(self, spark: SparkSession, root: str, suffixes: Sequence[str]) -> None:
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": f"*{{{','.join(suffixes)}}}",
        }
        self._spark = spark
        self._reader = spark.read.format("binaryFile").options(**options).load(root)
        self._filled = self._plain(
            self._reader.withColumn("path", F.col("_metadata.file_path"))
        )

    @staticmethod
    def _plain(df: DataFrame) -> DataFrame:
        return df.withColumn("path", F.regexp_replace("path", "^file:/+", "file:/"))

    def files(self) -> DataFrame:
        jvm = self._spark._jvm
        paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._reader._jdf.inputFiles()
        )
        paths_dataset = self._spark._jsparkSession.createDataset(
            paths, jvm.org.apache.spark.sql.Encoders.STRING()
        )
        metadata_df = self._plain(
            DataFrame(paths_dataset.toDF(), self._spark).toDF("path")
        ).join(self._filled, "path", "left")
        return metadata_df.selectExpr(
            "path",
            "nvl(length, 0) AS length",
            "nvl(modificationTime, now()) AS modified",
        )

    def with_contents(self, df: DataFrame, **path_columns: str) -> DataFrame:
        for content_column, path_column in path_columns.items():
            contents_df = self._filled.select(
                F.col("path").alias(path_column), F.col("content").alias(content_column)
            )
            content_or_empty = F.coalesce(
                content_column, F.when(F.isnotnull(path_column), F.lit(b""))
            )
            df = df.join(contents_df, path_column, "left").withColumn(
                content_column, content_or_empty
            )
        return df


def open_file_tree(
    spark: SparkSession, folder: str, *suffixes: str
) -> ExecutorFileTree | HadoopFileTree:
    uri = (
        str(folder)
        if "://" in str(folder)
        else resolve_path(spark, str(folder))[1].toUri().toASCIIString()
    )
    if uri.partition(":")[0] in ARROW_SCHEMES:
        return ExecutorFileTree(spark, *fs.FileSystem.from_uri(uri), suffixes)
    return HadoopFileTree(spark, str(folder), suffixes)
