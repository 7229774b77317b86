"""Partitioned text, delimited and JSON exports for users and downstream systems."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.plans.actions import run_concurrently
from crashlens.sources.filesystem import find_data_file, exists

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_NAME_LENGTH = 120


@dataclass(frozen=True)
class ExportLayout:
    """Partitioning, sort order and save mode of an export.

    Output is partitioned by the `folders` columns. Within a partition, rows are sorted by `order` when the part files
    are read in name order. `one_file` writes a single file per partition, which suits results of small, bounded size.
    By default, a write overwrites the whole export. `keep_others` overwrites only the partitions being written
    (dynamic partition overwrite), and `append` keeps all existing data.
    """

    folders: Sequence[str] = ()
    order: Sequence[str] = ()
    one_file: bool = False
    keep_others: bool = False
    append: bool = False

    def writer(self, df: DataFrame, columns: Sequence[Column | str]) -> DataFrameWriter:
        if self.one_file:
            df = df.repartition(*self.folders)
        elif self.order:
            df = df.repartitionByRange(*self.folders, *self.order)
        elif self.folders:
            df = df.hint("rebalance", *self.folders)
        if self.order:
            df = df.sortWithinPartitions(*self.folders, *self.order)
        mode = "append" if self.append else "overwrite"
        writer = (
            df.select(*self.folders, *columns)
            .write.mode(mode)
            .partitionBy(*self.folders)
        )
        return writer.option(
            "partitionOverwriteMode", "dynamic" if self.keep_others else "static"
        )


DEFAULT_LAYOUT = ExportLayout()


def by_day(
    path: str, day: date | None, folders: Sequence[str] = (), order: Sequence[str] = ()
) -> tuple[str, ExportLayout]:
    """Return the path and layout for an export partitioned by `report_date` that leaves other dates untouched.

    If `day` is given, its partition is fully overwritten, even when there are no rows to write.
    """
    if day:
        return f"{path}/report_date={day}", ExportLayout(folders, order)
    return path, ExportLayout(["report_date", *folders], order, keep_others=True)


@contextmanager
def replacing(spark: SparkSession, folders: Iterable[str]) -> Iterator[None]:
    """On exit, truncate any of the given export directories that were not rewritten inside the block."""
    existing_files = {
        directory: filename
        for directory in folders
        if (filename := find_data_file(spark, directory))
    }
    yield
    empty_df = spark.range(0).selectExpr("id", "'' AS line")
    stale_dirs = (
        directory
        for directory, filename in existing_files.items()
        if exists(spark, f"{directory}/{filename}")
    )
    options = {
        "mode": "overwrite",
        "partitionBy": "id",
        "partitionOverwriteMode": "static",
    }
    run_concurrently(
        spark,
        *(
            partial(empty_df.write.save, directory, "text", **options)
            for directory in stale_dirs
        ),
    )


def encode_folder_name(value: str) -> Column:
    """URL-encode a client-supplied value as a portable directory name, truncating it with an MD5 suffix if too long."""
    encoded = F.url_encode(value)
    truncated = F.concat(
        encoded.substr(1, _MAX_NAME_LENGTH - 33), F.lit("~"), F.md5(value)
    )
    return F.when(F.length(encoded) > _MAX_NAME_LENGTH, truncated).otherwise(encoded)


def write_text(
    df: DataFrame,
    line_col: Column | str,
    path: str,
    layout: ExportLayout = DEFAULT_LAYOUT,
) -> None:
    layout.writer(df, [line_col]).text(path)


def write_delimited(
    df: DataFrame,
    path: str,
    layout: ExportLayout = DEFAULT_LAYOUT,
    columns: Sequence[str] = (),
    **options: str | bool,
) -> None:
    """Write `columns` as CSV with a header, defaulting to all non-partition columns."""
    columns = columns or [name for name in df.columns if name not in layout.folders]
    writer = layout.writer(df, [F.col(f"`{name}`") for name in columns])
    writer.options(**(_CSV_OPTIONS | _PRESERVE_WHITESPACE_OPTIONS | options)).csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, **options: str | bool
) -> DataFrame:
    """Read CSV files written by `write_delimited`."""
    return (
        spark.read.schema(schema)
        .options(**(_CSV_OPTIONS | options), multiLine=True)
        .csv(path)
    )


def write_json(df: DataFrame, path: str, layout: ExportLayout = DEFAULT_LAYOUT) -> None:
    """Write gzipped JSON Lines with explicit nulls and UTC timestamps."""
    columns = [
        name
        for name in df.columns
        if name != "report_date" and name not in layout.folders
    ]
    options = {
        "ignoreNullFields": False,
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    layout.writer(df, columns).options(**options).json(path, compression="gzip")
