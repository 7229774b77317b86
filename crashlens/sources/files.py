"""Readers for data delivered as raw files. Each returns the same columns as the corresponding input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.text import empty_to_null, null_to_empty
from crashlens.plans.ranking import deduplicate_by_key
from crashlens.sources.trees import open_file_tree

# Correlation reports are either under product=P/version=V/report=R/ or named 20240401_P_V-R.txt, optionally with .gz.
_REPORT_FOLDER_PATTERN = "/product=([^/]*)/version=([^/]*)/report=([^/]*)/[^/]*$"
_REPORT_FILE_PATTERN = (
    r"/[0-9]{8}_([^/_]+)_([^/]+)-((?:interesting|core)-[a-z-]+)\.txt(?:\.gz)?$"
)


def read_raw_crash_files(
    spark: SparkSession, root_dir: str, store: str = "primary"
) -> DataFrame:
    """Left join each ID.json under `root_dir` to its largest ID.dump. File contents are not shuffled, only paths."""
    tree = open_file_tree(spark, root_dir, ".json", ".dump")
    files_df = tree.files().withColumn(
        "uuid", F.regexp_extract("path", r"([^/]*)\.[a-z]+$", 1)
    )
    dump_files_df = deduplicate_by_key(
        files_df.where(F.col("path").endswith(".dump")),
        ["uuid"],
        [F.desc("length"), "path"],
    )
    json_files_df = files_df.where(F.col("path").endswith(".json"))
    joined_df = json_files_df.join(
        dump_files_df.selectExpr("uuid", "path AS dump_path"), "uuid", "left"
    )
    return tree.with_contents(joined_df, form="path", dump="dump_path").select(
        F.xxhash64("path").alias("receipt_id"),
        "uuid",
        F.lit(store).alias("store"),
        F.col("modified").alias("received_at"),
        F.col("form").cast("string").alias("meta_json"),
        "dump",
    )


def read_processed_files(spark: SparkSession, root_dir: str) -> DataFrame:
    """Recursively read the .json and .jsonz documents under `root_dir`."""
    tree = open_file_tree(spark, root_dir, ".json", ".jsonz")
    return tree.with_contents(
        tree.files().selectExpr("path AS file_path"), body="file_path"
    )


def read_bug_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the bug tracker's multiline CSV with a header. `fetched_at` falls back to the file modification time."""
    raw_df = spark.read.options(header=True, multiLine=True, escape='"').csv(str(path))
    fetched_at = (
        F.col("fetched_at").try_cast("timestamp")
        if "fetched_at" in raw_df.columns
        else F.lit(None)
    )
    return raw_df.select(
        F.col("bug_id").try_cast("bigint").alias("bug_id"),
        F.coalesce(fetched_at, "_metadata.file_modification_time").alias("fetched_at"),
        *(
            null_to_empty(name).alias(name)
            for name in ("bug_status", "resolution", "short_desc", "cf_crash_signature")
        ),
    ).where("bug_id IS NOT NULL")


def read_correlation_lines(spark: SparkSession, root_dir: str) -> DataFrame:
    """Recursively read plain or gzipped correlation reports as lines, with each line's position in its file."""
    decoded_path = F.try_url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))

    def extract_path_field(group: int) -> Column:
        escaped_value = F.nullif(
            F.regexp_extract(decoded_path, _REPORT_FOLDER_PATTERN, group),
            F.lit("__HIVE_DEFAULT_PARTITION__"),
        )
        partition_value = empty_to_null(
            F.try_url_decode(F.try_url_decode(escaped_value))
        )
        return F.coalesce(
            partition_value, F.regexp_extract(decoded_path, _REPORT_FILE_PATTERN, group)
        )

    lines_df = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{txt,txt.gz}"
    ).text(str(root_dir))
    return lines_df.select(
        F.col("value").alias("line_text"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    ).withColumns(
        {
            name: extract_path_field(group)
            for group, name in enumerate(("product", "version", "report"), 1)
        }
    )
