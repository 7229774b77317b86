"""Helpers built on the Hadoop FileSystem API, so that HDFS, object stores and local disks behave consistently."""

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and fully qualified Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def read_json_file(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read a JSON object from a small file. Return an empty dict if the file is missing or partially written."""
    filesystem, path = resolve_path(spark, location)
    if not filesystem.exists(path):
        return {}
    stream = filesystem.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def write_json_file(
    spark: SparkSession, location: str, content: dict[str, Any]
) -> None:
    filesystem, path = resolve_path(spark, location)
    stream = filesystem.create(path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def is_same_location(spark: SparkSession, location: str, other_location: str) -> bool:
    return resolve_path(spark, location)[1].equals(
        resolve_path(spark, other_location)[1]
    )


def glob_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the names in a directory that match a glob pattern, or an empty list if the directory is missing."""
    filesystem, glob_path = resolve_path(spark, f"{directory}/{pattern}")
    return [
        status.getPath().getName() for status in filesystem.globStatus(glob_path) or ()
    ]


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the full paths under a directory that match a glob pattern, which may span several levels."""
    filesystem, glob_path = resolve_path(spark, f"{directory}/{pattern}")
    return [
        status.getPath().toString() for status in filesystem.globStatus(glob_path) or ()
    ]


def find_data_file(spark: SparkSession, location: str) -> str | None:
    """Return the name of any data file directly in a directory, or of the file itself if `location` is a file."""
    filesystem, path = resolve_path(spark, location)
    statuses = filesystem.listStatus(path) if filesystem.exists(path) else ()
    filenames = (status.getPath().getName() for status in statuses if status.isFile())
    return next(
        (filename for filename in filenames if not filename.startswith(("_", "."))),
        None,
    )


def get_folder_stats(spark: SparkSession, directory: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of a directory."""
    filesystem, path = resolve_path(spark, directory)
    summary = filesystem.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()
