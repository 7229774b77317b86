"""Build the OS and URL dimension tables from crash reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.platforms import normalize_os_columns, os_family
from crashlens.functions.urls import cleaned_url, url_domain


def _get_distinct_os_versions(reports: DataFrame) -> DataFrame:
    """Return the distinct raw OS name and version pairs. Cardinality is low, so deduplicate before parsing."""
    return (
        reports.where("os_name IS NOT NULL").select("os_name", "os_version").distinct()
    )


def os_dimension(reports: DataFrame) -> DataFrame:
    """Return the distinct normalized (`os_name`, `os_version`) pairs."""
    return (
        _get_distinct_os_versions(reports)
        .withColumns(normalize_os_columns())
        .distinct()
    )


def os_versions(reports: DataFrame) -> DataFrame:
    """Return the distinct major and minor versions of each known OS family. Values >= 1000 are treated as missing."""

    def extract_version_part(pattern: str) -> Column:
        value = F.regexp_extract("os_version", pattern, 1).try_cast("int")
        return F.when(value < 1000, value)

    major = extract_version_part(r"\A([0-9]+)")
    minor = extract_version_part(r"\A[0-9]+\.([0-9]+)")
    versions = _get_distinct_os_versions(reports).select(
        os_family(F.col("os_name")).alias("os_family"),
        F.zeroifnull(major).alias("major_version"),
        F.zeroifnull(F.when(major.isNotNull(), minor)).alias("minor_version"),
    )
    return versions.where("os_family IS NOT NULL").distinct()


def url_dimension(reports: DataFrame) -> DataFrame:
    """Return each distinct cleaned `url` with its `url_domain` and `crash_count`."""
    counts = reports.groupBy(cleaned_url("url").alias("url")).agg(
        F.count("*").alias("crash_count")
    )
    return counts.where("url IS NOT NULL").select(
        "url", url_domain("url").alias("url_domain"), "crash_count"
    )
