"""Extract builds from pages fetched from the download server. Links are resolved by joining within a fetch run."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import (
    empty_to_null,
    literal_pattern,
    null_to_empty,
    parse_unsigned_int,
)
from crashlens.functions.times import as_utc
from crashlens.plans.ranking import deduplicate_by_key
from crashlens.plans.running import with_row_numbers

# Platforms whose builds are recorded, using the download server's names.
NIGHTLY_PLATFORMS = ("linux-i686", "linux-x86_64", "mac", "mac64", "win32")
RELEASE_PLATFORMS = ("linux", "linux64", "macosx", "macosx64", "win32", "android")
NIGHTLY_KEY = ("product", "version", "platform", "build_id")

_CHANGESET_COLUMNS = ("platform_changeset", "app_changeset_1", "app_changeset_2")


def _alternation_pattern(names: Sequence[str]) -> str:
    return "|".join(map(literal_pattern, names))


def _extract_links(listings: DataFrame, pattern: str, *group_names: str) -> DataFrame:
    """Extract links that fully match `pattern`, with capture groups as columns and `file_path` set to the target."""
    pattern = rf"\A{pattern}\z"
    hrefs = F.array_distinct(F.regexp_extract_all("body", F.lit('href="([^"]*)"'), 1))
    columns = {
        name: F.regexp_extract("link", pattern, group_index)
        for group_index, name in enumerate(group_names, 1)
    }
    links = listings.withColumn("link", F.explode(hrefs)).where(
        F.col("link").rlike(pattern)
    )
    return links.withColumns(
        {**columns, "file_path": F.concat("file_path", "link")}
    ).drop("body", "fetched_at")


def _join_linked_files(
    links: DataFrame, files: DataFrame, how: str = "inner"
) -> DataFrame:
    return links.join(files, ["run_id", "file_path"], how)


def _filter_by_suffix(files: DataFrame, suffix: str) -> DataFrame:
    return files.where(F.col("file_path").endswith(suffix))


def parse_nightly_files(
    files: DataFrame, platforms: Sequence[str] = NIGHTLY_PLATFORMS
) -> DataFrame:
    """Parse each build file linked from a nightly listing, setting `problem` if it is missing or unreadable."""
    listings = _filter_by_suffix(files, "/").where(
        F.col("file_path").contains("/nightly/")
    )
    links = _extract_links(
        listings,
        rf"([^-]+)-([^-]+)\.en-US\.({_alternation_pattern(platforms)})\.txt",
        "product",
        "version",
        "platform",
    )
    linked_files = _join_linked_files(links, _filter_by_suffix(files, ".txt"), "left")
    words = F.col("words")

    def extract_changeset(index: int) -> Column:
        return null_to_empty(F.substring_index(F.get(words, index), "/", -1))

    problem = F.when(F.isnull("fetched_at"), "missing file").when(
        F.isnull("build_id"), "unreadable file"
    )
    return (
        linked_files.withColumn("words", F.regexp_extract_all("body", F.lit(r"\S+"), 0))
        .withColumns(
            {
                name: extract_changeset(index)
                for index, name in enumerate(_CHANGESET_COLUMNS, 1)
            }
        )
        .withColumn("build_id", parse_unsigned_int(F.get(words, 0)))
        .withColumn("problem", problem)
        .drop("body", "words")
    )


def nightly_builds(parsed_files: DataFrame) -> DataFrame:
    """Deduplicate the valid rows from `parse_nightly_files`, keeping the earliest fetch of each build."""
    earliest = deduplicate_by_key(
        parsed_files.where("problem IS NULL"),
        NIGHTLY_KEY,
        ["fetched_at", "run_id", "file_path", "link"],
    )
    return earliest.selectExpr(
        *NIGHTLY_KEY,
        *_CHANGESET_COLUMNS,
        "link AS file_name",
        "fetched_at AS first_fetched",
    )


def get_recent_builds(
    builds: DataFrame, as_of: datetime, period: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return nightly builds first fetched in the `period` ending at `as_of`, ranked newest first per product."""
    recent = builds.where(
        F.col("first_fetched").between(as_utc(as_of) - period, as_utc(as_of))
    )
    projected = recent.select(*NIGHTLY_KEY, "platform_changeset", "first_fetched")
    return with_row_numbers(
        projected,
        ["product"],
        [F.desc("first_fetched"), *NIGHTLY_KEY[1:]],
        "list_position",
    )


def release_builds(
    files: DataFrame, platforms: Sequence[str] = RELEASE_PLATFORMS
) -> DataFrame:
    """Return the distinct builds in each release candidate's latest build folder. 6.0b3 is beta 3 of version 6.0."""
    files = files.where(F.col("file_path").contains("/candidates/"))
    folder = empty_to_null(F.regexp_extract("file_path", r"\A([^/]+)/candidates/\z", 1))
    root_listings = (
        _filter_by_suffix(files, "/candidates/")
        .withColumn("folder", folder)
        .where("folder IS NOT NULL")
    )
    candidates = _join_linked_files(
        _extract_links(
            root_listings, "([0-9.]+)(?:b([0-9]{1,9}))?-candidates/", "version", "beta"
        ),
        _filter_by_suffix(files, "-candidates/"),
    )
    attempts = _extract_links(
        candidates.withColumn("candidate", F.col("file_path")),
        "build0*([0-9]+)/",
        "attempt",
    )
    latest_attempts = deduplicate_by_key(
        attempts,
        ["run_id", "candidate"],
        [F.length("attempt").desc(), F.desc("attempt"), "link"],
    )
    info_links = _extract_links(
        _join_linked_files(latest_attempts, _filter_by_suffix(files, "/")),
        rf"({_alternation_pattern(platforms)})_info\.txt",
        "platform",
    )
    builds = _join_linked_files(
        info_links, _filter_by_suffix(files, "_info.txt")
    ).select(
        "folder",
        "version",
        F.when(F.col("beta") == "", "Release").otherwise("Beta").alias("build_type"),
        F.col("beta").try_cast("int").alias("beta_number"),
        "platform",
        parse_unsigned_int(F.regexp_extract("body", r"\A\s*buildID=(\S+)", 1)).alias(
            "build_id"
        ),
    )
    return builds.where("build_id IS NOT NULL").distinct()
