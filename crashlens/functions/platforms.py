"""Canonical names of operating systems and release channels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.text import empty_to_null, strip

# LIKE patterns mapped to canonical names.
OS_FAMILY_PATTERNS = {"windows%": "Windows", "mac%": "Mac OS X", "linux%": "Linux"}
CHANNEL_PATTERNS = {"beta": "Beta", "aurora": "Aurora", "nightly%": "Nightly"}

# The three main platforms, keyed by column prefix: the names reported by the stack walker, and the OS family names.
REPORTED_OS_NAMES = {"win": "Windows NT", "mac": "Mac OS X", "linux": "Linux"}
OS_FAMILIES = {"win": "Windows", "mac": "Mac OS X", "linux": "Linux"}
PLATFORM_COUNT_COLUMNS = ("win_count", "mac_count", "linux_count")

_LINUX_KERNEL_PATTERN = r"(?s)\A0\.0\.0 [Ll]inux.((?>[0-9.]+[0-9]))"
_LINUX_ARCHITECTURES = "i586|i686|sun4u|i86pc|x86_64"


def canonical_name(
    name: Column, patterns: Mapping[str, str], default: Column | str | None = None
) -> Column:
    """Return the canonical name for the first matching LIKE pattern (case-insensitive), or `default`."""
    matches = [
        F.when(name.ilike(pattern), canonical)
        for pattern, canonical in patterns.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def os_family(os_name: Column, default: Column | str | None = None) -> Column:
    return canonical_name(os_name, OS_FAMILY_PATTERNS, default)


def channel(release_channel: Column) -> Column:
    return canonical_name(release_channel, CHANNEL_PATTERNS, "Release")


def is_development_channel(release_channel: Column) -> Column:
    """Return whether the channel equals nightly or aurora (case-insensitive), or null for null input."""
    return F.lower(release_channel).isin("nightly", "aurora")


def normalize_os_columns() -> dict[str, Column]:
    """Return trimmed `os_name` and `os_version` expressions, reducing Linux versions to kernel and architecture."""
    name = strip("os_name")
    version = strip("os_version")
    kernel = empty_to_null(F.regexp_extract(version, _LINUX_KERNEL_PATTERN, 1))
    architecture = empty_to_null(
        F.regexp_extract(
            version, f"{_LINUX_KERNEL_PATTERN}.*({_LINUX_ARCHITECTURES})", 2
        )
    )
    linux_version = F.coalesce(
        F.concat(kernel, F.lit(" "), F.coalesce(architecture, F.lit("?arch?"))),
        F.lit(""),
    )
    return {
        "os_name": name,
        "os_version": F.when(
            (name == "Linux") & version.isNotNull(), linux_version
        ).otherwise(version),
    }


def platform_counts(
    column: str = "os_name", os_names: Mapping[str, str] = REPORTED_OS_NAMES
) -> list[Column]:
    """Return aggregate expressions for `win_count`, `mac_count` and `linux_count`."""
    return [
        F.count_if(F.col(column) == name).alias(f"{prefix}_count")
        for prefix, name in os_names.items()
    ]


def dominant_platform(os_names: Mapping[str, str]) -> Column:
    """Return the name of the platform with the highest count, breaking ties by the order of `os_names`."""
    max_count = F.greatest(*PLATFORM_COUNT_COLUMNS)
    return F.coalesce(
        *(
            F.when(F.col(f"{prefix}_count") == max_count, name)
            for prefix, name in os_names.items()
        )
    )
