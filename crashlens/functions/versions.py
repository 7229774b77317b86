"""Sorting and classification of version strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.arrays import bind_once
from crashlens.functions.text import empty_to_null

_PART_PATTERN = r"([0-9]*+)([A-Za-z]*+)([0-9]*+)([A-Za-z]*+)"
_ANY_PART_PATTERN = rf"(?:\*|[0-9]+\+|{_PART_PATTERN})"
_VALID_VERSION_PATTERN = (
    rf"\A(?!.*[0-9]{{19}}){_ANY_PART_PATTERN}(?:\.{_ANY_PART_PATTERN})*+\z"
)
_NO_LETTERS_SENTINEL = "~"  # Sorts after every letter, so 3.5 comes after 3.5b1.
_WILDCARD_NUMBER = 2**63 - 1


def _part_sort_key(piece: Column) -> Column:
    def extract_number(group: int) -> Column:
        return F.zeroifnull(
            F.regexp_extract(piece, _PART_PATTERN, group).try_cast("bigint")
        )

    def extract_letters(group: int) -> Column:
        return F.coalesce(
            empty_to_null(F.regexp_extract(piece, _PART_PATTERN, group)),
            F.lit(_NO_LETTERS_SENTINEL),
        )

    has_plus_suffix = piece.endswith("+")
    leading_number = extract_number(1)
    return F.struct(
        F.when(piece == "*", _WILDCARD_NUMBER)
        .when(has_plus_suffix, leading_number + 1)
        .otherwise(leading_number)
        .alias("number"),
        F.when(has_plus_suffix, "pre").otherwise(extract_letters(2)).alias("tag"),
        extract_number(3).alias("tag_number"),
        extract_letters(4).alias("suffix"),
    )


def version_key(version: Column) -> Column:
    """Build a sort key for release order (3.0pre < 3 = 3.0 < 3.5b1 < 3.5 < 3.10), or null for an invalid version.

    Each dot-separated part has the form number, letters, number, letters; '*' sorts last and 'N+' means N+1 'pre'.
    Versions compare as if padded with infinitely many '.0' parts, so the key contains only the non-zero parts.
    Each entry encodes the part's sign relative to zero and its index. A terminator that sorts between the negative
    and positive entries represents the padding.
    """
    zero_part = F.expr(
        f"named_struct('number', 0L, 'tag', '{_NO_LETTERS_SENTINEL}', 'tag_number', 0L, 'suffix', '{_NO_LETTERS_SENTINEL}')"
    )

    def build_entry(piece: Column, index: Column) -> Column:
        sign = F.when(piece < zero_part, -1).when(piece > zero_part, 1).otherwise(0)
        return F.struct(
            sign.alias("side"), (-sign * index).alias("weight"), piece.alias("piece")
        )

    entries = F.transform(
        F.transform(F.split(version, r"\."), _part_sort_key), build_entry
    )
    key = F.array_append(
        F.filter(entries, lambda entry: entry["side"] != 0),
        build_entry(zero_part, F.lit(0)),
    )
    return F.when(version.rlike(_VALID_VERSION_PATTERN), key)


def major_minor(version: Column) -> Column:
    """Return a sortable [major, minor] array, or null unless the version starts with two dot-separated numbers."""
    numbers = [
        F.regexp_extract(version, r"\A([0-9]+)\.([0-9]+)", group).try_cast(
            "decimal(38,0)"
        )
        for group in (1, 2)
    ]
    return bind_once(
        F.array_compact(F.array(*numbers)), lambda pair: F.when(F.size(pair) == 2, pair)
    )


def release_class(version: Column) -> Column:
    """Classify a version as 'major' (3.6.1), 'development' (4.0b2) or 'milestone' (4.0b2pre); null for other formats."""
    base_pattern = r"\A[0-9]+(\.[0-9]+)++"
    tag_pattern = "[ab][0-9]*"
    return (
        F.when(version.rlike(rf"{base_pattern}\z"), "major")
        .when(version.rlike(rf"{base_pattern}{tag_pattern}\z"), "development")
        .when(version.rlike(rf"{base_pattern}({tag_pattern})?pre\z"), "milestone")
    )
