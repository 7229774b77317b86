"""Cleaning and matching of client-supplied text."""

import re
import string
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip(text: Column | str) -> Column:
    """Trim ASCII whitespace; Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def has_content(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character, or false for null input."""
    return null_to_empty(text).rlike(r"\S")


def parse_unsigned_int(text: Column, max_digits: int = 18) -> Column:
    """Parse a string of 1 to `max_digits` ASCII digits as a bigint, returning null for any other input."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def replace_all(text: Column, replacements: dict[str, Column | str]) -> Column:
    """Replace each literal key with its value, in the order given."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def literal_pattern(text: str) -> str:
    """Escape the text so that it matches literally in a regular expression."""
    return re.sub(f"[{re.escape(string.punctuation)}]", r"\\\g<0>", text)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))
