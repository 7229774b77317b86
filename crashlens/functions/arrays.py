"""Small aids for array and map expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute `value` once per row however often `use` mentions it.

    An expression mentioned inside an array lambda is otherwise evaluated again for every element.
    """
    return F.transform(F.array(value), use)[0]


def first_position(values: Column, wanted: Column | str | bool) -> Column:
    """The place of the first `wanted` element, counted from 1; null if there is none."""
    return F.nullifzero(F.array_position(values, wanted)).cast("int")


def distinct_structs(values: Column) -> Column:
    """Drop repeats by sorting. On structs, `array_distinct` compares every pair."""
    return bind_once(
        F.sort_array(values),
        lambda ordered: F.filter(
            ordered, lambda value, at: ~value.eqNullSafe(F.get(ordered, at - 1))
        ),
    )


def lookup_value(table: Mapping[str, str | None], key: Column) -> Column:
    """The value of `key` in a small table of settings, else null."""
    if not table:
        return F.lit(None).cast("string")
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in table.items() for part in entry)), key
    )
