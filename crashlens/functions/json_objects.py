"""Strict parsing of JSON objects.

Plain `from_json` ignores trailing content after the first value and reformats numbers, so that 1709545987.10
becomes 1.7095459871E9. Both are problems for client-supplied forms.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from crashlens.functions.arrays import bind_once

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# A quote directly after a word character cannot be an opening or escaped quote, so it closes a key.
_NUMBER_AFTER_KEY_PATTERN = rf'"(?<=\w")\s*:\s*({_NUMBER_PATTERN})(?=\s*[,}}])'
_END_MARK = "_end_of_text"
_END_SECRET = secrets.token_hex(16)


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse the given fields into a struct of strings, returning null unless `text` is exactly one JSON object.

    Numbers keep their original formatting, JSON null is treated as missing, and duplicate keys take the last value.
    """
    schema = ArrayType(
        StructType([StructField(name, StringType()) for name in (*fields, _END_MARK)])
    )
    with_quoted_numbers = F.regexp_replace(text, _NUMBER_AFTER_KEY_PATTERN, '":"$1"')
    # The sentinel is the array's second element only if the input is a single value with no trailing content. Input
    # cannot forge the sentinel because its value is generated randomly for each application.
    with_sentinel = F.concat(
        F.lit("["), with_quoted_numbers, F.lit(f',{{"{_END_MARK}":"{_END_SECRET}"}}]')
    )
    return bind_once(
        F.from_json(with_sentinel, schema, STRICT_JSON_OPTIONS),
        lambda values: F.when(
            (F.get(values, 1)[_END_MARK] == _END_SECRET) & (F.size(values) == 2),
            F.get(values, 0),
        ),
    )
