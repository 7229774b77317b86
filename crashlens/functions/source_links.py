"""Links from stack frames to source code.

Symbol files identify version-controlled sources as type:server/repo:file:revision. `parts` is a path split on colons.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.text import null_to_empty, replace_all

_PLACEHOLDERS = ("{repo}", "{file}", "{revision}", "{line}")


def source_server(parts: Column) -> Column:
    """Return type:server, or null for a plain file path."""
    server = F.concat_ws(
        ":", F.get(parts, 0), F.substring_index(F.get(parts, 1), "/", 1)
    )
    return F.when(F.array_size(parts) == 4, server)


def source_file(path: Column, parts: Column) -> Column:
    return F.when(F.array_size(parts) == 4, F.get(parts, 2)).otherwise(
        F.substring_index(path, "/", -1)
    )


def template_to_format_string(template: Column) -> Column:
    """Convert a link template to a printf format string.

    Formatting is done in a single pass, so values that look like placeholders are not substituted again.
    """
    return replace_all(
        template,
        {"%": "%%"}
        | {name: f"%{position}$s" for position, name in enumerate(_PLACEHOLDERS, 1)},
    )


def source_link(format_string: Column, parts: Column, line: Column) -> Column:
    repo = F.get(F.split(F.get(parts, 1), "/", 2), 1)
    return F.printf(
        format_string,
        *map(null_to_empty, (repo, F.get(parts, 2), F.get(parts, 3), line)),
    )
