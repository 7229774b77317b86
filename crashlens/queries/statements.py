"""Loader for the .sql files that define the expected results of the entry points.

A file that starts with `-- uses: a, b` depends on a.sql and b.sql, whose results are available as CTEs a and b.
With `a as t`, the result of a.sql shadows table t in all subsequent dependencies and in the file itself.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return queries keyed by file stem, with dependencies prepended as CTEs, ready to run on the input tables."""
    sql_dirs = (Path(__file__).parent, *extra_dirs)
    sql_files = (
        path for sql_dir in sql_dirs for path in sorted(sql_dir.rglob("*.sql"))
    )
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in sql_files}

    def resolve_ctes(reference: str) -> dict[str, str]:
        name, _, alias = reference.partition(" as ")
        ctes = {}
        for line in _USES_PATTERN.findall(sql_by_name[name]):
            for dependency in line.split(", "):
                ctes |= resolve_ctes(dependency)
        return ctes | {alias or name: _USES_PATTERN.sub("", sql_by_name[name])}

    def build_query(name: str) -> str:
        ctes = (
            f"{cte_name} AS MATERIALIZED (\n{sql})"
            for cte_name, sql in resolve_ctes(name).items()
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
