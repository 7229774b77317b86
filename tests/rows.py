"""Builders for test input rows. All names, addresses and crashes in the tests are synthetic."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashlens.sources.inputs import SCHEMAS, table_path


def march_datetime(
    day: int, hour: int = 0, minute: int = 0, second: int = 0, micros: int = 0
) -> datetime:
    return datetime(2024, 3, day, hour, minute, second, micros, UTC)


def crash_id(number: int, day: int = 12) -> str:
    return f"{number:08x}-0000-4000-8000-0000022403{day:02d}"


def report(number: int, at: datetime | None = None, **columns: object) -> dict:
    at = at or march_datetime(12, 10, 5)
    return {
        "report_id": number,
        "uuid": crash_id(number, at.day),
        "date_processed": at,
        "completed_datetime": at,
        "client_crash_date": at,
        "product": "Quillon",
        "version": "11.0",
        "build": "20240301000000",
        "release_channel": "release",
        "os_name": "Windows NT",
        "os_version": "6.1",
        "signature": "draw()",
        "reason": "FAULT",
        "success": True,
    } | columns


def submission(
    receipt: int,
    uuid: str | None,
    store: str = "primary",
    dump: bytes | None = b"DUMP",
    **fields,
) -> dict:
    metadata = {
        "ProductName": "Quillon",
        "Version": "11.0",
        "submitted_timestamp": "2024-03-12T10:05:00",
    } | fields
    return {
        "receipt_id": receipt,
        "uuid": uuid,
        "store": store,
        "received_at": march_datetime(12, 10, 6),
        "meta_json": json.dumps(metadata),
        "dump": dump,
    }


def version(
    number: int, origin: str = "feed", name: str = "11.0", **columns: object
) -> dict:
    return {
        "product_version_id": number,
        "origin": origin,
        "product_name": "Quillon",
        "version_string": name,
        "release_version": name,
        "build_type": "Release",
        "start_date": date(2024, 3, 1),
        "end_date": date(2024, 6, 1),
        "featured": False,
        "ignored": False,
        "throttle": Decimal(100),
    } | columns


def stack(
    *functions: str, modules: Sequence[str] = ("app.exe",), cores: int = 2
) -> str:
    """Build stack trace text for a single crashing thread, with one frame per function."""
    header = ["OS|Windows NT|6.1", f"CPU|x86|model 1|{cores}", "Crash|FAULT|0x0|0"]
    header += [
        f"Module|{name}|1.0|{name}.pdb|ID{len(name)}|0x1|0x2|0" for name in modules
    ]
    return "\n".join(
        [
            *header,
            "",
            *(
                f"0|{depth}|app.exe|{name}|||0x1"
                for depth, name in enumerate(functions)
            ),
        ]
    )


def _to_arrow_table(name: str, rows: Sequence[dict]) -> pyarrow.Table:
    return pyarrow.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS.get(name, name)))
    )


def table(
    spark: SparkSession, name_or_ddl: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using a named input table's schema or a DDL string."""
    schema = StructType.fromDDL(SCHEMAS.get(name_or_ddl, name_or_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(name_or_ddl, records), schema)


def write_inputs(input_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    for name in SCHEMAS:
        pyarrow.parquet.write_table(
            _to_arrow_table(name, tables.get(name, ())),
            table_path(str(input_dir), name),
        )
    return str(input_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column. Timestamps are in UTC and nulls sort last."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    return (
        [row[0] for row in sorted_rows] if arrow_table.num_columns == 1 else sorted_rows
    )
