"""Parse an archive of processed crash documents."""

import gzip
import zlib

import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.json_objects import STRICT_JSON_OPTIONS, parse_object
from crashlens.functions.times import parse_utc, utc_day
from crashlens.plans.projection import with_once

# Document fields and their types. Values that do not match the type are read as null.
DOCUMENT_SCHEMA = {
    "uuid": "string",
    "product": "string",
    "version": "string",
    "build": "string",
    "uptime": "bigint",
    "success": "boolean",
    "signature": "string",
    "os_name": "string",
    "reason": "string",
    "dump": "string",
}

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?"


def _gunzip(compressed: Column) -> Column:
    """Decompress gzip bytes, returning null for corrupt or truncated input. Spark has no built-in for this."""

    def try_decompress(body: bytes | None) -> bytes | None:
        try:
            return body and gzip.decompress(body)
        except (OSError, EOFError, zlib.error):
            return None

    @F.arrow_udf("binary")
    def gunzip(bodies: pyarrow.Array) -> pyarrow.Array:
        return pyarrow.array(
            [try_decompress(body.as_py()) for body in bodies], bodies.type
        )

    return gunzip(compressed)


def read_documents(files: DataFrame) -> DataFrame:
    """Parse each (`file_path`, `body`) into one row with `status` 'ok', 'missing', 'malformed' or 'bad_date'.

    Paths ending in .jsonz are gzipped. 'ok' rows have the parsed document columns; all others keep their raw `body`.
    """
    body = F.col("body")
    is_gzipped = F.col("file_path").endswith(".jsonz")
    content = F.when(is_gzipped, _gunzip(F.when(is_gzipped, body))).otherwise(body)
    decoded = files.withColumn("text", F.try_validate_utf8(content.cast("string")))
    parsed = with_once(
        decoded,
        document=parse_object(F.col("text"), [*DOCUMENT_SCHEMA, "date_processed"]),
    )
    date_processed = parse_utc(
        F.regexp_extract("document.date_processed", rf"\A{_TIMESTAMP_PATTERN}", 0),
        _TIMESTAMP_PATTERN,
    )
    status = (
        F.when(F.zeroifnull(F.octet_length(body)) == 0, "missing")
        .when(F.isnull("document"), "malformed")
        .when(F.isnull("date_processed"), "bad_date")
        .otherwise("ok")
    )
    addon_pairs = F.from_json("text", "addons array<string>", STRICT_JSON_OPTIONS)[
        "addons"
    ]
    columns = {
        **{
            name: F.col("document")[name].try_cast(data_type)
            for name, data_type in DOCUMENT_SCHEMA.items()
        },
        "report_date": utc_day("date_processed"),
        "addons": F.transform(
            F.coalesce(addon_pairs, F.array()),
            lambda pair: F.struct(
                F.get_json_object(pair, "$[0]").alias("addon_id"),
                F.get_json_object(pair, "$[1]").alias("addon_version"),
            ),
        ),
        "module_count": F.zeroifnull(
            F.regexp_count("document.dump", F.lit(r"(?md)^Module\|"))
        ),
    }
    validated = parsed.withColumn("date_processed", date_processed).withColumn(
        "status", status
    )
    valid_columns = (
        F.when(F.col("status") == "ok", value).alias(name)
        for name, value in columns.items()
    )
    invalid_body = F.when(F.col("status") != "ok", body).alias("body")
    return validated.select(
        "file_path", "status", invalid_body, "date_processed", *valid_columns
    )
