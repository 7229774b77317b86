"""Crash id helpers. An id is lowercase hex in 8-4-4-4-12 groups, ending in a depth digit and a yymmdd date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.times import parse_date_prefix, utc_day

_CRASH_ID_PATTERN = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
_DEPTH_DIGIT = "2"


def strip_id_prefix(uuid: Column | str) -> Column:
    """Remove the 'bp-' prefix that clients add to an id."""
    return F.regexp_replace(uuid, r"\Abp-", "")


def id_variants(crash_id: Column | str) -> Column:
    """Return the raw ids that `strip_id_prefix` may map to this id: with and without the 'bp-' prefix."""
    return F.array(crash_id, F.concat(F.lit("bp-"), crash_id))


def id_date(crash_id: Column | str) -> Column:
    """Parse the date suffix of an id, returning null if it is not a valid date."""
    return parse_date_prefix(F.concat(F.lit("20"), F.right(crash_id, F.lit(6))))


def valid_id(uuid: Column | str) -> Column:
    """Return the id without its prefix, or null if it is malformed."""
    crash_id = strip_id_prefix(uuid)
    return F.when(
        crash_id.rlike(_CRASH_ID_PATTERN) & id_date(crash_id).isNotNull(), crash_id
    )


def generate_crash_id(receipt_id: Column, received_at: Column) -> Column:
    """Generate a deterministic id for a submission that has none. Embedding the receipt id makes it unique."""
    hex_digits = F.concat(
        F.substring(F.md5(receipt_id.cast("string")), 1, 9),
        F.format_string("%016x", receipt_id),
        F.lit(_DEPTH_DIGIT),
        F.date_format(utc_day(received_at), "yyMMdd"),
    )
    return F.regexp_replace(
        hex_digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
