"""Load signature rules from the lookups table."""

import logging
from collections import defaultdict

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.signatures import SignatureRules, build_prefix_regex

_PATTERN_KINDS = ("irrelevant", "prefix", "line_number")

log = logging.getLogger(__name__)


def _is_valid_regex(spark: SparkSession, pattern: str) -> bool:
    """Check that the pattern compiles in the JVM regex engine, which Spark will use to evaluate it."""
    try:
        for regex in (pattern, build_prefix_regex(pattern)):
            getattr(spark._jvm, "java.util.regex.Pattern").compile(regex)
    except IllegalArgumentException:
        log.warning(
            "the signature rule %r is not a regular expression and matches nothing",
            pattern,
        )
        return False
    return True


def flash_builds(lookups: DataFrame) -> DataFrame:
    versioned_builds = lookups.where("kind = 'flash_debug_id' AND entry_version != ''")
    return versioned_builds.selectExpr("entry AS debug_id", "entry_version AS version")


def load_signature_rules(lookups: DataFrame) -> SignatureRules:
    """Collect patterns and sentinels as configuration to inline in the query plan. Flash builds remain a DataFrame."""
    rows = lookups.where(F.col("kind").isin(*_PATTERN_KINDS, "sentinel")).collect()
    entries = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.entry):
        entries[row.kind].append(row)
    spark = lookups.sparkSession
    return SignatureRules(
        **{
            kind: [
                row.entry for row in entries[kind] if _is_valid_regex(spark, row.entry)
            ]
            for kind in _PATTERN_KINDS
        },
        sentinels={row.entry: row.title for row in entries["sentinel"]},
        flash_builds=flash_builds(lookups),
    )
