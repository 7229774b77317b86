from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from crashlens.functions import crash_ids, platforms, ratios, times, urls, versions
from crashlens.functions.json_objects import parse_object
from tests.rows import crash_id, march_datetime, table, values


def evaluate(spark, column_fn, cases, data_type="string"):
    """Apply `column_fn` to each key of `cases` and return a mapping of input to result."""
    df = table(spark, f"value {data_type}", [(case,) for case in cases])
    return dict(values(df.withColumn("result", column_fn(F.col("value")))))


def test_versions_sort_in_release_order(spark):
    ascending = [
        "3.0pre",
        "3.0.0.0a",
        "3",
        "3.0.0.1",
        "3.0.1",
        "3.5b1",
        "3.5b2pre",
        "3.5b2",
        "3.4+",
        "3.5",
        "3.10",
        "3.*",
    ]
    df = table(spark, "version string", [(version,) for version in sorted(ascending)])
    assert [
        row.version
        for row in df.orderBy(versions.version_key(F.col("version"))).collect()
    ] == ascending


def test_version_key_ignores_padding_and_is_null_for_invalid_versions(spark):
    cases = {
        "3.0": True,
        "3.0.": True,
        "03": True,
        "3.1": False,
        "3-x": None,
        "3." + "1" * 19: None,
        "3.a+": None,
    }
    assert (
        evaluate(
            spark,
            lambda v: versions.version_key(v) == versions.version_key(F.lit("3")),
            cases,
        )
        == cases
    )


def test_release_classes(spark):
    cases = {
        "3.6.1": "major",
        "4.0b": "development",
        "4.0a2pre": "milestone",
        "4.0pre": "milestone",
        "4": None,
    }
    assert evaluate(spark, versions.release_class, cases) == cases


def test_json_parsing_is_strict_and_preserves_number_literals(spark):
    cases = {
        '{"a": 1709545987.10}': "1709545987.10",
        '{"a" :1e3 }': "1e3",
        '{"a": "x", "a": "y"}': "y",
        '{"a": "x", "a": null}': "absent",
        '{"A": 1}': "absent",
        r'{"a": ":1, \"b\":2}"}': ':1, "b":2}',
        **dict.fromkeys(
            [
                '{"a": 1} x',
                '{"a": 1},{}',
                '{"a": 1}]',
                "{'a': 1}",
                '{"a": NaN}',
                '{"a": 01}',
                "[{}]",
                "",
                None,
            ]
        ),
    }

    def extract_field(json_col):
        parsed = parse_object(json_col, ["a"])
        return F.when(parsed.isNotNull(), F.coalesce(parsed["a"], F.lit("absent")))

    assert evaluate(spark, extract_field, cases) == cases


def test_crash_ids_require_valid_format_and_date(spark):
    valid = crash_id(0xAB)
    cases = {
        valid: valid,
        f"bp-{valid}": valid,
        valid.upper(): None,
        f"{valid}\n": None,
        valid[:-4] + "0230": None,
    }
    assert evaluate(spark, crash_ids.valid_id, cases) == cases


def test_generated_ids_are_valid_unique_and_dated_in_utc(spark):
    def generate_id(receipt_id):
        return crash_ids.valid_id(
            crash_ids.generate_crash_id(receipt_id, F.lit(march_datetime(5, 1)))
        )

    generated_ids = evaluate(
        spark, generate_id, [0, 1, -1, 2**63 - 1], "bigint"
    ).values()
    assert len(set(generated_ids)) == 4
    assert all(generated_id.endswith("2240305") for generated_id in generated_ids)


def test_linux_versions_are_normalized_to_kernel_and_architecture(spark):
    cases = {
        "0.0.0 Linux 2.7.1 #3 i686": "2.7.1 i686",
        "0.0.0 linux 2.6.32-5. i586 x86_64 GNU": "2.6.32 x86_64",
        "0.0.0 Linux 2.7.1 arm": "2.7.1 ?arch?",
        "2.7.1 i686": "",
        None: None,
    }
    df = table(
        spark,
        "banner string, os_name string, os_version string",
        [(case, " Linux", case) for case in cases],
    )
    assert (
        dict(
            values(
                df.withColumns(platforms.normalize_os_columns()), "banner", "os_version"
            )
        )
        == cases
    )


def test_url_cleaning_strips_query_string(spark):
    cases = {
        " http://a.example/x/?q=1 ": "http://a.example/x",
        "http://a.example:80/x;y": "http://a.example:80/x",
        "http://a.example?q=1/2": "http://a.example?q=1/2",
        "about:blank": "about:blank",
        "app://": "app:",
        **dict.fromkeys(["app:", "no/scheme", ""]),
    }
    assert evaluate(spark, urls.cleaned_url, cases) == cases


def test_sensitive_urls_are_masked(spark):
    cases = {
        "file:///home/x": urls.MASK_LOCAL_FILE,
        "ftp://a.example": urls.MASK_NOT_HTTP,
        "http://somebody@a.example": urls.MASK_USERNAME,
        "https://a.example/@x": "https://a.example/@x",
    }
    assert evaluate(spark, urls.masked_url, cases) == cases


def test_timestamps_are_formatted_in_utc_during_session_timezone_dst_gap(spark):
    cases = {
        march_datetime(10, 2, 30, 5, 999999): "2024-03-10T02:30:05",
        march_datetime(1): "2024-03-01T00:00:00",
    }
    assert evaluate(spark, times.iso_seconds, cases, "timestamp") == cases


def test_time_buckets_are_end_inclusive(spark):
    cases = {
        march_datetime(1): 0,
        march_datetime(1, micros=1): 1,
        march_datetime(1, 0, 5): 1,
        march_datetime(1, 0, 5, micros=1): 2,
    }
    assert (
        evaluate(
            spark,
            lambda t: times.steps_since_origin(
                t, march_datetime(1), timedelta(minutes=5)
            ),
            cases,
            "timestamp",
        )
        == cases
    )


def test_date_range_membership_and_validation():
    week = times.Days.ending(date(2024, 3, 7), 7)
    assert [
        day in week
        for day in (date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 7), None)
    ] == [0, 1, 1, 0]
    assert None in times.ALL_DAYS
    with pytest.raises(ValueError, match="after the last day"):
        times.Days(date(2024, 3, 2), date(2024, 3, 1))


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    large_int = 10**17
    fractions = [
        (large_int - 1, large_int),
        (1, 3),
        (large_int - 3, large_int - 2),
        (0, 5),
        (large_int - 2, large_int - 1),
    ]
    sorted_df = table(spark, "a bigint, b bigint", fractions).orderBy(
        ratios.fraction_sort_key(ratios.wide("a"), ratios.wide("b"))
    )
    assert [tuple(row) for row in sorted_df.collect()] == sorted(
        fractions, key=lambda pair: Fraction(*pair)
    )


def test_percentages_round_half_up(spark):
    df = table(spark, "a bigint, b bigint", [(1, 200), (29, 200), (1, 3)])
    assert values(df.select(ratios.rounded_percent("a", "b"))) == [1, 15, 33]
