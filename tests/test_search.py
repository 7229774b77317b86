from pathlib import Path

import pytest

from crashlens.operators.search import Criteria, TermFilter, TextSearch
from crashlens.queries import search
from tests.rows import crash_id, march_datetime, report, values


def test_period_defaults_to_one_week_and_is_capped_at_current_time():
    assert Criteria().period(march_datetime(20)) == (
        march_datetime(13),
        march_datetime(20),
    )
    assert Criteria(start=march_datetime(1), end=march_datetime(25)).period(
        march_datetime(20)
    ) == (march_datetime(1), march_datetime(20))


@pytest.mark.parametrize(
    "make",
    [
        lambda: Criteria(kind="freeze"),
        lambda: TermFilter("fuzzy"),
        lambda: TextSearch([], mode=""),
    ],
)
def test_invalid_options_raise_value_error(make):
    with pytest.raises(ValueError, match="choose from"):
        make()


def test_terms_are_literal_unless_the_mode_is_like(spark, inputs):
    input_dir = inputs(reports=[report(1, signature="a_b"), report(2, signature="axb")])
    searches = {
        mode: Criteria(signature=TermFilter(mode, ["a_b"]))
        for mode in ("contains", "like")
    }
    matches_df = search.filter_reports(
        spark, input_dir, searches=searches, as_of=march_datetime(13)
    )
    assert values(matches_df, "search_name", "signature") == [
        ("contains", "a_b"),
        ("like", "a_b"),
        ("like", "axb"),
    ]


def test_text_search_matches_whole_words_anywhere_and_phrases_literally(spark, inputs):
    rows = [
        report(1, signature="pool_free", dump="padding " * 20000 + "js::FREE(x)"),
        report(2, signature="pool_free", dump="f(a.*) const"),
        report(3, signature="f(a.*)", dump=" const"),
    ]
    fields = ("signature", "dump")
    searches = {
        "word": TextSearch(["free"], fields),
        "phrase": TextSearch(["F(a.*)", "const"], fields, "contains"),
    }
    matches_df = search.search_crash_text(
        spark, inputs(reports=rows), searches=searches
    )
    assert values(matches_df, "search_name", "uuid") == [
        ("phrase", crash_id(2)),
        ("word", crash_id(1)),
    ]


def test_pagination_preserves_positions_and_totals(spark, inputs):
    signatures = ["a", "a", "a", "b", "", None]
    input_dir = inputs(
        reports=[
            report(number, march_datetime(30, number), signature=signature)
            for number, signature in enumerate(signatures)
        ]
    )
    signatures_df = search.search_signatures(spark, input_dir, limit=2, offset=2)
    assert values(signatures_df, "list_position", "signature", "total_signatures") == [
        (3, "b", 4),
        (4, None, 4),
    ]
    reports_df = search.list_signature_reports(
        spark,
        input_dir,
        criteria=Criteria(start=march_datetime(30, 1)),
        limit=1,
        offset=1,
    )
    assert values(reports_df, "uuid", "list_position", "total_reports") == [
        (crash_id(1, 30), 2, 2)
    ]


def test_key_scan_writes_matching_keys_and_counts_dropped_rows(spark, inputs, store):
    input_dir = inputs(
        reports=[
            report(1),
            report(2, os_name=None),
            report(3, product="Other", os_name=None),
        ]
    )
    search.scan_crash_keys(spark, input_dir, out_dir=store.root, version=None)
    assert (
        "".join(
            file.read_text() for file in Path(store.folder("crash_keys")).glob("*.txt")
        )
        == crash_id(1) + "\n"
    )
    assert store.counts("scan_crash_keys") == {"kept": 1, "os": 1, "product": 1}
