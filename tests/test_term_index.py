from datetime import date

import pytest

from crashlens.operators import term_index
from crashlens.operators.reports import with_report_date
from crashlens.queries import search
from crashlens.session import overridden
from crashlens.sources import tables
from tests.comparison import assert_same_rows
from tests.faults import unreadable
from tests.rows import crash_id, march_datetime, report, table, values

KELVIN_SIGN = chr(0x212A)


def make_single_day_range(day):
    return {"first_day": date(2024, 3, day), "last_day": date(2024, 3, day)}


def test_reprocessed_report_is_removed_from_previous_index_partition(
    spark, inputs, store
):
    unchanged_report = report(1, march_datetime(5), signature="both one")
    moved_report = report(2, march_datetime(5, 9), signature="both old", dump="old")
    search.update_search_index(
        spark, inputs(reports=[unchanged_report, moved_report]), out_dir=store.root
    )
    input_dir = inputs(
        reports=[
            unchanged_report,
            moved_report
            | {"date_processed": march_datetime(6), "signature": "new", "dump": None},
        ]
    )
    for _ in range(2):
        term_stats_df = search.update_search_index(
            spark, input_dir, out_dir=store.root, **make_single_day_range(6)
        )
    assert values(term_stats_df, "term", "report_count", "latest_uuid") == [
        ("both", 1, unchanged_report["uuid"]),
        ("new", 1, moved_report["uuid"]),
        ("one", 1, unchanged_report["uuid"]),
    ]
    assert_same_rows(term_stats_df, search.update_search_index(spark, input_dir))


def test_search_returns_each_report_once_and_prunes_index_partitions(
    spark, inputs, store
):
    rows = [
        report(1, signature="Free(pool)", dump="free FREE pool_free"),
        report(2, dump=f"pool_free {KELVIN_SIGN}ey"),
        report(3, dump="free", product="Pipwren"),
        report(4, march_datetime(13), dump="free"),
    ]
    search.update_search_index(spark, inputs(reports=rows), out_dir=store.root)

    def run_search(*terms, **options):
        date_range = {"first_day": date(2024, 3, 1), "last_day": date(2024, 3, 12)}
        return search.search_indexed_crashes(
            spark, "unused", index_dir=store.root, terms=terms, **date_range, **options
        )

    specs = (tables.SEARCH_TERMS, tables.SEARCHABLE_REPORTS)
    with unreadable(*(f"{store[spec].path}/report_date=2024-03-13" for spec in specs)):
        results_df = run_search("FREE", "pool", "key")
        assert values(results_df, "uuid", "matched_terms") == [
            (crash_id(1), ["free", "pool"]),
            (crash_id(3), ["free"]),
        ]
        assert values(
            run_search("free", products=["Pipwren"], versions=["11.0"]), "uuid"
        ) == [crash_id(3)]
        assert values(run_search("pool ey", fields=["dump"]), "uuid") == [crash_id(2)]
        assert run_search("::").isEmpty()
    with pytest.raises(ValueError, match="unknown fields"):
        run_search("free", fields=["url"])


@pytest.mark.parametrize(
    ("chunk_bytes", "lists_of_a"),
    [(1, [[1, 2], [3]]), (term_index.CHUNK_BYTES, [[1, 2, 3]])],
)
def test_chunking_splits_posting_lists_without_changing_term_statistics(
    spark, chunk_bytes, lists_of_a
):
    rows = [
        report(3, march_datetime(5, 9), signature=None, dump="a A b", uuid="x"),
        report(1, march_datetime(5, 9), signature="", dump="a", uuid="y"),
        report(2, march_datetime(5, 8), signature="::", dump="|b a|", uuid="w"),
        report(
            4, march_datetime(5, 7), signature="b", dump="b", uuid="v", version="12.0"
        ),
        report(5, march_datetime(6), signature=None, dump="b", uuid="z"),
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        posting_lists_df = term_index.build_posting_lists(
            with_report_date(table(spark, "reports", rows)), chunk_bytes
        )
        assert values(posting_lists_df.where("term = 'a'"), "report_ids") == lists_of_a
        term_stats = values(
            term_index.term_statistics(posting_lists_df),
            "field_name",
            "term",
            "version",
            "report_count",
            "latest_uuid",
        )
    assert term_stats == [
        ("dump", "a", "11.0", 3, "x"),
        ("dump", "b", "11.0", 3, "z"),
        ("dump", "b", "12.0", 1, "v"),
        ("signature", "b", "12.0", 1, "v"),
    ]
