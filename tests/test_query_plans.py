"""Tests for physical plan properties that affect performance on large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from crashlens.functions.times import Days
from crashlens.jobs import receipts
from crashlens.operators import duplicates
from crashlens.operators.reports import filter_submitted_on, with_report_date
from crashlens.operators.search import Criteria
from crashlens.plans.joins import BROADCAST_THRESHOLD_KEY, broadcast_if_small
from crashlens.queries import (
    catalog,
    correlations,
    exports,
    facts,
    intake,
    linkage,
    operations,
    processing,
    search,
    streams,
    trends,
)
from crashlens.session import overridden
from crashlens.sources import tables
from crashlens.sources.inputs import InputTables
from tests.comparison import assert_same_rows
from tests.faults import unreadable
from tests.rows import (
    crash_id,
    march_datetime,
    report,
    submission,
    table,
    values,
    version,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the query plan of the latest Parquet write to each path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def explain_then_write(writer, path, *args, **kwargs):
        plans[path] = spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_then_write)
    return plans


@pytest.fixture
def shuffled_by_writes(spark, monkeypatch):
    """Capture the columns and row count of every shuffle in Parquet writes, with auto broadcast joins disabled."""
    shuffle_stats = []
    original_write = DataFrameWriter.parquet

    def collect_stats_then_write(writer, *args, **kwargs):
        shuffle_stats.extend(collect_shuffle_stats(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", collect_stats_then_write)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shuffle_stats


def collect_shuffle_stats(df):
    """Execute the DataFrame and return the column names and row count of each shuffle in its plan."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    shuffle_stats = []
    nodes = [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            shuffle_stats.append(
                (
                    set(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
    return shuffle_stats


def get_scan_schemas(plan, table_name):
    return re.findall(
        rf"Location: [^\n]*/{table_name}\.parquet\].*?ReadSchema: ([^\n]*)",
        plan,
        re.DOTALL,
    )


def get_shuffled_columns(plan):
    return {
        name
        for columns in re.findall(r"\) Exchange\nInput .*", plan)
        for name in re.findall(r"(\w+)#", columns)
    }


@pytest.mark.parametrize(
    "query",
    [
        facts.daily_signature_counts,
        facts.daily_crash_counts,
        facts.crash_rates,
        trends.top_crashers,
        search.filter_reports,
    ],
)
def test_count_queries_scan_reports_once_and_prune_dump_column(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    (schema,) = get_scan_schemas(plan, "reports")
    assert "dump" not in schema
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "query",
    [
        processing.parse_stack_headers,
        processing.extract_modules,
        processing.extract_frames,
        processing.name_crashing_frames,
    ],
)
def test_stack_parsing_avoids_shuffles_and_splits_at_most_once_per_section(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert not get_shuffled_columns(plan)
    assert 1 <= plan.count("split(coalesce(stack_text") <= 2


@pytest.mark.parametrize(
    "query",
    [
        operations.submission_counters,
        operations.threads_vs_dump_size,
        intake.lookup_crashes,
    ],
)
def test_forms_are_parsed_once_and_payloads_are_not_shuffled(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert plan.count("from_json(") == 1
    assert "uuid" in get_shuffled_columns(plan)
    assert not {"dump", "stack_text", "form"} & get_shuffled_columns(plan)


@pytest.mark.parametrize(
    "query", [catalog.resolve_report_versions, processing.extract_frames]
)
def test_small_lookup_joins_do_not_shuffle_large_side_with_auto_broadcast_disabled(
    spark, small_dir, plan_of, query
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "uuid" not in get_shuffled_columns(plan_of(query(spark, small_dir)))


def test_lookup_above_threshold_is_not_broadcast(spark, small_dir, plan_of):
    input_tables = InputTables(spark, small_dir)
    with overridden(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_THRESHOLD_KEY: "1000"},
    ):
        assert "Broadcast" not in plan_of(
            input_tables.reports.join(
                broadcast_if_small(input_tables.stack_dumps), "uuid"
            )
        )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"row_number\(\), 100, Partial",
        plan_of(search.list_signature_reports(spark, small_dir)),
    )


def test_hang_pairs_uses_equi_joins(spark, small_dir, plan_of):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(linkage.hang_pairs(spark, small_dir))
    )


def test_date_range_is_pushed_down_and_prunes_partitions(
    spark, small_dir, store, plan_of
):
    store[tables.REPORTS].replace(
        with_report_date(InputTables(spark, small_dir).reports)
    )
    plan = plan_of(
        filter_submitted_on(
            InputTables(spark, store.root).reports,
            Days(date(2024, 3, 12), date(2024, 3, 13)),
        )
    )
    assert re.search(r"PartitionFilters: .*report_date#\d+ >= 2024-03-12", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date_processed", plan)


def test_trends_filter_to_compared_periods_before_aggregating(spark, inputs, plan_of):
    input_dir = inputs(
        reports=[report(1, march_datetime(1)), report(2, march_datetime(30))],
        product_versions=[version(1)],
    )
    plan = plan_of(trends.top_crasher_trends(spark, input_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_processed,2024-03-1[67]", plan
    )
    assert plan.index("IN (0,1)") < plan.index("partial_count")


def test_duplicate_detection_scans_and_hashes_reports_once(spark, small_dir, plan_of):
    reports_df = InputTables(spark, small_dir).reports
    assert (
        plan_of(
            duplicates.assign_to_windows(reports_df).where("looks IS NOT NULL")
        ).count("sha2(")
        == 1
    )
    assert not get_scan_schemas(
        plan_of(duplicates.find_duplicates(reports_df)), "reports"
    )


def test_product_version_and_signature_filters_are_pushed_down(
    spark, small_dir, store, plan_of
):
    store[tables.SIGNATURE_COUNTS].replace(
        facts.daily_signature_counts(spark, small_dir)
    )
    dfs_by_pushed_filter = {
        "EqualTo(product,Pipwren)": facts.time_before_failure(
            spark, small_dir, products=["Pipwren"]
        ),
        "EqualTo(product_version_id,3)": trends.top_crashers(
            spark, small_dir, facts_dir=store.root, version_ids=[3]
        ),
        "EqualTo(signature,a)": trends.signature_daily_history(
            spark, small_dir, facts_dir=store.root, signatures=["a"]
        ),
    }
    for pushed_filter, df in dfs_by_pushed_filter.items():
        assert pushed_filter in plan_of(df)


def test_retired_version_does_not_widen_trends_scan(spark, inputs, plan_of):
    rows = [report(1, march_datetime(2), version="1.0"), report(2, march_datetime(30))]
    input_dir = inputs(
        reports=rows, product_versions=[version(1), version(2, name="1.0")]
    )
    plan = plan_of(trends.top_crasher_trends(spark, input_dir))
    assert re.search(
        r"PushedFilters: .*Or\(And\(.*LessThanOrEqual\(date_processed,2024-03-0[23]",
        plan,
    )


def test_text_search_criteria_and_analysis_date_filters_are_pushed_down(
    spark, small_dir, store, plan_of
):
    criteria = Criteria(march_datetime(12), products=["Pipwren"])
    day = date(2024, 3, 12)
    assert "EqualTo(product,Pipwren)" in plan_of(
        search.search_crash_text(spark, small_dir, criteria=criteria)
    )
    assert "GreaterThanOrEqual(date_processed" in plan_of(
        correlations.module_adoption(spark, small_dir, first_day=day)
    )
    intake.move_raw_crashes(spark, small_dir, out_dir=store.root)
    InputTables(spark, small_dir).stack_dumps.write.parquet(
        store[tables.STACK_DUMPS].path
    )
    with unreadable(f"{store[tables.MAIN_STORE].path}/submitted_date=2024-03-31"):
        pruned_df = operations.dump_size_distribution(
            spark, store.root, last_day=date(2024, 3, 30)
        )
        assert_same_rows(
            pruned_df,
            operations.dump_size_distribution(
                spark, small_dir, last_day=date(2024, 3, 30)
            ),
        )


def test_crash_id_filter_is_pushed_down_to_both_scans_including_prefixed_ids(
    spark, inputs, plan_of
):
    requested_id = crash_id(1)
    input_dir = inputs(
        reports=[report(1)], raw_crashes=[submission(1, f"bp-{requested_id}")]
    )
    result_df = intake.lookup_crashes(spark, input_dir, crash_ids=[requested_id])
    plan = plan_of(result_df)
    assert f"In(uuid, [{requested_id},bp-{requested_id}])" in plan
    assert f"EqualTo(uuid,{requested_id})" in plan
    assert values(result_df, "status", "store") == [("processed", "primary")]


def test_single_day_crash_details_read_only_nearby_partitions_for_hang_pairs(
    spark, inputs, store
):
    input_tables = InputTables(
        spark,
        inputs(
            reports=[
                report(day, march_datetime(day), hangid="hang")
                for day in (10, 12, 13, 15)
            ]
        ),
    )
    store[tables.REPORTS].replace(with_report_date(input_tables.reports))
    for name in ("bug_feed", "lookups"):
        getattr(input_tables, name).write.parquet(store.folder(f"{name}.parquet"))
    with unreadable(
        *(
            f"{store[tables.REPORTS].path}/report_date=2024-03-{pruned_day}"
            for pruned_day in (10, 15)
        )
    ):
        details_df = exports.publish_crash_details(
            spark,
            store.root,
            first_day=march_datetime(12).date(),
            last_day=march_datetime(12).date(),
        )
        assert values(details_df, "uuid", "paired_uuid") == [
            (crash_id(12, 12), crash_id(13, 13))
        ]


def test_term_index_write_shuffles_once_with_one_row_per_report(
    spark, inputs, store, written_plans
):
    search.update_search_index(
        spark, inputs(reports=[report(1, dump="some terms")]), out_dir=store.root
    )
    plan = written_plans[store[tables.SEARCH_TERMS].path]
    assert plan.count(") Exchange\n") == 1
    assert "Generate" not in plan
    assert not {"term", "report_ids"} & get_shuffled_columns(plan)


def test_term_statistics_exclude_report_id_arrays_from_sorts(spark, inputs, plan_of):
    plan = plan_of(search.update_search_index(spark, inputs(reports=[report(1)])))
    sorted_columns = re.findall(r"\) Sort\nInput .*", plan)
    assert sorted_columns
    assert not any("report_ids" in columns for columns in sorted_columns)


def test_existing_reports_are_shuffled_only_to_partition_by_day(
    spark, inputs, store, shuffled_by_writes
):
    existing_reports = [report(number, dump="earlier") for number in range(1, 201)]
    input_dir = inputs(
        reports=existing_reports,
        raw_crashes=[submission(1, crash_id(1)), submission(2, crash_id(201))],
    )
    processing.process_crashes(spark, input_dir, out_dir=store.root)
    assert sorted(
        count
        for columns, count in shuffled_by_writes
        if {"report_id", "dump"} <= columns
    ) == [1, 201]
    assert (
        values(store[tables.REPORTS].read(), "dump") == ["earlier"] * 199 + [None] * 2
    )


def test_backlog_forms_and_dumps_are_not_shuffled(spark, store):
    raw_df = table(
        spark,
        "raw_crashes",
        [submission(number, crash_id(number)) for number in range(1, 101)],
    )
    receipts.mark_processed(store, raw_df.where("receipt_id IN (1, 50)"))
    with (
        overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        receipts.taking_unprocessed(store, raw_df) as unprocessed_df,
    ):
        assert values(unprocessed_df, "receipt_id") == [
            number for number in range(2, 101) if number != 50
        ]
        assert (
            sum(
                count
                for columns, count in collect_shuffle_stats(unprocessed_df)
                if {"meta_json", "dump"} & columns
            )
            == 1
        )


def test_stream_reshuffles_counts_only_for_groups_spanning_batches(
    spark, inputs, store, written_plans
):
    early_reports = [
        report(number, march_datetime(5), signature=f"early{number}")
        for number in range(1, 21)
    ]
    later_reports = [
        report(number, march_datetime(20), signature=f"later{number}")
        for number in range(21, 31)
    ]
    late_arrival = report(
        31, march_datetime(5), signature="early1", completed_datetime=march_datetime(20)
    )
    input_dir = inputs(reports=[*early_reports, *later_reports, late_arrival])
    counts_df = streams.stream_correlation_counts(
        spark, input_dir, out_dir=store.root, deliveries=2
    )
    assert [
        plan.count(") Exchange\n")
        for path, plan in written_plans.items()
        if "/recent/" in path
    ] == [1, 1]
    assert (
        sum(
            count
            for columns, count in collect_shuffle_stats(counts_df)
            if "item" in columns
        )
        <= 4
    )
    assert_same_rows(counts_df, correlations.correlation_counts(spark, input_dir))
