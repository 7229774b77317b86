from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from crashlens.functions.times import Days
from crashlens.operators.reports import with_report_date
from crashlens.queries.maintenance import compact_store
from crashlens.sources import tables
from crashlens.sources.indexed_table import CompactionPolicy, KeyIndex
from crashlens.sources.inputs import InputTables
from crashlens.sources.stored_table import StoredTable, TableSpec
from crashlens.sources.upkeep import PendingRowMoves, PartitionBackup
from tests.faults import list_data_files, failing_after, killed_in_swap, unreadable
from tests.rows import march_datetime, report, table, values

TABLE_SCHEMA = "id int, text string, day date"
PARTITIONED_SPEC = TableSpec(
    "by_day",
    TABLE_SCHEMA,
    key=("id",),
    day="day",
    sought_by="id",
    bucket="pmod(hash(id), 4)",
)
UNPARTITIONED_SPEC = TableSpec("whole", TABLE_SCHEMA, key=("id",))
MON, TUE, WED, THU = (date(2024, 3, day) for day in (4, 5, 6, 7))
ROWS = [(1, "a", MON), (2, "b", TUE), (3, "c", WED), (None, "d", None)]


@pytest.fixture
def filled(spark, store):
    def populate_table(spec):
        store[spec].replace(table(spark, TABLE_SCHEMA, ROWS))
        return store[spec]

    return populate_table


def list_partition_files(stored_table, day):
    return [file for file in stored_table.read().inputFiles() if str(day) in file]


def test_unwritten_table_is_empty(store):
    assert not store[PARTITIONED_SPEC].exists()
    assert values(store[PARTITIONED_SPEC].read()) == []


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_append_new_skips_existing_keys_including_null(spark, filled, spec):
    stored_table = filled(spec)
    stored_table.append_new(
        table(
            spark,
            TABLE_SCHEMA,
            [(1, "again", TUE), (None, "again", MON), (4, "new", MON)],
        )
    )
    assert values(stored_table.read(), "text") == ["a", "b", "c", "d", "new"]


def test_replace_overwrites_all_partitions_in_range_and_preserves_others(spark, filled):
    stored_table = filled(PARTITIONED_SPEC)
    stored_table.replace(table(spark, TABLE_SCHEMA, [(9, "z", MON)]), Days(MON, TUE))
    assert values(stored_table.read(), "text") == ["c", "d", "z"]


def test_upsert_moves_row_between_partitions_without_rewriting_others(spark, filled):
    stored_table = filled(PARTITIONED_SPEC)
    files_before = list_partition_files(stored_table, WED)
    stored_table.upsert(table(spark, TABLE_SCHEMA, [(1, "moved", TUE)]))
    assert values(stored_table.read()) == [(1, "moved", TUE), *ROWS[1:]]
    assert list_partition_files(stored_table, WED) == files_before


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_drop_rows_physically_deletes_rows(spark, filled, spec):
    stored_table = filled(spec)
    stored_table.drop_rows(F.col("day") < WED)
    assert values(spark.read.parquet(stored_table.path), "text") == ["c", "d"]
    stored_table.drop_rows(F.lit(True))
    assert spark.read.parquet(stored_table.path).count() == 0


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_failed_write_leaves_table_unchanged(filled, spec):
    stored_table = filled(spec)
    with pytest.raises(SparkRuntimeException, match="task lost"):
        stored_table.replace(
            stored_table.read().withColumn(
                "text", F.when(F.col("id") == 3, F.raise_error("task lost"))
            )
        )
    assert values(stored_table.read()) == ROWS


def test_refuses_to_overwrite_table_not_created_by_store(spark, store):
    df = table(spark, TABLE_SCHEMA, ROWS)
    df.write.parquet(store[PARTITIONED_SPEC].path)
    with pytest.raises(ValueError, match="holds data"):
        store[PARTITIONED_SPEC].replace(df.limit(1))
    assert values(spark.read.parquet(store[PARTITIONED_SPEC].path)) == ROWS


def test_keyed_writes_read_only_partitions_with_matching_keys(spark, filled):
    stored_table = filled(PARTITIONED_SPEC)
    with unreadable(f"{stored_table.path}/day={TUE}", f"{stored_table.path}/day={WED}"):
        assert stored_table.upsert(
            table(spark, TABLE_SCHEMA, [(1, "changed", MON), (4, "new", WED)])
        ) == {MON}
        stored_table.append_new(
            table(spark, TABLE_SCHEMA, [(1, "again", TUE), (5, "newer", TUE)])
        )
    assert values(stored_table.read(), "text") == [
        "b",
        "c",
        "changed",
        "d",
        "new",
        "newer",
    ]
    assert stored_table.days_holding(table(spark, "id int", [(4,), (6,), (None,)])) == {
        WED,
        None,
    }


@pytest.mark.parametrize(
    "step",
    [(PendingRowMoves, "begin"), (StoredTable, "rewrite"), (StoredTable, "append")],
    ids=str,
)
def test_failed_upsert_keeps_keys_unique_and_is_completed_by_next_write(
    spark, filled, step
):
    stored_table = filled(PARTITIONED_SPEC)
    swapped_rows = [(1, "moved", TUE), (2, "moved", MON)]
    stored_table.mark_followed("counts")
    with failing_after(*step):
        stored_table.upsert(table(spark, TABLE_SCHEMA, swapped_rows))
    assert values(stored_table.read()) == [*swapped_rows, *ROWS[2:]]
    assert values(stored_table.read_days({TUE})) == swapped_rows[:1]
    assert (
        spark.read.parquet(stored_table.path)
        .groupBy("id")
        .count()
        .where("count > 1")
        .isEmpty()
    )

    stored_table.upsert(
        table(spark, TABLE_SCHEMA, []), removed=table(spark, "id int", [(None,)])
    )
    assert values(spark.read.parquet(stored_table.path)) == [*swapped_rows, ROWS[2]]
    assert stored_table.changed_days("counts") == {MON, TUE, None}


def test_missing_index_is_built_and_truncated_metadata_reads_as_empty(spark, store):
    StoredTable(spark, store[PARTITIONED_SPEC].path, PARTITIONED_SPEC).replace(
        table(spark, TABLE_SCHEMA, ROWS)
    )
    store[PARTITIONED_SPEC].upsert(table(spark, TABLE_SCHEMA, [(2, "changed", TUE)]))
    assert values(store[PARTITIONED_SPEC].read(), "text") == ["a", "c", "changed", "d"]
    Path(store.folder("notes")).mkdir()
    Path(store.folder("notes/job.json")).write_text('{"highest": 12')
    assert store.note("job") == {}


def test_point_lookup_skips_non_matching_row_groups_and_pages(spark, store):
    store[PARTITIONED_SPEC].replace(
        spark.range(0, 500_000, 2).selectExpr(
            "id", "'' AS text", f"DATE '{MON}' AS day"
        )
    )

    def count_scanned_rows(lookup_id):
        matched_df = store[PARTITIONED_SPEC].read().where(F.col("id") == lookup_id)
        matched_df.collect()
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(250_000) <= 20_000
    assert count_scanned_rows(250_001) == 0


def test_saved_progress_is_monotonic(store):
    assert store.progress("job") is None
    for timestamp in (march_datetime(10, 2, 30, micros=7), march_datetime(5), None):
        store.save_progress("job", timestamp)
    assert store.progress("job") == march_datetime(10, 2, 30, micros=7)


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_interrupted_first_write_is_ignored_and_loses_no_initial_rows(
    spark, store, spec
):
    with failing_after(DataFrameWriter, "parquet"):
        store[spec].replace(
            table(spark, TABLE_SCHEMA, [ROWS[0], (9, "remains", date(2024, 3, 9))])
        )
    assert not store[spec].exists()
    assert values(store[spec].read()) == []
    with pytest.raises(FileNotFoundError):
        store.require(spec)

    store[spec].upsert(
        table(spark, TABLE_SCHEMA, [(1, "changed", MON)]),
        initial=table(spark, TABLE_SCHEMA, ROWS),
    )
    assert values(store[spec].read()) == [(1, "changed", MON), *ROWS[1:]]


def test_append_overwrites_uncommitted_first_write(spark, store):
    with failing_after(DataFrameWriter, "parquet"):
        store[PARTITIONED_SPEC].replace(table(spark, TABLE_SCHEMA, ROWS))
    store[PARTITIONED_SPEC].append_new(table(spark, TABLE_SCHEMA, ROWS[:1]))
    assert values(store[PARTITIONED_SPEC].read()) == ROWS[:1]


LATER_ROWS = [(row_id, "later", MON) for row_id in range(10, 34)]
ALL_ROWS = [*ROWS[:3], *LATER_ROWS, ROWS[3]]
TWO_FILE_COMPACTION_THRESHOLD = CompactionPolicy(most_files=2)


@pytest.fixture
def crowded(spark, filled):
    stored_table = filled(PARTITIONED_SPEC)
    for batch_index in range(2):
        stored_table.append(table(spark, TABLE_SCHEMA, LATER_ROWS[batch_index::2]))
    stored_table.mark_followed("counts")
    return stored_table


def test_compaction_merges_only_fragmented_partitions_and_buckets_and_preserves_rows(
    spark, store, crowded
):
    index_path = store.folder("upkeep/by_day/index")
    index_files = list_data_files(index_path)
    assert crowded.compact(CompactionPolicy(most_files=2, small_bytes=1)) == set()
    with unreadable(f"{crowded.path}/day={TUE}"):
        assert crowded.compact(TWO_FILE_COMPACTION_THRESHOLD) == {MON}
    assert crowded.file_counts() == {MON: 1, TUE: 1, WED: 1, None: 1}
    assert len(list_data_files(index_path)) < len(index_files)
    assert (
        values(crowded.read())
        == values(crowded.rows_of(table(spark, TABLE_SCHEMA, ALL_ROWS)))
        == ALL_ROWS
    )
    assert crowded.days_holding(table(spark, TABLE_SCHEMA, LATER_ROWS)) == {MON}
    assert (
        crowded.changed_days("counts")
        == crowded.compact(TWO_FILE_COMPACTION_THRESHOLD)
        == set()
    )


def test_partition_lost_during_compaction_swap_stays_readable_and_is_restored(
    spark, crowded
):
    with killed_in_swap(crowded.path, f"day={MON}"):
        crowded.compact(TWO_FILE_COMPACTION_THRESHOLD)
    assert values(crowded.read()) == ALL_ROWS
    crowded.compact(TWO_FILE_COMPACTION_THRESHOLD)
    assert values(spark.read.parquet(crowded.path)) == ALL_ROWS


def test_upsert_interrupted_during_swap_preserves_other_rows_in_partition(
    spark, crowded
):
    updates = [(1, "changed", MON), (2, "moved", WED)]
    expected = [*updates, ROWS[2], *LATER_ROWS[1:], ROWS[3]]
    with killed_in_swap(crowded.path, f"day={MON}"):
        crowded.upsert(
            table(spark, TABLE_SCHEMA, updates),
            removed=table(spark, TABLE_SCHEMA, LATER_ROWS[:1]),
        )
    assert (
        values(crowded.read())
        == values(crowded.rows_of(table(spark, TABLE_SCHEMA, ALL_ROWS)))
        == expected
    )

    crowded.append_new(table(spark, TABLE_SCHEMA, LATER_ROWS[1:]))
    assert values(spark.read.parquet(crowded.path)) == expected
    assert crowded.changed_days("counts") == {MON, TUE, WED}


def test_unpartitioned_table_does_not_revert_to_initial_rows_after_interrupted_swap(
    spark, store, filled
):
    stored_table = filled(UNPARTITIONED_SPEC)
    initial_df = table(spark, TABLE_SCHEMA, [(7, "outdated", MON)])
    with killed_in_swap(stored_table.path, "edition=current"):
        stored_table.upsert(table(spark, TABLE_SCHEMA, [(1, "first", MON)]), initial_df)
    assert values(stored_table.read_or(initial_df), "text") == ["b", "c", "d", "first"]

    stored_table.upsert(table(spark, TABLE_SCHEMA, [(2, "second", TUE)]), initial_df)
    assert values(spark.read.parquet(stored_table.path), "text") == [
        "c",
        "d",
        "first",
        "second",
    ]
    assert spark.read.parquet(store.folder("upkeep/whole/spare")).isEmpty()


def test_rewrite_is_atomic_across_partitions(spark, filled):
    stored_table = filled(TableSpec("plain", TABLE_SCHEMA, key=("id",), day="day"))

    def move_to_thursday():
        stored_table.rewrite(
            stored_table.read_days({MON, None}).withColumn("day", F.lit(THU)),
            {MON, THU, None},
        )

    with failing_after(PartitionBackup, "fill"):
        move_to_thursday()
    assert values(stored_table.read()) == ROWS
    with killed_in_swap(stored_table.path, f"day={MON}"):
        move_to_thursday()
    expected = [(1, "a", THU), *ROWS[1:3], (None, "d", THU)]
    assert values(stored_table.read()) == expected
    assert values(stored_table.read_days({MON, TUE, None})) == [ROWS[1]]

    stored_table.append_new(table(spark, TABLE_SCHEMA, ROWS))
    assert values(spark.read.parquet(stored_table.path)) == expected


def test_index_is_ignored_after_failed_compaction_until_rebuilt(spark, store, crowded):
    with failing_after(KeyIndex, "_write"):
        KeyIndex(spark, store.root, PARTITIONED_SPEC).compact(
            TWO_FILE_COMPACTION_THRESHOLD
        )
    keys_df = table(spark, "id int", [(2,)])
    assert crowded.days_holding(keys_df) == crowded.days()
    crowded.compact(CompactionPolicy())
    assert crowded.days_holding(keys_df) == {TUE}


def test_compact_store_compacts_only_selected_partitions(spark, store, inputs):
    input_dir = inputs(
        reports=[
            report(report_id, march_datetime(4 + report_id // 2))
            for report_id in range(4)
        ]
    )
    for batch_index in range(2):
        store[tables.REPORTS].append(
            with_report_date(InputTables(spark, input_dir).reports).where(
                f"report_id % 2 = {batch_index}"
            )
        )
    summary_df = compact_store(
        spark,
        input_dir,
        out_dir=store.root,
        last_day=MON,
        crowding=CompactionPolicy(most_files=1),
    )
    assert values(summary_df) == [("reports", MON, 2, 1, 2)]
    assert store[tables.REPORTS].file_counts() == {MON: 1, TUE: 2}
    assert set(tables.INDEXED_TABLES) == {
        spec for spec in vars(tables).values() if getattr(spec, "bucket", None)
    }
