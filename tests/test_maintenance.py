from datetime import date

import pytest

from crashlens.jobs.maintenance import compute_extract_cutoff, extract_recent
from crashlens.queries import maintenance
from crashlens.sources import tables
from crashlens.sources.inputs import InputTables
from tests.comparison import assert_same_rows
from tests.rows import march_datetime, values


def test_retention_deletes_only_expired_rows_and_is_idempotent(spark, small_dir, store):
    first_run_df = maintenance.apply_retention(spark, small_dir, out_dir=store.root)
    assert len(set(values(first_run_df.where("rows_kept = 0"), "table_name"))) == 4
    assert (
        maintenance.apply_retention(spark, small_dir, out_dir=store.root)
        .where("rows_kept != rows_before")
        .isEmpty()
    )
    reports_df = InputTables(spark, small_dir).reports
    stored_df = spark.read.parquet(store[tables.REPORTS].path).drop("report_date")
    assert_same_rows(
        stored_df, reports_df.where(reports_df.date_processed >= march_datetime(18))
    )


def test_extract_preserves_rows_and_schemas_and_overwrites_on_rerun(
    spark, small_dir, store
):
    for weeks in (3, 1):
        maintenance.extract_recent_subset(
            spark, small_dir, out_dir=store.root, weeks=weeks
        )
    source = InputTables(spark, small_dir)
    subset = InputTables(spark, store.folder("recent_subset"))
    for table_name in (
        "reports",
        "raw_adu",
        "processor_jobs",
        "product_versions",
        "top_sites",
        "lookups",
    ):
        assert (
            subset.as_written(table_name).schema == source.as_written(table_name).schema
        )
    reports_df = source.reports
    assert_same_rows(
        subset.reports,
        reports_df.where(reports_df.date_processed >= march_datetime(25)),
    )


def test_extract_cutoff_aligns_to_monday():
    assert [
        compute_extract_cutoff(date(2024, 3, day), 2).day for day in (25, 26, 31)
    ] == [11, 18, 18]


def test_extract_refuses_to_overwrite_its_input(spark, inputs):
    input_dir = inputs()
    with pytest.raises(ValueError, match="its own input"):
        extract_recent(
            InputTables(spark, input_dir), f"file:{input_dir}/", date(2024, 3, 18)
        )
