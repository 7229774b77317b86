from datetime import date

import pytest

from crashlens.operators.spikes import SpikeRule
from crashlens.queries import trends
from crashlens.sources import tables
from tests.rows import table, values, version


@pytest.fixture
def detect(spark, inputs, store):
    """Return a function that stores ``{signature: {day of March: count}}`` as facts and runs spike detection."""
    input_dir = inputs(product_versions=[version(1)])

    def run(counts, **options):
        rows = [
            {
                "report_date": date(2024, 3, day),
                "product_version_id": 1,
                "signature": signature,
                "report_count": count,
            }
            for signature, daily_counts in counts.items()
            for day, count in daily_counts.items()
        ]
        store[tables.SIGNATURE_COUNTS].replace(
            table(spark, tables.SIGNATURE_COUNTS.columns, rows)
        )
        return trends.detect_signature_spikes(
            spark, input_dir, facts_dir=store.root, out_dir=store.root, **options
        )

    return run


def test_spike_requires_baseline_minimum_count_and_minimum_factor(detect):
    counts = {
        "steady": {1: 280, 8: 222, 16: 50},
        "exact": {1: 10, 8: 30},
        "short": {1: 10, 8: 29},
        "": {8: 10},
        "rare": {8: 9},
    }
    result_df = detect(counts)
    assert values(result_df.where("is_spike"), "signature", "expected_count") == [
        ("", 0),
        ("exact", 10),
    ]
    assert {
        day.day
        for day in values(result_df.where("expected_count IS NULL"), "report_date")
    } == {1, 16}


def test_out_of_order_daily_runs_find_multi_day_spike_start_and_alert_once(
    detect, store
):
    days = range(1, 13)
    counts = {
        "steady": dict.fromkeys(days, 10**12),
        "rising": {day: 10 * 4**day for day in days if day != 11},
    }
    for day, expected_start_day in ((10, 2), (12, 12), (3, 2)):
        result_df = detect(
            counts,
            baseline_days=1,
            first_day=date(2024, 3, day),
            last_day=date(2024, 3, day),
        )
        assert values(result_df.where("is_spike"), "spike_start") == [
            date(2024, 3, expected_start_day)
        ]
    assert [
        day.day for day in values(store[tables.SPIKE_ALERTS].read(), "spike_start")
    ] == [2, 12]


def test_spike_rule_rejects_zero_baseline_days():
    with pytest.raises(ValueError, match="at least one day"):
        SpikeRule(baseline_days=0)
