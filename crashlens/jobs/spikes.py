"""Monitor the daily facts for spikes, emitting one alert per spike regardless of its duration."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.times import DAY, Days
from crashlens.operators import spikes
from crashlens.operators.spikes import SpikeRule
from crashlens.plans.scratch import lasting_result
from crashlens.sources import tables
from crashlens.sources.store import Store


def detect_and_alert_spikes(
    store: Store,
    load_counts: Callable[[Days], DataFrame],
    catalog: DataFrame,
    days: Days,
    rule: SpikeRule,
) -> DataFrame:
    """Detect spikes in `days`, append an alert for each one not yet alerted on, and return the detection results.

    `load_counts` returns the daily signature counts for a date range. The lookback is extended only as needed to find
    the start of each spike, so days can be evaluated individually and in any order.
    """
    baseline_period = rule.baseline_days * DAY

    def detect_with_lookback(lookback: timedelta) -> DataFrame:
        with lasting_result(store.spark) as persist_result:
            counts = load_counts(
                Days(days.first and days.first - lookback - baseline_period, days.last)
            )
            detections = persist_result(
                spikes.detect_spikes(counts, catalog, rule).where(
                    days.cover(F.col("report_date"))
                )
            )
        needs_more_history = (
            days.first
            and not detections.where(
                F.col("spike_start") <= days.first - lookback
            ).isEmpty()
        )
        return detect_with_lookback(4 * lookback) if needs_more_history else detections

    result = detect_with_lookback(baseline_period)
    alerts_table = store[tables.SPIKE_ALERTS]
    alerts = spikes.get_spike_alerts(result)
    alerts_table.append_new(alerts, alerts_table.days_in(alerts))
    return result
