"""Jobs that maintain the daily history of modules, add-ons and CPUs correlated with each crash signature."""

from functools import partial

from pyspark.sql import DataFrame

from crashlens.operators import correlations
from crashlens.operators.correlations import DAILY_POPULATION_KEY, CorrelationScope
from crashlens.operators.reports import filter_submitted_on
from crashlens.plans.actions import run_concurrently
from crashlens.plans.projection import union_all
from crashlens.plans.scratch import materialize, scratch_scope
from crashlens.sources import tables
from crashlens.sources.store import Store

_FLAGGED_TABLES = {"module": tables.FLAGGED_MODULES, "addon": tables.FLAGGED_ADDONS}


@scratch_scope()
def update_history(
    store: Store, reports: DataFrame, lookups: DataFrame, scope: CorrelationScope
) -> None:
    """Overwrite `scope.days` in the four correlation tables, computing correlations per day and OS across all products.

    A flagged item has one summary row with a null `item_version`, plus a detail row for each version seen on that OS.
    """
    counts = materialize(
        correlations.count_items_by_group(
            filter_submitted_on(reports, scope.days), population=DAILY_POPULATION_KEY
        )
    )
    suspects = materialize(
        correlations.find_suspect_items(counts, scope.min_crashes, scope.gap)
    )
    flagged = union_all(
        suspects, correlations.compute_version_breakdown(counts, suspects, lookups)
    )
    outputs = {
        tables.TESTED_GROUPS: correlations.filter_large_groups(
            counts, scope.min_crashes
        ),
        tables.GROUP_CPUS: correlations.compute_cpu_shares(counts, scope.min_crashes),
        **{
            spec: flagged.where(flagged["kind"] == kind)
            for kind, spec in _FLAGGED_TABLES.items()
        },
    }
    run_concurrently(
        store.spark,
        *(partial(store[spec].replace, df, scope.days) for spec, df in outputs.items())
    )


def read_flag_history(store: Store) -> DataFrame:
    """Return the result of `summarize_suspect_history` over all stored days."""
    flagged = union_all(*(store[spec].read() for spec in _FLAGGED_TABLES.values()))
    return correlations.summarize_suspect_history(
        store[tables.TESTED_GROUPS].read(), flagged.where("item_version IS NULL")
    )
