"""Extract machine learning features from a crash's environment: its modules, add-ons and CPU."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import stack_text
from crashlens.functions.text import empty_to_null, has_content
from crashlens.plans.joins import join_lookup
from crashlens.plans.projection import with_once
from crashlens.plans.running import with_row_numbers

NO_SIGNATURE_LABEL = "NO_SIGNATURE"


@dataclass(frozen=True)
class FeatureConfig:
    """Feature extraction options. Modules are always included; `versions` appends each module's or add-on's version."""

    addons: bool = True
    cpu: bool = True
    versions: bool = False


DEFAULT_FEATURE_CONFIG = FeatureConfig()


def extract_report_features(
    reports: DataFrame, config: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Return each report's `label` and its distinct, lowercased `features`."""
    header = F.col("header")
    addons = F.coalesce("addons", F.array())

    def format_feature_names(names: Column, versions: Column) -> Column:
        if not config.versions:
            return names
        return F.zip_with(
            names,
            versions,
            lambda name, version: F.when(
                name.isNotNull(), F.concat_ws(" ", name, empty_to_null(version))
            ),
        )

    arrays = [
        format_feature_names(
            stack_text.module_files(header),
            stack_text.module_values(header, "module_version"),
        )
    ]
    if config.addons:
        arrays.append(format_feature_names(addons["addon_id"], addons["addon_version"]))
    if config.cpu:
        arrays.append(F.array(stack_text.cpu_kind(header)))
    features = F.array_distinct(
        F.transform(F.array_compact(F.concat(*arrays)), F.lower)
    )
    label = F.when(has_content(F.col("signature")), F.col("signature")).otherwise(
        NO_SIGNATURE_LABEL
    )
    report_features = with_once(
        reports.withColumn("header", stack_text.extract_header("dump")),
        features=features,
    )
    return report_features.select(
        "uuid", "date_processed", label.alias("label"), "features"
    )


def feature_index(report_features: DataFrame) -> DataFrame:
    """Build the feature vocabulary from the output of `extract_report_features`.

    Each feature gets a 1-based id in lexicographic order and a count of the reports that contain it.
    """
    counts = (
        report_features.select(F.explode("features").alias("feature"))
        .groupBy("feature")
        .count()
    )
    indexed = with_row_numbers(counts, [], ["feature"], "feature_id")
    return indexed.selectExpr("feature", "feature_id", "count AS crash_count")


def feature_matrix(report_features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace `features` with sorted `feature_ids`, dropping out-of-vocabulary features.

    The vocabulary grows with the data, so the lookup is a join. The first column other than `features` must be a
    unique key.
    """
    other_columns = [name for name in report_features.columns if name != "features"]
    exploded = report_features.select(
        *other_columns, F.explode_outer("features").alias("feature")
    )
    return (
        join_lookup(
            exploded,
            vocabulary.select("feature", "feature_id"),
            ["feature"],
            other_columns[0],
            "left",
        )
        .groupBy(*other_columns)
        .agg(F.sort_array(F.collect_set("feature_id")).alias("feature_ids"))
    )
