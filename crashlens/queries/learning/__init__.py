"""Feature extraction, classification and clustering of crash environments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.times import as_utc
from crashlens.jobs import learning as learning_jobs
from crashlens.operators import features, learning
from crashlens.operators.features import DEFAULT_FEATURE_CONFIG, FeatureConfig
from crashlens.plans.joins import broadcast_if_small
from crashlens.plans.scratch import materialize
from crashlens.sources import exports
from crashlens.sources.inputs import InputTables
from crashlens.sources.store import Store


def feature_index(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    choice: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Assign an ID to each module, add-on and CPU feature across all crashes, and write the index as TSV."""
    index = materialize(
        features.feature_index(
            features.extract_report_features(
                InputTables(spark, data_dir).reports, choice
            )
        )
    )
    folder = Store(spark, out_dir).folder("feature_index")
    exports.write_delimited(index, folder, columns=["feature_id", "feature"], sep="\t")
    return index


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    choice: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    index_dir: str | None = None,
) -> DataFrame:
    """Write each crash's label and sparse feature IDs, using the index in `index_dir` or building a new one."""
    report_features = features.extract_report_features(
        InputTables(spark, data_dir).reports, choice
    ).drop("date_processed")
    if index_dir:
        index = exports.read_delimited(
            spark, index_dir, "feature_id int, feature string", sep="\t"
        ).fillna("")
    else:
        report_features = materialize(report_features)
        index = materialize(features.feature_index(report_features))
    matrix = materialize(features.feature_matrix(report_features, index))
    serialized_matrix = matrix.withColumn(
        "feature_ids", F.concat_ws(" ", F.col("feature_ids").cast("array<string>"))
    )
    exports.write_delimited(
        serialized_matrix, Store(spark, out_dir).folder("feature_matrix"), sep="\t"
    )
    return matrix


def learn_signature_from_features(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    train_before: datetime = datetime(2024, 3, 25, tzinfo=UTC),
    classes: int = 10,
) -> DataFrame:
    """Train a classifier for the most frequent signatures on environment features alone, and score later reports."""
    store = Store(spark, out_dir)
    report_features = materialize(
        features.extract_report_features(InputTables(spark, data_dir).reports)
    )
    is_training = F.col("date_processed") < as_utc(train_before)
    learning_jobs.train(store, report_features.where(is_training), classes)
    return learning_jobs.score(store, report_features.where(~is_training))


def cluster_crash_environments(
    spark: SparkSession, data_dir: str, *, clusters: int = 12, seed: int = 0
) -> DataFrame:
    """Cluster crashes by environment, and join each to its cluster's size, signature distribution and typical features."""
    report_features = materialize(
        features.extract_report_features(InputTables(spark, data_dir).reports).drop(
            "date_processed"
        )
    )
    assignments = learning.assign_clusters(report_features, clusters, seed)
    summary = materialize(learning.describe_clusters(assignments))
    return assignments.join(broadcast_if_small(summary), "cluster_id", "left").select(
        "uuid", "label", *summary.columns
    )
