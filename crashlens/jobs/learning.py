"""Jobs that train, save and apply the model that predicts a signature from a crash's environment."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators import features, learning
from crashlens.plans.scratch import materialize, scratch_scope
from crashlens.sources.store import Store

log = logging.getLogger(__name__)


def _model_artifact_path(store: Store, name: str) -> str:
    return store.folder(f"signature_model/{name}")


def _read_class_counts(store: Store) -> dict[str, int]:
    """Return the count per class, most frequent first. The collected rows are bounded by `classes` in `train`."""
    return dict(
        sorted(
            store.spark.read.parquet(_model_artifact_path(store, "classes")).collect(),
            key=lambda row: (-row[1], row[0]),
        )
    )


@scratch_scope()
def train(store: Store, described: DataFrame, classes: int) -> None:
    """Train on the most frequent labels from `extract_report_features`, and save classes, feature index and weights."""
    learning.get_most_frequent_labels(described, classes).write.parquet(
        _model_artifact_path(store, "classes"), "overwrite"
    )
    if class_counts := _read_class_counts(store):
        examples = described.where(F.col("label").isin(*class_counts))
        features.feature_index(examples).write.parquet(
            _model_artifact_path(store, "feature_index"), "overwrite"
        )
        matrix = features.feature_matrix(
            examples,
            store.spark.read.parquet(_model_artifact_path(store, "feature_index")),
        )
        learning.train_naive_bayes(matrix, class_counts).write.parquet(
            _model_artifact_path(store, "weights"), "overwrite"
        )


def score(store: Store, described: DataFrame) -> DataFrame:
    """Return the saved model's predictions for reports whose label is a known class, and save evaluation metrics."""
    classes = list(_read_class_counts(store))
    read_parquet = store.spark.read.parquet
    if not classes:
        return described.selectExpr(
            "uuid", "label", "label AS predicted_label", "0D AS confidence"
        ).limit(0)
    matrix = features.feature_matrix(
        described.where(F.col("label").isin(classes)),
        read_parquet(_model_artifact_path(store, "feature_index")),
    )
    predictions = materialize(
        learning.predict_labels(
            materialize(matrix),
            read_parquet(_model_artifact_path(store, "weights")),
            classes,
        )
    )
    metrics = predictions.agg(
        F.count("*").alias("reports"),
        F.avg((F.col("label") == F.col("predicted_label")).cast("int")).alias(
            "accuracy"
        ),
        F.avg((F.col("label") == classes[0]).cast("int")).alias("baseline_accuracy"),
    )
    metrics.write.parquet(_model_artifact_path(store, "evaluation"), "overwrite")
    log.info("the signature model scored %s", evaluation(store))
    return predictions


def evaluation(store: Store) -> dict[str, float]:
    """Return the last scoring run's metrics, including `accuracy` and the majority-class `baseline_accuracy`."""
    return (
        store.spark.read.parquet(_model_artifact_path(store, "evaluation"))
        .first()
        .asDict()
    )
