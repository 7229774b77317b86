"""Signature classification and clustering based on crash environment features."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.operators.features import (
    NO_SIGNATURE_LABEL,
    feature_index,
    feature_matrix,
)
from crashlens.plans.joins import join_lookup
from crashlens.plans.ranking import top_n_per_group, top_n_with_totals
from crashlens.plans.scratch import keeping_only_result, materialize

# Reserved feature id for the model row that holds each class's intercept.
INTERCEPT_FEATURE_ID = 0

_NUM_TYPICAL_FEATURES = 5


def get_most_frequent_labels(matrix: DataFrame, num_labels: int) -> DataFrame:
    """Return the `num_labels` most frequent labels and their `reports` counts, excluding `NO_SIGNATURE_LABEL`."""
    counts = (
        matrix.where(F.col("label") != NO_SIGNATURE_LABEL)
        .groupBy("label")
        .agg(F.count("*").alias("reports"))
    )
    return counts.orderBy(F.desc("reports"), "label").limit(num_labels)


def train_naive_bayes(
    matrix: DataFrame, class_sizes: dict[str, int], smoothing: float = 10.0
) -> DataFrame:
    """Train a Bernoulli naive Bayes model, returning per-class `weights` for each `feature_id` in `class_sizes` order.

    A feature's per-class rate is shrunk towards its overall rate with a pseudocount of `smoothing`, which limits the
    influence of rare features. The model is a DataFrame rather than an object because the vocabulary is unbounded.
    """
    total = sum(class_sizes.values())
    counts = (
        matrix.where(F.col("label").isin(*class_sizes))
        .select("label", F.explode("feature_ids").alias("feature_id"))
        .groupBy("feature_id")
        .agg(
            F.array(
                *(F.count_if(F.col("label") == label) for label in class_sizes)
            ).alias("in_class"),
            ((F.count("*") + 1) / (total + 2)).alias("overall"),
        )
    )
    rates = [
        (F.get("in_class", i) + smoothing * F.col("overall")) / (size + smoothing)
        for i, size in enumerate(class_sizes.values())
    ]
    intercepts = [
        F.log(F.lit(size / total)) + F.zeroifnull(F.sum(F.log1p(-rate)))
        for rate, size in zip(rates, class_sizes.values(), strict=True)
    ]
    model = counts.select(
        "feature_id",
        F.array(*(F.log(rate / (1 - rate)) for rate in rates)).alias("weights"),
    ).union(counts.agg(F.lit(INTERCEPT_FEATURE_ID), F.array(*intercepts)))
    # Decimal sums are order-independent, so identical features always produce identical predictions.
    return model.withColumn("weights", F.col("weights").cast("array<decimal(18,6)>"))


def predict_labels(
    matrix: DataFrame, model: DataFrame, classes: list[str]
) -> DataFrame:
    """Predict the most likely class for each row of a feature matrix, with its probability as `confidence`."""
    intercepts = model.where(F.col("feature_id") == INTERCEPT_FEATURE_ID).first()[
        "weights"
    ]
    logits = (
        F.zeroifnull(F.sum(F.get("weights", i))) + F.lit(intercept)
        for i, intercept in enumerate(intercepts)
    )
    exploded = matrix.select(
        "uuid", "label", F.explode_outer("feature_ids").alias("feature_id")
    )
    weighted = join_lookup(exploded, model, ["feature_id"], "uuid", "left")
    scored = weighted.groupBy("uuid", "label").agg(
        F.array(*logits).cast("array<double>").alias("scores")
    )
    max_score = F.array_max("scores")
    return scored.select(
        "uuid",
        "label",
        F.element_at(
            F.lit(classes), F.array_position("scores", max_score).cast("int")
        ).alias("predicted_label"),
        (
            1
            / F.aggregate(
                "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
            )
        ).alias("confidence"),
    )


def _build_environment_vectors(report_features: DataFrame) -> DataFrame:
    """Return each distinct `environment` with its `reports` count and a sparse binary feature vector, `present`."""
    environments = materialize(
        report_features.groupBy("environment").agg(
            F.count("*").alias("reports"), F.first("features").alias("features")
        )
    )
    index = materialize(feature_index(environments))
    ones = "array_repeat(1D, size(feature_ids))"
    sparse = F.expr(
        f"named_struct('type', 0, 'size', {index.count() + 1}, 'indices', feature_ids, 'values', {ones})"
    )
    # Round-trip through JSON: from_json is the only built-in that can construct an ML vector from its fields.
    vector_json = F.to_json(F.struct(sparse.alias("vector")))
    feature_vector = F.from_json(vector_json, StructType().add("vector", VectorUDT()))[
        "vector"
    ]
    vectors = feature_matrix(environments, index).select(
        "environment", "reports", feature_vector.alias("present")
    )
    return materialize(vectors.sortWithinPartitions("environment"))


@keeping_only_result
def assign_clusters(described: DataFrame, clusters: int, seed: int = 0) -> DataFrame:
    """Add a `cluster_id` to the output of `extract_report_features`, null for reports without features.

    K-means runs on the distinct environments, weighted by report count. Each feature has its own dimension, and IDF
    down-weights features that appear in nearly every environment.
    """
    without_features = described.where("size(features) = 0").withColumn(
        "cluster_id", F.lit(None).cast("int")
    )
    environment_hash = F.sha2(F.to_json(F.sort_array("features")), 256)
    with_features = described.where("size(features) > 0").withColumn(
        "environment", environment_hash
    )
    if with_features.isEmpty():
        return without_features
    stages = [
        IDF(inputCol="present", outputCol="telling"),
        Normalizer(inputCol="telling", outputCol="vector"),
        KMeans(
            featuresCol="vector",
            predictionCol="cluster_id",
            weightCol="reports",
            k=clusters,
            seed=seed,
        ),
    ]
    vectors = _build_environment_vectors(with_features)
    labels = (
        Pipeline(stages=stages)
        .fit(vectors)
        .transform(vectors)
        .select("environment", "cluster_id")
    )
    return (
        join_lookup(with_features, labels, ["environment"], "uuid")
        .drop("environment")
        .unionByName(without_features)
    )


def describe_clusters(clustered_reports: DataFrame) -> DataFrame:
    """Return each cluster's size, distinct signature count, most frequent signature and `typical_features`.

    A feature is typical if it is common within the cluster and rare outside it.
    """
    members = clustered_reports.where("cluster_id IS NOT NULL")
    label_counts = members.groupBy("cluster_id", "label").agg(
        F.count("*").alias("reports"), F.lit(1).alias("labels")
    )
    totals = {"cluster_size": "reports", "signature_count": "labels"}
    cluster_stats = top_n_with_totals(
        label_counts, ["cluster_id"], "label", ["reports", "labels"], totals, 1
    )

    feature_counts = (
        members.withColumn("feature", F.explode("features"))
        .groupBy("cluster_id", "feature")
        .count()
    )
    overall_counts = feature_counts.groupBy("feature").agg(
        F.sum("count").alias("overall")
    )
    order_by = [F.expr("count / overall * count").desc(), "feature"]
    typical_features = (
        top_n_per_group(
            feature_counts.join(overall_counts, "feature"),
            ["cluster_id"],
            order_by,
            _NUM_TYPICAL_FEATURES,
        )
        .groupBy("cluster_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("list_position", "feature")))[
                "feature"
            ].alias("typical_features")
        )
    )
    return cluster_stats.selectExpr(
        "cluster_id", *totals, "label AS top_signature"
    ).join(typical_features, "cluster_id")
