"""Data skew tests: with broadcast joins and AQE disabled, no shuffle sends most of a hot key's rows to one task."""

import pytest
from pyspark.sql import functions as F

from crashlens.operators import (
    catalog,
    features,
    hangs,
    learning,
    sheets,
    submissions,
    trends,
)
from crashlens.plans.graphs import extend_paths
from crashlens.plans.joins import BROADCAST_THRESHOLD_KEY
from crashlens.session import overridden
from crashlens.streaming.hangs import NUM_SALTS, join_hang_sides
from tests.rows import crash_id, march_datetime, report, submission, table

HOT_KEY_ROW_COUNT = 1200


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_THRESHOLD_KEY: "-1",
    }
    with overridden(spark, settings):
        yield


def get_max_shuffle_read_rows(df):
    """Return the row count of the largest shuffle partition in the physical plan."""
    max_rows = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            shuffled_rdd = node.execute().toJavaRDD()
            for index in range(shuffled_rdd.getNumPartitions()):
                partition_ids = df.sparkSession.sparkContext._gateway.new_array(
                    df.sparkSession._jvm.int, 1
                )
                partition_ids[0] = index
                max_rows = max(
                    max_rows, shuffled_rdd.collectPartitions(partition_ids)[0].size()
                )
    return max_rows


def feature_matrix(spark):
    features_df = spark.range(0, HOT_KEY_ROW_COUNT, 1, 2).selectExpr(
        "string(id) AS uuid", "array('common.dll') AS features"
    )
    return features.feature_matrix(
        features_df, table(spark, "feature string, feature_id int", [("common.dll", 1)])
    )


def predictions(spark):
    matrix_df = spark.range(0, HOT_KEY_ROW_COUNT, 1, 2).selectExpr(
        "string(id) AS uuid", "'a' AS label", "array(1) AS feature_ids"
    )
    model_df = spark.range(2).selectExpr(
        "int(id) AS feature_id", "array(0.5, 0.1) AS weights"
    )
    return learning.predict_labels(matrix_df, model_df, ["a", "b"])


def daily_extract(spark):
    reports_df = table(spark, "reports", [report(i) for i in range(HOT_KEY_ROW_COUNT)])
    bug_ids_df = table(
        spark, "signature string, bug_ids array<bigint>", [("draw()", [1])]
    )
    active_users_df = sheets.count_active_users_for_reports(
        reports_df, table(spark, "raw_adu", [])
    )
    duplicates_df = reports_df.selectExpr("uuid", "'first' AS duplicate_of")
    # Only the empty product catalog is below this broadcast threshold.
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: "1"}):
        return sheets.build_daily_extract(
            reports_df,
            table(spark, "product_versions", []),
            bug_ids_df,
            active_users_df,
            duplicates_df,
            "",
        )


def version_ranks(spark):
    return catalog.rank_versions(
        spark.range(0, HOT_KEY_ROW_COUNT, 1, 2).selectExpr(
            "'one' AS product", "string(id) AS version"
        ),
        "1",
        "2",
    )


def signature_rankings(spark):
    constant_columns = {
        "report_date": march_datetime(5).date(),
        "product_version_id": 1,
        "process_type": "",
        "channel": "",
        "report_count": 1,
    }
    facts_df = spark.range(0, HOT_KEY_ROW_COUNT, 1, 2).select(
        F.col("id").alias("signature"),
        *(F.lit(v).alias(k) for k, v in constant_columns.items()),
    )
    return trends.signature_rankings(facts_df).where("ranking_level = 'all'")


def hang_signatures(spark):
    rows = [report(i, hangid="h", signature=str(i)) for i in range(HOT_KEY_ROW_COUNT)]
    return hangs.count_hang_signature_pairs(
        table(
            spark,
            "reports",
            [*rows, report(HOT_KEY_ROW_COUNT, hangid="h", process_type="plugin")],
        )
    )


def halves_of_one_hang(spark):
    def build_join_side(prefix):
        columns = (
            f"string(id) AS {prefix}_uuid",
            "'h' AS hangid",
            f"timestamp_seconds(id) AS {prefix}_time",
        )
        return spark.range(0, HOT_KEY_ROW_COUNT // 2, 1, 2).selectExpr(*columns)

    with overridden(spark, {"spark.sql.shuffle.partitions": "61"}):
        pairs_df = join_hang_sides(
            build_join_side("browser"), build_join_side("plugin"), NUM_SALTS
        )
        pairs_df._jdf.queryExecution().executedPlan()
    return pairs_df


def copies_of_one_crash(spark):
    raw_df = table(
        spark,
        "raw_crashes",
        [
            submission(receipt_id, crash_id(1))
            for receipt_id in range(HOT_KEY_ROW_COUNT)
        ],
    )
    return submissions.get_deduplicated_crashes(
        submissions.filter_submissions_by_id(raw_df, raw_df.select("uuid")), fields=()
    )


def followers_of_one_report(spark):
    paths_df = spark.range(1, HOT_KEY_ROW_COUNT + 1, 1, 2).selectExpr(
        "id AS node", "0L AS root", "1L AS hops", "false AS finished"
    )
    return extend_paths(paths_df, paths_df)


@pytest.mark.parametrize(
    "operator",
    [
        feature_matrix,
        predictions,
        daily_extract,
        version_ranks,
        signature_rankings,
        hang_signatures,
        halves_of_one_hang,
        copies_of_one_crash,
        followers_of_one_report,
    ],
)
def test_hot_key_is_distributed_across_shuffle_partitions(spark, operator):
    assert 0 < get_max_shuffle_read_rows(operator(spark)) < HOT_KEY_ROW_COUNT / 2
