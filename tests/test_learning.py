from random import Random

import pytest

from crashlens.jobs.learning import evaluation
from crashlens.operators.features import FeatureConfig
from crashlens.queries import learning
from crashlens.sources.exports import read_delimited
from tests.rows import crash_id, march_datetime, report, stack, values

ADDON = [{"addon_id": 'Bar\t"x"', "addon_version": "2"}]


@pytest.mark.parametrize(
    ("choice", "expected"),
    [
        (FeatureConfig(), ["a.dll", 'bar\t"x"', "x86 with 2 cores"]),
        (FeatureConfig(addons=False, cpu=False), ["a.dll"]),
        (FeatureConfig(cpu=False, versions=True), ["a.dll 1.0", 'bar\t"x" 2']),
    ],
)
def test_feature_config_toggles_feature_types(spark, inputs, choice, expected):
    input_dir = inputs(
        reports=[report(1, dump=stack(modules=["A.dll", "a.DLL"]), addons=ADDON)]
    )
    index_df = learning.feature_index(spark, input_dir, choice=choice)
    assert values(index_df) == [
        (feature, feature_id, 1) for feature_id, feature in enumerate(expected, 1)
    ]


def test_features_missing_from_existing_index_are_dropped(spark, inputs, store):
    learning.feature_index(
        spark,
        inputs(reports=[report(1, dump=stack(), addons=ADDON)]),
        out_dir=store.root,
    )
    new_input_dir = inputs(
        reports=[
            report(2, dump=stack(modules=["new.dll"]), addons=ADDON),
            report(3, signature=" "),
        ]
    )
    matrix_df = learning.feature_matrix(
        spark,
        new_input_dir,
        out_dir=store.root,
        index_dir=store.folder("feature_index"),
    )
    assert values(matrix_df) == [
        (crash_id(2), "draw()", [2, 3]),
        (crash_id(3), "NO_SIGNATURE", []),
    ]
    exported_df = read_delimited(
        spark,
        store.folder("feature_matrix"),
        "uuid string, label string, ids string",
        sep="\t",
    )
    assert values(exported_df, "ids") == ["2 3", None]


def test_model_outperforms_baseline_on_holdout_reports(spark, medium_dir, store):
    predictions = values(
        learning.learn_signature_from_features(spark, medium_dir, out_dir=store.root)
    )
    metrics = evaluation(store)
    assert metrics["reports"] == len(predictions) >= 150
    assert metrics["accuracy"] == pytest.approx(
        sum(row[1] == row[2] for row in predictions) / len(predictions)
    )
    assert metrics["accuracy"] >= metrics["baseline_accuracy"] + 0.10
    assert all(0 <= confidence <= 1 for *_, confidence in predictions)


def test_holdout_labels_do_not_leak_into_predictions(spark, inputs):
    def make_reports(start_id, count, day, signature, module):
        return [
            report(
                start_id + n,
                march_datetime(day),
                signature=signature,
                dump=stack(modules=[module]),
            )
            for n in range(count)
        ]

    training_rows = (
        make_reports(0, 20, 10, "a", "a.dll")
        + make_reports(100, 10, 10, "b", "b.dll")
        + make_reports(200, 30, 10, None, "b.dll")
    )
    holdout_rows = (
        make_reports(300, 50, 28, "a", "b.dll")
        + make_reports(400, 1, 28, "b", "b.dll")
        + make_reports(500, 99, 28, "c", "c.dll")
    )
    predictions_df = learning.learn_signature_from_features(
        spark, inputs(reports=training_rows + holdout_rows)
    )
    assert values(predictions_df, "predicted_label") == ["b"] * 51
    assert len(set(values(predictions_df, "confidence"))) == 1


def test_clustering_recovers_synthetic_environments(spark, inputs):
    rng = Random(2)

    def make_report(report_id):
        cluster_modules = [f"kit{report_id % 3}_{i}.dll" for i in range(5)]
        dump = stack(
            modules=["app.exe", f"noise{rng.randrange(30)}.dll", *cluster_modules]
        )
        return report(report_id, signature=f"sig{rng.randrange(4)}", dump=dump)

    input_dir = inputs(reports=[*map(make_report, range(150)), report(999)])
    clustered_df = learning.cluster_crash_environments(spark, input_dir, clusters=3)
    *rows, featureless_row = values(
        clustered_df, "uuid", "cluster_size", "signature_count", "typical_features"
    )
    assert rows == [
        (crash_id(n), 50, 4, [f"kit{n % 3}_{i}.dll" for i in range(5)])
        for n in range(150)
    ]
    assert featureless_row == (crash_id(999), None, None, None)
