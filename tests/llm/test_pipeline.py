from hashlib import sha256
from random import Random

import corpus_pipeline
from crashlens.sources.inputs import table_path
from tests.llm.corpus import documents, generate_prose, with_clashing_columns
from tests.rows import table, values


def write_tables(spark, input_dir, doc_rows, label_rows, benchmark_rows):
    with_clashing_columns(documents(spark, doc_rows)).coalesce(2).write.parquet(
        table_path(input_dir, "documents")
    )
    table(spark, "doc_id bigint, toxic int", label_rows).write.parquet(
        table_path(input_dir, "labels")
    )
    table(spark, "item_id bigint, text string", benchmark_rows).write.parquet(
        table_path(input_dir, "benchmark")
    )
    return str(input_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, monkeypatch):
    rng = Random(1)
    texts, benchmark_text = {
        doc_id: generate_prose(rng, 15) for doc_id in range(200)
    }, generate_prose(rng, 4)
    # Toxic documents contain a made-up insult. The last one is unlabeled.
    toxic_ids = range(160, 200)
    texts |= {
        doc_id: f"You grobnitz. {texts[doc_id]} Such a grobnitz!"
        for doc_id in toxic_ids
    }
    texts |= {
        200: texts[1],
        201: texts[2] + " More.",
        202: f"{generate_prose(rng, 9)} {benchmark_text}",
        203: None,
        204: "",
    }
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(199)]
    input_dir = write_tables(
        spark, tmp_path, [*texts.items(), (5, texts[5])], labels, [(1, benchmark_text)]
    )

    stage_inputs = []

    def spy_on(stage):
        def run(spark, docs_df, input_dir):
            stage_inputs.append((docs_df.columns, values(docs_df, "doc_id")))
            return stage(spark, docs_df, input_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(spark, input_dir)
    columns_by_stage, ids_by_stage = zip(*stage_inputs, strict=True)
    assert all(columns == columns_by_stage[0] for columns in columns_by_stage)
    assert [
        set(before) - set(after)
        for before, after in zip(ids_by_stage, ids_by_stage[1:], strict=False)
    ] == [
        set(toxic_ids),
        {1, 203},
        {201},
        {202},
    ]
    assert values(result_df, "doc_id", "decoded_sha256") == [
        (n, sha256(texts[n].encode()).hexdigest()) for n in ids_by_stage[-1]
    ]
    assert ids_by_stage[-1].count(5) == 1


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
