"""Prepare LLM training data: filter toxic documents, deduplicate, decontaminate against benchmarks, then tokenize.

Each stage consumes the previous stage's output. All but the last return a subset of the `documents` rows, unmodified.
`sf_dir` is the directory containing the `documents`, `labels` and `benchmark` tables.

Every stage processes the full text without truncation and returns an empty DataFrame for empty input. The filter
stages pass extra columns through, even if their names collide with an operator's internal columns.
"""

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.decontamination import drop_contaminated
from crashlens.llm.exact_dedup import drop_exact_duplicates
from crashlens.llm.near_dedup import drop_near_duplicates
from crashlens.llm.queries import read_table, tokenize_documents, fit_toxicity_model
from crashlens.llm.toxicity import drop_toxic
from crashlens.plans.scratch import keeping_only_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`.

    Classification depends only on the text, so duplicate rows get the same result and null ids have no effect. Null
    text is scored as an empty string, which carries no evidence of toxicity.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id.

    Null and empty texts are treated as equal. Null ids rank lowest, and fully duplicated rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with no words or a null id are never matched and are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Matching depends only on the text. Null or empty texts and benchmark items with no words never match.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text to `token_ids` and decode it again, with a digest of both for auditing.

    Returns one row per input row, including duplicates and null ids. Null or empty text produces no tokens. Extra
    columns are dropped.
    """
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


@keeping_only_result
def _run_stages(docs: DataFrame, stages: list, sf_dir: str) -> DataFrame:
    """Run the stages recursively, materializing each result as Parquet and then deleting the previous one."""
    *upstream_stages, (_, stage) = stages
    return stage(
        docs.sparkSession,
        _run_stages(docs, upstream_stages, sf_dir) if upstream_stages else docs,
        sf_dir,
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared scratch directory."""
    return _run_stages(read_table(spark, sf_dir, "documents"), STAGES, sf_dir)
