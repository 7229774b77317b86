"""Helpers for building small test corpora. All texts, names, numbers and credentials in these tests are synthetic."""

import os
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import crashlens.llm
from crashlens.queries.statements import load_statements
from crashlens.sources.inputs import table_path
from tests.comparison import assert_matches_sql
from tests.rows import table

NO_BREAK_SPACE, EM_SPACE = chr(0xA0), chr(0x2003)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "one",
    "  It's   spaced,\n\nisn't it?  ",
    "dots...,'s a.b Z.'t 3.5, é.",
    f"wide{NO_BREAK_SPACE} blanks{EM_SPACE}\n{EM_SPACE} here \x1c x\x85 y",
    "Straße ΣΟΦΟΣ İ 漢字かな 😀 e" + chr(0x301) + " \x00",
    "before<|endoftext|>after <|startoftext|> 12345 !!!",
    "a" * 3000,
]
# Column names that the operators use internally or that require quoting.
CLASHING_COLUMNS = (
    "row",
    "digest",
    "Keep_Id",
    "dropped_id",
    "score",
    "words",
    "bucket",
    "draw",
    "rank",
    "position",
    "spans",
    "spans_key",
    "items_held",
    "item",
    "component_id",
    "_salt",
    "_place",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id bigint, text string", list(rows))


def benchmark(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "item_id bigint, text string", list(rows))


def extract_reference_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*(F.lit(name).alias(name) for name in CLASHING_COLUMNS), "*")


def assert_clashing_columns_preserved(rows: DataFrame) -> None:
    assert tuple(rows.columns[: len(CLASHING_COLUMNS)]) == CLASHING_COLUMNS
    assert {tuple(row[: len(CLASHING_COLUMNS)]) for row in rows.collect()} == {
        CLASHING_COLUMNS
    }


def generate_words(rng: Random, num_words: int) -> list[str]:
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu", "dé", "gö"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(rng: Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(generate_words(rng, rng.randint(4, 12))).capitalize() + "."
        for _ in range(num_sentences)
    )


def edited(rng: Random, words: Sequence[str], num_edits: int) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return words


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pyarrow.parquet.read_table(
        table_path(data_dir, table_name), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def get_vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def assert_query_matches_sql(spark: SparkSession, query, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
        )
    statements = load_statements(Path(crashlens.llm.__file__).parent)
    assert_matches_sql(query(spark, data_dir), connection, statements[query.__name__])


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def generate_punctuation_texts():
    """Return one text per ASCII punctuation mark.

    In each text, the mark follows every non-NUL one- and two-byte UTF-8 character, plus some longer sequences.
    """
    characters = [*map(chr, range(1, 0x810)), "語", "😀", "e\u0301", "<|endoftext|>"]
    return [
        " ".join(f"a{character}{mark}s{mark}{mark}" for character in characters)
        for mark in string.punctuation
    ]
