"""Pseudonymize PII with keyed surrogates that are consistent across a corpus.

All mentions of an entity map to one surrogate, across documents and spellings, which preserves coreference.
Surrogates are checked for collisions with each other and with every real entity in the corpus, so two entities never
merge and none receives another's real value. The scratch tables hold raw PII while the job runs and are then removed.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, count, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.arrays import bind_once
from crashlens.llm.batches import map_batches, map_texts
from crashlens.llm.columns import row_key, unique_column_name, join_by_row_key
from crashlens.llm.entities import PiiDetector
from crashlens.llm.surrogates import SurrogateGenerator, spelled_like
from crashlens.plans.joins import join_lookup
from crashlens.plans.scratch import keeping_only_result, materialize

_ENTITY_KEY = ["kind", "identity"]
_CANDIDATES_PER_BATCH = 10_000
_MENTIONS_SCHEMA = """mentions array<struct<start: int, end: int, kind: string, identity: string, style: string,
    written: string, byte_start: int>>"""


def _locate_mentions(text_bytes: bytes, detector: PiiDetector) -> Iterator[tuple]:
    text = text_bytes.decode(errors="surrogateescape")
    char_offset = 0
    byte_offset = 0
    # Replace each invalid UTF-8 byte with a question mark, which preserves the offsets of all other bytes.
    text = text.encode(errors="replace").decode()
    for mention in detector.mentions(text):
        char_offset, byte_offset = mention.start, byte_offset + len(
            text[char_offset : mention.start].encode()
        )
        yield *mention, text[mention.start : mention.end], byte_offset


def _detect_mentions(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    def detect(texts: pa.Array) -> list[list]:
        mentions = [[] for _ in range(len(texts))]
        strings = texts.cast(pa.large_binary()).view(pa.large_string())
        for index in pc.indices_nonzero(
            pc.match_substring_regex(strings, detector.cue)
        ).to_pylist():
            mentions[index] = list(_locate_mentions(texts[index].as_py(), detector))
        return [mentions]

    keyed_df = docs.select(row_key().alias("row"), "text")
    return map_texts(keyed_df, detect, _MENTIONS_SCHEMA, ["row"]).select(
        "row", F.inline("mentions")
    )


def _generate_surrogate_candidates(
    entities: DataFrame, maker: SurrogateGenerator, max_attempts: int
) -> DataFrame:
    """Generate up to `max_attempts` candidates per entity. A null `surrogate` means that its format is exhausted."""

    def iter_candidates(batch: pa.RecordBatch) -> Iterator[tuple]:
        for entity in batch.to_pylist():
            for attempt in range(max_attempts):
                yield entity["kind"], entity["identity"], attempt, (
                    value := maker.propose(**entity, attempt=attempt)
                )
                if value is None:
                    break

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        rows = chain.from_iterable(map(iter_candidates, batches))
        while batch_rows := list(islice(rows, _CANDIDATES_PER_BATCH)):
            yield zip(*batch_rows, strict=True)

    schema = "kind string, identity string, attempt int, surrogate string"
    return map_batches(entities.select(*_ENTITY_KEY, "style"), generate_batches, schema)


@keeping_only_result
def assign_surrogates(entities: DataFrame, maker: SurrogateGenerator) -> DataFrame:
    """Assign each distinct (`kind`, `identity`, `style`) entity a unique `surrogate` that matches no real value.

    Each entity picks its first available candidate. On a collision the smallest identity wins, and the others retry
    with twice as many candidates in the next iteration. Raises ValueError if an entity's format has no values left.
    """
    pending_df = materialize(entities)
    reserved_df = pending_df.selectExpr("kind", "identity AS surrogate")
    assigned_dfs = []
    for iteration in count():
        available_df = _generate_surrogate_candidates(
            pending_df, maker, 2**iteration
        ).join(reserved_df, ["kind", "surrogate"], "left_anti")
        proposals_df = available_df.groupBy(*_ENTITY_KEY).agg(
            F.min_by("surrogate", "attempt").alias("surrogate")
        )
        assigned_dfs.append(
            materialize(
                proposals_df.groupBy("kind", "surrogate").agg(
                    F.min("identity").alias("identity")
                )
            )
        )
        n_assigned, exhausted_kind = (
            assigned_dfs[-1]
            .agg(F.count("*"), F.min(F.when(F.isnull("surrogate"), F.col("kind"))))
            .first()
        )
        if exhausted_kind:
            raise ValueError(
                f"a format of the kind {exhausted_kind} has no free value left for a surrogate"
            )
        if n_assigned == pending_df.count():
            return reduce(DataFrame.union, assigned_dfs)
        reserved_df = reserved_df.union(assigned_dfs[-1].select("kind", "surrogate"))
        pending_df = materialize(
            pending_df.join(assigned_dfs[-1], _ENTITY_KEY, "left_anti")
        )


def _format_surrogates(mentions_df: DataFrame) -> DataFrame:
    """Add a `new` column with each mention's surrogate, formatted to match the original mention."""

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            columns = (
                batch[name].to_pylist()
                for name in ("written", "kind", "identity", "surrogate")
            )
            yield *batch.columns, list(map(spelled_like, *columns))

    return map_batches(
        mentions_df, format_batches, mentions_df.withColumn("new", F.lit("")).schema
    )


@keeping_only_result
def _build_replacement_spans(
    docs: DataFrame, detector: PiiDetector, maker: SurrogateGenerator
) -> DataFrame:
    """Return the sorted replacement `spans` of each `row` that has mentions.

    A span holds the byte range to keep before the mention, the replacement text, and its offset in the output text.
    """
    mentions_df = materialize(_detect_mentions(docs, detector).distinct())
    # If the mentions of a name differ in style, a gendered style takes precedence over neutral.
    style = F.coalesce(F.max(F.nullif("style", F.lit("neutral"))), F.lit("neutral"))
    surrogates_df = assign_surrogates(
        mentions_df.groupBy(*_ENTITY_KEY).agg(style.alias("style")), maker
    )
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    byte_end = F.col("byte_start") + F.octet_length("written")
    length_delta = F.length("new") - F.length("written")
    spans_df = _format_surrogates(
        join_lookup(mentions_df, surrogates_df, _ENTITY_KEY, "row")
    ).select(
        "row",
        F.struct(
            "byte_start",
            "kind",
            "new",
            byte_end.alias("byte_end"),
            F.zeroifnull(F.max(byte_end).over(preceding_window)).alias("kept_from"),
            (F.col("start") + F.zeroifnull(F.sum(length_delta).over(preceding_window)))
            .cast("int")
            .alias("start"),
        ).alias("span"),
    )
    return spans_df.groupBy("row").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _apply_replacements(text_bytes: Column, spans: Column) -> Column:
    """Replace the spans in a text. Slicing by byte offset keeps the runtime linear for any number of spans."""

    def build_segment(span: Column) -> Column:
        prefix = F.substr(
            text_bytes, span["kept_from"] + 1, span["byte_start"] - span["kept_from"]
        )
        return F.concat(prefix.cast("string"), span["new"])

    suffix = F.substr(text_bytes, F.element_at(spans, -1)["byte_end"] + 1).cast(
        "string"
    )
    return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)


def _entity_struct(span: Column) -> Column:
    end = span["start"] + F.length(span["new"])
    return F.struct(
        span["kind"].alias("kind"), span["start"].alias("start"), end.alias("end")
    )


def replace_personal_data(
    docs: DataFrame, key: bytes, detector: PiiDetector | None = None
) -> DataFrame:
    """Replace the PII in `text`, and add an `entities` column with the kind and character span of each surrogate.

    Other columns are preserved, but an existing `entities` column is overwritten. Texts without PII, including null
    and empty ones, are unchanged. Duplicate rows and rows with a null id are processed like any others. The result is
    deterministic for a given key and corpus.
    """
    detector = detector or PiiDetector()
    spans_col = unique_column_name(docs, "spans")
    joined_df = join_by_row_key(
        docs,
        _build_replacement_spans(
            docs, detector, SurrogateGenerator(key, detector.given_names)
        ),
        spans_col,
    )
    replaced_text = bind_once(
        F.col("text").cast("binary"),
        lambda text_bytes: _apply_replacements(text_bytes, F.col(spans_col)),
    )
    output_columns = {
        "text": F.when(F.isnotnull(spans_col), replaced_text).otherwise(F.col("text")),
        "entities": F.coalesce(F.transform(spans_col, _entity_struct), F.array()),
    }
    return joined_df.withColumns(output_columns).drop(spans_col)
