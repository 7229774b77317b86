"""An inverted index of signatures and stack texts.

A term is a maximal run of ASCII letters, digits and underscores, lower-cased. The index stores posting lists of report
ids per day, field, term, product and version. Each report is shuffled once, as a single row, and each task inverts its
reports in chunks, so a very common term is split across many short rows.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow
from pyarrow import compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.functions.text import empty_to_null
from crashlens.plans.projection import with_once

FIELDS = ("signature", "dump")
CHUNK_BYTES = 8 * 2**20

_TERM_PATTERN = "[A-Za-z0-9_]+"
_SCOPE_COLUMNS = ["report_date", "product", "version"]
_POSTING_LIST_KEY = ["field_name", "term", "product", "version"]


def _latest_report_agg(timestamp_col: str, uuid_col: str) -> Column:
    return F.min(
        F.struct(
            (-F.unix_micros(timestamp_col)).alias("age"), F.col(uuid_col).alias("uuid")
        )
    )


def _aggregate_posting_lists(
    tokenized_df: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Build posting lists, partitioned by day, from reports whose fields hold distinct, space-separated terms."""

    def invert_field(reports: pyarrow.Table, field: str) -> pyarrow.Table:
        sort_keys = [("date_processed", "descending"), ("uuid", "ascending")]
        latest_first_indices = compute.sort_indices(
            reports, sort_keys, null_placement="at_start"
        )
        scope_codes = {
            name: reports[name].combine_chunks().dictionary_encode().indices
            for name in _SCOPE_COLUMNS
        }
        encoded = pyarrow.table(
            {
                **scope_codes,
                "id": reports["report_id"],
                "age": compute.sort_indices(latest_first_indices),
            }
        )
        terms = compute.split_pattern(reports[field].combine_chunks(), " ")
        postings = encoded.take(terms.value_parent_indices()).append_column(
            "term", terms.flatten()
        )
        # Disable threading to preserve the order of the ids.
        posting_lists = postings.group_by(
            [*_SCOPE_COLUMNS, "term"], use_threads=False
        ).aggregate([("id", "list"), ("age", "min")])
        latest_reports = reports.select(
            [*_SCOPE_COLUMNS, "date_processed", "uuid"]
        ).take(latest_first_indices.take(posting_lists["age_min"]))
        columns = [
            *latest_reports.columns,
            pyarrow.repeat(field, len(posting_lists)),
            posting_lists["term"],
            posting_lists["id_list"],
        ]
        return pyarrow.table(columns, schema.names)

    def invert_in_chunks(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for first_batch in batches:
            chunk = [first_batch]
            buffered_bytes = first_batch.nbytes
            while (
                buffered_bytes < chunk_bytes
                and (batch := next(batches, None)) is not None
            ):
                chunk.append(batch)
                buffered_bytes += batch.nbytes
            for field in FIELDS:
                yield from invert_field(
                    pyarrow.Table.from_batches(chunk), field
                ).to_batches()

    schema = StructType.fromDDL(
        """report_date date, product string, version string, latest_at timestamp, latest_uuid string,
        field_name string, term string, report_ids array<bigint>"""
    )
    projected_df = tokenized_df.select(
        *_SCOPE_COLUMNS,
        F.col("report_id").cast("bigint"),
        "date_processed",
        "uuid",
        *FIELDS,
    )
    partitioned_df = projected_df.hint("rebalance", "report_date").sortWithinPartitions(
        *_SCOPE_COLUMNS, "report_id"
    )
    return partitioned_df.mapInArrow(invert_in_chunks, schema)


def _entries(posting_lists_df: DataFrame) -> DataFrame:
    return posting_lists_df.select(
        "report_date", "field_name", "term", F.explode("report_ids").alias("report_id")
    )


def _distinct_terms(field: str) -> Column:
    # Tokenize before lower-casing, because lower-casing maps a few non-ASCII characters to ASCII letters.
    normalized_text = F.lower(
        F.array_join(F.regexp_extract_all(field, F.lit(_TERM_PATTERN), 0), " ")
    )
    return _join_terms(F.array_distinct(F.split(normalized_text, " ")))


def _join_terms(terms: Column) -> Column:
    return empty_to_null(F.array_join(terms, " "))


def build_posting_lists(
    reports_df: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Index reports that have a `report_date`. Each list records its latest report, breaking ties by smallest uuid."""
    return _aggregate_posting_lists(
        reports_df.withColumns({field: _distinct_terms(field) for field in FIELDS}),
        chunk_bytes,
    )


def filter_posting_lists(
    posting_lists_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Rebuild the posting lists, keeping only the given reports."""
    term_aggs = {
        field: F.collect_set(F.when(F.col("field_name") == field, F.col("term")))
        for field in FIELDS
    }
    tokenized_df = (
        _entries(posting_lists_df)
        .groupBy("report_date", "report_id")
        .agg(*(_join_terms(term_aggs[f]).alias(f) for f in FIELDS))
    )
    return _aggregate_posting_lists(
        tokenized_df.join(reports_df.drop(*FIELDS), ["report_date", "report_id"])
    )


def term_statistics(posting_lists_df: DataFrame) -> DataFrame:
    """Return the report count, date range and latest report per field, term, product and version."""
    # Spark uses a sort-based aggregation here, so count the ids first to keep the arrays out of the sort.
    sizes_df = with_once(posting_lists_df, size=F.size("report_ids"))
    return sizes_df.groupBy(*_POSTING_LIST_KEY).agg(
        F.sum("size").alias("report_count"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        _latest_report_agg("latest_at", "latest_uuid")["uuid"].alias("latest_uuid"),
    )


def find_reports(
    posting_lists_df: DataFrame,
    reports_df: DataFrame,
    words: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Return one row per report that contains any term from `words` in any of `fields`, with its `matched_terms`."""
    if unknown_fields := set(fields) - set(FIELDS):
        raise ValueError(
            f"unknown fields {sorted(unknown_fields)}; choose from {', '.join(FIELDS)}"
        )
    terms = [term.lower() for term in re.findall(_TERM_PATTERN, " ".join(words))]
    postings_df = _entries(
        posting_lists_df.where(
            F.col("term").isin(terms) & F.col("field_name").isin(list(fields))
        )
    )
    matches_df = postings_df.groupBy("report_date", "report_id").agg(
        F.sort_array(F.collect_set("term")).alias("matched_terms")
    )
    matched_reports_df = reports_df.join(matches_df, ["report_date", "report_id"])
    return matched_reports_df.select(
        "uuid", "date_processed", "product", "version", "signature", "matched_terms"
    )
