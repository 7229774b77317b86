"""Byte-level BPE tokenization using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
So of all tokens ending at a given byte, only one can follow the last token of the preceding prefix. The **prefix
table** stores that token for every byte, and backtracking through it yields the encoding. Each entry depends only on
the preceding bytes, so appending extends the table, and an edit changes it only up to the end of the edited word.

Texts are pre-tokenized with `SPLIT_PATTERN`, and each pre-token has its own table. There are no special tokens. Null
or empty text produces no token ids. All operators map rows one-to-one without a shuffle, regardless of `doc_id`.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from itertools import accumulate
from pathlib import Path
from struct import pack

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import (
    SLICE_BYTES,
    flatten,
    map_batches,
    map_texts,
    chunk_offsets_by_size,
    decode_codes,
    unpack_ids,
)
from crashlens.llm.columns import text_or_empty
from crashlens.llm.words import WordCache, Words, token_barriers

# Matches contractions, letters, digits, symbols and whitespace. No match crosses from non-whitespace into whitespace.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers assigned after Unicode 16, as hexadecimal code points. tiktoken treats them as symbols.
_RECENT_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_RECENT_UNICODE_PATTERN = re.compile(
    "[{}]".format(
        re.sub(
            r"\s*(\w+)", lambda match: chr(int(match[1], 16)), _RECENT_UNICODE_RANGES
        )
    )
)

_NEXT_WORD_END = regex.compile(r"\S(?=\s)|\Z")
_PREVIOUS_WORD_END = regex.compile(r"(?r)\S(?=\s)|\A")
_MAX_CACHED_PAIRS = 400_000


def _encode_utf8(text: str) -> bytes:
    return text.encode(errors="surrogateescape")


def split(text: str) -> list[str]:
    """Pre-tokenize text with `SPLIT_PATTERN` under Unicode 16 rules, even though `regex` ships newer tables."""
    if text.isascii() or not _RECENT_UNICODE_PATTERN.search(text):
        return SPLIT_PATTERN.findall(text)
    return [
        text[match.start() : match.end()]
        for match in SPLIT_PATTERN.finditer(_RECENT_UNICODE_PATTERN.sub("?", text))
    ]


class Codec:
    """BPE encoder and decoder based on prefix tables, for a vocabulary given as a token-to-rank mapping."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._token_array = pa.array(self._tokens, pa.large_binary())
        self._known_pairs: dict[int, bool] = {}
        self._packed_words = WordCache(self._pack_words, pa.large_binary())

    @classmethod
    def load(cls, path: str | Path) -> "Codec":
        """Load a rank file containing one base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in lines})

    def _survives_merging(self, tokens: list[bytes]) -> bool:
        """Return whether merging the bytes of one or two tokens, lowest rank first, reproduces those tokens."""
        parts = [bytes([byte]) for token in tokens for byte in token]
        while merges := [
            (self._ranks[pair], index)
            for index, pair in enumerate(map(bytes.__add__, parts, parts[1:]))
            if pair in self._ranks
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == tokens

    def _can_follow(self, previous_id: int, token_id: int) -> bool:
        """Compute and cache whether `token_id` can directly follow `previous_id` (-1 at the start of a pre-token)."""
        if len(self._known_pairs) >= _MAX_CACHED_PAIRS:
            self._known_pairs.clear()
        is_valid = self._survives_merging(
            [self._tokens[rank] for rank in (previous_id, token_id) if rank >= 0]
        )
        self._known_pairs[previous_id * len(self._tokens) + token_id] = is_valid
        return is_valid

    def _extend(self, table: list[int], pretoken: bytes) -> list[int]:
        """Complete a pre-token's partial prefix table in place and return it."""
        get_rank = self._ranks.get
        get_cached = self._known_pairs.get
        vocab_size = len(self._tokens)
        for end in range(len(table) + 1, len(pretoken) + 1):
            start, is_valid = end, False
            while not is_valid:
                start -= 1
                if (token_id := get_rank(pretoken[start:end])) is not None:
                    previous_id = table[start - 1] if start else -1
                    if (
                        is_valid := get_cached(previous_id * vocab_size + token_id)
                    ) is None:
                        is_valid = self._can_follow(previous_id, token_id)
            table.append(token_id)
        # A pre-token that is in the vocabulary encodes as that token, even if no merge sequence produces it.
        table[-1] = self._ranks.get(pretoken, table[-1])
        return table

    def prefix_table(self, text: str) -> list[int]:
        """Return, for each UTF-8 byte of the text, the last token id of the pre-token prefix ending at that byte."""
        return [
            token_id
            for pretoken in split(text)
            for token_id in self._extend([], _encode_utf8(pretoken))
        ]

    def ids(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a prefix table to recover the token ids."""
        reversed_ids, end = [], len(table)
        while end:
            reversed_ids.append(table[end - 1])
            end -= len(self._tokens[reversed_ids[-1]])
        return reversed_ids[::-1]

    def edit(
        self, text: str, table: list[int], start: int, end: int, replacement: str
    ) -> tuple[str, list[int]]:
        """Replace `text[start:end]` and return the new text and table, recomputing only entries near the edit."""
        span_start = _PREVIOUS_WORD_END.search(text, 0, start).end()
        span_end = _NEXT_WORD_END.search(text, end).end()
        new_table = table[: len(_encode_utf8(text[:span_start]))]
        unchanged_end = len(new_table) + len(_encode_utf8(text[span_start:start]))
        old_sizes = (
            len(_encode_utf8(pretoken)) for pretoken in split(text[span_start:span_end])
        )
        old_offsets = list(accumulate(old_sizes, initial=len(new_table)))
        old_ends = dict(zip(old_offsets, old_offsets[1:], strict=False))
        for pretoken in map(
            _encode_utf8,
            split(text[span_start:start] + replacement + text[end:span_end]),
        ):
            offset = len(new_table)
            # Reuse entries before the edit if the old pre-token started at the same offset, except for its last byte.
            reusable_end = min(
                unchanged_end, old_ends.get(offset, 1) - 1, offset + len(pretoken)
            )
            new_table += self._extend(table[offset:reusable_end], pretoken)
        return (
            text[:start] + replacement + text[end:],
            new_table + table[old_offsets[-1] :],
        )

    def _pack_words(self, words: list[bytes]) -> Iterator[bytes]:
        for word in words:
            ids = self.ids(self.prefix_table(word.decode(errors="surrogateescape")))
            yield pack(f"<{len(ids)}I", *ids)

    def encode_packed(self, texts: pa.Array) -> pa.Array:
        """Encode each text into token ids packed as little-endian 32-bit integers."""
        words = Words.of(texts, token_barriers)
        return words.rewritten(self._packed_words(words.distinct))

    def decode_lists(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into bytes."""
        offsets = ids.offsets.to_numpy()
        return decode_codes(self._token_array, ids.flatten(), offsets - offsets[0])


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Tokenize each document's full text, returning `doc_id` and `token_ids`."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)
    return map_texts(
        docs,
        lambda texts: [unpack_ids(broadcast_codec.value.encode_packed(texts))],
        "token_ids array<int>",
    )


def decode(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Decode `token_ids`, returning `doc_id` and `decoded`. Nulls produce no bytes; out-of-vocabulary ids raise."""
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for start, end in chunk_offsets_by_size(
                batch["token_ids"].offsets.to_numpy(), SLICE_BYTES // 4
            ):
                yield batch["doc_id"][start:end], broadcast_codec.value.decode_lists(
                    batch["token_ids"][start:end]
                )

    input_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(token_ids, array()) AS token_ids"
    )
    return map_batches(input_df, decode_batches, "doc_id bigint, decoded binary")


def encode_and_decode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Round-trip in one pass, returning `doc_id`, `token_ids`, `packed_ids` (little-endian uint32) and `decoded`."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip(texts: pa.Array) -> Sequence[pa.Array]:
        packed_ids = broadcast_codec.value.encode_packed(texts)
        ids = unpack_ids(packed_ids)
        return ids, packed_ids, broadcast_codec.value.decode_lists(ids)

    return map_texts(
        docs, round_trip, "token_ids array<int>, packed_ids binary, decoded binary"
    )


def encode_for_editing(docs: DataFrame, codec: Codec) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `text`, `token_ids` and the `prefix_table` that `apply_edits` needs."""
    edits = docs.select("doc_id", F.col("text").alias("replacement"))
    null_columns = {
        "text": "string",
        "prefix_table": "array<int>",
        "start": "int",
        "end": "int",
    }
    return apply_edits(
        edits.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in null_columns.items()}
        ),
        codec,
    )


def apply_edits(edits: DataFrame, codec: Codec) -> DataFrame:
    """Apply edits to encoded documents, recomputing only the prefix table entries near each edit.

    Each row has `doc_id`, `text` and `prefix_table`, and replaces the characters in [`start`, `end`) with
    `replacement`. Offsets are zero-based and clamped to the text. A null `start` appends, a null `end` inserts, and a
    null `replacement` deletes. The output schema matches `encode_for_editing`.
    """
    broadcast_codec = edits.sparkSession.sparkContext.broadcast(codec)
    length = F.length(text_or_empty())
    start = F.greatest(F.lit(0), F.least("start", length))
    input_df = edits.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        F.coalesce("prefix_table", F.array()).alias("prefix_table"),
        start.alias("start"),
        F.least(F.greatest(start, "end"), length).alias("end"),
        text_or_empty("replacement").alias("replacement"),
    )

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for row_start, row_end in chunk_offsets_by_size(
                flatten(batch["text"])[1] + flatten(batch["replacement"])[1],
                SLICE_BYTES,
            ):
                doc_ids, *edit_args = (
                    batch.slice(row_start, row_end - row_start).to_pydict().values()
                )
                texts, tables = zip(
                    *map(broadcast_codec.value.edit, *edit_args), strict=True
                )
                yield doc_ids, texts, [
                    broadcast_codec.value.ids(table) for table in tables
                ], tables

    return map_batches(
        input_df,
        edit_batches,
        "doc_id bigint, text string, token_ids array<int>, prefix_table array<int>",
    )
