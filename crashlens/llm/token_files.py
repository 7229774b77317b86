"""Tokenize a corpus into seekable token files, and read back all or selected documents.

A token folder contains files in the `crashlens.llm.seekable` format, whose names sort in ascending doc_id order, and a
Parquet `manifest` with one row per file. Each file is renamed to its final name only once complete, a retried task
writes identical bytes, and the manifest is committed last, so readers never see partial output after a failure.
Executors access the folder through pyarrow, which supports mounted disks, HDFS, S3 and GCS.
"""

import string
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, count, groupby, pairwise
from operator import not_
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm.batches import (
    SLICE_BYTES,
    flatten,
    map_batches,
    chunk_offsets_by_size,
    build_binary_array,
    unpack_ids,
)
from crashlens.llm.columns import text_or_empty
from crashlens.llm.seekable import TokenFileReader, TokenFileWriter
from crashlens.llm.words import COMMON_LETTERS, WordCache, Words, token_barriers
from crashlens.plans.running import split_into_range_slices, with_running_maxima
from crashlens.sources.filesystem import exists, resolve_path

TOKENS_PER_FILE = 2**27
DOCUMENTS_PER_FILE = 2**20

_FILE_SCHEMA = "file string, first_doc_id bigint, n_documents bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = (
    "doc_id bigint, start bigint, token_ids array<int>, packed_ids binary"
)
_WORDS_PER_CALL = 256
_PROBE_TEXT = "One  two,\tthree's\n\n4 five   six. "

_Document = tuple[int | None, np.ndarray]


def _find_split_punctuation(tokenizer: Tokenizer) -> str:
    """Return the ASCII punctuation that the tokenizer splits from a preceding letter and no added token contains."""
    reserved_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )

    def splits_word(char: str) -> bool:
        probes = (
            tokenizer.encode(f"{letter}{char}s", add_special_tokens=False)
            for letter in "aé"
        )
        return all(probe.char_to_word(0) != probe.char_to_word(1) for probe in probes)

    return "".join(
        char
        for char in string.punctuation
        if char not in reserved_chars and splits_word(char)
    )


def _build_end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask over token ids marking the tokens with an end-of-word suffix, if the vocabulary uses one."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    end_of_word_ids = [
        token_id
        for token, token_id in vocabulary.items()
        if suffix and token.endswith(suffix)
    ]
    return np.isin(np.arange(max(vocabulary.values()) + 1), end_of_word_ids)


def _plain_letters(
    tokenizer: Tokenizer, end_of_word_mask: np.ndarray
) -> frozenset[str]:
    """Return the common letters that can appear anywhere in a word and still yield exactly one end-of-word token."""

    def is_one_word(text: str) -> bool:
        return (
            end_of_word_mask[tokenizer.encode(text, add_special_tokens=False).ids].sum()
            == 1
        )

    return frozenset(
        letter
        for letter in COMMON_LETTERS
        if is_one_word(letter) and is_one_word(f"a{letter}a")
    )


class TextEncoder:
    """Encodes text using a `tokenizers` tokenizer file, without adding special tokens.

    With `by_words`, each distinct word is encoded once, together with its leading whitespace. This is many times
    faster, and is exact as long as no token spans a word and its trailing whitespace, which usually holds. Tokenizers
    that fail a check for this are rejected. Words are also split at any punctuation where the tokenizer splits them.
    """

    def __init__(self, path: str | Path, by_words: bool = True) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._marks = _find_split_punctuation(self._tokenizer)
        self._ends_word = _build_end_of_word_mask(self._tokenizer)
        self._plain_letters = _plain_letters(self._tokenizer, self._ends_word)
        self._packed_words = (
            WordCache(self._pack_words, pa.large_binary()) if by_words else None
        )
        self.highest_id = len(self._ends_word) - 1
        if self.encode_packed(
            pa.array([_PROBE_TEXT.encode()])
        ).to_pylist() != self._pack([_PROBE_TEXT.encode()]):
            raise ValueError(
                "this tokenizer does not encode words independently; pass by_words=False"
            )

    def _pack(self, texts: list[bytes]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            for text in texts
        )
        return [pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings]

    def _pack_joined(
        self, words: list[bytes], separator: str, boundary_mask: np.ndarray
    ) -> Iterator[bytes]:
        """Like `_pack`, but encode many words per call and split the result after each id in `boundary_mask`.

        Falls back to word-by-word encoding for any batch whose boundary count does not match its word count.
        """
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            joined = separator.encode().join([*batch, b""]).decode(errors="replace")
            ids = np.array(
                self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                    0
                ].ids,
                "<u4",
            )
            packed, end_offsets = (
                ids.tobytes(),
                (4 * np.flatnonzero(boundary_mask[ids]) + 4).tolist(),
            )
            separator_bytes = 4 if separator else 0
            packed_words = (
                packed[start : end - separator_bytes]
                for start, end in pairwise([0, *end_offsets])
            )
            yield from (
                packed_words if len(end_offsets) == len(batch) else self._pack(batch)
            )

    def _pack_separated(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode arbitrary words, using an added token as the separator if the vocabulary has one."""
        if not (added_tokens := self._tokenizer.get_added_tokens_decoder()):
            return iter(self._pack(words))
        return self._pack_joined(
            words,
            added_tokens[max(added_tokens)].content,
            np.arange(self.highest_id + 1) == max(added_tokens),
        )

    def _pack_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode words, skipping the costly separator for letter-only words if the vocabulary marks word ends."""
        has_only_letters = self._plain_letters.issuperset
        plain_mask = [
            len(word) > 1
            and word[0] in b" \n"
            and has_only_letters(word[1:].decode(errors="replace"))
            for word in words
        ]
        packed_plain = self._pack_joined(
            list(compress(words, plain_mask)), "", self._ends_word
        )
        packed_other = self._pack_separated(
            list(compress(words, map(not_, plain_mask)))
        )
        return (
            next(packed_plain if is_plain else packed_other) for is_plain in plain_mask
        )

    def encode_packed(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text to token ids packed as little-endian 32-bit integers."""
        if self._packed_words is None:
            return pa.array(self._pack(texts.to_pylist()), pa.large_binary())
        words = Words.of(texts, lambda data: token_barriers(data, self._marks))
        return words.rewritten(self._packed_words(words.distinct))


def _resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    uri = resolve_path(spark, folder)[1].toUri()
    scheme = "s3" if uri.getScheme() == "s3a" else uri.getScheme()
    return f"{scheme}://{uri.getRawAuthority() or ''}{uri.getRawPath()}"


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[_Document]:
    for batch in batches:
        for start, end in chunk_offsets_by_size(flatten(batch["text"])[1], SLICE_BYTES):
            data, offsets = flatten(encoder.encode_packed(batch["text"][start:end]))
            ids_per_doc = np.split(data.view("<u4"), offsets[1:-1] // 4)
            for doc_id, token_ids in zip(
                batch["doc_id"][start:end].to_pylist(), ids_per_doc, strict=True
            ):
                yield doc_id, np.append(token_ids, np.uint32(end_id))


def _write_files(
    documents: Iterator[_Document], uri: str, id_bytes: int, tokens_per_file: int
) -> Iterator[Sequence]:
    """Write a partition's documents and yield one manifest row per file. Documents with the same id share a file."""
    filesystem, folder = FileSystem.from_uri(uri)
    file_counter = count()
    next_doc = next(documents, None)
    while next_doc:
        file_name = (
            f"tokens-{TaskContext.get().partitionId():07d}-{next(file_counter):05d}.zst"
        )
        temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            writer = TokenFileWriter(stream, id_bytes)
            while next_doc:
                writer.add(*next_doc)
                next_doc = next(documents, None)
                is_full = (
                    writer.n_tokens >= tokens_per_file
                    or len(writer.doc_ids) >= DOCUMENTS_PER_FILE
                )
                if (
                    next_doc
                    and is_full
                    and (next_doc[0] is None or next_doc[0] != writer.doc_ids[-1])
                ):
                    break
            writer.finish()
        filesystem.move(temp_path, f"{folder}/{file_name}")
        first_doc_id = next(
            (doc_id for doc_id in writer.doc_ids if doc_id is not None), None
        )
        yield [file_name], [first_doc_id], [len(writer.doc_ids)], [writer.n_tokens]


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Write each document's token ids, followed by `end_id`, to a folder that has no manifest yet.

    A null or empty text produces only `end_id`. Rows with a null id come first; rows with duplicate ids are all
    written, ordered by text.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    filesystem, path = resolve_path(spark, folder)
    filesystem.mkdirs(path)
    uri = _resolve_arrow_uri(spark, folder)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    id_bytes = 2 if max(encoder.highest_id, end_id) < 2**16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return _write_files(
            _encode_documents(batches, broadcast_encoder.value, end_id),
            uri,
            id_bytes,
            tokens_per_file,
        )

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    files_df = map_batches(
        texts_df.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"),
        write_partition,
        _FILE_SCHEMA,
    )
    # An unpartitioned window is safe here because there is only one small row per file.
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files_df.withColumn(
        "start", F.zeroifnull(F.sum("n_tokens").over(preceding_files))
    ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per `file`, with `first_doc_id`, `n_documents`, `n_tokens` and `start` (its global token offset)."""
    return spark.read.schema(f"{_FILE_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def _get_frame_ranges(
    reader: TokenFileReader, doc_id: int | None
) -> Iterable[tuple[int, int]]:
    return (
        chunk_offsets_by_size(reader.token_offsets, SLICE_BYTES // 4)
        if doc_id is None
        else [reader.frames_of(doc_id)]
    )


def _read_requests(requests_df: DataFrame, folder: str) -> DataFrame:
    """Read the documents requested by (`file`, `start`, `doc_id`) rows. A null id requests the whole file."""
    uri = _resolve_arrow_uri(requests_df.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        filesystem, path = FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for (file_name, file_start), file_requests in groupby(
            rows, lambda row: row[:2]
        ):
            with filesystem.open_input_file(f"{path}/{file_name}") as source:
                reader = TokenFileReader(source)
                for _, _, doc_id in file_requests:
                    for start, end in _get_frame_ranges(reader, doc_id):
                        offsets = reader.token_offsets[start : end + 1]
                        packed = build_binary_array(
                            reader.read(start, end), 4 * (offsets - offsets[0])
                        )
                        yield reader.doc_ids[start:end], file_start + offsets[
                            :-1
                        ], unpack_ids(packed), packed

    return map_batches(
        requests_df.select("file", "start", "doc_id"), read_partition, _DOCUMENT_SCHEMA
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents as `doc_id`, `start` (token offset), `token_ids` and `packed_ids` (32-bit little-endian)."""
    manifest_df = read_manifest(spark, folder).withColumn(
        "doc_id", F.lit(None).cast("bigint")
    )
    return _read_requests(manifest_df.repartition(max(manifest_df.count(), 1)), folder)


def read_documents(doc_ids_df: DataFrame, folder: str) -> DataFrame:
    """Like `read_token_files`, but decode only the documents listed in `doc_id`. Null and unknown ids are skipped."""
    files_df = read_manifest(doc_ids_df.sparkSession, folder).selectExpr(
        "first_doc_id AS doc_id", "struct(file, start) AS home"
    )
    distinct_ids_df = doc_ids_df.selectExpr("bigint(doc_id) AS doc_id").distinct()
    # As-of join: match each id to the last file that starts at or before it.
    combined_df = files_df.unionByName(distinct_ids_df, allowMissingColumns=True).where(
        "doc_id IS NOT NULL"
    )
    sort_cols = ["doc_id", F.asc_nulls_last("home")]
    matched_df = with_running_maxima(
        split_into_range_slices(combined_df, [], sort_cols),
        [],
        sort_cols,
        found=F.col("home"),
    )
    requests_df = matched_df.where("home IS NULL AND found IS NOT NULL").select(
        "found.*", "doc_id"
    )
    return _read_requests(
        requests_df.repartition("file").sortWithinPartitions("file", "doc_id"), folder
    )
