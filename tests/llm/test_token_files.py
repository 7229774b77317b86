import io
import zlib
from functools import cache
from itertools import accumulate
from struct import pack

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer, models, pre_tokenizers

from crashlens.llm import queries
from crashlens.llm.batches import unpack_ids
from crashlens.llm.seekable import CorruptTokenFile, TokenFileReader, TokenFileWriter
from crashlens.llm.token_files import (
    TextEncoder,
    read_documents,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_punctuation_texts,
    read_stored_rows,
    get_vocabulary_path,
    with_clashing_columns,
)
from tests.rows import table, values

WORD_BPE_FILE = "word_bpe_49k.json"


@cache
def tokenizer(name):
    return Tokenizer.from_file(str(get_vocabulary_path(name)))


def encode_with_reference_tokenizer(text, name=WORD_BPE_FILE):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def get_expected_file_entries(rows):
    sequences = [[*encode_with_reference_tokenizer(text), 2] for _, text in rows]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, sequences), initial=0),
            sequences,
            strict=False,
        )
    )


def make_small_token_file():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=4)
    for doc_id, token_ids in ((3, [70_000, 1]), (8, [5, 6, 7])):
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_whole_text_encoding(name):
    encoder = TextEncoder(get_vocabulary_path(name))
    for text in EDGE_CASE_TEXTS[1:]:
        assert unpack_ids(
            encoder.encode_packed(pa.array([text.encode()]))
        ).to_pylist() == [encode_with_reference_tokenizer(text, name)]


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_punctuation_after_any_character_class_matches_whole_text_encoding(name):
    texts = generate_punctuation_texts()
    encoded = TextEncoder(get_vocabulary_path(name)).encode_packed(
        pa.array([text.encode() for text in texts])
    )
    assert unpack_ids(encoded).to_pylist() == [
        encode_with_reference_tokenizer(text, name) for text in texts
    ]


def test_does_not_split_on_punctuation_that_tokenizer_keeps_within_words(tmp_path):
    whitespace_tokenizer = Tokenizer(
        models.BPE({"a": 0, "é": 1, "s": 2, ".": 3, "a.": 4}, [("a", ".")])
    )
    whitespace_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    whitespace_tokenizer.save(str(tmp_path / "spaces.json"))
    encoded = TextEncoder(tmp_path / "spaces.json").encode_packed(pa.array([b"a. s."]))
    assert unpack_ids(encoded).to_pylist() == [[4, 2, 3]]


def test_per_word_encoding_rejects_tokenizer_with_cross_word_tokens(tmp_path):
    Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])).save(
        str(tmp_path / "spanning.json")
    )
    with pytest.raises(ValueError, match="by_words=False"):
        TextEncoder(tmp_path / "spanning.json")
    whole_text_encoder = TextEncoder(tmp_path / "spanning.json", by_words=False)
    assert unpack_ids(
        whole_text_encoder.encode_packed(pa.array([b"e e"]))
    ).to_pylist() == [[2, 0]]


def test_standard_zstd_reader_returns_raw_token_ids():
    reader = zstandard.ZstdDecompressor().stream_reader(
        make_small_token_file(), read_across_frames=True
    )
    assert reader.read() == pack("<5I", 70_000, 1, 5, 6, 7)


def test_corruption_is_detected_and_isolated_to_its_frame():
    # The files are corrupted on purpose.
    reader = TokenFileReader(
        pa.BufferReader(
            make_small_token_file().replace(pack("<I", 70_000), pack("<I", 70_001))
        )
    )
    assert reader.read(*reader.frames_of(8)).tolist() == [5, 6, 7]
    with pytest.raises(CorruptTokenFile, match="frame 0"):
        reader.read(*reader.frames_of(3))
    for content in (
        make_small_token_file()[:-1],
        b"",
        make_small_token_file().replace(pack("<2q", 3, 8), pack("<2q", 3, 9)),
    ):
        with pytest.raises(CorruptTokenFile):
            TokenFileReader(pa.BufferReader(content))


def test_query_matches_tokenizers_library(spark, medium_dir):
    expected = get_expected_file_entries(
        sorted(read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    )
    assert values(queries.seekable_token_files(spark, medium_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(pack(f"<{len(ids)}I", *ids)))
        for doc_id, start, ids in expected
    ]


def test_edge_case_rows_round_trip_in_order_across_files_and_by_id_lookup(
    spark, tmp_path
):
    output_dir = str(tmp_path / "tokens 100%")
    rows = [
        (None, "no id"),
        (-4, "long text. " * 30_000),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a b c"),
        (20, "a b c"),
        (20, "d"),
    ]
    docs_df = with_clashing_columns(documents(spark, reversed(rows)))
    write_token_files(
        docs_df,
        output_dir,
        TextEncoder(get_vocabulary_path(WORD_BPE_FILE)),
        end_id=2,
        tokens_per_file=3,
    )
    expected = get_expected_file_entries(rows)
    assert values(
        read_token_files(spark, output_dir), "start", "doc_id", "token_ids"
    ) == [(start, doc_id, token_ids) for doc_id, start, token_ids in expected]
    assert len(list(tmp_path.glob("*/*.zst"))) > 5

    lookup_ids_df = table(
        spark, "doc_id int", [(20,), (20,), (1,), (5,), (15,), (-9,), (99,), (None,)]
    )
    actual = values(
        read_documents(lookup_ids_df, output_dir), "doc_id", "start", "token_ids"
    )
    assert actual == [row for row in expected if row[0] in (1, 5, 20)]


def test_empty_input_commits_output_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        TextEncoder(get_vocabulary_path(WORD_BPE_FILE)),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, [(1, "a")]),
            str(tmp_path),
            TextEncoder(get_vocabulary_path(WORD_BPE_FILE)),
            end_id=2,
        )
