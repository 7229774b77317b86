import base64
from functools import cache
from hashlib import sha256
from random import Random
from struct import pack

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.llm import bpe, queries
from crashlens.llm.batches import unpack_ids
from crashlens.llm.words import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_punctuation_texts,
    generate_prose,
    read_stored_rows,
    get_vocabulary_path,
    with_clashing_columns,
)
from tests.rows import table, values

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(sorted(set("".join(EDGE_CASE_TEXTS[1:]))))
    | st.sampled_from(" 'resll\n-="),
    max_size=40,
)


@cache
def codecs(name="byte_bpe_50k.tiktoken"):
    """Return the codec and the reference tiktoken encode function for a rank file."""
    lines = map(bytes.split, get_vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name,
        pat_str=bpe.SPLIT_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return bpe.Codec.load(get_vocabulary_path(name)), reference.encode_ordinary


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(exclude_categories=["Cs"])),
        min_size=1,
    )
)
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    codec, reference_encode = codecs(name)
    ids = unpack_ids(codec.encode_packed(pa.array([text.encode() for text in texts])))
    assert ids.to_pylist() == [reference_encode(text) for text in texts]
    assert codec.decode_lists(ids).to_pylist() == [text.encode() for text in texts]


def test_punctuation_after_each_character_class_matches_tiktoken():
    (codec, reference_encode), texts = codecs(), generate_punctuation_texts()
    ids = unpack_ids(codec.encode_packed(pa.array([text.encode() for text in texts])))
    assert ids.to_pylist() == [reference_encode(text) for text in texts]


@pytest.mark.parametrize(("kind", "example"), [(r"\p{L}", "a"), (r"\p{N}", "1")])
def test_letter_and_number_classes_match_tiktoken(kind, example):
    characters = "".join(
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        kind, pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    expected = set(bytes(reference.encode_ordinary(characters)).decode())
    assert {
        character
        for character in characters
        if len(bpe.split(example + character)) == 1
    } == expected


@given(
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
)
@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
def test_incremental_edit_matches_rebuilt_prefix_table(
    prefix, removed, suffix, inserted
):
    codec, _ = codecs()
    old_text = prefix + removed + suffix
    new_text = prefix + inserted + suffix
    edit = (len(prefix), len(prefix + removed), inserted)
    assert codec.edit(old_text, codec.prefix_table(old_text), *edit) == (
        new_text,
        codec.prefix_table(new_text),
    )


def test_edit_and_append_recompute_only_nearby_entries(monkeypatch):
    codec, computed_counts = codecs()[0], []
    text = generate_prose(Random(1), 500) + " " + "ab" * 5000
    prefix_table = codec.prefix_table(text)
    original_extend = codec._extend
    monkeypatch.setattr(
        codec,
        "_extend",
        lambda entries, match: computed_counts.append(len(match) - len(entries))
        or original_extend(entries, match),
    )
    codec.edit(text, prefix_table, 9000, 9003, "new words")
    codec.edit(text, prefix_table, len(text), len(text), "ab")
    assert sum(computed_counts) < 40


def test_token_unreachable_by_merges_is_used_only_for_full_match():
    codec = bpe.Codec({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})
    assert [codec.ids(codec.prefix_table(text)) for text in ("abc", "abcd")] == [
        [256],
        list(b"abcd"),
    ]
    assert codec.ids(
        codec.edit("abc", codec.prefix_table("abc"), 3, 3, "d")[1]
    ) == list(b"abcd")


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []
    word_cache = WordCache(
        lambda words: cache_misses.extend(words) or map(len, words),
        pa.int64(),
        max_bytes=50,
    )
    for words in ([b"a", b"bb"], [b"ccc", b"a"], [b"a"]):
        assert word_cache(pa.array(words, pa.large_binary())).to_pylist() == [
            len(word) for word in words
        ]
    assert cache_misses == [b"a", b"bb", b"ccc", b"a"]


def test_round_trip_query_matches_tiktoken(spark, medium_dir):
    def build_expected_row(doc_id, text):
        ids = codecs()[1](text)
        return (
            doc_id,
            len(ids),
            sha256(pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = sorted(
        build_expected_row(*row)
        for row in read_stored_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert values(queries.bpe_round_trip(spark, medium_dir)) == expected


def test_edge_case_rows_round_trip(spark):
    codec = bpe.Codec.load(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (None, "long text. " * 500_000),
    ]
    decoded_df = bpe.decode(
        bpe.encode(with_clashing_columns(documents(spark, rows)).coalesce(2), codec),
        codec,
    )
    assert values(decoded_df) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]
    assert bpe.encode(documents(spark, []), codec).isEmpty()
    null_tokens_df = table(
        spark, "doc_id bigint, token_ids array<int>", [(1, None), (2, [None, 64])]
    ).coalesce(1)
    assert values(bpe.decode(null_tokens_df, codec)) == [(1, b""), (2, b"a")]


def test_apply_edits_supports_appends_insertions_and_deletions(spark):
    codec = bpe.Codec.load(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    reference_encode = codecs()[1]
    edits = [(None, None, "ing"), (2, None, "'re"), (2, 7, None), (-5, 99, "x")]
    encoded_df = bpe.encode_for_editing(documents(spark, [(1, "we will walk")]), codec)
    edits_col = F.array(
        *(
            F.struct(
                F.lit(a).alias("start"),
                F.lit(b).alias("end"),
                F.lit(c).alias("replacement"),
            )
            for a, b, c in edits
        )
    )
    result_df = bpe.apply_edits(encoded_df.select("*", F.inline(edits_col)), codec)
    texts = ["we walk", "we will walking", "we're will walk", "x"]
    assert values(result_df, "text", "token_ids") == [
        (text, reference_encode(text)) for text in texts
    ]
