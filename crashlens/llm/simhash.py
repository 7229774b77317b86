"""64-bit SimHash fingerprints of word windows and multi-index LSH keys for near-duplicate search, in native Spark SQL.

Bit b of a fingerprint is set if it is set in more than half of the window's word hashes. The 64 counters are packed
into the bytes of eight longs and updated eight at a time, using plain arithmetic that supports Spark code generation.
Overlapping windows reuse the same partial counts.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WINDOW = 120  # Each counter must fit in seven bits

_LOW_BITS = 0x0101010101010101
_HIGH_BITS = (_LOW_BITS << 7) - 2**64
_TOP_BYTE = -(2**56)
_PASSAGE_WORDS = 1024
_BLOCKS, _BLOCK_BITS = 4, 16


def hash_word_features(words_col: str, use_context: bool = True) -> Column:
    """Hash each word in an array column.

    Short words are common to all texts, so with `use_context` they are hashed together with the next word.
    """
    context_sql = (
        f"if(octet_length(word) < 4, get({words_col}, i + 1), NULL)"
        if use_context
        else "NULL"
    )
    return F.expr(f"transform({words_col}, (word, i) -> xxhash64(word, {context_sql}))")


def _bit_counts_sql(start: int, end: int, lane: int) -> str:
    """Build SQL for a long whose byte k counts the hashes in [start, end) that have bit 8k + lane set."""
    return " + ".join(
        f"(shiftright(coalesce(get(tile, {i}), 0L), {lane}) & {_LOW_BITS}L)"
        for i in range(start, end)
    )


def _majority_bits_sql(lane_counts: Sequence[str], window_size: int) -> str:
    # Adding the bias sets a byte's high bit when its count is a majority. Subtracting 2^63 avoids overflow in the top
    # byte but inverts that byte's results, which the final XOR corrects.
    bias = (127 - window_size // 2) * _LOW_BITS - 2**63
    bit_exprs = (
        f"shiftrightunsigned(({count} + {bias}L) & {_HIGH_BITS}L, {7 - lane})"
        for lane, count in enumerate(lane_counts)
    )
    return f"({' | '.join(bit_exprs)}) ^ {_TOP_BYTE}L"


def compute_window_fingerprints(
    df: DataFrame, windows: Sequence[tuple[int, int]], step: int
) -> DataFrame:
    """Explode the `features` array into one row per window, with its `position`, `size` and `fingerprint`.

    The (offset, size) `windows` repeat every `step` words, where `step` must be a power of two. Hashes past the end of
    the array are treated as 0.
    """
    passthrough_cols = [name for name in df.columns if name != "features"]
    boundaries = sorted(
        {boundary for offset, size in windows for boundary in (offset, offset + size)}
    )
    segments = list(pairwise(boundaries))
    # Split texts into passages to bound the row size regardless of text length.
    passage_starts_sql = (
        f"sequence(0, greatest(size(features) - 1, 0), {_PASSAGE_WORDS})"
    )
    passage_sql = f"slice(features, first + 1, {_PASSAGE_WORDS + boundaries[-1]})"
    tile_offsets_sql = (
        f"sequence(0, greatest(least(size(passage), {_PASSAGE_WORDS}) - 1, 0), {step})"
    )
    tiles_df = (
        df.selectExpr(
            *passthrough_cols,
            f"inline(transform({passage_starts_sql}, first -> struct(first AS first, {passage_sql} AS passage)))",
        )
        .selectExpr("*", f"explode({tile_offsets_sql}) AS skip")
        .selectExpr(
            *passthrough_cols,
            "first + skip AS tile_start",
            f"slice(passage, skip + 1, {boundaries[-1]}) AS tile",
        )
    )
    vote_exprs = (
        f"{_bit_counts_sql(start, end, lane)} AS votes_{start}_{lane}"
        for start, end in segments
        for lane in range(8)
    )

    def build_fingerprint_sql(offset: int, size: int) -> str:
        segment_starts = [
            start for start, _ in segments if offset <= start < offset + size
        ]
        return _majority_bits_sql(
            [
                " + ".join(f"votes_{start}_{lane}" for start in segment_starts)
                for lane in range(8)
            ],
            size,
        )

    fingerprint_exprs = (
        f"{build_fingerprint_sql(offset, size)} AS window_{offset}_{size}"
        for offset, size in windows
    )
    stack_args = ", ".join(
        f"tile_start + {offset}, {size}, window_{offset}_{size}"
        for offset, size in windows
    )
    return (
        tiles_df.selectExpr(*passthrough_cols, "tile_start", *vote_exprs)
        .selectExpr(*passthrough_cols, "tile_start", *fingerprint_exprs)
        .selectExpr(
            *passthrough_cols,
            f"stack({len(windows)}, {stack_args}) AS (position, size, fingerprint)",
        )
    )


def generate_block_variants(radius: int) -> list[int]:
    """Return the bit-flip variants for a Hamming radius, each a block index followed by a `_BLOCK_BITS`-bit mask.

    Each block has a budget of flipped bits. To exceed every budget, a fingerprint must differ in at least radius + 1
    bits.
    """
    return [
        block << _BLOCK_BITS | sum(1 << bit for bit in flipped_bits)
        for block in range(_BLOCKS)
        for num_flips in range((radius - block) // _BLOCKS + 1)
        for flipped_bits in combinations(range(_BLOCK_BITS), num_flips)
    ]


EXACT_BLOCK_VARIANTS = generate_block_variants(_BLOCKS - 1)


def with_lsh_keys(windows_df: DataFrame, block_variants: Sequence[int]) -> DataFrame:
    """Explode each window into one row per variant, with an LSH `key` derived from its `size` and `fingerprint`.

    Two windows within a given Hamming radius share a key if one uses `generate_block_variants(radius)` and the other
    uses `EXACT_BLOCK_VARIANTS`.
    """
    block_bits_sql = f"shiftright(fingerprint, shiftright(variant, {_BLOCK_BITS}) * {_BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
    key_sql = f"(shiftleft(bigint(size) * {_BLOCKS}, {_BLOCK_BITS}) | ({block_bits_sql})) ^ variant AS key"
    exploded_df = windows_df.selectExpr(
        "*", f"explode(array({', '.join(map(str, block_variants))})) AS variant"
    )
    return exploded_df.selectExpr(*windows_df.columns, key_sql)
