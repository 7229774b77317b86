from collections import defaultdict
from hashlib import sha256
from random import Random

from crashlens.llm import queries
from crashlens.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from crashlens.session import overridden
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    get_physical_plan,
    with_clashing_columns,
)
from tests.rows import values

LONG_TEXT = "long " * 200_000
ROWS = [
    (1, None),
    (2, ""),
    (3, "a"),
    (4, "A"),
    (5, "a "),
    (6, LONG_TEXT),
    (7, LONG_TEXT),
    (8, LONG_TEXT + "."),
    (None, "a"),
]
ROWS += [
    (None, "only"),
    (9, "twice"),
    (9, "twice"),
    *((100 + n, "hot") for n in range(20)),
    (119, "hot"),
]


def test_marks_heavy_hitters_and_small_groups_consistently(spark):
    marked_df = mark_exact_duplicates(
        with_clashing_columns(documents(spark, ROWS)), heavy_share=0.2
    )
    assert "Python" not in get_physical_plan(marked_df)
    assert values(marked_df, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 9, 2, True),
        (9, 9, 2, True),
        *((100 + n, 119, 21, False) for n in range(19)),
        (119, 119, 21, True),
        (119, 119, 21, True),
        (None, 3, 2, False),
        (None, None, 1, True),
    ]
    assert values(marked_df.where("doc_id = 1"), "text_sha256") == [
        sha256(b"").hexdigest()
    ]


def test_heavy_hitters_are_exactly_the_groups_above_threshold_even_at_end_of_input(
    spark,
):
    digests_df = spark.range(0, 3000, 1, 7).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 1000 THEN 'hot' WHEN id >= 2849 THEN 'just' WHEN id >= 2699 THEN 'not' ELSE string(id) END"
        " AS text_sha256",
    )
    assert values(find_heavy_hitters(digests_df, 0.05)) == [
        ("hot", 999, 1000),
        ("just", 2999, 151),
    ]


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    deduplicated_df = drop_exact_duplicates(
        with_clashing_columns(documents(spark, ROWS)), heavy_share=0.2
    )
    assert values(deduplicated_df, "doc_id") == [2, 3, 4, 5, 7, 8, 9, 119, None]
    assert_clashing_columns_preserved(deduplicated_df)
    plan = get_physical_plan(deduplicated_df)
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()


def test_groups_of_all_sizes_match_in_memory_reference(spark):
    rng, ids_by_text = Random(1), defaultdict(list)
    rows = [
        (doc_id, str(int(rng.paretovariate(0.6))))
        for doc_id in rng.sample(range(10**6), 2000)
    ]
    for doc_id, text in rows:
        ids_by_text[text].append(doc_id)
    assert values(
        mark_exact_duplicates(documents(spark, rows).repartition(5), heavy_share=0.02)
    ) == sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_default_heavy_hitter_threshold_depends_on_shuffle_partitions(spark):
    digests_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id AS doc_id", "if(id < 11, 'warm', string(id)) AS text_sha256"
    )
    assert values(find_heavy_hitters(digests_df)) == []
    with overridden(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert values(find_heavy_hitters(digests_df)) == [("warm", 10, 11)]
