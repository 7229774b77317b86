"""Check that long adversarial values are parsed without truncation. A quadratic-time step would take minutes on them."""

from crashlens.queries import correlations, linkage, processing, urls
from tests.rows import march_datetime, report, stack, values, version

LARGE_COUNT = 100_000


def test_extracts_signature_followed_by_many_unclosed_markers(spark, inputs):
    bug = {
        "bug_id": 1,
        "fetched_at": march_datetime(5),
        "cf_crash_signature": "[@ draw() ]" + "[@ " * LARGE_COUNT,
    }
    assert values(
        linkage.sync_bug_links(spark, inputs(reports=[report(1)], bug_feed=[bug])),
        "signature",
    ) == ["draw()"]


def test_preserves_function_name_with_unclosed_parentheses_in_deep_stack(spark, inputs):
    function_name = "f(" * LARGE_COUNT
    input_dir = inputs(
        stack_dumps=[
            {"uuid": "a", "stack_text": stack(*["g()"] * LARGE_COUNT, function_name)}
        ]
    )
    assert values(
        processing.extract_frames(spark, input_dir).select("short_name").distinct()
    ) == [function_name, "g"]


def test_domain_with_many_labels_matches_top_site(spark, inputs):
    input_dir = inputs(
        reports=[
            report(
                1, march_datetime(20), url="http://" + "a." * LARGE_COUNT + "b.example/"
            )
        ],
        product_versions=[version(1, "manual")],
        top_sites=[
            {"site_domain": "example", "site_rank": 1},
            {"site_domain": "a.b.example", "site_rank": 2},
        ],
    )
    assert values(urls.top_urls(spark, input_dir), "site_rank") == [2]


def test_large_addon_list_is_deduplicated_before_counting(spark, inputs):
    addons = [
        {"addon_id": f"a{i // 2}", "addon_version": "1"} for i in range(LARGE_COUNT)
    ]
    counts_df = correlations.correlation_counts(
        spark, inputs(reports=[report(1, addons=addons)])
    )
    assert values(counts_df.dropna().groupBy("crash_count").count()) == [
        (1, LARGE_COUNT // 2)
    ]
