from datetime import date
from decimal import Decimal

import pytest

from crashlens.queries import catalog, facts, urls
from crashlens.sources import tables
from tests.rows import march_datetime, report, table, values, version

PRODUCTS = [
    {"kind": "product", "entry": "quillon", "title": "Quillon", "entry_version": "5.0"}
]


def make_fetched_pages(pages):
    return [
        {"run_id": 1, "fetched_at": march_datetime(20), "file_path": path, "body": body}
        for path, body in pages.items()
    ]


def candidates(**build_ids):
    """Build release candidate listings for keys like v11_0, each with an earlier build that must be ignored."""
    build_id_by_version = {
        key[1:].replace("_", "."): build_id for key, build_id in build_ids.items()
    }
    pages = {
        "quillon/candidates/": " ".join(
            f'href="{version_name}-candidates/"' for version_name in build_id_by_version
        )
    }
    for version_name, build_id in build_id_by_version.items():
        candidate_dir = f"quillon/candidates/{version_name}-candidates/"
        pages[candidate_dir] = 'href="build10/" href="build9/"'
        for build_dir, info_build_id in (("build9/", 1), ("build10/", build_id)):
            pages[candidate_dir + build_dir] = 'href="win32_info.txt"'
            pages[f"{candidate_dir}{build_dir}win32_info.txt"] = (
                f"buildID={info_build_id}\n"
            )
    return make_fetched_pages(pages)


def test_feed_inserts_new_versions_and_appends_builds_to_existing_versions(
    spark, inputs, store
):
    existing_version = version(
        40, throttle=Decimal(10), builds=[{"build_id": 5, "platform": "mac"}]
    )
    build_files = candidates(v11_0=20240301000000, v12_0b3=20240320000000)
    data_dir = inputs(
        product_versions=[existing_version], lookups=PRODUCTS, build_files=build_files
    )
    added_df = catalog.update_product_versions(spark, data_dir, out_dir=store.root)
    assert values(
        added_df, "version_string", "beta_number", "start_date", "end_date"
    ) == [
        ("11.0(beta)", 999, date(2024, 3, 1), date(2024, 5, 3)),
        ("12.0b3", 3, date(2024, 3, 20), date(2024, 5, 22)),
    ]
    assert catalog.update_product_versions(
        spark, data_dir, out_dir=store.root
    ).isEmpty()
    assert values(
        store[tables.CATALOG].read(),
        "product_version_id",
        "version_string",
        "builds.build_id",
    ) == [
        (40, "11.0", [5, 20240301000000]),
        (41, "11.0(beta)", [20240301000000]),
        (42, "12.0b3", [20240320000000]),
    ]


def test_daily_summaries_use_new_builds_of_existing_versions(spark, inputs):
    data_dir = inputs(
        product_versions=[
            version(1, name="11.0b1", release_version="11.0", build_type="Beta")
        ],
        lookups=PRODUCTS,
        build_files=candidates(v11_0b1=20240301000000),
        reports=[report(1, release_channel="beta", build="20240301000000")],
    )
    assert values(facts.update_daily_summaries(spark, data_dir), "report_total") == [1]


def test_missing_and_unreadable_nightly_files_are_counted(spark, inputs, store):
    links = [
        f"q-1.0.en-US.{platform}.txt" for platform in ("mac", "mac64", "win32", "beos")
    ]
    pages = {
        "q/nightly/": " ".join(f'href="{link}"' for link in links),
        f"q/nightly/{links[0]}": "20240320 http://code.example/rev/abc",
        f"q/nightly/{links[1]}": "<h1>busy</h1>",
    }
    builds_df = catalog.scrape_nightly_builds(
        spark, inputs(build_files=make_fetched_pages(pages)), out_dir=store.root
    )
    assert values(builds_df) == [
        ("q", "1.0", "mac", 20240320, "abc", "", "", links[0], march_datetime(20))
    ]
    assert store.counts("scrape_nightly_builds") == {
        "missing file": 1,
        "unreadable file": 1,
    }


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (catalog.scrape_nightly_builds, tables.NIGHTLY_BUILDS),
        (catalog.scrape_release_builds, tables.RELEASE_BUILDS),
        (catalog.os_dimension, tables.OS_DIMENSION),
        (catalog.os_versions, tables.OS_VERSIONS),
        (urls.url_dimension, tables.URL_DIMENSION),
    ],
)
def test_job_is_idempotent(spark, small_dir, store, job, spec):
    job(spark, small_dir, out_dir=store.root)
    first_run_rows = values(store[spec].read())
    job(spark, small_dir, out_dir=store.root)
    assert first_run_rows
    assert values(store[spec].read()) == first_run_rows


def test_catalog_changes_respect_feed_managed_versions(spark, inputs, store, tmp_path):
    versions = [
        version(1),
        version(2, name="10.0"),
        version(3, name="11.0b1", build_type="Beta"),
        version(4, "manual"),
    ]
    changes = [
        ("feed", "Quillon", "11.0", "ignored", 25),
        ("manual", "Quillon", "11.0", "1.9", None),
        *(("manual", "Quillon", name, None, 50) for name in ("4.9", "12.0a1", "12.0")),
        ("feed", "Other", "1.0", None, None),
    ]
    schema = "origin string, product_name string, version_string string, branch string, throttle int"
    table(spark, schema, changes).write.parquet(str(tmp_path / "changes"))
    data_dir = inputs(product_versions=versions, lookups=PRODUCTS)
    catalog.apply_catalog_changes(
        spark, data_dir, changes=str(tmp_path / "changes"), out_dir=store.root
    )
    assert values(
        store[tables.CATALOG].read(),
        "product_version_id",
        "version_string",
        "branch",
        "throttle",
    ) == [
        (1, "11.0", None, 25),
        (2, "10.0", None, 25),
        (3, "11.0b1", None, 100),
        (4, "11.0", "1.9", 100),
        (5, "12.0a1", None, 50),
        (6, "4.9", None, 50),
    ]
    assert values(store[tables.REJECTED_CHANGES].read().dropna(), "version_string") == [
        "1.0",
        "12.0",
    ]


def test_prune_deletes_final_betas_without_builds_and_their_fact_rows(
    spark, inputs, store
):
    final_beta = {"beta_number": 999, "build_type": "Beta"}
    versions = [
        version(1, **final_beta),
        version(2, name="b", builds=[{"build_id": 1}], **final_beta),
        version(3, name="c"),
    ]
    facts_df = table(
        spark,
        "product_version_id bigint, day date",
        [(n, date(2024, 3, n)) for n in (1, 2, 3)],
    )
    for spec in tables.DAILY_FACTS:
        store[spec].replace(
            store[spec]
            .read()
            .unionByName(facts_df.withColumnRenamed("day", spec.day), True)
        )
    data_dir = inputs(product_versions=versions)

    def prune():
        result_df = catalog.prune_final_betas(spark, data_dir, out_dir=store.root)
        return values(
            result_df, "product_version_id", "removed", "facts_before", "facts_after"
        )

    assert prune() == [(1, True, 3, 0), (2, False, 3, 3)]
    assert prune() == [(2, False, 3, 3)]
    for spec in (tables.CATALOG, *tables.DAILY_FACTS):
        assert values(store[spec].read(), "product_version_id") == [2, 3]
