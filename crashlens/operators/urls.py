"""Rank URLs, domains and sites by crash count. Sensitive values are masked last, so masking never merges rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.platforms import normalize_os_columns
from crashlens.functions.urls import (
    cleaned_url,
    domain_suffixes,
    mask_domain,
    masked_url,
    url_domain,
)
from crashlens.operators.matching import filter_visible_reports
from crashlens.plans.joins import broadcast_if_small, join_lookup
from crashlens.plans.projection import with_once
from crashlens.plans.ranking import deduplicate_by_key, top_n_per_group

URL_FACT_KEY = ("report_date", "product_version_id", "os_name", "os_version", "url")
PAGE_SIZE = 100


def url_facts(
    reports_df: DataFrame,
    catalog_df: DataFrame,
    urls_per_day: int = 500,
    min_crashes: int = 1,
) -> DataFrame:
    """Count visible reports by version and OS for each day's top URLs by crash count.

    Rows with a null signature hold a URL's total; the other rows break it down by non-empty signature. The top URLs
    are selected in a first pass, so the detailed counts are only computed for those URLs.
    """
    url_reports_df = with_once(
        filter_visible_reports(reports_df.where("url IS NOT NULL"), catalog_df),
        url=cleaned_url("url"),
    )
    daily_counts_df = (
        url_reports_df.where("url IS NOT NULL")
        .groupBy("report_date", "url")
        .count()
        .where(F.col("count") >= min_crashes)
    )
    top_urls_df = top_n_per_group(
        daily_counts_df, ["report_date"], [F.desc("count"), "url"], urls_per_day
    )
    return (
        join_lookup(
            url_reports_df,
            top_urls_df,
            ["report_date", "url"],
            "report_id",
            "left_semi",
        )
        .withColumns(normalize_os_columns())
        .withColumn(
            "signature",
            F.expr("explode(if(signature != '', array(NULL, signature), array(NULL)))"),
        )
        .groupBy(*URL_FACT_KEY, "signature")
        .agg(F.count("*").alias("crash_count"))
        .select(
            *URL_FACT_KEY,
            url_domain("url").alias("url_domain"),
            "signature",
            "crash_count"
        )
    )


def _sum_crash_counts(facts_df: DataFrame, *keys: str) -> DataFrame:
    return facts_df.groupBy("product_version_id", *keys).agg(
        F.sum("crash_count").alias("crash_count")
    )


def _with_site(df: DataFrame, key_cols: list[str], sites_df: DataFrame) -> DataFrame:
    """Add the ranked site that is the longest suffix match for `url_domain` (exact matches included), or null."""
    site_lookup_df = sites_df.selectExpr(
        "site_domain AS suffix", "site_domain", "site_rank"
    )
    max_labels = (
        sites_df.agg(F.max(F.size(F.split("site_domain", r"\.")))).first()[0] or 1
    )
    suffixes_df = df.withColumn(
        "suffix", F.explode(domain_suffixes(F.col("url_domain"), max_labels))
    )
    candidates_df = suffixes_df.join(
        broadcast_if_small(site_lookup_df), "suffix", "left"
    )
    return deduplicate_by_key(
        candidates_df, key_cols, [F.length("site_domain").desc_nulls_last()]
    ).drop("suffix")


def _paginate(
    df: DataFrame, group_cols: list[str], tiebreak_col: str, page: int
) -> DataFrame:
    return top_n_per_group(
        df,
        group_cols,
        [F.desc("crash_count"), tiebreak_col],
        PAGE_SIZE,
        (page - 1) * PAGE_SIZE,
    )


def top_urls(facts_df: DataFrame, sites_df: DataFrame, page: int = 1) -> DataFrame:
    """Return one page of each version's top URLs by crash count, with their site rank."""
    page_df = _paginate(
        _sum_crash_counts(facts_df.where("signature IS NULL"), "url", "url_domain"),
        ["product_version_id"],
        "url",
        page,
    )
    key_cols = ["product_version_id", "list_position"]
    shown_url = masked_url(F.col("url")).alias("shown_url")
    return _with_site(page_df, key_cols, sites_df).select(
        *key_cols, shown_url, "crash_count", "site_rank"
    )


def top_domains(facts_df: DataFrame, sites_df: DataFrame, page: int = 1) -> DataFrame:
    """Return one page of two rankings per version: 'domain' by exact domain, and 'site' rolled up by ranked site."""
    domain_counts_df = _sum_crash_counts(
        facts_df.where("signature IS NULL"), "url_domain"
    )
    unpivoted_df = _with_site(
        domain_counts_df, ["product_version_id", "url_domain"], sites_df
    ).selectExpr(
        "*", "stack(2, 'domain', url_domain, 'site', site_domain) AS (list_name, name)"
    )
    group_cols = ["product_version_id", "list_name"]
    page_df = _paginate(
        _sum_crash_counts(
            unpivoted_df.where("name IS NOT NULL"), "list_name", "name", "site_rank"
        ),
        group_cols,
        "name",
        page,
    )
    shown_domain = mask_domain(F.col("name")).alias("shown_domain")
    return page_df.select(
        *group_cols, "list_position", shown_domain, "crash_count", "site_rank"
    )


def url_drilldown(facts_df: DataFrame, size: int = 50, page: int = 1) -> DataFrame:
    """Return one page of two rankings per version: the top 'urls' per domain and the top 'signatures' per URL."""
    counts_df = _sum_crash_counts(
        facts_df, "url_domain", "url", "signature"
    ).selectExpr(
        "*",
        "if(signature IS NULL, 'urls', 'signatures') AS list_name",
        "if(signature IS NULL, url_domain, url) AS parent",
    )
    order_by = [F.desc("crash_count"), "url", "signature"]
    return top_n_per_group(
        counts_df,
        ["product_version_id", "list_name", "parent"],
        order_by,
        size,
        (page - 1) * size,
    ).select(
        "product_version_id",
        "list_name",
        mask_domain(F.col("url_domain")).alias("shown_domain"),
        masked_url(F.col("url")).alias("shown_url"),
        "signature",
        "list_position",
        "crash_count",
    )
