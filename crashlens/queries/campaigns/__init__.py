"""Email campaigns for users affected by a crash."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from crashlens.jobs.campaigns import apply_visits, create_campaign, record_outcomes
from crashlens.operators import campaigns
from crashlens.operators.campaigns import Campaign
from crashlens.plans.joins import broadcast_if_measured_small
from crashlens.queries import defaults
from crashlens.sources import tables
from crashlens.sources.inputs import InputTables
from crashlens.sources.store import Store


def create_email_campaign(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    campaign: Campaign = defaults.CAMPAIGN
) -> DataFrame:
    """Select a campaign's recipients, add new contacts and write a personalized message for each to the outbox."""
    inputs = InputTables(spark, data_dir)
    return create_campaign(
        Store(spark, out_dir),
        inputs.reports,
        inputs.email_contacts,
        campaign,
        secrets.token_hex(32),
    )


def get_campaign_links(store: Store) -> DataFrame:
    """Return every stored campaign-contact link with its status and the campaign's email count."""
    counts_df = broadcast_if_measured_small(store[tables.CAMPAIGN_COUNTS].read())
    links_df = store[tables.CAMPAIGN_LINKS].read().join(counts_df, "campaign_id")
    return links_df.select(
        "campaign_id", "contact_id", "status_before", "status", "email_count"
    )


def record_delivery_outcomes(
    spark: SparkSession, data_dir: str, *, out_dir: str
) -> DataFrame:
    """Record which messages of the stored campaigns were sent or failed, and update each campaign's email count.

    The mail server's report is the input table `delivery_outcomes`, with `campaign_id`, `contact_id` and `status`.
    """
    store = Store(spark, out_dir)
    record_outcomes(store, InputTables(spark, data_dir).as_written("delivery_outcomes"))
    return get_campaign_links(store)


def apply_subscription_changes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Update each contact's status from their latest choice on the unsubscribe page, so later campaigns respect it."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, out_dir)
    apply_visits(store, inputs.subscription_visits, inputs.email_contacts)
    choices_df = campaigns.get_latest_subscription_choices(
        store[tables.SUBSCRIPTION_CHANGES].read()
    )
    return campaigns.apply_subscription_choices(
        inputs.email_contacts, choices_df
    ).select(
        "contact_id",
        "email",
        "status_before",
        "subscribe_status",
        "change_count",
        "last_change_at",
    )


def campaign_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the potential campaign recipients for each product, version and signature."""
    return campaigns.count_campaign_addresses(InputTables(spark, data_dir).reports)


def campaign_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's contacts by delivery status."""
    return campaigns.count_contacts_by_status(
        InputTables(spark, data_dir).email_contacts
    )
