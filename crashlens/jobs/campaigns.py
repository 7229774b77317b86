"""Jobs that create email campaigns, record delivery outcomes, and apply subscription changes from unsubscribe links."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators import campaigns
from crashlens.operators.campaigns import Campaign
from crashlens.plans.actions import run_concurrently
from crashlens.plans.joins import join_lookup
from crashlens.plans.ranking import deduplicate_by_key
from crashlens.plans.scratch import materialize, scratch_scope
from crashlens.sources import tables
from crashlens.sources.store import Store


def create_campaign(
    store: Store,
    reports: DataFrame,
    initial: DataFrame,
    campaign: Campaign,
    secret: str,
) -> DataFrame:
    """Write the campaign, its links and its outbox messages, and update the contacts. Return the new messages.

    The contacts table, which defaults to `initial`, tracks who has been emailed. It is written last, so that retrying
    an interrupted run selects the same audience and overwrites that run's messages.
    """
    contact_table = store[tables.CONTACTS]
    contacts = contact_table.read_or(initial)
    audience = campaigns.select_audience(reports, contacts, campaign)
    messages = materialize(campaigns.prepare_messages(audience, campaign, secret))
    campaign_fields = asdict(campaign) | {
        "campaign_id": campaign.id,
        "versions": list(campaign.versions),
    }
    campaign_columns = {name: F.lit(value) for name, value in campaign_fields.items()}
    campaign_messages = messages.withColumns(campaign_columns)
    updated_contacts, *_ = run_concurrently(
        store.spark,
        lambda: campaigns.upsert_contacts(contacts, messages, campaign),
        lambda: store[tables.CAMPAIGNS].append_new(
            store.spark.range(1, numPartitions=1).withColumns(campaign_columns)
        ),
        lambda: store[tables.OUTBOX].upsert(campaign_messages),
    )
    contact_ids = updated_contacts.groupBy("email").agg(
        F.min("contact_id").alias("contact_id")
    )
    store[tables.CAMPAIGN_LINKS].upsert(
        campaigns.create_pending_links(campaign_messages.join(contact_ids, "email"))
    )
    contact_table.rewrite(updated_contacts)
    return messages


@scratch_scope()
def record_outcomes(store: Store, outcomes: DataFrame) -> None:
    """Apply delivery outcomes (`campaign_id`, `contact_id`, `status`) to the links, and count each campaign's emails.

    Links are never inserted or deleted: an outcome with no matching link or no status is rejected. The counts are
    recomputed from the links rather than incremented, so outcomes may arrive in batches, out of order or repeatedly.
    """
    links_table = store[tables.CAMPAIGN_LINKS]
    outcomes = materialize(outcomes.select(*campaigns.LINK_KEY, "status").distinct())
    link_keys = (
        links_table.read()
        .select(*campaigns.LINK_KEY, F.lit(True).alias("is_linked"))
        .distinct()
    )
    rejection_reason = F.when(F.isnull("status"), "no status").when(
        F.isnull("is_linked"), "unknown link"
    )
    validated = outcomes.join(link_keys, campaigns.LINK_KEY, "left").withColumn(
        "reason", rejection_reason
    )
    store[tables.REJECTED_OUTCOMES].append_new(validated.where("reason IS NOT NULL"))
    links_table.rewrite(campaigns.with_delivery_status(links_table.read(), outcomes))
    store[tables.CAMPAIGN_COUNTS].replace(
        campaigns.count_attempted_emails(links_table.read())
    )


@scratch_scope()
def apply_visits(store: Store, visits: DataFrame, initial: DataFrame) -> None:
    """Append the visits that submit a status to the subscription change log, and recompute contact statuses from it.

    Every run uses the full log, so the job is idempotent and independent of run order. Visits with a missing or
    unknown token are recorded in the rejected visits table.
    """
    changes_table = store[tables.SUBSCRIPTION_CHANGES]
    contact_table = store[tables.CONTACTS]
    contacts = contact_table.read_or(initial)
    status_visits = materialize(
        deduplicate_by_key(visits.where("status != ''"), ["visit_id"])
    )
    tokens = (
        contacts.selectExpr("subscribe_token AS token").where("token != ''").distinct()
    )
    rejected_visits = join_lookup(
        status_visits, tokens, ["token"], "visit_id", "left_anti"
    ).withColumn("reason", F.expr("if(token != '', 'unknown token', 'missing token')"))
    run_concurrently(
        store.spark,
        lambda: changes_table.append_new(status_visits.where("token != ''")),
        lambda: store[tables.REJECTED_VISITS].append_new(rejected_visits),
    )
    contact_table.rewrite(
        campaigns.apply_subscription_choices(
            contacts, campaigns.get_latest_subscription_choices(changes_table.read())
        )
    )
