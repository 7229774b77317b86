"""Email campaigns for users affected by a crash. This module prepares messages but does not send them."""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import null_to_empty
from crashlens.functions.times import Days, iso_seconds
from crashlens.operators.reports import filter_submitted_on
from crashlens.plans.projection import union_all
from crashlens.plans.ranking import deduplicate_by_key
from crashlens.plans.running import with_next_ids

# Supported template placeholders, each written as *|NAME|*.
PLACEHOLDERS = ("EMAIL_ADDRESS", "CRASH_DATE", "CRASH_URL", "UNSUBSCRIBE_URL")
READY, SENT, FAILED = "ready", "sent", "failed"
LINK_KEY = ["campaign_id", "contact_id"]

_PLACEHOLDER_PATTERN = re.compile(r"\*\|(\w+)\|\*")


@dataclass(frozen=True)
class Campaign:
    """An email campaign for one signature. The crash id is appended to `crash_url` and the token to `unsubscribe_url`."""

    product: str
    versions: Sequence[str]
    signature: str
    first_day: date
    last_day: date
    template: str
    crash_url: str
    unsubscribe_url: str
    subject: str = ""

    def __post_init__(self) -> None:
        for name in (
            "product",
            "versions",
            "signature",
            "first_day",
            "last_day",
            "template",
        ):
            if not getattr(self, name):
                raise ValueError(f"a campaign needs its {name}")
        if self.first_day > self.last_day:
            raise ValueError("a campaign's first day must not be after its last day")
        if unknown := set(_PLACEHOLDER_PATTERN.findall(self.template)) - set(
            PLACEHOLDERS
        ):
            raise ValueError(
                f"unknown placeholders {sorted(unknown)}; choose from {PLACEHOLDERS}"
            )

    @property
    def id(self) -> int:
        """Deterministic hash of the definition, so that retrying an interrupted run resumes the same campaign."""
        definition = [
            self.product,
            sorted(self.versions),
            self.signature,
            self.first_day,
            self.last_day,
            self.template,
        ]
        return int(hashlib.sha256(repr(definition).encode()).hexdigest()[:15], 16)


def select_audience(
    reports: DataFrame, contacts: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return the latest matching crash per email address, excluding unsubscribed and already notified contacts."""
    matching_reports = filter_submitted_on(
        reports, Days(campaign.first_day, campaign.last_day)
    ).where(
        (F.col("product") == campaign.product)
        & F.col("version").isin(*campaign.versions)
        & (F.col("signature") == campaign.signature)
        & (F.length("email") > 4)
        & F.col("email").contains("@")
    )
    latest = deduplicate_by_key(
        matching_reports, ["email"], [F.desc_nulls_last("client_crash_date"), "uuid"]
    )
    already_notified = F.exists(
        "campaigns",
        lambda entry: (entry["product"] == campaign.product)
        & (entry["signature"] == campaign.signature),
    )
    existing_contacts = contacts.groupBy("email").agg(
        F.min_by("subscribe_token", "contact_id").alias("subscribe_token"),
        F.bool_or(already_notified | ~F.col("subscribe_status")).alias("excluded"),
    )
    return (
        latest.join(existing_contacts, "email", "left")
        .where("excluded IS NOT TRUE")
        .selectExpr(
            "email", "uuid", "client_crash_date AS crash_date", "subscribe_token"
        )
    )


def prepare_messages(audience: DataFrame, campaign: Campaign, secret: str) -> DataFrame:
    """Render the template for each recipient. New contacts get a token that cannot be forged without `secret`.

    The template is split on its placeholders, so placeholders injected into a client-supplied address are never expanded.
    """
    token = F.coalesce(
        "subscribe_token",
        F.sha2(F.concat_ws("\n", "email", "uuid", F.lit(secret)), 256),
    )
    substitutions = {
        "EMAIL_ADDRESS": F.col("email"),
        "CRASH_DATE": null_to_empty(iso_seconds("crash_date")),
        "CRASH_URL": F.concat(F.lit(campaign.crash_url), "uuid"),
        "UNSUBSCRIBE_URL": F.concat(F.lit(campaign.unsubscribe_url), token),
    }
    segments = _PLACEHOLDER_PATTERN.split(campaign.template)
    message = F.concat(
        *(
            substitutions[segment] if index % 2 else F.lit(segment)
            for index, segment in enumerate(segments)
        )
    )
    return audience.select(
        "email",
        "uuid",
        "crash_date",
        F.isnull("subscribe_token").alias("is_new_contact"),
        token.alias("token"),
        F.lit(READY).alias("status"),
        message.alias("message"),
    )


def upsert_contacts(
    contacts: DataFrame, messages: DataFrame, campaign: Campaign
) -> DataFrame:
    """Insert new contacts and append the campaign to each recipient's `campaigns`."""
    new_contacts = messages.where("is_new_contact").selectExpr(
        "email",
        "token AS subscribe_token",
        "true AS subscribe_status",
        "uuid AS ooid",
        "crash_date",
    )
    all_contacts = union_all(
        contacts, with_next_ids(new_contacts, contacts, "contact_id", ["email"])
    )
    entry = F.struct(
        F.lit(campaign.id).cast("bigint").alias("campaign_id"),
        F.lit(campaign.product).alias("product"),
        F.lit(campaign.signature).alias("signature"),
        F.col("status"),
    )
    updated_campaigns = F.concat(F.coalesce("campaigns", F.array()), "entry")
    joined = all_contacts.join(
        messages.select("email", F.array(entry).alias("entry")), "email", "left"
    )
    return joined.withColumn(
        "campaigns", F.coalesce(updated_campaigns, "campaigns")
    ).select(*contacts.columns)


def count_campaign_addresses(reports: DataFrame) -> DataFrame:
    """Count distinct plausible email addresses per product, version and signature; a null version is the rollup."""
    is_plausible_email = F.col("email").rlike(r"(?s)\A[^@]*+@.*\.[A-Za-z]{2}")
    keys = ["product", "version", "signature"]
    return (
        reports.where(F.isnotnull("signature") & is_plausible_email)
        .groupingSets([keys, ["product", "signature"]], *keys)
        .agg(F.count_distinct("email").alias("email_count"))
    )


def count_contacts_by_status(contacts: DataFrame) -> DataFrame:
    """Count each campaign's contacts by delivery status."""
    links = contacts.select("contact_id", F.inline("campaigns")).where(
        "campaign_id IS NOT NULL"
    )
    return links.groupBy("campaign_id", "product", "signature", "status").agg(
        F.count_distinct("contact_id").alias("contact_count")
    )


def with_delivery_status(links: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update each link's `status` from its existing and new outcomes, preferring 'sent', then lexicographic order."""

    def precedence_key(column_name: str) -> Column:
        status = F.col(column_name)
        return F.when(
            status.isNotNull(),
            F.struct((status != SENT).alias("unsent"), status.alias("text")),
        )

    reported_outcomes = outcomes.groupBy(*LINK_KEY).agg(
        F.min(precedence_key("status")).alias("reported")
    )
    return (
        links.join(reported_outcomes, LINK_KEY, "left")
        .withColumn("outcome", F.least("reported", precedence_key("outcome"))["text"])
        .withColumn("status", F.coalesce("outcome", "status_before"))
        .select(*links.columns)
    )


def count_attempted_emails(links: DataFrame) -> DataFrame:
    """Count attempted deliveries per campaign, both sent and failed."""
    was_attempted = (F.col("status_before") == SENT) | F.col(
        "status_before"
    ).startswith(FAILED)
    return links.groupBy("campaign_id").agg(
        (F.count_if(was_attempted) + F.count("outcome")).alias("email_count")
    )


def create_pending_links(df: DataFrame) -> DataFrame:
    """Initialize campaign-contact links by copying `status` to `status_before` and setting `outcome` to null."""
    return df.withColumns({"status_before": F.col("status"), "outcome": F.lit(None)})


def get_latest_subscription_choices(changes: DataFrame) -> DataFrame:
    """Return the latest choice (`chose`) and change count per `subscribe_token`, given distinct visits with a status.

    Only the exact status 'true' subscribes, so that a malformed link defaults to sending no email.
    """
    return changes.groupBy(F.col("token").alias("subscribe_token")).agg(
        F.max_by(F.col("status") == "true", F.struct("visited_at", "visit_id")).alias(
            "chose"
        ),
        F.count("*").alias("change_count"),
        F.max("visited_at").alias("last_change_at"),
    )


def apply_subscription_choices(contacts: DataFrame, choices: DataFrame) -> DataFrame:
    """Update `subscribe_status` from `get_latest_subscription_choices`, keeping the old value as `status_before`."""
    return contacts.join(choices, "subscribe_token", "left").withColumns(
        {
            "status_before": F.col("subscribe_status"),
            "subscribe_status": F.coalesce("chose", "subscribe_status"),
            "change_count": F.zeroifnull("change_count"),
        }
    )
