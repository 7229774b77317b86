"""Tests for email campaigns. All addresses and tokens are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from crashlens.queries import campaigns
from crashlens.queries.defaults import CAMPAIGN
from crashlens.sources import tables
from crashlens.sources.inputs import table_path
from crashlens.sources.stored_table import StoredTable
from tests.comparison import connect
from tests.faults import failing_after
from tests.rows import crash_id, march_datetime, report, table, values


def test_campaigns_email_each_contact_once_and_skip_opt_outs(spark, inputs, store):
    def make_matching_report(number, email, crash_date):
        return report(
            number,
            email=email,
            signature=CAMPAIGN.signature,
            client_crash_date=crash_date,
        )

    email_with_placeholder = "*|UNSUBSCRIBE_URL|*@x.example"
    data_dir = inputs(
        reports=[
            make_matching_report(1, "known@x.example", march_datetime(9)),
            make_matching_report(2, "known@x.example", march_datetime(10, 2, 30)),
            make_matching_report(3, "out@x.example", None),
            make_matching_report(4, email_with_placeholder, None),
            make_matching_report(5, "a@b", None),
        ],
        email_contacts=[
            {"contact_id": 5, "email": "known@x.example", "subscribe_token": "token5"},
            {
                "contact_id": 6,
                "email": "out@x.example",
                "subscribe_token": "token6",
                "subscribe_status": False,
            },
        ],
    )
    messages_df = campaigns.create_email_campaign(spark, data_dir, out_dir=store.root)
    token = dict(values(messages_df, "email", "token"))[email_with_placeholder]
    links_template = "http://crashes.example/r/{} Stop: http://crashes.example/u/{}"
    expected_messages = [
        f"{email_with_placeholder} crashed : {links_template.format(crash_id(4), token)}",
        f"known@x.example crashed 2024-03-10T02:30:00: {links_template.format(crash_id(2), 'token5')}",
    ]
    assert values(messages_df, "message") == expected_messages

    second_campaign = replace(CAMPAIGN, template="Once more, *|EMAIL_ADDRESS|*")
    assert campaigns.create_email_campaign(
        spark, data_dir, out_dir=store.root, campaign=second_campaign
    ).isEmpty()
    assert values(store[tables.OUTBOX].read(), "message") == expected_messages
    assert values(store[tables.CAMPAIGNS].read(), "campaign_id") == sorted(
        [CAMPAIGN.id, second_campaign.id]
    )
    assert values(store[tables.CAMPAIGN_LINKS].read(), "status") == ["ready", "ready"]
    contacts = values(store[tables.CONTACTS].read(), "contact_id", "subscribe_token")
    assert contacts == [(5, "token5"), (6, "token6"), (7, token)]
    assert values(campaigns.campaign_status(spark, store.root)) == [
        (CAMPAIGN.id, "Quillon", CAMPAIGN.signature, "ready", 2)
    ]


def test_partial_out_of_order_and_duplicate_delivery_outcomes_are_applied_once(
    spark, inputs, store
):
    matching_reports = [
        report(number, email=f"{number}@x.example", signature=CAMPAIGN.signature)
        for number in (1, 2, 3)
    ]
    campaigns.create_email_campaign(
        spark, inputs(reports=matching_reports), out_dir=store.root
    )
    other_campaign_df = table(
        spark,
        tables.CAMPAIGN_LINKS.columns,
        [(7, 1, "1@x.example", "failed", "failed", None)],
    )
    store[tables.CAMPAIGN_LINKS].append(other_campaign_df)

    def record_outcomes(*outcomes):
        data_dir = inputs()
        rows = [(CAMPAIGN.id, *outcome) for outcome in outcomes]
        outcomes_df = table(
            spark, "campaign_id bigint, contact_id bigint, status string", rows
        )
        outcomes_df.write.parquet(table_path(data_dir, "delivery_outcomes"))
        return values(
            campaigns.record_delivery_outcomes(spark, data_dir, out_dir=store.root)
        )

    with failing_after(StoredTable, "rewrite"):
        record_outcomes((1, "sent"), (9, "sent"))
    assert record_outcomes(
        (1, "failed: full"),
        (2, "failed: full"),
        (2, "failed: full"),
        (3, None),
        (9, "sent"),
    ) == [
        (7, 1, "failed", "failed", 1),
        (CAMPAIGN.id, 1, "ready", "sent", 2),
        (CAMPAIGN.id, 2, "ready", "failed: full", 2),
        (CAMPAIGN.id, 3, "ready", "ready", 2),
    ]
    rejected = values(store[tables.REJECTED_OUTCOMES].read(), "contact_id", "reason")
    assert rejected == [(3, "no status"), (9, "unknown link")]


@pytest.mark.parametrize(
    "change",
    [
        {"versions": ()},
        {"signature": ""},
        {"first_day": date(2025, 1, 1)},
        {"template": "Dear *|NAME|*"},
    ],
)
def test_invalid_campaign_raises_value_error(change):
    with pytest.raises(ValueError, match="campaign|placeholders"):
        replace(CAMPAIGN, **change)
