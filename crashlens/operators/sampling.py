"""Rule-based sampling of submissions for processing."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.arrays import lookup_value
from crashlens.functions.crash_ids import generate_crash_id
from crashlens.functions.versions import version_key
from crashlens.operators.submissions import form_field, parse_submitted_timestamp
from crashlens.plans.ranking import deduplicate_by_key


@dataclass(frozen=True)
class SamplingRule:
    """Accept `percent` of the submissions whose form has `field` and satisfies every configured condition.

    `pattern` is an unanchored regex. A rule without a field matches all submissions.
    """

    percent: int
    field: str | None = None
    one_of: Sequence[str] = ()
    pattern: str | None = None
    test: Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(f"{self.percent} is not a percentage")

    def holds(self) -> Column:
        if self.field is None:
            return F.lit(True)
        value = form_field(self.field)
        condition = value.isin(*self.one_of) if self.one_of else value.isNotNull()
        if self.pattern:
            condition &= value.rlike(self.pattern)
        return condition & self.test(value) if self.test else condition


@dataclass(frozen=True)
class SamplingPolicy:
    """Ordered sampling rules. The first matching rule applies; a submission that matches none is not accepted.

    A submission that is not accepted is deferred, unless its product is in `discard_from` and its version is at least
    the one listed there, in which case it is discarded.
    """

    rules: Sequence[SamplingRule] = (SamplingRule(100),)
    seed: int = 0
    discard_from: Mapping[str, str] | None = None

    @property
    def fields(self) -> list[str]:
        """The form fields required to evaluate the policy."""
        return [
            "ProductName",
            "Version",
            *(rule.field for rule in self.rules if rule.field),
        ]


ACCEPT_ALL_POLICY = SamplingPolicy()


def with_sampling_decision(
    submissions: DataFrame, policy: SamplingPolicy, id_column: str = "uuid"
) -> DataFrame:
    """Add `accept_percent` and `decision`.

    Sampling is deterministic: it hashes the seed and crash ID, so duplicates and reruns get the same decision.
    """
    percent = F.coalesce(
        *(F.when(rule.holds(), rule.percent) for rule in policy.rules), F.lit(0)
    )
    digest = F.md5(F.concat_ws(":", F.lit(policy.seed), id_column))
    bucket = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint") % 100
    decision = F.when(bucket < F.col("accept_percent"), "ACCEPT")
    if policy.discard_from:
        min_version = lookup_value(policy.discard_from, form_field("ProductName"))
        decision = decision.when(
            version_key(form_field("Version")) >= version_key(min_version), "DISCARD"
        )
    return submissions.withColumn("accept_percent", percent).withColumn(
        "decision", decision.otherwise("DEFER")
    )


def normalize_submissions(submissions: DataFrame) -> DataFrame:
    """Deduplicate submissions with a parsed form by `receipt_id`, filling in missing crash IDs and submission times."""
    return deduplicate_by_key(
        submissions.where("form IS NOT NULL"), ["receipt_id"]
    ).withColumns(
        {
            "is_new": F.isnull("crash_id"),
            "crash_id": F.coalesce(
                "crash_id", generate_crash_id(F.col("receipt_id"), F.col("received_at"))
            ),
            "submitted_at": F.coalesce(parse_submitted_timestamp(), "received_at"),
        }
    )
