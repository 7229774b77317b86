"""UTC days and periods. Nothing here depends on the session's time zone."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.text import all_of

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
MICROS_PER_SECOND = 1_000_000


def as_utc(moment: date | datetime) -> datetime:
    """A date means its midnight, and a time without a zone means UTC."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time(), UTC)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def floor_time(moment: datetime, step: timedelta) -> datetime:
    """The last multiple of `step` since the epoch that is not after the moment."""
    return as_utc(moment) - (as_utc(moment) - EPOCH) % step


@dataclass(frozen=True)
class Days:
    """A range of UTC days, both ends included. An end that is None is open."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the first day {self.first} is after the last day {self.last}"
            )

    @classmethod
    def ending(cls, last: date, length: int) -> "Days":
        return cls(last - (length - 1) * DAY, last)

    def __contains__(self, day: date | None) -> bool:
        if day is None:
            return not (self.first or self.last)
        return (self.first or day) <= day <= (self.last or day)

    def cover(self, day: Column) -> Column:
        """The condition that a date column lies in the range."""
        return all_of(
            [
                *([day >= self.first] if self.first else []),
                *([day <= self.last] if self.last else []),
            ]
        )


ALL_DAYS = Days()


def merge_day_ranges(ranges: Iterable[Days]) -> list[Days]:
    """The days of some closed ranges, as few ranges as possible and in order."""
    joined = []
    for days in sorted(ranges, key=lambda days: days.first):
        if joined and days.first <= joined[-1].last + DAY:
            joined[-1] = Days(joined[-1].first, max(joined[-1].last, days.last))
        else:
            joined.append(days)
    return joined


def period_number(moment: Column | str, length: timedelta) -> Column:
    """How many whole periods lie between the epoch and the moment."""
    return F.floor(F.unix_seconds(moment) / length.total_seconds())


def period_start(number: Column, length: timedelta) -> Column:
    return F.timestamp_seconds(number * int(length.total_seconds()))


def steps_since_origin(
    moment: Column | str, origin: datetime, step: timedelta
) -> Column:
    """How many steps from `origin` it takes to reach or pass the moment."""
    return F.ceil(
        (F.unix_micros(moment) - (as_utc(origin) - EPOCH) // MICROSECOND)
        / (step // MICROSECOND)
    )


def step_to_timestamp(steps: Column, origin: datetime, step: timedelta) -> Column:
    return F.timestamp_micros(
        steps.cast("bigint") * (step // MICROSECOND)
        + (as_utc(origin) - EPOCH) // MICROSECOND
    )


def utc_day(moment: Column | str) -> Column:
    return F.date_from_unix_date(period_number(moment, DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    return period_start(F.unix_date(day).cast("bigint"), DAY)


def week_start(day: Column) -> Column:
    """The Monday on or before the day."""
    return F.date_sub(day, F.weekday(day))


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    return micros_between(earlier, later) / MICROS_PER_SECOND


def iso_seconds(moment: Column | str) -> Column:
    """The moment as yyyy-MM-ddTHH:mm:ss in UTC."""
    wall_clock = F.timestamp_add(
        "SECOND", F.unix_seconds(moment), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.replace(wall_clock.cast("string"), F.lit(" "), F.lit("T"))


def format_compact_timestamp(moment: Column | str) -> Column:
    """The moment as yyyyMMddHHmm in UTC."""
    day = utc_day(moment)
    minute = F.pmod(period_number(moment, timedelta(minutes=1)), 24 * 60)
    parts = (
        (F.year(day), 4),
        (F.month(day), 2),
        (F.dayofmonth(day), 2),
        (F.floor(minute / 60), 2),
        (minute % 60, 2),
    )
    return F.concat(
        *(F.lpad(number.cast("string"), width, "0") for number, width in parts)
    )


def parse_utc(text: Column, layout: str) -> Column:
    """Read an ISO time without a zone as UTC; null unless all of it matches `layout` and it names a real time."""
    return F.when(
        text.rlike(rf"\A(?!0000){layout}\z"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_date_prefix(text: Column) -> Column:
    """The date that a text's first eight digits spell as yyyyMMdd, else null."""
    dashed = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A[0-9]{8}"), dashed.try_cast("date"))


def parse_hour_prefix(text: Column) -> Column:
    """The UTC hour that a text's first ten digits spell as yyyyMMddHH, else null."""
    hours = F.when(
        text.rlike(r"\A[0-9]{8}(?:[01][0-9]|2[0-3])"),
        text.substr(9, 2).try_cast("bigint"),
    )
    return period_start(
        F.unix_date(parse_date_prefix(text)) * 24 + hours, timedelta(hours=1)
    )
