"""Time arithmetic on epoch microseconds, so that no result depends on the session's time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from haulwatch.config import DAY, MAX_CLOCK_LEAD
from haulwatch.functions import ColumnOrName, column

# ISO-8601 date and time, an optional fraction, then Z or a signed hh:mm offset.
ISO_INSTANT = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def to_micros(span: timedelta) -> int:
    """The length of `span` in microseconds."""
    return span // timedelta(microseconds=1)


def to_interval_string(span: timedelta) -> str:
    """`span` in the words that windows, watermarks and triggers take."""
    return f"{to_micros(span)} microseconds"


def shift_time(time: ColumnOrName, by: timedelta) -> Column:
    """`time` moved by an exact span, which may be negative."""
    return timestamp_micros(unix_micros(time) + to_micros(by))


def floor_time(time: ColumnOrName, step: timedelta) -> Column:
    """The start of the epoch-aligned period of length `step` that holds `time`."""
    clock = unix_micros(time)
    return timestamp_micros(clock - pmod(clock, lit(to_micros(step))))


def period_index(time: ColumnOrName, step: timedelta) -> Column:
    """How many whole periods of length `step` lie between the epoch and `time`."""
    return floor(unix_micros(time) / to_micros(step))


def utc_date(time: ColumnOrName) -> Column:
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Seconds from `start` to `end`, with their fraction."""
    return micros_between(start, end) / 1e6


def within(start: ColumnOrName, end: ColumnOrName, span: timedelta) -> Column:
    """Whether `end` comes at most `span` after `start`."""
    return micros_between(start, end) <= to_micros(span)


def is_event_time_valid(max_lead: timedelta = MAX_CLOCK_LEAD) -> Column:
    """Whether a reading has an event time that is not too far ahead of the broker's clock."""
    return within("kafka_enqueue_time", "event_time", max_lead)


def parse_instant(text: ColumnOrName) -> Column:
    """An ISO-8601 instant, cut to microseconds. Null without a zone or for an impossible date."""
    text = column(text)
    return when(text.rlike(ISO_INSTANT), text.try_cast("timestamp_ltz"))
