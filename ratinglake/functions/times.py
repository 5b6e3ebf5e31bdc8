"""Strict timestamp parsing and date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    length,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_LABEL_FORMAT = "%Y-%m-%d-%H-%M-%S"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"
_LABEL_PATTERN = rf"\A({_DATE_PATTERN})-([0-9]{{2}})-([0-9]{{2}})-([0-9]{{2}})\z"


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp into a UTC datetime, assuming UTC if it has no offset."""
    return as_utc(datetime.fromisoformat(text))


def as_utc(moment: datetime) -> datetime:
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def timestamp_literal(moment: datetime) -> Column:
    """Return a timestamp literal that doesn't depend on the system time zone."""
    return lit(as_utc(moment))


def period_conditions(timestamp: str, cutoffs: Iterable[datetime]) -> list[Column]:
    """Return a filter condition for each period delimited by ``cutoffs`` (start inclusive, end exclusive)."""
    at_or_after = [
        lit(True),
        *(col(timestamp) >= timestamp_literal(cutoff) for cutoff in sorted(cutoffs)),
        lit(False),
    ]
    return [started & ~ended for started, ended in zip(at_or_after, at_or_after[1:])]


def format_snapshot_label(moment: datetime) -> str:
    """Format ``moment`` as a snapshot label. Labels sort chronologically."""
    return as_utc(moment).strftime(_LABEL_FORMAT)


def parse_snapshot_label(label: str) -> datetime:
    return as_utc(datetime.strptime(label, _LABEL_FORMAT))


def snapshot_label(timestamp: Column) -> Column:
    """Format a timestamp column as a snapshot label, matching ``format_snapshot_label``."""
    second_of_day = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    time_parts = (
        floor(second_of_day / SECONDS_PER_HOUR),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    label = format_string(
        "%s-%02d-%02d-%02d", utc_date(timestamp).cast("string"), *time_parts
    )
    return when(timestamp.isNotNull(), label)


def parse_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null for invalid input."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def parse_label(label: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd-HH-mm-ss`` as a UTC timestamp, returning null for invalid input."""
    return when(
        label.rlike(_LABEL_PATTERN),
        regexp_replace(label, _LABEL_PATTERN, "$1 $2:$3:$4Z").try_cast("timestamp"),
    )


def normalize_timestamp_text(text: Column) -> Column:
    """Normalize a valid date or ``T``-separated timestamp to ``yyyy-MM-dd HH:mm:ss``; leave other text unchanged."""
    normalized = when(length(text) == 10, concat(text, lit(" 00:00:00"))).otherwise(
        translate(text, "T", " ")
    )
    return when(parse_time(normalized).isNotNull(), normalized).otherwise(text)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down using exact integer arithmetic."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def is_within_seconds(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Check whether ``end`` is at most ``seconds`` after ``start``, with microsecond precision."""
    return micros_between(start, end) <= seconds * MICROS_PER_SECOND
