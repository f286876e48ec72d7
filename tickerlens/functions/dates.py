"""Day arithmetic done on epoch values, so it does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000


def as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def trailing_week(day_col: Column | str, as_of: str | dt.date) -> Column:
    """Days from ``as_of - 7`` to ``as_of - 1``, both inclusive; ``as_of`` itself is left to the speed layer.

    The bounds are literals, so the predicate reaches the Parquet scan and prunes day partitions.
    """
    end = as_date(as_of)
    col = F.col(day_col) if isinstance(day_col, str) else day_col
    return col.between(F.lit(end - dt.timedelta(days=7)), F.lit(end - dt.timedelta(days=1)))


def five_years_back(as_of: Column) -> Column:
    """``as_of`` minus 60 calendar months; a missing day (29 February) becomes the month's last day."""
    return F.add_months(as_of, -60)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_day_of_millis(epoch_ms: Column) -> Column:
    """The UTC calendar day of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(epoch_ms / MILLIS_PER_DAY).cast("int"))


def utc_iso_seconds(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss`` in UTC, without offset or fraction.

    Built from the epoch value, so neither the session zone nor its daylight-saving changes
    (an hour that occurs twice in local time) can shift it.
    """
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    day = F.date_from_unix_date(F.floor(secs / F.lit(86_400)).cast("int"))
    of_day = F.pmod(secs, F.lit(86_400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), two(F.floor(of_day / F.lit(3_600))), F.lit(":"),
                    two(F.floor(F.pmod(of_day, F.lit(3_600)) / F.lit(60))), F.lit(":"), two(F.pmod(of_day, F.lit(60))))


def epoch_seconds(ts: Column) -> Column:
    """An instant in epoch seconds, with microseconds as the fraction."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def utc_day_bounds(day: str | dt.date) -> tuple[Column, Column]:
    """Literal instants ``[day 00:00 UTC, next day 00:00 UTC)`` for range filters on timestamps."""
    d = as_date(day)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
    seconds = int(start.timestamp())
    return F.timestamp_seconds(F.lit(seconds)), F.timestamp_seconds(F.lit(seconds + 86_400))


def strict_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else, or a day that does not exist, gives NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
