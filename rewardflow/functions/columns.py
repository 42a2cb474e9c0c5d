"""Column expressions for points, balance keys and record times.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rewardflow.schemas import NULL_KEY_TEXT, Grain


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: Column | str) -> Column:
    """Bytes as UTF-8 text, with each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def key_text(c: Column | str = "key") -> Column:
    """A record key as text, byte for byte: no trimming, case folding or repair."""
    return _col(c).cast("string")


def points(amount: Column | str = "amount") -> Column:
    """Points of one transaction: the amount truncated toward zero.

    10.99 gives 10 and -5.75 gives -5. An amount whose truncation does not fit
    in 64 bits fails the query, whatever the session's ANSI setting.
    """
    a = _col(amount)
    p = a.try_cast("long")
    return F.when(a.isNull() | p.isNotNull(), p).otherwise(
        F.raise_error(F.lit("amount beyond the 64-bit point range"))
    )


def day_of(ts: Column | str = "ts") -> Column:
    """Calendar day of a wall-clock ``timestamp_ntz``; no time zone is involved."""
    return _col(ts).cast("date")


def month_of(ts: Column | str = "ts") -> Column:
    """Calendar month ``yyyy-MM`` of a wall-clock ``timestamp_ntz``.

    Taken from the text of the day, so the session time zone cannot shift it.
    """
    return F.substring(day_of(ts).cast("string"), 1, 7)


def period_of(grain: Grain, ts: Column | str = "ts") -> Column:
    """The period column of a grain: the day for daily, the month for monthly."""
    if grain.period == "date":
        return day_of(ts)
    if grain.period == "month":
        return month_of(ts)
    raise ValueError(f"grain {grain.name} has no period")


def period_key_text(key: Column | str = "key") -> Column:
    """Key text used in period balance keys: a missing key becomes ``null``."""
    return F.coalesce(_col(key), F.lit(NULL_KEY_TEXT))


def balance_key(grain: Grain, key: Column | str = "key", period: Column | str | None = None) -> Column:
    """Balance key of a grain: ``<key>`` for totals, ``<key>#<period>`` otherwise."""
    if grain.period is None:
        return _col(key)
    p = _col(period if period is not None else grain.period)
    return F.concat(period_key_text(key), F.lit("#"), p.cast("string"))


def wall_clock_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock ``timestamp_ntz``.

    Built from the calendar day and the clock fields, which do not depend on the
    session time zone (a cast to ``timestamp`` would).
    """
    t = _col(ts)
    return (
        F.unix_date(t.cast("date")).cast("long") * 86400
        + F.hour(t) * 3600
        + F.minute(t) * 60
        + F.second(t)
    )


def lateness_seconds(timestamp: Column | str = "timestamp", ts: Column | str = "ts") -> Column:
    """How late a record reached the topic: its UTC record time minus its payload time."""
    return F.unix_seconds(_col(timestamp)) - wall_clock_seconds(ts)


def position() -> Column:
    """Topic position of a record; greater means later within a partition."""
    return F.struct(F.col("partition"), F.col("offset"))
