"""Column-level helpers shared by all operators (JVM-side expressions only)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exchange time zone assumed when an instrument has none.
DEFAULT_TZ = "America/New_York"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; Spark would otherwise sort NaN above every number."""
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(num, F.when(den != 0, den))


def local_date(ts: str | Column, tz: str | Column) -> Column:
    """Calendar date of an instant in the given IANA zone, whatever the session's zone."""
    return utc_date(F.from_utc_timestamp(col(ts), col(tz)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant; ``to_date`` would take the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def zone_or_default(tz: str | Column) -> Column:
    return F.coalesce(col(tz), F.lit(DEFAULT_TZ))


def epoch_ts(c: Column) -> Column:
    """Epoch seconds (integral or fractional) to TIMESTAMP."""
    return F.timestamp_seconds(c.cast("double"))


def epoch_date(c: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return utc_date(epoch_ts(c))
