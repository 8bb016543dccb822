"""Time helpers: exact instant literals and UTC day arithmetic."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(now: datetime) -> Column:
    """A TIMESTAMP literal for an instant, exact to the microsecond and independent of the
    session time zone (a naive datetime is taken as UTC)."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    micros = int(now.timestamp()) * 1_000_000 + now.microsecond
    return F.timestamp_micros(F.lit(micros))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a DOUBLE (microsecond precision)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)).cast("double") / F.lit(1_000_000.0)
