"""UTC calendar parts that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp (NULL stays NULL)."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """The UTC hour (0-23) of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def date_text(d: str | Column) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(_col(d), "yyyy-MM-dd")


# Timestamp text accepted by the KPI feed: ISO with a trailing Z, or a space
# between date and time without a zone. Both mean UTC.
ISO_TEXT = r"^\d{4}-\d{2}-\d{2}(?:T\d{2}:\d{2}:\d{2}Z| \d{2}:\d{2}:\d{2})$"


def text_instant_parts(text: str | Column) -> tuple[Column, Column]:
    """(event_date, hour) of UTC timestamp text; both NULL for text that does not parse."""
    t = _col(text)
    ok = t.rlike(ISO_TEXT)
    # Both forms have their parts at the same places.
    d = F.try_to_date(F.when(ok, F.substring(t, 1, 10)), "yyyy-MM-dd")
    h, minute, second = (F.substring(t, at, 2).try_cast("int") for at in (12, 15, 18))
    valid = ok & d.isNotNull() & (h <= 23) & (minute <= 59) & (second <= 59)
    return F.when(valid, d), F.when(valid, h)
