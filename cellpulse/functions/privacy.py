"""Pseudonyms for phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellpulse.functions.dates import date_text, utc_date


def daily_pseudonym(number: str | Column, ts: str | Column) -> Column:
    """Lower-case hex SHA-256 of the number followed by the UTC date ``YYYY-MM-DD``.

    The number is used exactly as given (padding kept). The salt is the public
    calendar date, so this is pseudonymisation, not anonymisation: a number can
    be recovered by enumeration, and the value changes every day. NULL when the
    number or the timestamp is NULL.
    """
    return dated_pseudonym(F.col(number) if isinstance(number, str) else number, utc_date(ts))


def dated_pseudonym(number: Column, day: str | Column) -> Column:
    """The pseudonym that ``daily_pseudonym`` gives the number on this date."""
    return F.sha2(F.concat(number, date_text(day)), 256)
