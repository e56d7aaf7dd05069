"""Text extraction from landed note and transcript files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(content: str | Column) -> Column:
    """Binary file content as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(_col(content).cast("string"))


def file_name(path: str | Column) -> Column:
    """The text after the last '/'."""
    return F.regexp_extract(_col(path), r"([^/]+)$", 1)


def folder_date(path: str | Column, feed: str) -> Column:
    """The date of a ``<feed>/YYYY-MM-DD/`` path segment, NULL when absent or invalid."""
    day = F.regexp_extract(_col(path), feed + r"/(\d{4}-\d{2}-\d{2})/", 1)
    return F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")


def first_match(text: str | Column, pattern: str) -> Column:
    """The first match of ``pattern`` (one capture group), '' when none."""
    return F.regexp_extract(_col(text), pattern, 1)


def header_value(text: str | Column, name: str) -> Column:
    """Value of a ``NAME:`` header line, '' when absent.

    The white space after the colon may span line breaks, so an empty header
    captures the next non-empty line; trailing spaces are kept.
    """
    return F.regexp_extract(_col(text), name + r":\s*(.+)", 1)
