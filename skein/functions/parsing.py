"""Strict parsing expressions for raw text fields.

A number field is valid only when the whole untrimmed text is an optional sign
followed by ASCII digits and the value fits the target width.  Spark's own cast
is laxer (it trims white space and, without ANSI mode, truncates decimals), so
the text is checked with an anchored pattern before a ``try_cast`` that turns an
out-of-range value into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then one or more ASCII digits, anchored at both ends of the text.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

# Exactly three ASCII digits (an HTTP status code).
THREE_DIGITS = r"\A[0-9]{3}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str) -> Column:
    """The text as a 32-bit integer, or null when it is not strictly a signed decimal in range."""
    t = _col(text)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("int"))


def strict_long(text: Column | str) -> Column:
    """The text as a 64-bit integer, or null when it is not strictly a signed decimal in range."""
    t = _col(text)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("bigint"))


def fields_dropping_empty(line: Column | str, sep: str = "\t") -> Column:
    """Fields of ``line`` split at ``sep`` with empty fields dropped, so runs of separators act as one."""
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    pattern = "[^" + _class_escape(sep) + "]+"
    return F.regexp_extract_all(_col(line), F.lit(pattern), 0)


def fields_keeping_empty(line: Column | str, sep: str = "\t") -> Column:
    """Fields of ``line`` split at every ``sep``; empty fields keep their place."""
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    pattern = r"\t" if sep == "\t" else "\\Q" + sep + "\\E"
    return F.split(_col(line), pattern, -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (from 0) of an array of fields, or null when the array is shorter."""
    return F.get(fields, index)


def _class_escape(ch: str) -> str:
    if ch == "\t":
        return r"\t"
    if ch in r"\^]-[":
        return "\\" + ch
    return ch
