"""Column expressions over text: tokenizers, file base names and Java-style string length.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A white-space token: a maximal run of characters other than space, tab, LF, CR
# and form feed.  Vertical tab, U+00A0 and U+3000 stay inside tokens.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

# A space token: a maximal run of characters other than U+0020.
SPACE_TOKEN = r"[^ ]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(line: Column | str) -> Column:
    """Array of white-space tokens of ``line``; null for a null line, empty when there is none."""
    return F.regexp_extract_all(_col(line), F.lit(WHITESPACE_TOKEN), 0)


def space_tokens(line: Column | str) -> Column:
    """Array of the runs of non-space characters of ``line``; tabs stay inside tokens."""
    return F.regexp_extract_all(_col(line), F.lit(SPACE_TOKEN), 0)


def tokens(line: Column | str, split: str = "whitespace") -> Column:
    """Tokens of ``line`` under the named rule, ``"whitespace"`` or ``"spaces"``."""
    if split == "whitespace":
        return whitespace_tokens(line)
    if split == "spaces":
        return space_tokens(line)
    raise ValueError(f"unknown token rule {split!r}; use 'whitespace' or 'spaces'")


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units, so a character beyond U+FFFF counts two (as Java's ``length``)."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")
