"""Column expressions shared by the operators."""

from skein.functions.parsing import (
    SIGNED_DIGITS,
    field,
    fields_dropping_empty,
    fields_keeping_empty,
    strict_int,
    strict_long,
)
from skein.functions.text import (
    SPACE_TOKEN,
    WHITESPACE_TOKEN,
    base_name,
    space_tokens,
    tokens,
    utf16_length,
    whitespace_tokens,
)

__all__ = [
    "SIGNED_DIGITS",
    "SPACE_TOKEN",
    "WHITESPACE_TOKEN",
    "base_name",
    "field",
    "fields_dropping_empty",
    "fields_keeping_empty",
    "space_tokens",
    "strict_int",
    "strict_long",
    "tokens",
    "utf16_length",
    "whitespace_tokens",
]
