"""License scans: ordered signature rules over the words of a text.

A rule's pattern is tried only where its keyword occurs.  Detections then compete:
taken by priority and length, one that lies inside an accepted one, or holds an
accepted one, is dropped, so "gnu general public license version 3" doesn't also
count as some general license.  Base phrases are reported at every place, whatever
else is found there.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skein.llm.license_rules import BASE_RULES, METHOD_RULES
from skein.llm.ragged import slices, text_bytes

#: What every byte becomes: lower-case letters, digits and non-ASCII bytes stay, the rest separates words.
WORD_BYTES = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)

RESULT = (
    "n_words long, "
    "phrases array<struct<label: string, first_word: int, last_word: int>>, "
    "detections array<struct<label: string, priority: int, first_word: int, last_word: int>>"
)


@dataclass(frozen=True)
class Rule:
    """A signature: ``pattern`` is tried on texts that hold ``keyword``."""

    label: str
    priority: int
    keyword: bytes
    pattern: re.Pattern[bytes]


def parse_rules(table: str) -> tuple[Rule, ...]:
    """Read rules from lines of label, priority, keyword and pattern; two spaces end a keyword of several words."""
    rules = []
    for line in table.strip().splitlines():
        label, priority, rest = line.split(None, 2)
        keyword, pattern = re.split(r"\s{2,}", rest, maxsplit=1) if "  " in rest else rest.split(" ", 1)
        # The look-ahead finds places that overlap, and whole words only.
        whole = re.compile(b"(?<= )(?=(" + pattern.strip().encode() + b") )")
        rules.append(Rule(label, int(priority), keyword.encode(), whole))
    return tuple(rules)


@lru_cache(maxsize=8)
def _rules(table: str) -> tuple[tuple[bytes, tuple[Rule, ...]], ...]:
    """Rules grouped by keyword."""
    groups: dict[bytes, list[Rule]] = {}
    for rule in parse_rules(table):
        groups.setdefault(rule.keyword, []).append(rule)
    return tuple((keyword, tuple(rules)) for keyword, rules in groups.items())


def _found(words: bytes, table: str) -> list[tuple[str, int, int, int]]:
    """Label, priority, start and end of all matches, in bytes."""
    return [
        (rule.label, rule.priority, match.start(1), match.end(1))
        for keyword, rules in _rules(table)
        if keyword in words
        for rule in rules
        for match in rule.pattern.finditer(words)
    ]


def strongest(found: list[tuple[str, int, int, int]]) -> list[tuple[str, int, int, int]]:
    """Drop every detection that contains, or lies in, one of higher rank.

    Rank is priority, then length, then place and label.  Accepted intervals are
    kept sorted and never contain each other, so their starts and ends rise together
    and each new one is compared with its neighbours only.
    """
    accepted: list[tuple[int, int]] = []
    kept = []
    for item in sorted(set(found), key=lambda x: (-x[1], x[2] - x[3], x[2], x[0])):
        _, _, start, end = item
        i = bisect_left(accepted, (start, end))
        before, after = accepted[max(i - 1, 0) : i], accepted[i : i + 1]
        same_start = before and before[0][0] == start
        if (before and before[0][1] >= end) or same_start or (after and (after[0][1] <= end or after[0][0] == start)):
            continue
        insort(accepted, (start, end))
        kept.append(item)
    return sorted(kept, key=lambda x: x[2:])


def scan(text: bytes, base: str = BASE_RULES, method: str = METHOD_RULES) -> dict:
    """Words, places of base phrases and surviving detections of one text."""
    split = text.translate(WORD_BYTES).split()
    words = b" " + b" ".join(split) + b" "
    phrases, found = _found(words, base), _found(words, method)
    if not phrases and not found:
        return {"n_words": len(split), "phrases": [], "detections": []}
    gaps = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == 0x20)

    def at(place: int) -> int:
        return int(np.searchsorted(gaps, place)) - 1

    return {
        "n_words": len(split),
        "phrases": [{"label": x[0], "first_word": at(x[2]), "last_word": at(x[3])} for x in sorted(phrases, key=lambda x: x[2:])],
        "detections": [
            {"label": x[0], "priority": x[1], "first_word": at(x[2]), "last_word": at(x[3])} for x in strongest(found)
        ],
    }


def license_scan(text: Column | str, base: str = BASE_RULES, method: str = METHOD_RULES) -> Column:
    """Struct of a text's word count, the places of base phrases and the detected licenses.

    Words are runs of ASCII letters and digits and non-ASCII characters; words are
    numbered from 0.  Null and empty texts have no words and no detections.
    """
    kind = to_arrow_type(StructType.fromDDL(RESULT))

    @F.arrow_udf(RESULT)
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows: list[dict] = []
            for part in slices(texts):
                data, bounds = text_bytes(part)
                whole = data.tobytes()
                rows += [scan(whole[a:b], base, method) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.array(rows, kind)

    return scanned(text)
