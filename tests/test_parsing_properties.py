"""Strict number parsing and tokenizers agree with plain-Python definitions on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skein.functions.parsing import fields_dropping_empty, fields_keeping_empty, strict_int, strict_long
from skein.functions.text import space_tokens, utf16_length, whitespace_tokens

INT_RE = re.compile(r"[+-]?[0-9]+")


def python_int(text: str, bits: int):
    if text is None or not INT_RE.fullmatch(text) or not text.isascii():
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


number_like = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.from_regex(r"\A[ +\-0-9a-x.\t١٢０-９]{0,12}\Z"),
    st.text(max_size=6),
)
line_like = st.text(alphabet=st.sampled_from(list("ab \t\n\r\f\x0b 　,é") + ["\U0001F600"]), max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(number_like, min_size=50, max_size=200))
def test_strict_numbers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", strict_int("t").alias("i"), strict_long("t").alias("l")).collect()
    for r in rows:
        assert r["i"] == python_int(r["t"], 32)
        assert r["l"] == python_int(r["t"], 64)


@SETTINGS
@given(st.lists(line_like, min_size=50, max_size=200))
def test_tokenizers_and_fields_match_python(spark, lines):
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    rows = df.select(
        "line",
        whitespace_tokens("line").alias("ws"),
        space_tokens("line").alias("sp"),
        fields_dropping_empty("line").alias("fd"),
        fields_keeping_empty("line").alias("fk"),
        utf16_length("line").alias("u16"),
    ).collect()
    for r in rows:
        line = r["line"]
        assert r["ws"] == [t for t in re.split(r"[ \t\n\r\f]+", line) if t]
        assert r["sp"] == [t for t in line.split(" ") if t]
        assert r["fd"] == [t for t in line.split("\t") if t]
        assert r["fk"] == line.split("\t")
        assert r["u16"] == len(line.encode("utf-16-le")) // 2
