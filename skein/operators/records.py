"""Parsing raw lines into typed records, keeping malformed lines apart.

Every parser returns the input rows with typed columns and a ``reason`` column
that is null for a valid line and names the defect otherwise.  ``valid`` then
keeps the good rows, either failing the job on the first defect (``strict``) or
leaving defective rows out (``lenient``); ``rejected`` returns the defective rows
for a quarantine table.  Parsing is one projection of built-in expressions;
its results pass through :func:`settle` so every later filter reads computed
columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.parsing import (
    THREE_DIGITS,
    field,
    fields_dropping_empty,
    fields_keeping_empty,
    strict_int,
    strict_long,
)
from skein.functions.text import space_tokens, whitespace_tokens

STRICT = "strict"
LENIENT = "lenient"

# Phone number prefixes and the area each one is routed to; any other prefix goes to area 5.
AREA_PREFIXES = {"135": 0, "136": 1, "137": 2, "138": 3, "139": 4}
OTHER_AREA = 5


def settle(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pass ``columns`` through a one-row generator so each is computed once per row.

    Catalyst pushes a filter below the projection that defines its columns and
    substitutes their defining expressions into the condition; filters get no
    common-subexpression elimination, so a validity check would re-run the
    field-splitting regex for every reference.  A filter cannot move below a
    generator whose output it reads, so columns produced by ``inline`` stay
    computed values for every later filter and projection.
    """
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))


def valid(parsed: DataFrame, on_error: str = LENIENT) -> DataFrame:
    """Rows whose ``reason`` is null; in strict mode any other row fails the job."""
    if on_error == LENIENT:
        return parsed.filter(F.col("reason").isNull())
    if on_error == STRICT:
        failure = F.raise_error(
            F.concat(F.lit("malformed line ("), F.col("reason"), F.lit("): "), F.coalesce(F.col("line"), F.lit("<null>")))
        )
        return parsed.filter(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(failure))
    raise ValueError(f"on_error must be {STRICT!r} or {LENIENT!r}, not {on_error!r}")


def rejected(parsed: DataFrame, columns=("path", "offset", "reason", "line")) -> DataFrame:
    """Rows with a defect, as ``path, offset, reason, line`` (or the columns asked for)."""
    return parsed.filter(F.col("reason").isNotNull()).select(*columns)


# ----------------------------------------------------------------------------- traffic log


def parse_traffic_log(
    lines: DataFrame,
    phone_field: int = 1,
    up_field: int = 7,
    down_field: int = 8,
    line_col: str = "line",
) -> DataFrame:
    """Tab-split traffic records with empty fields dropped (runs of tabs act as one).

    Adds ``phone``, ``up_flow``, ``down_flow``, ``sum_flow`` and ``reason``:
    ``blank`` (no field), ``short`` (too few fields for the positions asked) or
    ``bad_volume`` (a volume that is not a signed 64-bit decimal).
    """
    fields = fields_dropping_empty(F.col(line_col))
    needed = max(phone_field, up_field, down_field) + 1
    up = strict_long(field(fields, up_field))
    down = strict_long(field(fields, down_field))
    n = F.size(fields)
    reason = (
        F.when(F.col(line_col).isNull() | (n == 0), F.lit("blank"))
        .when(n < needed, F.lit("short"))
        .when(up.isNull() | down.isNull(), F.lit("bad_volume"))
    )
    parsed = lines.select(
        "*",
        field(fields, phone_field).alias("phone"),
        up.alias("up_flow"),
        down.alias("down_flow"),
        # Null where the two volumes add up past 64 bits: such a line stays valid, and one must not fail the job.
        F.try_add(up, down).alias("sum_flow"),
        reason.alias("reason"),
    )
    return settle(parsed, ["phone", "up_flow", "down_flow", "sum_flow", "reason"])


def area_of(phone: Column, prefixes: Mapping[str, int] = AREA_PREFIXES, other: int = OTHER_AREA) -> Column:
    """Area number from the first three characters of ``phone`` (a map lookup, no join)."""
    lookup = F.create_map(*[x for k, v in prefixes.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(lookup, F.substring(phone, 1, 3)), F.lit(other)).cast("int")


def with_area(parsed: DataFrame, prefixes: Mapping[str, int] = AREA_PREFIXES, other: int = OTHER_AREA) -> DataFrame:
    """Add ``area``, marking phones shorter than three characters as ``short_phone``."""
    short_phone = F.col("reason").isNull() & (F.length("phone") < 3)
    return parsed.withColumn("reason", F.when(short_phone, F.lit("short_phone")).otherwise(F.col("reason"))).withColumn(
        "area", area_of(F.col("phone"), prefixes, other)
    )


def parse_traffic_events(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Traffic records split at every tab, empty fields kept in place.

    A line is valid with at least 10 fields and fields 0 (report time, epoch
    milliseconds), 7 and 8 (up and down bytes) signed 64-bit decimals.  Adds
    ``report_ms``, ``report_time`` (a UTC instant), ``phone``, ``access_point``,
    ``host``, ``category``, ``status``, ``up_flow``, ``down_flow`` and ``reason``.
    """
    fields = fields_keeping_empty(F.col(line_col))
    report_ms = strict_long(field(fields, 0))
    up = strict_long(field(fields, 7))
    down = strict_long(field(fields, 8))
    reason = (
        F.when(F.col(line_col).isNull(), F.lit("blank"))
        .when(F.size(fields) < 10, F.lit("short"))
        .when(report_ms.isNull(), F.lit("bad_time"))
        .when(up.isNull() | down.isNull(), F.lit("bad_volume"))
    )
    derived = [
        report_ms.alias("report_ms"),
        field(fields, 1).alias("phone"),
        field(fields, 2).alias("access_point"),
        field(fields, 4).alias("host"),
        field(fields, 5).alias("category"),
        field(fields, 9).alias("status"),
        up.alias("up_flow"),
        down.alias("down_flow"),
        reason.alias("reason"),
    ]
    parsed = settle(lines.select("*", *derived), [
        "report_ms", "phone", "access_point", "host", "category", "status", "up_flow", "down_flow", "reason"
    ])
    return parsed.withColumn("report_time", F.timestamp_millis("report_ms"))


def http_status(status: Column) -> Column:
    """The status as an integer when it is exactly three ASCII digits, else null."""
    return F.when(status.rlike(THREE_DIGITS), status.cast("int"))


# ----------------------------------------------------------------------------- grades, integers, pairs


def parse_scores(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``name score [ignored...]`` split at runs of spaces; adds ``name``, ``score``, ``reason``.

    ``too_few_tokens`` when fewer than two tokens remain (a tab does not split),
    ``bad_score`` when token 2 is not a signed 32-bit decimal.
    """
    toks = space_tokens(F.col(line_col))
    score = strict_int(field(toks, 1))
    reason = F.when(F.col(line_col).isNull() | (F.size(toks) < 2), F.lit("too_few_tokens")).when(
        score.isNull(), F.lit("bad_score")
    )
    parsed = lines.select("*", field(toks, 0).alias("name"), score.alias("score"), reason.alias("reason"))
    return settle(parsed, ["name", "score", "reason"])


def parse_integers(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The whole untrimmed line as a signed 32-bit decimal; adds ``value`` and ``reason`` (``bad_integer``)."""
    value = strict_int(F.col(line_col))
    parsed = lines.select("*", value.alias("value"), F.when(value.isNull(), F.lit("bad_integer")).alias("reason"))
    return settle(parsed, ["value", "reason"])


def parse_int_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``k [v] [ignored...]`` split on white space; adds ``k``, ``v``, ``blank`` and ``reason``.

    A line without tokens is ``blank``: skipped, neither valid nor malformed.  A
    missing ``v`` reads as 0.  ``bad_pair`` when ``k`` or a present ``v`` is not a
    signed 32-bit decimal.
    """
    toks = whitespace_tokens(F.col(line_col))
    k = strict_int(field(toks, 0))
    v_text = field(toks, 1)
    v = F.when(v_text.isNull(), F.lit(0)).otherwise(strict_int(v_text))
    blank = F.col(line_col).isNull() | (F.size(toks) == 0)
    reason = F.when(blank, F.lit(None).cast("string")).when(k.isNull() | v.isNull(), F.lit("bad_pair"))
    parsed = lines.select("*", k.alias("k"), v.alias("v"), blank.alias("blank"), reason.alias("reason"))
    return settle(parsed, ["k", "v", "blank", "reason"])


def pairs(parsed: DataFrame, on_error: str = LENIENT) -> DataFrame:
    """Valid pairs of :func:`parse_int_pairs`, blank lines skipped."""
    return valid(parsed.filter(~F.col("blank")), on_error)
