"""Phone traffic operators: per-phone totals, areas, rankings, percentiles and time reports.

Two parsings feed these operators (see :mod:`skein.operators.records`):

* *totals records* split the line at runs of tabs and read the phone and volumes
  at fixed positions - the per-phone totals family;
* *event records* split at every tab, keep empty fields and also carry the report
  time, host, category, access point and status - the time and site reports.

Distinct counts (phones per host, per hour, ...) are written as two plain
aggregates, ``(key, phone)`` then ``key``, so the hot phone that holds a tenth of
all lines is combined map-side instead of being carried to one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.ordering import (
    collapse_copies,
    nearest_rank,
    nearest_rank_columns,
    number_rows,
    weighted_positions,
)
from skein.operators.records import http_status
from skein.session import checkpoint_root

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
DAY_US = 86_400_000_000


def floor_to(ms: Column, unit: int) -> Column:
    """``ms`` rounded down to a multiple of ``unit`` (toward minus infinity)."""
    return ms - F.pmod(ms, F.lit(unit))


def utc_hour(ms: Column) -> Column:
    """The UTC hour holding an epoch-millisecond time, as a timestamp (independent of the session zone)."""
    return F.timestamp_millis(floor_to(ms, HOUR_MS))


def utc_day_of_ms(ms: Column) -> Column:
    """The UTC calendar day of an epoch-millisecond time."""
    return F.date_from_unix_date((floor_to(ms, DAY_MS) / DAY_MS).cast("int"))


def utc_day_of_timestamp(ts: Column) -> Column:
    """The UTC calendar day of a timestamp (independent of the session zone)."""
    us = F.unix_micros(ts)
    return F.date_from_unix_date((floor_to(us, DAY_US) / DAY_US).cast("int"))


# ----------------------------------------------------------------------------- per-phone totals


def traffic_totals(records: DataFrame) -> DataFrame:
    """``phone, up_flow, down_flow, sum_flow`` summed over valid totals records."""
    sums = records.groupBy("phone").agg(F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"))
    return sums.select("phone", "up_flow", "down_flow", (F.col("up_flow") + F.col("down_flow")).alias("sum_flow"))


def traffic_totals_by_area(records_with_area: DataFrame) -> DataFrame:
    """``area, phone, up_flow, down_flow, sum_flow``: the per-phone totals, each tagged with its area.

    The area depends on the phone only, so it is carried through the aggregate
    as a grouping column without widening the groups.
    """
    sums = records_with_area.groupBy("area", "phone").agg(
        F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow")
    )
    return sums.select(
        "area", "phone", "up_flow", "down_flow", (F.col("up_flow") + F.col("down_flow")).alias("sum_flow")
    )


def area_subtotals(by_area: DataFrame) -> DataFrame:
    """``area, phones, up_flow, down_flow, sum_flow``: the rollup of the per-phone area totals."""
    return by_area.groupBy("area").agg(
        F.count(F.lit(1)).alias("phones"),
        F.sum("up_flow").alias("up_flow"),
        F.sum("down_flow").alias("down_flow"),
        F.sum("sum_flow").alias("sum_flow"),
    )


def top_phones_per_area(by_area: DataFrame, k: int = 10) -> DataFrame:
    """``area, rank, phone, sum_flow``: the ``k`` largest totals of each area.

    A ``row_number() <= k`` filter lets Spark insert a partial per-group limit
    before the shuffle, so each task sends at most ``k`` phones per area.
    """
    w = Window.partitionBy("area").orderBy(F.desc("sum_flow"), F.asc("phone"))
    ranked = by_area.select("area", "phone", "sum_flow", F.row_number().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= k).select("area", F.col("rank").cast("int").alias("rank"), "phone", "sum_flow")


def phones_by_total(totals: DataFrame) -> DataFrame:
    """``pos, phone, up_flow, down_flow, sum_flow`` ordered by total descending, then phone."""
    cols = ["phone", "up_flow", "down_flow", "sum_flow"]
    numbered = number_rows(
        totals.select(*cols),
        cols,
        [F.desc("sum_flow"), F.asc("phone")],
    )
    return numbered.select("pos", *cols)


def traffic_sorted(records: DataFrame) -> DataFrame:
    """``pos, phone, up_flow, down_flow, sum_flow``: records, not aggregated, by total descending.

    Ties are broken by phone, then upload volume; rows tied on all three are
    identical, so they are numbered as copies of one row.
    """
    cols = ["phone", "up_flow", "down_flow", "sum_flow"]
    numbered = number_rows(
        records.select(*cols),
        cols,
        [F.desc("sum_flow"), F.asc("phone"), F.asc("up_flow"), F.asc("down_flow")],
    )
    return numbered.select("pos", *cols)


def sum_flow_positions(totals: DataFrame):
    """Distinct per-phone totals with the positions they cover in ascending order, and the phone count."""
    counted = collapse_copies(totals.select("sum_flow"), ["sum_flow"])
    positioned, phones, _ = weighted_positions(counted, [F.asc("sum_flow")])
    return positioned, phones


def traffic_quantiles(totals: DataFrame) -> DataFrame:
    """``phones, p50, p90, p99, max_sum``: exact nearest-rank percentiles of per-phone totals."""
    positioned, phones = sum_flow_positions(totals)
    picks = nearest_rank_columns("sum_flow", phones, {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return positioned.agg(F.lit(phones).cast("bigint").alias("phones"), *picks, F.max("sum_flow").alias("max_sum"))


def heavy_phones(totals: DataFrame, q: float = 0.99) -> DataFrame:
    """``phone, up_flow, down_flow, sum_flow`` of phones at or above the nearest-rank ``q`` percentile."""
    # Read for the percentile and for the result: add up the log once.
    checkpoint_root(totals.sparkSession)
    totals = totals.checkpoint(eager=True)
    positioned, phones = sum_flow_positions(totals)
    if phones == 0:
        return totals.limit(0)
    t = nearest_rank(q, phones)
    threshold = (
        positioned.filter((F.col("pos_start") <= t) & (F.col("pos_end") >= t)).select("sum_flow").first()["sum_flow"]
    )
    return totals.filter(F.col("sum_flow") >= F.lit(threshold)).select("phone", "up_flow", "down_flow", "sum_flow")


def approx_distinct_phones_per_area(records_with_area: DataFrame, rsd: float = 0.0075) -> DataFrame:
    """``area, phones``: HyperLogLog++ estimate of distinct phones per area."""
    return records_with_area.groupBy("area").agg(F.approx_count_distinct("phone", rsd).alias("phones"))


def approx_flow_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``p50, p90, p99`` of per-line download volume from a mergeable quantile sketch (rank error 1/accuracy)."""
    q = F.percentile_approx("down_flow", [0.5, 0.9, 0.99], accuracy)
    return records.agg(q.alias("q")).select(*[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# ----------------------------------------------------------------------------- event reports


def hourly_traffic(events: DataFrame) -> DataFrame:
    """``phone, hour, lines, up_flow, down_flow`` per phone and UTC hour of report time."""
    return events.groupBy("phone", utc_hour(F.col("report_ms")).alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow")
    )


def _per_key_with_phones(events: DataFrame, key: Column, name: str, volumes=("up_flow", "down_flow")) -> DataFrame:
    per_phone = events.groupBy(key.alias(name), "phone").agg(
        F.count(F.lit(1)).alias("c"), *[F.sum(v).alias(v) for v in volumes]
    )
    return per_phone.groupBy(name).agg(
        F.sum("c").alias("lines"), F.count(F.lit(1)).alias("phones"), *[F.sum(v).alias(v) for v in volumes]
    )


def host_traffic(events: DataFrame) -> DataFrame:
    """``host, lines, phones, up_flow, down_flow`` per non-empty host."""
    return _per_key_with_phones(events.filter(F.col("host") != ""), F.col("host"), "host")


def category_traffic(events: DataFrame) -> DataFrame:
    """``category, lines, phones, up_flow, down_flow`` per site category, the empty one included."""
    return _per_key_with_phones(events, F.col("category"), "category")


def access_point_usage(events: DataFrame) -> DataFrame:
    """``access_point, lines, phones, down_flow`` per non-empty access point."""
    return _per_key_with_phones(
        events.filter(F.col("access_point") != ""), F.col("access_point"), "access_point", volumes=("down_flow",)
    )


def hourly_load(events: DataFrame) -> DataFrame:
    """``hour, lines, phones, up_flow, down_flow`` per UTC hour of report time."""
    return _per_key_with_phones(events, utc_hour(F.col("report_ms")), "hour")


def status_error_rates(events: DataFrame) -> DataFrame:
    """``host, lines, errors, error_rate``: share of lines with HTTP status 400 or more per host."""
    status = http_status(F.col("status"))
    counted = events.filter((F.col("host") != "") & status.isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(status >= 400, 1)).alias("errors")
    )
    return counted.withColumn("error_rate", F.col("errors") / F.col("lines"))


def phone_activity(events: DataFrame) -> DataFrame:
    """``phone, first_seen, last_seen, active_days, lines`` from report times."""
    per_day = events.groupBy("phone", utc_day_of_ms(F.col("report_ms")).alias("day")).agg(
        F.min("report_ms").alias("lo"), F.max("report_ms").alias("hi"), F.count(F.lit(1)).alias("c")
    )
    return per_day.groupBy("phone").agg(
        F.timestamp_millis(F.min("lo")).alias("first_seen"),
        F.timestamp_millis(F.max("hi")).alias("last_seen"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("c").alias("lines"),
    )


def late_arrivals(events: DataFrame, late_after_us: int = 2 * 3_600_000_000) -> DataFrame:
    """``day, lines, late_lines, max_lag_minutes`` per UTC landing day; lag = landed_at - report time."""
    lag = F.unix_micros("landed_at") - F.col("report_ms") * 1000
    per_day = events.select(utc_day_of_timestamp(F.col("landed_at")).alias("day"), lag.alias("lag")).groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("lag") > late_after_us, 1)).alias("late_lines"),
        F.max("lag").alias("max_lag"),
    )
    return per_day.select("day", "lines", "late_lines", F.expr("max_lag div 60000000").alias("max_lag_minutes"))


def usage_spikes(events: DataFrame, min_days: int = 4, factor: int = 10) -> DataFrame:
    """``phone, day, down_flow, others_mean``: days whose download exceeds ``factor`` x the mean of the other days.

    Daily totals are one row per phone and day, so the per-phone window holds at
    most one row per calendar day however many lines the phone sends.
    """
    daily = events.groupBy("phone", utc_day_of_ms(F.col("report_ms")).alias("day")).agg(
        F.sum("down_flow").alias("down_flow")
    )
    w = Window.partitionBy("phone")
    stats = daily.select(
        "phone", "day", "down_flow", F.count(F.lit(1)).over(w).alias("days"), F.sum("down_flow").over(w).alias("total")
    )
    others = F.col("total") - F.col("down_flow")
    d = F.col("down_flow").cast("decimal(38,0)")
    spike = (F.col("days") >= min_days) & (d * (F.col("days") - 1) > F.lit(factor) * others.cast("decimal(38,0)"))
    return stats.filter(spike).select("phone", "day", "down_flow", (others / (F.col("days") - 1)).cast("double").alias("others_mean"))


def traffic_sessions(events: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """``phone, session_start, session_end, lines, down_flow``: runs of lines at most ``gap_ms`` apart.

    Lines are first summarized per phone and ``gap_ms``-wide time slot (a plain
    aggregate).  Two lines in one slot are less than ``gap_ms`` apart, so a
    session never breaks inside a slot; sessions are then found over the slot
    summaries, whose number per phone is bounded by its time span, not by its
    line count.
    """
    slots = events.groupBy("phone", floor_to(F.col("report_ms"), gap_ms).alias("slot")).agg(
        F.min("report_ms").alias("lo"),
        F.max("report_ms").alias("hi"),
        F.count(F.lit(1)).alias("c"),
        F.sum("down_flow").alias("down"),
    )
    w = Window.partitionBy("phone").orderBy("slot")
    prev_hi = F.lag("hi").over(w)
    starts = slots.withColumn("new", F.when(prev_hi.isNull() | (F.col("lo") - prev_hi > gap_ms), 1).otherwise(0))
    sessions = starts.withColumn("session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy("phone", "session").agg(
        F.timestamp_millis(F.min("lo")).alias("session_start"),
        F.timestamp_millis(F.max("hi")).alias("session_end"),
        F.sum("c").alias("lines"),
        F.sum("down").alias("down_flow"),
    ).drop("session")



# ----------------------------------------------------------------------------- loading quality


def reloaded_files(lines: DataFrame) -> DataFrame:
    """``path, rows, lines, extra_rows``: files holding more rows than distinct (path, offset) lines.

    A file loaded twice shows every line twice.  Two plain aggregates:
    ``(path, offset)`` copies, then per path.
    """
    per_line = lines.groupBy("path", "offset").agg(F.count(F.lit(1)).alias("c"))
    per_file = per_line.groupBy("path").agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("lines"))
    return per_file.filter(F.col("rows") > F.col("lines")).select(
        "path", "rows", "lines", (F.col("rows") - F.col("lines")).alias("extra_rows")
    )


def resent_lines(lines: DataFrame) -> DataFrame:
    """``path, offset, line``: lines equal to the line just before them in the same file (sent twice in a row).

    Rows equal in (path, offset) are copies, so they are merged first; the
    previous line is then found with a window per file, whose size is bounded
    by the file, not by the log.  Both work on lines spread by file, which move once.
    """
    distinct_rows = lines.select("path", "offset", "line").repartition("path").dropDuplicates(["path", "offset"])
    previous = F.lag("line").over(Window.partitionBy("path").orderBy("offset"))
    marked = distinct_rows.withColumn("previous", previous)
    return marked.filter(F.col("line") == F.col("previous")).select("path", "offset", "line")
