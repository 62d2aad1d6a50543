"""Queries over the phone traffic log (``flow_log``: path, offset, line, landed_at)."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.pseudonyms import pseudonym
from skein.operators import forecast, models, movement
from skein.operators import traffic as traffic_ops
from skein.operators.lines import task_count
from skein.operators.records import (
    LENIENT,
    parse_traffic_events,
    parse_traffic_log,
    rejected,
    valid,
    with_area,
)
from skein.session import scratch_path
from skein.sinks.archive import archive_lines, archive_report, read_archive
from skein.sources.tables import flow_log


def _records(spark: SparkSession, tables_dir: str, on_error: str = LENIENT) -> DataFrame:
    return valid(parse_traffic_log(flow_log(spark, tables_dir)), on_error)


def _records_with_area(spark: SparkSession, tables_dir: str, on_error: str = LENIENT) -> DataFrame:
    return valid(with_area(parse_traffic_log(flow_log(spark, tables_dir))), on_error)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid(parse_traffic_events(flow_log(spark, tables_dir)), LENIENT)


def parse_traffic_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``path, offset, phone, up_flow, down_flow, sum_flow`` rows of valid log lines."""
    return _records(spark, tables_dir).select("path", "offset", "phone", "up_flow", "down_flow", "sum_flow")


def invalid_flow_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report of log lines the totals job cannot parse, one row per (path, offset).

    Rows equal in (path, offset) are copies of one line, so only the rejected
    rows need deduplicating: the filter runs before the shuffle.
    """
    return rejected(parse_traffic_log(flow_log(spark, tables_dir))).dropDuplicates(["path", "offset"])


def traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload, download and total traffic per phone."""
    return traffic_ops.traffic_totals(_records(spark, tables_dir))


def traffic_totals_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-phone totals tagged with the phone's area."""
    return traffic_ops.traffic_totals_by_area(_records_with_area(spark, tables_dir))


def area_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic subtotals per area."""
    return traffic_ops.area_subtotals(traffic_ops.traffic_totals_by_area(_records_with_area(spark, tables_dir)))


def top_phones_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten phones with the most traffic in each area."""
    return traffic_ops.top_phones_per_area(traffic_ops.traffic_totals_by_area(_records_with_area(spark, tables_dir)))


def traffic_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records by descending total, read at positions 0 (id) and 6 (both volumes)."""
    records = valid(parse_traffic_log(flow_log(spark, tables_dir), 0, 6, 6), LENIENT)
    return traffic_ops.traffic_sorted(records)


def phones_by_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-phone totals ranked by descending total."""
    return traffic_ops.phones_by_total(traffic_ops.traffic_totals(_records(spark, tables_dir)))


def traffic_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles of per-phone totals."""
    return traffic_ops.traffic_quantiles(traffic_ops.traffic_totals(_records(spark, tables_dir)))


def heavy_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones at or above the 99th percentile of per-phone totals."""
    return traffic_ops.heavy_phones(traffic_ops.traffic_totals(_records(spark, tables_dir)), 0.99)


def flow_dedup_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-phone totals counting each distinct line value once."""
    # A digest stands for the line, so that whole lines needn't travel.
    digest = F.unhex(F.sha2("line", 256)).alias("digest")
    distinct_lines = _records(spark, tables_dir).select(digest, "phone", "up_flow", "down_flow").distinct()
    return traffic_ops.traffic_totals(distinct_lines)


def approx_distinct_phones_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct phones per area."""
    return traffic_ops.approx_distinct_phones_per_area(_records_with_area(spark, tables_dir))


def approx_flow_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of per-line download volume."""
    return traffic_ops.approx_flow_quantiles(_records(spark, tables_dir))


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and volumes per phone and UTC hour of report time."""
    return traffic_ops.hourly_traffic(_events(spark, tables_dir))


def host_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct phones and volumes per host."""
    return traffic_ops.host_traffic(_events(spark, tables_dir))


def category_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct phones and volumes per site category."""
    return traffic_ops.category_traffic(_events(spark, tables_dir))


def status_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of failed requests per host."""
    return traffic_ops.status_error_rates(_events(spark, tables_dir))


def access_point_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct phones and download volume per access point."""
    return traffic_ops.access_point_usage(_events(spark, tables_dir))


def phone_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last report time, active days and lines per phone."""
    return traffic_ops.phone_activity(_events(spark, tables_dir))


def hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct phones and volumes per UTC hour."""
    return traffic_ops.hourly_load(_events(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines landing more than two hours after their report time, per landing day."""
    return traffic_ops.late_arrivals(_events(spark, tables_dir))


def usage_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a phone's download volume exceeds ten times its other days' mean."""
    return traffic_ops.usage_spikes(_events(spark, tables_dir))


def traffic_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage sessions per phone, lines at most thirty minutes apart, each (path, offset) once."""
    events = _events(spark, tables_dir).select("path", "offset", "phone", "report_ms", "down_flow")
    return traffic_ops.traffic_sessions(events.dropDuplicates(["path", "offset"]))



def phone_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means usage segments of phones from volumes, activity hours and host variety."""
    return models.phone_segments(_events(spark, tables_dir))


def reloaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log files whose rows occur more than once (loaded twice), with the extra rows."""
    return traffic_ops.reloaded_files(flow_log(spark, tables_dir))


def resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines sent twice in a row: equal to the previous line of the same file."""
    return traffic_ops.resent_lines(flow_log(spark, tables_dir))


def phone_hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and download volume per phone and UTC hour of the day."""
    return movement.phone_hour_of_day_profile(_events(spark, tables_dir))


def phone_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the phones first seen on a day, how many are active on each later day."""
    return movement.phone_retention(_events(spark, tables_dir))


def access_point_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often phones in use move from one access point to another."""
    return movement.access_point_moves(_events(spark, tables_dir))


def concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most phones in session at each access point at one time, and when."""
    return movement.concurrent_sessions(_events(spark, tables_dir), tasks=task_count(flow_log(spark, tables_dir)))


def allowance_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each phone uses up its daily allowance of 5,000,000 bytes."""
    return movement.allowance_alerts(_events(spark, tables_dir))


def load_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected lines, phones and volumes of each hour of the coming day, with their likely ranges."""
    hourly = traffic_ops.hourly_load(_events(spark, tables_dir))
    return forecast.load_forecast(hourly, ["lines", "phones", "up_flow", "down_flow"])


def archive_flow_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines and bytes per landing day of a new archive of the log, packed into few large files."""
    archive = archive_lines(flow_log(spark, tables_dir), scratch_path(spark, "archive"))
    return archive_report(read_archive(spark, archive))


def pseudonymized_flow_log(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """Typed log lines, each (path, offset) once, with lasting pseudonyms in place of phone numbers.

    Runs with the same ``secret`` give a phone the same pseudonym.  Without one, a new secret
    is drawn and forgotten, so pseudonyms hold within the result only.
    """
    events = _events(spark, tables_dir).select("path", "offset", "phone", "report_time", "category", "up_flow", "down_flow")
    return events.dropDuplicates(["path", "offset"]).select(
        "path",
        "offset",
        pseudonym("phone", secret or secrets.token_bytes(32)).alias("phone_id"),
        events["report_time"].alias("reported_at"),
        "category",
        "up_flow",
        "down_flow",
    )
