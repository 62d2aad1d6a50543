"""Queries over the integer files (``number_lines``: path, offset, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import numbers as number_ops
from skein.operators.records import LENIENT, parse_integers, rejected, valid
from skein.sources.tables import number_lines


def _values(spark: SparkSession, tables_dir: str, on_error: str = LENIENT) -> DataFrame:
    return valid(parse_integers(number_lines(spark, tables_dir)), on_error)


def parse_integers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``path, offset, value`` rows of the valid integer lines."""
    return _values(spark, tables_dir).select("path", "offset", "value")


def invalid_number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report of the integer lines the numbered sort rejects."""
    return rejected(parse_integers(number_lines(spark, tables_dir)), ("path", "offset", "line"))


def sort_numbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid integers in ascending order, numbered from one."""
    return number_ops.sort_numbered(_values(spark, tables_dir))


def dense_ranked_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct valid integer with its dense rank and copies."""
    return number_ops.dense_ranked_numbers(_values(spark, tables_dir))


def number_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, minimum, nearest-rank quartiles and maximum of the valid integers."""
    return number_ops.number_quantiles(_values(spark, tables_dir))


def number_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of valid integers in buckets of width one thousand."""
    return number_ops.number_histogram(_values(spark, tables_dir))
