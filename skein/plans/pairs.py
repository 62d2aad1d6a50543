"""Queries over the integer-pair files (``intpair_lines``: path, offset, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import pairs as pair_ops
from skein.operators.records import LENIENT, pairs, parse_int_pairs, rejected
from skein.sources.tables import intpair_lines


def _pairs(spark: SparkSession, tables_dir: str, on_error: str = LENIENT) -> DataFrame:
    return pairs(parse_int_pairs(intpair_lines(spark, tables_dir)), on_error)


def parse_int_pairs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``path, offset, k, v`` rows of the valid pair lines (blank lines skipped)."""
    return _pairs(spark, tables_dir).select("path", "offset", "k", "v")


def invalid_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report of pair lines the grouped report rejects."""
    parsed = parse_int_pairs(intpair_lines(spark, tables_dir)).filter(~F.col("blank"))
    return rejected(parsed, ("path", "offset", "line"))


def secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs grouped by k, values ascending, with a position per group."""
    return pair_ops.secondary_sort(_pairs(spark, tables_dir))


def grouped_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted pairs printed as groups, each after a separator line."""
    return pair_ops.grouped_report(_pairs(spark, tables_dir))


def pair_group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per k: pairs, distinct values, minimum and maximum."""
    return pair_ops.pair_group_stats(_pairs(spark, tables_dir))


def smallest_values_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three smallest values of each k."""
    return pair_ops.smallest_values_per_key(_pairs(spark, tables_dir), 3)
