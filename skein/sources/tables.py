"""Readers for tables of raw text lines stored as parquet.

Each raw-line table has ``path STRING, offset BIGINT, line STRING`` (the traffic
log adds ``landed_at TIMESTAMP``): one row per line of one source file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir else f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read parquet table ``name``; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text document lines: ``path, offset, line``."""
    return read_table(spark, tables_dir, "corpus_lines")


def flow_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone traffic log lines: ``path, offset, line, landed_at``."""
    return read_table(spark, tables_dir, "flow_log")


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-integer-per-line files: ``path, offset, line``."""
    return read_table(spark, tables_dir, "number_lines")


def grade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade sheets, ``name score`` per line: ``path, offset, line``."""
    return read_table(spark, tables_dir, "grade_lines")


def intpair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer pair lines, ``k [v]``: ``path, offset, line``."""
    return read_table(spark, tables_dir, "intpair_lines")


def intake_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of text files delivered for the corpus, not yet checked: ``path, offset, line``."""
    return read_table(spark, tables_dir, "intake_lines")
