"""Queries over the grade sheets (``grade_lines``: path, offset, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import grades as grade_ops
from skein.operators.records import LENIENT, parse_scores, rejected, valid
from skein.sources.tables import grade_lines


def _scores(spark: SparkSession, tables_dir: str, on_error: str = LENIENT) -> DataFrame:
    return valid(parse_scores(grade_lines(spark, tables_dir)), on_error)


def parse_scores_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``path, offset, name, score`` rows of the valid grade lines."""
    return _scores(spark, tables_dir).select("path", "offset", "name", "score")


def invalid_grade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report of grade lines with the reason they fail."""
    return rejected(parse_scores(grade_lines(spark, tables_dir)))


def average_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean score per name over all grade files."""
    return grade_ops.average_scores(_scores(spark, tables_dir))


def score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade count, lowest, highest and exact mean score per name."""
    return grade_ops.score_stats(_scores(spark, tables_dir))


def subject_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students, grades and truncated mean score per subject."""
    return grade_ops.subject_averages(_scores(spark, tables_dir))


def term_subject_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students, grades and truncated mean score per term and subject (one grade sheet)."""
    return grade_ops.term_subject_averages(_scores(spark, tables_dir))


def top_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten names with the highest truncated mean score."""
    return grade_ops.top_students(grade_ops.average_scores(_scores(spark, tables_dir)), 10)


def ambiguous_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only by case or Unicode composition."""
    return grade_ops.ambiguous_names(_scores(spark, tables_dir))


def term_report_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's means per term, in every subject and overall, with the place among the term's students."""
    return grade_ops.term_report_cards(_scores(spark, tables_dir))
