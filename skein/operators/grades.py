"""Grade-sheet operators: truncated means per name and per subject, rankings, name checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.text import base_name
from skein.functions.unicode import fold_case
from skein.session import checkpoint_root


def truncated_mean(total: str, count: str):
    """``total div count``: integral mean truncated toward zero (-7 over 2 gives -3)."""
    return F.expr(f"`{total}` div `{count}`").cast("int")


def average_scores(scores: DataFrame) -> DataFrame:
    """``name, avg_score``: mean score per name over all files, truncated toward zero; sums are 64-bit."""
    sums = scores.groupBy("name").agg(F.sum(F.col("score").cast("bigint")).alias("s"), F.count("score").alias("c"))
    return sums.select("name", truncated_mean("s", "c").alias("avg_score"))


def score_stats(scores: DataFrame) -> DataFrame:
    """``name, grades, min_score, max_score, mean_score`` with the exact (double) mean."""
    return scores.groupBy("name").agg(
        F.count("score").alias("grades"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        (F.sum(F.col("score").cast("bigint")) / F.count("score")).alias("mean_score"),
    )


def subject_of(path) -> F.Column:
    """Subject of a grade file: its base name without a final ``.txt``."""
    return F.regexp_replace(base_name(path), r"\.txt\z", "")


def term_of(path) -> F.Column:
    """Term of a grade file: the folder holding it (``grades/<term>/<subject>.txt``)."""
    return F.element_at(F.split(path, "/"), -2)


def term_subject_averages(scores: DataFrame) -> DataFrame:
    """``term, subject, students, grades, avg_score`` per term and subject."""
    per_name = scores.groupBy(
        term_of(F.col("path")).alias("term"), subject_of(F.col("path")).alias("subject"), "name"
    ).agg(F.count("score").alias("c"), F.sum(F.col("score").cast("bigint")).alias("s"))
    per_sheet = per_name.groupBy("term", "subject").agg(
        F.count(F.lit(1)).alias("students"), F.sum("c").alias("grades"), F.sum("s").alias("total")
    )
    return per_sheet.select(
        "term", "subject", "students", "grades", truncated_mean("total", "grades").alias("avg_score")
    )


def term_report_cards(scores: DataFrame) -> DataFrame:
    """``term, name, subjects, avg_score, place``: each student's means of a term, and the place among its students.

    ``subjects`` lists ``(subject, avg_score)`` by subject.  Equal means share a place.  Places
    come from the number of students with each mean, so a term of any size is never
    sorted in one task.
    """
    checkpoint_root(scores.sparkSession)
    path = F.col("path")
    per_subject = scores.groupBy(term_of(path).alias("term"), "name", subject_of(path).alias("subject")).agg(
        F.sum(F.col("score").cast("bigint")).alias("s"), F.count("score").alias("c")
    )
    subject = F.struct("subject", truncated_mean("s", "c").alias("avg_score"))
    cards = per_subject.groupBy("term", "name").agg(
        F.sort_array(F.collect_list(subject)).alias("subjects"), F.sum("s").alias("s"), F.sum("c").alias("c")
    )
    cards = cards.select("term", "name", "subjects", truncated_mean("s", "c").alias("avg_score")).checkpoint(eager=True)
    better = Window.partitionBy("term").orderBy(F.desc("avg_score")).rowsBetween(Window.unboundedPreceding, -1)
    places = (
        cards.groupBy("term", "avg_score")
        .agg(F.count(F.lit(1)).alias("students"))
        .select("term", "avg_score", (F.coalesce(F.sum("students").over(better), F.lit(0)) + 1).alias("place"))
    )
    return cards.join(places, ["term", "avg_score"]).select("term", "name", "subjects", "avg_score", "place")


def subject_averages(scores: DataFrame) -> DataFrame:
    """``subject, students, grades, avg_score`` per subject across terms.

    Distinct students are counted as two aggregates, ``(subject, name)`` then
    ``subject``, which combine frequent names map-side.
    """
    per_name = scores.groupBy(subject_of(F.col("path")).alias("subject"), "name").agg(
        F.count("score").alias("c"), F.sum(F.col("score").cast("bigint")).alias("s")
    )
    per_subject = per_name.groupBy("subject").agg(
        F.count(F.lit(1)).alias("students"), F.sum("c").alias("grades"), F.sum("s").alias("total")
    )
    return per_subject.select("subject", "students", "grades", truncated_mean("total", "grades").alias("avg_score"))


def top_students(averages: DataFrame, k: int = 10) -> DataFrame:
    """``rank, name, avg_score``: the ``k`` best truncated means, ties by name in byte order."""
    top = averages.orderBy(F.desc("avg_score"), F.asc("name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("avg_score"), F.asc("name")))
    return top.select(rank.cast("int").alias("rank"), "name", "avg_score")


def ambiguous_names(scores: DataFrame) -> DataFrame:
    """``folded, spellings, grades``: names that differ only by case or Unicode composition.

    Names are counted first, so Unicode folding runs once per distinct name; a
    folded group holds only the spellings of one name.
    """
    per_name = scores.groupBy("name").agg(F.count(F.lit(1)).alias("c"))
    folded = per_name.select(fold_case(F.col("name")).alias("folded"), "name", "c")
    groups = folded.groupBy("folded").agg(
        F.sort_array(F.collect_list("name")).alias("spellings"), F.sum("c").alias("grades")
    )
    return groups.filter(F.size("spellings") >= 2)
