"""From raw documents to training sequences.

Each stage takes all documents that the stage before it kept and writes what it keeps.
Run it on a folder of tables with ``python corpus_pipeline.py FOLDER OUTPUT``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.compression import quality_by_compression
from skein.llm.decontamination import drop_contaminated
from skein.llm.grades import grade, train_grades
from skein.llm.near_duplicates import Similarity, keep_one_of_each_group
from skein.llm.pieces import encode_pieces
from skein.llm.queries import LEAST_TAIL, grade_ratings, table, vocabulary
from skein.llm.ragged import bound_batches
from skein.session import build_session, scratch_path


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of some length that neither repeat themselves nor are noise."""
    bound_batches(spark)
    return docs.where(quality_by_compression("text")["kept"])


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likely to get the highest grade, trained on the rated ones."""
    model = train_grades(docs, grade_ratings(table(spark, sf_dir, "labels")), 3)
    return docs.where(grade(docs, "text", model)["tail"] >= LEAST_TAIL)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles."""
    bound_batches(spark)
    return keep_one_of_each_group(docs, Similarity(percent=80, width=5)).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn documents into piece ids."""
    bound_batches(spark)
    encoded = docs.select("doc_id", encode_pieces(spark, "text", vocabulary("piece_bpe_32k.model")).alias("pieces"))
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality rules", drop_repetitive),
    ("quality grades", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing each stage's result to the shared folder."""
    docs = table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
