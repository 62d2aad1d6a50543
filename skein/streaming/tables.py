"""Parquet tables maintained by streaming jobs: keyed sums and per-batch partitions.

Per-batch outputs (rejects, emitted rows) are written to ``batch=<id>``
partitions with dynamic overwrite, which makes a replayed batch replace its own
earlier attempt.

A table of sums by key is kept the same way: each batch adds a partition with
the sums of its own rows, so it touches nothing written before, and the reader
adds up the partitions.

State that only the next batch needs (open hours, the frontier) lives in two
alternating slots, so it never grows with the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_batch_partition(df: DataFrame, path: str, batch_id: int, within: Sequence[str] = ()) -> None:
    """Write ``df`` as partition ``batch=<batch_id>`` of ``path``, replacing an earlier attempt of that batch.

    ``within`` names columns that divide the partition further.
    """
    (
        df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch", *within)
        .parquet(path)
    )


def own_table(spark: SparkSession, path: str) -> None:
    """Tie the table at ``path`` to the running stream, or raise if it belongs to another.

    Each checkpoint numbers its batches from 0, so a second one would replace the
    partitions of the first.  The owner is kept beside the table.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    owner = read_if_exists(spark, f"{path}_stream")
    if owner is None:
        spark.createDataFrame([(stream,)], "stream string").coalesce(1).write.parquet(f"{path}_stream")
    elif owner.first()["stream"] != stream:
        raise ValueError(f"{path} was written from another checkpoint: continue with that one, or name a new table")


def read_sums(spark: SparkSession, path: str, keys: StructType, values: StructType) -> DataFrame:
    """The partitions of sums below ``path`` added up: ``keys`` and ``values``, one row per key.

    The table is empty as long as no batch had anything to add.
    """
    parts = spark.read.schema(StructType(keys.fields + values.fields)).parquet(path)
    return parts.groupBy(*keys.names).agg(*[F.sum(v).alias(v) for v in values.names])


def write_slot(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's state to slot ``batch_id % 2`` of ``path``, each row tagged ``v = batch_id``.

    Two slots are enough: a batch reads the state of the batch before it (the
    other slot) and replaces its own.  A slot written with no rows keeps older
    rows, which the ``v`` tag tells apart.
    """
    (
        df.withColumn("v", F.lit(batch_id).cast("bigint"))
        .withColumn("slot", F.lit(batch_id % 2))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot")
        .parquet(path)
    )


def read_slot(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The state written by batch ``batch_id`` with :func:`write_slot`, or None if there is none."""
    if batch_id < 0:
        return None
    table = read_if_exists(spark, path)
    if table is None:
        return None
    return table.filter((F.col("slot") == batch_id % 2) & (F.col("v") == batch_id)).drop("slot", "v")
