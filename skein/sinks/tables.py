"""Typed table sink: parquet with an explicit, declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, cast to the declared types, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, schema: StructType, mode: str = "errorifexists", partition_by=None) -> str:
    """Write ``df`` as parquet conforming to ``schema``."""
    writer = conform(df, schema).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
