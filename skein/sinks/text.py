"""Text sinks: sorted ``key<TAB>value`` lines, one output per route, time-stamped folders.

Sorted output is a global ``orderBy`` (a range exchange, then a sort inside each
task), so part files read in name order give the whole sequence; nothing is
funnelled through one task.  Every writer refuses an existing output path.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tsv_line(columns: Sequence[Column | str]) -> Column:
    """The columns as text joined by tabs; a null becomes an empty field so later fields keep their place."""
    return F.concat_ws("\t", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in columns])


def write_sorted_tsv(
    df: DataFrame,
    path: str,
    columns: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> str:
    """Write ``columns`` as tab-separated lines in ``order_by`` order; fail if ``path`` exists."""
    (
        df.orderBy(*[_col(c) for c in order_by])
        .select(tsv_line(columns).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
    return path


def write_sorted_lines(df: DataFrame, path: str, line: Column | str, order_by: Sequence[Column | str]) -> str:
    """Write one text column in ``order_by`` order; fail if ``path`` exists."""
    (
        df.orderBy(*[_col(c) for c in order_by])
        .select(_col(line).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
    return path


def write_routed_tsv(
    df: DataFrame,
    path: str,
    route: str,
    columns: Sequence[Column | str],
    order_by: Sequence[Column | str],
    routes: Sequence[int] = (),
) -> str:
    """Write one output folder per route value (``<path>/<route>=N``), each sorted by ``order_by``.

    Rows are range-partitioned on ``(route, order_by)``, so a large route spreads
    over several tasks while every task still holds one contiguous key range;
    the part files of a route, read in name order, are in key order.  A route
    with no rows has no folder, unless it is one of ``routes``: these always get one.
    """
    keys = [F.col(route)] + [_col(c) for c in order_by]
    (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select(F.col(route), tsv_line(columns).alias("value"))
        .write.mode("errorifexists")
        .partitionBy(route)
        .text(path)
    )
    for value in routes:
        if not exists(df.sparkSession, f"{path}/{route}={value}"):
            df.sparkSession.createDataFrame([], "value string").write.text(f"{path}/{route}={value}")
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def run_stamp() -> str:
    """The current local time as ``yyyyMMddHHmmss``, taken once per run on the driver."""
    return time.strftime("%Y%m%d%H%M%S")
