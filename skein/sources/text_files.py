"""Readers for folders of headerless text files, one row per line.

``read_lines`` is the batch scan every file-to-file job starts from.  It keeps
blank lines, skips file names starting with ``_`` or ``.``, and can tag each
line with its file path and the byte offset of the line in that file.

Byte offsets need the lengths of all earlier lines of the same file, which may
have been read by other tasks (a large file is split into several blocks).  The
scan therefore computes offsets in two cheap passes instead of sorting the
text: inside each task, a running sum over the lines of each block; across
tasks, a per-block byte total (one row per block) turned into block base
offsets by a small window.  Offsets count one byte per line end, as in files
ended by LF.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.text import base_name

# Python workers may not have this package on their path: ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _decoded(path_col):
    # _metadata.file_path is URL-encoded; a literal '+' must survive decoding.
    return F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))


def literal_path(path: str) -> str:
    """``path`` as :func:`read_lines` takes it for a single file: characters of path patterns stand for themselves."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    with_path: bool = True,
    with_offset: bool = False,
    with_landed_at: bool = False,
    recursive: bool = False,
) -> DataFrame:
    """Scan text files into rows of ``line`` (plus ``path``, ``offset`` and ``landed_at`` on request).

    ``paths`` is a file, a folder or a list of them, on any file system Spark can
    reach.  Folders are read flat unless ``recursive`` is set.  ``landed_at`` is
    the file's modification time, i.e. when it landed in the folder.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(list(paths) if not isinstance(paths, str) else paths)
    landed = [F.col("_metadata.file_modification_time").alias("landed_at")] if with_landed_at else []
    if not with_offset:
        cols = [_decoded(F.col("_metadata.file_path")).alias("path")] if with_path else []
        return raw.select(*cols, F.col("value").alias("line"), *landed)

    scanned = raw.select(
        _decoded(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
        *landed,
    )
    local = scanned.mapInPandas(
        _running_offsets,
        schema="path string, block_start bigint, line string, "
        + ("landed_at timestamp, " if with_landed_at else "")
        + "local_offset bigint",
    )
    block_bytes = scanned.groupBy("path", "block_start").agg(
        F.sum(F.octet_length("line") + 1).alias("block_bytes")
    )
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    bases = block_bytes.select(
        "path",
        "block_start",
        F.coalesce(F.sum("block_bytes").over(earlier), F.lit(0)).alias("base_offset"),
    )
    return local.join(bases, ["path", "block_start"]).select(
        "path",
        (F.col("base_offset") + F.col("local_offset")).alias("offset"),
        "line",
        *(["landed_at"] if with_landed_at else []),
    )


def read_lines_with_file(spark: SparkSession, paths: str | Sequence[str], *, recursive: bool = False) -> DataFrame:
    """Scan text files into rows of ``file, line``, ``file`` being the base name of the source file."""
    return read_lines(spark, paths, recursive=recursive).select(base_name("path").alias("file"), "line")


def _running_offsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Offset of each line from the start of its block, in the task's read order."""
    carry_key = None
    carry_bytes = 0
    for pdf in batches:
        if pdf.empty:
            yield pdf.assign(local_offset=pd.Series([], dtype="int64"))
            continue
        sizes = pdf["line"].fillna("").str.encode("utf-8").str.len().astype("int64") + 1
        keys = list(zip(pdf["path"], pdf["block_start"]))
        run_start = pd.Series([k != p for k, p in zip(keys, [carry_key] + keys[:-1])], index=pdf.index)
        run_id = run_start.cumsum()
        before = sizes.groupby(run_id).cumsum() - sizes
        if keys[0] == carry_key:
            before = before + (run_id == run_id.iloc[0]).astype("int64") * carry_bytes
        last = len(pdf) - 1
        carry_key = keys[last]
        carry_bytes = int(before.iloc[last] + sizes.iloc[last])
        yield pdf.assign(local_offset=before.astype("int64"))
