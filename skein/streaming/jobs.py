"""Incremental jobs over a landing folder that keeps receiving files of raw lines.

Every job reads the landing folder with Structured Streaming, so progress (which
files were taken) is recorded in its checkpoint location: a restarted job
resumes after the last committed micro-batch, neither skipping nor re-reading a
file.  Outputs are made idempotent per micro-batch, so a batch replayed after a
failure leaves the same result as one clean run.

Landing files hold raw-line records (``path, offset, line``, plus ``landed_at``
for the traffic log) as parquet, or plain text files for the jobs that need only
the lines.  Unless ``trigger`` says otherwise, a run processes what has landed
and stops (``availableNow``); calling the job again continues from the
checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from skein.operators.records import parse_traffic_events, parse_traffic_log, rejected
from skein.operators.traffic import HOUR_MS, utc_hour
from skein.operators.words import term_file_counts, words
from skein.sinks.tables import conform
from skein.streaming.tables import (
    own_table,
    read_if_exists,
    read_slot,
    read_sums,
    write_batch_partition,
    write_slot,
)

RAW_LINES = StructType(
    [
        StructField("path", StringType(), False),
        StructField("offset", LongType(), False),
        StructField("line", StringType(), True),
    ]
)
FLOW_LINES = StructType(RAW_LINES.fields + [StructField("landed_at", TimestampType(), False)])

FLOW_TABLE = StructType(
    [
        StructField("path", StringType(), False),
        StructField("offset", LongType(), False),
        StructField("phone", StringType(), True),
        StructField("up_flow", LongType(), True),
        StructField("down_flow", LongType(), True),
        StructField("sum_flow", LongType(), True),
        StructField("landed_at", TimestampType(), True),
    ]
)
PHONE = StructType([StructField("phone", StringType(), True)])
VOLUMES = StructType([StructField("up_flow", LongType(), True), StructField("down_flow", LongType(), True)])
TERM_FILE = StructType([StructField("word", StringType(), True), StructField("file", StringType(), True)])
OCCURRENCES = StructType([StructField("n", LongType(), True)])
REJECTS = StructType(
    [
        StructField("path", StringType(), False),
        StructField("offset", LongType(), False),
        StructField("reason", StringType(), True),
        StructField("line", StringType(), True),
    ]
)


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: StructType = RAW_LINES,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the files that land in ``folder``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.schema(schema).parquet(folder)
    if fmt == "text":
        raw = reader.text(folder)
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        return raw.select(path.alias("path"), F.lit(None).cast("bigint").alias("offset"), F.col("value").alias("line"))
    raise ValueError(f"unknown landing format {fmt!r}")


def _start(writer, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def _start_merging(
    source: DataFrame, merge: Callable[[DataFrame, int], None], table: str, checkpoint: str, trigger: str | None
) -> StreamingQuery:
    """Start a stream that merges each batch into ``table``, which no other checkpoint may have written."""
    owned = False

    def merge_own(batch: DataFrame, batch_id: int) -> None:
        nonlocal owned
        if not owned:
            own_table(batch.sparkSession, table)
            owned = True
        merge(batch, batch_id)

    return _start(source.writeStream.foreachBatch(merge_own), checkpoint, trigger)


def _use_rocksdb_state(spark: SparkSession) -> None:
    # Large keyed state (all words, all lines) belongs in RocksDB, not on the JVM heap.
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


# ----------------------------------------------------------------------------- word counts


def word_count_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running white-space word counts; after each batch ``output`` holds the complete ``word, n`` table.

    The counts live in the streaming state store (complete output mode) and
    each batch rewrites the result table from that state, so a replayed batch
    writes the same table again.
    """
    _use_rocksdb_state(spark)
    lines = read_landing(spark, landing, RAW_LINES, fmt, max_files_per_trigger)
    counts = words(lines, "whitespace").groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return _start(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger)


# ----------------------------------------------------------------------------- distinct lines


def distinct_lines_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each distinct non-null line to ``output`` the first time it arrives.

    Streaming deduplication remembers every emitted line in the state store,
    keyed by the SHA-256 digest of its UTF-8 bytes (32 bytes per line however
    long the line is), and the file sink commits each batch's files through its
    metadata log, so a line is never written twice, across restarts included.
    """
    _use_rocksdb_state(spark)
    lines = read_landing(spark, landing, RAW_LINES, fmt, max_files_per_trigger)
    keyed = lines.filter(F.col("line").isNotNull()).select("line", F.sha2(F.col("line"), 256).alias("digest"))
    fresh = keyed.dropDuplicates(["digest"]).select("line")
    writer = fresh.writeStream.format("parquet").outputMode("append").option("path", output)
    return _start(writer, checkpoint, trigger)


# ----------------------------------------------------------------------------- traffic totals


def flow_totals_stream(
    spark: SparkSession,
    landing: str,
    totals: str,
    rejects: str,
    checkpoint: str,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-phone traffic totals merged into ``totals`` after each batch; malformed lines go to ``rejects``.

    Read the totals with :func:`read_flow_totals`.
    """
    source = read_landing(spark, landing, FLOW_LINES, "parquet", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_traffic_log(batch).persist()
        sums = parsed.filter(F.col("reason").isNull()).groupBy("phone").agg(*[F.sum(v).alias(v) for v in VOLUMES.names])
        write_batch_partition(sums, totals, batch_id)
        write_batch_partition(conform(rejected(parsed), REJECTS), rejects, batch_id)
        parsed.unpersist()

    return _start_merging(source, merge, totals, checkpoint, trigger)


def read_flow_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The current ``phone, up_flow, down_flow, sum_flow`` table written by :func:`flow_totals_stream`."""
    return read_sums(spark, totals, PHONE, VOLUMES).withColumn("sum_flow", F.col("up_flow") + F.col("down_flow"))


# ----------------------------------------------------------------------------- hourly traffic with lateness


def hourly_traffic_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    checkpoint: str,
    allowed_lateness_ms: int = 3 * HOUR_MS,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-phone hourly traffic, each ``(phone, hour)`` appended to ``output`` once it can no longer change.

    Files land in ``landed_at`` order.  A valid line is dropped as late when its
    report time is more than ``allowed_lateness_ms`` before the largest report
    time among valid lines that landed strictly earlier - computed from the
    ``landed_at`` values themselves, so the outcome does not depend on how
    files were grouped into micro-batches.  An hour closes once that frontier
    minus the allowance passes its end: any later line of that hour would be
    dropped.  Open hours and the frontier are kept under ``state`` in two
    alternating slots (batch id modulo 2), each row tagged with the batch that
    wrote it: a batch reads the slot of the batch before it and writes the
    other, so a replayed batch recomputes from the same input and storage stays
    at two versions.
    """
    source = read_landing(spark, landing, FLOW_LINES, "parquet", max_files_per_trigger)
    open_path, frontier_path = f"{state}/open", f"{state}/frontier"

    def advance(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Cached, not checkpointed: inputs are the batch's files and state versions older than this batch.
        events = parse_traffic_events(batch).filter(F.col("reason").isNull()).select(
            "landed_at", "phone", "report_ms", "up_flow", "down_flow"
        ).persist()
        prev = read_slot(session, frontier_path, batch_id - 1)
        prev_row = prev.first() if prev is not None else None
        prev_max, prev_landed, prev_before = (
            (prev_row["max_ms"], prev_row["landed_at"], prev_row["before_ms"]) if prev_row is not None else (None,) * 3
        )

        per_landing = events.groupBy("landed_at").agg(F.max("report_ms").alias("group_max"))
        earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
        # Lines that landed together may come in two batches; the first part isn't earlier than the second.
        known = F.when(F.col("landed_at") > F.lit(prev_landed).cast("timestamp"), F.lit(prev_max).cast("bigint"))
        limits = per_landing.select(
            "landed_at",
            "group_max",
            F.greatest(
                F.max("group_max").over(earlier), known.otherwise(F.lit(prev_before).cast("bigint"))
            ).alias("seen_max"),
        )
        kept = events.join(limits, "landed_at").filter(
            F.col("seen_max").isNull() | (F.col("report_ms") >= F.col("seen_max") - allowed_lateness_ms)
        )
        deltas = kept.groupBy("phone", utc_hour(F.col("report_ms")).alias("hour")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow")
        )
        open_prev = read_slot(session, open_path, batch_id - 1)
        pending = deltas if open_prev is None else open_prev.unionByName(deltas)
        combined = pending.groupBy("phone", "hour").agg(
            F.sum("lines").alias("lines"), F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow")
        ).persist()

        newest = limits.orderBy(F.desc("landed_at")).first()
        frontier = max([m for m in (prev_max, events.agg(F.max("report_ms")).first()[0]) if m is not None], default=None)
        landed, before = prev_landed, prev_before
        if newest is not None and (prev_landed is None or newest["landed_at"] >= prev_landed):
            landed, before = newest["landed_at"], newest["seen_max"]
        if frontier is not None:
            watermark_hour_end = F.lit(frontier - allowed_lateness_ms)
            closed = F.unix_millis("hour") + HOUR_MS <= watermark_hour_end
        else:
            closed = F.lit(False)
        write_batch_partition(combined.filter(closed), output, batch_id)
        write_slot(combined.filter(~closed), open_path, batch_id)
        write_slot(session.createDataFrame([(frontier, landed, before)], "max_ms bigint, landed_at timestamp, before_ms bigint"), frontier_path, batch_id)
        combined.unpersist()
        events.unpersist()

    return _start_merging(source, advance, output, checkpoint, trigger)


def read_hourly_traffic(spark: SparkSession, output: str, state: str, include_open: bool = True) -> DataFrame:
    """Closed ``(phone, hour)`` rows, plus the still-open ones when ``include_open``."""
    cols = ["phone", "hour", "lines", "up_flow", "down_flow"]
    closed = read_if_exists(spark, output)
    parts = [closed.select(*cols)] if closed is not None else []
    if include_open:
        frontier = read_if_exists(spark, f"{state}/frontier")
        newest = frontier.agg(F.max("v")).first()[0] if frontier is not None else None
        table = read_slot(spark, f"{state}/open", newest) if newest is not None else None
        if table is not None:
            parts.append(table.select(*cols))
    if not parts:
        return spark.createDataFrame([], "phone string, hour timestamp, lines bigint, up_flow bigint, down_flow bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----------------------------------------------------------------------------- incremental merges


#: Parts of the memory of merged lines; a batch reads only those of its own paths.
_PATH_PARTS = 64


def _with_path_part(rows: DataFrame) -> DataFrame:
    return rows.withColumn("path_part", F.pmod(F.xxhash64("path"), F.lit(_PATH_PARTS)).cast("int"))


@contextmanager
def _merging_once(session: SparkSession, rows: DataFrame, seen_path: str, batch_id: int) -> Iterator[DataFrame]:
    """The ``rows`` of a batch not merged before, each (path, offset) once, remembered when the block ends.

    Every merged (path, offset) is remembered, so a file's lines may arrive in any
    order, spread over any number of batches.
    """
    # The batch is read once, into this cache; a lost block is recomputed from the batch's files.
    rows = rows.dropDuplicates(["path", "offset"]).persist()
    again = _merged_before(session, rows.select("path", "offset"), seen_path, batch_id).persist()
    # Mostly nothing was delivered again, and the rows need no join.
    fresh = rows.join(again, ["path", "offset"], "left_anti") if again.count() else rows
    yield fresh
    # Gathered by part, so that a batch adds few files to each and not one for every task.
    keys = _with_path_part(fresh.select("path", "offset")).hint("rebalance", "path_part")
    write_batch_partition(keys, seen_path, batch_id, ["path_part"])
    again.unpersist()
    rows.unpersist()


def _merged_before(session: SparkSession, keys: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """Those of ``keys`` that an earlier batch merged."""
    seen = read_if_exists(session, seen_path)
    if seen is None:
        return keys.limit(0)
    parts = [r["path_part"] for r in _with_path_part(keys).select("path_part").distinct().collect()]
    earlier = seen.filter((F.col("batch") < batch_id) & F.col("path_part").isin(parts))
    return keys.join(earlier, ["path", "offset"], "left_semi")


def inverted_index_merge(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a ``word, file, n`` table current by merging in newly landed files.

    Each batch counts only lines not merged before, by path and offset, so a file
    delivered twice, in parts or out of order changes nothing.  Read the counts with
    :func:`read_term_file_counts`.
    """
    source = read_landing(spark, landing, RAW_LINES, "parquet", max_files_per_trigger)
    seen_path = f"{table}_seen"

    def merge(batch: DataFrame, batch_id: int) -> None:
        with _merging_once(batch.sparkSession, batch, seen_path, batch_id) as fresh:
            write_batch_partition(term_file_counts(fresh), table, batch_id)

    return _start_merging(source, merge, table, checkpoint, trigger)


def read_term_file_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current ``word, file, n`` table written by :func:`inverted_index_merge`."""
    return read_sums(spark, table, TERM_FILE, OCCURRENCES)


def flow_ingest_incremental(
    spark: SparkSession,
    landing: str,
    table: str,
    rejects: str,
    checkpoint: str,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append newly landed traffic lines to a typed table exactly once; malformed lines go to ``rejects``.

    Each (path, offset) is taken once, whatever batch it arrives in.  Each
    batch's rows are written to its own ``batch=<id>`` partition, which a
    replay of that batch replaces.
    """
    source = read_landing(spark, landing, FLOW_LINES, "parquet", max_files_per_trigger)
    seen_path = f"{table}_seen"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # The text of a valid line isn't needed once it is parsed.
        parsed = parse_traffic_log(batch).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        with _merging_once(batch.sparkSession, parsed, seen_path, batch_id) as fresh:
            write_batch_partition(conform(fresh.filter(F.col("reason").isNull()), FLOW_TABLE), table, batch_id)
            write_batch_partition(conform(rejected(fresh), REJECTS), rejects, batch_id)

    return _start_merging(source, ingest, table, checkpoint, trigger)


def read_flow_table(spark: SparkSession, table: str) -> DataFrame:
    """The typed traffic table written by :func:`flow_ingest_incremental`."""
    return spark.read.schema(FLOW_TABLE).parquet(table).select(*FLOW_TABLE.names)
