"""Word-level operators over raw text lines: tokens, counts, index, document statistics.

All counting is a hash aggregate with map-side partial aggregation, so a word
held by a third of all tokens is combined inside each task before the shuffle.
Inputs are DataFrames with a ``line`` column (and ``path`` where files matter).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.text import base_name, tokens, utf16_length
from skein.functions.unicode import fold_case, strip_edge_punctuation
from skein.session import checkpoint_root


def tokenize(lines: DataFrame, split: str = "whitespace", keep: Sequence[str] = ("path", "offset")) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``idx`` (1-based place in the line) and ``word``."""
    exploded = lines.select(*keep, F.posexplode(tokens("line", split)).alias("pos0", "word"))
    return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("idx"), "word")


def words(lines: DataFrame, split: str = "whitespace") -> DataFrame:
    """One ``word`` row per token occurrence (no position), the cheapest form for counting."""
    return lines.select(F.explode(tokens("line", split)).alias("word"))


def word_count(lines: DataFrame, split: str = "whitespace") -> DataFrame:
    """``word, n``: occurrences of each distinct token."""
    return words(lines, split).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def length_bucket(word: Column, buckets: int = 3) -> Column:
    """Route of a word: its UTF-16 length modulo ``buckets``."""
    return F.pmod(utf16_length(word), F.lit(buckets)).cast("int")


def word_count_by_length(lines: DataFrame, buckets: int = 3) -> DataFrame:
    """``bucket, word, n``: space-split word counts, each word routed by its length."""
    counts = word_count(lines, "spaces")
    return counts.select(length_bucket(F.col("word"), buckets).alias("bucket"), "word", "n")


def word_length_histogram(lines: DataFrame) -> DataFrame:
    """``length, words, tokens``: distinct space-split words and occurrences per UTF-16 length."""
    counts = word_count(lines, "spaces")
    return counts.groupBy(utf16_length(F.col("word")).alias("length")).agg(
        F.count(F.lit(1)).alias("words"), F.sum("n").alias("tokens")
    )


def top_words(lines: DataFrame, k: int = 100, split: str = "whitespace") -> DataFrame:
    """``rank, word, n``: the ``k`` most frequent tokens, ties by word in byte order.

    ``orderBy().limit()`` plans as a per-task top-k followed by one merge of at
    most ``k`` rows per task; the rank is then taken over those ``k`` rows only.
    """
    top = word_count(lines, split).orderBy(F.desc("n"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "n")


def normalized_word_count(lines: DataFrame) -> DataFrame:
    """``word, n`` after Unicode folding and stripping edge punctuation from each token.

    Tokens are counted exactly first (JVM, map-side combined), so the Python
    folding step sees each distinct token once instead of every occurrence.
    """
    raw = word_count(lines, "whitespace")
    folded = raw.select(strip_edge_punctuation(fold_case(F.col("word"))).alias("word"), "n")
    return folded.filter(F.length("word") > 0).groupBy("word").agg(F.sum("n").alias("n"))


def bigram_counts(lines: DataFrame) -> DataFrame:
    """``first, second, n``: adjacent white-space token pairs within one line."""
    toks = tokens("line", "whitespace")
    pairs = lines.select(toks.alias("t")).filter(F.size("t") >= 2)
    n = F.size("t") - 1
    zipped = F.arrays_zip(F.slice("t", 1, n).alias("first"), F.slice("t", 2, n).alias("second"))
    exploded = pairs.select(F.explode(zipped).alias("p"))
    return exploded.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )


# ----------------------------------------------------------------------------- per-file statistics


def file_words(lines: DataFrame, split: str = "spaces") -> DataFrame:
    """``file, word`` per token occurrence, ``file`` being the base name of ``path``."""
    per_line = lines.select(base_name("path").alias("file"), tokens("line", split).alias("t"))
    return per_line.select("file", F.explode("t").alias("word"))


def term_file_counts(lines: DataFrame, split: str = "spaces") -> DataFrame:
    """``word, file, n``: occurrences of each token in each file (base names merge)."""
    return file_words(lines, split).groupBy("word", "file").agg(F.count(F.lit(1)).alias("n"))


def postings_text(postings: Column) -> Column:
    """Render an array of ``struct(file, n)`` as ``file:n;file:n;``."""
    return F.array_join(F.transform(postings, lambda p: F.concat(p["file"], F.lit(":"), p["n"].cast("string"), F.lit(";"))), "")


def inverted_index(counts: DataFrame) -> DataFrame:
    """``word, postings`` from term-file counts, postings ordered by file name in byte order.

    The posting list of a word is the output row itself, so its size grows with
    the number of files holding the word; ``term_file_counts`` is the form that
    stays row-bounded on very large corpora.
    """
    grouped = counts.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("file", "n"))).alias("plist"))
    return grouped.select("word", postings_text(F.col("plist")).alias("postings"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """``word, files, n`` from term-file counts."""
    return counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("n"))


def tf_idf(counts: DataFrame) -> DataFrame:
    """``word, file, n, tf_idf`` with tf = n / tokens(file) and idf = ln(files / files holding word).

    The counts feed three aggregates and a join, so they are materialized once
    (a checkpoint, far smaller than the text) instead of re-tokenizing the
    corpus for each use.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    file_len = counts.groupBy("file").agg(F.sum("n").alias("file_tokens"))
    n_files = file_len.count()
    df_w = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    joined = counts.join(file_len, "file").join(df_w, "word")
    score = F.col("n") / F.col("file_tokens") * F.log(F.lit(float(n_files)) / F.col("df"))
    return joined.select("word", "file", "n", score.alias("tf_idf"))


def index_search(counts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """``file, hits``: files holding every term, with the occurrences of all terms in them."""
    wanted = sorted(set(terms))
    hits = counts.filter(F.col("word").isin(wanted)).groupBy("file").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("hits")
    )
    return hits.filter(F.col("terms") == len(wanted)).select("file", "hits")


def file_stats(lines: DataFrame) -> DataFrame:
    """Per ``path``: lines, blank lines, tokens, distinct tokens and the most tokens on one line.

    One scan: every line yields a marker row (``word`` null) carrying its token
    count, plus one row per token.  A single ``(path, word)`` aggregate then
    holds the per-line figures on the marker group and one group per distinct
    token, and a small second aggregate per path combines them.
    """
    toks = F.coalesce(tokens("line", "whitespace"), F.array().cast("array<string>"))
    # Token arrays and counts are computed before the explode: expressions beside a
    # generator in one select are evaluated once per generated row.
    per_line = lines.select("path", toks.alias("t")).select("path", F.size("t").alias("k"), "t")
    rows = per_line.select(
        "path", "k", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("t"))).alias("word")
    )
    marker = F.col("word").isNull()
    groups = rows.groupBy("path", "word").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(F.when(marker & (F.col("k") == 0), 1).otherwise(0)).alias("blank"),
        F.sum(F.when(marker, F.col("k"))).alias("ktotal"),
        F.max(F.when(marker, F.col("k"))).alias("kmax"),
    )
    return groups.groupBy("path").agg(
        F.sum(F.when(marker, F.col("c"))).alias("lines"),
        F.sum(F.when(marker, F.col("blank"))).cast("bigint").alias("blank_lines"),
        F.coalesce(F.sum(F.when(marker, F.col("ktotal"))), F.lit(0)).cast("bigint").alias("tokens"),
        F.count("word").alias("distinct_tokens"),
        F.coalesce(F.max(F.when(marker, F.col("kmax"))), F.lit(0)).cast("bigint").alias("max_line_tokens"),
    )
