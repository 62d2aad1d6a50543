"""Reports over the corpus tables, each a function of a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.alignment import align_tokens
from skein.llm.compression import quality_by_compression
from skein.llm.decontamination import find_contamination
from skein.llm.grades import grade, train_grades
from skein.llm.language_model import score_texts
from skein.llm.licenses import license_scan
from skein.llm.mixing import mix_sources
from skein.llm.near_duplicates import near_duplicate_groups
from skein.llm.pieces import encode_and_check
from skein.llm.ragged import bound_batches
from skein.llm.token_counts import token_count
from skein.llm.url_filter import Rule, judge_urls
from skein.llm.whitening import whiten

#: Hosts and paths decided by hand; the longest rule that fits a URL wins.
URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
#: Tokens that fit into one training sequence.
SEQUENCE_TOKENS = 512
#: Least chance of the highest grade with which a text is kept.
LEAST_TAIL = 0.5


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A table of the folder ``tables``, sent to Python in batches that suit texts."""
    bound_batches(spark)
    return spark.read.parquet(f"{tables}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses that each document names.

    ``n_base``, ``first_word`` and ``last_word`` tell how often and where general license
    phrases stand; ``labels`` adds the licenses that the signature rules recognise, and
    ``score`` is the rank of the surest sign found, from 0 to 1.
    """
    found = table(spark, tables, "documents").select("doc_id", license_scan("text").alias("s")).select("doc_id", "s.*")
    base, method = F.col("phrases.label"), F.col("detections.label")
    ranks = F.concat(
        F.array(F.lit(0)), F.transform("phrases", lambda p: F.lit(60)), F.transform("detections", lambda d: d["priority"])
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").cast("long").alias("first_word"),
        F.array_max("phrases.first_word").cast("long").alias("last_word"),
        _joined(base).alias("base_labels"),
        _joined(F.concat(base, method)).alias("labels"),
        (F.array_max(ranks) / 100).alias("score"),
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(table(spark, tables, "documents"))


def grade_ratings(labels: DataFrame) -> DataFrame:
    """Grades from ratings: 0 for toxic texts, 1 for poor ones and 2 for good ones."""
    graded = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", graded.alias("grade"))


def quality_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of each document, the chance that it is a good one, and whether it is kept."""
    documents = table(spark, tables, "documents")
    model = train_grades(documents, grade_ratings(table(spark, tables, "labels")), 3)
    graded = documents.select("doc_id", grade(documents, "text", model).alias("g")).select("doc_id", "g.*")
    return graded.withColumn("kept", F.col("tail") >= LEAST_TAIL)


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """How likely a language model finds each document; a tenth is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(table(spark, tables, "documents"), held_out)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of benchmark items inside documents."""
    return find_contamination(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def compression_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition counts, compression ratios and the resulting verdict for each document."""
    documents = table(spark, tables, "documents")
    return documents.select("doc_id", quality_by_compression("text").alias("q")).select("doc_id", "q.*")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its words."""
    return judge_urls(table(spark, tables, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a training sequence."""
    count = token_count(spark, "text", vocabulary("byte_bpe_50k.json"))
    return (
        table(spark, tables, "documents")
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)
    )


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Each document as SentencePiece ids, and whether these decode to the same text."""
    coded = encode_and_check(spark, "text", vocabulary("piece_bpe_32k.model"))
    documents = table(spark, tables, "documents").select("doc_id", coded.alias("coded"))
    return documents.select("doc_id", F.size("coded.pieces").cast("long").alias("n_pieces"), "coded.pieces", "coded.restored")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of all sources takes from each document; sources weigh 5, 2, 1, repeating."""
    return mix_sources(table(spark, tables, "documents"), (5, 2, 1), most=3)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Each embedding along the eight directions of most variance, scaled to a variance of 1."""
    white = whiten(table(spark, tables, "embeddings"), 8)
    # Exact up to 2^63, which several million vectors reach; null beyond.
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How byte-level tokens and pieces of each document overlap."""
    return align_tokens(
        table(spark, tables, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    )
