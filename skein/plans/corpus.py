"""Queries over the text corpus table (``corpus_lines``: path, offset, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import lines as line_ops
from skein.operators import intake, models, phrases, similarity, sketches, spelling
from skein.operators import words as word_ops
from skein.session import scratch_path
from skein.sources.tables import corpus_lines, intake_lines

# Query terms of the index search report: both must occur in a file, matched exactly.
SEARCH_TERMS = ("qimois", "mikapo")

# Phrases of the phrase search report, matched word for word.
SEARCH_PHRASES = ("bevenbe kapoust", "bevenbe bevenbe", "beren nemi vimi h\u00e1ta")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies, tokens split on white space (space, tab, LF, CR, form feed)."""
    return word_ops.word_count(corpus_lines(spark, tables_dir), "whitespace")


def word_count_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies, tokens split on runs of spaces only."""
    return word_ops.word_count(corpus_lines(spark, tables_dir), "spaces")


def word_count_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-split word frequencies with each word's length bucket (UTF-16 length mod 3)."""
    return word_ops.word_count_by_length(corpus_lines(spark, tables_dir), 3)


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per white-space token occurrence with its line's path, offset and place."""
    return word_ops.tokenize(corpus_lines(spark, tables_dir), "whitespace")


def tokenize_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-split token occurrence with its line's path, offset and place."""
    return word_ops.tokenize(corpus_lines(spark, tables_dir), "spaces")


def term_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word in each file (base name)."""
    return word_ops.term_file_counts(corpus_lines(spark, tables_dir))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word, ``file:n;`` postings ordered by file name."""
    return word_ops.inverted_index(word_ops.term_file_counts(corpus_lines(spark, tables_dir)))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word, the number of files holding it and its total count."""
    return word_ops.document_frequency(word_ops.term_file_counts(corpus_lines(spark, tables_dir)))


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term frequency times inverse document frequency per word and file."""
    return word_ops.tf_idf(word_ops.term_file_counts(corpus_lines(spark, tables_dir)))


def index_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files holding every search term, with the number of hits."""
    return word_ops.index_search(word_ops.term_file_counts(corpus_lines(spark, tables_dir)), SEARCH_TERMS)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent white-space tokens."""
    return word_ops.top_words(corpus_lines(spark, tables_dir), 100)


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of adjacent token pairs within lines."""
    return word_ops.bigram_counts(corpus_lines(spark, tables_dir))


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words and occurrences per UTF-16 word length."""
    return word_ops.word_length_histogram(corpus_lines(spark, tables_dir))


def normalized_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies ignoring case, Unicode composition and edge punctuation."""
    return word_ops.normalized_word_count(corpus_lines(spark, tables_dir))


def file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and vocabulary figures per file path."""
    return word_ops.file_stats(corpus_lines(spark, tables_dir))


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line once, compared byte for byte."""
    return line_ops.distinct_lines(corpus_lines(spark, tables_dir))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines held by two or more rows, with copies and distinct files."""
    return line_ops.repeated_lines(corpus_lines(spark, tables_dir))


def normalized_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines after Unicode folding and white-space collapsing, with copies."""
    return line_ops.normalized_distinct_lines(corpus_lines(spark, tables_dir))


def similar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of files whose word sets have Jaccard similarity of at least 0.8 (exact)."""
    return similarity.similar_pairs(similarity.file_word_sets(corpus_lines(spark, tables_dir)), 0.8)


def duplicate_file_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of files linked by chains of Jaccard >= 0.8 word-set similarity."""
    return similarity.similar_clusters(similarity.file_word_sets(corpus_lines(spark, tables_dir)), 0.8)


def similar_files_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate file pairs found with MinHash LSH, with estimated Jaccard similarity."""
    return similarity.similar_pairs_approx(similarity.file_word_sets(corpus_lines(spark, tables_dir)))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct white-space tokens."""
    return sketches.approx_distinct_words(corpus_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens holding at least 0.1% of all tokens, counted within 0.01% by a Misra-Gries summary."""
    return sketches.approx_top_words(corpus_lines(spark, tables_dir), 0.001, 0.0001)


def topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LDA topic mixture and dominant topic of each file."""
    return models.topic_mixtures(corpus_lines(spark, tables_dir))


def topic_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten heaviest words of each learned topic."""
    return models.topic_terms(corpus_lines(spark, tables_dir), 10)


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely misspellings: words one edit away from one that is a hundred times as frequent."""
    return spelling.spelling_suggestions(word_ops.normalized_word_count(corpus_lines(spark, tables_dir)))


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place of the report's phrases, answered from an index of all word positions saved before."""
    index = phrases.save_phrase_index(corpus_lines(spark, tables_dir), scratch_path(spark, "phrases"))
    return phrases.search_phrases(spark, index, SEARCH_PHRASES)


def invalid_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null lines and lines with control characters, in the corpus and in newly delivered files."""
    both = corpus_lines(spark, tables_dir).unionByName(intake_lines(spark, tables_dir))
    return line_ops.invalid_lines(both)


def corpus_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, rejected lines and new words of each delivered file, after taking all into a copy of the corpus."""
    corpus = intake.take_in(corpus_lines(spark, tables_dir), scratch_path(spark, "corpus"), "before", checked=False)
    intake.take_in(intake_lines(spark, tables_dir), corpus, "delivered")
    return intake.intake_report(spark, corpus, "delivered")
