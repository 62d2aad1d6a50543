"""Filtering pages by their URL: rules first, then a word model.

Rules name a host and the start of a path.  Where none fits, host names are split
into words, since sites often write several as one ("cheappills"): a Viterbi search
finds the split with the highest product of word shares.  Multinomial naive Bayes
then weighs the words of host and path.

There are no labelled pages to learn from, so hosts that hold an unwanted word serve
as unwanted examples and all others as wanted ones.  Word counts cover all pages;
the classifier also learns which other words go with the unwanted ones.
"""

from __future__ import annotations

import math
import re
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skein.session import checkpoint_root

#: Words of hosts that sell, cheat or shock.  Each makes a host an example of unwanted pages.
UNWANTED_WORDS = (
    "adult bet bets betting bingo bonus casino casinos cheap cialis clickbait counterfeit crack cracked "
    "dating escort escorts fetish forex gambling hack hacks hentai jackpot keygen lottery malware nude nudes "
    "payday phishing pharmacy pill pills poker porn porno pornography replica roulette scam sex sexy slots "
    "spam steroids torrent torrents viagra warez webcam xanax xxx"
).split()

#: Frequent words whose counts every task gets; all others are joined.
MAX_WORDS = 100_000
#: Letters of the longest word that a name is split into.
LONGEST = 24

_PARTS = re.compile(r"[^\W\d_]+|\d+")


@dataclass(frozen=True)
class Rule:
    """Verdict for a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """The host in lower case (A-Z only); empty without ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(after, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its slash, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Text and verdict of the longest rule that fits, or null."""
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host), r.text)):
        hosts = (host == rule.host) | F.endswith(host, F.lit("." + rule.host))
        hit = F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fits = F.when(hosts & F.startswith(path, F.lit(rule.path)), hit).otherwise(fits)
    return fits


def split_name(name: str, shares: Mapping[str, float], unknown: float) -> list[str]:
    """Split a name without separators into its likeliest words.

    ``shares`` are log shares of known words.  An unknown stretch costs ``unknown``
    and 2.3 (a tenth) for each of its letters.  Ties go to the longer last word.
    """
    best = [0.0] + [-math.inf] * len(name)
    back = [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        for start in range(max(0, end - LONGEST), end):
            word = name[start:end]
            score = best[start] + shares.get(word, unknown - 2.3 * len(word))
            if score > best[end]:
                best[end], back[end] = score, start
    words = []
    end = len(name)
    while end:
        words.append(name[back[end] : end])
        end = back[end]
    return words[::-1]


class Words:
    """Splits hosts and paths into words, given counts of separate words and the total over all of them."""

    def __init__(self, counts: Mapping[str, int], total: int) -> None:
        self._total = math.log(total + 1)
        self._shares = {word: math.log(count) - self._total for word, count in counts.items() if count > 0}
        self._split = lru_cache(maxsize=50_000)(self._split_part)

    def _split_part(self, part: str, rare: tuple[tuple[str, int], ...]) -> tuple[str, ...]:
        shares = ChainMap(self._shares, {w: math.log(n) - self._total for w, n in rare}) if rare else self._shares
        return tuple(split_name(part, shares, -self._total))

    def of(self, host: str, path: str, rare: tuple[tuple[str, int], ...] = ()) -> tuple[list[str], list[str]]:
        """Words of the host and of the path; numbers become one word, ``0``.

        ``rare`` are further words, with their counts, that occur in the host.
        """
        host_words = [w for part in _PARTS.findall(host) for w in (["0"] if part.isdigit() else self._split(part, rare))]
        return host_words, ["0" if part.isdigit() else part for part in _PARTS.findall(path.lower())]


def _separate_words(pages: DataFrame) -> DataFrame:
    """Counts of words of three letters or more that URLs write apart.

    These stand in paths and in host names with hyphens; other host names may be
    several words written as one.
    """
    hyphened = F.regexp_extract_all("host", F.lit(r"([^.]+-[^.]+)"), 1)
    text = F.concat_ws("/", F.lower("path"), hyphened)
    words = F.regexp_extract_all(text, F.lit(r"(\p{L}{3,})"), 1)
    return pages.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _frequent(counts: DataFrame, always: Sequence[str] = ()) -> list[Row]:
    """The most frequent words, and those of ``always`` that occur."""
    top = counts.orderBy(F.desc("n"), "word").limit(MAX_WORDS)
    return top.union(counts.where(F.col("word").isin(*always))).collect() if always else top.collect()


def _rare_in_hosts(pages: DataFrame, counts: DataFrame, frequent: Broadcast) -> DataFrame:
    """``host, rare``: counts of the words inside each host that aren't among the frequent ones."""

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def held() -> pa.RecordBatch:
            return pa.record_batch([pa.array(hosts, pa.string()), pa.array(words, pa.string())], names=["host", "word"])

        hosts: list[str] = []
        words: list[str] = []
        for batch in batches:
            for host in batch.column(0).to_pylist():
                for part in _PARTS.findall(host):
                    for i in range(0, len(part), 1000):
                        starts = range(i, min(i + 1000, len(part)))
                        found = {part[a:b] for a in starts for b in range(a + 3, min(a + LONGEST, len(part)) + 1)}
                        words += [w for w in found if w not in frequent.value]
                        hosts += [host] * (len(words) - len(hosts))
                        if len(words) > 100_000:
                            yield held()
                            hosts, words = [], []
        yield held()

    found = pages.select("host").distinct().mapInArrow(inside, "host string, word string").distinct()
    return found.join(counts, "word").groupBy("host").agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("rare"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    unwanted: Sequence[str] = UNWANTED_WORDS,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, words, score`` for every page.

    ``score`` is the log odds that the URL is unwanted; above 0 the verdict is
    ``block`` where no rule decides.  A null URL, or one without ``://``, has an empty
    host and path and is allowed.  Each page has its own row, repeated ones as well.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    separate = _separate_words(parsed).checkpoint(eager=True)
    known = dict.fromkeys(unwanted, 0) | {r["word"]: r["n"] for r in _frequent(separate, unwanted)}
    # Unwanted words that never stand apart count as seen once.
    total = (separate.agg(F.sum("n")).first()[0] or 0) + sum(n == 0 for n in known.values())
    counts = spark.sparkContext.broadcast({word: n or 1 for word, n in known.items()})
    if separate.count() > MAX_WORDS:
        named = parsed.join(_rare_in_hosts(parsed, separate, counts), "host", "left")
    else:
        named = parsed.withColumn("rare", F.lit(None).cast("array<struct<word: string, n: bigint>>"))

    @F.arrow_udf("host_words array<string>, path_words array<string>")
    def words_of(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        split = Words(counts.value, total)
        for columns in batches:
            rows = [
                split.of(host, path, tuple((r["word"], r["n"]) for r in rare or ()))
                for host, path, rare in zip(*(c.to_pylist() for c in columns), strict=True)
            ]
            kind = pa.list_(pa.string())
            both = [pa.array([row[i] for row in rows], kind) for i in range(2)]
            yield pa.StructArray.from_arrays(both, names=["host_words", "path_words"])

    split_pages = named.withColumn("w", words_of("host", "path", "rare")).select(
        "page_id", "host", "path", F.concat("w.host_words", "w.path_words").alias("words"), "w.host_words"
    )
    # Saved, so that each page keeps its row number.
    worded = split_pages.withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)
    bad = F.arrays_overlap("host_words", F.array(*map(F.lit, unwanted)))
    examples = worded.select(F.explode("words").alias("word"), F.coalesce(bad, F.lit(False)).alias("bad"))
    per_word = (
        examples.groupBy("word")
        .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"), F.count(F.lit(1)).alias("n"))
        .checkpoint(eager=True)
    )
    n_bad, n_good, n_words = per_word.agg(F.sum("bad"), F.sum("good"), F.count(F.lit(1))).first()
    # Naive Bayes with one added to each count.
    prior, odds = -1.0, F.lit(0.0)
    if n_bad:
        prior = math.log((n_bad + n_words) / (n_good + n_words))
        odds = F.log((F.col("bad") + 1) / (n_bad + n_words)) - F.log((F.col("good") + 1) / (n_good + n_words))
    per_word = per_word.withColumn("odds", odds)
    frequent = {r["word"]: r["odds"] for r in _frequent(per_word)}
    weights = spark.sparkContext.broadcast(frequent)

    @F.arrow_udf("known double, rare array<string>")
    def score(words: pa.Array) -> pa.Array:
        odds, rows = weights.value, words.to_pylist()
        known = pa.array([prior + sum(odds.get(w, 0.0) for w in some or ()) for some in rows], pa.float64())
        rare = pa.array([[w for w in some or () if w not in odds] for some in rows], pa.list_(pa.string()))
        return pa.StructArray.from_arrays([known, rare], names=["known", "rare"])

    scored = worded.withColumn("s", score("words"))
    if n_words > MAX_WORDS:
        rare = scored.select("row", F.explode("s.rare").alias("word")).join(per_word.select("word", "odds"), "word")
        scored = scored.join(rare.groupBy("row").agg(F.sum("odds").alias("more")), "row", "left")
    else:
        scored = scored.withColumn("more", F.lit(0.0))
    fits = matching_rule(F.col("host"), F.col("path"), rules).alias("fits")
    judged = scored.select(
        "page_id", "host", "path", fits, "words", (F.col("s.known") + F.coalesce("more", F.lit(0.0))).alias("score")
    )
    by_model = F.when(F.col("score") > 0, F.lit("block")).otherwise(F.lit("allow"))
    verdict = F.coalesce("fits.verdict", by_model)
    return judged.select("page_id", "host", "path", "fits.rule", verdict.alias("verdict"), "words", "score")
