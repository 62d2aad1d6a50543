"""Aligning the tokens of two tokenizers over whole texts.

Texts are cut before every run of spaces.  No token of either vocabulary reaches across
such a cut, so each distinct stretch is encoded once.  All else works on Arrow columns of
many documents at a time:

1. Token lists are flattened, and parent indices name each token's document.  Running sums
   of token lengths, started anew for each document, give the place where a token ends.
2. A hash join on document and end finds the places where tokens of both vocabularies end.
   Between two such places lies a group.  Every end, shared or not, belongs to one pair of
   tokens that overlap: a link.
3. Links are written once.  Tasks count them by pair of ids, and Spark adds up the counts.
4. Documents look up the counts of their links in shared tables of bounded size, one after
   another, so that the number of different pairs does not matter.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skein.llm.pieces import MARK
from skein.llm.ragged import slices, sums, text_bytes
from skein.llm.token_counts import _byte_letters
from skein.session import scratch_path

#: Distinct stretches, and tokens in them, that a task remembers before it starts afresh.
REMEMBERED, REMEMBERED_TOKENS = 200_000, 2_000_000
#: Pairs of ids that a task counts before it hands over what it has.
COUNTED = 1_000_000
#: Pairs of ids in one shared table of counts, about.
SHARED = 1_000_000


# ----------------------------------------------------------------------------- vocabularies


def byte_tokens(spec: str) -> pa.Array:
    """The bytes of each id of a byte-level ``tokenizers`` vocabulary, given as JSON."""
    letters = _byte_letters()
    ids = json.loads(spec)["model"]["vocab"]
    spelled = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        if all(c in letters for c in token):
            spelled[i] = bytes(letters[c] for c in token)
    return pa.array(spelled, pa.binary())


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> pa.Array:
    """The bytes of each id of a SentencePiece vocabulary; control pieces have none."""
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(MARK in n.lstrip(MARK) for n in names):
        raise ValueError("the vocabulary has pieces that reach over several words")
    return pa.array(
        [
            bytes([int(n[3:-1], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i) or model.is_unknown(i)
            else n.replace(MARK, " ").encode()
            for i, n in enumerate(names)
        ],
        pa.binary(),
    )


class Encoder:
    """Encodes stretches of text with both tokenizers and remembers them."""

    def __init__(self, spec: str, model: bytes) -> None:
        self._bytes = Tokenizer.from_str(spec)
        self._bytes.encode_special_tokens = True
        self._bytes.no_truncation()
        self._bytes.no_padding()
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spelled = (byte_tokens(spec), piece_tokens(self._pieces))
        self.names = tuple(pa.array(range(len(s))).cast(pa.string()) for s in self.spelled)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        empty = pa.array([], pa.list_(pa.int32()))
        self.tokens = [empty, empty]
        self.exact = np.zeros(0, dtype=bool)

    def numbers(self, stretches: list[str]) -> np.ndarray:
        """Where ``tokens`` and ``exact`` have each of the given distinct stretches."""
        if len(self._known) > REMEMBERED or len(self.tokens[0].values) > REMEMBERED_TOKENS:
            self._forget()
        new = [s for s in stretches if s not in self._known]
        if new:
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            # The piece tokenizer adds the first space itself.
            pieces = self._pieces.encode([s[1:] for s in new], num_threads=1)
            exact = np.ones(len(new), dtype=bool)
            for i, lists in enumerate((self._by_bytes(new), pa.array(pieces, pa.list_(pa.int32())))):
                joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, self.spelled[i].take(lists.values)), b"")
                exact &= pc.equal(joined, pa.array(new).cast(pa.binary())).to_numpy(zero_copy_only=False)
                self.tokens[i] = pa.concat_arrays([self.tokens[i], lists])
            self.exact = np.concatenate([self.exact, exact])
        return np.fromiter(map(self._known.__getitem__, stretches), dtype=np.int64, count=len(stretches))


    def _by_bytes(self, new: list[str]) -> pa.Array:
        """Byte-level tokens of each stretch, from encoding all of them in a row."""
        # Spaces at the end would run into those of the next stretch, so such stretches come last, apart.
        loose = [s[-1] == " " for s in new]
        texts = ["".join(s for s, x in zip(new, loose) if not x), *(s for s, x in zip(new, loose) if x)]
        found = [np.array(e.ids, dtype=np.int32) for e in self._bytes.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(found)
        order = np.argsort(loose, kind="stable")
        ends = np.cumsum(pc.binary_length(self.spelled[0].take(pa.array(ids))).to_numpy())
        sizes = pc.binary_length(pa.array(new)).to_numpy()[order]
        bounds = np.searchsorted(ends, np.append(0, np.cumsum(sizes)), side="right")
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)).take(pa.array(np.argsort(order)))


# ----------------------------------------------------------------------------- alignment


def stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut before every run of spaces but a last one, and the number of each stretch's text.

    Texts get a space in front; null and empty ones have no stretch.
    """
    nothing, space = (pa.scalar(c, texts.type) for c in ("", " "))
    spaced = pc.binary_join_element_wise(nothing, texts, space).cast(pa.large_string())
    data, bounds = text_bytes(spaced)
    blank = data == 0x20
    opens = blank.copy()
    opens[1:] &= ~blank[:-1]
    # Spaces at the end of a text stay with its last word.
    letters = np.flatnonzero(~blank)
    last = np.append(letters, -1)[np.searchsorted(letters, bounds[1:]) - 1]
    for i in np.flatnonzero((bounds[1:] > 0) & (last < bounds[1:] - 1)):
        opens[max(last[i] + 1, bounds[i]) : bounds[i + 1]] = False
    opens[bounds[:-1][np.diff(bounds) > 0]] = True
    cuts = np.flatnonzero(opens)
    offsets = pa.array(np.append(cuts, len(data)).astype(np.int64)).buffers()[1]
    cut = pa.LargeStringArray.from_buffers(len(cuts), offsets, spaced.buffers()[2])
    owner = np.searchsorted(bounds, cuts, side="right") - 1
    filled = np.diff(bounds)[owner] > 1
    return cut.filter(pa.array(filled)), owner[filled]


def _ends(tokens: pa.Array, owner: np.ndarray, spelled: pa.Array, name: str) -> pa.Table:
    """``document, end`` and the id of every token."""
    ids, document = pc.list_flatten(tokens), owner[pc.list_parent_indices(tokens).to_numpy()]
    reached = pc.cumulative_sum(pc.binary_length(spelled.take(ids)).cast(pa.int64())).to_numpy()
    first = np.flatnonzero(np.diff(document, prepend=-1))
    before = np.append(0, reached)[first]
    ends = reached - np.repeat(before, np.diff(np.append(first, len(document))))
    return pa.table({"document": document, "end": ends, name: ids})


def _joined(values: pa.Array, bounds: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values), separator)


def align(texts: pa.Array, encoder: Encoder) -> pa.RecordBatch:
    """``n_a, n_b, n_groups, groups_sha256, links`` of each text; links are pairs of ids in ascending order."""
    cut, owner = stretches(texts)
    distinct = cut.dictionary_encode()
    number = encoder.numbers(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
    differs = np.zeros(len(texts), dtype=bool)
    differs[owner[~encoder.exact[number]]] = True
    used = ~differs[owner]
    number, owner = pa.array(number[used]), owner[used]
    a, b = (
        _ends(encoder.tokens[i].take(number), owner, encoder.spelled[i], name) for i, name in enumerate(("a", "b"))
    )
    both = a.join(b, ["document", "end"], join_type="full outer", use_threads=False).combine_chunks()
    document, end = both["document"].to_numpy(), both["end"].to_numpy()
    both = both.take(np.argsort(document << 40 | end, kind="stable"))
    document = both["document"].to_numpy()
    has_a, has_b = (both[name].is_valid().to_numpy() for name in ("a", "b"))
    shared = has_a & has_b
    count = lambda rows: np.bincount(document[rows], minlength=len(texts))
    n_groups = count(shared)

    groups = pc.binary_join_element_wise(
        *(
            _joined(encoder.names[i].take(t[name].combine_chunks()), np.append(0, np.flatnonzero(shared[has]) + 1), ",")
            for i, (t, name, has) in enumerate(((a, "a", has_a), (b, "b", has_b)))
        ),
        "|",
    )
    texts_of_groups = _joined(groups, np.append(0, np.cumsum(n_groups)), ";").to_pylist()
    hashes = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts_of_groups]

    # A token that ends later covers the places before its end.
    ids = [pc.fill_null_backward(both[name]).to_numpy().astype(np.int64) for name in ("a", "b")]
    links = np.sort(document << 40 | (ids[0] * len(encoder.spelled[1]) + ids[1])) & ((1 << 40) - 1)
    packed = links.astype(link_type(encoder)).tobytes()
    width = np.dtype(link_type(encoder)).itemsize
    bounds = np.append(0, np.cumsum(np.bincount(document, minlength=len(texts)))) * width
    rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(packed)])
    return pa.record_batch(
        [pa.array(count(has_a)), pa.array(count(has_b)), pa.array(n_groups), pa.array(hashes), rows.cast(pa.binary())],
        names=["n_a", "n_b", "n_groups", "groups_sha256", "links"],
    )


def link_type(encoder: Encoder) -> str:
    """The smallest integers that hold all pairs of ids."""
    return "<u4" if len(encoder.spelled[0]) * len(encoder.spelled[1]) < 2**32 else "<u8"


# ----------------------------------------------------------------------------- counts over all texts


def _readable(links: pa.Array) -> pa.Array:
    """Packed links as a string column, the type that :func:`slices` and :func:`text_bytes` take."""
    return links.cast(pa.large_binary()).view(pa.large_string())


def _pair_counts(links: DataFrame, kind: str) -> DataFrame:
    """``pair, n``: how many links hold each pair of ids."""

    def merged(parts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(parts).group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.Table] = []
        for batch in batches:
            for column in slices(_readable(batch.column(0)), 4_000_000):
                pairs = pa.table({"pair": np.frombuffer(text_bytes(column)[0], kind).astype(np.int64)})
                parts.append(pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "n"]))
                if sum(map(len, parts)) > COUNTED:
                    parts = [merged(parts)]
                    if len(parts[0]) > COUNTED // 2:
                        yield from parts.pop().to_batches()
        if parts:
            yield from merged(parts).to_batches()

    return links.mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokens(
    documents: DataFrame, byte_vocabulary: str, piece_vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How the tokens of two vocabularies overlap in each document.

    A is the byte-level ``tokenizers`` JSON file ``byte_vocabulary``, B the SentencePiece model
    ``piece_vocabulary``; both read the text with a space in front, and special strings as plain
    text.  Returns ``doc_id`` and

    * ``n_a``, ``n_b``: tokens; ``n_groups``: groups between places where tokens of both end
    * ``groups_sha256``: digest of the groups as ``a1,a2|b1;a3|b2,b3``, from decimal ids
    * ``n_links``: overlapping tokens; ``count_sum``: how often all documents link the same ids,
      summed over links; ``n_best``: links for whose B id no other A id is linked more often

    Texts that are null or empty, or that a vocabulary doesn't restore, have no tokens: zeros and
    an empty digest.  One row per input row; each repeated row counts.  Other columns are ignored.
    """
    spark = documents.sparkSession
    with open(byte_vocabulary, encoding="utf-8") as file:
        spec = file.read()
    with open(piece_vocabulary, "rb") as file:
        model = file.read()
    encoder = Encoder(spec, model)
    kind, width = link_type(encoder), len(encoder.spelled[1])
    files = spark.sparkContext.broadcast((spec, model))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*files.value)
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                found = align(texts, encoder)
                ids = batch.column(0).slice(done, len(texts))
                done += len(texts)
                yield pa.record_batch([ids, *found.columns], names=["doc_id", *found.schema.names])

    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
    path = scratch_path(spark, "alignment")
    rows = texts.mapInArrow(aligned, schema).withColumn("row", F.monotonically_increasing_id())
    rows.write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)

    counts = _pair_counts(rows.select("links"), kind).withColumn("b", F.col("pair") % width).checkpoint(eager=True)
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    tables = counts.count() // SHARED + 1
    tables = [counts.where(F.pmod(F.xxhash64("pair"), F.lit(tables)) == i) for i in range(tables)]

    def looked_up(counts: DataFrame) -> DataFrame:
        """Every row with what one table of counts has for its links."""
        table = counts.toArrow().sort_by("pair")
        shared = spark.sparkContext.broadcast([table[name].to_numpy() for name in ("pair", "n", "best")])

        @F.arrow_udf("n_best long, count_sum long")
        def found(column: pa.Array) -> pa.Array:
            pairs, n, best = shared.value
            totals = [np.zeros((2, 0), dtype=np.int64)]
            for part in slices(_readable(column), 4_000_000):
                data, bounds = text_bytes(part)
                links = np.frombuffer(data, kind).astype(np.int64)
                at = np.minimum(np.searchsorted(pairs, links), max(len(pairs) - 1, 0))
                hit = pairs[at] == links if len(pairs) else np.zeros(len(links), dtype=bool)
                bounds = bounds // np.dtype(kind).itemsize
                at = at[hit]
                bounds = np.append(0, np.cumsum(hit))[bounds]
                totals.append(np.array([sums(best[at].astype(np.int64), bounds), sums(n[at], bounds)]))
            return pa.StructArray.from_arrays([pa.array(t) for t in np.concatenate(totals, axis=1)], names=["n_best", "count_sum"])

        return rows.select("*", found("links").alias("found"))

    own = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    return (
        reduce(DataFrame.unionByName, map(looked_up, tables))
        .groupBy("row", *own)
        .agg(F.sum("found.n_best").alias("n_best"), F.sum("found.count_sum").alias("count_sum"))
        .select(
            *own[:4],
            # Every place where a token ends belongs to one link.
            (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
            "n_best",
            "count_sum",
            "groups_sha256",
        )
    )
