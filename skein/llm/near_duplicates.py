"""Joining documents whose word shingles overlap, by filters under several orders.

Two sets with a Jaccard similarity of at least t have so many members in common that,
under any order of all members, the first few of either set meet.  Each order thus
gives a filter, and only documents that pass all of them are compared:

1. Members are ordered by hash.  A document goes on if enough of its first members occur
   in some other document.  Most documents have no partner and end here.
2. First members of the rest, under another order by hash, are ordered by how many
   documents hold them.  Documents that meet in a rare one are tied to a family.  Passages
   that many documents share come last in this order and tie nothing.
3. Within a family, pairs have to meet under the order by rarity and under two more
   orders by hash; then the sets themselves are compared.

Documents with equal sets count as one throughout, so copies cost nothing extra.  A
family is searched from member to member, and a found one isn't compared again, so
thousands of near copies don't turn into millions of pairs.  Families of any size are
cut into chunks, and every two chunks are searched together by a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.ragged import mix, runs, slices, split_words
from skein.operators.components import connected_components
from skein.session import checkpoint_root

#: First members that have to occur elsewhere; larger sets than this allows for smaller partners.
_MET = 10
#: Members of one chunk of a family, in total; bounds what a task holds.
CHUNK = 1_000_000
#: Bytes kept of each member's hash when sets are moved.
_BYTES = 5


@dataclass(frozen=True)
class Similarity:
    """What links two sets: 100 * common >= percent * all, over shingles of ``width`` words.

    ``percent`` is at least 80; below that the filters could miss links.
    """

    percent: int = 85
    width: int = 4

    def __post_init__(self) -> None:
        if not 80 <= self.percent <= 100 or self.width < 1:
            raise ValueError("percent has to be from 80 to 100, and width 1 or more")

    def least_common(self, sizes: np.ndarray) -> np.ndarray:
        """Members that a set of each size shares with any partner, at least."""
        return -(-sizes * self.percent // 100)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's set starts.

    A text with fewer words than a shingle has one member, the whole sequence.
    """
    words = split_words(texts, lower=True)
    hashes, counts = words.hashes(), words.counts()
    at = runs(words.first, width)
    members = np.zeros(len(at), dtype=np.uint64)
    for i in range(width):
        members = members * np.uint64(0x9E3779B97F4A7C15) + hashes[at + i]
    owner = np.searchsorted(words.first, at, side="right") - 1
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = np.zeros(len(short), dtype=np.uint64)
    for i in range(width - 1):
        inside = counts[short] > i
        word = hashes[np.minimum(words.first[short] + i, len(hashes) - 1)] if len(short) else whole
        whole = np.where(inside, whole * np.uint64(0x9E3779B97F4A7C15) + word, whole)
    members, owner = mix(np.concatenate([members, whole + counts[short].astype(np.uint64)])), np.append(owner, short)
    order = np.lexsort((members, owner))
    members, owner = members[order], owner[order]
    new = np.ones(len(members), dtype=bool)
    new[1:] = (members[1:] != members[:-1]) | (owner[1:] != owner[:-1])
    return members[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def set_keys(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A key per set: equal sets have equal keys.  It is odd for small sets and 0 for empty ones."""
    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(members ^ np.uint64(0x5BD1E995)), dtype=np.uint64)))
    sizes = np.diff(first)
    keys = mix(total[first[1:]] - total[first[:-1]] + sizes.astype(np.uint64)) & ~np.uint64(1)
    return np.where(sizes > 0, keys | (sizes < 15).astype(np.uint64), np.uint64(0)).view(np.int64)


def _sized(documents: DataFrame, like: Similarity) -> DataFrame:
    """``n_shingles, key`` of every document, in place of its text."""

    @F.arrow_udf("n long, key long")
    def measured(column: pa.Array) -> pa.Array:
        sizes, keys = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for part in slices(column):
            members, first = shingle_sets(part, like.width)
            sizes.append(np.diff(first))
            keys.append(set_keys(members, first))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(keys))], names=["n", "key"]
        )

    return (
        documents.withColumn("s", measured("text"))
        .withColumns({"n_shingles": F.col("s.n"), "key": F.nullif("s.key", F.lit(0))})
        .drop("text", "s")
    )


def _first_members(texts: DataFrame, like: Similarity) -> DataFrame:
    """``member, key``: the first members of each set under the order by hash."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                members, first = shingle_sets(part, like.width)
                sizes = np.diff(first)
                least = like.least_common(sizes)
                length = sizes - least + np.minimum(_MET, least)
                used = np.arange(len(members)) - np.repeat(first[:-1], sizes) < np.repeat(length, sizes)
                keys = np.repeat(set_keys(members, first), sizes)[used]
                yield pa.record_batch([pa.array(members[used].view(np.int64)), pa.array(keys)], names=["member", "key"])

    return texts.select("text").mapInArrow(found, "member long, key long")


def _with_partners(first_members: DataFrame) -> DataFrame:
    """Keys of sets of which enough first members occur in a different set."""
    holders = Window.partitionBy("member")
    shared = F.min("key").over(holders) != F.max("key").over(holders)
    # Small sets, which have odd keys, may have partners that share less than that.
    weight = F.when(F.col("key").bitwiseAND(1) == 1, _MET).otherwise(1)
    met = first_members.select("key", shared.alias("shared")).where("shared")
    return met.groupBy("key").agg(F.sum(weight).alias("weight")).where(F.col("weight") >= _MET).select("key")


def _packed_sets(texts: DataFrame, like: Similarity) -> DataFrame:
    """``key, n, members``: every set with the leading bytes of its members' hashes."""

    @F.arrow_udf("key long, n int, members binary")
    def packed(column: pa.Array) -> pa.Array:
        keys, sizes, rows = [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
        for part in slices(column):
            members, first = shingle_sets(part, like.width)
            keys.append(set_keys(members, first))
            sizes.append(np.diff(first))
            flat = np.ascontiguousarray(members.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :_BYTES]).tobytes()
            rows += [flat[a:b] for a, b in zip((first[:-1] * _BYTES).tolist(), (first[1:] * _BYTES).tolist(), strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(keys)), pa.array(np.concatenate(sizes).astype(np.int32)), pa.array(rows, pa.binary())],
            names=["key", "n", "members"],
        )

    return texts.select(packed("text").alias("s")).select("s.*").where("n > 0")


def unpack(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Members of packed sets, one after another, and the size of each set."""
    flat = np.frombuffer(b"".join(rows.to_pylist()), dtype=np.uint8).reshape(-1, _BYTES)
    wide = np.zeros((len(flat), 8), dtype=np.uint8)
    wide[:, 8 - _BYTES :] = flat
    sizes = np.array([len(r.as_buffer()) if r.is_valid else 0 for r in rows], dtype=np.int64) // _BYTES
    return wide.view(">u8").ravel().astype(np.uint64), sizes


def _families(sets: DataFrame, like: Similarity) -> DataFrame:
    """``key, family``: sets tied by a member that is among the rarest of both.

    About half of each set is looked at: its first members under one more order by hash.
    Two similar sets share a good part of these, whatever their sizes are, so each may
    leave out almost as many of its most frequent ones.
    """

    def surely(least: np.ndarray) -> np.ndarray:
        return np.maximum(least * 35 // 100, 1)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, sizes = unpack(batch.column(1))
            owner = np.repeat(np.arange(len(sizes)), sizes)
            ranked = members[np.lexsort((mix(members), owner))]
            least = like.least_common(sizes)
            length = sizes - least + surely(least)
            used = np.arange(len(members)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.repeat(length, sizes)
            # Of a set's first members, so many at the front of the order by rarity have to be tried.
            tried = length - surely(like.least_common(least)) + 1
            keys, rest = batch.column(0).to_numpy()[owner[used]], (length - tried)[owner[used]]
            yield pa.record_batch(
                [pa.array(ranked[used].view(np.int64)), pa.array(keys), pa.array(rest.astype(np.int32))],
                names=["member", "key", "rest"],
            )

    holders = Window.partitionBy("member")
    rows = sets.select("key", "members").mapInArrow(spread, "member long, key long, rest int")
    held = rows.withColumn("held", F.count(F.lit(1)).over(holders)).where("held > 1")
    # Members that no other set holds are the rarest; the last ``rest`` ones are left out.
    ranked = held.groupBy("key", "rest").agg(F.sort_array(F.collect_list(F.struct("held", "member"))).alias("shared"))
    length = F.size("shared") - F.col("rest")
    firsts = ranked.where(length > 0).select("key", F.explode(F.slice("shared", F.lit(1), length)).alias("m"))
    leads = firsts.select("key", "m.member").select("key", F.min("key").over(holders).alias("lead"))
    ties = leads.where("key != lead").distinct()
    return connected_components(ties, "key", "lead").select(F.col("node").alias("key"), F.col("component").alias("family"))


def _starts(members: np.ndarray, sizes: np.ndarray, order: np.ndarray, like: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """The first members of each set when members are sorted by ``order``, and how many each set has."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    ranked = members[np.lexsort((order[members], owner))]
    length = sizes - like.least_common(sizes) + 1
    first = np.cumsum(sizes) - sizes
    return ranked[np.arange(len(members)) - np.repeat(first, sizes) < np.repeat(length, sizes)], length


def _holders(members: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Sets by the members they hold, and where the sets of each of ``count`` members start."""
    order = np.argsort(members, kind="stable")
    return owner[order], np.searchsorted(members[order], np.arange(count + 1))


def _gathered(holders: tuple[np.ndarray, np.ndarray], members: np.ndarray) -> np.ndarray:
    """All sets that hold one of ``members``, some of them repeatedly."""
    sets, first = holders
    length = first[members + 1] - first[members]
    ends = np.cumsum(length)
    return sets[np.arange(ends[-1]) + np.repeat(first[members] - ends + length, length)]


def links(members: np.ndarray, sizes: np.ndarray, like: Similarity) -> list[tuple[int, int]]:
    """Links that tie every set to all those it can be reached from, as pairs of set numbers.

    Candidates are looked up by first members under the order by rarity.  With a partner of
    its size or above, a set shares one of its ``short`` first members; with a smaller one,
    the partner does.  Pages made from one template differ in these, and so never meet.
    """
    _, members = np.unique(members, return_inverse=True)
    count = np.bincount(members)
    scrambled = np.arange(len(count), dtype=np.uint64)
    orders = (
        np.argsort(np.argsort(count, kind="stable")),
        np.argsort(np.argsort(mix(scrambled + np.uint64(1 << 40)))),
        np.argsort(np.argsort(mix(scrambled + np.uint64(1 << 41)))),
    )
    starts = []
    for order in orders:
        chosen, length = _starts(members, sizes, order, like)
        starts.append((chosen, np.cumsum(length) - length, length))
    first = np.cumsum(sizes) - sizes
    rarest, begin, length = starts[0]
    short = sizes + (-2 * like.percent * sizes // (100 + like.percent)) + 1
    owner = np.repeat(np.arange(len(sizes)), length)
    in_short = np.arange(len(rarest)) - begin[owner] < short[owner]
    marked = np.zeros(len(count), dtype=bool)
    waiting = np.ones(len(sizes), dtype=bool)
    left, indexed = len(sizes), 2 * len(sizes) + 1
    found: list[tuple[int, int]] = []
    reached: list[int] = []
    start = 0
    while left:
        if left * 2 < indexed:
            # Sets that are found leave the lookup, which so gets smaller as the search goes on.
            still = waiting[owner]
            all_first = _holders(rarest[still], owner[still], len(count))
            short_first = _holders(rarest[still & in_short], owner[still & in_short], len(count))
            indexed = left
        if not reached:
            start += int(np.argmax(waiting[start:]))
            reached, waiting[start], left = [start], False, left - 1
        x = reached.pop()
        own = rarest[begin[x] : begin[x] + length[x]]
        met = np.concatenate([_gathered(short_first, own), _gathered(all_first, own[: short[x]])])
        near = np.unique(met[waiting[met]])
        near = near[(sizes[near] * 100 >= like.percent * sizes[x]) & (sizes[x] * 100 >= like.percent * sizes[near])]
        for chosen, at, many in starts[1:]:
            own = chosen[at[x] : at[x] + many[x]]
            marked[own] = True
            near = near[_marked(marked, chosen, at[near], many[near]) > 0] if len(near) else near
            marked[own] = False
        if len(near):
            own = members[first[x] : first[x] + sizes[x]]
            marked[own] = True
            common = _marked(marked, members, first[near], sizes[near])
            marked[own] = False
            near = near[100 * common >= like.percent * (sizes[near] + sizes[x] - common)]
            found += [(x, int(y)) for y in near]
            reached += near.tolist()
            waiting[near] = False
            left -= len(near)
    return found


def _marked(marked: np.ndarray, values: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many of ``values[begin:begin + length]`` are marked, for each range; ranges aren't empty."""
    ends = np.cumsum(length)
    at = np.arange(int(ends[-1])) + np.repeat(begin - ends + length, length)
    return np.add.reduceat(marked[values[at]], ends - length, dtype=np.int64)


def _family_links(sets: DataFrame, families: DataFrame, like: Similarity) -> DataFrame:
    """``a, b``: links between keys, found family by family."""
    placed = sets.join(families, "key")
    weight = placed.groupBy("family").agg(F.sum("n").alias("weight")).checkpoint(eager=True)
    total = weight.agg(F.sum("weight")).first()[0] or 0
    bins = F.lit(total // CHUNK + 1)
    chunks = F.ceil(F.col("weight") / CHUNK).cast("int")
    mine = F.pmod(F.xxhash64("key"), F.col("chunks")).cast("int")
    tasks = (
        placed.join(weight, "family")
        .withColumn("chunks", chunks)
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("pair", F.xxhash64("family", F.least("mine", "other"), F.greatest("mine", "other")))
        # Small families share a task; each pair of chunks of a large one has its own.
        .withColumn("task", F.when(F.col("chunks") == 1, F.pmod("family", bins)).otherwise(F.col("pair")))
        .select("task", "pair", "key", "members")
    )

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by([("pair", "ascending"), ("key", "ascending")]).combine_chunks()
        pair, keys = group["pair"].to_numpy(), group["key"].to_numpy()
        members, sizes = unpack(group["members"].combine_chunks())
        first = np.concatenate(([0], np.cumsum(sizes)))
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(pair)) + 1, [len(pair)]))
        found = [
            (keys[a + x], keys[a + y])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True)
            for x, y in links(members[first[a] : first[b]], sizes[a:b], like)
        ]
        return pa.table({name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate("ab")})

    return tasks.groupBy("task").applyInArrow(search, "a long, b long")


def _classes(documents: DataFrame, like: Similarity) -> DataFrame:
    """``documents`` (text and any other columns) with ``n_shingles`` and ``class`` in place of the text.

    Rows are of one class if links lead from one to the other; it is null without words.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("text")
    rows = _sized(documents, like).checkpoint(eager=True)
    partners = _with_partners(_first_members(texts, like))
    sets = _packed_sets(texts, like).join(partners, "key", "left_semi").dropDuplicates(["key"]).checkpoint(eager=True)
    found = _family_links(sets, _families(sets, like), like)
    classes = connected_components(found, "a", "b").select(F.col("node").alias("key"), "component")
    return rows.join(classes, "key", "left").withColumn("class", F.coalesce("component", "key")).drop("key", "component")


def near_duplicate_groups(
    documents: DataFrame, like: Similarity = Similarity(), *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    ``component_id`` is the smallest id that can be reached by links, a document's own
    included.  Texts without words, and null ones, have no shingles and no links; rows
    with equal texts are linked.  A component without any id has a null one.
    """
    placed = _classes(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), like)
    lowest = placed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("lowest"))
    return placed.join(lowest, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id")
    )


def keep_one_of_each_group(
    documents: DataFrame, like: Similarity = Similarity(), *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    Ids need not be unique: different texts with one id each stay or go on their own.  Of
    rows equal in id and text one stays.  A document without an id stays only if its group
    has none with one; documents without words all stay.
    """
    # Rows are told apart by digests, under names longer than any of the documents' own.
    pad = "_" * max(map(len, documents.columns))
    row = [f"{pad}a", f"{pad}b"]
    marked = documents.withColumns({row[0]: F.xxhash64(F.lit(1), id_col, text_col), row[1]: F.xxhash64(F.lit(2), text_col, id_col)})
    texts = marked.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *row)
    placed = _classes(texts, like).groupBy("class", *row).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("rows"))
    placed = placed.checkpoint(eager=True)
    kept = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *row))
    kept = placed.where("class is not null").groupBy("class").agg(kept.alias("kept")).select("class", *[f"kept.{r}" for r in row])
    dropped = placed.where("class is not null").join(kept, ["class", *row], "left_anti")
    repeated = placed.where("rows > 1")
    one_each = marked.join(dropped.unionByName(repeated).select(*row), row, "left_anti")
    if not repeated.isEmpty():
        again = repeated.join(dropped.select(*row), row, "left_anti")
        one_each = one_each.unionByName(marked.join(again.select(*row), row, "left_semi").dropDuplicates(row))
    return one_each.drop(*row)
