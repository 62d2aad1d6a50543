"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

Every word is cut into the pieces with the highest total log-probability.  The
search runs over all distinct words of one length together: their characters form
a matrix, hashes of all substrings that end in a column probe the sorted piece
keys, and a maximum over the candidates stores each word's best last piece.
Characters without a piece become byte pieces, so decoding restores any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skein.llm.ragged import mix, slices

#: Stands for a space inside pieces.
MARK = "▁"
#: Distinct words remembered by a task before it starts afresh.
REMEMBERED = 150_000
#: Words of a length searched at a time; bounds the working matrices.
_ROWS = 10_000
#: Longer words are searched one by one, and not remembered.
_LONGEST = 400

# A text is cut before each run of spaces: no piece goes from a letter on into a space.
_WORD = regex.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """A vocabulary as arrays: sorted hashes of the pieces, their ids and log-probabilities."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    unknown: float
    byte_ids: np.ndarray
    spelled: pa.Array

    def spelling(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all pieces, one after another, and where each piece starts."""
        bounds = np.frombuffer(self.spelled.buffers()[1], dtype=np.int32)[: len(self.spelled) + 1]
        return np.frombuffer(self.spelled.buffers()[2], dtype=np.uint8), bounds.astype(np.int64)


def _hash(characters: np.ndarray) -> np.uint64:
    value = np.zeros(1, dtype=np.uint64)
    for character in characters:
        value = value * _FACTOR + mix(np.array([character]))
    return value[0]


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model with byte pieces.

    Scores of merge-based vocabularies give only an order.  The order is turned into
    log-probabilities by Zipf's law: the piece at place r has a share in proportion
    to 1 / (r + 1).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
    byte_ids = np.full(256, -1, dtype=np.int64)
    for i in range(size):
        if model.is_byte(i):
            byte_ids[int(names[i][3:-1], 16)] = i
    if (byte_ids < 0).any():
        raise ValueError(f"{path} has no byte pieces, so it cannot restore every text")
    spelled = [
        b"" if special[i] else bytes([int(n[3:-1], 16)]) if model.is_byte(i) else n.replace(MARK, " ").encode()
        for i, n in enumerate(names)
    ]
    normal = [i for i in range(size) if not special[i] and not model.is_byte(i)]
    if any(MARK in names[i].lstrip(MARK) for i in normal):
        raise ValueError(f"{path} has pieces that reach over several words")
    place = np.empty(len(normal))
    place[np.argsort([-model.get_score(i) for i in normal], kind="stable")] = np.arange(len(normal))
    scores = -np.log((place + 1) * np.log(len(normal) + 1))
    keys = np.array([_hash(np.frombuffer(names[i].encode("utf-32-le"), dtype=np.uint32)) for i in normal])
    order = np.argsort(keys)
    return Pieces(
        keys[order],
        np.array(normal)[order],
        scores[order],
        max(len(names[i]) for i in normal),
        float(scores.min()) - 10.0,
        byte_ids,
        pa.array(spelled, pa.binary()),
    )


def best_pieces(words: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """For equally long words, given as rows of code points: the best last piece at every position.

    Returns its length and its id; id -1 stands for a character without a piece.
    """
    rows, length = words.shape
    codes = mix(words)
    best = np.zeros((length + 1, rows))
    back = np.ones((length + 1, rows), dtype=np.int16)
    chosen = np.full((length + 1, rows), -1, dtype=np.int32)
    # ends[k]: hashes of the substrings of length k + 1 that end in the current column.
    ends: list[np.ndarray] = []
    for column in range(length):
        last = codes[:, column]
        ends = [last, *(h * _FACTOR + last for h in ends[: pieces.longest - 1])]
        value = best[column] + pieces.unknown
        for k, hashes in enumerate(ends):
            at = np.minimum(np.searchsorted(pieces.keys, hashes), len(pieces.keys) - 1)
            total = np.where(pieces.keys[at] == hashes, best[column - k] + pieces.scores[at], -np.inf)
            better = total > value
            value = np.where(better, total, value)
            back[column + 1][better] = k + 1
            chosen[column + 1][better] = pieces.ids[at[better]]
        best[column + 1] = value
    return back, chosen


def encode_words(words: list[str], pieces: Pieces) -> list[bytes]:
    """Piece ids of each word, as the bytes of 32-bit integers."""
    out = [b""] * len(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for group in np.split(order, cuts):
        size = int(lengths[group[0]]) if len(group) else 0
        if size > _LONGEST:
            for j in group:
                out[j] = _encode_long(words[j], pieces)
            continue
        for i in range(0, len(group) if size else 0, _ROWS):
            part = group[i : i + _ROWS]
            flat = "".join(words[j] for j in part).encode("utf-32-le")
            letters = np.frombuffer(flat, dtype=np.uint32).reshape(len(part), size)
            for j, ids in zip(part, _cut(letters, pieces), strict=True):
                out[j] = ids
    return out


def _cut(letters: np.ndarray, pieces: Pieces) -> list[bytes]:
    """Follow the stored steps of all words back from their ends."""
    back, chosen = best_pieces(letters, pieces)
    rows = np.arange(len(letters))
    at = np.full(len(letters), letters.shape[1])
    steps = []
    while at.any():
        steps.append(np.where(at > 0, chosen[at, rows], -2))
        at = at - np.where(at > 0, back[at, rows], 0)
    ids = np.array(steps[::-1], dtype=np.int32).T
    used = ids != -2
    flat = ids[used].tobytes()
    ends = (4 * np.cumsum(used.sum(axis=1))).tolist()
    out = [flat[i:j] for i, j in zip([0, *ends], ends, strict=False)]
    for row in np.flatnonzero((ids == -1).any(axis=1)):
        out[row] = _with_bytes(letters[row], back[:, row].tolist(), chosen[:, row].tolist(), pieces)
    return out


def _with_bytes(letters: np.ndarray, back: list[int], chosen: list[int], pieces: Pieces) -> bytes:
    """The same for one word in which some characters have to be spelled in bytes."""
    ids: list[int] = []
    at = len(letters)
    while at:
        if chosen[at] >= 0:
            ids.append(chosen[at])
        else:
            ids.extend(pieces.byte_ids[list(chr(letters[at - 1]).encode())[::-1]].tolist())
        at -= back[at]
    return np.array(ids[::-1], dtype=np.int32).tobytes()


def _encode_long(word: str, pieces: Pieces) -> bytes:
    """The same search for one long word: pieces are looked up for many positions at a time."""
    letters = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)
    best, back, chosen = [0.0], [1] * (len(letters) + 1), [-1] * (len(letters) + 1)
    for start in range(0, len(letters), _ROWS):
        low = max(0, start - pieces.longest + 1)
        codes = mix(letters[low : start + _ROWS])
        hashes, found = codes, []
        for k in range(min(pieces.longest, len(codes))):
            # Hashes of the substrings of length k + 1, by where they end.
            hashes = hashes[:-1] * _FACTOR + codes[k:] if k else codes
            at = np.minimum(np.searchsorted(pieces.keys, hashes), len(pieces.keys) - 1)
            hit = np.flatnonzero((pieces.keys[at] == hashes) & (np.arange(len(hashes)) + low + k >= start))
            found.append(np.stack([hit + low + k, np.full(len(hit), k), at[hit]]))
        ends, lengths, at = (every := np.concatenate(found, axis=1))[:, np.argsort(every[0], kind="stable")]
        steps = zip(ends.tolist(), lengths.tolist(), pieces.scores[at].tolist(), pieces.ids[at].tolist(), strict=True)
        step = next(steps, None)
        for end in range(start, min(start + _ROWS, len(letters))):
            value = best[end] + pieces.unknown
            while step and step[0] == end:
                total = best[end - step[1]] + step[2]
                if total > value:
                    value, back[end + 1], chosen[end + 1] = total, step[1] + 1, step[3]
                step = next(steps, None)
            best.append(value)
    return _with_bytes(letters, back, chosen, pieces)


class Encoder:
    """Encodes texts and remembers the distinct words it has cut."""

    def __init__(self, pieces: Pieces) -> None:
        self._pieces = pieces
        self._known: dict[str, bytes] = {}
        self._mark = pieces.byte_ids[list(MARK.encode())].astype(np.int32).tobytes()

    def _words(self, text: str) -> list[list[str]]:
        """The words between marks that stand in the text itself."""
        if not text:
            return []
        # As in the vocabulary's training, a text starts with a space of its own.
        return [_WORD.findall(part.replace(" ", MARK)) for part in f" {text}".split(MARK)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        cut = [self._words(text) for text in texts]
        words = {word for parts in cut for some in parts for word in some}
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = list(words.difference(self._known))
        if new:
            self._known.update(zip(new, encode_words(new, self._pieces), strict=True))
        known = self._known.__getitem__
        # A mark in the text is spelled in bytes, so that it isn't taken for a space.
        ids = [
            np.frombuffer(self._mark.join(b"".join(map(known, some)) for some in parts), dtype=np.int32)
            for parts in cut
        ]
        for word in new:
            if len(word) > _LONGEST:
                del self._known[word]
        return ids


def decode(ids: np.ndarray, first: np.ndarray, pieces: Pieces) -> pa.Array:
    """Texts of a run of id lists; list ``i`` is ``ids[first[i]:first[i + 1]]``."""
    spelled, starts = pieces.spelling()
    sizes = np.diff(starts)[ids]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(ends[-1]) + np.repeat(starts[ids] - ends[:-1], sizes)
    bounds = ends[first]
    # The space put before each text goes.
    stays = np.ones(len(at), dtype=bool)
    filled = bounds[:-1] < bounds[1:]
    stays[bounds[:-1][filled]] = False
    offsets = bounds - np.concatenate(([0], np.cumsum(filled)))
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(spelled[at[stays]]))


def _id_lists(texts: pa.Array, encoder: Encoder) -> pa.ListArray:
    ids, sizes = [np.empty(0, np.int32)], [0]
    for part in slices(texts):
        found = encoder.encode([text or "" for text in part.to_pylist()])
        ids.append(np.concatenate([ids[0][:0], *found]))
        sizes += map(len, found)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(np.concatenate(ids)))


def _texts(lists: pa.Array, pieces: Pieces) -> pa.Array:
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    first = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    return decode(lists.flatten().to_numpy(zero_copy_only=False), first, pieces)


def encode_pieces(spark: SparkSession, text: Column | str, model: str) -> Column:
    """Piece ids of ``text`` under the SentencePiece file ``model``, as ``array<int>``.

    The ids have the highest total log-probability.  Those of a merge-based encoder over
    the same pieces differ for most texts, but both decode to the same text.  Null and
    empty texts give an empty list; equal texts have equal ids.  The file is read once,
    where the query is built.
    """
    vocabulary = spark.sparkContext.broadcast(load_pieces(model))

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary.value)
        for texts in batches:
            yield _id_lists(texts, encoder)

    return encoded(text)


def decode_pieces(spark: SparkSession, ids: Column | str, model: str) -> Column:
    """The text that piece ids stand for; null and empty lists give an empty text."""
    vocabulary = spark.sparkContext.broadcast(load_pieces(model))

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return _texts(lists, vocabulary.value).cast(pa.string())

    return decoded(ids)


def encode_and_check(spark: SparkSession, text: Column | str, model: str) -> Column:
    """``pieces`` as by ``encode_pieces``, and ``restored``: whether they decode to the same text.

    The ids are decoded in the task that made them, so they travel once.  Null counts as an empty text.
    """
    vocabulary = spark.sparkContext.broadcast(load_pieces(model))

    @F.arrow_udf("pieces array<int>, restored boolean")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary.value)
        for texts in batches:
            lists, same = [], []
            for part in slices(texts):
                lists.append(_id_lists(part, encoder))
                same.append(pc.equal(_texts(lists[-1], vocabulary.value), part.cast(pa.large_string()).fill_null("")))
            ids = pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))
            equal = pa.concat_arrays(same) if same else pa.array([], pa.bool_())
            yield pa.StructArray.from_arrays([ids, equal], names=["pieces", "restored"])

    return checked(text)
