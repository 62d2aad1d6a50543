"""Quality rules from compression: repetitive and incompressible texts go.

The size of a text after zstandard compression, over its size before, is low
where a text repeats itself and high where it is noise.  Short texts compress
less well than long ones, so each length has its own band of accepted ratios.
The whole text is tested, and each fixed chunk of it, since a long clean text can
hide a bad passage.  Word, symbol and repetition counts come with the verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from skein.llm.ragged import SPACES, mix, repeats, runs, slices, split_words, sums

#: Bytes of one chunk; a rest of less than half a chunk is tested with the chunk before it.
CHUNK = 4096

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_LINE_ENDS = np.zeros(256, dtype=bool)
_LINE_ENDS[ord("\n")] = True

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, bad_chunks double, kept boolean"
)


@dataclass(frozen=True)
class Band:
    """Accepted compression ratios of pieces of text of at least ``min_bytes`` bytes."""

    min_bytes: int
    lowest: float
    highest: float


#: Natural prose of each length stays well inside its band.  Below the first
#: length the ratio says nothing and no text is rejected for it.
BANDS = (
    Band(200, 0.35, 0.95),
    Band(400, 0.30, 0.85),
    Band(1000, 0.25, 0.75),
    Band(2000, 0.25, 0.70),
    Band(8000, 0.20, 0.65),
    Band(30000, 0.15, 0.60),
)
#: Share of a text's chunks that may lie outside their band.
MAX_BAD_CHUNKS = 0.3


def _ratio(packer: zstandard.ZstdCompressor, piece: memoryview) -> float:
    return len(packer.compress(piece)) / len(piece) if len(piece) else 1.0


def _inside(size: int, ratio: float, bands: tuple[Band, ...]) -> bool:
    band = next((b for b in reversed(bands) if size >= b.min_bytes), None)
    return band is None or band.lowest <= ratio <= band.highest


def compression(text: memoryview, bands: tuple[Band, ...] = BANDS, chunk: int = CHUNK) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of its chunks outside their band, and whether the whole is inside."""
    packer = zstandard.ZstdCompressor(level=3, write_content_size=False)
    ratio = _ratio(packer, text)
    inside = _inside(len(text), ratio, bands)
    cuts = [*range(0, max(len(text) - chunk // 2, 1), chunk), len(text)]
    if len(cuts) == 2:
        return ratio, float(not inside), inside
    bad = sum(not _inside(b - a, _ratio(packer, text[a:b]), bands) for a, b in zip(cuts, cuts[1:], strict=False))
    return ratio, bad / (len(cuts) - 1), inside


def measure(texts: pa.Array, bands: tuple[Band, ...], max_bad_chunks: float) -> pa.StructArray:
    """All counts and the verdict for a column of texts."""
    words = split_words(texts, SPACES)
    data, bounds, first = words.data, words.bounds, words.first
    n_words = words.counts()

    hashes, at = words.hashes(), runs(first, 3)
    owner = words.owner().astype(np.uint64)
    windows = hashes[at] + np.uint64(3) * hashes[at + 1] + np.uint64(9) * hashes[at + 2] if len(at) else hashes[:0]
    count, _ = repeats(mix(windows) + mix(owner[at]))
    repeated = np.zeros(len(hashes), dtype=bool)
    for shift in range(3):
        repeated[at[count > 1] + shift] = True

    lines = split_words(texts, _LINE_ENDS)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    _, copies = repeats(np.where(filled, lines.hashes(), np.uint64(0)) + mix(lines.owner()))

    starts_char = (data & 0xC0) != 0x80
    n_repeat = sums(repeated, first)
    failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
    view = memoryview(np.ascontiguousarray(data))
    packed = [compression(view[a:b], bands) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    ratio, bad, inside = (np.array(x) for x in zip(*packed, strict=True)) if packed else (np.empty(0),) * 3
    columns = {
        "n_words": n_words,
        "word_chars": sums(starts_char & ~SPACES[data], bounds),
        "n_symbols": sums(_SYMBOLS[data], bounds),
        "n_dup_lines": sums(copies & filled, lines.first),
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "ratio": ratio.astype(float),
        "bad_chunks": bad.astype(float),
        "kept": ~failed & inside.astype(bool) & (bad <= max_bad_chunks),
    }
    return pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))


def quality_by_compression(
    text: Column | str, bands: tuple[Band, ...] = BANDS, max_bad_chunks: float = MAX_BAD_CHUNKS
) -> Column:
    """Struct of word and repetition counts, compression ratios and the verdict ``kept``.

    Words are runs without ASCII white space.  ``n_repeat_words`` counts words in
    three-word windows that occur at least twice in the text, and ``n_dup_lines``
    lines with a word that equal an earlier line.  A text fails outright with fewer
    than 50 words or more than half of them repeated; otherwise the compression
    bands decide.  Null counts as an empty text: all counts 0, ratio 1, not kept.
    The column depends on its own row only, so repeated rows get equal results.
    """

    @F.arrow_udf(RESULT)
    def measured(texts: pa.Array) -> pa.Array:
        parts = [measure(part, bands, max_bad_chunks) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else measure(texts, bands, max_bad_chunks)

    return measured(text)
