"""Words of many texts at once, cut on their bytes with numpy and named through Arrow."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that are worked on at once; a longer text is worked on alone.
SLICE_BYTES = 2 << 20


@dataclass
class Words:
    """The words of some texts in a row."""

    words: pa.LargeStringArray
    #: Number of the first word of each text, and the number of all words at the end.
    bounds: np.ndarray
    #: For each word, whether it begins a text or follows a break.
    first: np.ndarray


def slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose ``text`` column holds about ``most`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    borders = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), batch.num_rows]
    for start, end in zip(borders, borders[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, spaces: bytes, breaks: bytes = b"", lower: bool = False) -> Words:
    """Cut ``texts`` at every byte of ``spaces`` and ``breaks``; null has no words.

    With ``lower``, A-Z become lower case first.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    outside = np.zeros(256, bool)
    outside[list(spaces + breaks)] = True
    inside = ~outside[data]
    begins = ends[:-1][ends[:-1] < len(data)]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[begins] = inside[begins]
    lasts = inside.copy()
    lasts[:-1] &= ~inside[1:]
    lasts[begins[begins > 0] - 1] = inside[begins[begins > 0] - 1]
    starts, lasts = np.flatnonzero(starts), np.flatnonzero(lasts)
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lasts + 1 - starts, out=offsets[1:])
    kept = data[inside]
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        kept = table[kept]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept))
    bounds = np.searchsorted(starts, ends)
    first = np.zeros(len(starts) + 1, bool)
    first[bounds] = True
    if breaks:
        at_break = np.zeros(256, bool)
        at_break[list(breaks)] = True
        first[np.searchsorted(starts, np.flatnonzero(at_break[data]))] = True
    return Words(words, bounds, first[:-1])
