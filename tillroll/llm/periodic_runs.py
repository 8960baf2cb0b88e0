"""Periodic runs: stretches of text in which a few words repeat over and over.

Squares (a sequence of words followed by itself) are caught while words are appended. For every
completed block of a power of two words, a catcher waits for the same words to come again at a
distance that suits the block's size: any long enough run holds such a block, and it comes again
one period later. Each appended word completes one suffix per block size; comparing that suffix
with the one block whose catcher can be waiting for it costs the same for every word. Squares that
lie in one run merge into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import FIRST, SECOND, U64, mix
from tillroll.llm.words import slices, split_words

SPACES = b" \t\n\v\f\r"
RUNS_SCHEMA = "array<struct<start: bigint, length: bigint, period: bigint>>"


class SquareCatchers:
    """Finds runs of at least ``repeats`` periods in a growing sequence of 64-bit names.

    ``names[k]`` names the ``2**k`` items from each place on. Equal names mean equal items, but for
    64-bit chance. ``longest`` bounds the length of a run, if the caller knows it.
    """

    def __init__(self, repeats: int = 4, longest: int | None = None):
        if repeats < 2:
            raise ValueError("repeats must be at least 2")
        self.repeats, self.longest = repeats, longest
        self.names = [np.zeros(0, U64)]
        self.caught: list[tuple[np.ndarray, np.ndarray]] = []

    def periods(self, size: int) -> tuple[int, int]:
        """The periods, from and below, that catchers of blocks of ``size`` items wait for.

        The part of a run that comes again one period later holds a whole block of that size.
        """
        return -(-(2 * size - 1) // (self.repeats - 1)), -(-(4 * size - 1) // (self.repeats - 1))

    def append(self, items: np.ndarray) -> None:
        """Append items, all different where they differ; every catcher in reach sees each of them."""
        self.names[0] = np.concatenate([self.names[0], items])
        total = len(self.names[0])
        longest = min(total, self.longest or total)
        level, size = 0, 1
        while level == 0 or self.periods(size)[0] * self.repeats <= longest:
            if level == len(self.names):
                self.names.append(np.zeros(0, U64))
            names = self.names[level]
            before = 0 if level == 0 else len(names)
            if level:
                half, end = self.names[level - 1], total - size + 1
                new = half[before:end] * FIRST + half[before + size // 2 : end + size // 2] * SECOND
                names = self.names[level] = np.concatenate([names, new ^ (new >> U64(31))])
            else:
                before = total - len(items)
            self.catch(names, size, before)
            level, size = level + 1, 2 * size

    def catch(self, names: np.ndarray, size: int, before: int) -> None:
        """Compare the suffixes from ``before`` on with the blocks that wait for them."""
        low, high = self.periods(size)
        places = np.arange(max(before, low), len(names))
        for back in range(-(-(high - low) // size)):
            blocks = ((places - low) // size - back) * size
            at = np.flatnonzero((blocks >= 0) & (places - blocks < high) & (names[np.maximum(blocks, 0)] == names[places]))
            block, place = blocks[at], places[at]
            # the block before this one has reported the same square already
            new = (block < size) | (names[block - size] != names[place - size])
            self.caught.append((block[new], (place - block)[new]))

    def reach(self, places: np.ndarray, periods: np.ndarray, back: bool) -> np.ndarray:
        """How many items from ``places`` on (or ``back`` before them) come again one period later."""
        found = np.zeros(len(places), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names, size = self.names[level], 1 << level
            open_ = np.arange(len(places))
            while len(open_):
                at = places[open_] - found[open_] - size if back else places[open_] + found[open_]
                later = at + periods[open_]
                fits = (at >= 0) & (later < len(names))
                open_, at, later = open_[fits], at[fits], later[fits]
                open_ = open_[names[at] == names[later]]
                found[open_] += size
                if level < len(self.names) - 1:
                    break
        return found

    def runs(self, least: int = 1) -> np.ndarray:
        """Start, length and smallest period of every maximal run of ``least`` items or more, by start."""
        if not self.caught:
            return np.zeros((0, 3), np.int64)
        places, periods = (np.concatenate(x) for x in zip(*self.caught))
        before = self.reach(places, periods, True)
        length = before + self.reach(places, periods, False) + periods
        rows = np.stack([places - before, length, periods], 1)
        rows = rows[length >= np.maximum(least, self.repeats * periods)]
        rows = rows[np.lexsort(rows.T[::-1])]
        # a run that is caught at a multiple of its period covers the same items
        return rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))] if len(rows) else rows


def runs_of_texts(texts: pa.Array, repeats: int, least: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The runs of all ``texts``, the number of runs before each text, and the collapsed texts."""
    found = split_words(texts, SPACES)
    words, bounds = found.words.dictionary_encode(), found.bounds
    counts = np.diff(bounds)
    # a name of its own before each text keeps runs from crossing over
    text_of = np.repeat(np.arange(len(counts)), counts)
    stream = np.empty(len(words) + len(counts), U64)
    stream[np.arange(len(words)) + text_of + 1] = words.indices.to_numpy()
    stream[bounds[:-1] + np.arange(len(counts))] = np.arange(len(counts)) + len(words.dictionary)
    catchers = SquareCatchers(repeats, int(counts.max(initial=0)))
    catchers.append(mix(stream + U64(1)))
    runs = catchers.runs(least)
    owner = np.searchsorted(bounds[:-1] + np.arange(len(counts)), runs[:, 0], side="right") - 1
    dropped = np.zeros(len(words) + 1, np.int64)
    first = runs[:, 0] - owner - 1
    np.add.at(dropped, first + runs[:, 2], 1)
    np.add.at(dropped, first + runs[:, 1], -1)
    kept = np.cumsum(dropped[:-1]) == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.words.filter(pa.array(kept)).cast(pa.string()))
    runs[:, 0] = first - bounds[owner]
    return runs, np.searchsorted(owner, np.arange(len(counts) + 1)), pc.binary_join(lists, " ")


def periodic_runs(docs: DataFrame, repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Find the periodic runs of each text, and collapse each run to its first period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``n_words``,
    ``runs`` (``start`` word, ``length`` and ``period`` in words, by start) and ``collapsed``, the words
    that stay, with one space between them. Words lie between ASCII white space and are compared
    exactly. A run has at least ``min_words`` words and ``repeats`` periods, and no neighbouring word
    extends it. Null and empty texts have no runs and collapse to empty text; every input row,
    repeated ones and those without a ``doc_id`` included, gives one row.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                runs, ends, collapsed = runs_of_texts(part.column("text"), repeats, min_words)
                items = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items), collapsed],
                    names=["doc_id", "runs", "collapsed"],
                )

    known = docs.select(F.col("doc_id").cast("long"), "text")
    return known.mapInArrow(find, f"doc_id long, runs {RUNS_SCHEMA}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Each text's number of runs, its longest run, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    # the greatest length wins, then the smallest start, then the smallest period
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.col2")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.col3")).alias("period"),
        F.expr("1000 * top.length div -top.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
