"""Repeated passages: winnowing over line hashes, then all passages around the lines that occur again.

Passages are pasted into the middle of lines as often as between them, so a line here is any
run of ``LINE`` words, one starting at each word. Of the hashes of every ``WINDOW`` lines in a
row, winnowing keeps the smallest. Two places that share ``LINE + WINDOW - 1`` words in a row
therefore share a chosen line for certain, at a small share of the cost of all hashes.

Around each chosen line that occurs again, the match is extended both ways: every passage of the
wanted length that holds the line is looked up, each with the first document that has it. A passage is
thus found behind shorter quotes of it too, and a longer match is simply several of these in a row.
Copies of whole texts are known by their digests and need no search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import FIRST, SECOND, U64, mix, read_documents, set_apart, stored, use_only
from tillroll.llm.near_dedup import with_mark
from tillroll.llm.words import slices, split_words

LINE, WINDOW = 24, 24
SPACES = b" \t\n\v\f\r"
#: Marks the bytes that separate words.
SPACE = np.isin(np.arange(256), list(SPACES))


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (a minimum or maximum) over every ``width`` values in a row."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return pick(values[:-rest], values[rest:]) if rest else values


def named_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name for every word of ``texts`` (A-Z as lower case), and where each text begins."""
    found = split_words(texts, SPACES, lower=True)
    coded = found.words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    names = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), U64, len(distinct))
    return names[coded.indices.to_numpy()], found.bounds


def run_names(words: np.ndarray, size: int) -> np.ndarray:
    """A name for the ``size`` words from each word on, put together from runs of powers of two."""
    total, covered, power, width = None, 0, words, 1
    places = len(words) - size + 1
    while places > 0:
        if size & width:
            part = power[covered : covered + places]
            total = part if total is None else mix(total * FIRST + part)
            covered += width
        if 2 * width > size:
            return mix(total + U64(size))
        power = mix(power[:-width] * FIRST + power[width:] * SECOND)
        width *= 2
    return np.zeros(0, U64)


def inside(places: int, bounds: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` words from each place on lie in one text."""
    fits = np.ones(places + size, bool)
    for end in bounds[1:]:
        fits[max(0, end - size + 1) : end] = False
    return fits[:places]


def chosen_lines(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and names of the lines that winnowing keeps."""
    names = run_names(words, LINE)
    if len(names) < WINDOW:
        return np.zeros(0, np.int64), names[:0]
    lowest = np.pad(sliding(names, WINDOW, np.minimum), WINDOW - 1)
    kept = (sliding(lowest, WINDOW, np.maximum) == names) & inside(len(names), bounds, LINE)
    at = np.flatnonzero(kept)
    return at, names[at]


def selected_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``same``, ``hash`` and ``places`` of every chosen line.

    A line is listed once for a text, with 2 for ``places`` if it occurs there again farther on.
    """

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_only()
        for batch in batches:
            for part in slices(batch):
                words, bounds = named_words(part.column("text"))
                at, names = chosen_lines(words, bounds)
                owner = np.searchsorted(bounds, at, side="right") - 1
                long = np.diff(bounds)[owner] >= min_words
                at, names, owner = at[long], names[long], owner[long]
                order = np.lexsort((at, names, owner))
                at, names, owner = at[order], names[order], owner[order]
                first = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (owner[1:] != owner[:-1]))[: len(at)])
                last = np.append(first[1:], len(at))[: len(first)] - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c).take(pa.array(owner[first])) for c in ("doc_id", "same")),
                        pa.array(names[first].view(np.int64)),
                        pa.array(1 + (at[last] - at[first] >= min_words - LINE).astype(np.int32)),
                    ],
                    names=["doc_id", "same", "hash", "places"],
                )

    return docs.select("doc_id", "same", "text").mapInArrow(select, "doc_id long, same long, hash long, places int")


def passages(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``same``, ``hash``, ``pos`` and ``again`` of all passages that hold a line of ``lines``.

    ``docs`` has the names of these lines for each text. ``again`` marks a passage that the same text
    holds before, without overlap.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_only()
        for batch in batches:
            for part in slices(batch):
                words, bounds = named_words(part.column("text"))
                lines, whole = run_names(words, LINE), run_names(words, min_words)
                wanted = np.zeros(len(whole) + 1, np.int64)
                for i, known in enumerate(part.column("lines")):
                    a, b = bounds[i], bounds[i + 1] - LINE + 1
                    at = a + np.flatnonzero(np.isin(lines[a:b], known.values.to_numpy().view(U64)))
                    np.add.at(wanted, np.minimum(np.maximum(at - min_words + LINE, a), len(whole)), 1)
                    np.add.at(wanted, np.minimum(at + 1, len(whole)), -1)
                pos = np.flatnonzero((np.cumsum(wanted[:-1]) > 0) & inside(len(whole), bounds, min_words))
                owner, names = np.searchsorted(bounds, pos, side="right") - 1, whole[pos]
                order = np.lexsort((pos, names, owner))
                new = np.append(True, (names[order][1:] != names[order][:-1]) | (owner[order][1:] != owner[order][:-1]))[: len(pos)]
                first = pos[order][np.maximum.accumulate(np.where(new, np.arange(len(pos)), 0))]
                again = np.zeros(len(pos), bool)
                again[order] = pos[order] - first >= min_words
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c).take(pa.array(owner)) for c in ("doc_id", "same")),
                        pa.array(names.view(np.int64)), pa.array((pos - bounds[owner]).astype(np.int32)), pa.array(again),
                    ],
                    names=["doc_id", "same", "hash", "pos", "again"],
                )

    return docs.mapInArrow(find, "doc_id long, same long, hash long, pos int, again boolean")


def later_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``same`` of the texts that a document with a smaller id holds as a whole."""
    texts = docs.select("doc_id", "same", F.md5(F.col("text").cast("binary")).alias("digest"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("latest")).where("first < latest")
    return texts.join(first, "digest").where("doc_id > first").select("doc_id", "same").distinct()


def without_passages(text: str, starts: np.ndarray, size: int) -> tuple[str, int]:
    """``text`` without the ``size`` words from each of ``starts`` on, and the number of words removed.

    Without any ``starts`` all words go, if there are ``size`` at least.
    """
    raw = text.encode("utf-8", "surrogatepass")
    space = np.concatenate([[True], SPACE[np.frombuffer(raw, np.uint8)]])
    begins = np.append(np.flatnonzero(space[:-1] & ~space[1:]), len(raw))
    starts = np.sort(starts) if len(starts) else np.arange(len(begins) - size)
    if not len(starts):
        return text, 0
    breaks = np.flatnonzero(np.diff(starts) > size)
    spans = list(zip(starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)] + size))
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at : begins[start]])
        at = begins[end]
    kept.append(raw[at:])
    return b"".join(kept).decode("utf-8", "surrogatepass"), int(sum(e - s for s, e in spans))


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete from each document the passages that an earlier document, or the document itself, holds before.

    ``docs`` needs ``doc_id`` and ``text``; all its columns return, with ``removed_words`` added (an
    earlier column of that name is replaced). A passage is a run of ``min_words`` equal words or more
    (A-Z in either case; at least ``LINE + WINDOW - 1``, which is what winnowing guarantees to find).
    It stays in the document with the smallest ``doc_id``, at its first place there. Of a text that is
    repeated as a whole, later rows stay with an empty text. Rows that share a ``doc_id`` are not
    compared with each other. Rows without a ``doc_id`` or text stay as they are.
    """
    if min_words < LINE + WINDOW - 1:
        raise ValueError(f"min_words must be at least {LINE + WINDOW - 1}")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_only()
        for batch in batches:
            texts, starts = batch.column("text").to_pylist(), batch.column("_starts")
            removed = np.zeros(len(texts), np.int64)
            for i in np.flatnonzero(starts.is_valid().to_numpy(zero_copy_only=False)):
                texts[i], removed[i] = without_passages(texts[i], starts[int(i)].values.to_numpy(), min_words)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], names=[*names, "removed_words"])

    docs = docs.drop("removed_words").withColumn("doc_id", F.col("doc_id").cast("long"))
    given, docs = docs.columns, set_apart(docs)
    names = docs.columns
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("same"), "text")
    lines = stored(selected_lines(known, min_words), "chosen-lines")
    repeated = lines.groupBy("hash").agg(F.sum("places").alias("n")).where("n > 1").select("hash")
    open_lines = lines.join(repeated, "hash", "left_semi").groupBy("doc_id", "same").agg(F.collect_set("hash").alias("lines"))
    copies = stored(later_copies(known), "later-copies")
    open_lines = stored(open_lines.join(copies, ["doc_id", "same"], "left_anti"), "repeated-lines")
    near = with_mark(known, open_lines).where("likely").drop("likely").join(open_lines, ["doc_id", "same"])
    found = stored(passages(near, min_words), "passages")
    first = found.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("latest")).where("first < latest")
    later = found.join(first, "hash", "left").where("again OR doc_id > first")
    later = later.groupBy("doc_id", "same").agg(F.collect_set("pos").alias("_starts"))
    later = stored(later.unionByName(copies.withColumn("_starts", F.array().cast("array<int>"))), "later-passages")
    marked = with_mark(docs, later).withColumn("likely", F.expr("likely AND doc_id IS NOT NULL AND text IS NOT NULL"))
    touched = marked.where("likely").withColumn("_same", F.xxhash64("text"))
    later = later.select(F.col("doc_id").alias("_doc"), F.col("same").alias("_text"), "_starts")
    touched = touched.join(later, (F.col("doc_id") == F.col("_doc")) & (F.col("_same") == F.col("_text")), "left").select(*names, "_starts")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    rest = marked.where("NOT likely").select(*names).withColumn("removed_words", F.lit(0).cast("long"))
    return rest.unionByName(touched.mapInArrow(rewrite, f"{fields}, removed_words long")).toDF(*given, "removed_words")


def passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without its repeated passages, and how many words went."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    return remove_repeated_passages(docs)
