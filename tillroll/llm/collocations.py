"""Phrases whose words belong together, from streams of phrase counts.

Phrases are counted length by length. A phrase can only be frequent if the two phrases that it
consists of but for one word are, so each count leaves a sieve, a bit map of fixed size, that keeps
most rare phrases of the next length from being written at all. What remains are count streams in
the order of the phrases. Each phrase is cut in all places; the stream of its first parts and that of
its last parts run in step with the counts (sorted merge joins) to fetch the counts of the parts. A
third such join brings the counts of longer phrases, to drop phrases that mostly occur inside them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import FIRST, SECOND, U64, mix, read_documents, stored, use_only
from tillroll.llm.words import Words, slices, split_words

SPACES, BREAKS = b" \t", b".,;:!?\n\v\f\r"
#: Size of the sieve, as a power of two. A fuller one lets more rare phrases through, never fewer frequent ones.
SIEVE_BITS = 24
UNKNOWN_LANG = "und"
#: Most phrases that leave a task's Python process at once.
BATCH_ROWS = 50_000


def word_names(words: pa.Array) -> np.ndarray:
    """64-bit hashes of ``words``."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.cast(pa.large_binary()).to_pylist()), U64, len(words))


def rolling(names: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` words from each word on."""
    total = np.full(len(names) - size + 1, size, U64)
    for i in range(size):
        total = total * FIRST + names[i : len(names) - size + 1 + i] * SECOND
    return mix(total)


def slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> U64(64 - SIEVE_BITS)).astype(np.uint32)


def passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = slot(hashes)
    return sieve[at >> 3] << (at & 7).astype(np.uint8) & 128 > 0


def phrases_in(found: Words, size: int, sieve: np.ndarray | None) -> tuple[pa.Array, np.ndarray]:
    """The distinct phrases of ``size`` words that may be frequent, and how often each occurs.

    Phrases don't reach over a break. ``sieve`` tells which phrases of one word less may be frequent.
    """
    coded = found.words.dictionary_encode()
    ids, places = coded.indices.to_numpy().astype(np.int64), len(found.words) - size + 1
    if places <= 0:
        return pa.array([], pa.string()), np.zeros(0, np.int64)
    fits = np.ones(places, bool)
    for i in range(1, size):
        fits &= ~found.first[i : places + i]
    if sieve is not None:
        known = passes(sieve, rolling(word_names(coded.dictionary)[ids], size - 1))
        fits &= known[:-1] & known[1:]
    at = np.flatnonzero(fits)
    # number the distinct phrases word by word, so that two numbers always fit in 64 bits
    group, first, counts = ids[at], None, None
    for i in range(1, size + 1):
        _, first, group, counts = np.unique(group, return_index=True, return_inverse=True, return_counts=True)
        if i < size:
            group = group * len(coded.dictionary) + ids[at + i]
    parts = [coded.dictionary.take(pa.array(ids[at[first] + i])).cast(pa.string()) for i in range(size)]
    return pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0], counts


def phrase_counts(docs: DataFrame, size: int, sieve: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for the phrases of ``size`` words in ``docs`` (``lang``, ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_only()
        for batch in batches:
            for part in slices(batch):
                langs = part.column("lang")
                for lang in pc.unique(langs):
                    texts = part.filter(pc.equal(langs, lang)).column("text")
                    phrases, n = phrases_in(split_words(texts, SPACES, BREAKS, lower=True), size, sieve)
                    for at in range(0, len(n), BATCH_ROWS):
                        names, counts = phrases.slice(at, BATCH_ROWS), n[at : at + BATCH_ROWS]
                        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(counts)), names, pa.array(counts)], names=["lang", "phrase", "n"])

    counted = docs.mapInArrow(count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def sieve_of(phrases: DataFrame) -> np.ndarray:
    """A bit map that marks the slots of all ``phrases``; at most ``2**SIEVE_BITS / 64`` numbers reach the Spark driver."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.zeros(1 << SIEVE_BITS, bool)
            words = pc.split_pattern(batch.column("phrase"), " ")
            names = word_names(words.flatten()).reshape(batch.num_rows, -1)
            table[slot(rolling(names.T, names.shape[1])).ravel()] = True
            packed = np.packbits(table).view(np.int64)
            used = np.flatnonzero(packed)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(packed[used])], names=["at", "bits"])

    found = phrases.select("phrase").mapInArrow(place, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    packed = np.zeros((1 << SIEVE_BITS) // 64, np.int64)
    packed[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return packed.view(np.uint8)


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """The phrases of up to ``longest`` words that occur ``least`` times, and each language's words in all.

    The first has ``lang``, ``phrase``, ``size`` (words) and ``n``, the second ``lang`` and ``words``.
    """
    words = stored(phrase_counts(docs, 1), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    levels = [words.where(F.col("n") >= least).withColumn("size", F.lit(1))]
    for size in range(2, longest + 1):
        counts = phrase_counts(docs, size, sieve_of(levels[-1])).where(F.col("n") >= least)
        levels.append(stored(counts.withColumn("size", F.lit(size)), "phrase-counts"))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found, totals


def sub_phrase(start, size):
    return F.array_join(F.slice("parts", start, size), " ")


def cut_scores(counts: DataFrame) -> DataFrame:
    """``counts`` of two words and more with ``l``, ``r`` and ``score`` of their weakest cut.

    ``l`` and ``r`` count the parts before and after the cut; the score is 2,000,000 times the phrase's
    count by their sum, rounded down. Of equally weak cuts the first counts.
    """
    cut = (
        counts.where("size > 1")
        .withColumn("parts", F.split("phrase", " "))
        .withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
        .select("lang", "phrase", F.col("n").alias("a"), "size", "k", sub_phrase(F.lit(1), F.col("k")).alias("head"), sub_phrase(F.col("k") + 1, F.col("size")).alias("tail"))
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")).hint("merge")
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")).hint("merge")
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cut.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "size", "a").agg(weakest).select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def longer_counts(counts: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, the count of the most frequent of those (``longer``)."""
    places = F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> struct(i AS i, s AS s))))")
    inside = (
        counts.where("size > 2")
        .withColumn("parts", F.split("phrase", " "))
        .withColumn("at", F.explode(places))
        .select("lang", sub_phrase(F.col("at.i"), F.col("at.s")).alias("phrase"), "n")
    )
    return inside.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, contained_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most, given how often their parts do.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored. A-Z count as lower case. Words lie
    between spaces and tabs, and phrases of two to ``longest`` words within ``.,;:!?`` and line breaks.
    A phrase must occur ``least`` times, overlapping occurrences included. It is left out if a longer
    phrase that holds it occurs ``contained_percent`` as often or more. Returns ``lang`` (``und`` where it
    is null), ``rank``, ``phrase``, ``a`` (its count), ``l``, ``r``, ``n`` (all words of the language) and
    ``score``; see ``cut_scores``. Ties in score go to the higher count, then by the phrase's bytes.
    Null and empty texts have no words; repeated rows count as often as they occur.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"), "text")
    counts, totals = frequent_phrases(docs, longest, least)
    scored = cut_scores(counts).join(longer_counts(counts).hint("merge"), ["lang", "phrase"], "left")
    kept = scored.where(F.col("longer").isNull() | (F.lit(100).cast("decimal(20,0)") * F.col("longer") < F.lit(contained_percent).cast("decimal(20,0)") * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score"
    )


def collocation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 2,000 collocations of every language in the documents."""
    return collocations(read_documents(spark, source_dir))
