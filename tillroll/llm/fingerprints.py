"""Document fingerprints by I-Match over several randomised lexicons.

The lexicon holds the terms whose document frequency lies in a band: neither in most texts nor
in hardly any. Copies of a text count once. A text's distinct lexicon terms are sorted and hashed once for each of many random
sub-lexicons. A small edit changes the hashes of the sub-lexicons that hold an edited term and
leaves the others as they are. Sub-lexicons come in densities from all terms down to one in
2,048, so that for a text of any length some hold just one or two of its terms; the share of
those that agree tells how alike two texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import U64, mix, read_documents, stored, texts_of, use_only
from tillroll.llm.near_dedup import with_mark
from tillroll.llm.toxicity import PlainWords
from tillroll.llm.words import slices, split_words

#: Random sub-lexicons of each density, and densities (each half the one before).
FAMILIES, DENSITIES = 16, 12
FACTORS = (mix(np.arange(1, FAMILIES + 1, dtype=U64)) | U64(1))[:, None]
#: The sparsest density that holds a term, by the top bits of its number: one less per leading zero.
DEPTH = np.minimum(DENSITIES - np.frexp(np.arange(1 << DENSITIES))[1], DENSITIES - 1)
#: Share of all distinct texts that must hold a lexicon term, at least and at most.
BAND = (0.0005, 0.05)

WORDS = PlainWords()
SPACES = b" \t\n\r\x0b\x0c"


def terms(texts: pa.Array | list[str]) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct terms; null has none."""
    found = split_words(pa.array(texts, pa.large_string()), SPACES)
    words = found.words.dictionary_encode()
    hashes = WORDS.of(words.dictionary.to_numpy(zero_copy_only=False))[words.indices.to_numpy()]
    for start, end in zip(found.bounds, found.bounds[1:]):
        own = np.sort(hashes[start:end])
        yield own[np.append(True, own[1:] != own[:-1])[: len(own)]]


def distinct_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Each ``text`` of ``docs`` once, and their number; null counts as empty.

    Only one copy of a repeated text is shuffled (more where rows repeat as a whole).
    """
    text = F.coalesce("text", F.lit(""))
    named = docs.select(F.md5(text.cast("binary")).alias("doc_id"), F.xxhash64("doc_id").alias("row"), text.alias("text"))
    sizes = stored(named.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("row").alias("row")), "text-copies")
    copied, first = sizes.where("n > 1"), F.concat("doc_id", F.col("row").cast("string")).alias("doc_id")
    marked = with_mark(named, copied.select("doc_id"), "repeated")
    copies = with_mark(marked.where("repeated").select(first, "text"), copied.select(first)).where("likely")
    one_each = copies.groupBy(F.substring("doc_id", 1, 32)).agg(F.first("text").alias("text")).select("text")
    return marked.where("NOT repeated").select("text").unionByName(one_each), sizes.count()


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Sorted hashes of the terms whose frequency among distinct texts lies in ``band``.

    At most (mean distinct terms per text) / ``band[0]`` terms can be that frequent, however
    many texts there are, so the lexicon is safe to send to every task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_only(WORDS)
        for part in (x for batch in batches for x in slices(batch, 8 << 20)):
            keys, n = np.unique(np.concatenate([*terms(part.column("text"))]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["term", "n"])

    texts, total = distinct_texts(docs)
    in_band = F.col("n").between(max(2, band[0] * total), max(2, band[1] * total))
    counted = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return np.sort(counted.where(in_band).select("term").toPandas()["term"].to_numpy(np.int64).view(U64))


def fingerprint(own: np.ndarray, known: np.ndarray) -> np.ndarray:
    """8 bytes for a text's distinct terms (``own``), then one byte per sub-lexicon; 0 if it has no term.

    A text without any lexicon term is hashed from all its terms.
    """
    whole = np.frombuffer(xxhash.xxh3_64_digest(own.tobytes()), np.uint8)
    at = np.searchsorted(known, own)
    listed = own[known[np.minimum(at, len(known) - 1)] == own] if len(known) else own[:0]
    own = listed if len(listed) else own
    drawn = own * FACTORS
    slot = DEPTH[drawn >> U64(64 - DENSITIES)] + np.arange(FAMILIES)[:, None] * DENSITIES
    value = (drawn >> U64(16)).astype(np.uint32) | np.uint32(1)
    sums = np.bincount(slot.ravel(), value.ravel(), FAMILIES * DENSITIES).reshape(FAMILIES, DENSITIES)
    # each density also holds the terms of all sparser ones
    sums = sums[:, ::-1].cumsum(1)[:, ::-1].T.astype(U64)
    digest = np.maximum(mix(sums) >> U64(56), U64(1))
    return np.concatenate([whole, np.where(sums > 0, digest, 0).astype(np.uint8).ravel()])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of agreeing sub-lexicons, 0 to 1, among those that hold few of the two texts' terms."""
    if (a[:8] == b[:8]).all():
        return 1.0
    x, y = a[8:].reshape(DENSITIES, FAMILIES), b[8:].reshape(DENSITIES, FAMILIES)
    either = (x > 0) | (y > 0)
    used = either.sum(1)
    sparse = used <= 0.8 * FAMILIES
    sparse[-1] = True
    total = used[sparse].sum()
    return float((either & (x == y))[sparse].sum() / total) if total else 0.0


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` in blocks of neighbouring ids, each followed by a copy of the next block's first row.

    Adds ``at`` (the id, null as the smallest), ``block`` and ``carried`` (true for the copies).
    Only the border ids, one per block, reach the Spark driver.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("at"))
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = np.unique(docs.approxQuantile("at", [i / blocks for i in range(1, blocks)], 0.1 / blocks)) if blocks > 1 else np.zeros(0)

    @F.pandas_udf("int")
    def block(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, at, side="right").astype(np.int32))

    placed = docs.withColumn("block", block("at")).withColumn("carried", F.lit(False))
    firsts = sorted(placed.groupBy("block").agg(F.min("at")).collect())
    if not firsts:
        return placed
    target = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    to = F.create_map(*(F.lit(x) for pair in target.items() for x in pair))
    copies = docs.where(F.col("at").isin(list(target))).select("*", to[F.col("at")].cast("int").alias("block"), F.lit(True).alias("carried"))
    return placed.unionByName(copies).repartitionByRange("block").sortWithinPartitions("block", "carried", "at", "text")


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def edited_fingerprints(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Fingerprint each text and an edit of it, whose last quarter is the next text's beginning.

    ``docs`` needs ``doc_id`` and ``text``. The next text is that of the next row by ``doc_id``
    (rows without one come first, equal ids in the order of their texts); the last row is
    followed by the first. Null text counts as empty. One row per input row.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_only(WORDS)
        rows = []
        for part in (x for batch in batches for x in slices(batch)):
            texts = texts_of(part)
            marks = [fingerprint(own, known) for own in terms(texts)]
            rows = rows[-1:] + [*zip(part.column("doc_id").to_pylist(), part.column("carried").to_pylist(), texts, marks)]
            pairs = [(row, following) for row, following in zip(rows, rows[1:]) if not row[1]]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*results(pairs)), types)], names=names)

    def results(pairs: list[tuple]) -> Iterator[tuple]:
        cuts = [len(row[2]) // 4 for row, _ in pairs]
        edits = [row[2][: len(row[2]) - cut] + following[2][:cut] for (row, following), cut in zip(pairs, cuts)]
        for ((doc_id, _, text, own), following), edit, changed in zip(pairs, edits, terms(edits)):
            mark = fingerprint(changed, known)
            yield (
                doc_id, len(text), hashlib.sha256(edit.encode()).hexdigest(), own.tobytes().hex(), mark.tobytes().hex(),
                likeness(own, mark), likeness(own, following[3]),
            )

    names = [x.split()[0] for x in RESULT.split(", ")]
    types = [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2
    return with_next_text(docs).mapInArrow(compare, RESULT)


def fingerprint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edits, with the likeness to edit and neighbour."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    return edited_fingerprints(docs, lexicon(docs))
