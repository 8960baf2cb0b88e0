"""Near-duplicates by b-bit MinHash: band candidates, bit-count estimates, full-set checks.

A document is the set of its distinct word shingles. Documents with the same set count as one
from the start. The others meet in buckets, one per band of their minima; a pair from a bucket
first has its similarity estimated from the low bits of the minima, then its full sets are
compared. Linked documents form groups.

A bucket never yields all its pairs unless it is small. In a large one every document is paired
with the bucket's most central member only, the one that shares the most bucket places overall:
the text that the others were copied from. The places in large buckets are dealt again to finer
buckets of two, then four, then eight bands, as long as they stay large; those separate most links
that do not run over that member.

Where the links found so far leave a large bucket in several groups, its documents are joined on
their rarest shingles. Two sets that are similar enough always share one of those, so no link
between two groups is missed; pairs inside a group would change nothing and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.corpus import FIRST, SECOND, U64, WORDS, lower_words, mix, read_documents, stored, texts_of, use_only
from tillroll.llm.words import slices

BANDS, ROWS = 32, 4
#: Odd multipliers, one hash function for each minimum.
FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=U64)) | U64(1)
#: Buckets up to this size yield all their pairs.
SMALL_BUCKET = 12
#: How far below the wanted similarity an estimate may lie: four standard errors.
SLACK = 0.16
#: Size of the bit map that picks the documents whose sets are compared.
FILTER_BITS = 1 << 24
#: Slots in which the frequency of shingles is counted, as a power of two.
SLOT_BITS = 20
#: Documents with a common shingle are compared in blocks of about this size.
BLOCK = 2000
#: The low bit of every 2-bit field of a 64-bit word.
LOW_BITS = 0x5555555555555555


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words; of all words if it has fewer."""
    words = WORDS.of(lower_words(text))
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, U64)
    for i in range(size):
        total = mix(total * FIRST + words[i : len(words) - size + 1 + i] * SECOND)
    return np.unique(total)


def minima(items: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    parts = [(items[i : i + 1024, None] * FACTORS).min(0) for i in range(0, len(items), 1024)]
    return np.min(parts, 0)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document: set size, 128-bit hash of the set, band keys, and the packed low bits."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_only(WORDS)
        weights = U64(1) << (np.arange(32, dtype=U64) * U64(2))
        for batch in (part for whole in batches for part in slices(whole)):
            sets = [shingles(t, size) for t in texts_of(batch)]
            keys, packed = [], []
            for s in sets:
                if not len(s):
                    keys.append(None)
                    packed.append(None)
                    continue
                low = minima(s)
                bands = np.arange(BANDS, dtype=U64)
                for row in low.reshape(BANDS, ROWS).T:
                    bands = mix(bands * FIRST + row)
                keys.append(bands.view(np.int64))
                packed.append((((low >> U64(24)) & U64(3)).reshape(4, 32) * weights).sum(1, dtype=U64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())), pa.array(packed, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_hash", "bands", "bits"],
            )

    schema = "doc_id long, n_shingles long, set_hash binary, bands array<bigint>, bits array<bigint>"
    return docs.mapInArrow(sign, schema)


def similarity(x: str, y: str):
    """Similarity from the packed 2-bit minima, corrected for chance matches (one in four)."""
    differing = sum(
        F.bit_count(
            (F.col(x)[i].bitwiseXOR(F.col(y)[i])).bitwiseOR(
                F.shiftrightunsigned(F.col(x)[i].bitwiseXOR(F.col(y)[i]), 1)
            ).bitwiseAND(F.lit(LOW_BITS))
        )
        for i in range(4)
    )
    return F.lit(1.0) - differing / F.lit(BANDS * ROWS * 0.75)


def bucket_pairs(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs from the buckets of ``places`` (``key``, ``doc_id``, ``band``), and the places in large buckets."""
    sizes = places.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(places.join(sizes, "key"), "bucket-places")
    small = (
        shared.where(F.col("size") <= SMALL_BUCKET)
        .groupBy("key")
        .agg(F.array_sort(F.collect_list("doc_id")).alias("members"))
        .select(F.posexplode("members").alias("i", "a"), "members")
        .select("a", F.explode(F.expr("slice(members, i + 2, size(members))")).alias("b"))
    )
    large = shared.where(F.col("size") > SMALL_BUCKET)
    central = shared.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    pivots = (
        large.join(central, "doc_id")
        .groupBy("key")
        .agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("top"))
        .select("key", (-F.col("top.id")).alias("a"))
    )
    star = large.join(pivots, "key").select("a", F.col("doc_id").alias("b"))
    return small.unionByName(star).where("a <> b"), large


def finer_places(large: DataFrame, signed: DataFrame, width: int) -> DataFrame:
    """The places of large buckets again, each keyed by ``width`` neighbouring bands from its own on.

    Documents that agree in all those bands share the coarser bucket too. Where that is small it
    has given all its pairs already, so only places in large buckets need finer keys.
    """
    starts = large.groupBy("doc_id").agg(F.collect_list("band").alias("starts"))
    at = starts.join(signed.select("doc_id", "bands"), "doc_id").select("doc_id", "bands", F.explode("starts").alias("band"))
    keys = (F.get("bands", (F.col("band") + step) % BANDS) for step in range(width))
    return at.select(F.xxhash64(F.lit(width), "band", *keys).alias("key"), "doc_id", "band")


def candidate_pairs(signed: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs ``a`` < ``b`` that share a bucket and look similar, and the places in large buckets."""
    pairs, large = bucket_pairs(signed.select("doc_id", F.posexplode("bands").alias("band", "key")))
    rest = large
    for width in (2, 4, 8):
        deep, rest = bucket_pairs(finer_places(rest, signed, width))
        pairs = pairs.unionByName(deep)
    return similar_pairs(pairs, signed, percent), large


def similar_pairs(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The distinct ``pairs``, smaller id first, that are similar enough by their sizes and bits."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    side = lambda x: signed.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}"))
    near = similarity("bits_a", "bits_b") >= percent / 100 - SLACK
    lengths = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return pairs.join(side("a"), "a").where("n_a > 0").join(side("b"), "b").where(lengths & near).select("a", "b")


def with_mark(docs: DataFrame, ids: DataFrame, mark: str = "likely") -> DataFrame:
    """Add the boolean column ``mark``, true for every ``doc_id`` of ``ids`` and for few others.

    It reads a bit map of fixed size, so that most other documents are left out before their
    texts are shuffled. When ``ids`` grow beyond it, it lets more through and costs no more.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    at, word = f"{mark} at", f"{mark} word"
    words = ids.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias(at)).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias(word)
    )
    placed = docs.withColumn(mark, bit).withColumn(at, F.expr(f"`{mark}` div 64"))
    found = F.expr(f"coalesce(shiftrightunsigned(`{word}`, int(`{mark}` % 64)) & 1L, 0L) = 1L")
    return placed.join(F.broadcast(words), at, "left").withColumn(mark, found).drop(at, word)


def shingle_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and the full shingle set (``items``) of the documents in ``ids``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t, size).tobytes() for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "items"])

    near = with_mark(docs, ids).where("likely").drop("likely")
    return stored(near.join(ids, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, items binary"), "shingle-sets")


def confirmed(full: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets in ``full`` share at least ``percent`` of their union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_py(), U64), np.frombuffer(y.as_py(), U64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda x, name: full.select(F.col("doc_id").alias(x), F.col("items").alias(name))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").mapInArrow(check, "a long, b long")


def slots(items: np.ndarray) -> np.ndarray:
    return (items >> U64(64 - SLOT_BITS)).astype(np.int64)


def slot_counts(full: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall in each slot: never less than how many sets hold one of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for items in batch.column("items"):
                # one set can have several shingles in a slot
                np.add.at(total, slots(np.frombuffer(items.as_py(), U64)), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    found = full.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def rare_shingles(full: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, one of which any similar set shares.

    All sets are ordered alike, rarest first. Of two similar sets, the first shingle in common lies
    among the first ``n - ceil(percent * n) + 1`` of either one; ``place`` is its place there.
    Shingles that no other set holds are left out.
    """
    counts = slot_counts(full)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, items in zip(batch.column("doc_id").to_pylist(), batch.column("items")):
                items = np.frombuffer(items.as_py(), U64)
                n, common = len(items), counts[slots(items)]
                first = np.lexsort((items, common))[: n - -(-n * percent // 100) + 1]
                place = np.flatnonzero(common[first] > 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(items[first[place]].view(np.int64)), pa.array(np.full(len(place), doc_id, np.int64)),
                        pa.array(place), pa.array(np.full(len(place), n, np.int64)),
                    ],
                    names=["key", "doc_id", "place", "n"],
                )

    return full.mapInArrow(pick, "key long, doc_id long, place long, n long")


def pairs_between(rare: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups that share a rare shingle and may be similar by its places.

    For each shingle the largest group is compared with the others only, never with itself. The
    others are repeated for every block of documents, so a common shingle is spread over many tasks.
    """
    held = stored(rare.join(groups, "doc_id"), "rare-shingles")
    sizes = held.groupBy("key", "group").agg(F.count("*").alias("size")).groupBy("key").agg(
        F.max_by("group", F.struct("size", "group")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("parts")
    )
    mixed = held.join(sizes.where("parts > 1").drop("parts"), "key").withColumn("blocks", F.ceil(F.col("size") / BLOCK))
    # what the shorter of two similar sets has from this place on must reach the least overlap
    early = F.expr(f"(n - place) * (100 + {percent}) >= 2 * {percent} * n")
    others, everyone = mixed.where("group <> main"), mixed.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        left = left.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
        x = left.select("key", "block", *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "group", "place", "n")))
        y = right.select("key", "block", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "group", "place", "n")))
        fits = F.expr(
            f"least(n_a - place_a, n_b - place_b) * (100 + {percent}) >= {percent} * (n_a + n_b)"
            f" AND least(n_a, n_b) * 100 >= greatest(n_a, n_b) * {percent}"
        )
        on = (x["key"] == y["key"]) & (x["block"] == y["block"]) & (F.col("group_a") != F.col("group_b")) & fits
        return x.join(y, on).select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))

    return meet(others.where(early), everyone).unionByName(meet(others, everyone.where(early & (F.col("group") == F.col("main")))))


def remaining_links(docs: DataFrame, signed: DataFrame, large: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame | None:
    """The links between different ``groups`` in large buckets; None if each bucket is one group."""
    placed = large.select("key", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.select("key", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    mixed = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    members = stored(placed.join(mixed, "key", "left_semi").select("doc_id", "group").distinct(), "open-documents")
    if members.isEmpty():
        return None
    full = shingle_sets(docs, members.select("doc_id"), size)
    pairs = pairs_between(rare_shingles(full, percent), members, percent)
    return confirmed(full, stored(similar_pairs(pairs, signed, percent), "candidate-pairs"), percent)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by near-equal texts; one row per input row.

    Returns ``doc_id``, ``n_shingles`` (distinct runs of ``size`` words between ASCII white
    space, A-Z lower-cased), ``component_id`` (the smallest ``doc_id`` reachable over links of at
    least ``percent`` similarity) and ``kept``. Texts without words, and rows without a
    ``doc_id``, are linked with nothing and kept. Rows that repeat a ``doc_id`` are one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(signatures(docs, size), "minhash-signatures")
    equal = signed.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("same_as"))
    placed = stored(signed.select("doc_id", "n_shingles", "set_hash").join(equal, "set_hash", "left"), "minhash-classes")
    first = placed.where("doc_id = same_as").select("doc_id").distinct()
    distinct_sets = stored(signed.join(first, "doc_id", "left_semi").where("n_shingles > 0"), "distinct-sets")
    pairs, large = candidate_pairs(distinct_sets, percent)
    pairs = stored(pairs, "candidate-pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    groups = connected_components(confirmed(shingle_sets(docs, involved, size), pairs, percent))
    more = remaining_links(docs, distinct_sets, large, groups, size, percent)
    if more is not None:
        groups = connected_components(groups.toDF("a", "b").unionByName(more))
    # copies of a set follow the document that stands for it
    found = placed.withColumn("node", F.coalesce("same_as", "doc_id")).join(groups, "node", "left")
    component = F.coalesce("component", "node")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over 3-word shingles at 85 percent."""
    return near_duplicates(read_documents(spark, source_dir), size=3, percent=85)
