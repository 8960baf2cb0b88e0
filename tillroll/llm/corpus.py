"""What the corpus operators share: reading documents, hashing words, global row order."""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import storage_dir

U64 = np.uint64
#: Odd 64-bit constants of the finalizer below and of the hash of word sequences.
MIX = U64(0xD6E8FEB86659FD93)
FIRST = U64(0x9E3779B97F4A7C15)
SECOND = U64(0xC2B2AE3D27D4EB4F)


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    This cuts the lineage: a lost executor costs a reread, not the work before it.
    """
    folder = storage_dir(df.sparkSession, name)
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with new names for all columns but ``doc_id`` and ``text``, which no operator's own names clash with."""
    return docs.withColumnsRenamed({c: f"given {c}" for c in docs.columns if c not in ("doc_id", "text")})


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (two rounds of xor-shift and multiply)."""
    for _ in range(2):
        x = (x ^ (x >> U64(32))) * MIX
    return x ^ (x >> U64(32))


class WordCache(dict):
    """What an operator has found out about words, kept between the tasks of a Python process."""

    everywhere: list[WordCache] = []

    def __init__(self, limit: int):
        super().__init__()
        self.limit = limit
        self.everywhere.append(self)

    def forget(self) -> None:
        self.clear()


def use_only(*caches: WordCache) -> None:
    """Empty all other caches of this process, so that those of operators that run in turn don't add up."""
    for cache in WordCache.everywhere:
        if not any(cache is c for c in caches):
            cache.forget()
    # give back what earlier tasks have freed; the C library keeps it otherwise
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


class WordHashes(WordCache):
    """64-bit hash of each word, computed once per process while the word stays cached."""

    def __init__(self, limit: int = 300_000):
        super().__init__(limit)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.hash_word(word)
        return value

    def hash_word(self, word: bytes) -> int:
        return xxhash.xxh3_64_intdigest(word)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), U64, len(words))


#: Shared by the operators that compare lower-cased words.
WORDS = WordHashes()


def lower_words(text: str) -> list[bytes]:
    """Words between ASCII white space, with only A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def texts_of(batch) -> list[str]:
    """The ``text`` column of an Arrow batch; null counts as empty."""
    return [t or "" for t in batch.column("text").to_pylist()]


def ranked(df: DataFrame, *order: str) -> DataFrame:
    """Add ``position``: the row's gapless rank from 0 in the order of the named columns.

    The order must leave no ties that matter. Rows are range-partitioned, sorted inside each
    partition and stored; only one row count per partition meets in the Spark driver.
    """
    placed = stored(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id()),
        "ranked",
    )
    part, offset = F.shiftright("_row", 33), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    before, total = {}, 0
    for p, n in sorted(placed.groupBy(part).count().collect()):
        before[p], total = total, total + n
    return placed.withColumn("position", lookup(part, before) + offset).drop("_row")


def lookup(key, values: dict[int, int]):
    """A column that maps ``key`` through a small driver-side table (one entry per partition)."""
    if not values:
        return F.lit(None).cast("long")
    table = F.map_from_arrays(
        F.lit([int(k) for k in values]), F.lit([int(v) for v in values.values()])
    )
    return F.element_at(table, key.cast("int")).cast("long")
