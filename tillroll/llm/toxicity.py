"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The learner sees a bounded sample of labelled texts once or a few times. Each weight has its own
learning rate, and an L1 penalty keeps most weights at zero, so the model is a few thousand
numbers that travel with the scoring function to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import FIRST, SECOND, U64, WordHashes, mix, read_documents, texts_of, use_only

#: Size of the hashed feature space, as a power of two.
FEATURE_BITS = 20
#: Most labelled texts of each class that training looks at.
MAX_EXAMPLES = 4000
#: Part of the total weight that toxic examples have in training, however many there are. This and
#: the learner's settings gave few false alarms in cross-validation over training documents.
TOXIC_SHARE = 0.2
EDGES = re.compile(r"^\W+|\W+$")


class PlainWords(WordHashes):
    """Hashes words without case and surrounding punctuation."""

    def hash_word(self, word: str) -> int:
        return xxhash.xxh3_64_intdigest(EDGES.sub("", word.lower()).encode("utf-8", "surrogatepass"))


WORDS = PlainWords()


def features(text: str) -> np.ndarray:
    """Feature numbers of all words, neighbouring pairs and pairs with one word skipped."""
    words = WORDS.of(text.split())
    pairs = [mix(words[:-gap] * FIRST + words[gap:] * SECOND + U64(gap)) for gap in (1, 2) if len(words) > gap]
    return (np.concatenate([mix(words), *pairs]) >> U64(64 - FEATURE_BITS)).astype(np.uint32)


class Ftrl:
    """FTRL-proximal: weights follow from the sums of gradients and of their squares."""

    def __init__(self, alpha: float = 2.0, beta: float = 1.0, l1: float = 6.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((2, (1 << FEATURE_BITS) + 1))

    def weights(self, i) -> np.ndarray:
        z = self.z[i]
        rate = (self.beta + np.sqrt(self.n[i])) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, -(z - np.sign(z) * self.l1) / rate)

    def learn(self, present: np.ndarray, label: int, importance: float = 1.0) -> None:
        """One step on a text's distinct features; the last weight is the intercept."""
        i = np.append(present, len(self.z) - 1)
        w = self.weights(i)
        gradient = importance * (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label)
        n = self.n[i]
        self.z[i] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[i] = n + gradient**2


def train(examples: DataFrame, passes: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Learn from ``examples`` (``text``, ``label`` 0 or 1); the non-zero weights and their numbers.

    One task learns from all examples, in an order set by the hash of the text, so the caller
    bounds their number. Only distinct features and the final weights leave the tasks. Both labels
    are weighted to one fixed ratio, so that scores mean the same at every size of the table.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_only(WORDS)
        for batch in batches:
            found = [np.unique(features(t)).astype("<u4").tobytes() for t in texts_of(batch)]
            keys = [xxhash.xxh3_64_intdigest(x) >> 1 for x in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), batch.column("label"), pa.array(found, pa.binary())],
                names=["key", "label", "present"],
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(k, y, x) for b in batches for k, y, x in zip(*(c.to_pylist() for c in b.columns))]
        toxic = sum(label for _, label, _ in rows)
        importance = [len(rows) * (1 - TOXIC_SHARE) / max(len(rows) - toxic, 1), len(rows) * TOXIC_SHARE / max(toxic, 1)]
        model = Ftrl()
        for _ in range(passes):
            for _, label, present in sorted(rows):
                model.learn(np.frombuffer(present, "<u4"), label, importance[label])
        weights = model.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(weights[used])], names=["i", "w"])

    rows = examples.select("text", F.col("label").cast("int")).mapInArrow(extract, "key long, label int, present binary")
    found = rows.repartition(1).mapInArrow(fit, "i long, w double").toPandas()
    return found["i"].to_numpy(), found["w"].to_numpy()


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Add ``score``, the chance that the text is toxic; null and empty text gets the base rate."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_only(WORDS)
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[model[0]] = model[1]
        for batch in batches:
            sums = []
            for text in texts_of(batch):
                found = features(text)
                found = np.unique(found[weights[found] != 0])
                sums.append(weights[found].sum() + weights[-1])
            chance = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(chance, pa.float64())], names=[*names, "score"])

    docs = docs.drop("score")
    names = docs.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(apply, f"{fields}, score double")


def held_out(doc_id):
    """A fifth of the documents, by the checksum of their id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = MAX_EXAMPLES) -> DataFrame:
    """``text`` and ``label`` of up to ``limit`` toxic and ``limit`` other labelled documents.

    Rows without an id or a label and held-out documents are left out. The choice follows the
    hash of the id, so it does not depend on the order of the rows.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id")))
    chosen = [
        known.where(F.col("toxic") == c).select("doc_id", F.lit(c).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        for c in (0, 1)
    ]
    # at most 2 * limit rows of two numbers
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    return docs.select("doc_id", "text").join(sample, "doc_id").select("text", "label")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return train(labelled_sample(docs, labels))


def toxicity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it was held out from training."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    model = toxicity_model(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
