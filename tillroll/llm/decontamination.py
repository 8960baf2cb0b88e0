"""Benchmark decontamination: find test questions in training text and take them out.

Every run of ten words of a benchmark item is a phrase to look for. A phrase holds a whole block of
five words wherever such blocks are laid every six words, so only these blocks of a document are
looked up, in a hash set of all blocks of the phrases that travels to every task. Around each hit the
phrases are spelled out and compared word for word. Everything here is built from Spark's own
functions, and apart from hits nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_documents, set_apart, stored
from tillroll.llm.exact_dedup import ascii_lower

#: What separates words, after lower-casing: ASCII characters other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word in its original case, with what follows it up to the next one.
WORD_AND_GAP = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
#: Largest table, in bytes, that is sent to every task; a larger one is joined by a shuffle.
BROADCAST_BYTES = 64 << 20


def words_of(text: Column) -> Column:
    """The lower-cased words of ``text``; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), GAP), "")


def sent_if_small(table: DataFrame, row_bytes: int) -> DataFrame:
    """``table``, marked to be sent to every task if its rows are few enough."""
    return F.broadcast(table) if table.count() * row_bytes <= BROADCAST_BYTES else table


def block_size(words: int) -> int:
    """Words of a block for phrases of ``words`` words; each phrase holds one if they lie ``words - size + 1`` apart."""
    return (words + 1) // 2


def spelled(first: Column, last: Column, size: Column | int) -> Column:
    """The runs of ``size`` items of ``words`` that begin from ``first`` to ``last``: ``at``, ``size`` and ``phrase``."""
    size = size if isinstance(size, Column) else F.lit(size)
    run = lambda i: F.struct(i.alias("at"), size.alias("size"), F.array_join(F.slice("words", i + 1, size), " ").alias("phrase"))
    return F.when(first <= last, F.transform(F.sequence(first, last), run))


def item_phrases(benchmark: DataFrame, size: int) -> DataFrame:
    """``phrase``, its ``size`` in words and its ``items``, for the runs of ``size`` words of all items.

    An item with fewer words is one phrase. Items without words have none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(size))
    runs = items.select("item", F.explode(spelled(F.lit(0), F.size("words") - length, length)).alias("p"))
    return runs.groupBy("p.phrase", "p.size").agg(F.collect_set("item").alias("items"))


def block_key(start: Column, size: int) -> Column:
    """Hash of the block of ``words`` at ``start``, for phrases of ``size`` words."""
    return F.xxhash64(F.lit(size), F.slice("words", start + 1, block_size(size)))


def laid_blocks(size: int) -> Column:
    """The blocks of ``words`` of which every phrase of ``size`` words holds one."""
    places = F.sequence(F.lit(0), F.size("words"), F.lit(size - block_size(size) + 1))
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.lit(size).alias("size"), block_key(i, size).alias("key")))


def phrase_blocks(wanted: DataFrame, size: int) -> DataFrame:
    """The key of every block in the phrases of ``size`` words."""
    words = wanted.where(F.col("size") == size).select(F.split("phrase", " ").alias("words"))
    places = F.sequence(F.lit(0), F.lit(size - block_size(size)))
    return words.select(F.explode(F.transform(places, lambda i: block_key(i, size))).alias("key"))


def block_hits(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The blocks of each document that also lie in a phrase of ``wanted``, by their hashes.

    ``docs`` has ``doc_id``, ``_text`` and ``words``; returns the first two and ``blocks`` (``at``, ``size`` of the phrase).
    """
    lengths = sorted(r["size"] for r in wanted.select("size").distinct().collect())
    known = wanted.where("false").select(F.lit(0).cast("long").alias("key"))
    for size in lengths:
        known = known.unionByName(phrase_blocks(wanted, size))
    known = sent_if_small(stored(known.distinct(), "benchmark-blocks"), 32)
    laid = F.concat(F.array().cast("array<struct<at:int,size:int,key:bigint>>"), *map(laid_blocks, lengths))
    found = docs.select("doc_id", "_text", F.explode(laid).alias("b")).select("doc_id", "_text", "b.at", "b.size", "b.key")
    return found.join(known, "key", "left_semi").groupBy("doc_id", "_text").agg(F.collect_set(F.struct("at", "size")).alias("blocks"))


def same_document(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join on the id and the text's hash, so that rows that share an id are told apart."""
    found = found.withColumnsRenamed({"doc_id": "_doc", "_text": "_same"})
    same = docs["doc_id"].eqNullSafe(found["_doc"]) & docs["_text"].eqNullSafe(found["_same"])
    return docs.join(found, same, how).drop("_doc", "_same")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Add to every document what it shares with the items of ``benchmark`` (``item_id``, ``text``).

    ``docs`` needs ``doc_id`` and ``text``. Adds ``n_words``, ``hit_words`` (numbers, from 0, of the
    words inside any phrase of an item) and ``hit_items`` (ids as text, in order), replacing earlier
    columns of these names. Words are runs of letters, digits and non-ASCII characters, A-Z in either
    case. Null and empty texts have no words and no hits. Every row returns, repeated rows and rows
    without a ``doc_id`` too; items without an id give hits but are not listed.
    """
    wanted = stored(item_phrases(benchmark, size), "benchmark-phrases")
    docs = docs.drop("n_words", "hit_words", "hit_items")
    given = docs.columns
    docs = set_apart(docs)
    columns = docs.columns
    docs = docs.withColumn("_text", F.xxhash64("text"))
    worded = docs.select("doc_id", "_text", words_of(F.col("text")).alias("words"))
    blocks = sent_if_small(stored(block_hits(worded, wanted), "benchmark-hits"), 256)

    near = same_document(docs.select("doc_id", "text", "_text"), blocks, "inner")
    near = near.select("doc_id", "_text", "blocks", words_of(F.col("text")).alias("words"))

    def around(b: Column) -> Column:
        # how far before the block a phrase that holds it can begin
        reach = F.floor(b["size"] / 2).cast("int")
        return F.coalesce(
            spelled(F.greatest(b["at"] - reach, F.lit(0)), F.least(b["at"], F.size("words") - b["size"]), b["size"]),
            F.array().cast("array<struct<at:int,size:int,phrase:string>>"),
        )

    phrases = near.select("doc_id", "_text", F.explode(F.flatten(F.transform("blocks", around))).alias("p"))
    phrases = phrases.select("doc_id", "_text", "p.at", "p.size", "p.phrase")
    covered = F.transform(F.collect_set(F.struct("at", "size")), lambda p: F.sequence(p["at"], p["at"] + p["size"] - 1))
    hits = phrases.join(sent_if_small(wanted.drop("size"), 1024), "phrase").groupBy("doc_id", "_text").agg(
        F.array_sort(F.array_distinct(F.flatten(covered))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("hit_items"),
    )
    counted = docs.withColumn("n_words", F.size(words_of(F.col("text"))).cast("long"))
    return same_document(counted, hits, "left").select(
        *(F.col(f"`{c}`").alias(name) for c, name in zip(columns, given)), "n_words",
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("hit_items", F.array().cast("array<string>")).alias("hit_items"),
    )


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = 10, whole: bool = False) -> DataFrame:
    """``docs`` without the words that ``benchmark_hits`` finds, or without the documents that hold any.

    The words go together with the punctuation and space behind them; all else stays as it is.
    Columns and rows are those of ``docs``, save for the documents that go with ``whole``.
    """
    found = benchmark_hits(set_apart(docs), benchmark, size)
    clean = F.size("hit_words") == 0
    names = [c if c in ("doc_id", "text") else f"given {c}" for c in docs.columns]
    if whole:
        return found.where(clean).select(names).toDF(*docs.columns)
    head = F.regexp_extract("text", r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    pieces = F.regexp_extract_all("text", F.lit(f"({WORD_AND_GAP})"))
    stay = F.array_except(F.sequence(F.lit(0), F.col("n_words").cast("int") - 1), "hit_words")
    rest = F.transform(stay, lambda i: F.get(F.col("_pieces"), i))
    cut = found.withColumn("_pieces", F.when(~clean, pieces)).withColumn(
        "text", F.when(clean, F.col("text")).otherwise(F.concat(head, F.array_join(rest, "")))
    )
    return cut.select(names).toDF(*docs.columns)


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document lies in phrases of the benchmark, and of which items."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    found = benchmark_hits(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
    )
