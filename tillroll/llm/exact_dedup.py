"""Exact duplicates: group by a 128-bit content hash, then compare bytes inside the groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_documents, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; plain ASCII texts take the faster built-in."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def content_hash(sha256: Column) -> Column:
    """128 bits of the content: the first half of its SHA-256."""
    return F.substring(sha256, 1, 32)


def exact_duplicates(docs: DataFrame, newest: bool = False, hash_of=content_hash) -> DataFrame:
    """For each row the row of equal text that stays, the group's size and the text's SHA-256.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are equal when
    identical after lower-casing A-Z; null counts as empty. The smallest ``doc_id`` of a group
    stays, with ``newest`` the largest. Rows without a ``doc_id`` count in their group and are
    ``kept`` only if no row of the group has one; rows that repeat a ``doc_id`` share its fate.

    Texts are grouped by hash and bytes at once, so copies collapse inside each task before
    anything is shuffled. The rows then fetch their group by hash. Where one hash covers
    different texts, a second join compares the bytes themselves. ``hash_of`` derives the
    group hash from the SHA-256.
    """
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    rows = docs.select("doc_id", text.alias("body")).withColumn("text_sha256", F.sha2("body", 256))
    rows = rows.withColumn("hash", hash_of(F.col("text_sha256")))
    stays = F.max("doc_id") if newest else F.min("doc_id")
    classes = rows.groupBy("hash", "body").agg(stays.alias("keep_id"), F.count("*").alias("group_size"))
    by_hash = stored(
        classes.groupBy("hash").agg(
            F.count("*").alias("texts"),
            F.first("keep_id").alias("keep_id"),
            F.first("group_size").alias("group_size"),
        ),
        "content-hashes",
    )
    one_text = by_hash.where("texts = 1").drop("texts")
    found = rows.drop("body").join(one_text, "hash")
    if not by_hash.where("texts > 1").isEmpty():
        clashing = by_hash.where("texts > 1").select("hash")
        found = found.unionByName(
            rows.join(clashing, "hash", "left_semi").join(classes, ["hash", "body"]).drop("body")
        )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def exact_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the newest document of equal text, which stays."""
    return exact_duplicates(read_documents(spark, source_dir), newest=True)
