"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on what the one before it kept. ``STAGES`` lists them in order; every function
takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is stored and read again as
the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_documents, set_apart, stored
from tillroll.llm.line_dedup import remove_repeated_passages
from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.tokens import BYTE_BPE, tokenizer_path
from tillroll.llm.toxicity import score, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model finds more likely toxic than not.

    Null and empty texts stay, as do repeated rows of what stays.
    """
    model = toxicity_model(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score(set_apart(docs), model).where("score < 0.5").drop("score").toDF(*docs.columns)


def drop_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Delete passages of 50 words and more that an earlier document holds already."""
    cleaned = remove_repeated_passages(docs).drop("removed_words")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its 5-word shingles."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack what is left into training sequences of 1,024 tokens, similar documents together.

    Each piece comes with its token ids and their checksum.
    """
    return pack_documents(docs, tokenizer_path(BYTE_BPE)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_passages),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``source_dir``."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
