"""Token files: frequency-ranked ids in a byte-aligned code with separate control bytes.

A file holds blocks of whole documents in ascending ``doc_id`` order. A block lists its ids by
falling frequency; each token is stored as its rank in that list, in one to four bytes, so
common tokens take one byte. Two bits per token, four tokens to a control byte, tell how many.
The control bytes lie apart from the data bytes, which lets numpy decode a whole block through
a lookup table. Blocks are rows of Parquet files: Spark's writers commit them whole, on any
storage that Spark can reach, and a lost executor leaves no half file behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import lookup, read_documents, texts_of
from tillroll.llm.tokens import BYTE_BPE, SLICE, piece_encoder, tokenizer_path
from tillroll.session import storage_dir

#: Bytes per token for each of the four 2-bit codes in every possible control byte.
WIDTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1

BLOCK_SCHEMA = (
    "part int, start long, doc_ids array<bigint>, lengths array<int>, "
    "ids array<int>, control binary, data binary"
)


def encode_block(tokens: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """The distinct ids by falling frequency, the control bytes and the data bytes."""
    counts = np.bincount(tokens) if len(tokens) else np.zeros(0, np.int64)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(np.uint32)
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    ranks = rank_of[tokens].astype("<u4")
    extra = sum((ranks >= np.uint32(1 << bits)).astype(np.uint8) for bits in (8, 16, 24))
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    codes = np.zeros(-(-len(tokens) // 4) * 4, np.uint8)
    codes[: len(tokens)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return by_rank, control.tobytes(), data.tobytes()


def decode_block(by_rank: np.ndarray, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block, the inverse of ``encode_block``."""
    width = WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    at = np.cumsum(width, dtype=np.int64) - width
    stored = np.frombuffer(data, np.uint8)
    ranks = stored[at].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(width > byte)
        ranks[longer] |= stored[at[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return np.asarray(by_rank, np.uint32)[ranks]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, block_tokens: int = 1_000_000
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``; null text is empty) into token files in ``folder``.

    Every document ends with ``end_id``. Documents are range-partitioned by ``doc_id``; rows
    without one come first, repeated rows follow each other. A block closes once it holds
    ``block_tokens``, so a document of any length stays whole.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(tokenizer, True), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        start, doc_ids, pieces, held = 0, [], [], 0

        def close() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(pieces), encoder.dtype)
            by_rank, control, data = encode_block(tokens)
            lengths = [len(x) // encoder.dtype.itemsize for x in pieces]
            row = {
                "part": [part], "start": [start], "doc_ids": [doc_ids], "lengths": [lengths],
                "ids": [by_rank.astype(np.int32)], "control": [control], "data": [data],
            }
            return pa.RecordBatch.from_pydict(row, schema=schema)

        for batch in batches:
            texts, ids = texts_of(batch), batch.column("doc_id").to_pylist()
            for at in range(0, len(texts), SLICE):
                for doc_id, tokens in zip(ids[at : at + SLICE], encoder.encode(texts[at : at + SLICE])):
                    doc_ids.append(doc_id)
                    pieces.append(tokens + end)
                    held += len(pieces[-1]) // encoder.dtype.itemsize
                    if held >= block_tokens:
                        yield close()
                        start, doc_ids, pieces, held = start + held, [], [], 0
        if pieces:
            yield close()

    schema = pa.schema(
        [
            ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int32())), ("ids", pa.list_(pa.int32())),
            ("control", pa.binary()), ("data", pa.binary()),
        ]
    )
    placed = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    coded = placed.sortWithinPartitions("doc_id").mapInArrow(blocks, BLOCK_SCHEMA)
    coded.write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``tokens``, its ids as little-endian unsigned 32-bit numbers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                tokens = decode_block(row["ids"], row["control"], row["data"], int(lengths.sum()))
                ends = np.cumsum(lengths)
                cut = [tokens[e - n : e].astype("<u4").tobytes() for e, n in zip(ends, lengths)]
                starts = row["start"] + ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(lengths), pa.array(cut, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "tokens"],
                )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    per_part = blocks.select(
        "part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n")
    )
    before, total = {}, 0
    for part, n in sorted(per_part.groupBy("part").agg(F.sum("n")).collect()):
        before[part], total = total, total + n
    moved = blocks.withColumn("start", F.col("start") + lookup(F.col("part"), before))
    return moved.mapInArrow(documents, "doc_id long, start long, n_tokens long, tokens binary")


def token_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and report each document's place."""
    folder = storage_dir(spark, "token-files")
    write_token_files(read_documents(spark, source_dir), folder, tokenizer_path(BYTE_BPE))
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )
