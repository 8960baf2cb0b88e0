"""Packing along a space-filling curve: similar documents share training sequences.

Each document's token ids are hashed to fixed random directions and averaged, which projects it
to three dimensions. The position of that point on a Hilbert curve is its sort key; documents
next to each other on the curve are packed into the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import U64, mix, read_documents, stored, texts_of, use_only
from tillroll.llm.tokens import BYTE_BPE, SLICE, piece_encoder, tokenizer_path

DIMENSIONS = 3
BITS = 16

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def directions(size: int) -> np.ndarray:
    """A fixed random direction for each token id, from the hash of the id."""
    keys = np.arange(size * DIMENSIONS, dtype=U64).reshape(size, DIMENSIONS)
    return (mix(keys + U64(1)) >> U64(40)).astype(np.float64) / (1 << 23) - 1


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Rank of each integer point (rows of coordinates below 2**bits) along the Hilbert curve.

    The coordinates are turned into the curve's transposed index by exchanging or inverting
    their low bits from the top bit down, then Gray-coded and interleaved.
    """
    x = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            up = (x[i] >> level & 1).astype(bool)
            swap = np.where(up, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(up, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip = np.where(x[-1] >> level & 1, flip ^ ((1 << level) - 1), flip)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            key = key << 1 | ((c ^ flip) >> level & 1)
    return key


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, the ids of the text and the end id (``tokens``), and the document's point."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer, True)
        table = directions(encoder.tokenizer.get_vocab_size())
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                tokens = [x + end for x in encoder.encode(texts_of(part))]
                points = [table[np.frombuffer(x, encoder.dtype)].mean(0) for x in tokens]
                columns = [pa.array(x) for x in np.array(points).T]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(tokens, pa.binary()), *columns],
                    names=["doc_id", "tokens", *names],
                )

    names = [f"p{i}" for i in range(DIMENSIONS)]
    schema = "doc_id long, tokens binary, " + ", ".join(f"{x} double" for x in names)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def along_curve(points: DataFrame) -> DataFrame:
    """Add ``curve``, each row's Hilbert key, after scaling every dimension to its own spread."""
    names = [f"p{i}" for i in range(DIMENSIONS)]
    spread = points.agg(*(f(x) for x in names for f in (F.avg, F.stddev_pop))).first()
    middle, width = np.array([x or 0 for x in spread]).reshape(-1, 2).T

    @F.pandas_udf("long")
    def key(*columns: pd.Series) -> pd.Series:
        scaled = (np.stack(columns, 1) - middle) / np.where(width > 0, width, 1)
        cells = np.clip((scaled + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1)
        return pd.Series(hilbert_key(cells.astype(np.int64)))

    return points.withColumn("curve", key(*names)).drop(*names)


def cut_lengths(rest: int) -> list[int]:
    """A remainder as powers of two, largest first: such sequences need no padding."""
    return [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``; null text is empty) into sequences of ``length`` ids.

    One row per piece: the document, the ids of it before the piece (``start``), the piece's
    ``length`` and ``ids`` (little-endian unsigned 32-bit), the document's tokens, and where the
    piece lies (``sequence_id``, ``offset``). Every document ends with ``end_id``; it is cut
    where a sequence is full. Each range of the curve fills its sequences on its own; what
    remains at its end becomes a few shorter sequences whose lengths are powers of two, so
    nothing is padded. Repeated rows are packed as often as they occur.
    """
    coded = stored(tokenized(docs, tokenizer, end_id), "packing-tokens", compression="zstd")
    width = "<u2" if piece_encoder(tokenizer, True).dtype.itemsize == 2 else "<u4"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_only()
        sequence = TaskContext.get().partitionId() << 33
        filled, open_pieces = 0, []

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*pieces), [pa.int64()] * 6 + [pa.binary()])],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        # small slices, since every piece is held as a copy until its slice is done
        for part in (batch.slice(first, SLICE) for batch in batches for first in range(0, batch.num_rows, SLICE)):
            done = []
            for doc_id, raw in zip(part.column("doc_id").to_pylist(), part.column("tokens").to_pylist()):
                ids = np.frombuffer(raw, width).astype("<u4")
                at = 0
                while at < len(ids):
                    n = min(length - filled, len(ids) - at)
                    open_pieces.append((doc_id, at, n, len(ids), sequence, filled, ids[at : at + n].tobytes()))
                    at, filled = at + n, filled + n
                    if filled == length:
                        done += open_pieces
                        sequence, filled, open_pieces = sequence + 1, 0, []
            if done:
                yield rows(done)
        if open_pieces:
            yield rows(recut(open_pieces, cut_lengths(filled), sequence))

    placed = along_curve(coded).repartitionByRange("curve", "doc_id")
    ordered = placed.sortWithinPartitions("curve", "doc_id").select("doc_id", "tokens")
    return ordered.mapInArrow(pack, PIECE_SCHEMA)


def recut(pieces: list[tuple], lengths: list[int], sequence: int) -> list[tuple]:
    """Deal the pieces of one unfinished sequence to sequences of exactly these lengths."""
    out, lengths, filled = [], list(lengths), 0
    for doc_id, start, n, total, _, _, ids in pieces:
        at = 0
        while at < n:
            take = min(n - at, lengths[0] - filled)
            out.append((doc_id, start + at, take, total, sequence, filled, ids[4 * at : 4 * (at + take)]))
            at, filled = at + take, filled + take
            if filled == lengths[0]:
                lengths.pop(0)
                sequence, filled = sequence + 1, 0
    return out


def packing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents and report every piece with a checksum of its ids."""
    return packed_pieces(read_documents(spark, source_dir))


def packed_pieces(docs: DataFrame) -> DataFrame:
    return pack_documents(docs, tokenizer_path(BYTE_BPE)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
