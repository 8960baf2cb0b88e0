"""Encoding long texts in parallel by tree concatenation.

A long text is cut into parts of equal length, wherever the cuts fall, and the parts are
encoded on different tasks. Neighbouring parts are then joined in pairs, level by level: a
window around each join is encoded again and grows until it agrees with the left part on one
side and with the right part on the other. Token borders where a token on each side of the join
agrees are borders of the whole text's encoding too, because byte-pair merges are settled
between neighbouring tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_documents, texts_of
from tillroll.llm.tokens import WORD_BPE, PieceEncoder, piece_encoder, tokenizer_path

#: Characters of the first window on each side of a join, and tokens that must agree there.
WINDOW, AGREE = 64, 3
#: Pieces without a space longer than this get token borders inside them.
LONG_PIECE = 256


@dataclass
class Encoded:
    """Ids of a stretch of text, and the token borders known in it: (character, token) pairs."""

    ids: np.ndarray
    chars: np.ndarray
    tokens: np.ndarray


def encode_with_borders(encoder: PieceEncoder, text: str) -> Encoded:
    """Encode ``text``; borders lie at its spaces and, inside long pieces, between tokens."""
    ids, chars, tokens, at, count = [], [], [], 0, 0
    pieces = text.split(" ")
    short = [p for p in pieces if len(p) <= LONG_PIECE]
    known = dict(zip(short, encoder.encode(short)))
    for piece in pieces:
        chars.append([at])
        tokens.append([count])
        if piece in known:
            found = np.frombuffer(known[piece], encoder.dtype)
        else:
            whole = encoder.tokenizer.encode(piece, add_special_tokens=False)
            found = np.array(whole.ids, encoder.dtype)
            spans = np.array(whole.offsets).reshape(-1, 2)
            clean = np.flatnonzero(spans[1:, 0] >= spans[:-1, 1]) + 1
            chars.append(at + spans[clean, 0])
            tokens.append(count + clean)
        ids.append(found)
        at, count = at + len(piece) + 1, count + len(found)
    chars.append([len(text)])
    tokens.append([count])
    return Encoded(np.concatenate(ids), np.concatenate(chars).astype(np.int64), np.concatenate(tokens).astype(np.int64))


def agreement(outer: Encoded, shift: int, inner: Encoded, start: int, last: bool) -> tuple[int, int] | None:
    """Where two encodings of the same text agree: the border's token index in each of them.

    ``shift`` and ``start`` are the characters before ``outer`` and ``inner``. Wanted is the
    first border with ``AGREE`` equal tokens before it, or with ``last`` the last border with
    as many equal tokens after it.
    """
    _, i, j = np.intersect1d(outer.chars + shift, inner.chars + start, return_indices=True)
    pairs = list(zip(outer.tokens[i].tolist(), inner.tokens[j].tolist()))
    for a, b in reversed(pairs) if last else pairs:
        x, y = (outer.ids[a : a + AGREE], inner.ids[b : b + AGREE]) if last else (
            outer.ids[max(0, a - AGREE) : a], inner.ids[max(0, b - AGREE) : b])
        if len(x) == len(y) == AGREE and (x == y).all():
            return a, b
    return None


def join(encoder: PieceEncoder, text: str, left: Encoded, right: Encoded, start: int, cut: int) -> Encoded:
    """The encoding of ``text[start:end]`` from those of its two halves, which meet at ``cut``."""
    end, reach = cut + int(right.chars[-1]), WINDOW
    while True:
        a, b = max(start, cut - reach), min(end, cut + reach)
        middle = encode_with_borders(encoder, text[a:b])
        first = (0, 0) if a == start else agreement(left, start, middle, a, last=False)
        final = (len(right.ids), len(middle.ids)) if b == end else agreement(right, cut, middle, a, last=True)
        if first and final and first[1] <= final[1]:
            break
        reach *= 2
    ids = np.concatenate([left.ids[: first[0]], middle.ids[first[1] : final[1]], right.ids[final[0] :]])
    parts = (
        (left, start, 0, left.tokens <= first[0], left.chars + start <= cut),
        (middle, a, first[0] - first[1], (middle.tokens >= first[1]) & (middle.tokens <= final[1]), True),
        (right, cut, first[0] - first[1] + final[1] - final[0], right.tokens >= final[0], True),
    )
    chars = np.concatenate([p.chars[m & ok] + at - start for p, at, _, m, ok in parts])
    tokens = np.concatenate([p.tokens[m & ok] + move for p, _, move, m, ok in parts])
    chars, keep = np.unique(chars, return_index=True)
    return Encoded(ids, chars, tokens[keep])


def join_all(encoder: PieceEncoder, text: str, parts: list[Encoded]) -> np.ndarray:
    """Join neighbouring parts in pairs until one is left; its ids."""
    starts = np.concatenate([[0], np.cumsum([int(p.chars[-1]) for p in parts])]).tolist()
    level = [(s, p) for s, p in zip(starts, parts)]
    while len(level) > 1:
        pairs = [level[i : i + 2] for i in range(0, len(level), 2)]
        level = [
            (p[0][0], join(encoder, text, p[0][1], p[1][1], p[0][0], p[1][0])) if len(p) == 2 else p[0]
            for p in pairs
        ]
    return level[0][1].ids


ENCODED_SCHEMA = "doc_id long, ids binary, decoded string"


def encode_documents(docs: DataFrame, tokenizer: str, part_chars: int = 32_768) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and decode the ids again.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit) and ``decoded``, one row per
    input row; null text counts as empty. ``tokenizer`` must drop white space. Texts longer than
    ``part_chars`` are encoded in parts that Spark deals to all tasks.
    """

    def output(doc_ids: list, ids: list[np.ndarray], encoder: PieceEncoder) -> pa.RecordBatch:
        decoded = [encoder.tokenizer.decode(x.tolist(), skip_special_tokens=False) for x in ids]
        raw = [x.astype("<u4").tobytes() for x in ids]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(raw, pa.binary()), pa.array(decoded, pa.string())],
            names=["doc_id", "ids", "decoded"],
        )

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer, False)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [np.frombuffer(x, encoder.dtype) for x in encoder.encode(texts_of(part))]
                yield output(part.column("doc_id").to_pylist(), ids, encoder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = row["text"]
                parts = [text[i : i + part_chars] for i in range(0, len(text), part_chars)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[k]] * len(parts), pa.int64()) for k in ("row", "doc_id")]
                    + [pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.string())],
                    names=["row", "doc_id", "part", "text"],
                )

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer, False)
        for batch in batches:
            for row in batch.to_pylist():
                found = encode_with_borders(encoder, row["text"])
                # borders far from both ends are never looked at
                near = np.minimum(found.chars, len(row["text"]) - found.chars) < part_chars // 8
                yield pa.RecordBatch.from_pylist(
                    [row | {"ids": found.ids.tobytes(), "chars": found.chars[near].astype("<i4").tobytes(),
                            "tokens": found.tokens[near].astype("<i4").tobytes()}],
                    schema=parts_schema,
                )

    def join_parts(group: pd.DataFrame) -> pd.DataFrame:
        encoder = piece_encoder(tokenizer, False)
        group = group.sort_values("part")
        parts = [
            Encoded(np.frombuffer(i, encoder.dtype), np.frombuffer(c, "<i4").astype(np.int64), np.frombuffer(t, "<i4").astype(np.int64))
            for i, c, t in zip(group["ids"], group["chars"], group["tokens"])
        ]
        ids = join_all(encoder, "".join(group["text"]), parts)
        return output([group["doc_id"].iloc[0]], [ids], encoder).to_pandas()

    parts_schema = pa.schema(
        [("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
         ("ids", pa.binary()), ("chars", pa.binary()), ("tokens", pa.binary())]
    )
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > part_chars
    parts = (
        docs.withColumn("row", F.monotonically_increasing_id())
        .where(is_long)
        .mapInArrow(cut, "row long, doc_id long, part int, text string")
        .repartition("row", "part")
        .mapInArrow(encode_parts, "row long, doc_id long, part int, text string, ids binary, chars binary, tokens binary")
    )
    joined = parts.groupBy("row").applyInPandas(join_parts, ENCODED_SCHEMA)
    return docs.where(~is_long).mapInArrow(whole, ENCODED_SCHEMA).unionByName(joined)


def encoding_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document; report its token count and both results' SHA-256."""
    found = encode_documents(read_documents(spark, source_dir), tokenizer_path(WORD_BPE))
    return found.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
