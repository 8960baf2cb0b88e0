"""Reading headed CSV files of the sales log by path, however large the single files are.

A quoted field may run over several lines, so a line end is not always a record's end, and a part
of a file cannot tell by itself whether it begins inside a quoted field. Files are therefore read in
two steps. The first one notes for every split of a file in which state it ends, for both states in
which it can begin; put in a row, these tell how each split really begins. The second one joins lines
to records, every split on its own. Only records that reach over the border of a split meet others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import stored
from tillroll.sources.extracts import good_fields, typed_fields, with_fields

# A field from a record's start or a comma on: in quotes, with inner quotes doubled, or plain.
_FIELD = r'(?:"(?:[^"]|"")*+"[^,]*+|(?!")[^,]*+)'
#: A line that begins outside quotes and ends inside a quoted field.
ENDS_INSIDE = re.compile(rf'(?:{_FIELD},)*+"(?:[^"]|"")*+')


def states(lines: pa.Array, inside: bool) -> np.ndarray:
    """For each line and the end: whether a quoted field is open there, if one is at first or not."""
    found, at = np.empty(len(lines) + 1, bool), 0
    for i in np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)):
        found[at : i + 1] = inside
        inside, at = ENDS_INSIDE.fullmatch(('"' if inside else "") + lines[int(i)].as_py()) is not None, i + 1
    found[at:] = inside
    return found


def split_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.Array]]:
    """The lines of each batch, cut where another file or split begins."""
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("file", "start")], 1)
        borders = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
        for a, b in zip(borders, borders[1:]):
            if b > a:
                yield tuple(keys[a].tolist()), batch.column("value").slice(a, b - a)


def ends_of_splits(lines: DataFrame) -> dict[tuple[int, int], tuple[bool, bool]]:
    """Whether each split begins and ends inside a quoted field; one row per split reaches the Spark driver."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ends = None, (False, True)
        for now, part in split_parts(batches):
            if key not in (None, now):
                yield row(key, ends)
            if key != now:
                key, ends = now, (False, True)
            ends = tuple(bool(states(part, x)[-1]) for x in ends)
        if key:
            yield row(key, ends)

    def row(key: tuple, ends: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"file": key[0], "start": key[1], "plain": ends[0], "quoted": ends[1]}])

    found = lines.mapInArrow(follow, "file long, start long, plain boolean, quoted boolean").collect()
    result, file, inside = {}, None, False
    for r in sorted(found):
        begins = inside and r.file == file
        file, inside = r.file, r.quoted if begins else r.plain
        result[r.file, r.start] = (begins, inside)
    return result


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the text of every record under ``path`` (a file or a folder), without the headers.

    The first line of each file is its header. A quoted field that is never closed makes the rest of
    the file one record.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    borders = ends_of_splits(lines)
    opened = {key for key, (begins, _) in borders.items() if begins}

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, earlier, inside = None, [], False, False
        for now, part in split_parts(batches):
            if key != now:
                if held:
                    yield rows(key, [earlier], ["\n".join(held)])
                key, held, earlier, inside = now, [], now in opened, now in opened
                part = part.slice(1) if now[1] == 0 else part
            open_ = states(part, inside)
            begins, inside = open_[:-1], bool(open_[-1])
            alone = ~begins & ~open_[1:]
            yield rows(now, [None] * int(alone.sum()), part.filter(pa.array(alone)))
            for i in np.flatnonzero(~alone):
                if not begins[i]:
                    held, earlier = [], False
                held.append(part[int(i)].as_py())
                if not open_[i + 1]:
                    yield rows(now, [True if earlier else None], ["\n".join(held)])
                    held, earlier = [], False
        if held:
            yield rows(key, [earlier], ["\n".join(held)])

    def rows(key: tuple, earlier: list, texts) -> pa.RecordBatch:
        n = len(earlier)
        return pa.RecordBatch.from_arrays(
            [pa.array([key[0]] * n, pa.int64()), pa.array([key[1]] * n, pa.int64()), pa.array(earlier, pa.bool_()), pa.array(texts, pa.string())],
            names=["file", "start", "earlier", "record"],
        )

    # earlier: null for a whole record, else whether the part continues one of an earlier split
    joined = lines.mapInArrow(join, "file long, start long, earlier boolean, record string")
    records = joined.where("earlier IS NULL").select("record")
    if any(ends for _, ends in borders.values()):
        order = Window.partitionBy("file").orderBy("start", F.desc("earlier"))
        parts = joined.where("earlier IS NOT NULL").withColumn("n", F.sum(F.when(F.col("earlier"), 0).otherwise(1)).over(order))
        pieces = F.array_sort(F.collect_list(F.struct("start", "record")))
        whole = parts.groupBy("file", "n").agg(F.array_join(pieces["record"], "\n").alias("record"))
        records = records.unionByName(whole.select("record"))
    return records.select(F.regexp_replace("record", "\r\\z", "").alias("record"))


def parsed_records(records: DataFrame) -> DataFrame:
    """``records`` with their eight fields as text (an empty field is NULL) and ``good``."""
    named = with_fields(records, "record")
    readable = F.col("qty_text").isNull() | F.col("qty_text").try_cast("bigint").isNotNull()
    return named.withColumn("good", F.coalesce(F.col("_whole") & good_fields() & readable, F.lit(False))).drop("_whole")


def stored_records(spark: SparkSession, path: str) -> DataFrame:
    """``parsed_records`` of the files at ``path``, stored, for callers that need both good and rejected ones.

    Only rejected records keep their text.
    """
    parsed = parsed_records(read_records(spark, path))
    return stored(parsed.withColumn("record", F.when(~F.col("good"), F.col("record"))), "csv_records")


def read_headed_csv(spark: SparkSession, path: str, parsed: DataFrame | None = None) -> DataFrame:
    """The typed rows of the headed CSV file or folder at ``path``, one per good record.

    Columns and types are those of the staged log without its arrival time. Nothing is inferred or
    trimmed, and only an empty field is NULL. See ``rejected_records`` for the others. ``parsed`` takes
    the ``stored_records`` of the path, which is then not read again.
    """
    parsed = parsed_records(read_records(spark, path)) if parsed is None else parsed
    return parsed.where("good").select(*typed_fields())


def rejected_records(spark: SparkSession, path: str, parsed: DataFrame | None = None) -> DataFrame:
    """``record`` and ``reason`` (``empty`` or ``malformed``) of the records that give no row.

    Those have other than eight fields, or a number that cannot be read. ``parsed`` is as in ``read_headed_csv``.
    """
    parsed = parsed_records(read_records(spark, path)) if parsed is None else parsed
    reason = F.when(F.col("record") == "", "empty").otherwise("malformed")
    return parsed.where("NOT good").select("record", reason.alias("reason"))
