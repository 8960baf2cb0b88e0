"""Sharding by balanced label propagation: documents of equal text move together, and the shards stay even.

Shards differ by one document at most. Large groups are placed first, largest first, each in the
fullest shard that still has room for all of it. The members of small groups start in any shard and
then move, round by round, to the shard that holds most of their group, as far as the room there
allows. The few groups that find no room in this way are dealt in a row to the room that is left, and
cut between groups. Documents without a copy come last and fill every shard up.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import ranked, read_documents, stored

#: Groups above this part of a shard are placed one by one; there are at most ``PART`` of them a shard.
PART = 100
#: Groups ask for a place in so many portions, which a shard takes in or turns down as a whole.
PORTIONS = 64
#: Propagation ends after this many rounds, or once no group moves.
ROUNDS = 8


def place(n: int, room: np.ndarray) -> list[tuple[int, int]]:
    """Shards and counts for a group of ``n``, taken off ``room``; one shard if any has room for all."""
    parts = []
    while n:
        fitting = np.flatnonzero(room >= n)
        shard = int(fitting[room[fitting].argmin()] if len(fitting) else room.argmax())
        count = min(n, int(room[shard]))
        room[shard] -= count
        n -= count
        parts.append((shard, count))
    return parts


def cut_between_groups(rows: DataFrame, start: int, end: int, room: np.ndarray) -> list[tuple[int, int]]:
    """Deal the positions from ``start`` to ``end`` to all shards by their room, which shrinks.

    A cut that falls into a group moves to the group's end or start, if the room allows it.
    """
    total = int(room.sum())
    cuts = [start + (end - start) * int(x) // max(total, 1) for x in accumulate(room)][:-1]
    links = [r["link"] for r in rows.where(F.col("position").isin(cuts)).select("link").distinct().collect()]
    spans = rows.where(F.col("link").isin(links)).groupBy("link").agg(F.min("position"), F.max("position") + 1).collect()
    parts, at, later = [], start, total
    for shard, cut in enumerate([*cuts, end]):
        later -= int(room[shard])
        low, high = max(at, end - later), min(end, at + int(room[shard]))
        around = next(((last, first) for _, first, last in spans if first < cut < last), (cut,))
        cut = next((x for x in around if low <= x <= high), min(max(cut, low), high))
        parts.append((shard, cut - at))
        room[shard] -= cut - at
        at = cut
    return parts


def admitted(moves: np.ndarray, load: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many portions each shard takes in, so that none outgrows its room.

    ``moves[i, j, k]`` rows of portion ``k`` ask to go from shard ``i`` to ``j``. What leaves a shard
    makes room there, so all moves are allowed at first, and shards that would overflow turn down
    one portion after the other.
    """
    portion = np.arange(moves.shape[2])
    taken = np.full(len(room), len(portion))
    while True:
        flow = (moves * (portion < taken[:, None])).sum(axis=2)
        full = (load + flow.sum(axis=0) - flow.sum(axis=1) > room) & (taken > 0)
        if not full.any():
            return taken
        taken -= full


def chosen(values: np.ndarray, shard: str):
    """The number that ``values`` has for the shard in the column ``shard``."""
    return F.element_at(F.array(*map(F.lit, values.tolist())), F.col(shard) + 1)


def propagate(members: DataFrame, room: np.ndarray) -> DataFrame:
    """``link`` and ``shard`` of the groups that came together, never more rows than a shard's ``room``.

    ``members`` has one row (``link``, ``row``) per document. Members of a group in the same shard
    move alike, so the labels are kept as one count per group and shard.
    """
    shards, borders = len(room), np.cumsum(room)
    spot = F.pmod(F.xxhash64("row"), F.lit(max(int(borders[-1]), 1)))
    start = F.size(F.filter(F.array(*map(F.lit, borders[:-1].tolist())), lambda border: border <= spot))
    labels = stored(members.groupBy("link", start.alias("shard")).agg(F.count("*").alias("n")), "shard-labels")
    for turn in range(ROUNDS):
        # ties are broken anew each time, so that a group turned down by one shard asks another
        liked = F.struct("n", F.xxhash64("link", "shard", F.lit(turn)), "shard")
        target = labels.groupBy("link").agg(F.max(liked)["shard"].alias("to"))
        portion = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(PORTIONS)).cast("int")
        asking = labels.join(target, "link").withColumn("portion", portion)
        moves, load = np.zeros((shards, shards, PORTIONS), np.int64), np.zeros(shards, np.int64)
        # at most shards * shards * PORTIONS sums
        for origin, to, k, n in asking.groupBy("shard", "to", F.when(F.col("shard") != F.col("to"), F.col("portion"))).agg(F.sum("n")).collect():
            load[origin] += n
            if k is not None:
                moves[origin, to, k] = n
        taken = admitted(moves, load, room)
        if not (moves * (np.arange(PORTIONS) < taken[:, None])).any():
            break
        label = F.when(F.col("portion") < chosen(taken, "to"), F.col("to")).otherwise(F.col("shard"))
        labels = stored(asking.groupBy("link", label.alias("shard")).agg(F.sum("n").alias("n")), "shard-labels")

    whole = labels.groupBy("link").agg(F.count("*").alias("places"), F.first("shard").alias("shard"), F.sum("n").alias("n"))
    whole = whole.where("places = 1").withColumn("portion", F.pmod(F.xxhash64("link"), F.lit(PORTIONS)).cast("int"))
    sizes = np.zeros((shards, PORTIONS), np.int64)
    for shard, k, n in whole.groupBy("shard", "portion").agg(F.sum("n")).collect():
        sizes[shard, k] = n
    # a shard can start with more rows than it has room for
    fitting = (np.cumsum(sizes, axis=1) <= room[:, None]).sum(axis=1)
    return whole.where(F.col("portion") < chosen(fitting, "shard")).select("link", "shard")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal ``docs`` (``doc_id``, ``text``) to ``shards`` whose row counts differ by one at most.

    Returns ``doc_id``, ``size`` (bytes of the text plus 16), ``text_crc32``, ``shard`` and
    ``slot``, the gapless place in the shard. Null text counts as empty for the checksum and
    size; rows without a ``doc_id`` and repeated rows are dealt like all others. A group of equal
    texts that is larger than a shard fills whole shards and a part of one more. Other groups are
    split only where the documents without a copy are too few to even out the shards.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    facts = stored(
        docs.select(
            "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("link"), F.monotonically_increasing_id().alias("row"),
        ),
        "document-facts",
    )
    total = facts.count()
    room = np.diff(np.arange(shards + 1) * total // shards)
    groups = stored(facts.groupBy("link").agg(F.count("*").alias("n")).where("n > 1"), "text-groups")
    is_large = F.col("n") > max(1, total // (shards * PART))
    large = dict(map(tuple, groups.where(is_large).collect()))
    # large groups are found by a broadcast, so that none of them meets in one task
    marked = facts.join(F.broadcast(groups.where(is_large).select("link", F.lit(0).alias("large"))), "link", "left")
    placed = {link: place(n, room) for link, n in sorted(large.items(), key=lambda x: (-x[1], x[0]))}
    parts = [part for link in sorted(placed) for part in placed[link]]

    small = groups.where(~is_large).select("link")
    settled = propagate(facts.join(small, "link").select("link", "row"), room)
    small = small.join(settled, "link", "left").select("link", F.col("shard").alias("home"), F.lit(True).alias("small"))
    kind = F.when(F.col("home").isNotNull(), 1).when(F.col("small"), 2).otherwise(3)
    others = marked.where("large IS NULL").join(small, "link", "left").withColumn("kind", kind).drop("small")
    first = marked.where("large = 0").select("*", F.lit(None).cast("int").alias("home"), F.lit(0).alias("kind"))
    rows = ranked(first.unionByName(others), "kind", "home", "link", "row")

    counts = {(r["kind"], r["home"]): r["count"] for r in rows.groupBy("kind", "home").count().collect()}
    at_home = np.array([counts.get((1, shard), 0) for shard in range(shards)])
    parts += enumerate(at_home.tolist())
    room -= at_home
    start = sum(large.values()) + int(at_home.sum())
    end = start + counts.get((2, None), 0)
    if end > start:
        parts += cut_between_groups(rows.where("kind = 2"), start, end, room)
    parts += enumerate(room.tolist())
    # part i holds the positions from starts[i] on; its first slot follows the shard's earlier parts
    shard_of, counts = np.array(parts, np.int64).T
    starts, used, first_slot = np.cumsum(counts) - counts, [0] * shards, []
    for shard, count in parts:
        first_slot.append(used[shard])
        used[shard] += count
    first_slot = np.array(first_slot, np.int64)

    @F.pandas_udf("shard int, slot long")
    def dealt(position: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(starts, position, side="right") - 1
        return pd.DataFrame({"shard": shard_of[part].astype(np.int32), "slot": first_slot[part] + position - starts[part]})

    return rows.withColumn("to", dealt("position")).select("doc_id", "size", "text_crc32", "to.shard", "to.slot")


def shard_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, equal texts together."""
    return shard_documents(read_documents(spark, source_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
