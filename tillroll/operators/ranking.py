"""Ranking building blocks: most-frequent value per key, top-n per group, global positions.

None of these puts a whole key group or the whole table into one task:

* ``pick_first`` ranks rows that were already aggregated per (key, value), so a hot key holds
  one row per distinct value, and Catalyst adds a partial group limit before the shuffle.
* ``global_positions`` numbers rows in a total order across the cluster: rows are
  range-partitioned on the order, each range is numbered locally, and the per-range counts
  (one row per partition) are turned into offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every ``keys`` group under ``order`` (ties must be broken in ``order``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def most_frequent(
    df: DataFrame, keys: Sequence[str], value: str, count_name: str = "n", nulls_win: bool = True
) -> DataFrame:
    """Most frequent ``value`` per ``keys`` by row count; ties go to the smallest value, NULL last.

    With ``nulls_win=False`` NULL values are ignored. Returns ``keys + [value, count_name]``.
    """
    src = df if nulls_win else df.filter(F.col(value).isNotNull())
    counts = src.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count_name))
    return pick_first(
        counts, keys, [F.col(count_name).desc(), F.col(value).asc_nulls_last()]
    )


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..n inside each group by ``order`` (no shared ranks); the limit runs map-side too."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    position_name: str = "position",
    running_sum_of: str | None = None,
    running_name: str = "running_sum",
    partitions: int | None = None,
) -> DataFrame:
    """Number every row 1..N in the total ``order`` and optionally add a running sum along it.

    ``order`` must be a total order (end it with a unique key). The data is range-partitioned
    on the order and checkpointed, so both the local numbering and the per-range offsets read
    the same materialized ranges even if a task is retried.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpoint(df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id()))

    local_w = Window.partitionBy("_part").orderBy(*order)
    local = ranged.withColumn("_local_pos", F.row_number().over(local_w))
    aggs = [F.count(F.lit(1)).alias("_part_rows")]
    if running_sum_of is not None:
        upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = local.withColumn("_local_sum", F.sum(running_sum_of).over(upto))
        aggs.append(F.sum(running_sum_of).alias("_part_sum"))

    # One row per range partition: a bounded table, ordered on a single task by design.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(*aggs).withColumn(
        "_rows_before", F.coalesce(F.sum("_part_rows").over(before), F.lit(0))
    )
    if running_sum_of is not None:
        offsets = offsets.withColumn("_sum_before", F.sum("_part_sum").over(before))

    out = local.join(F.broadcast(offsets), "_part").withColumn(
        position_name, F.col("_rows_before") + F.col("_local_pos")
    )
    if running_sum_of is not None:
        out = out.withColumn(
            running_name,
            F.when(F.col("_sum_before").isNull(), F.col("_local_sum")).otherwise(
                F.col("_sum_before") + F.col("_local_sum")
            ),
        )
    return out.drop("_part", "_local_pos", "_local_sum", "_part_rows", "_part_sum", "_rows_before", "_sum_before")
