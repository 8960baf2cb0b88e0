"""Market-basket analysis: product pairs bought together, and frequent itemsets of any size.

A basket is the set of distinct stock codes on one completed order's accepted lines. Pair
counting first drops codes below the threshold (a pair can be no more frequent than either
code), then meets baskets with themselves on the order number; a very wide order is cut into
blocks of codes, and each pair of blocks is a group of its own. Itemsets of every size come from
Spark's parallel FP-growth, which shards baskets by item group and mines each shard's
conditional tree independently. Both results are exact.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from tillroll.functions import classify as C
from tillroll.operators.model import Model
from tillroll.operators.model_sql import with_model
from tillroll.session import checkpoint, stored

#: Codes of an order that meet each other in one group of the pair join.
BLOCK = 256
#: Basket items whose pairs one task counts; it may hold as many pairs as these items form.
ITEMS_PER_TASK = 200_000


def baskets(m: Model) -> DataFrame:
    """Distinct ``(invoice_no, stock_code)`` of completed orders' accepted lines."""
    lines = m.order_lines.filter(~C.is_cancellation(F.col("invoice_no"), m.rules))
    return lines.select("invoice_no", "stock_code").distinct()


def _item_counts(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("orders"))


def _pair_blocks(basket_items: DataFrame) -> DataFrame:
    """Each code once for every pair of blocks of its order in which it meets other codes.

    An order's codes are dealt over blocks of about ``BLOCK`` codes; most orders have one.
    """
    width = F.count(F.lit(1)).over(Window.partitionBy("invoice_no"))
    return (
        basket_items.withColumn("blocks", F.ceil(width / F.lit(BLOCK)))
        .withColumn("block", F.expr("pmod(xxhash64(stock_code), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select("invoice_no", "stock_code", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )


def _pair_counts(basket_items: DataFrame, tasks: int | None = None) -> DataFrame:
    """How many orders hold each pair of codes; a wide order's pairs spread over many tasks, ``tasks`` in all if given."""
    placed = _pair_blocks(basket_items)
    if tasks:
        placed = placed.repartition(tasks, "invoice_no", "low", "high")
    a = placed.withColumnsRenamed({"stock_code": "code_a", "block": "block_a"})
    b = placed.withColumnsRenamed({"stock_code": "code_b", "block": "block_b"})
    # codes of the same block meet only where both blocks are that one
    once = (F.col("low") == F.col("high")) | (F.col("block_a") != F.col("block_b"))
    return (
        a.join(b, ["invoice_no", "low", "high"])
        .filter((F.col("code_a") < F.col("code_b")) & once)
        .groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
    )


def product_pair_affinity(m: Model, min_orders: int = 20) -> DataFrame:
    """Code pairs on at least ``min_orders`` completed baskets, with item counts and lift."""
    items = stored(baskets(m), "baskets")
    tasks = max(m.spark.sparkContext.defaultParallelism, math.ceil(items.count() / ITEMS_PER_TASK))
    n_baskets = items.agg(F.count_distinct("invoice_no").alias("n")).scalar()
    counts = _item_counts(items)
    frequent = counts.filter(F.col("orders") >= min_orders).select("stock_code")
    pruned = items.join(frequent, "stock_code", "left_semi")
    pairs = _pair_counts(pruned, tasks).filter(F.col("pair_orders") >= min_orders)
    ca = counts.select(F.col("stock_code").alias("code_a"), F.col("orders").alias("orders_a"))
    cb = counts.select(F.col("stock_code").alias("code_b"), F.col("orders").alias("orders_b"))
    return (
        pairs.join(ca, "code_a")
        .join(cb, "code_b")
        .select(
            "code_a",
            "code_b",
            F.col("pair_orders").cast("bigint"),
            F.col("orders_a").cast("bigint"),
            F.col("orders_b").cast("bigint"),
            (F.col("pair_orders").cast("double") * n_baskets / (F.col("orders_a").cast("double") * F.col("orders_b").cast("double")))
            .alias("lift"),
        )
    )


def support_threshold(min_support: float, n_baskets: int) -> int:
    """Smallest whole basket count that is at least ``min_support * n_baskets``, exactly."""
    return max(1, math.ceil(Decimal(str(min_support)) * n_baskets))


def _mined_itemsets(m: Model, min_support: float, min_orders: int) -> tuple[DataFrame, int]:
    """``items`` and ``freq`` of every code set in enough baskets, and the number of baskets.

    Counting runs on Spark's parallel FP-growth: baskets are sharded by item group, each
    shard grows its own conditional FP-tree, so no basket list, candidate list or tree ever
    lives in one place. The whole-count threshold is computed exactly and handed over as a
    fraction half a basket below it, so the library's own rounding lands on the same count.
    """
    items = baskets(m)
    per_basket = checkpoint(items.groupBy("invoice_no").agg(F.collect_list("stock_code").alias("items")))
    n_baskets = per_basket.count()
    threshold = max(support_threshold(min_support, n_baskets), min_orders)
    if threshold > n_baskets:
        return per_basket.select("items", F.lit(None).cast("bigint").alias("freq")).limit(0), n_baskets
    shards = max(per_basket.sparkSession.sparkContext.defaultParallelism,
                 int(per_basket.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    model = FPGrowth(
        itemsCol="items",
        minSupport=(threshold - 0.5) / n_baskets,
        minConfidence=1.0,
        numPartitions=shards,
    ).fit(per_basket)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint")), n_baskets


def frequent_itemsets(m: Model, min_support: float = 0.01) -> DataFrame:
    """Every code set contained in at least ``min_support`` of completed baskets, with its count."""
    return _mined_itemsets(m, min_support, 1)[0]


def basket_rules(m: Model, min_support: float = 0.01, min_orders: int = 20) -> DataFrame:
    """What else to offer: each code of each frequent set as the ``consequent`` of the others.

    A set counts when it lies in ``min_support`` of the completed baskets and in ``min_orders`` of
    them. ``confidence`` is the share of baskets with the ``antecedent`` that also hold the
    consequent, ``lift`` that share relative to all baskets. All parts of a frequent set are frequent,
    so both counts are found among the sets themselves, by joins on the set.
    """
    mined, n_baskets = _mined_itemsets(m, min_support, min_orders)
    sets = checkpoint(mined)
    rules = sets.filter(F.size("items") > 1).select("items", F.col("freq").alias("orders"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    counts = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("with_antecedent"))
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("with_consequent"))
    confidence = F.col("orders") / F.col("with_antecedent")
    return rules.join(counts, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "orders", confidence.alias("confidence"),
        (confidence * n_baskets / F.col("with_consequent")).alias("lift"),
    )


# ---- reference SQL (DuckDB) used by the tests ---------------------------------------------

PRODUCT_PAIR_AFFINITY_SQL = with_model(
    """SELECT p.code_a, p.code_b, p.pair_orders, ca.orders AS orders_a, cb.orders AS orders_b,
    CAST(p.pair_orders AS DOUBLE) * (SELECT count(DISTINCT invoice_no) FROM bsk) / (ca.orders * cb.orders) AS lift
FROM (
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS pair_orders
    FROM bsk a JOIN bsk b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
    GROUP BY 1, 2 HAVING count(*) >= 20
) p
JOIN (SELECT stock_code, count(*) AS orders FROM bsk GROUP BY 1) ca ON ca.stock_code = p.code_a
JOIN (SELECT stock_code, count(*) AS orders FROM bsk GROUP BY 1) cb ON cb.stock_code = p.code_b""",
    "bsk AS (SELECT DISTINCT invoice_no, stock_code FROM m_order_lines WHERE NOT is_cancel)",
)
