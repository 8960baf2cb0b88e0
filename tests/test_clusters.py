"""k-means customer segments: recovery of planted groups, coverage and reproducibility."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import types as T

from tillroll.jobs import model_from_source
from tillroll.plans import clusters
from tillroll.plans.customers import rfm_base

SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency_days", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("total_spend", T.DecimalType(38, 4)),
    ]
)


def test_planted_groups_are_recovered_and_ranked_by_spend(spark):
    # Made-up customers in three well-separated behaviour groups, plus odd rows:
    # a zero spend and a negative spend (net refunds) in the low group.
    groups = {
        "lapsed_small": (300, 1, Decimal("20")),
        "regular_mid": (30, 8, Decimal("900")),
        "loyal_large": (2, 60, Decimal("40000")),
    }
    rows, truth = [], {}
    cid = 0
    for name, (rec, freq, spend) in groups.items():
        for j in range(12):
            cid += 1
            rows.append((cid, rec + j % 3, freq + j % 2, spend + j))
            truth[cid] = name
    rows += [(1001, 310, 1, Decimal("0")), (1002, 305, 1, Decimal("-5"))]
    truth.update({1001: "lapsed_small", 1002: "lapsed_small"})
    got = clusters.kmeans_segments(spark.createDataFrame(rows, SCHEMA), k=3, seed=1).collect()

    by_group = defaultdict(set)
    for r in got:
        by_group[truth[r["customer_id"]]].add(r["segment"])
    assert all(len(v) == 1 for v in by_group.values())
    assert by_group["loyal_large"] == {1}
    assert by_group["regular_mid"] == {2}
    assert by_group["lapsed_small"] == {3}
    assert len(got) == len(rows)


def test_every_buyer_gets_one_segment_and_runs_repeat(spark, odd):
    m = model_from_source(spark, odd)
    expected = {r["customer_id"] for r in rfm_base(m).collect()}
    first = {r["customer_id"]: r["segment"] for r in clusters.customer_kmeans_segments(m, k=3).collect()}
    again = {r["customer_id"]: r["segment"] for r in clusters.customer_kmeans_segments(m, k=3).collect()}
    assert set(first) == expected
    assert set(first.values()) <= {1, 2, 3}
    assert first == again
