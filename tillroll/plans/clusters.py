"""Behavioural customer segments learned by k-means on recency, frequency and spend.

Frequency and spend are heavily right-skewed (a few wholesale buyers dwarf everyone else),
so both are log-scaled before the three features are standardized; without that the
clusters would only separate the largest spenders. Spark ML's k-means (k-means|| start,
distributed Lloyd iterations) fits on the per-customer table, which is materialized once
because every iteration reads it again. Cluster numbers are then relabelled 1..k by
descending mean spend, so segment 1 is always the most valuable group whatever the seed
or the order in which clusters were found.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import round_half_up
from tillroll.operators.model import Model
from tillroll.plans.customers import rfm_base
from tillroll.session import checkpoint


def kmeans_segments(base: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Label each ``(customer_id, recency_days, frequency, total_spend)`` row with a segment 1..k."""
    features = checkpoint(
        base.select(
            "customer_id",
            "recency_days",
            F.col("frequency").cast("bigint").alias("frequency"),
            "total_spend",
            F.col("recency_days").cast("double").alias("_r"),
            F.log1p(F.col("frequency").cast("double")).alias("_f"),
            F.log1p(F.greatest(F.col("total_spend").cast("double"), F.lit(0.0))).alias("_m"),
        )
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    assigned = pipeline.fit(features).transform(features)
    # One row per cluster (k rows): ordering them on one task is bounded by k.
    order = (
        assigned.groupBy("_cluster")
        .agg(F.avg(F.col("total_spend").cast("double")).alias("_mean_spend"))
        .withColumn("segment", F.row_number().over(Window.orderBy(F.desc("_mean_spend"), "_cluster")))
    )
    return assigned.join(F.broadcast(order.select("_cluster", "segment")), "_cluster").select(
        "customer_id",
        "segment",
        "recency_days",
        "frequency",
        round_half_up(F.col("total_spend")).alias("monetary"),
    )


def customer_kmeans_segments(m: Model, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means segments of registered buyers from their recency, order count and spend."""
    return kmeans_segments(rfm_base(m), k=k, seed=seed)
