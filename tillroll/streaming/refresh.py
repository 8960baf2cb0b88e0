"""Keep model dimensions current as log lines arrive, with Structured Streaming.

Every dimension is a two-level aggregation: mergeable partial aggregates per fine key
(product and description, customer and country, invoice and country), then a pick per
final key. Each micro-batch

1. types its lines and aggregates them into partials, appended to the partial store;
2. recomputes the final rows of the keys it touched from all their partials (a semi-join
   on the touched keys, so untouched keys are not read again), appended as a new version;
3. commits the batch through a ``BatchLedger``.

The current dimension is the newest version of every key. The result after the whole log
has arrived equals the batch model over all lines, whatever the batch sizes or order,
because partials merge associatively and the pick depends only on merged partials.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schema
from tillroll.config import DEFAULT_RULES, Rules
from tillroll.operators import model as M
from tillroll.sources.tables import type_lines
from tillroll.streaming.ledger import BatchLedger

#: Keys that a batch may touch for them to be sent to every executor.
KEYS_TO_BROADCAST = 100_000

#: Stored rows that one task sorts to find the newest version of each key.
ROWS_PER_TASK = 100_000

# Appended line ids hold the batch id above 40 bits for the line's number in its batch.
_LINE_ID_BITS = 40


@dataclass(frozen=True)
class Dimension:
    """How one dimension is aggregated: partial keys, final key and the three steps."""

    name: str
    key: str
    partial_key_of_final: str
    partials: Callable[[DataFrame, Rules], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    finalize: Callable[..., DataFrame]


PRODUCTS = Dimension(
    "products", "stock_code", "stock_code", M.product_partials, M.merge_product_partials, M.products_from_partials
)
CUSTOMERS = Dimension(
    "customers",
    "customer_id",
    "customer_id_key",
    M.customer_partials,
    M.merge_customer_partials,
    M.customers_from_partials,
)
ORDERS = Dimension(
    "orders", "invoice_no", "invoice_no", M.order_partials, M.merge_order_partials, M.orders_from_partials
)


def affected_partials(earlier: DataFrame, fresh: DataFrame, key: str) -> DataFrame:
    """``fresh``, the partials of one batch, with the ``earlier`` ones of the same keys; a NULL key is left out.

    A task holds keys of the batch and lets ``earlier`` pass by, so history is never sorted, however long.
    """
    few = fresh.count() <= KEYS_TO_BROADCAST
    touched = fresh.select(key).distinct().hint("broadcast" if few else "shuffle_hash")
    return earlier.join(touched, key, "left_semi").unionByName(fresh.where(F.col(key).isNotNull()))


def _with_line_ids(df: DataFrame, batch_id: int) -> DataFrame:
    """Unique ids across batches: the batch id in the high bits, the line's number below.

    The partitions take turns in the numbering (with three of them, the second one numbers its
    lines 1, 4, 7 and so on), so any number of partitions fits.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    number = row * F.lit(df.rdd.getNumPartitions()) + F.spark_partition_id()
    return df.select((F.lit(batch_id << _LINE_ID_BITS).cast("long") + number).alias("line_id"), "*")


class DimensionRefresh:
    """Incremental maintenance of one dimension below ``root``."""

    def __init__(self, spark: SparkSession, root: str, dim: Dimension, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dim = dim
        self.rules = rules
        self.ledger = BatchLedger(spark, self.root)
        empty = spark.createDataFrame([], schema.TYPED_LINES)
        self.partial_schema = dim.partials(empty, rules).schema
        self.row_schema = self._finalize(dim.partials(empty, rules)).schema

    def _finalize(self, partials: DataFrame) -> DataFrame:
        if self.dim is ORDERS:
            return self.dim.finalize(partials, self.rules)
        return self.dim.finalize(partials)

    def extra_outputs(self, typed: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        """Line tables appended alongside order headers."""
        if self.dim is not ORDERS:
            return {}
        lines = M.order_lines(typed, self.rules, with_id=False)
        return {
            "order_lines": _with_line_ids(lines, batch_id),
            "excluded_lines": M.excluded_lines(typed, self.rules),
        }

    def process_batch(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of raw log lines; a replay of a committed batch does nothing."""
        if self.ledger.is_committed(batch_id):
            return
        attempt = self.ledger.new_attempt(batch_id)
        typed = type_lines(raw_batch)
        earlier = self.ledger.read("partials", self.partial_schema).drop("batch_id")

        def update_dimension() -> None:
            written = self.ledger.write("partials", attempt, batch_id, self.dim.partials(typed, self.rules))
            fresh = self.spark.read.schema(self.partial_schema).parquet(written)
            affected = affected_partials(earlier, fresh, self.dim.partial_key_of_final)
            self.ledger.write("changes", attempt, batch_id, self._finalize(self.dim.merge(affected)))

        appends = [
            partial(self.ledger.write, table, attempt, batch_id, df)
            for table, df in self.extra_outputs(typed, batch_id).items()
        ]
        # the outputs do not need each other, so one is written while another plans or waits for its last tasks
        with ThreadPoolExecutor(1 + len(appends)) as pool:
            for output in [pool.submit(inheritable_thread_target(self.spark)(write)) for write in (update_dimension, *appends)]:
                output.result()
        self.ledger.commit(batch_id, attempt)

    def current(self) -> DataFrame:
        """The newest version of every key: the stored, up-to-date dimension.

        A batch writes a key once, so there is little to merge before the versions of a key meet. They
        are dealt out by key first, into tasks of bounded size, and sorted only there.
        """
        changes = self.ledger.read("changes", self.row_schema)
        cols = [c for c in self.row_schema.fieldNames()]
        tasks = max(1, math.ceil(changes.count() / ROWS_PER_TASK))
        latest = changes.repartition(tasks, self.dim.key).groupBy(self.dim.key).agg(
            F.max_by(F.struct(*cols), F.col("batch_id")).alias("row")
        )
        return latest.select("row.*")

    def appended(self, table: str, table_schema) -> DataFrame:
        return self.ledger.read(table, table_schema).drop("batch_id")

    def start(self, landing_dir: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
        """Stream Parquet log files from ``landing_dir`` into this dimension."""
        stream = (
            self.spark.readStream.schema(schema.RAW_LINES)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir)
        )
        writer = stream.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", f"{self.root}/_stream_checkpoint"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_available(self, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
        """Process every file now in ``landing_dir`` (resuming from the checkpoint); return the dimension."""
        query = self.start(landing_dir, files_per_batch, available_now=True)
        query.awaitTermination()
        return self.current()


def daily_revenue(order_facts: DataFrame) -> DataFrame:
    """Completed revenue and orders per invoice day from current order facts (undated left out)."""
    from tillroll.functions.money import round_half_up

    sold = order_facts.filter(
        (F.col("status_id") == 1) & (F.col("n_lines") > 0) & F.col("invoice_date").isNotNull()
    )
    return (
        sold.groupBy(F.to_date("invoice_date").alias("invoice_day"))
        .agg(F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("orders"))
        .select("invoice_day", round_half_up(F.col("rev")).alias("revenue"), F.col("orders").cast("bigint"))
        .orderBy("invoice_day")
    )
