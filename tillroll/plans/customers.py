"""Customer reports: value, segments, guests, RFM scores, cohorts and repeat purchases.

Everything starts from ``completed_orders`` (one row per completed order), so a customer
holding a large share of all lines contributes one row per order, and per-customer
aggregations combine map-side. Joins of orders to per-customer values run on
``customer_id`` with adaptive skew handling, never as windows over a customer's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_start, ntz_micros
from tillroll.functions.money import (
    mean_of_ratios,
    percent,
    ratio,
    round_half_up,
    rounded_quotient,
    to_units,
)
from tillroll.operators.model import Model, completed_orders
from tillroll.operators.model_sql import sql_money, sql_percent, sql_ratio, with_model
from tillroll.operators.ranking import global_positions
from tillroll.session import checkpoint

_DAY_MICROS = 86_400_000_000
_RATIO_PLACES = 9


def registered(col: str = "customer_id") -> F.Column:
    """A registered customer: neither the guest id 0 nor NULL."""
    return F.col(col).isNotNull() & (F.col(col) != 0)


def customer_value(m: Model) -> DataFrame:
    """Distinct completed orders and exact, unrounded completed spend per registered customer."""
    return (
        completed_orders(m)
        .filter(registered())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("revenue").alias("total_spend"))
        .select(
            "customer_id",
            F.col("n_orders").cast("bigint"),
            F.col("total_spend").cast("decimal(38,4)"),
        )
    )


def _segment_figures(m: Model) -> DataFrame:
    value = customer_value(m)
    seg = F.when(F.col("n_orders") == 1, F.lit("One-time")).otherwise(F.lit("Repeat"))
    per_customer_ratio = rounded_quotient(
        to_units(F.col("total_spend")), to_units(F.col("n_orders")), _RATIO_PLACES
    )
    return value.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spend").alias("spend"),
        F.sum(per_customer_ratio).alias("ratio_units"),
    )


def customer_segments(m: Model) -> DataFrame:
    """One-time versus repeat registered buyers: count, mean spend, mean order value, total spend.

    The order value is the mean over customers of each customer's spend per order (held to
    nine places before averaging), not segment revenue over segment orders.
    """
    return _segment_figures(m).select(
        "segment",
        F.col("customers").cast("bigint"),
        ratio(F.col("spend"), F.col("customers")).alias("avg_customer_revenue"),
        mean_of_ratios(F.col("ratio_units"), F.col("customers"), _RATIO_PLACES).alias("avg_order_value"),
        round_half_up(F.col("spend")).alias("segment_revenue"),
    )


def segment_shares(m: Model) -> DataFrame:
    """Each segment's share of registered customers and revenue, and its mean spend vs one-time buyers.

    The segment table has at most two rows, so the totals window over it is trivially small.
    """
    seg = _segment_figures(m)
    everything = Window.partitionBy()
    one_time = F.col("segment") == "One-time"
    with_totals = seg.select(
        "*",
        F.sum("customers").over(everything).alias("all_customers"),
        F.sum("spend").over(everything).alias("all_spend"),
        F.max(F.when(one_time, F.col("customers"))).over(everything).alias("one_customers"),
        F.max(F.when(one_time, F.col("spend"))).over(everything).alias("one_spend"),
    )
    # (spend / customers) / (one_spend / one_customers), cross-multiplied to stay exact.
    multiple = ratio(
        F.col("spend") * F.col("one_customers"), F.col("customers") * F.col("one_spend")
    )
    return with_totals.select(
        "segment",
        percent(F.col("customers"), F.col("all_customers")).alias("customer_pct"),
        percent(F.col("spend"), F.col("all_spend")).alias("revenue_pct"),
        multiple.alias("value_multiple"),
    )


def guest_vs_registered(m: Model) -> DataFrame:
    """Completed orders, revenue and order value of guest checkouts (id 0) versus everyone else."""
    seg = F.when(F.col("customer_id") == 0, F.lit("Guest Checkout")).otherwise(F.lit("Registered Customer"))
    return (
        completed_orders(m)
        .groupBy(seg.alias("seg"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("rev"))
        .select(
            "seg",
            F.col("orders").cast("bigint"),
            round_half_up(F.col("rev")).alias("revenue"),
            ratio(F.col("rev"), F.col("orders")).alias("aov"),
        )
    )


def top_customers(m: Model, n: int = 10) -> DataFrame:
    """The ``n`` registered customers with the highest exact completed spend (ties by id)."""
    top = customer_value(m).orderBy(F.col("total_spend").desc(), F.col("customer_id").asc()).limit(n)
    # ``top`` holds at most n rows, so numbering it in one window is bounded.
    w = Window.orderBy(F.col("total_spend").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "n_orders",
        round_half_up(F.col("total_spend")).alias("total_spend"),
    )


def eligible_orders(m: Model) -> DataFrame:
    """Completed orders with sales, a time, and a registered customer."""
    return completed_orders(m).filter(registered() & F.col("invoice_date").isNotNull())


def rfm_base(m: Model) -> DataFrame:
    """``(customer_id, recency_days, frequency, total_spend)`` per registered buyer with a dated order."""
    orders = completed_orders(m)
    reference = orders.agg(F.max("invoice_date").alias("ref")).scalar()
    last = orders.filter(registered()).groupBy("customer_id").agg(F.max("invoice_date").alias("last_order"))
    return (
        customer_value(m)
        .join(last, "customer_id")
        .filter(F.col("last_order").isNotNull())
        .select(
            "customer_id",
            F.floor((ntz_micros(reference) - ntz_micros(F.col("last_order"))) / F.lit(_DAY_MICROS))
            .cast("bigint")
            .alias("recency_days"),
            F.col("n_orders").alias("frequency"),
            F.col("total_spend"),
        )
    )


def customer_rfm_scores(m: Model) -> DataFrame:
    """Recency, frequency and monetary value of each registered buyer with 1-5 scores.

    A customer at position p (from 0) among all N customers, best first, scores
    ``5 - floor(5p / N)``. Positions come from ``global_positions``, a distributed numbering.
    """
    base = rfm_base(m)
    # One row per customer, read by the count and by three range-partitioned numberings:
    # materialize it once instead of recomputing it from the lines for each of them.
    base = checkpoint(base)
    n_customers = F.lit(base.count())

    def score(df: DataFrame, order, name: str) -> DataFrame:
        ranked = global_positions(df, order + [F.col("customer_id").asc()], position_name="_pos")
        value = F.lit(5) - F.call_function("div", F.lit(5) * (F.col("_pos") - 1), n_customers)
        return ranked.withColumn(name, value.cast("int")).drop("_pos")

    scored = score(base, [F.col("recency_days").asc()], "r_score")
    scored = score(scored, [F.col("frequency").desc()], "f_score")
    scored = score(scored, [F.col("total_spend").desc()], "m_score")
    return scored.select(
        "customer_id",
        "recency_days",
        F.col("frequency").cast("bigint"),
        round_half_up(F.col("total_spend")).alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
    )


def _first_month(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(F.min("invoice_date").alias("first_time"))


def customer_cohort_retention(m: Model) -> DataFrame:
    """Share of each first-purchase monthly cohort that buys again in each later month."""
    orders = eligible_orders(m)
    firsts = _first_month(orders).select("customer_id", month_start(F.col("first_time")).alias("cohort_start"))
    tagged = orders.join(firsts, "customer_id").select(
        "customer_id",
        "cohort_start",
        F.months_between(month_start(F.col("invoice_date")), F.col("cohort_start"))
        .cast("int")
        .alias("month_offset"),
    )
    active = tagged.groupBy("cohort_start", "month_offset").agg(
        F.count_distinct("customer_id").alias("active_customers")
    )
    sizes = firsts.groupBy("cohort_start").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(sizes, "cohort_start")
        .select(
            F.date_format("cohort_start", "yyyy-MM").alias("cohort"),
            "month_offset",
            F.col("cohort_size").cast("bigint"),
            F.col("active_customers").cast("bigint"),
            percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
        )
        .orderBy("cohort", "month_offset")
    )


def repeat_purchase_interval(m: Model) -> DataFrame:
    """Average days between completed orders for each registered customer with two or more."""
    per = (
        eligible_orders(m)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.min("invoice_date").alias("first_order"),
            F.max("invoice_date").alias("last_order"),
        )
        .filter(F.col("n_orders") >= 2)
    )
    span_days = (ntz_micros(F.col("last_order")) - ntz_micros(F.col("first_order"))).cast("double") / _DAY_MICROS
    return per.select(
        "customer_id",
        F.col("n_orders").cast("bigint"),
        "first_order",
        "last_order",
        (span_days / (F.col("n_orders") - 1)).cast("double").alias("avg_gap_days"),
    )


def new_vs_returning_monthly(m: Model) -> DataFrame:
    """Per month, completed revenue from first-time versus returning registered buyers."""
    orders = eligible_orders(m)
    firsts = _first_month(orders).select("customer_id", month_label(F.col("first_time")).alias("first_month"))
    tagged = orders.join(firsts, "customer_id").withColumn("year_month", month_label(F.col("invoice_date")))
    buyer = F.when(F.col("year_month") == F.col("first_month"), F.lit("new")).otherwise(F.lit("returning"))
    return (
        tagged.groupBy("year_month", buyer.alias("buyer_type"))
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("revenue").alias("rev"),
        )
        .select(
            "year_month",
            "buyer_type",
            F.col("customers").cast("bigint"),
            F.col("orders").cast("bigint"),
            round_half_up(F.col("rev")).alias("revenue"),
        )
        .orderBy("year_month", "buyer_type")
    )


def customer_country_conflicts(typed: DataFrame, m: Model) -> DataFrame:
    """Registered customers whose lines name two or more countries, with the country the model keeps."""
    per_country = (
        typed.filter(registered())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_customer = per_country.groupBy("customer_id").agg(
        F.count("country").alias("n_countries"), F.sum("n").alias("lines")
    )
    return (
        per_customer.filter(F.col("n_countries") >= 2)
        .join(m.customers.select("customer_id", F.col("country").alias("kept_country")), "customer_id", "left")
        .select(
            "customer_id",
            F.col("n_countries").cast("bigint"),
            F.col("lines").cast("bigint"),
            "kept_country",
        )
    )


def approx_monthly_distinct_customers(m: Model, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct registered buyers per month from mergeable HLL sketches.

    The sketch keeps exact coupon lists for small months and a 2^14-register HLL beyond
    that (about 0.8% standard error); per-month sketches can be stored and unioned later.
    """
    return (
        eligible_orders(m)
        .groupBy(month_label(F.col("invoice_date")).alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.hll_sketch_agg(F.col("customer_id"), lg_config_k).alias("sketch"),
        )
        .select(
            "year_month",
            F.col("orders").cast("bigint"),
            F.hll_sketch_estimate("sketch").cast("double").alias("approx_customers"),
        )
        .orderBy("year_month")
    )


def approx_order_value_quantiles(m: Model, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per month (rank error 1/accuracy)."""
    per = (
        completed_orders(m)
        .filter(F.col("invoice_date").isNotNull())
        .groupBy(month_label(F.col("invoice_date")).alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
    )
    return per.select(
        "year_month",
        F.col("orders").cast("bigint"),
        F.col("q")[0].cast("decimal(38,4)").alias("p50"),
        F.col("q")[1].cast("decimal(38,4)").alias("p90"),
        F.col("q")[2].cast("decimal(38,4)").alias("p99"),
    ).orderBy("year_month")


# ---- reference SQL (DuckDB) used by the tests ---------------------------------------------

_VALUE = f"""cust_value AS (
    SELECT customer_id, count(*) AS n_orders, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_spend,
        sum(rev_units) AS spend_units
    FROM order_sales WHERE customer_id IS NOT NULL AND customer_id <> 0 GROUP BY customer_id
),
seg AS (
    SELECT CASE WHEN n_orders = 1 THEN 'One-time' ELSE 'Repeat' END AS segment, count(*) AS customers,
        sum(total_spend) AS spend, sum(spend_units) AS spend_units,
        sum((2 * spend_units * {10**_RATIO_PLACES} + n_orders * 10000) // (2 * n_orders * 10000)
            * sign(spend_units)) AS ratio_units
    FROM cust_value GROUP BY 1
),
eligible AS (
    SELECT * FROM order_sales WHERE customer_id IS NOT NULL AND customer_id <> 0 AND invoice_date IS NOT NULL
),
firsts AS (SELECT customer_id, min(invoice_date) AS first_time FROM eligible GROUP BY customer_id)"""

CUSTOMER_VALUE_SQL = with_model("SELECT customer_id, n_orders, total_spend FROM cust_value", _VALUE)

CUSTOMER_SEGMENTS_SQL = with_model(
    f"""SELECT segment, customers, {sql_ratio("spend_units", "customers * 10000")} AS avg_customer_revenue,
    {sql_ratio("ratio_units", f"customers * {10**_RATIO_PLACES}")} AS avg_order_value,
    {sql_money("spend")} AS segment_revenue
FROM seg""",
    _VALUE,
)

SEGMENT_SHARES_SQL = with_model(
    f"""SELECT s.segment, {sql_percent("s.customers", "t.customers")} AS customer_pct,
    {sql_percent("s.spend_units", "t.spend_units")} AS revenue_pct,
    {sql_ratio("s.spend_units * o.customers", "s.customers * o.spend_units")} AS value_multiple
FROM seg s
CROSS JOIN (SELECT sum(customers) AS customers, sum(spend_units) AS spend_units FROM seg) t
LEFT JOIN (SELECT customers, spend_units FROM seg WHERE segment = 'One-time') o ON true""",
    _VALUE,
)

GUEST_VS_REGISTERED_SQL = with_model(
    f"""SELECT CASE WHEN customer_id = 0 THEN 'Guest Checkout' ELSE 'Registered Customer' END AS seg,
    count(*) AS orders, {sql_money("sum(revenue)")} AS revenue, {sql_ratio("sum(rev_units)", "count(*) * 10000")} AS aov
FROM order_sales GROUP BY 1"""
)

TOP_CUSTOMERS_SQL = with_model(
    f"""SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id) AS INTEGER) AS rank, customer_id, n_orders,
    {sql_money("total_spend")} AS total_spend
FROM cust_value ORDER BY total_spend DESC, customer_id LIMIT 10""",
    _VALUE,
)

CUSTOMER_RFM_SCORES_SQL = with_model(
    f"""SELECT customer_id, recency_days, frequency, monetary,
    CAST(5 - (5 * (row_number() OVER (ORDER BY recency_days ASC, customer_id) - 1)) // n AS INTEGER) AS r_score,
    CAST(5 - (5 * (row_number() OVER (ORDER BY frequency DESC, customer_id) - 1)) // n AS INTEGER) AS f_score,
    CAST(5 - (5 * (row_number() OVER (ORDER BY total_spend DESC, customer_id) - 1)) // n AS INTEGER) AS m_score
FROM (
    SELECT v.customer_id,
        CAST(floor(epoch_us((SELECT max(invoice_date) FROM order_sales) - l.last_order) / 86400000000.0) AS BIGINT)
            AS recency_days,
        v.n_orders AS frequency, {sql_money("v.total_spend")} AS monetary, v.total_spend,
        count(*) OVER () AS n
    FROM cust_value v JOIN (
        SELECT customer_id, max(invoice_date) AS last_order FROM order_sales GROUP BY customer_id
    ) l ON l.customer_id = v.customer_id
    WHERE l.last_order IS NOT NULL
)""",
    _VALUE,
)

CUSTOMER_COHORT_RETENTION_SQL = with_model(
    f"""SELECT strftime(f.first_time, '%Y-%m') AS cohort,
    CAST(datediff('month', date_trunc('month', f.first_time), date_trunc('month', e.invoice_date)) AS INTEGER)
        AS month_offset,
    any_value(c.cohort_size) AS cohort_size, count(DISTINCT e.customer_id) AS active_customers,
    {sql_percent("count(DISTINCT e.customer_id)", "any_value(c.cohort_size)")} AS retention_pct
FROM eligible e JOIN firsts f ON f.customer_id = e.customer_id
JOIN (SELECT strftime(first_time, '%Y-%m') AS cohort, count(*) AS cohort_size FROM firsts GROUP BY 1) c
    ON c.cohort = strftime(f.first_time, '%Y-%m')
GROUP BY 1, 2 ORDER BY 1, 2""",
    _VALUE,
)

REPEAT_PURCHASE_INTERVAL_SQL = with_model(
    """SELECT customer_id, count(*) AS n_orders, min(invoice_date) AS first_order, max(invoice_date) AS last_order,
    (epoch_us(max(invoice_date)) - epoch_us(min(invoice_date))) / 86400000000.0 / (count(*) - 1) AS avg_gap_days
FROM eligible GROUP BY customer_id HAVING count(*) >= 2""",
    _VALUE,
)

NEW_VS_RETURNING_MONTHLY_SQL = with_model(
    f"""SELECT strftime(e.invoice_date, '%Y-%m') AS year_month,
    CASE WHEN strftime(e.invoice_date, '%Y-%m') = strftime(f.first_time, '%Y-%m') THEN 'new' ELSE 'returning' END
        AS buyer_type,
    count(DISTINCT e.customer_id) AS customers, count(*) AS orders, {sql_money("sum(e.revenue)")} AS revenue
FROM eligible e JOIN firsts f ON f.customer_id = e.customer_id
GROUP BY 1, 2 ORDER BY 1, 2""",
    _VALUE,
)

CUSTOMER_COUNTRY_CONFLICTS_SQL = with_model(
    """SELECT t.customer_id, count(DISTINCT t.country) AS n_countries, count(*) AS lines, c.country AS kept_country
FROM typed t LEFT JOIN m_customers c ON c.customer_id = t.customer_id
WHERE t.customer_id IS NOT NULL AND t.customer_id <> 0
GROUP BY t.customer_id, c.country HAVING count(DISTINCT t.country) >= 2"""
)
