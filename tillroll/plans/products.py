"""Product performance: best and worst sellers, quarterly revenue of top codes, Pareto classes.

Per-code sales need no order header: an accepted line's status follows from its invoice
prefix, so ``product_sales`` aggregates accepted lines directly with a map-side combine.
Only the period reports join lines to headers, and they filter lines first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import classify as C
from tillroll.functions.dates import month_label, quarter_label
from tillroll.functions.money import percent, ratio, round_half_up
from tillroll.operators.model import Model, sales, tasks_for_lines
from tillroll.operators.model_sql import sql_money, sql_percent, sql_ratio, units, with_model
from tillroll.operators.ranking import global_positions

PRODUCT_COLUMNS = ("description", "stock_code", "total_revenue", "total_units", "orders")


def completed_lines(m: Model) -> DataFrame:
    """Accepted lines of completed invoices (no header join needed: the prefix gives the status)."""
    return m.order_lines.filter(~C.is_cancellation(F.col("invoice_no"), m.rules))


def product_sales(lines: DataFrame) -> DataFrame:
    """Per stock code: exact revenue, units and distinct orders."""
    return lines.groupBy("stock_code").agg(
        F.sum("line_revenue").alias("revenue_exact"),
        F.sum("quantity").alias("total_units"),
        F.count_distinct("invoice_no").alias("orders"),
    )


def _ranked_products(per_code: DataFrame, m: Model, n: int, ascending: bool) -> DataFrame:
    described = per_code.join(m.products.select("stock_code", "description"), "stock_code")
    rounded = round_half_up(F.col("revenue_exact"))
    order = rounded.asc() if ascending else rounded.desc()
    return (
        described.select(
            "description",
            "stock_code",
            rounded.alias("total_revenue"),
            F.col("total_units").cast("bigint").alias("total_units"),
            F.col("orders").cast("bigint").alias("orders"),
        )
        .orderBy(order, F.col("stock_code").asc())
        .limit(n)
    )


def top_products(m: Model, n: int = 10, ascending: bool = False) -> DataFrame:
    """The ``n`` described codes with the highest (or lowest) rounded completed revenue."""
    return _ranked_products(product_sales(completed_lines(m)), m, n, ascending)


def bottom_products(m: Model, n: int = 10) -> DataFrame:
    """The ``n`` described codes with the lowest rounded completed revenue."""
    return top_products(m, n, ascending=True)


def top_codes(m: Model, n: int) -> DataFrame:
    """The ``n`` codes with the highest exact completed revenue, described or not; ties by code."""
    per_code = completed_lines(m).groupBy("stock_code").agg(F.sum("line_revenue").alias("rev"))
    return per_code.orderBy(F.col("rev").desc(), F.col("stock_code").asc()).limit(n).select("stock_code")


def top_product_quarters(m: Model, n: int = 5) -> DataFrame:
    """Quarterly completed revenue by description of the ``n`` top codes (codes sharing a description merge).

    The top codes are a bounded list of ``n`` rows, broadcast to filter lines before the
    header join, so only the chosen codes' lines are shuffled.
    """
    top = F.broadcast(top_codes(m, n))
    lines = completed_lines(m).join(top, "stock_code", "left_semi")
    heads = m.orders.filter(F.col("status_id") == 1).select("invoice_no", "invoice_date")
    dated = lines.join(heads, "invoice_no").join(
        m.products.select("stock_code", "description"), "stock_code"
    )
    return (
        dated.groupBy("description", quarter_label(F.col("invoice_date")).alias("quarter"))
        .agg(F.sum("line_revenue").alias("rev"))
        .select("description", "quarter", round_half_up(F.col("rev")).alias("revenue"))
        .orderBy("description", F.col("quarter").asc_nulls_last())
    )


def _quarter_labels(quarters: DataFrame) -> list[str]:
    # One label per calendar quarter in the result: a list bounded by the calendar span.
    return sorted(r[0] for r in quarters.select("quarter").distinct().collect() if r[0] is not None)


def product_quarter_matrix(m: Model, n: int = 5) -> DataFrame:
    """``top_product_quarters`` with one row per description and a zero-filled column per quarter."""
    long = top_product_quarters(m, n)
    labels = _quarter_labels(long)
    wide = long.groupBy("description").pivot("quarter", labels).agg(F.first("revenue"))
    return wide.na.fill(0, subset=labels).orderBy("description") if labels else long.select("description").distinct()


def product_seasonality(m: Model, n: int = 5) -> DataFrame:
    """Spread of each top description's revenue across the zero-filled quarters of the result."""
    long = top_product_quarters(m, n)
    labels = _quarter_labels(long)
    zero = F.lit(0).cast("decimal(38,2)")
    cells = F.array(
        *[
            F.struct(F.lit(q).alias("quarter"), F.coalesce(F.col(f"`{q}`"), zero).alias("revenue"))
            for q in labels
        ]
    ) if labels else F.array().cast("array<struct<quarter:string,revenue:decimal(38,2)>>")
    wide = long.groupBy("description").pivot("quarter", labels).agg(F.first("revenue"))
    per = wide.select("description", F.explode(cells).alias("c")).select("description", "c.*")
    return (
        per.groupBy("description")
        .agg(
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
            F.min(F.struct((-F.col("revenue")).alias("neg"), F.col("quarter"))).alias("peak"),
            F.sum("revenue").alias("total"),
        )
        .select(
            "description",
            F.col("min_revenue").cast("decimal(38,2)"),
            F.col("max_revenue").cast("decimal(38,2)"),
            F.col("peak.quarter").alias("peak_quarter"),
            percent(F.col("max_revenue"), F.col("total")).alias("peak_share_pct"),
        )
        .orderBy("description")
    )


def product_monthly_sales(m: Model) -> DataFrame:
    """Completed revenue, units and orders per code and ``yyyy-MM``; lines are pre-summed per order."""
    per_order = (
        completed_lines(m)
        .groupBy("invoice_no", "stock_code")
        .agg(F.sum("line_revenue").alias("rev"), F.sum("quantity").alias("units"))
    )
    heads = m.orders.filter((F.col("status_id") == 1) & F.col("invoice_date").isNotNull())
    dated = per_order.join(heads.select("invoice_no", "invoice_date"), "invoice_no")
    return (
        dated.groupBy("stock_code", month_label(F.col("invoice_date")).alias("year_month"))
        .agg(F.sum("rev").alias("rev"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("orders"))
        .select(
            "stock_code",
            "year_month",
            round_half_up(F.col("rev")).alias("revenue"),
            F.col("units").cast("bigint"),
            F.col("orders").cast("bigint"),
        )
    )


def product_price_history(m: Model) -> DataFrame:
    """Per code and month (both statuses): line count, price range, mean and distinct prices."""
    heads = m.orders.filter(F.col("invoice_date").isNotNull()).select("invoice_no", "invoice_date")
    lines = m.order_lines.select("invoice_no", "stock_code", "unit_price").join(heads, "invoice_no")
    return (
        lines.groupBy("stock_code", month_label(F.col("invoice_date")).alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            F.sum("unit_price").alias("price_sum"),
            F.count_distinct("unit_price").alias("distinct_prices"),
        )
        .select(
            "stock_code",
            "year_month",
            F.col("lines").cast("bigint"),
            F.col("min_price").cast("decimal(14,4)"),
            F.col("max_price").cast("decimal(14,4)"),
            ratio(F.col("price_sum"), F.col("lines"), 4).cast("decimal(18,4)").alias("mean_price"),
            F.col("distinct_prices").cast("bigint"),
        )
    )


def product_abc_classes(m: Model) -> DataFrame:
    """Pareto classes: each code's revenue rank and cumulative share of completed revenue (A/B/C).

    The rank and running sum follow one total order across the cluster (``global_positions``),
    so no step puts all codes in one task.
    """
    per_code = completed_lines(m).groupBy("stock_code").agg(F.sum("line_revenue").alias("rev"))
    total = per_code.agg(F.sum("rev").alias("t")).scalar()
    ranked = global_positions(
        per_code,
        [F.col("rev").desc(), F.col("stock_code").asc()],
        position_name="revenue_rank",
        running_sum_of="rev",
        running_name="cum",
    ).withColumn("total", total)
    hundred_cum = F.col("cum") * 100

    def at_most(limit: int):
        # share <= limit, compared exactly: 100 * cum / total <= limit (the sign of total flips it).
        return F.when(F.col("total") > 0, hundred_cum <= F.col("total") * limit).otherwise(
            hundred_cum >= F.col("total") * limit
        )

    abc = (
        F.when(F.col("total") == 0, F.lit(None).cast("string"))
        .when(at_most(80), F.lit("A"))
        .when(at_most(95), F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return ranked.select(
        "stock_code",
        round_half_up(F.col("rev")).alias("revenue"),
        F.col("revenue_rank").cast("bigint"),
        percent(F.col("cum"), F.col("total")).alias("cum_share_pct"),
        F.when(F.col("total").isNotNull(), abc).alias("abc_class"),
    )


def product_description_variants(typed: DataFrame, m: Model) -> DataFrame:
    """Merchandise codes written with two or more distinct descriptions, with the one the model keeps."""
    merch = typed.filter(C.is_merchandise(F.col("stock_code"), m.rules) & F.col("description").isNotNull())
    per_variant = merch.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("n"))
    per_code = per_variant.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n_descriptions"), F.sum("n").alias("lines")
    )
    return (
        per_code.filter(F.col("n_descriptions") >= 2)
        .join(m.products.select("stock_code", F.col("description").alias("kept_description")), "stock_code")
        .select(
            "stock_code",
            F.col("n_descriptions").cast("bigint"),
            F.col("lines").cast("bigint"),
            "kept_description",
        )
    )


def region_of_sales(m: Model, tasks: int | None = None) -> DataFrame:
    """Completed lines with the region of their order's country (exact match only)."""
    return sales(m, ("country",), tasks).join(F.broadcast(m.geo_lookup), "country")


def region_top_products(m: Model, n: int = 5) -> DataFrame:
    """Best-selling described codes per region by rounded revenue; ``n`` per region.

    The per-region limit is a ``row_number`` filter, which Catalyst also applies before the
    shuffle, so each region's rank step sees at most ``n`` rows per map partition. Distinct orders
    are counted where the lines of an order meet, in tasks of bounded size.
    """
    per = (
        region_of_sales(m, tasks_for_lines(m))
        .groupBy("region", "stock_code")
        .agg(
            F.sum("line_revenue").alias("rev"),
            F.sum("quantity").alias("units"),
            F.count_distinct("invoice_no").alias("orders"),
        )
        .join(m.products.select("stock_code", "description"), "stock_code")
        .withColumn("revenue", round_half_up(F.col("rev")))
    )
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc(), F.col("stock_code").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(
            "region",
            "stock_code",
            "description",
            "revenue",
            F.col("units").cast("bigint"),
            F.col("orders").cast("bigint"),
            F.col("rank").cast("int"),
        )
    )


# ---- reference SQL (DuckDB) used by the tests ---------------------------------------------

_PRODUCT_SALES = """product_sales AS (
    SELECT stock_code, sum(line_revenue) AS rev, sum(quantity) AS total_units, count(DISTINCT invoice_no) AS orders
    FROM m_order_lines WHERE NOT is_cancel GROUP BY stock_code
)"""


def _ranked_products_sql(direction: str) -> str:
    return with_model(
        f"""SELECT p.description, s.stock_code, {sql_money("s.rev")} AS total_revenue,
    CAST(s.total_units AS BIGINT) AS total_units, s.orders
FROM product_sales s JOIN m_products p ON p.stock_code = s.stock_code
ORDER BY round(s.rev, 2) {direction}, s.stock_code ASC LIMIT 10""",
        _PRODUCT_SALES,
    )


TOP_PRODUCTS_SQL = _ranked_products_sql("DESC")
BOTTOM_PRODUCTS_SQL = _ranked_products_sql("ASC")

_TOP_CODE_QUARTERS = """top_codes AS (
    SELECT stock_code FROM m_order_lines WHERE NOT is_cancel
    GROUP BY stock_code ORDER BY sum(line_revenue) DESC, stock_code ASC LIMIT 5
),
code_quarters AS (
    SELECT p.description,
        CAST(year(s.invoice_date) AS VARCHAR) || '-Q' || CAST(quarter(s.invoice_date) AS VARCHAR) AS quarter,
        sum(s.line_revenue) AS rev
    FROM m_sales s JOIN m_products p ON p.stock_code = s.stock_code
    WHERE s.stock_code IN (SELECT stock_code FROM top_codes)
    GROUP BY 1, 2
)"""

TOP_PRODUCT_QUARTERS_SQL = with_model(
    f"SELECT description, quarter, {sql_money('rev')} AS revenue FROM code_quarters ORDER BY 1, 2 NULLS LAST",
    _TOP_CODE_QUARTERS,
)

PRODUCT_SEASONALITY_SQL = with_model(
    f"""SELECT description, CAST(min(r) AS DECIMAL(38,2)) AS min_revenue, CAST(max(r) AS DECIMAL(38,2)) AS max_revenue,
    arg_min(quarter, (-r, quarter)) AS peak_quarter,
    {sql_percent("max(r) * 100", "sum(r) * 100")} AS peak_share_pct
FROM (
    SELECT d.description, q.quarter, COALESCE(round(c.rev, 2), 0) AS r
    FROM (SELECT DISTINCT description FROM code_quarters WHERE quarter IS NOT NULL) d
    CROSS JOIN (SELECT DISTINCT quarter FROM code_quarters WHERE quarter IS NOT NULL) q
    LEFT JOIN code_quarters c ON c.description = d.description AND c.quarter = q.quarter
)
GROUP BY description ORDER BY description""",
    _TOP_CODE_QUARTERS,
)

PRODUCT_MONTHLY_SALES_SQL = with_model(
    f"""SELECT stock_code, strftime(invoice_date, '%Y-%m') AS year_month, {sql_money("sum(line_revenue)")} AS revenue,
    CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT invoice_no) AS orders
FROM m_sales WHERE invoice_date IS NOT NULL GROUP BY 1, 2"""
)

PRODUCT_PRICE_HISTORY_SQL = with_model(
    f"""SELECT l.stock_code, strftime(o.invoice_date, '%Y-%m') AS year_month, count(*) AS lines,
    min(l.unit_price) AS min_price, max(l.unit_price) AS max_price,
    CAST({sql_ratio(f"sum({units('l.unit_price')})", "count(*) * 10000", 4)} AS DECIMAL(18,4)) AS mean_price,
    count(DISTINCT l.unit_price) AS distinct_prices
FROM m_order_lines l JOIN m_orders o ON o.invoice_no = l.invoice_no
WHERE o.invoice_date IS NOT NULL GROUP BY 1, 2"""
)

PRODUCT_ABC_CLASSES_SQL = with_model(
    f"""SELECT stock_code, {sql_money("rev")} AS revenue, revenue_rank,
    {sql_percent("cum_units", "total_units")} AS cum_share_pct,
    CASE
        WHEN total_units = 0 OR total_units IS NULL THEN NULL
        WHEN (total_units > 0 AND 100 * cum_units <= 80 * total_units)
            OR (total_units < 0 AND 100 * cum_units >= 80 * total_units) THEN 'A'
        WHEN (total_units > 0 AND 100 * cum_units <= 95 * total_units)
            OR (total_units < 0 AND 100 * cum_units >= 95 * total_units) THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT stock_code, rev,
        row_number() OVER (ORDER BY rev DESC, stock_code ASC) AS revenue_rank,
        sum(rev_units) OVER (ORDER BY rev DESC, stock_code ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS cum_units,
        sum(rev_units) OVER () AS total_units
    FROM (
        SELECT stock_code, sum(line_revenue) AS rev, sum({units("line_revenue")}) AS rev_units
        FROM m_order_lines WHERE NOT is_cancel GROUP BY stock_code
    )
)"""
)

PRODUCT_DESCRIPTION_VARIANTS_SQL = with_model(
    """SELECT v.stock_code, v.n_descriptions, v.lines, p.description AS kept_description
FROM (
    SELECT stock_code, count(DISTINCT description) AS n_descriptions, count(*) AS lines
    FROM flags WHERE description IS NOT NULL AND NOT (is_post OR is_fee) GROUP BY stock_code
) v JOIN m_products p ON p.stock_code = v.stock_code
WHERE v.n_descriptions >= 2"""
)

REGION_TOP_PRODUCTS_SQL = with_model(
    f"""SELECT region, stock_code, description, revenue, units, orders, rank FROM (
    SELECT g.region, s.stock_code, p.description, {sql_money("sum(s.line_revenue)")} AS revenue,
        CAST(sum(s.quantity) AS BIGINT) AS units, count(DISTINCT s.invoice_no) AS orders,
        CAST(row_number() OVER (PARTITION BY g.region ORDER BY round(sum(s.line_revenue), 2) DESC, s.stock_code ASC)
            AS INTEGER) AS rank
    FROM m_sales s JOIN country_regions g ON g.country = s.country JOIN m_products p ON p.stock_code = s.stock_code
    GROUP BY g.region, s.stock_code, p.description
) WHERE rank <= 5"""
)
