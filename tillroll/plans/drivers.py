"""What lies behind the figures: why revenue changed, and where cancellations come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.functions.money import from_units, percent, ratio, round_half_up, rounded_quotient, to_units
from tillroll.operators.model import Model, completed_orders, lines_with_header, sales
from tillroll.operators.model_sql import sql_money, sql_percent, sql_ratio, with_model

#: Decimal places that hold one product's units of a month at the prices of the month before.
PLACES = 12
TRAITS = ("region", "seg", "price_from", "units_from")


def _cents(units: Column) -> Column:
    """``10**-PLACES`` units as money; the last four places only carry the divisions' own rounding."""
    one = F.lit(1).cast("decimal(38,0)")
    return from_units(rounded_quotient(rounded_quotient(units, one, -4), one, 6 - PLACES), 2)


def revenue_change_drivers(m: Model) -> DataFrame:
    """Each month's change in completed revenue on the month before it, split in two ways.

    By orders: more of them at the earlier value (``order_count_effect``), the rest being their
    value. By product, for codes with units in both months: more units at earlier prices
    (``volume_effect``) and other prices (``price_effect``); all other codes are new or dropped.
    """
    month = month_label(F.col("invoice_date")).alias("year_month")
    # one row per month, so a window over all of them is small
    in_order = Window.partitionBy().orderBy("year_month")
    months = (
        completed_orders(m).filter("invoice_date IS NOT NULL")
        .groupBy(month).agg(F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.count(F.lit(1)).alias("orders"))
        .select("*", *(F.lag(c).over(in_order).alias(f"last_{c}") for c in ("year_month", "revenue", "orders")))
        .filter("last_year_month IS NOT NULL")
    )
    by_code = sales(m, ("invoice_date",)).filter("invoice_date IS NOT NULL").groupBy(month, "stock_code").agg(
        to_units(F.sum("line_revenue"), PLACES).alias("amount"), F.sum("quantity").cast("decimal(38,0)").alias("units")
    )
    earlier = F.lag(F.struct("year_month", "amount", "units")).over(Window.partitionBy("stock_code").orderBy("year_month"))
    continuing = (
        by_code.withColumn("last", earlier)
        .join(F.broadcast(months.select("year_month", "last_year_month")), "year_month")
        .filter("last.year_month = last_year_month AND last.units > 0 AND units > 0")
        .groupBy("year_month")
        .agg(
            F.sum("amount").alias("now"), F.sum("last.amount").alias("before"),
            F.sum(rounded_quotient(F.col("last.amount") * F.col("units"), F.col("last.units"))).alias("at_last_prices"),
        )
    )
    none = F.lit(0).cast("decimal(38,0)")
    now, before, held = (F.coalesce(c, none).cast("decimal(38,0)") for c in ("now", "before", "at_last_prices"))
    change = F.col("revenue") - F.col("last_revenue")
    more_orders = (F.col("orders") - F.col("last_orders")) * F.col("last_revenue")
    return months.join(continuing, "year_month", "left").select(
        "year_month",
        round_half_up(change).alias("revenue_change"),
        ratio(more_orders, F.col("last_orders")).alias("order_count_effect"),
        ratio(change * F.col("last_orders") - more_orders, F.col("last_orders")).alias("order_value_effect"),
        _cents(held - before).alias("volume_effect"),
        _cents(now - held).alias("price_effect"),
        _cents(to_units(F.col("revenue"), PLACES) - now).alias("new_products"),
        _cents(before - to_units(F.col("last_revenue"), PLACES)).alias("dropped_products"),
    )


def _step(value: Column, steps: tuple[int, ...]) -> Column:
    """The largest of the rising ``steps`` that is not above ``value``, as text."""
    return F.coalesce(*(F.when(value >= s, F.lit(str(s))) for s in reversed(steps[1:])), F.lit(str(steps[0])))


def cancellation_root_causes(m: Model) -> DataFrame:
    """Cancelled lines by region, customer type, price and order size, in every combination.

    Traits that a row does not split by read ``all``. ``lift`` compares its rate with that of all
    lines; ``excess_lines`` counts its cancelled lines beyond what that rate would give.
    """
    lines = lines_with_header(m, ("status_id", "customer_id", "country"))
    regions = F.broadcast(m.geo_lookup.select("country", "region"))
    traits = lines.join(regions, "country", "left").select(
        F.coalesce("region", F.lit("none")).alias("region"),
        F.when(F.col("customer_id") == 0, "Guest Checkout").otherwise("Registered Customer").alias("seg"),
        _step(F.col("unit_price"), (0, 1, 10, 100)).alias("price_from"),
        _step(F.abs("quantity"), (1, 10, 100, 1000)).alias("units_from"),
        (F.col("status_id") == 2).cast("bigint").alias("cancelled"),
    )
    # a few hundred combinations are left before every subset of traits is formed
    finest = traits.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"), F.sum("cancelled").alias("c"))
    every = finest.cube(*TRAITS).agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
    whole = Window.partitionBy()
    found = every.select("*", F.max("n").over(whole).alias("all_n"), F.max("c").over(whole).alias("all_c"))
    n, c, all_n, all_c = (F.col(x).cast("decimal(19,0)") for x in ("n", "c", "all_n", "all_c"))
    return found.select(
        *(F.coalesce(t, F.lit("all")).alias(t) for t in TRAITS),
        F.col("n").alias("total_lines"), F.col("c").alias("cancelled_lines"),
        percent(c, n).alias("cancel_pct"),
        from_units(rounded_quotient((c * all_n).cast("decimal(38,0)"), (n * all_c).cast("decimal(38,0)"), 2), 2).alias("lift"),
        from_units(rounded_quotient((c * all_n - n * all_c).cast("decimal(38,0)"), all_n, 2), 2).alias("excess_lines"),
    )


REVENUE_CHANGE_DRIVERS_SQL = with_model(
    f"""SELECT t.year_month, {sql_money("t.revenue - t.last_revenue")} AS revenue_change,
    {sql_ratio("(t.orders - t.last_orders) * t.last_units", "t.last_orders * 10000")} AS order_count_effect,
    {sql_ratio("t.rev_units * t.last_orders - t.orders * t.last_units", "t.last_orders * 10000")} AS order_value_effect,
    CAST(round(round(COALESCE(c.held - c.before, 0), 6), 2) AS DECIMAL(38,2)) AS volume_effect,
    CAST(round(round(COALESCE(c.now - c.held, 0), 6), 2) AS DECIMAL(38,2)) AS price_effect,
    {sql_money("t.revenue - COALESCE(c.now, 0)")} AS new_products,
    {sql_money("COALESCE(c.before, 0) - t.last_revenue")} AS dropped_products
FROM months t LEFT JOIN (
    SELECT a.year_month, sum(a.revenue) AS now, sum(b.revenue) AS before,
        sum(CAST(a.units AS DOUBLE) * CAST(b.revenue AS DOUBLE) / b.units) AS held
    FROM codes a JOIN months t ON t.year_month = a.year_month
    JOIN codes b ON b.year_month = t.last_month AND b.stock_code = a.stock_code
    WHERE a.units > 0 AND b.units > 0 GROUP BY a.year_month
) c ON c.year_month = t.year_month WHERE t.last_month IS NOT NULL""",
    """per_month AS (
    SELECT strftime(invoice_date, '%Y-%m') AS year_month, sum(revenue) AS revenue, sum(rev_units) AS rev_units, count(*) AS orders
    FROM order_sales WHERE invoice_date IS NOT NULL GROUP BY 1
),
months AS (
    SELECT *, lag(year_month) OVER w AS last_month, lag(revenue) OVER w AS last_revenue,
        lag(rev_units) OVER w AS last_units, lag(orders) OVER w AS last_orders
    FROM per_month WINDOW w AS (ORDER BY year_month)
),
codes AS (
    SELECT strftime(invoice_date, '%Y-%m') AS year_month, stock_code, sum(line_revenue) AS revenue, sum(quantity) AS units
    FROM m_sales WHERE invoice_date IS NOT NULL GROUP BY 1, 2
)""",
)

CANCELLATION_ROOT_CAUSES_SQL = with_model(
    f"""SELECT COALESCE(region, 'all') AS region, COALESCE(seg, 'all') AS seg, COALESCE(price_from, 'all') AS price_from,
    COALESCE(units_from, 'all') AS units_from, count(*) AS total_lines, count(*) FILTER (WHERE cancelled) AS cancelled_lines,
    {sql_percent("count(*) FILTER (WHERE cancelled)", "count(*)")} AS cancel_pct,
    {sql_ratio("count(*) FILTER (WHERE cancelled) * any_value(all_n)", "count(*) * any_value(all_c)")} AS lift,
    {sql_ratio("count(*) FILTER (WHERE cancelled) * any_value(all_n) - count(*) * any_value(all_c)", "any_value(all_n)")} AS excess_lines
FROM traits, (SELECT count(*) AS all_n, count(*) FILTER (WHERE cancelled) AS all_c FROM traits) t
GROUP BY CUBE (region, seg, price_from, units_from) HAVING count(*) > 0""",
    """traits AS (
    SELECT COALESCE(g.region, 'none') AS region, o.status_id = 2 AS cancelled,
        CASE WHEN o.customer_id = 0 THEN 'Guest Checkout' ELSE 'Registered Customer' END AS seg,
        CASE WHEN l.unit_price >= 100 THEN '100' WHEN l.unit_price >= 10 THEN '10' WHEN l.unit_price >= 1 THEN '1' ELSE '0' END AS price_from,
        CASE WHEN abs(l.quantity) >= 1000 THEN '1000' WHEN abs(l.quantity) >= 100 THEN '100' WHEN abs(l.quantity) >= 10 THEN '10' ELSE '1' END AS units_from
    FROM m_order_lines l JOIN m_orders o ON o.invoice_no = l.invoice_no LEFT JOIN country_regions g ON g.country = o.country
)""",
)
