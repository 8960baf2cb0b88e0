"""Reference SQL (DuckDB dialect) for the model tables, used to test the Spark plans.

``MODEL_CTES`` rebuilds the typed log and every model table from the source tables
``invoice_lines``, ``country_regions`` and ``status_codes`` as a chain of CTEs; report
reference queries append their own CTEs and final SELECT to it. Model CTE names carry an
``m_`` prefix so they never clash with other tables of the same folder.

Money is kept exact: sums of decimals stay decimal, and ratios are rounded half away from
zero on whole numbers of 0.0001 units with integer division (``sql_ratio``).
"""

from __future__ import annotations

from tillroll.config import FEE_CODES, POSTAGE_CODES, REASON_ADJUSTMENT, REASON_FEE, REASON_POSTAGE, REASON_PRICE, REASON_QUANTITY


def _in_list(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def sql_ratio(n_units: str, d_units: str, places: int = 2) -> str:
    """``n / d`` rounded half away from zero to ``places`` as DECIMAL(38, places); NULL when d is 0.

    Both sides are integer expressions in the same unit (counts, or 0.0001 money units).
    """
    n = f"CAST(({n_units}) AS HUGEINT)"
    d = f"CAST(({d_units}) AS HUGEINT)"
    q = f"((2 * abs({n}) * {10**places} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    unit = "0." + "0" * (places - 1) + "1"
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST({signed} AS DECIMAL({38 - places},0)) "
        f"* CAST('{unit}' AS DECIMAL({places},{places})) END)"
    )


def sql_percent(n_units: str, d_units: str) -> str:
    return sql_ratio(f"100 * ({n_units})", d_units)


def sql_money(expr: str) -> str:
    """Exact decimal rounded half away from zero to cents."""
    return f"CAST(round({expr}, 2) AS DECIMAL(38,2))"


def units(expr: str) -> str:
    """Whole number of 0.0001 units of a decimal with at most four places."""
    return f"CAST(({expr}) * 10000 AS HUGEINT)"


_ISO = r"\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d"
_US = r"\d{2}/\d{2}/\d{4} \d{2}:[0-5]\d"

MODEL_CTES = f"""
typed AS (
    SELECT invoice_no, stock_code, description, quantity,
        CASE
            WHEN regexp_full_match(invoice_date, '{_ISO}') THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(invoice_date, '{_US}') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
        END AS invoice_date,
        TRY_CAST(unit_price AS DECIMAL(14,4)) AS unit_price,
        TRY_CAST(trunc(customer_id) AS BIGINT) AS customer_id,
        country, received_at
    FROM invoice_lines
),
flags AS (
    SELECT *,
        COALESCE(invoice_no IS NOT NULL AND NOT is_adj AND NOT (is_post OR is_fee)
                 AND unit_price > 0 AND quantity <> 0, false) AS keep,
        CASE
            WHEN is_adj THEN '{REASON_ADJUSTMENT}'
            WHEN is_post THEN '{REASON_POSTAGE}'
            WHEN is_fee THEN '{REASON_FEE}'
            WHEN unit_price <= 0 THEN '{REASON_PRICE}'
            WHEN quantity = 0 THEN '{REASON_QUANTITY}'
        END AS reason
    FROM (
        SELECT *,
            left(invoice_no, 1) IN ('C', 'c') AS is_cancel,
            left(invoice_no, 1) IN ('A', 'a') AS is_adj,
            upper(stock_code) IN ({_in_list(POSTAGE_CODES)}) AS is_post,
            upper(stock_code) IN ({_in_list(FEE_CODES)}) AS is_fee
        FROM typed
    )
),
m_order_lines AS (
    SELECT invoice_no, stock_code, quantity, unit_price,
        CAST(quantity * unit_price AS DECIMAL(24,4)) AS line_revenue, is_cancel
    FROM flags WHERE keep
),
o_lines AS (SELECT * FROM flags WHERE invoice_no IS NOT NULL AND NOT is_adj),
o_time AS (SELECT invoice_no, min(invoice_date) AS invoice_date FROM o_lines GROUP BY invoice_no),
o_cust AS (
    SELECT l.invoice_no,
        COALESCE(min(COALESCE(l.customer_id, 0)) FILTER (WHERE COALESCE(l.customer_id, 0) <> 0), 0) AS customer_id
    FROM o_lines l JOIN o_time t ON l.invoice_no = t.invoice_no AND l.invoice_date = t.invoice_date
    GROUP BY l.invoice_no
),
o_country AS (
    SELECT invoice_no, country FROM (
        SELECT invoice_no, country,
            row_number() OVER (PARTITION BY invoice_no ORDER BY n DESC, country ASC NULLS LAST) AS rn
        FROM (SELECT invoice_no, country, count(*) AS n FROM o_lines GROUP BY invoice_no, country)
    ) WHERE rn = 1
),
m_orders AS (
    SELECT t.invoice_no, c.customer_id, t.invoice_date, oc.country,
        CAST(CASE WHEN left(t.invoice_no, 1) IN ('C', 'c') THEN 2 ELSE 1 END AS INTEGER) AS status_id
    FROM o_time t
    LEFT JOIN o_cust c ON c.invoice_no = t.invoice_no
    LEFT JOIN o_country oc ON oc.invoice_no = t.invoice_no
),
m_products AS (
    SELECT d.stock_code, d.description,
        CAST({sql_ratio("p.price_units", "p.price_n * 10000", 8)} AS DECIMAL(18,8)) AS avg_unit_price
    FROM (
        SELECT stock_code, description,
            row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description ASC) AS rn
        FROM (
            SELECT stock_code, description, count(*) AS n FROM flags
            WHERE description IS NOT NULL AND NOT (is_post OR is_fee) GROUP BY stock_code, description
        )
    ) d
    LEFT JOIN (
        SELECT stock_code, sum({units("unit_price")}) AS price_units, count(*) AS price_n
        FROM flags WHERE unit_price > 0 AND NOT (is_post OR is_fee) GROUP BY stock_code
    ) p ON p.stock_code = d.stock_code
    WHERE d.rn = 1
),
cust_lines AS (SELECT COALESCE(customer_id, 0) AS cid, customer_id, country, invoice_date FROM typed),
m_customers AS (
    SELECT a.cid AS customer_id, c.country, a.first_invoice, a.is_guest FROM (
        SELECT cid, min(invoice_date) AS first_invoice,
            CAST(max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS is_guest
        FROM cust_lines GROUP BY cid
    ) a LEFT JOIN (
        SELECT cid, country FROM (
            SELECT cid, country,
                row_number() OVER (PARTITION BY cid ORDER BY n DESC, country ASC NULLS LAST) AS rn
            FROM (SELECT cid, country, count(*) AS n FROM cust_lines GROUP BY cid, country)
        ) WHERE rn = 1
    ) c ON c.cid = a.cid
),
m_excluded AS (
    SELECT invoice_no, stock_code, description, quantity, unit_price, customer_id, reason AS exclusion_reason
    FROM flags WHERE reason IS NOT NULL
),
m_sales AS (
    SELECT l.invoice_no, l.stock_code, l.quantity, l.unit_price, l.line_revenue,
        o.customer_id, o.invoice_date, o.country
    FROM m_order_lines l JOIN m_orders o ON o.invoice_no = l.invoice_no
    WHERE o.status_id = 1
),
order_sales AS (
    SELECT o.invoice_no, o.customer_id, o.invoice_date, o.country,
        s.revenue, s.rev_units, s.n_lines, s.units
    FROM m_orders o JOIN (
        SELECT invoice_no, sum(line_revenue) AS revenue, sum({units("line_revenue")}) AS rev_units,
            count(*) AS n_lines, sum(quantity) AS units
        FROM m_order_lines GROUP BY invoice_no
    ) s ON s.invoice_no = o.invoice_no
    WHERE o.status_id = 1
)"""


def with_model(body: str, extra_ctes: str = "") -> str:
    """A full query: the model CTEs, optional extra CTEs (comma separated), then ``body``."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {MODEL_CTES}{more}\n{body}"


PRODUCTS_TABLE_SQL = with_model("SELECT stock_code, description, avg_unit_price FROM m_products")

CUSTOMERS_TABLE_SQL = with_model("SELECT customer_id, country, first_invoice, is_guest FROM m_customers")

ORDERS_TABLE_SQL = with_model("SELECT invoice_no, customer_id, invoice_date, country, status_id FROM m_orders")

EXCLUDED_LINES_TABLE_SQL = with_model(
    "SELECT invoice_no, stock_code, description, quantity, unit_price, customer_id, exclusion_reason FROM m_excluded"
)

STAGE_INVOICE_LINES_SQL = with_model(
    "SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,"
    " received_at FROM typed"
)

BUILD_RETAIL_MODEL_SQL = with_model(
    """SELECT 'geo_lookup' AS table_name, count(*) AS n_rows FROM country_regions
UNION ALL SELECT 'customers', count(*) FROM m_customers
UNION ALL SELECT 'products', count(*) FROM m_products
UNION ALL SELECT 'orders', count(*) FROM m_orders
UNION ALL SELECT 'order_lines', count(*) FROM m_order_lines
UNION ALL SELECT 'excluded_lines', count(*) FROM m_excluded"""
)

CLEANED_TRANSACTIONS_EXPORT_SQL = with_model(
    """SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
    CAST(quantity * unit_price AS DECIMAL(24,4)) AS line_revenue,
    CAST(CASE WHEN is_cancel THEN 2 ELSE 1 END AS INTEGER) AS status_id
FROM flags WHERE keep"""
)
