"""Ad hoc SQL over the model: analysts address the tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.model import Model

# A starter query for analysts: completed and cancelled accepted lines and revenue per region.
REVENUE_BY_STATUS_AND_REGION = """
SELECT s.status_name, COALESCE(g.region, 'Unmapped') AS region,
       COUNT(*) AS lines, COUNT(DISTINCT o.invoice_no) AS orders, SUM(l.line_revenue) AS revenue
FROM order_lines l
JOIN orders o ON o.invoice_no = l.invoice_no
JOIN order_status s ON s.status_id = o.status_id
LEFT JOIN geo_lookup g ON g.country = o.country
GROUP BY s.status_name, COALESCE(g.region, 'Unmapped')
"""


def register_views(m: Model, prefix: str = "") -> list[str]:
    """Register every model table as a temporary view named ``prefix + table``."""
    names = []
    for name, df in m.tables().items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def query_model(m: Model, sql: str, prefix: str = "") -> DataFrame:
    """Run Spark SQL against the model tables, addressed by name (optionally prefixed)."""
    register_views(m, prefix)
    return m.spark.sql(sql)
