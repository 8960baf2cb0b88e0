"""tillroll: Spark-native analytics for retail invoice-line logs.

Clean a raw sales log into a normalized model (customers, products, orders, order lines and
an audit trail of rejected lines) and report on sales trends, products, cancellations,
customer segments and regions, all as DataFrame functions that run on a Spark cluster.
"""

from tillroll.config import DEFAULT_RULES, Rules
from tillroll.operators.model import Model, build_model

__all__ = ["DEFAULT_RULES", "Model", "Rules", "build_model"]
