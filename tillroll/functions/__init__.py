"""Column expressions: money rounding, calendar labels and line classification."""

from tillroll.functions.classify import (
    customer_key,
    exclusion_reason,
    is_adjustment,
    is_cancellation,
    is_fee,
    is_merchandise,
    is_postage,
    keep_line,
    line_revenue,
    outcome,
    status_id,
)
from tillroll.functions.dates import month_label, month_start, parse_invoice_time, quarter_label
from tillroll.functions.money import percent, ratio, round_half_up

__all__ = [
    "customer_key",
    "exclusion_reason",
    "is_adjustment",
    "is_cancellation",
    "is_fee",
    "is_merchandise",
    "is_postage",
    "keep_line",
    "line_revenue",
    "month_label",
    "month_start",
    "outcome",
    "parse_invoice_time",
    "percent",
    "quarter_label",
    "ratio",
    "round_half_up",
    "status_id",
]
