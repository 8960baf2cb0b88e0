"""Classification of typed invoice lines: invoice kind, code kind, keep rule and audit reason.

A NULL in a tested column makes that test false (SQL three-valued logic), so a line with
NULLs and no other fault is neither kept nor excluded; ``outcome`` calls it unclassified.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll import config
from tillroll.config import DEFAULT_RULES, Rules


def _first_char(col: Column) -> Column:
    return F.substring(col, 1, 1)


def is_cancellation(invoice_no: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return _first_char(invoice_no).isin(*rules.cancel_prefixes)


def is_adjustment(invoice_no: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return _first_char(invoice_no).isin(*rules.adjustment_prefixes)


def is_postage(stock_code: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return F.upper(stock_code).isin(*rules.postage_codes)


def is_fee(stock_code: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return F.upper(stock_code).isin(*rules.fee_codes)


def is_merchandise(stock_code: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True for a code outside the non-merchandise list; NULL for a NULL code."""
    return ~F.upper(stock_code).isin(*rules.non_merchandise_codes)


def status_id(invoice_no: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """2 for a cancellation invoice, else 1."""
    return (
        F.when(is_cancellation(invoice_no, rules), F.lit(config.STATUS_CANCELLED))
        .otherwise(F.lit(config.STATUS_COMPLETED))
        .cast("int")
    )


def keep_line(rules: Rules = DEFAULT_RULES) -> Column:
    """The order-line keep rule; NULL in any tested column fails it."""
    cond = (
        F.col("invoice_no").isNotNull()
        & ~is_adjustment(F.col("invoice_no"), rules)
        & is_merchandise(F.col("stock_code"), rules)
        & (F.col("unit_price") > 0)
        & (F.col("quantity") != 0)
    )
    return F.coalesce(cond, F.lit(False))


def exclusion_reason(rules: Rules = DEFAULT_RULES) -> Column:
    """First matching audit reason, or NULL when no exclusion test holds."""
    inv, code = F.col("invoice_no"), F.col("stock_code")
    return (
        F.when(is_adjustment(inv, rules), F.lit(config.REASON_ADJUSTMENT))
        .when(is_postage(code, rules), F.lit(config.REASON_POSTAGE))
        .when(is_fee(code, rules), F.lit(config.REASON_FEE))
        .when(F.col("unit_price") <= 0, F.lit(config.REASON_PRICE))
        .when(F.col("quantity") == 0, F.lit(config.REASON_QUANTITY))
    )


def outcome(rules: Rules = DEFAULT_RULES) -> Column:
    """Where a typed line ends up: kept (by status), its exclusion reason, or unclassified."""
    return (
        F.when(
            keep_line(rules),
            F.when(is_cancellation(F.col("invoice_no"), rules), F.lit("kept_cancelled")).otherwise(
                F.lit("kept_completed")
            ),
        )
        .when(exclusion_reason(rules).isNotNull(), exclusion_reason(rules))
        .otherwise(F.lit("unclassified"))
    )


def customer_key(customer_id: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Customer id with NULL read as the guest id; a real guest-id customer merges with guests."""
    return F.coalesce(customer_id, F.lit(rules.guest_id).cast("bigint"))


def line_revenue(quantity: Column, unit_price: Column) -> Column:
    """Signed, exact ``quantity * unit_price`` as ``decimal(24,4)``."""
    return (quantity.cast("decimal(20,0)") * unit_price).cast("decimal(24,4)")
