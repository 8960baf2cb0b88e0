"""Business rules of the sales log: invoice prefixes, non-merchandise codes, labels.

Everything a report needs to know about how the wholesaler writes its invoices lives in
one frozen ``Rules`` value, so a caller can override a rule without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Stock codes that are postage or carriage, compared after upper-casing.
POSTAGE_CODES = ("POST", "DOT")

# Stock codes that are manual entries, fees, discounts or samples, compared after upper-casing.
FEE_CODES = ("M", "D", "S", "AMAZONFEE", "CRUK", "PADS", "B", "BANK CHARGES")

# Exclusion reasons of the audit trail, in priority order.
REASON_ADJUSTMENT = "Bad-debt adjustment invoice"
REASON_POSTAGE = "Postage/carriage line, not merchandise"
REASON_FEE = "Manual/fee/discount/sample line, not merchandise"
REASON_PRICE = "Zero or negative unit price"
REASON_QUANTITY = "Zero quantity"

# Order status codes and names.
STATUS_COMPLETED = 1
STATUS_CANCELLED = 2
STATUS_NAMES = ((STATUS_COMPLETED, "Completed"), (STATUS_CANCELLED, "Cancelled"))

# Default mapping of country spellings (as written in the log) to sales regions.
DEFAULT_REGIONS = (
    ("United Kingdom", "UK"),
    ("EIRE", "Ireland"),
    ("Ireland", "Ireland"),
    ("Austria", "Western Europe"),
    ("Belgium", "Western Europe"),
    ("Channel Islands", "Western Europe"),
    ("France", "Western Europe"),
    ("Germany", "Western Europe"),
    ("Netherlands", "Western Europe"),
    ("Switzerland", "Western Europe"),
    ("Cyprus", "Southern Europe"),
    ("Greece", "Southern Europe"),
    ("Italy", "Southern Europe"),
    ("Malta", "Southern Europe"),
    ("Portugal", "Southern Europe"),
    ("Spain", "Southern Europe"),
    ("Denmark", "Nordics"),
    ("Finland", "Nordics"),
    ("Iceland", "Nordics"),
    ("Norway", "Nordics"),
    ("Sweden", "Nordics"),
    ("Czech Republic", "Eastern Europe"),
    ("European Community", "Eastern Europe"),
    ("Lithuania", "Eastern Europe"),
    ("Poland", "Eastern Europe"),
    ("Australia", "Rest of World"),
    ("Bahrain", "Rest of World"),
    ("Brazil", "Rest of World"),
    ("Canada", "Rest of World"),
    ("Hong Kong", "Rest of World"),
    ("Israel", "Rest of World"),
    ("Japan", "Rest of World"),
    ("Lebanon", "Rest of World"),
    ("RSA", "Rest of World"),
    ("Saudi Arabia", "Rest of World"),
    ("Singapore", "Rest of World"),
    ("USA", "Rest of World"),
    ("United Arab Emirates", "Rest of World"),
    ("Unspecified", "Rest of World"),
)


@dataclass(frozen=True)
class Rules:
    """How invoices and stock codes are classified.

    ``cancel_prefixes`` and ``adjustment_prefixes`` are matched against the first character
    of the invoice number exactly (both cases are listed). Code lists are matched after
    upper-casing the stock code.
    """

    cancel_prefixes: tuple[str, ...] = ("C", "c")
    adjustment_prefixes: tuple[str, ...] = ("A", "a")
    postage_codes: tuple[str, ...] = POSTAGE_CODES
    fee_codes: tuple[str, ...] = FEE_CODES
    guest_id: int = 0

    @property
    def non_merchandise_codes(self) -> tuple[str, ...]:
        return self.postage_codes + self.fee_codes


DEFAULT_RULES = Rules()
