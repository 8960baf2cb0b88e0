"""Parsing invoice times and labelling calendar periods.

Invoice times arrive as text in two layouts, ``yyyy-MM-dd HH:mm:ss`` and ``MM/dd/yyyy HH:mm``.
Each layout is matched in full with one regular expression, and the second one is put into the order
of the first before the cast, so impossible dates (``02/30``, ``00/00/0000``) become NULL and the
result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d\z"
US_LAYOUT = r"^\d{2}/\d{2}/\d{4} \d{2}:[0-5]\d\z"


def parse_invoice_time(text: Column) -> Column:
    """Parse invoice-time text to ``timestamp_ntz``; anything unparseable becomes NULL."""
    year, month, day, time = (F.substring(text, start, length) for start, length in ((7, 4), (1, 2), (4, 2), (12, 5)))
    us = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), time, F.lit(":00"))
    return F.when(text.rlike(ISO_LAYOUT), text).when(text.rlike(US_LAYOUT), us).try_cast("timestamp_ntz")


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM")


def quarter_label(ts: Column) -> Column:
    """``yyyy-Qq`` of a timestamp, for example ``2024-Q3``; NULL stays NULL."""
    return F.concat(F.year(ts).cast("string"), F.lit("-Q"), F.quarter(ts).cast("string"))


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, free of the session time zone."""
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )
