"""URL filters that follow the list as it was when each page was fetched.

A block list changes over time: a host is listed, taken off, and perhaps listed again. Its dated
entries become validity intervals, and an as-of join judges every capture by the entries that
were active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The URL's host in lower case; null where there is none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``rule``, ``since`` and ``until`` (null: still active) from dated list entries.

    ``entries`` has ``host``, ``changed_at`` and ``listed`` (true: added, false: removed). An
    entry holds until the host's next one; of several at the same time, a removal wins. Rows
    with a null in any of the three are ignored.
    """
    known = entries.select(F.lower("host").alias("rule"), "changed_at", "listed").dropna()
    known = known.groupBy("rule", "changed_at").agg(F.min("listed").alias("listed"))
    until = F.lead("changed_at").over(Window.partitionBy("rule").orderBy("changed_at"))
    return known.withColumn("until", until).where("listed").select("rule", F.col("changed_at").alias("since"), "until")


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked``, and the ``rule`` and ``listed_since`` that block, to every capture.

    ``captures`` has ``url`` and ``fetched_at``. A listed host also covers its subdomains; the
    longest active rule is reported. Captures without a host or a fetch time are not blocked.
    All rows and other columns return, repeated rows too; earlier columns named like the three
    new ones are replaced.

    Rules meet the distinct hosts first, so each capture is joined once, with one small list of
    intervals for its host. Spark splits a host with very many captures over several tasks.
    """
    captures = captures.drop("blocked", "rule", "listed_since").withColumn("_host", host_of(F.col("url")))
    labels = F.split("_host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = captures.select("_host").where("_host <> ''").distinct().withColumn("rule", F.explode(suffixes))
    interval = F.struct(F.length("rule").alias("n"), "rule", "since", "until")
    per_host = hosts.join(validity_intervals(entries), "rule").groupBy("_host").agg(F.collect_list(interval).alias("_rules"))
    at = F.col("fetched_at")
    active = F.filter("_rules", lambda r: (r["since"] <= at) & (r["until"].isNull() | (at < r["until"])))
    rule = F.col("_rule")
    return (
        captures.join(per_host, "_host", "left")
        .withColumn("_rule", F.array_max(active))
        .withColumns({"blocked": rule.isNotNull(), "rule": rule["rule"], "listed_since": rule["since"]})
        .drop("_host", "_rules", "_rule")
    )
