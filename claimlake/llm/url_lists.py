"""URL filtering against lists as they stood when each page was fetched.

List changes are dated: an entry is added, and may be removed and added again.  They become
intervals in which an entry is active, and every capture is joined with the entries that
cover its URL and were active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.shared import settle


def active_intervals(changes: DataFrame) -> DataFrame:
    """When each entry was active: ``list``, ``pattern``, ``active_from`` and ``active_to``.

    ``changes`` needs ``list``, ``pattern`` (a host, or a host and the start of a path),
    ``action`` (``add`` or ``remove``) and ``changed_at``.  ``active_to`` is exclusive, and
    null while the entry is active.  Of several changes of an entry at the same time ``remove``
    counts.  Rows without pattern or time are ignored.
    """
    entry = Window.partitionBy("list", "pattern").orderBy("changed_at")
    return (
        changes.select(
            "list",
            F.lower(F.regexp_replace("pattern", "^www\\.|/+$", "")).alias("pattern"),
            "action",
            "changed_at",
        )
        .where("pattern <> '' AND changed_at IS NOT NULL AND action IN ('add', 'remove')")
        .groupBy("list", "pattern", "changed_at")
        .agg(F.max("action").alias("action"))
        .withColumn("before", F.lag("action").over(entry))
        .where("NOT (action <=> before)")  # only changes that change something
        .withColumn("active_to", F.lead("changed_at").over(entry))
        .where("action = 'add'")
        .select("list", "pattern", F.col("changed_at").alias("active_from"), "active_to")
    )


def patterns_of(url: str = "url"):
    """All patterns that would cover a URL: each parent domain, and its host with each start of the path."""
    address = F.lower(F.regexp_replace(F.col(url), "^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", ""))
    host = F.regexp_replace(F.substring_index(address, "/", 1), "^[^@]*@|:[0-9]*$|^www\\.|\\.$", "")
    labels = F.split(host, "\\.")
    path = F.filter(F.slice(F.split(address, "/"), 2, 1 << 30), lambda p: p != "")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.transform(
        F.when(F.size(path) > 0, F.sequence(F.lit(1), F.size(path))).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat_ws("/", host, F.array_join(F.slice(path, F.lit(1), i), "/")),
    )
    return F.array_distinct(F.concat(domains, starts))


def listed_captures(captures: DataFrame, changes: DataFrame, days: int = 30) -> DataFrame:
    """Every capture with the list entries that were active for its URL when it was fetched.

    ``captures`` needs ``page_id``, ``url`` and ``fetched_at``.  Returns one row per input row:
    these columns, ``blocked``, and ``entries``, the active entries as ``list: pattern`` in
    order.  A capture without URL or fetch time, or that no entry covers, is not blocked.

    Entries and captures meet on pattern and period of ``days`` days, so that a host with many
    captures and many list changes over the years is not compared all with all.
    """
    period = lambda time: F.floor(F.unix_seconds(time) / (86400 * days))
    rows = settle(
        captures.select(
            F.monotonically_increasing_id().alias("capture"), "page_id", "url", F.col("fetched_at").cast("timestamp")
        )
    )
    last = F.lit(rows.agg(F.max(period(F.col("fetched_at")))).first()[0]).cast("long")
    until = F.coalesce(period(F.col("active_to")), last)
    active = settle(
        active_intervals(changes)
        .withColumn("from_period", period(F.col("active_from")))
        .where(F.col("from_period") <= F.least(until, last))
        .withColumn("period", F.explode(F.sequence("from_period", F.least(until, last))))
        .select("list", "pattern", "period", "active_from", "active_to")
    )
    hits = (
        rows.where("url IS NOT NULL AND fetched_at IS NOT NULL")
        .select("capture", "fetched_at", period(F.col("fetched_at")).alias("period"), F.explode(patterns_of()).alias("pattern"))
        .join(active, ["pattern", "period"])
        .where("fetched_at >= active_from AND (active_to IS NULL OR fetched_at < active_to)")
        .groupBy("capture")
        .agg(F.array_sort(F.collect_set(F.concat_ws(": ", "list", "pattern"))).alias("entries"))
    )
    return rows.join(hits, "capture", "left").select(
        "page_id", "url", "fetched_at",
        F.col("entries").isNotNull().alias("blocked"),
        F.coalesce("entries", F.array().cast("array<string>")).alias("entries"),
    )
