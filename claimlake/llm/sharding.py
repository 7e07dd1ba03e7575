"""Splitting a corpus into shards of nearly equal size, with equal texts side by side.

Documents are put in order by a hash of their text.  A sample in which large documents are
likelier to appear gives the boundaries of many small ranges; a text so common that it fills
several ranges is subdivided.  Exact sizes of the ranges then place every document.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.shared import settle

LOWEST = -(1 << 63)


def _boundaries(rows: DataFrame, count: int, total: int, ranges: int, per_range: int) -> list[tuple[int, int]]:
    """Where the ranges start, from a sample of about ``per_range`` documents for each of them.

    A document's chance grows with its size and every document has one, so that no range
    gets too many bytes or too many rows.
    """
    chance = F.lit(ranges * per_range / 2) * (F.col("size") / F.lit(total) + F.lit(1 / count))
    luck = F.pmod(F.xxhash64("spread", F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    drawn = sorted(tuple(r) for r in rows.where(luck < chance).select("text_hash", "spread").collect())
    cuts = [drawn[len(drawn) * i // ranges] for i in range(1, ranges)] if drawn else []
    starts = [hash_ for hash_, _ in cuts]
    common = {a for a, b in zip(starts, starts[1:]) if a == b}
    return sorted({(h, spread if h in common else LOWEST) for h, spread in cuts})


def _range_of(bounds: list[tuple[int, int]]) -> Column:
    """The number of boundaries at or below a row's place in the order, found in two steps."""
    step = max(1, round(len(bounds) ** 0.5))
    place = F.struct(F.col("text_hash").alias("h"), F.col("spread").alias("s"))

    def literal(some: list[tuple[int, int]]) -> Column:
        return F.array(*[F.struct(F.lit(h).alias("h"), F.lit(s).alias("s")) for h, s in some])

    def below(some: Column) -> Column:
        return F.size(F.filter(some, lambda b: b <= place))

    if not bounds:
        return F.lit(0)
    blocks = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    block = below(literal([b[0] for b in blocks]))
    inside = F.element_at(F.array(*[literal(b) for b in blocks]), block)
    return F.when(block == 0, 0).otherwise((block - 1) * step + below(inside))


def _placed_groups(rows: DataFrame, count: int, total: int, shards: int) -> tuple[list[dict[str, int]], list[float]]:
    """Shards for the texts that fill over a hundredth of one, and the bytes that these leave free in each shard.

    There are at most two hundred such texts for each shard.  The largest go first, each into the emptiest
    shard.  One that fits into none whole gets the shard -1 and has to be split.
    """
    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    large = groups.where((F.col("bytes") * 100 * shards > total) | (F.col("n") * 100 * shards > count)).collect()
    free, placed = [total / shards] * shards, []
    for g in sorted(large, key=lambda g: (-g["bytes"], g["text_hash"])):
        emptiest = max(range(shards), key=free.__getitem__)
        if g["n"] > 1 and g["bytes"] > free[emptiest] + total / shards / 100:
            placed.append({"text_hash": g["text_hash"], "fixed": -1})
            continue
        free[emptiest] -= g["bytes"]
        placed.append({"text_hash": g["text_hash"], "fixed": emptiest})
    return placed, free


def assign_shards(docs: DataFrame, shards: int = 8, rows_per_range: int = 500_000, least_ranges: int = 256) -> DataFrame:
    """The shard of every document and its place there, with shards of nearly equal size.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``,
    ``size`` (bytes of the text plus one), ``text_crc32``, ``shard`` (from 0) and ``slot``
    (from 0, without gaps in each shard).  Equal texts share a shard, unless they fill so much
    of one that the sizes could not be balanced.  A null text is placed like an empty one.  An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    rows = settle(rows.withColumn("spread", F.xxhash64(F.monotonically_increasing_id())))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    ranges = max(least_ranges, count // rows_per_range)
    large, free = _placed_groups(rows, count, total, shards)
    rows_of_large = F.from_json(F.lit(json.dumps(large)), "array<struct<text_hash: long, fixed: int>>")
    fixed = docs.sparkSession.range(1).select(F.inline(rows_of_large))
    ranged = rows.withColumn("range", _range_of(_boundaries(rows, max(count, 1), total, ranges, 40)))
    # Texts with a shard of their own take no room in the order by which the others are dealt out.
    ranged = ranged.join(F.broadcast(fixed), "text_hash", "left").withColumn("room", F.when(F.col("fixed") >= 0, 0).otherwise(F.col("size")))

    order = Window.partitionBy("range").orderBy("text_hash", "spread")
    placed = settle(
        ranged.withColumn("begin", F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("room"))
        .withColumn("group_begin", F.first("begin").over(Window.partitionBy("range", "text_hash").orderBy("spread")))
        .drop("text_hash")
    )
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = placed.groupBy("range").agg(F.sum("room").alias("room")).select(
        "range", F.coalesce(F.sum("room").over(earlier), F.lit(0)).alias("before")
    )
    start = F.col("before") + F.when(F.col("fixed").isNull(), F.col("group_begin")).otherwise(F.col("begin"))
    ends = F.array(*[F.lit(float(sum(free[: i + 1]))) for i in range(shards - 1)]).cast("array<double>")
    sharded = placed.join(F.broadcast(offsets), "range").select(
        "doc_id", "size", "text_crc32", "range", "spread",
        F.when(F.col("fixed") >= 0, F.col("fixed")).otherwise(F.size(F.filter(ends, lambda end: end <= start))).alias("shard"),
    )
    # Places in a shard: those of its rows in earlier ranges come first.
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sharded.groupBy("shard", "range").agg(F.count("*").alias("n")).select(
        "shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    nth = F.row_number().over(Window.partitionBy("range", "shard").orderBy("spread"))
    return sharded.withColumn("nth", nth).join(firsts, ["shard", "range"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth") - 1).alias("slot")
    )
