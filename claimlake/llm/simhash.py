"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Finding the fingerprints within a given distance of each other is a meet-in-the-middle
search: two fingerprints that differ in ``d`` bits have a fingerprint between them that
differs from either in half of ``d``.  So every fingerprint is sent to all the values
within half the radius of it, and those that meet at a value are compared.  An odd radius
has no middle: the 64 bits are then cut into blocks, and one block at a time is left out.
One of the blocks holds a differing bit, so without it the even radius below is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.shared import connected, settle

BITS = 64
#: For each byte, its eight bits from the lowest up.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a whole text over shingles of ``shingle`` words, as a signed integer.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  A
    shorter text is one shingle; a text without words, or null, has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1)[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], seed) for s, e in zip(starts, ends)], dtype="<u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(lanes[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of each document's ``text``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col("doc_id").cast("long"), of(F.col("text").cast("string")).alias("fingerprint"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def ball(radius: int, blocks: int = 4) -> list[tuple[int, int]]:
    """(mask, flips) pairs: ``fingerprint & mask ^ flips`` are the meeting points of a fingerprint.

    Any two fingerprints at most ``radius`` bits apart share a meeting point.
    """
    size = BITS // blocks
    left_out = [range(b * size, (b + 1) * size) for b in range(blocks)] if radius % 2 else [range(0)]
    points = []
    for out in left_out:
        mask = sum(1 << i for i in range(BITS) if i not in out)
        rest = [i for i in range(BITS) if i not in out]
        for n in range(radius // 2 + 1):
            points += [(_signed(mask), _signed(sum(1 << i for i in flip))) for flip in combinations(rest, n)]
    return points


def _spanning(prints: np.ndarray, ids: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever lies within ``radius`` among some fingerprints, without all pairs."""
    while len(ids) > 1:
        edge, prints, ids = [(prints[0], ids[0])], prints[1:], ids[1:]
        while edge and len(ids):
            mark, own = edge.pop()
            near = np.bitwise_count(prints ^ mark) <= radius
            if near.any():
                yield from ((own, x) for x in ids[near].tolist())
                edge += zip(prints[near], ids[near])
                prints, ids = prints[~near], ids[~near]


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each meeting point; the rows arrive sorted by point."""
    rest = [np.empty(0, np.int64)] * 3

    def found(point: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate(([True], point[1:] != point[:-1]))) if len(point) else np.empty(0, int)
        size = np.diff(np.append(first, len(point)))
        twos = first[size == 2]
        twos = twos[np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= radius]
        pairs = [np.stack([ids[twos], ids[twos + 1]], axis=1)]
        for at, n in zip(first[size > 2], size[size > 2]):
            more = list(_spanning(prints[at : at + n], ids[at : at + n], radius))
            if more:
                pairs.append(np.array(more, dtype=np.int64))
        pairs = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    for batch in batches:
        rows = [np.concatenate((old, batch.column(i).to_numpy())) for i, old in enumerate(rest)]
        whole = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0  # the last point may go on
        rest = [x[whole:] for x in rows]
        yield found(*(x[:whole] for x in rows))
    yield found(*rest)


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, blocks: int = 4) -> DataFrame:
    """Groups of documents connected by fingerprints at most ``radius`` bits apart.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``fingerprint`` (signed 64-bit integer) and
    ``component_id``, the smallest ``doc_id`` that can be reached over links.  Documents
    without words share the fingerprint 0 and are linked like any others.  A row without
    ``doc_id`` gets the component of its fingerprint but names none itself.  An empty table
    gives an empty result.

    Equal fingerprints are merged before the search, so copies cost nothing in it, and a
    meeting point is reached by a bounded number of distinct fingerprints, whatever the
    number of documents.
    """
    prints = settle(fingerprints(docs, shingle))
    distinct = settle(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).where("first IS NOT NULL")
    )
    points = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(f).alias("flips")) for m, f in ball(radius, blocks)])
    # Each row becomes hundreds, so the few partitions that hold the stored rows are dealt out first.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (
        distinct.repartition(parts, "fingerprint")
        .select("fingerprint", "first", F.explode(points).alias("p"))
        .select(
            F.col("fingerprint").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flips")).alias("point"),
            "fingerprint",
            "first",
        )
    )
    links = (
        met.repartition("point")
        .sortWithinPartitions("point")
        .mapInArrow(lambda batches: _links(batches, radius), "a long, b long")
    )
    roots = connected(links)
    grouped = settle(
        distinct.join(roots, distinct["first"] == roots["node"], "left").select(
            "fingerprint", F.coalesce("root", "first").alias("component_id")
        )
    )
    return prints.join(grouped, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with only the document of the smallest ``doc_id`` of each group; columns stay as they are.

    Rows with the same ``doc_id`` stay or go together, and rows without one stay.
    """
    groups = near_duplicates(docs, shingle, radius)
    copies = settle(groups.where("component_id <> doc_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
