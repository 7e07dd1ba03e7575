"""Compression of vectors to short codes by product quantisation with ball k-means.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in the
part's codebook.  The codebooks are learnt from all vectors.  Every entry is the centre of a ball
that just holds the parts assigned to it.  Only entries less than twice the ball's radius away are
neighbours that could take parts over.  Parts in the ball's stable core, nearer to the centre
than half the way to the nearest neighbour, are not looked at again.  The rings around the core
tell how many of the neighbours, in order of distance, each other part is compared with.  All distances are
squares of integers, so the codes are those of an exhaustive search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.shared import discard, new_folder, settle

#: Vectors of one block, which is a row of the table that a round writes.
BLOCK = 1 << 14
#: Beyond this the squared distances of parts might not fit 64 bits.
LARGEST = 1 << 28
STATE = pa.schema(
    [("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string())), ("vectors", pa.binary()), ("codes", pa.binary()), ("totals", pa.list_(pa.int64()))]
)


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``x`` and those of ``y`` (or its only one)."""
    return ((x - y) ** 2).sum(axis=-1)


def reassigned(x: np.ndarray, codes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of ``x`` and its squared distance, starting from earlier ``codes``.

    Of equally near entries the first one wins.  Any ``codes`` give the same result; the better
    they are, the fewer distances are computed.
    """
    codes = codes.astype(np.int64)
    own = distances(x, entries[codes])
    between = distances(entries[:, None], entries[None])
    new, least = codes.copy(), own.copy()
    for entry in np.unique(codes):
        ball = np.flatnonzero(codes == entry)
        order = np.argsort(between[entry], kind="stable")
        order = order[(order != entry) & (between[entry, order] <= 4 * own[ball].max())]
        # How many neighbours are near enough to each part; none in the stable core.
        ring = np.searchsorted(between[entry, order], 4 * own[ball], side="right")
        for n, neighbour in enumerate(order):
            near = ball[ring > n]
            there = distances(x[near], entries[neighbour])
            better = (there < least[near]) | ((there == least[near]) & (neighbour < new[near]))
            new[near[better]], least[near[better]] = neighbour, there[better]
    return new.astype(np.uint8), least


def _part(vectors: np.ndarray, codebooks: np.ndarray, p: int) -> np.ndarray:
    width = codebooks.shape[2]
    return vectors[:, p * width : (p + 1) * width].astype(np.int64)


def _first_blocks(batches: Iterator[pa.RecordBatch], size: int, parts: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Blocks of integer vectors from rows of (id, vector, label), all with code 0."""

    def block(rows: pa.Table) -> pa.RecordBatch:
        values = rows.column(1).combine_chunks()
        flat = np.floor(values.flatten().to_numpy().astype(np.float64) * scale)
        if len(flat) != size * len(rows):
            raise ValueError(f"vectors must all have {size} components")
        if len(flat) and np.abs(flat).max() > LARGEST:
            raise ValueError(f"components beyond {LARGEST // scale} are too large for exact distances")
        cells = [rows.column(0).to_pylist(), rows.column(2).to_pylist(), flat.astype("<i4").tobytes(), bytes(len(rows) * parts), []]
        return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(cells, STATE.types)], schema=STATE)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK:
            yield block(pa.Table.from_batches(held))
            held = []
    if any(b.num_rows for b in held):
        yield block(pa.Table.from_batches(held))


def _next_blocks(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The blocks with new codes, and the count and the sum of the parts of each entry as ``totals``."""
    parts, entries, width = codebooks.shape
    for batch in batches:
        for row in range(batch.num_rows):
            vectors = np.frombuffer(batch.column(2)[row].as_buffer(), "<i4").reshape(-1, parts * width)
            codes = np.frombuffer(batch.column(3)[row].as_buffer(), np.uint8).reshape(-1, parts).copy()
            totals = np.zeros((parts, entries, width + 1), np.int64)
            for p in range(parts):
                x = _part(vectors, codebooks, p)
                codes[:, p], _ = reassigned(x, codes[:, p], codebooks[p])
                totals[p, :, 0] = np.bincount(codes[:, p], minlength=entries)
                np.add.at(totals[p, :, 1:], codes[:, p], x)
            kept = [batch.column(i).slice(row, 1) for i in range(3)]
            new = [pa.array([codes.tobytes()], pa.binary()), pa.array([totals.ravel()], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*kept, *new], schema=STATE)


def _coded_rows(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts, _, width = codebooks.shape
    for batch in batches:
        for row in range(batch.num_rows):
            vectors = np.frombuffer(batch.column(2)[row].as_buffer(), "<i4").reshape(-1, parts * width)
            codes = np.frombuffer(batch.column(3)[row].as_buffer(), np.uint8).reshape(-1, parts).copy()
            error = np.zeros(len(vectors), np.int64)
            for p in range(parts):
                codes[:, p], least = reassigned(_part(vectors, codebooks, p), codes[:, p], codebooks[p])
                error += least
            text = codes.tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row].values, batch.column(1)[row].values,
                 pa.array([text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)], pa.string()), pa.array(error)],
                ["vec_id", "label", "code", "error"],
            )


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The totals of all blocks of a task, added up."""
    total = 0
    for batch in batches:
        for row in batch.column(0):
            total = total + row.values.to_numpy()
    if not isinstance(total, int):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])


def _kept(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def _first_codebooks(kept: DataFrame, parts: int, entries: int, scale: int) -> np.ndarray | None:
    """The codebooks made of the vectors with the smallest ids; of rows that share one, the smallest vector."""
    ids = [r.vec_id for r in kept.select("vec_id").where("vec_id IS NOT NULL").distinct().orderBy("vec_id").limit(entries).collect()]
    rows = kept.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("embedding").alias("v")).orderBy("vec_id").collect()
    if not rows:
        return None
    if len({len(r.v) for r in rows}) > 1 or not rows[0].v or len(rows[0].v) % parts:
        raise ValueError(f"vectors must all have the same number of components, a multiple of {parts}")
    first = np.floor(np.array([r.v for r in rows], np.float64) * scale).astype(np.int64)
    return first.reshape(len(rows), parts, -1).transpose(1, 0, 2)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors``, and the codebooks (part, entry, component) that turn them back.

    ``vectors`` needs ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other columns
    are ignored.  Components are multiplied by ``scale`` and rounded down.  Returns one row per
    vector: ``vec_id``, ``label`` (as text), ``code`` (two hex digits for each part) and ``error``, the
    squared distance between the vector and what its code stands for.

    Vectors that are null or hold null or infinite components or NaN are left out.  Repeated rows are coded one by
    one.  Without vectors the result is empty.  Vectors of different lengths, or with components
    too large for exact distances, raise an error.  Each round writes all blocks with their
    new codes to the shared checkpoint folder, so a lost executor costs no more than its own tasks.
    """
    spark = vectors.sparkSession
    kept = _kept(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string")))
    codebooks = _first_codebooks(kept, parts, entries, scale)
    if codebooks is None:
        return spark.createDataFrame([], "vec_id long, label string, code string, error long"), np.empty((parts, 0, 0), np.int64)
    ddl = "ids array<long>, labels array<string>, vectors binary, codes binary, totals array<long>"
    size = codebooks.shape[0] * codebooks.shape[2]
    blocks = kept.mapInArrow(lambda b: _first_blocks(b, size, parts, scale), ddl)
    earlier = None
    for _ in range(rounds):
        path = new_folder(spark, "vectors")
        blocks.mapInArrow(lambda b, now=codebooks: _next_blocks(b, now), ddl).write.parquet(path)
        if earlier:
            discard(spark, earlier)
        blocks, earlier = spark.read.schema(ddl).parquet(path), path
        cells = blocks.select("totals").mapInArrow(_summed, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value"))
        totals = np.array([r.value for r in cells.orderBy("cell").collect()]).reshape(*codebooks.shape[:2], -1)
        counts = totals[:, :, :1]
        codebooks = np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), codebooks)
    last = codebooks
    return blocks.mapInArrow(lambda b: _coded_rows(b, last), "vec_id long, label string, code string, error long"), last


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the ``error`` of all vectors with the same label (nulls together)."""
    coded = settle(coded)
    # Stored first, so that Spark can split a label that very many vectors have.
    sums = settle(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
