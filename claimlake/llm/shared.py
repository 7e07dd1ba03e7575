"""Pieces that several corpus operators use: written intermediate rows and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import session


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and go on from the written rows.

    Rows then survive the loss of any executor, are computed once however often they are
    read, and no longer carry the plan that made them.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        session.checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def settle_columns(df: DataFrame) -> DataFrame:
    """Like ``settle``, as a Parquet table: smaller for many narrow rows."""
    path = new_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: The folder for intermediate rows inside a ``scratch`` block.
_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """A name for a folder of this run in the cluster's shared checkpoint folder."""
    return f"{(_scratch.get() or session.checkpoint_dir(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Intermediate rows written inside the block lie in a folder of their own, which goes at its end.

    What the block computes must be written elsewhere before it ends.
    """
    folder = new_folder(spark, "scratch")
    token = _scratch.set(folder)
    spark.sparkContext.setCheckpointDir(folder)
    try:
        yield
    finally:
        _scratch.reset(token)
        session.checkpoint_dir(spark)
        discard(spark, folder)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote under a name from ``new_folder`` and that nothing reads any more."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def connected(links: DataFrame) -> DataFrame:
    """The connected components of an undirected graph of integer nodes.

    ``links`` has the columns ``a`` and ``b``.  Returns one row per linked node: ``node``
    and ``root``, the smallest node that it can reach (itself included).  Links of a node
    to itself and null ends are ignored; without links the result is empty.

    Alternates two rewirings until nothing changes: every node hands its larger neighbours
    to its smallest one, then its smaller ones.  The number of passes grows with the
    logarithm of the longest chain.  The smallest neighbour is found by aggregation, so a
    node with very many neighbours is never gathered in one task.
    """
    edges = settle(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if now == state:
            break
        state = now
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(lowest, "u")
        edges = settle(
            joined.where("v <> m").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
            .union(lowest.select("u", "m"))
            .distinct()
        )
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        edges.select("lo", "lo").distinct()
    )
