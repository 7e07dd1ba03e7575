"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes the documents that the one before left and returns those that stay, with the
same columns; the last one returns where each piece of each document goes.  Results are written
as Parquet to the cluster's shared folder, so a stage never repeats the work of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm import decontaminate, line_chunks, queries, rule_votes, shared, simhash


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the weighted quality rules keep, with all their columns, whatever these are called."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return rule_votes.judge(rows, carried=["row"]).where("kept").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that stood in others before; ``n_chars`` follows the text."""
    rest = line_chunks.drop_repeated_passages(docs, counted=False)
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontaminate.drop_contaminated(docs, queries.table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("repeated passages", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Only the result of the last stage stays in the shared folder.
    """
    docs, earlier = queries.table(spark, tables_dir, "documents"), None
    for _, stage in STAGES:
        path = shared.new_folder(spark, "corpus")
        with shared.scratch(spark):
            stage(spark, docs, tables_dir).write.parquet(path)
        if earlier:
            shared.discard(spark, earlier)
        docs, earlier = spark.read.parquet(path), path
    return docs
