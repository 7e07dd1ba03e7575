"""Copies of tables from an operations SQL database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest value of a numeric partition column, pushed to the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).collect()[0]
    return int(row["lo"] or 0), int(row["hi"] or 0)


def jdbc_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10000,
) -> DataFrame:
    """A whole table read in parallel ranges of a numeric column (one query per range).

    Without a numeric column the table is read by one query.  Text keys such as
    ``PRESC00000001`` can be ranged through a database view that exposes their number.
    """
    props = {**properties, "fetchsize": str(fetch_size)}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = key_bounds(spark, url, table, partition_column, props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def snapshot_to_bronze(lake, df: DataFrame, table: str) -> int:
    """Replace the bronze copy of a table with a fresh snapshot; returns its row count."""
    lake.overwrite(df, "bronze", table)
    return lake.read("bronze", table).agg(F.count(F.lit(1))).collect()[0][0]
