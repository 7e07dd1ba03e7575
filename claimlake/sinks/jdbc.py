"""Reloading dimension tables in an operations SQL database from landed files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def reload_table(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10000) -> None:
    """Replace a database table's rows, keeping its definition (truncate, then insert).

    Spark's JDBC writer truncates instead of dropping when ``truncate`` is set, so
    column types, keys and grants stay as the database defines them.  Rows are
    inserted in batches by every task in parallel.
    """
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties)
    )


def reload_from_files(
    spark: SparkSession, url: str, files: dict[str, str], properties: dict, fmt: str = "csv", options: dict | None = None
) -> dict[str, str]:
    """Reload each ``{table: path}``; a missing file is skipped and reported, not an error."""
    outcome = {}
    for table, path in files.items():
        try:
            df = spark.read.format(fmt).options(**(options or {"header": "true"})).load(path)
        except AnalysisException:
            outcome[table] = "skipped: file missing"
            continue
        reload_table(df, url, table, properties)
        outcome[table] = "reloaded"
    return outcome
