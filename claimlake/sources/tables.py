"""Reading source tables kept as Parquet in one folder (one ``NAME.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class TableFolder:
    """Source tables stored as ``{folder}/{name}.parquet``.

    Reads are plain Parquet scans, so filters and column selections made later reach
    the scan (pushed filters, pruned read schema).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df.select(*columns) if columns else df

    def stream(self, name: str) -> DataFrame:
        """The table as a stream of its files, from the start (backlog included)."""
        schema = self.spark.read.parquet(self.path(name)).schema
        return (
            self.spark.readStream.schema(schema)
            .option("basePath", self.folder)
            .option("maxFileAge", "36500d")  # files with an old time count too
            .parquet(f"{self.folder}/{name}[.]parquet")
        )


def table_scan(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """A catalog table, optionally reduced to some columns."""
    df = spark.table(name)
    return df.select(*columns) if columns else df
