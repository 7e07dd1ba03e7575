"""Fill files loaded as they arrive, one run at a time.

A file stream lists the landing folder, hands each new file to one micro-batch and
records it in the checkpoint, so a restart resumes where it stopped and no file is
processed twice.  Each micro-batch appends its rows to bronze and rebuilds clean and
quarantined fills from all of bronze.

``foreachBatch`` may replay a batch after a failure; bronze is partitioned by batch
id and written with dynamic partition overwrite, so a replay rewrites its own rows
instead of adding them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlake.plans import fills as P
from claimlake.schemas import RAW_FILL_SCHEMA
from claimlake.sinks.tables import Lake
from claimlake.sources.files import stream_fill_csv

BATCH_COLUMN = "_load_batch"
BRONZE_STREAMED = "fact_fills_raw_streamed"


def read_streamed_bronze(lake: Lake) -> DataFrame:
    """Bronze rows landed by the file stream, without the batch column."""
    return lake.read("bronze", BRONZE_STREAMED).select(*RAW_FILL_SCHEMA.fieldNames())


def load_file_batch(lake: Lake, drugs: DataFrame, prescribers: DataFrame):
    """The per-batch work: land the batch's rows, then rebuild silver from all of bronze."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BATCH_COLUMN, F.lit(batch_id))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(lake.path("bronze", BRONZE_STREAMED))
        )
        P.cleanse_to_silver(lake, read_streamed_bronze(lake), drugs, prescribers)

    return handle


def fills_file_stream(
    lake: Lake,
    root: str,
    checkpoint: str,
    drugs: DataFrame,
    prescribers: DataFrame,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Start (and by default run until caught up) the load of CSV files arriving below ``root``."""
    files = stream_fill_csv(lake.spark, root, max_files_per_trigger)
    writer = files.writeStream.foreachBatch(load_file_batch(lake, drugs, prescribers)).option(
        "checkpointLocation", checkpoint
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query


def files_landed(lake: Lake) -> DataFrame:
    """One row per landed file: path, modification time and raw rows."""
    return (
        read_streamed_bronze(lake)
        .groupBy(F.col("_source_file").alias("source_file"))
        .agg(F.max("_file_modified_at").alias("file_modified_at"), F.count(F.lit(1)).alias("rows_landed"))
    )
