"""Session settings the library relies on, and where it keeps the tables it writes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "claimlake.lake.root"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs to a session, whoever built it.

    Times are UTC instants, so the session time zone is pinned to UTC; date-only text
    then parses to midnight UTC.  Adaptive execution re-plans joins and aggregations
    from runtime sizes (broadcasting a side only once its real size is known to be
    small, splitting skewed partitions); these are Spark defaults, set here explicitly.
    Tables partitioned by a flag are written without sorting all rows by it first.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "4")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, made the SparkContext's checkpoint folder.

    ``spark.checkpoint.dir`` (the folder the cluster names) when the session has it;
    otherwise a ``_checkpoints`` folder under the lake root.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or f"{lake_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there, so it is computed once."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def lake_root(spark: SparkSession) -> str:
    """Root folder of the bronze, silver and gold tables.

    ``claimlake.lake.root`` when set; else a folder under the shared checkpoint folder
    (``spark.checkpoint.dir``).  With neither, a session on a single machine uses its warehouse
    folder, and one on a cluster raises an error, as other machines might not see that folder.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return shared.rstrip("/") + "/claimlake"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {LAKE_ROOT_CONF} or spark.checkpoint.dir to a folder that all machines share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/claimlake"


def new_run_id() -> str:
    """Text unique per run, shared by every row a run writes."""
    return uuid.uuid4().hex
