"""Names in the catalog for stored tables, so that later sessions and other users can read them."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from claimlake.sinks.tables import Lake

# The database that holds the names.
DATABASE = "claims_gold"


def publish(spark: SparkSession, name: str, location: str, database: str = DATABASE) -> str:
    """Give the Parquet table at ``location`` a lasting name, or point the name to it; returns the full name.

    Only the entry in the catalog changes, never a file.  A name with the same columns is switched in one step, so
    that readers always find a table.  A name that doesn't belong to an external table is refused.
    """
    if not all(re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", part) for part in (name, database)):
        raise ValueError(f"invalid name: {database}.{name}")
    full = f"{database}.{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(full):
        if spark.catalog.getTable(full).tableType != "EXTERNAL":
            raise ValueError(f"{full} exists and is not an external table; refusing to replace it")
        if spark.table(full).schema == spark.read.parquet(location).schema:
            spark.sql(f"ALTER TABLE {full} SET LOCATION :location", {"location": location})
            spark.catalog.refreshTable(full)
            return full
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(full, path=location, source="parquet")
    return full


def publish_layer(lake: Lake, layer: str = "gold", database: str = DATABASE) -> list[str]:
    """Give every replaceable table of a layer its name in the catalog."""
    return [publish(lake.spark, name, lake.location(layer, name), database) for name in lake.tables(layer)]
