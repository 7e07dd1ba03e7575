"""Shared reference tables read in place, without copying."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class MissingReferenceError(RuntimeError):
    """The shared location holds no readable table."""


def register_external_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Expose a table stored elsewhere as an external catalog table and read it.

    The location is checked first (a missing one fails); the catalog entry is
    re-pointed at ``location`` on every call (dropping an external table removes only
    its catalog entry, never files), and the table is refreshed so newly added files
    are seen.
    """
    if not _NAME.match(name) or not re.match(r"^[A-Za-z0-9]+$", fmt):
        raise ValueError(f"invalid table name or format: {name!r}, {fmt!r}")
    try:
        spark.read.format(fmt).load(location).schema
    except AnalysisException as exc:
        raise MissingReferenceError(f"shared table {name!r} not found at {location}") from exc
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name!r} exists and is not an external table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=location, source=fmt)
    spark.catalog.refreshTable(name)
    return spark.table(name)
