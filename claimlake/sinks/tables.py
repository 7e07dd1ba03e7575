"""Table storage: a lake of Parquet tables in bronze, silver and gold layers.

Tables that are replaced are written as a new version in a folder of its own.  It becomes the
table only when a row of the version log points to it, so a write that fails leaves the old
version as it was, and several tables can change together.  Tables that only grow, like landed
files and logs, are plain folders.  Writes go through the DataFrame writer, so Spark does the
parallel, fault-tolerant I/O, and filters and column selections reach the scans.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake import session as _session

LAYERS = ("bronze", "silver", "gold", "ops")

# Append-only log of committed table versions, one row each.
VERSION_LOG = "table_versions"
VERSION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("as_of", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class Version:
    """One version of a table; ``as_of`` is the time it describes, in microseconds since 1970 (UTC)."""

    layer: str
    table: str
    path: str
    as_of: int | None = None


class Lake:
    """A set of layered tables under one root folder.

    An object sees the versions that were current when it first looked, and those it has
    written itself, so what it reads from several tables belongs together.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seen: list[Version] | None = None
        self._held: list[Version] | None = None  # written but not yet current, while tables change together

    @classmethod
    def for_run(cls, spark: SparkSession, name: str) -> "Lake":
        """A fresh, empty lake for one run of a job, under the configured lake root."""
        return cls(spark, f"{_session.lake_root(spark)}/{name}-{_session.new_run_id()}")

    def path(self, layer: str, table: str) -> str:
        if layer not in LAYERS and not layer.startswith("_"):
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{table}"

    def location(self, layer: str, table: str) -> str:
        """The folder that holds a table's current rows."""
        current = self.current_version(layer, table)
        return current.path if current else self.path(layer, table)

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table; a table never written reads as empty when a schema is given."""
        path = self.location(layer, table)
        return self.spark.read.parquet(path) if schema is None else self.read_path(path, schema)

    def exists(self, layer: str, table: str) -> bool:
        """Whether the table was ever written."""
        return bool(self.read(layer, table, T.StructType()).columns)

    def read_path(self, path: str, schema: T.StructType) -> DataFrame:
        """Read a table folder; an absent folder reads as empty with ``schema``.

        Spark looks the folder up in whatever file system the path belongs to.  Any other
        error is raised, so that a table that cannot be read never passes for an empty one.
        """
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def overwrite(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> str:
        """Replace a table's rows and schema, once all of ``df`` is written; returns the new folder.

        Reruns with the same input are idempotent.  Readers of the old version keep its files.
        """
        return self.commit_version(df, layer, table, partition_by=partition_by)

    def append(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> str:
        """Create the table on first use and append afterwards."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, table))
        return self.path(layer, table)

    @contextmanager
    def together(self) -> Iterator["Lake"]:
        """A lake whose replaced tables all become current at the end of the block, or none if it fails.

        Within the block the lake it gives reads the new versions, and everybody else the old ones.
        Blocks inside a block are part of it.
        """
        if self._held is not None:
            yield self
            return
        change = Lake(self.spark, self.root)
        change._seen, change._held = list(self._versions()), []
        yield change
        self._make_current(change._held)

    def commit_version(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        as_of: int | None = None,
        after: str | None = None,
        partition_by: list[str] | None = None,
    ) -> str:
        """Write a new version of a table to its own folder, then make it current.

        ``after`` is the folder of the version that this one builds upon: both then lie in one
        series, and readers can take rows from each.  Without it a new series starts.
        """
        version = _session.new_run_id()
        series = after.rsplit("/", 1)[0] if after else f"{self.path(layer, table)}.versions/series={version}"
        path = f"{series}/version={version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._make_current([Version(layer, table, path, as_of)])
        return path

    def _make_current(self, versions: list[Version]) -> None:
        """Point to new versions, with one file in the log, so that all of them appear at once."""
        if self._held is not None:
            self._held += versions
        elif versions:
            rows = self.spark.createDataFrame(
                [(v.layer, v.table, v.path, v.as_of) for v in versions], "layer string, table_name string, path string, as_of long"
            )
            pointers = rows.withColumn("as_of", F.timestamp_micros("as_of")).withColumn("committed_at", F.current_timestamp())
            self.append(pointers.select(*VERSION_LOG_SCHEMA.names).coalesce(1), "ops", VERSION_LOG)
        self._seen = [*self._versions(), *versions]

    def _versions(self) -> list[Version]:
        """All committed versions, oldest first; read once, as there is one row per table and run."""
        if self._seen is None:
            log = self.read_path(self.path("ops", VERSION_LOG), VERSION_LOG_SCHEMA).orderBy("committed_at")
            rows = log.select("layer", "table_name", "path", F.unix_micros("as_of")).collect()
            self._seen = [Version(*r) for r in rows]
        return self._seen

    def versions(self, layer: str, table: str) -> list[Version]:
        """The committed versions of a table, oldest first."""
        return [v for v in self._versions() if (v.layer, v.table) == (layer, table)]

    def current_version(self, layer: str, table: str) -> Version | None:
        """The table's latest committed version, if it has any."""
        return next(reversed(self.versions(layer, table)), None)

    def series(self, layer: str, table: str) -> list[Version]:
        """The versions that lie in one series with the table's latest one, oldest first."""
        current = self.current_version(layer, table)
        folder = current.path.rsplit("/", 1)[0] if current else None
        return [v for v in self.versions(layer, table) if v.path.rsplit("/", 1)[0] == folder]

    def read_series(self, layer: str, table: str, schema: T.StructType | str) -> DataFrame:
        """The rows of all versions in the table's latest series (empty if it was never written)."""
        paths = [v.path for v in self.series(layer, table)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def tables(self, layer: str) -> list[str]:
        """The names of all replaceable tables of a layer."""
        return sorted({v.table for v in self._versions() if v.layer == layer})
