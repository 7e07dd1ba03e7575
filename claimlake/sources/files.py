"""Landed files: headered CSV fill files and JSON-lines event files.

Both readers use declared schemas (no inference) and record where each row came from
using Spark's hidden ``_metadata`` file columns.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.events import parse_events
from claimlake.schemas import RAW_FILL_COLUMNS, RAW_FILL_CSV_SCHEMA


def _root_path(root: str) -> str:
    parsed = urlparse(root)
    return parsed.path if parsed.scheme else root


def relative_path(file_path: Column, root: str) -> Column:
    """The part of a file's path (a URI) below ``root``; the full path when outside it."""
    pattern = r"^.*?\Q" + _root_path(root).rstrip("/") + r"\E/(.*)$"
    rel = F.regexp_extract(file_path, pattern, 1)
    return F.when(rel == "", file_path).otherwise(rel)


CSV_OPTIONS = {
    "header": "true",
    # A header that differs from the declared columns fails the load.
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def with_file_columns(df: DataFrame, root: str) -> DataFrame:
    """Add ``_source_file`` (path below ``root``) and ``_file_modified_at`` from file metadata."""
    return df.select(
        *RAW_FILL_COLUMNS,
        relative_path(F.col("_metadata.file_path"), root).alias("_source_file"),
        F.col("_metadata.file_modification_time").alias("_file_modified_at"),
    )


# Every ``*.csv`` file below the given folder, at any depth.
RECURSIVE_CSV = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}


def read_fill_csv(spark: SparkSession, root: str, paths: str | list[str] | None = None) -> DataFrame:
    """Read landed fill CSV files: 21 text columns, empty fields as null, plus file metadata.

    Reads every ``*.csv`` below ``root`` (or the given ``paths``, which may hold globs);
    recorded paths are relative to ``root``.  Text is kept as written: no trimming, no
    inference.
    """
    reader = spark.read.schema(RAW_FILL_CSV_SCHEMA).options(**CSV_OPTIONS)
    if paths is None:
        return with_file_columns(reader.options(**RECURSIVE_CSV).csv(root), root)
    return with_file_columns(reader.csv(paths), root)


def stream_fill_csv(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fill CSV files below ``root`` as a stream of arriving files, oldest first.

    Files are never skipped for an old modification time (``maxFileAge`` is set far
    beyond any retention), and each path is processed once.
    """
    reader = (
        spark.readStream.schema(RAW_FILL_CSV_SCHEMA)
        .options(**CSV_OPTIONS)
        .options(**RECURSIVE_CSV)
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_file_columns(reader.csv(root), root)


def read_json_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Adjudication events from JSON-lines files, one per non-blank line.

    Lines are read as text so the raw line is kept in ``_raw``; blank lines give no
    row; a line that is not a JSON object gives nulls in the parsed fields.
    """
    lines = spark.read.text(paths).filter(F.trim(F.col("value")) != "")
    return parse_events(lines, payload_col="value")
