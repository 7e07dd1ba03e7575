"""Drug-label load: page through the API responses, flatten, stamp, keep the latest per code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.operators import labels as L
from claimlake.operators.cleanse import stamp_ingestion
from claimlake.sinks.tables import Lake

BRONZE_LABELS = "drug_label_raw"
SILVER_LABELS = "drug_label_enrichment"

SILVER_LABEL_COLUMNS = L.FLAT_LABEL_COLUMNS + ["_ingested_at"]


def flattened_scan(responses: DataFrame, page_size: int = 100, max_records: int | None = None) -> DataFrame:
    """Records of the paged scan, flattened, with their positions and fetch times."""
    return L.flatten_records(L.scan_pages(responses, page_size, max_records))


def ingest_labels(
    lake: Lake, responses: DataFrame, as_of=None, page_size: int = 100, max_records: int | None = None
) -> DataFrame:
    """Overwrite bronze with every flattened record and silver with one label per code.

    Every record is stamped with the run's ``as_of`` (by default the time of the latest
    response read, so reruns stamp the same value).  As all records share that stamp,
    the label kept per code is the one at the smallest position; null codes form one
    group.  A page that never succeeded fails the run before anything is written.
    """
    records = flattened_scan(responses, page_size, max_records)
    if as_of is None:
        as_of = CF.instant(records.agg(F.unix_micros(F.max("ingested_at"))).first()[0])
    bronze = stamp_ingestion(records, as_of).drop("ingested_at")
    lake.overwrite(bronze, "bronze", BRONZE_LABELS)
    stored = lake.read("bronze", BRONZE_LABELS)
    latest = L.latest_label_per_code(stored.withColumnRenamed("_ingested_at", "ingested_at"))
    silver = latest.select(*L.FLAT_LABEL_COLUMNS, F.col("ingested_at").alias("_ingested_at"))
    lake.overwrite(silver, "silver", SILVER_LABELS)
    return lake.read("silver", SILVER_LABELS)

