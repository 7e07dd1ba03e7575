"""Jobs over reference data: drug labels, the formulary, dimension snapshots and entity loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimlake.jobs.common import new_lake, source
from claimlake.operators import labels as L
from claimlake.operators.cleanse import drug_reference
from claimlake.operators.dedupe import first_by_columns
from claimlake.plans import entities as E
from claimlake.plans import fills as P
from claimlake.plans import labels as PL
from claimlake.plans import runs
from claimlake.sources.external import register_external_table

# Catalog name under which the shared formulary is exposed.
FORMULARY_TABLE = "shared_formulary_drugs"

# The label API's terms allow this many records per run.
MAX_RECORDS = 5000


def api_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label records read page by page up to min(reported total, 5,000), as JSON text."""
    t = source(spark, tables_dir)
    return L.scan_pages(t.read("label_pages"), 100, MAX_RECORDS).select("position", "record_json")


def flattened_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the latest successful page per skip, flattened to seven columns."""
    t = source(spark, tables_dir)
    records = L.page_records(L.latest_successful_pages(t.read("label_pages")))
    return L.flatten_records(records).select("position", *L.FLAT_LABEL_COLUMNS)


def latest_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently fetched flattened label per drug code."""
    t = source(spark, tables_dir)
    records = L.page_records(L.latest_successful_pages(t.read("label_pages")))
    latest = L.latest_label_per_code(L.flatten_records(records))
    return latest.select("ndc", "position", *[c for c in L.FLAT_LABEL_COLUMNS if c != "ndc"], "ingested_at")


def label_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page through the label API, flatten, stamp, and keep the latest label per code."""
    t = source(spark, tables_dir)
    lake = new_lake(spark, "drug_label_ingest")
    return PL.ingest_labels(lake, t.read("label_pages"), max_records=MAX_RECORDS).select(*PL.SILVER_LABEL_COLUMNS)


def formulary_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared formulary exposed without copying, published to silver one row per code."""
    t = source(spark, tables_dir)
    lake = new_lake(spark, "drug_reference_load")
    shared = register_external_table(spark, FORMULARY_TABLE, t.path("formulary_drugs"))
    lake.overwrite(drug_reference(shared), "silver", "dim_drugs")
    return lake.read("silver", "dim_drugs")


def drug_reference_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each formulary drug blended with its label, matched on normalised generic name."""
    t = source(spark, tables_dir)
    lake = new_lake(spark, "drug_reference_mart")
    labels = PL.ingest_labels(lake, t.read("label_pages"), max_records=MAX_RECORDS)
    mart = L.blend_with_labels(drug_reference(t.read("formulary_drugs")), labels)
    lake.overwrite(mart, "gold", "dim_drug_reference_mart")
    return lake.read("gold", "dim_drug_reference_mart")


def prescriber_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace bronze and silver prescribers with the current extract, one row per prescriber."""
    t = source(spark, tables_dir)
    lake = new_lake(spark, "prescriber_snapshot_load")
    raw_obs, kept_obs = Observation("raw"), Observation("kept")
    roster = t.read("prescriber_roster").observe(raw_obs, F.count(F.lit(1)).alias("n"))
    lake.overwrite(roster, "bronze", "dim_prescribers")
    deduped = first_by_columns(lake.read("bronze", "dim_prescribers")).observe(kept_obs, F.count(F.lit(1)).alias("n"))
    lake.overwrite(deduped, "silver", "dim_prescribers")
    counts = {"raw_rows": raw_obs.get.get("n", 0), "deduplicated_rows": kept_obs.get.get("n", 0)}
    runs.record_counts(lake, runs.new_run_id(), "prescriber_snapshot_load", "prescribers", counts)
    return lake.read("silver", "dim_prescribers")


def _sources(t) -> E.Sources:
    spark = t.spark
    return E.Sources(
        table=t.read,
        snapshots=t.read("patient_snapshots"),
        formulary=lambda: register_external_table(spark, FORMULARY_TABLE, t.path("formulary_drugs")),
        label_responses=t.read("label_pages"),
        max_labels=MAX_RECORDS,
    )


def entity_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every active entity of the control table to silver; one outcome row per entity."""
    t = source(spark, tables_dir)
    lake = new_lake(spark, "load_entities")
    return E.load_entities(lake, t.read("entity_config"), _sources(t))


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fills incremental run and one entity load recorded in a new run log."""
    t = source(spark, tables_dir)
    lake = new_lake(spark, "run_log")
    runs.seed_marks(lake, t.read("load_marks"))
    P.incremental_fills_load(lake, t.read("fills_raw"), t.read("formulary_drugs"), t.read("prescriber_roster"))
    E.load_entities(lake, t.read("entity_config"), _sources(t))
    log = runs.read_run_log(lake).withColumn("rows_processed", F.col("rows_processed").cast("int"))
    return log.select(*runs.RUN_LOG_SCHEMA.fieldNames()).orderBy(F.col("run_timestamp"))
