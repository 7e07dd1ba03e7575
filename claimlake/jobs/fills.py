"""Jobs over raw fills: cleansing steps, the silver load, incremental landing and checks.

Each job takes a Spark session and the folder holding the source tables, and returns
its result as a DataFrame.  Jobs that load tables write them to a fresh lake under the
configured lake root and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.jobs.common import flagged_fills, gold_fact, new_lake, source
from claimlake.operators import cleanse as C
from claimlake.operators import marks as M
from claimlake.operators import marts
from claimlake.operators import quality as Q
from claimlake.operators import star as S
from claimlake.plans import fills as P
from claimlake.plans import patients as PP
from claimlake.plans import runs
from claimlake.plans.gold import FACT
from claimlake.schemas import MONEY_COLUMNS


def dedupe_raw_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw fill row per claim key, the most recently ingested submission surviving."""
    t = source(spark, tables_dir)
    return C.dedupe_fills(t.read("fills_raw"))


def fill_date_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct fill date text with the timestamp it parses to (null when no layout fits)."""
    t = source(spark, tables_dir)
    texts = t.read("fills_raw", ["fill_date"]).distinct()
    return texts.select("fill_date", CF.parse_fill_date("fill_date").alias("fill_date_parsed"))


def days_supply_fixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct days-supply text with its non-negative integer value."""
    t = source(spark, tables_dir)
    texts = t.read("fills_raw", ["days_supply"]).distinct()
    return texts.select(F.col("days_supply").alias("days_supply_raw"), CF.parse_abs_int("days_supply").alias("days_supply"))


def currency_casting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct money text of the five amount columns with its DECIMAL(10,2) value."""
    t = source(spark, tables_dir)
    texts = (
        t.read("fills_raw", MONEY_COLUMNS)
        .select(F.explode(F.array(*MONEY_COLUMNS)).alias("raw"))
        .filter(F.col("raw").isNotNull())
        .distinct()
    )
    return texts.select("raw", CF.parse_money("raw").alias("amount"))


def drug_name_standardizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (drug code, raw name) pair with the formulary spelling."""
    t = source(spark, tables_dir)
    pairs = t.read("fills_raw", ["ndc", "drug_name"]).distinct()
    standard = C.standardize_drug_names(pairs.withColumn("drug_name_raw", F.col("drug_name")), t.read("formulary_drugs"))
    return standard.select("ndc", "drug_name_raw", "drug_name")


def prescriber_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deduplicated claim with its prescriber and whether it is quarantined."""
    t = source(spark, tables_dir)
    deduped = C.dedupe_fills(t.read("fills_raw")).select("fill_id", "prescriber_id")
    return C.flag_unknown_key(deduped, t.read("prescriber_roster"), "prescriber_id").select(
        "fill_id", "prescriber_id", "quarantined"
    )


def rejected_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean claim with its reject code and whether it was rejected."""
    t = source(spark, tables_dir)
    clean = flagged_fills(t).filter(~F.col("quarantined"))
    return C.with_rejected_flag(clean).select("fill_id", "reject_code", "rejected")


def cleanse_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse all landed raw fills where they lie, rebuild the clean and quarantine tables, log the run.

    Returns the stored clean and quarantined claims with the ``quarantined`` flag.
    """
    t = source(spark, tables_dir)
    lake = new_lake(spark, "cleanse_fills")
    P.cleanse_fills_load(lake, t.read("formulary_drugs"), t.read("prescriber_roster"), raw=t.read("fills_raw"))
    clean = P.read_clean(lake).withColumn("quarantined", F.lit(False))
    return clean.unionByName(P.read_quarantine(lake).withColumn("quarantined", F.lit(True)))


def duplicate_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims landed more than once, with copy counts, ingest span and whether copies differ."""
    t = source(spark, tables_dir)
    return marts.duplicate_claim_audit(t.read("fills_raw"))


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next file mark per entity: the later of its stored mark and its newest landed file."""
    t = source(spark, tables_dir)
    newest = M.newest_file(t.read("fills_raw", ["_file_modified_at"]), "fills")
    return M.high_water_marks(t.read("load_marks"), newest)


def incremental_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fill rows of files modified after the stored mark and up to the new mark."""
    t = source(spark, tables_dir)
    bounds = M.high_water_marks(t.read("load_marks"), M.newest_file(t.read("fills_raw", ["_file_modified_at"]), "fills"))
    found = bounds.filter(F.col("entity_name") == "fills").select(F.unix_micros("old_mark"), F.unix_micros("new_mark")).first()
    return M.files_between(t.read("fills_raw"), *(found or (M.seed(), None)))


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental run: land new fill files, rebuild silver, advance the mark, log the run."""
    t = source(spark, tables_dir)
    lake = new_lake(spark, "fills_incremental_load")
    runs.seed_marks(lake, t.read("load_marks"))
    result = P.incremental_fills_load(lake, t.read("fills_raw"), t.read("formulary_drugs"), t.read("prescriber_roster"))
    schema = (
        "entity_name string, old_mark bigint, new_mark bigint, files_landed bigint, rows_landed bigint, "
        "distinct_fills bigint, rows_clean bigint, rows_quarantined bigint, status string"
    )
    row = {k: CF.micros(v) if k.endswith("_mark") else v for k, v in result.as_row().items()}
    times = {c: F.timestamp_micros(c) for c in ("old_mark", "new_mark")}
    return spark.createDataFrame([tuple(row.values())], schema).withColumns(times)


def batch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay incremental loads over the recorded mark windows, then one open-ended run.

    Bronze starts empty and the mark at the seed; each run lands the files of its
    window and rebuilds silver; the last run's totals equal one full cleanse.
    """
    t = source(spark, tables_dir)
    lake = new_lake(spark, "fills_batch_replay")
    marks = t.read("load_marks").filter(
        (F.col("entity_name") == "fills") & (F.col("last_watermark_utc") > M.seed())
    )
    cutoffs = [r[0] for r in marks.select(F.unix_micros("last_watermark_utc").alias("t")).distinct().orderBy("t").collect()]
    drugs, roster, landing = t.read("formulary_drugs"), t.read("prescriber_roster"), t.read("fills_raw")
    rows = []
    for i, cutoff in enumerate([*cutoffs, None], start=1):
        r = P.incremental_fills_load(lake, landing, drugs, roster, upper_mark=cutoff, pipeline_name="fills_batch_replay")
        rows.append((i, cutoff, r.files_landed, r.rows_landed, r.rows_clean, r.rows_quarantined))
    schema = (
        "run_no int, window_end bigint, files_landed bigint, rows_landed bigint, clean_total bigint, "
        "quarantined_total bigint"
    )
    return spark.createDataFrame(rows, schema).withColumn("window_end", F.timestamp_micros("window_end"))


def load_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts a load exposes: the fills cleanse and the latest patient extract's changes."""
    t = source(spark, tables_dir)
    lake = new_lake(spark, "run_metrics")
    c = P.cleanse_to_silver(lake, t.read("fills_raw"), t.read("formulary_drugs"), t.read("prescriber_roster"))
    history = PP.load_history(lake, t.read("patient_snapshots"))
    last = history[-1]
    rows = [
        ("cleanse_fills", "raw_rows", c.raw_rows),
        ("cleanse_fills", "distinct_fills", c.distinct_fills),
        ("cleanse_fills", "clean_rows", c.clean_rows),
        ("cleanse_fills", "quarantined_rows", c.quarantined_rows),
        ("patient_history_load", "changed", last.changed),
        ("patient_history_load", "new", last.new),
        ("patient_history_load", "unchanged", last.unchanged),
    ]
    return spark.createDataFrame(rows, "job string, metric string, value bigint")


def reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, keys, types and plan-paid totals reconciled across raw, clean, quarantine and gold."""
    t = source(spark, tables_dir)
    lake = new_lake(spark, "fills_reconciliation")
    P.cleanse_to_silver(lake, t.read("fills_raw"), t.read("formulary_drugs"), t.read("prescriber_roster"))
    clean, quarantine = P.read_clean(lake), P.read_quarantine(lake)
    lake.overwrite(S.enrich_fact(clean, t.read("formulary_drugs")), "gold", "fact_pharmacy_fills")
    gold = lake.read("gold", "fact_pharmacy_fills")
    return Q.reconcile_fills(t.read("fills_raw"), clean, quarantine, gold, t.read("prescriber_roster"))



def quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing quality of raw fills per source system and ingest month."""
    t = source(spark, tables_dir)
    return Q.claim_quality_profile(t.read("fills_raw"), t.read("pharmacies"))


def _layers(spark: SparkSession, tables_dir: str):
    t = source(spark, tables_dir)
    flagged = flagged_fills(t)
    clean = flagged.filter(~F.col("quarantined")).drop("quarantined")
    quarantine = flagged.filter(F.col("quarantined")).drop("quarantined")
    return t, clean, quarantine, gold_fact(t)


def check_layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze holds at least the clean plus quarantined claims."""
    t, clean, quarantine, _ = _layers(spark, tables_dir)
    return Q.layer_counts(t.read("fills_raw"), clean, quarantine)


def check_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold holds exactly the clean claims (more would mean a duplicated dimension key)."""
    _, clean, _, gold = _layers(spark, tables_dir)
    return Q.fanout(clean, gold)


def check_null_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold claims without a date key, i.e. fill dates that did not parse."""
    _, _, _, gold = _layers(spark, tables_dir)
    return Q.null_keys(gold)


def check_money_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five money columns of the stored gold fact exist and are decimal."""
    lake = new_lake(spark, "qa_column_types")
    _, _, _, gold = _layers(spark, tables_dir)
    if not lake.exists("gold", FACT):
        lake.overwrite(gold, "gold", FACT)
    return Q.column_types(lake.read("gold", FACT))


def check_plan_paid_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan-paid total is exactly equal in clean and gold."""
    _, clean, _, gold = _layers(spark, tables_dir)
    return Q.sum_match(clean, gold)


def check_quarantine_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No quarantined claim has a prescriber that exists in the roster."""
    t, _, quarantine, _ = _layers(spark, tables_dir)
    return Q.quarantine_valid(quarantine, t.read("prescriber_roster"))
