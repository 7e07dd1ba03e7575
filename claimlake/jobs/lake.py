"""Jobs over a lake that lasts from run to run: refreshes, recovery, stored reports and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.jobs.common import gold_fact, new_lake, source
from claimlake.jobs.gold import build_star_schema
from claimlake.operators import history as H
from claimlake.operators import marks as M
from claimlake.operators.star import enrich_fact
from claimlake.plans import fills as P
from claimlake.plans import gold as G
from claimlake.plans import patients as PP
from claimlake.plans import refresh as R
from claimlake.plans import reports
from claimlake.session import stored
from claimlake.sinks import catalog
from claimlake.sinks.tables import Lake
from claimlake.sources.tables import table_scan


def refresh_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh one lake twice and report the changes of every gold table.

    The first run takes the fill files and patient extracts up to the last extract but one,
    the second run what came later.  Gold tables get their names in the catalog after each run.
    """
    t = source(spark, tables_dir)
    lake = Lake.for_run(spark, "lake_refresh_cycle")
    sources = R.Sources(
        t.read("fills_raw"), t.read("patient_snapshots"), t.read("formulary_drugs"), t.read("prescriber_roster"),
        t.read("pharmacies"), t.read("health_plans"),
    )
    times = PP.extract_times(sources.snapshots)
    report, gold = None, {}
    for run_no, up_to in ((1, times[-2:][0] if times else None), (2, None)):
        R.refresh(lake, sources, up_to)
        catalog.publish_layer(lake)
        changes, gold = R.gold_changes(lake, gold)
        changes = changes.select(F.lit(run_no).alias("run_no"), "*")
        report = changes if report is None else report.unionByName(changes)
    return report


class InterruptedRefresh(RuntimeError):
    """A refresh was stopped on purpose, to show that it leaves all tables whole."""


def _present_tables(lake: Lake, run_no: int, status: str) -> DataFrame:
    """Size and plan-paid total of the four claims tables as a reader finds them."""
    tables = {
        "fact_fills": P.read_clean(lake),
        "fact_fills_quarantine": P.read_quarantine(lake),
        G.FACT: lake.read("gold", G.FACT),
        G.DIM_DATE: lake.read("gold", G.DIM_DATE),
    }
    rows = None
    for name, table in tables.items():
        paid = F.sum("plan_paid_amount") if "plan_paid_amount" in table.columns else F.lit(None)
        row = table.agg(F.count(F.lit(1)).alias("row_count"), paid.cast("decimal(20,2)").alias("plan_paid")).select(
            F.lit(run_no).alias("run_no"), F.lit(name).alias("table_name"), F.lit(status).alias("status"), "row_count", "plan_paid"
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows


def refresh_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show what readers find after a refresh, after one that fails halfway, and after its retry.

    The first run takes the fill files up to the stored mark.  The second takes all others, and
    is stopped when clean fills and the gold fact are written, but not yet the date dimension.
    """
    t = source(spark, tables_dir)
    lake = Lake.for_run(spark, "refresh_failure_recovery")
    drugs, marks = t.read("formulary_drugs"), t.read("load_marks")
    stored_mark = M.current_mark(marks, "fills").select(F.unix_micros("last_watermark_utc")).first()[0]

    def gold(new: Lake) -> None:
        G.build_fact(new, P.read_clean(new), drugs)

    def interrupted(new: Lake) -> None:
        new.overwrite(enrich_fact(P.read_clean(new), drugs), "gold", G.FACT)
        raise InterruptedRefresh("stopped before the date dimension was written")

    report = None
    for run_no, up_to, then in ((1, stored_mark, gold), (2, None, interrupted), (3, None, gold)):
        status = "succeeded"
        try:
            P.incremental_fills_load(
                lake, t.read("fills_raw"), drugs, t.read("prescriber_roster"), upper_mark=up_to, pipeline_name="claims_refresh", then=then
            )
        except InterruptedRefresh:
            status = "failed"
        found = _present_tables(Lake(spark, lake.root), run_no, status)
        report = found if report is None else report.unionByName(found)
    return report


def report_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store gold once, then run all standing reports from it and store each under its name."""
    lake = Lake.for_run(spark, "claims_report_pack")
    build_star_schema(spark, tables_dir, lake)
    summary = reports.store_reports(lake)
    catalog.publish_layer(lake)
    return summary


def _masked_claims(fact: DataFrame, patients: DataFrame) -> DataFrame:
    """Each fill with its patient's masked names and date of birth; without a known patient these are null."""
    masked = PP.masked(patients).select(F.col("patient_id").alias("__patient"), "first_name", "last_name", "date_of_birth", "state")
    joined = fact.join(masked, CF.spread_nulls("patient_id", "fill_id") == F.col("__patient"), "left")
    return joined.select(
        "fill_id", "patient_id", "first_name", "last_name", "date_of_birth", "state", "fill_date_parsed", "drug_name", "drug_class", "plan_paid_amount"
    )


def masked_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the claims fact with masked patient details as a table of its own, and publish its name.

    The table holds no unmasked value, so its readers need no access to patient rows.
    """
    t = source(spark, tables_dir)
    lake = new_lake(spark, "masked_claims_publish")
    patients = stored(H.current_rows(PP.history_in_one_pass(t.read("patient_snapshots"))))
    lake.overwrite(_masked_claims(gold_fact(t), patients), "gold", "claims_masked")
    return table_scan(spark, catalog.publish(spark, "claims_masked", lake.location("gold", "claims_masked")))
