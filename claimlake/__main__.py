"""Command line: run one job over a folder of source tables.

    python -m claimlake list
    python -m claimlake run fills_by_drug_class --tables /data/claims --show 20
    python -m claimlake run cleanse_fills --tables /data/claims --out /data/out/clean
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from claimlake.jobs.common import LASTING_LAKE_CONF
from claimlake.jobs import events, fills, gold, labels, lake, marts, model, patients

JOBS = {
    "dedupe_by_key": fills.dedupe_raw_fills,
    "parse_fill_dates": fills.fill_date_parsing,
    "fix_days_supply": fills.days_supply_fixing,
    "cast_currency": fills.currency_casting,
    "standardize_drug_names": fills.drug_name_standardizing,
    "quarantine_split": fills.prescriber_quarantine,
    "split_rejected": fills.rejected_split,
    "cleanse_fills": fills.cleanse_fills,
    "duplicate_claim_audit": fills.duplicate_claims,
    "claim_quality_profile": fills.quality_profile,
    "file_high_water_mark": fills.high_water_marks,
    "incremental_file_scan": fills.incremental_scan,
    "fills_incremental_load": fills.incremental_load,
    "fills_batch_replay": fills.batch_replay,
    "run_metrics": fills.load_run_metrics,
    "fills_reconciliation": fills.reconciliation,
    "qa_layer_counts": fills.check_layer_counts,
    "qa_fanout": fills.check_fanout,
    "qa_null_keys": fills.check_null_date_keys,
    "qa_column_types": fills.check_money_types,
    "qa_sum_match": fills.check_plan_paid_sum,
    "qa_quarantine_valid": fills.check_quarantine_valid,
    "build_star_schema": gold.build_star_schema,
    "date_dimension": gold.calendar_dimension,
    "publish_dimensions": gold.published_dimensions,
    "star_join": gold.star_join,
    "total_fills": gold.total_fills,
    "total_plan_paid": gold.total_plan_paid,
    "opioid_fills": gold.opioid_fills,
    "generic_dispensing_rate": gold.generic_dispensing_rate,
    "fills_by_drug_class": gold.fills_by_drug_class,
    "measures_by_dimension": gold.measures_by_channel_and_payer,
    "point_in_time_patient_join": gold.point_in_time_patients,
    "plan_mismatch_at_fill": gold.plan_mismatch,
    "scd2_initial_load": patients.initial_history,
    "scd2_apply": patients.apply_second_extract,
    "scd2_classify": patients.classify_second_extract,
    "scd2_current": patients.current_patients,
    "patient_history_load": patients.history_load,
    "latest_patient_row": patients.latest_patient_rows,
    "row_hash": patients.tracked_fingerprints,
    "masked_patient_view": patients.masked_patients,
    "paginated_api_scan": labels.api_page_scan,
    "flatten_labels": labels.flattened_labels,
    "latest_label_per_ndc": labels.latest_labels,
    "drug_label_ingest": labels.label_ingest,
    "drug_reference_load": labels.formulary_in_place,
    "drug_reference_mart": labels.drug_reference_mart,
    "prescriber_snapshot_load": labels.prescriber_snapshot,
    "load_entities": labels.entity_loads,
    "run_log": labels.run_log,
    "opioid_utilization_review": marts.opioid_review,
    "generic_rate_by_class": marts.generic_rate_by_class,
    "plan_cost_trend": marts.plan_cost_trend,
    "reject_rate": marts.reject_rate,
    "refill_gaps": marts.refill_gaps,
    "top_opioid_prescribers": marts.top_opioid_prescribers,
    "approx_distinct_patients_by_month": marts.distinct_patients_by_month,
    "plan_paid_quantiles_by_class": marts.plan_paid_quantiles,
    "pos_event_stream_ingest": events.event_ingest,
    "pos_event_stream_dedupe": events.event_dedupe,
    "event_status_hourly_stream": events.hourly_status,
    "event_status_reconcile": events.status_reconcile,
    "claim_status_stream": events.claim_status,
    "medication_adherence": marts.medication_adherence,
    "opioid_benzodiazepine_overlap": marts.opioid_benzodiazepine_overlap,
    "rejection_resolution": marts.rejection_resolution,
    "plan_cost_per_member": marts.plan_cost_per_member,
    "claims_lag_triangle": marts.claims_lag_triangle,
    "generic_switch_savings": marts.generic_switch_savings,
    "unenrolled_paid_fills": marts.unenrolled_paid_fills,
    "lake_refresh_cycle": lake.refresh_cycle,
    "refresh_failure_recovery": lake.refresh_recovery,
    "claims_report_pack": lake.report_pack,
    "masked_claims_publish": lake.masked_claims,
    "reject_risk_model": model.reject_risk,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimlake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding NAME.parquet source tables")
    run.add_argument("--lake", help="folder of a lake that lasts: loads build on earlier runs, reports read stored gold")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(f"{name:36s} {(JOBS[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = SparkSession.builder.appName(f"claimlake-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    if args.lake:
        spark.conf.set(LASTING_LAKE_CONF, args.lake)
    df = JOBS[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
