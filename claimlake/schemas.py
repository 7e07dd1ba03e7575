"""Declared schemas and column lists of the claim tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 claim columns of a landed fill file, in file order.
RAW_FILL_COLUMNS = [
    "fill_id",
    "patient_id",
    "prescriber_id",
    "pharmacy_id",
    "plan_id",
    "ndc",
    "drug_name",
    "fill_date",
    "days_supply",
    "quantity_dispensed",
    "refill_number",
    "is_refill",
    "channel",
    "reject_code",
    "ingredient_cost",
    "dispensing_fee",
    "copay_amount",
    "plan_paid_amount",
    "total_paid_amount",
    "_source_system",
    "_ingested_at",
]

# File metadata recorded with each landed row.
FILE_COLUMNS = ["_source_file", "_file_modified_at"]

MONEY_COLUMNS = [
    "ingredient_cost",
    "dispensing_fee",
    "copay_amount",
    "plan_paid_amount",
    "total_paid_amount",
]

MONEY_TYPE = T.DecimalType(10, 2)

RAW_FILL_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_FILL_COLUMNS])

RAW_FILL_SCHEMA = T.StructType(
    RAW_FILL_CSV_SCHEMA.fields
    + [T.StructField("_source_file", T.StringType(), True), T.StructField("_file_modified_at", T.TimestampType(), True)]
)

# Columns of clean fills, in order.
CLEAN_FILL_COLUMNS = [
    "fill_id",
    "patient_id",
    "prescriber_id",
    "pharmacy_id",
    "plan_id",
    "ndc",
    "drug_name",
    "fill_date_parsed",
    "days_supply",
    "quantity_dispensed",
    "refill_number",
    "is_refill",
    "channel",
    "reject_code",
    *MONEY_COLUMNS,
    "_source_system",
    "_ingested_at",
]

CLEAN_FILL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CLEAN_FILL_COLUMNS[:7]]
    + [
        T.StructField("fill_date_parsed", T.TimestampType()),
        T.StructField("days_supply", T.IntegerType()),
        T.StructField("quantity_dispensed", T.IntegerType()),
        T.StructField("refill_number", T.IntegerType()),
        T.StructField("is_refill", T.BooleanType()),
        T.StructField("channel", T.StringType()),
        T.StructField("reject_code", T.StringType()),
    ]
    + [T.StructField(c, MONEY_TYPE) for c in MONEY_COLUMNS]
    + [T.StructField("_source_system", T.StringType()), T.StructField("_ingested_at", T.TimestampType())]
)

DRUG_ATTRIBUTE_COLUMNS = ["drug_class", "is_opioid", "is_controlled_substance", "is_generic"]

PATIENT_COLUMNS = ["patient_id", "first_name", "last_name", "date_of_birth", "gender", "state", "plan_id"]

PATIENT_TRACKED_COLUMNS = ["plan_id", "state"]

HISTORY_COLUMNS = PATIENT_COLUMNS + ["_row_hash", "effective_start_date", "effective_end_date", "is_current"]

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("plan_id", T.StringType()),
        T.StructField("_row_hash", T.StringType()),
        T.StructField("effective_start_date", T.TimestampType()),
        T.StructField("effective_end_date", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)

# One adjudication event as sent by the point-of-sale systems (times as text).
EVENT_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("fill_id", T.StringType()),
        T.StructField("pharmacy_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_timestamp", T.StringType()),
    ]
)

EVENT_COLUMNS = ["event_id", "event_type", "fill_id", "pharmacy_id", "status", "event_timestamp"]

_ARR = T.ArrayType(T.StringType())

# The fields of a drug-label record that are read; everything else stays in the raw JSON.
LABEL_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(
            "openfda",
            T.StructType(
                [
                    T.StructField("product_ndc", _ARR),
                    T.StructField("brand_name", _ARR),
                    T.StructField("generic_name", _ARR),
                    T.StructField("manufacturer_name", _ARR),
                    T.StructField("route", _ARR),
                ]
            ),
        ),
        T.StructField("warnings", _ARR),
    ]
)

# A page of the label API: records are kept as raw JSON text for later flattening.
LABEL_PAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField(
                        "results",
                        T.StructType(
                            [
                                T.StructField("skip", T.LongType()),
                                T.StructField("limit", T.LongType()),
                                T.StructField("total", T.LongType()),
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField("results", T.ArrayType(T.StringType())),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_processed", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("run_timestamp", T.TimestampType()),
    ]
)

MARK_SCHEMA = T.StructType(
    [
        T.StructField("entity_name", T.StringType()),
        T.StructField("last_watermark_utc", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

# Counts a load measured, one row per metric.
LOAD_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)
