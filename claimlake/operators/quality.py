"""Reconciliation checks across the raw, clean, quarantine and gold fills.

Each check is one row ``(check, subject, expected, actual, passed)`` with expected and
actual as decimal text, so counts, sums and type names share one schema.  Counts and
sums are single-row aggregates computed on the executors; the checks are joined as
one-row frames and never collect data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake import functions as CF
from claimlake.operators.dedupe import first_by_columns
from claimlake.schemas import MONEY_COLUMNS


def _check(check: str, subject: str, expected, actual, passed) -> Column:
    return F.struct(
        F.lit(check).alias("check"),
        F.lit(subject).alias("subject"),
        expected.cast("string").alias("expected"),
        actual.cast("string").alias("actual"),
        passed.alias("passed"),
    )


def _rows(*checks: Column, totals: list[DataFrame]) -> DataFrame:
    """One row per check over the columns of all ``totals``, which have one row each."""
    return reduce(DataFrame.crossJoin, totals).select(F.inline(F.array(*checks)))


def _totals(layer: str, df: DataFrame, **more: Column) -> DataFrame:
    """One row with the number of rows in ``df`` and other aggregates, named after the layer."""
    aggregates = {"rows": F.count(F.lit(1)), **more}
    return df.agg(*[value.alias(f"{layer}_{name}") for name, value in aggregates.items()])


def _layer_counts() -> Column:
    expected = F.col("clean_rows") + F.col("quarantine_rows")
    return _check("layer_counts", "bronze", expected, F.col("bronze_rows"), F.col("bronze_rows") >= expected)


def _fanout() -> Column:
    clean, gold = F.col("clean_rows"), F.col("gold_rows")
    return _check("fanout", "gold", clean, gold, clean == gold)


def _null_keys(column: str) -> Column:
    return _check("null_date_key", f"gold.{column}", F.lit(0), F.col("gold_nulls"), F.col("gold_nulls") == 0)


def _column_types(gold: DataFrame, columns) -> Column:
    fields = {f.name: f.dataType for f in gold.schema.fields}
    ok = all(isinstance(fields.get(c), T.DecimalType) for c in columns)
    return _check("column_types", "gold.money", F.lit("decimal"), F.lit("decimal" if ok else "mismatch"), F.lit(ok))


def _sum_match(column: str) -> Column:
    clean, gold = F.col("clean_sum"), F.col("gold_sum")
    return _check("sum_match", column, clean, gold, clean.eqNullSafe(gold))


def _quarantine_valid() -> Column:
    return _check("quarantine_valid", "quarantine", F.lit(0), F.col("known_rows"), F.col("known_rows") == 0)


def _known(quarantine: DataFrame, prescribers: DataFrame, key: str) -> DataFrame:
    return _totals("known", quarantine.join(prescribers.select(key).distinct(), key, "left_semi"))


def layer_counts(bronze: DataFrame, clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Bronze must hold at least as many rows as clean plus quarantine."""
    totals = [_totals("bronze", bronze), _totals("clean", clean), _totals("quarantine", quarantine)]
    return _rows(_layer_counts(), totals=totals)


def fanout(clean: DataFrame, gold: DataFrame) -> DataFrame:
    """Gold must hold exactly the clean rows; more means a duplicated dimension key."""
    return _rows(_fanout(), totals=[_totals("clean", clean), _totals("gold", gold)])


def null_keys(gold: DataFrame, column: str = "date_key") -> DataFrame:
    """No gold row may have a null key (a null date key means an unparsed fill date)."""
    return _rows(_null_keys(column), totals=[_totals("gold", gold, nulls=F.count_if(F.col(column).isNull()))])


def column_types(gold: DataFrame, columns=MONEY_COLUMNS) -> DataFrame:
    """All money columns must exist and be decimal; a missing column fails."""
    return _rows(_column_types(gold, columns), totals=[gold.sparkSession.range(1)])


def sum_match(clean: DataFrame, gold: DataFrame, column: str = "plan_paid_amount") -> DataFrame:
    """The column's exact decimal total must be equal in clean and gold (null equal to null)."""
    return _rows(
        _sum_match(column), totals=[_totals("clean", clean, sum=F.sum(column)), _totals("gold", gold, sum=F.sum(column))]
    )


def quarantine_valid(quarantine: DataFrame, prescribers: DataFrame, key: str = "prescriber_id") -> DataFrame:
    """No quarantined row may have a prescriber that exists in the roster."""
    return _rows(_quarantine_valid(), totals=[_known(quarantine, prescribers, key)])


def reconcile_fills(
    bronze: DataFrame, clean: DataFrame, quarantine: DataFrame, gold: DataFrame, prescribers: DataFrame
) -> DataFrame:
    """All six checks, one row each, from one pass over bronze, clean and gold."""
    paid = F.sum("plan_paid_amount")
    return _rows(
        _layer_counts(),
        _fanout(),
        _null_keys("date_key"),
        _column_types(gold, MONEY_COLUMNS),
        _sum_match("plan_paid_amount"),
        _quarantine_valid(),
        totals=[
            _totals("bronze", bronze),
            _totals("clean", clean, sum=paid),
            _totals("quarantine", quarantine),
            _totals("gold", gold, sum=paid, nulls=F.count_if(F.col("date_key").isNull())),
            _known(quarantine, prescribers, "prescriber_id"),
        ],
    )


def claim_quality_profile(raw: DataFrame, pharmacies: DataFrame, late_days: int = 3) -> DataFrame:
    """Landing quality per source system and ingest month, over every raw row.

    Counts rows, late rows (ingested ``late_days`` or more days after the fill), fill
    dates that no layout parses, rows with an amount that is present but not a valid
    DECIMAL(10,2), refill flags that disagree with the refill number, and channels that
    disagree with the pharmacy's.  One grouped aggregate after a lookup of one channel
    per pharmacy; rows whose ingest time does not parse form a null month.
    """
    channel = first_by_columns(pharmacies, "pharmacy_id").select("pharmacy_id", F.col("channel").alias("__pharmacy_channel"))
    rows = raw.join(channel, "pharmacy_id", "left")
    ingested = CF.parse_iso_local("_ingested_at")
    filled = CF.parse_fill_date("fill_date")
    bad_amount = None
    for c in MONEY_COLUMNS:
        cond = F.col(c).isNotNull() & CF.parse_money(c).isNull()
        bad_amount = cond if bad_amount is None else (bad_amount | cond)
    refill_number = CF.parse_int("refill_number")
    refill_flag = CF.parse_bool("is_refill")
    return rows.groupBy("_source_system", F.trunc(F.to_date(ingested), "month").alias("ingest_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.datediff(F.to_date(ingested), F.to_date(filled)) >= late_days).alias("late_rows"),
        F.count_if(F.col("fill_date").isNotNull() & filled.isNull()).alias("unparsed_dates"),
        F.count_if(bad_amount).alias("invalid_amounts"),
        F.count_if(refill_flag != (refill_number > 0)).alias("refill_flag_mismatches"),
        F.count_if(F.col("channel") != F.col("__pharmacy_channel")).alias("channel_mismatches"),
    )
