"""Reports for those who pay for claims: how complete recent months are, cheaper drugs, and money to recover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.operators.cleanse import drug_reference, flag_unknown_key
from claimlake.operators.dedupe import dedupe_by_key
from claimlake.operators.marts import paid
from claimlake.session import stored


def claim_versions(raw: DataFrame, prescribers: DataFrame) -> DataFrame:
    """What was known of each claim over time: one row per claim and month in which copies of it arrived.

    ``received`` is the first day of that month, null for unreadable ingest times, which count as the
    earliest.  ``replaced`` is the ``received`` of the claim's next version, null for the last one.
    ``fill_month`` is null if the claim doesn't count at that time: its date or its prescriber is unknown.
    """
    ingested = CF.parse_iso_local("_ingested_at")
    dated = raw.withColumn("received", F.trunc(ingested, "month"))
    last_copies = dedupe_by_key(dated, ["fill_id", "received"], [ingested.desc_nulls_last()])
    flagged = flag_unknown_key(
        last_copies.select(
            "fill_id",
            "received",
            "prescriber_id",
            F.trunc(CF.parse_fill_date("fill_date"), "month").alias("fill_month"),
            CF.parse_money("plan_paid_amount").alias("plan_paid"),
        ),
        prescribers,
        "prescriber_id",
    )
    following = Window.partitionBy("fill_id").orderBy(F.col("received").asc_nulls_first())
    return flagged.select(
        "fill_id",
        "received",
        F.lead("received").over(following).alias("replaced"),
        F.when(~F.col("quarantined"), F.col("fill_month")).alias("fill_month"),
        "plan_paid",
    )


def claims_lag_triangle(raw: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Claims and plan cost of each fill month as known 0, 1, 2 and more months after it.

    ``completion`` is the share of the plan cost known at the latest lag.  Each version of a claim adds to
    its fill month when it arrives and is taken off when the next one does, so the claims are
    cleansed once and not for every month anew.
    """
    amount = F.coalesce("plan_paid", F.lit(0)).cast("decimal(20,2)")
    arrives = F.struct(F.col("received").alias("at"), F.lit(1).alias("fills"), amount.alias("plan_paid"))
    leaves = F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("fills"), (-amount).alias("plan_paid"))
    both = F.when(F.col("replaced").isNull(), F.array(arrives)).otherwise(F.array(arrives, leaves))
    # One row per fill month and month of arrival.
    steps = stored(
        claim_versions(raw, prescribers)
        .select("fill_month", F.inline(both))
        .groupBy("fill_month", "at")
        .agg(F.sum("fills").alias("fills"), F.sum("plan_paid").alias("plan_paid"))
    )

    def months_after(at: Column) -> Column:
        months = 12 * (F.year(at) - F.year("fill_month")) + F.month(at) - F.month("fill_month")
        return F.greatest(F.coalesce(months, F.lit(0)), F.lit(0))

    known = steps.filter(F.col("fill_month").isNotNull())
    lags = (
        known.groupBy("fill_month")
        .agg(F.sum("fills").alias("in_the_end"))
        .filter("in_the_end > 0")
        .crossJoin(steps.agg(F.max("at").alias("latest")))  # a single row
        .select("fill_month", F.explode(F.sequence(F.lit(0), months_after(F.col("latest")))).alias("lag_months"))
    )
    changes = (
        known.groupBy("fill_month", months_after(F.col("at")).alias("lag_months"))
        .agg(F.sum("fills").alias("fills"), F.sum("plan_paid").alias("plan_paid"))
    )
    month = Window.partitionBy("fill_month")
    so_far = month.orderBy("lag_months").rowsBetween(Window.unboundedPreceding, 0)
    grown = lags.join(changes, ["fill_month", "lag_months"], "left").select(
        "fill_month",
        "lag_months",
        F.coalesce(F.sum("fills").over(so_far), F.lit(0)).alias("fills"),
        F.coalesce(F.sum("plan_paid").over(so_far), F.lit(0)).cast("decimal(20,2)").alias("plan_paid"),
    )
    final = F.max_by("plan_paid", "lag_months").over(month)
    return grown.withColumn("completion", F.try_divide(F.col("plan_paid").cast("double"), final.cast("double")))


def cheaper_equivalents(drugs: DataFrame) -> DataFrame:
    """For each drug code with a price, the cheapest generic with the same substance, strength and form, if that costs less.

    Names are compared without case and surrounding blanks, and a null equals nothing.  The cheapest
    generic is found per substance first, so drugs are never paired with each other.
    """
    same = ["generic_name", "strength", "form"]
    listed = drug_reference(drugs).filter(F.col("ndc").isNotNull() & F.col("awp_unit_price").isNotNull())
    listed = listed.select("ndc", "is_generic", "awp_unit_price", *[F.lower(F.trim(c)).alias(c) for c in same])
    cheapest = (
        listed.filter("is_generic").groupBy(*same).agg(F.min(F.struct("awp_unit_price", "ndc")).alias("best"))
    )
    return (
        listed.join(cheapest, same)
        .filter(F.col("best.awp_unit_price") < F.col("awp_unit_price"))
        .select("ndc", F.col("best.ndc").alias("replacement_ndc"), (F.col("awp_unit_price") - F.col("best.awp_unit_price")).alias("saved_per_unit"))
    )


def generic_switch_savings(fact: DataFrame, drugs: DataFrame) -> DataFrame:
    """Paid fills of brand drugs per plan and drug, with the cheapest equivalent generic and what it would save.

    ``quantity`` counts positive quantities only.  Without a cheaper equivalent ``replacement_ndc`` is
    null and ``savings`` is 0.
    """
    dispensed = F.when(F.col("quantity_dispensed") > 0, F.col("quantity_dispensed").cast("bigint"))
    brand = (
        paid(fact)
        .filter(~F.col("is_generic"))
        .groupBy("plan_id", "ndc")
        .agg(F.count(F.lit(1)).alias("fills"), F.coalesce(F.sum(dispensed), F.lit(0)).alias("quantity"))
    )
    return brand.join(cheaper_equivalents(drugs), "ndc", "left").select(
        "plan_id",
        "ndc",
        "fills",
        "quantity",
        "replacement_ndc",
        F.coalesce(F.col("quantity") * F.col("saved_per_unit"), F.lit(0)).cast("decimal(20,2)").alias("savings"),
    )


def absences(snapshots: DataFrame) -> DataFrame:
    """The times at which a fill finds its patient missing from the extracts on both sides of it.

    One row per patient and such time: from ``missing_from`` up to but not including ``missing_until``
    (null: without end), between the extracts ``last_listed`` and ``next_listed`` that have the
    patient (null: none).  Every patient also has one row with ``listed`` true and no times, which
    tells patients who were never missing from those in no extract.
    """
    in_order = Window.orderBy("snapshot_at")  # one row per extract
    extracts = snapshots.select("snapshot_at").distinct().select(
        "snapshot_at",
        F.first("snapshot_at").over(in_order).alias("first_extract"),
        F.lag("snapshot_at").over(in_order).alias("previous"),
        F.lead("snapshot_at").over(in_order).alias("following"),
    )
    own = Window.partitionBy("patient_id").orderBy("snapshot_at")
    listings = snapshots.select("patient_id", "snapshot_at").distinct().join(extracts, "snapshot_at").select(
        "*",
        F.lag("snapshot_at").over(own).isNull().alias("is_first"),
        F.struct(F.lead("snapshot_at").over(own).alias("at"), F.lead("previous").over(own).alias("previous")).alias("next"),
    )

    def row(listed: bool, missing_from: Column, until: Column, last: Column, following: Column) -> Column:
        columns = {"missing_from": missing_from, "missing_until": until, "last_listed": last, "next_listed": following}
        return F.struct(F.lit(listed).alias("listed"), *[c.cast("timestamp").alias(name) for name, c in columns.items()])

    none, at = F.lit(None), F.col("snapshot_at")
    after = row(False, F.col("following"), F.col("next.previous"), at, F.col("next.at"))
    before = row(False, F.col("first_extract"), F.col("previous"), none, at)
    first_rows = F.array(before, row(True, none, none, none, none), after)
    found = listings.select("patient_id", F.inline(F.when(F.col("is_first"), first_rows).otherwise(F.array(after))))
    # Between two extracts that follow each other no time is left.
    some_time = F.col("next_listed").isNull() | (F.col("missing_from") < F.col("missing_until"))
    return found.filter(F.col("listed") | (F.col("missing_from").isNotNull() & some_time))


def unenrolled_paid_fills(fact: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Paid fills of patients who are missing from the patient extracts both before and after the fill.

    After the last extract only the one before the fill counts, and fills before the first extract are left
    out.  ``last_listed`` and ``next_listed`` are the nearest extracts that have the patient.
    """
    fills = paid(fact).filter(F.col("patient_id").isNotNull() & F.col("fill_date_parsed").isNotNull())
    start = snapshots.agg(F.min("snapshot_at").alias("start"))  # a single row
    # Stored first: Spark splits a patient with very many fills only if no window stands above the join side.
    missing = stored(absences(snapshots)).withColumnRenamed("patient_id", "patient")
    at = F.col("fill_date_parsed")
    inside = (F.col("missing_from") <= at) & (F.col("missing_until").isNull() | (at < F.col("missing_until")))
    return (
        fills.select("fill_id", "patient_id", "plan_id", "fill_date_parsed", "plan_paid_amount")
        .crossJoin(start)
        .filter(at >= F.col("start"))
        .join(missing, (F.col("patient_id") == F.col("patient")) & (F.col("listed") | inside), "left")
        .filter(F.col("listed").isNull() | ~F.col("listed"))
        .select("fill_id", "patient_id", "plan_id", "fill_date_parsed", "plan_paid_amount", "last_listed", "next_listed")
    )
