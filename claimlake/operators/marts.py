"""Analytical marts over the gold claims fact.

Every mart is a grouped aggregate with partial aggregation before the shuffle, so a
pharmacy or patient holding a large share of the claims only adds to one small
partial row per task, never to one task's input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.operators.cleanse import split_rejected
from claimlake.operators.dedupe import first_by_columns
from claimlake.operators.measures import generic_fills, total_fills
from claimlake.schemas import RAW_FILL_COLUMNS
from claimlake.session import stored

# Drug classes of long-term medication whose refills are expected on schedule.
CHRONIC_CLASSES = [
    "Statin",
    "ACE Inhibitor",
    "SSRI",
    "Antidiabetic",
    "Anticoagulant",
    "Proton Pump Inhibitor",
    "Beta Blocker",
    "Stimulant",
]


def paid(fact: DataFrame) -> DataFrame:
    """Claims without a reject code."""
    return split_rejected(fact)[0]


def opioid_utilization_review(fact: DataFrame, min_prescribers: int = 4, min_pharmacies: int = 4) -> DataFrame:
    """Per patient with paid opioid fills: fills, distinct prescribers and pharmacies, and a flag.

    A patient is flagged when either distinct count reaches its threshold.
    """
    rows = paid(fact).filter(F.col("is_opioid"))
    return (
        rows.groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("opioid_fills"),
            F.count_distinct("prescriber_id").alias("distinct_prescribers"),
            F.count_distinct("pharmacy_id").alias("distinct_pharmacies"),
        )
        .withColumn(
            "flagged",
            (F.col("distinct_prescribers") >= min_prescribers) | (F.col("distinct_pharmacies") >= min_pharmacies),
        )
    )


def generic_rate_by_class(fact: DataFrame) -> DataFrame:
    """Fills, generic fills and generic share per drug class; unknown drugs form a null group."""
    return (
        fact.groupBy("drug_class")
        .agg(total_fills().alias("fills"), generic_fills().alias("generic_fills"))
        .withColumn("generic_rate", F.try_divide(F.col("generic_fills").cast("double"), F.col("fills").cast("double")))
    )


def plan_cost_trend(fact: DataFrame, plans: DataFrame, grain: str = "month") -> DataFrame:
    """Paid fills and plan-paid spend per payer and calendar period (month by default).

    Plans are reduced to one row per key; an unknown plan gives a null payer group.
    """
    payers = first_by_columns(plans, "plan_id").select("plan_id", "payer")
    rows = paid(fact).filter(F.col("fill_date_parsed").isNotNull()).select("plan_id", "fill_date_parsed", "plan_paid_amount")
    return (
        rows.join(payers, "plan_id", "left")
        .groupBy("payer", F.trunc(F.to_date("fill_date_parsed"), grain).alias(grain))
        .agg(F.count(F.lit(1)).alias("fills"), F.sum("plan_paid_amount").alias("plan_paid"))
    )


def reject_rate(fact: DataFrame) -> DataFrame:
    """Claims per pharmacy, plan and trimmed reject code, with the code's share of the pair.

    Blank or null codes mean paid and form a null group.  The share divides by the
    pair's total through a window over the already aggregated rows, which are few.
    """
    counts = fact.groupBy("pharmacy_id", "plan_id", CF.non_blank("reject_code").alias("reject_code")).agg(
        F.count(F.lit(1)).alias("claims")
    )
    pair_total = F.sum("claims").over(Window.partitionBy("pharmacy_id", "plan_id"))
    return counts.withColumn("share", F.col("claims").cast("double") / pair_total.cast("double"))


def refill_gaps(fact: DataFrame, classes: Sequence[str] = CHRONIC_CLASSES) -> DataFrame:
    """Days between a fill's expected run-out and the next paid fill in the same class.

    Per (patient, class) fills are ordered by fill time, then claim id; gap = fill day
    minus (previous fill day + previous days supply), negative when early.

    One patient may hold a large share of all fills, so they are ordered month by month,
    which spreads a patient over many tasks.  The first fill of a month follows the last
    one of the latest earlier month that has any; for that only one row per patient, class
    and month is needed.
    """
    ts = F.col("fill_date_parsed")
    rows = (
        paid(fact)
        .filter(ts.isNotNull() & F.col("drug_class").isin(list(classes)))
        .select(
            "fill_id",
            "patient_id",
            "drug_class",
            F.trunc(ts, "month").alias("month"),
            F.struct(ts.alias("at"), "fill_id", F.to_date(ts).alias("day"), F.col("days_supply").cast("int").alias("supply")).alias("fill"),
        )
    )
    group = ["patient_id", "drug_class"]
    last = rows.groupBy(*group, "month").agg(F.max("fill").alias("last"))
    carried = last.select(
        *[F.col(c).alias(f"_{c}") for c in [*group, "month"]],
        F.lag("last").over(Window.partitionBy(*group).orderBy("month")).alias("carried"),
    )
    ordered = rows.withColumn("previous", F.lag("fill").over(Window.partitionBy(*group, "month").orderBy("fill")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, "month"]]
    previous = F.coalesce("previous", "carried")
    day = F.col("fill.day")
    return ordered.join(carried, same, "left").select(
        "fill_id",
        "patient_id",
        "drug_class",
        day.alias("fill_day"),
        previous["fill_id"].alias("prev_fill_id"),
        F.datediff(day, F.date_add(previous["day"], previous["supply"])).cast("int").alias("gap_days"),
    )


def rejection_resolution(fact: DataFrame) -> DataFrame:
    """The next paid fill of the same patient and drug class after each rejected fill, if there is one.

    Fills are ordered by fill time, then claim id.  ``days_to_paid`` counts calendar days and
    ``same_drug`` tells whether both have the same drug code.  All three columns about the paid fill are null
    if there is none, or the rejected fill lacks its patient, class or date.

    As in :func:`refill_gaps`, fills are ordered month by month, so that a patient with very many
    is spread over many tasks.  Where the rest of a month has no paid fill, the first one of the
    next month with any is taken, for which one row per patient, class and month is enough.
    """
    ts = F.col("fill_date_parsed")
    group = ["patient_id", "drug_class"]
    is_paid = CF.non_blank("reject_code").isNull()
    rows = fact.select("fill_id", *group, "reject_code", "ndc", ts, is_paid.alias("paid"))
    known = F.col("patient_id").isNotNull() & F.col("drug_class").isNotNull() & ts.isNotNull()
    placed = rows.filter(known).withColumns(
        {"month": F.trunc(ts, "month"), "fill": F.struct(ts.alias("at"), "fill_id", "ndc")}
    )
    paid_fill = F.when(F.col("paid"), F.col("fill"))
    later = Window.partitionBy(*group, "month").orderBy("fill").rowsBetween(1, Window.unboundedFollowing)
    same_month = placed.withColumn("next", F.first(paid_fill, ignorenulls=True).over(later)).filter(~F.col("paid"))
    months = placed.groupBy(*group, "month").agg(F.min(paid_fill).alias("first"))
    following = Window.partitionBy(*group).orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    carried = months.select(*group, "month", F.first("first", ignorenulls=True).over(following).alias("carried"))
    found = F.coalesce("next", "carried")
    resolved = same_month.join(carried, [*group, "month"], "left").select(
        "fill_id",
        *group,
        "reject_code",
        found["fill_id"].alias("paid_fill_id"),
        F.datediff(F.to_date(found["at"]), F.to_date(ts)).alias("days_to_paid"),
        F.when(found.isNotNull(), F.col("ndc").eqNullSafe(found["ndc"])).alias("same_drug"),
    )
    unknown = rows.filter(~known & ~F.col("paid")).select(
        "fill_id", *group, "reject_code", *[F.lit(None).cast(t).alias(c) for c, t in (("paid_fill_id", "string"), ("days_to_paid", "int"), ("same_drug", "boolean"))]
    )
    return resolved.unionByName(unknown)


def plan_cost_per_member(fact: DataFrame, history: DataFrame, plans: DataFrame) -> DataFrame:
    """Members, members gained and lost, fills and plan-paid cost per member for each plan and month.

    Members are counted at the first instant of the next month.  A patient who stays in a plan
    while another tracked value changes is neither gained nor lost.  There is a row for every
    plan and every month with a fill of any plan.

    Each version of a patient adds a gain at the first month's start that it covers, and a loss at the first one after it;
    what a patient gains and loses at once cancels out.  So no row per member and month is made.
    """

    def month_start_from(t: str) -> Column:
        month = F.date_trunc("month", t)
        return F.when(month == F.col(t), month).otherwise(month + F.expr("INTERVAL 1 MONTH"))

    changes = F.array(
        F.struct(month_start_from("effective_start_date").alias("at"), F.lit(1).alias("step")),
        F.struct(month_start_from("effective_end_date").alias("at"), F.lit(-1).alias("step")),
    )
    steps = (
        history.filter(F.col("plan_id").isNotNull())
        .select("patient_id", F.col("plan_id").alias("of"), F.inline(changes))
        .filter(F.col("at").isNotNull())
        .groupBy("patient_id", "of", "at")
        .agg(F.sum("step").alias("step"))
        .groupBy("of", "at")
        .agg(F.count_if(F.col("step") > 0).alias("gained"), F.count_if(F.col("step") < 0).alias("lost"))
    )
    dated = fact.filter(F.col("fill_date_parsed").isNotNull())
    costs = dated.groupBy(F.col("plan_id").alias("of"), F.trunc("fill_date_parsed", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("fills"), F.sum("plan_paid_amount").alias("plan_paid")
    )
    costs = stored(costs)
    # A handful of plans and months: the grid has as many rows as the result.
    grid = first_by_columns(plans, "plan_id").select("plan_id").crossJoin(costs.select("month").distinct())
    end = F.add_months("month", 1).cast("timestamp")
    members = (
        grid.join(steps, (F.col("plan_id") == F.col("of")) & (F.col("at") <= end), "left")
        .groupBy("plan_id", "month")
        .agg(
            F.coalesce(F.sum(F.col("gained") - F.col("lost")), F.lit(0)).alias("members"),
            F.coalesce(F.sum(F.when(F.col("at") == end, F.col("gained"))), F.lit(0)).alias("joined"),
            F.coalesce(F.sum(F.when(F.col("at") == end, F.col("lost"))), F.lit(0)).alias("left_plan"),
        )
    )
    own = costs.withColumnsRenamed({"of": "plan_id"})
    plan_paid = F.coalesce("plan_paid", F.lit(0)).cast("decimal(20,2)")
    return members.join(own, ["plan_id", "month"], "left").select(
        "plan_id", "month", "members", "joined", "left_plan",
        F.coalesce("fills", F.lit(0)).cast("bigint").alias("fills"),
        plan_paid.alias("plan_paid"),
        F.try_divide(plan_paid.cast("double"), F.col("members").cast("double")).alias("cost_per_member"),
    )


def duplicate_claim_audit(raw: DataFrame) -> DataFrame:
    """Claims landed more than once: copies, source systems, ingest span, and whether copies differ.

    Copies differ when any of the claim columns (all but source system, ingest time
    and file metadata) differ, null equal to null.  The columns are rendered as one
    JSON array text and fingerprinted with two independent 64-bit hashes; the copies
    are equal exactly when both fingerprints have equal least and greatest values
    (short of a 128-bit collision).  Source systems are a set of at most a few values.
    Everything is a hash aggregate with map-side combining, so even one claim copied a
    great many times is reduced inside each task before the single shuffle on the key.
    """
    claim_cols = [c for c in RAW_FILL_COLUMNS if c not in ("_source_system", "_ingested_at")]
    text = F.to_json(F.array(*[F.col(c) for c in claim_cols]))
    h1, h2 = F.xxhash64(text), F.xxhash64(F.concat(F.lit("\u0001"), text))
    ingested = CF.parse_iso_local("_ingested_at")
    return (
        raw.groupBy("fill_id")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.size(F.collect_set("_source_system")).cast("bigint").alias("source_systems"),
            F.min(ingested).alias("first_ingested"),
            F.max(ingested).alias("last_ingested"),
            ((F.min(h1) != F.max(h1)) | (F.min(h2) != F.max(h2))).alias("differs"),
        )
        .filter(F.col("raw_rows") > 1)
    )


def top_opioid_prescribers(fact: DataFrame, top: int = 20) -> DataFrame:
    """The prescribers with most paid opioid fills, with distinct patients and pharmacies.

    Ranked by fills descending, then prescriber id; ``top`` rows at most.  The limit is
    taken per task before the final merge, so only ``top`` rows per task move.
    """
    per = (
        paid(fact)
        .filter(F.col("is_opioid"))
        .groupBy("prescriber_id")
        .agg(
            F.count(F.lit(1)).alias("opioid_fills"),
            F.count_distinct("patient_id").alias("distinct_patients"),
            F.count_distinct("pharmacy_id").alias("distinct_pharmacies"),
        )
    )
    order = [F.col("opioid_fills").desc(), F.col("prescriber_id").asc_nulls_last()]
    best = per.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "prescriber_id",
        "opioid_fills",
        "distinct_patients",
        "distinct_pharmacies",
    )


def approx_distinct_patients_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Fills and an estimate of distinct patients per calendar month.

    HyperLogLog++ sketches merge across tasks in fixed memory, so the estimate costs the
    same at any scale; ``rsd`` is its relative standard deviation.  The estimate is
    capped by the exact fill count, which bounds any distinct count.
    """
    rows = fact.filter(F.col("fill_date_parsed").isNotNull() & F.col("patient_id").isNotNull())
    return (
        rows.groupBy(F.trunc(F.to_date("fill_date_parsed"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("fills"), F.approx_count_distinct("patient_id", rsd).alias("__est"))
        .select("month", "fills", F.least(F.col("__est"), F.col("fills")).alias("patients_estimate"))
    )


def plan_paid_quantiles_by_class(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile plan-paid amount per drug class (paid fills).

    Quantile sketches merge across tasks; each result is an amount present in the
    group, with rank error about ``1 / accuracy`` of the group size.
    """
    rows = paid(fact).filter(F.col("plan_paid_amount").isNotNull())
    q = F.percentile_approx("plan_paid_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("drug_class")
        .agg(F.count(F.lit(1)).alias("fills"), q.alias("__q"))
        .select(
            "drug_class",
            "fills",
            F.col("__q")[0].cast("double").alias("p50"),
            F.col("__q")[1].cast("double").alias("p90"),
            F.col("__q")[2].cast("double").alias("p99"),
        )
    )
