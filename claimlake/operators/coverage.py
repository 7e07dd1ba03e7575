"""Days on which patients had medication at hand, from the days' supply of their fills.

A fill supplies the calendar days that begin with its fill day.  Supplies are kept as spans from
a first day up to but not including an end, both as days since 1970, and are united and intersected without a
row per day.  Fills of one patient and one day are merged first, so however many fills a patient has,
no task gets more rows for them than there are days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.operators.marts import CHRONIC_CLASSES, paid

OPIOID, BENZODIAZEPINE = "opioid", "benzodiazepine"


def supplied(fact: DataFrame) -> DataFrame:
    """Paid fills of known patients and dates with ``day`` and ``end`` of their supply (equal if it is null or 0)."""
    rows = paid(fact).filter(F.col("patient_id").isNotNull() & F.col("fill_date_parsed").isNotNull())
    day = F.unix_date(F.to_date("fill_date_parsed")).cast("bigint")
    return rows.withColumns({"day": day, "end": day + F.coalesce("days_supply", F.lit(0))})


def _covered_before(total: Column, reach: Column, day: Column) -> Column:
    """Covered days before ``day``: all days covered by fills that start earlier, without those from ``day`` on."""
    return F.coalesce(total, F.lit(0)) - F.greatest(F.coalesce(reach, day) - day, F.lit(0))


def with_union(spans: DataFrame, group: Sequence[str]) -> DataFrame:
    """``spans`` (one per group and ``day``) with how the union of the spans grows from day to day.

    ``before`` and ``total`` are the days covered by all spans up to the one before and up to this one;
    ``reach_before`` and ``reach`` are the latest ends among them.
    """
    order = Window.partitionBy(*group).orderBy("day")
    earlier, so_far = (order.rowsBetween(Window.unboundedPreceding, last) for last in (-1, 0))
    grown = spans.withColumn("reach_before", F.max("end").over(earlier))
    gain = F.greatest(F.col("end") - F.greatest("day", "reach_before"), F.lit(0))
    return grown.withColumn("gain", gain).withColumns(
        {"reach": F.greatest("end", "reach_before"), "before": F.sum("gain").over(earlier), "total": F.sum("gain").over(so_far)}
    )


def medication_adherence(fact: DataFrame, classes: Sequence[str] = CHRONIC_CLASSES) -> DataFrame:
    """Share of days with medication at hand per patient, chronic drug class and calendar year.

    The period runs from the first fill of the year to its last day.  Supplies of earlier years
    count as far as they reach into it, and a day supplied twice counts once.
    """
    group = ["patient_id", "drug_class"]
    days = (
        supplied(fact)
        .filter(F.col("drug_class").isin(list(classes)))
        .groupBy(*group, "day")
        .agg(F.count(F.lit(1)).alias("fills"), F.max("end").alias("end"))
    )
    day = F.col("day").cast("int")
    year = F.year(F.date_from_unix_date(day))
    next_year = F.unix_date(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)))
    years = (
        with_union(days, group)
        .groupBy(*group, year.alias("year"))
        .agg(
            F.sum("fills").alias("fills"),
            F.min(F.struct("day", "before", "reach_before")).alias("first"),
            F.max(F.struct("day", "total", "reach")).alias("last"),
        )
    )
    covered = _covered_before(F.col("last.total"), F.col("last.reach"), next_year) - _covered_before(
        F.col("first.before"), F.col("first.reach_before"), F.col("first.day")
    )
    return years.select(
        *group,
        "year",
        "fills",
        F.date_from_unix_date(F.col("first.day").cast("int")).alias("first_fill_day"),
        (next_year - F.col("first.day")).cast("int").alias("period_days"),
        covered.cast("int").alias("covered_days"),
    ).withColumn("covered_share", F.col("covered_days").cast("double") / F.col("period_days"))


def opioid_benzodiazepine_overlap(fact: DataFrame, benzodiazepine_class: str = "Benzodiazepine") -> DataFrame:
    """Patients supplied with an opioid and a benzodiazepine on the same days.

    Returns the number of such days, the first of them, and the distinct prescribers of fills
    that supply one.  A drug that is both counts as both.
    """
    kinds = F.array_compact(
        F.array(F.when(F.col("is_opioid"), F.lit(OPIOID)), F.when(F.col("drug_class") == benzodiazepine_class, F.lit(BENZODIAZEPINE)))
    )
    other = F.when(F.col("kind") == OPIOID, F.lit(BENZODIAZEPINE)).otherwise(F.lit(OPIOID))
    fills = (
        supplied(fact)
        .filter(F.col("end") > F.col("day"))
        .select("patient_id", "prescriber_id", "day", "end", F.explode(kinds).alias("kind"))
        .distinct()
    )
    spans = fills.select("patient_id", "kind", "day", "end").distinct()

    # Days in both unions: those of one, and those of the other, less those in either.
    either = spans.withColumn("kind", F.explode(F.array("kind", F.lit("either")))).groupBy("patient_id", "kind", "day").agg(F.max("end").alias("end"))
    signed = F.when(F.col("kind") == "either", -F.col("gain")).otherwise(F.col("gain"))
    both = with_union(either, ["patient_id", "kind"]).groupBy("patient_id").agg(F.sum(signed).alias("overlap_days"))

    # How far supplies of a kind that start before a given day reach.  A fill overlaps the other kind if what
    # starts before its end reaches beyond its first day; that day itself is an overlap if what starts up to it does.
    asked = spans.select("patient_id", other.alias("kind"), F.explode(F.array("end", F.col("day") + 1)).alias("at")).distinct()
    timeline = spans.select("patient_id", "kind", F.col("day").alias("at"), F.lit(1).alias("starts"), "end").unionByName(
        asked.withColumns({"starts": F.lit(0), "end": F.lit(None).cast("bigint")})
    )
    reach = (
        timeline.withColumn("reach", F.max("end").over(Window.partitionBy("patient_id", "kind").orderBy("at", "starts").rowsBetween(Window.unboundedPreceding, 0)))
        .filter((F.col("starts") == 0) & F.col("reach").isNotNull())
        .select("patient_id", F.col("kind").alias("other"), "at", "reach")
    )
    asking = fills.withColumns({"other": other, "at": F.explode(F.array("end", F.col("day") + 1))})
    met = asking.join(reach, ["patient_id", "other", "at"]).filter(F.col("reach") > F.col("day"))
    details = met.groupBy("patient_id").agg(
        F.min(F.when(F.col("at") == F.col("day") + 1, F.col("day"))).alias("first"),
        F.count_distinct("prescriber_id").alias("prescribers"),
    )
    return both.filter("overlap_days > 0").join(details, "patient_id").select(
        "patient_id", "overlap_days", F.date_from_unix_date(F.col("first").cast("int")).alias("first_overlap_day"), "prescribers"
    )
