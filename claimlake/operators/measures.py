"""The four claim measures and their evaluation by any grouping.

Measures are aggregate columns, so any number of them evaluate in one pass with a
partial aggregation before the shuffle.  Rejected claims count (a measure of claim
volume); unknown drugs count in totals but never as opioid or generic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total_fills() -> Column:
    """Total Fills: the number of fact rows."""
    return F.count(F.lit(1))


def total_plan_paid(col: str = "plan_paid_amount") -> Column:
    """Total Plan Paid: exact decimal sum, nulls ignored, null when nothing to sum."""
    return F.sum(col)


def opioid_fills(flag: str = "is_opioid") -> Column:
    """Opioid Fills: rows whose drug is an opioid (unknown drugs do not count)."""
    return F.count_if(F.coalesce(F.col(flag), F.lit(False)))


def generic_fills(flag: str = "is_generic") -> Column:
    """Rows dispensed as generics."""
    return F.count_if(F.coalesce(F.col(flag), F.lit(False)))


def generic_dispensing_rate(flag: str = "is_generic") -> Column:
    """Generic Dispensing Rate: generic rows over all rows, a DOUBLE from 0 to 1; null when empty."""
    return F.try_divide(generic_fills(flag).cast("double"), total_fills().cast("double"))


MEASURES = {
    "total_fills": total_fills,
    "total_plan_paid": total_plan_paid,
    "opioid_fills": opioid_fills,
    "generic_fills": generic_fills,
    "generic_dispensing_rate": generic_dispensing_rate,
}


def by_drug_class(fact: DataFrame) -> DataFrame:
    """The four measures (and generic fills) per drug class; unknown drugs form a null group."""
    return evaluate(fact, list(MEASURES), by=["drug_class"])


def evaluate(
    fact: DataFrame,
    measures: Sequence[str],
    by: Sequence[str | Column] = (),
    where: Column | None = None,
) -> DataFrame:
    """Evaluate named measures, optionally filtered, grouped by any columns.

    With no grouping the result is one row (counts 0 and rate/sum null on an empty fact);
    with grouping only groups that hold at least one fill appear, and null keys form
    their own groups.
    """
    rows = fact if where is None else fact.filter(where)
    aggs = [MEASURES[m]().alias(m) for m in measures]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
