"""Standing claims reports, computed from the stored gold tables alone and stored beside them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators import marts as MT
from claimlake.operators import measures as MS
from claimlake.plans.gold import FACT
from claimlake.sinks.tables import Lake


def _fact(lake: Lake) -> DataFrame:
    return lake.read("gold", FACT)


REPORTS: dict[str, Callable[[Lake], DataFrame]] = {
    "opioid_utilization_review": lambda lake: MT.opioid_utilization_review(_fact(lake)),
    "generic_rate_by_class": lambda lake: MT.generic_rate_by_class(_fact(lake)),
    "plan_cost_trend": lambda lake: MT.plan_cost_trend(_fact(lake), lake.read("gold", "dim_plan")),
    "reject_rate": lambda lake: MT.reject_rate(_fact(lake)),
    "refill_gaps": lambda lake: MT.refill_gaps(_fact(lake)),
    "fills_by_drug_class": lambda lake: MS.by_drug_class(_fact(lake)),
}

# The column of a report that counts the fills behind each row; without one, each row is a fill.
FILL_COUNTS = ("opioid_fills", "fills", "claims", "total_fills")


def store_reports(lake: Lake, names: list[str] | None = None) -> DataFrame:
    """Run reports and replace their stored gold tables, all together.

    Returns ``report_name``, ``row_count`` and ``fills_covered``, the gold fills that the
    report's rows stand for.
    """
    with lake.together() as new:
        for name in names or REPORTS:
            new.overwrite(REPORTS[name](new), "gold", name)
    summary = None
    for name in names or REPORTS:
        report = lake.read("gold", name)
        counted = next((F.sum(c) for c in report.columns if c in FILL_COUNTS), F.count(F.lit(1)))
        row = report.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(counted, F.lit(0)).alias("fills_covered"))
        row = row.select(F.lit(name).alias("report_name"), "*")
        summary = row if summary is None else summary.unionByName(row)
    return summary
