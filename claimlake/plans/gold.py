"""Gold layer: the claims fact, the date dimension and the published dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators import history as H
from claimlake.operators import star as S
from claimlake.operators.cleanse import drug_reference
from claimlake.operators.dedupe import first_by_columns
from claimlake.sinks.tables import Lake

FACT = "fact_pharmacy_fills"
DIM_DATE = "dim_date"

# Gold name of each published dimension.
GOLD_DIMENSIONS = [
    "dim_patient",
    "dim_patient_current",
    "dim_prescriber",
    "dim_pharmacy",
    "dim_plan",
    "dim_drug",
    "drug_label_enrichment",
]


def publish_dimensions(lake: Lake, sources: dict[str, DataFrame]) -> DataFrame:
    """Overwrite each gold dimension from its source and report ``(table_name, row_count)``.

    The sizes are one aggregate per table read back from what was written.
    """
    counts = None
    for name in GOLD_DIMENSIONS:
        if name not in sources:
            continue
        lake.overwrite(sources[name], "gold", name)
        c = lake.read("gold", name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def dimension_sources(
    history: DataFrame,
    prescribers: DataFrame,
    pharmacies: DataFrame,
    plans: DataFrame,
    drugs: DataFrame,
    labels: DataFrame | None,
) -> dict[str, DataFrame]:
    """Silver tables under their gold names, each dimension one row per key."""
    out = {
        "dim_patient": history,
        "dim_patient_current": H.current_rows(history),
        "dim_prescriber": first_by_columns(prescribers),
        "dim_pharmacy": first_by_columns(pharmacies),
        "dim_plan": first_by_columns(plans),
        "dim_drug": drug_reference(drugs),
    }
    if labels is not None:
        out["drug_label_enrichment"] = labels
    return out


def build_star_schema(lake: Lake, clean: DataFrame, drugs: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Write the gold fact, the date dimension and the dimensions; return the stored fact.

    Call only once every silver load has succeeded: the fact is built from the clean
    fills and the formulary, and ``dim_date`` from the stored fact.  Readers see the new
    tables only when all of them are written.
    """
    with lake.together() as new:
        build_fact(new, clean, drugs)
        publish_dimensions(new, dimensions)
    return lake.read("gold", FACT)


def build_fact(lake: Lake, clean: DataFrame, drugs: DataFrame) -> None:
    """Replace the gold fact and the date dimension that goes with it."""
    with lake.together() as new:
        new.overwrite(S.enrich_fact(clean, drugs), "gold", FACT)
        new.overwrite(S.date_dimension(new.read("gold", FACT)), "gold", DIM_DATE)
