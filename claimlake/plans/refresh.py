"""Refreshes of the whole lake: claims, patient history and gold, each run building on the last one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.plans import fills as P
from claimlake.plans import gold as G
from claimlake.plans import patients as PP
from claimlake.sinks.tables import Lake

# What identifies a row of each gold table; by default its first column.
GOLD_KEYS = {"dim_patient": ["patient_id", "effective_start_date"]}


@dataclass
class Sources:
    """What a refresh reads: landed fills and patient extracts, which grow, and reference tables read whole."""

    landing: DataFrame
    snapshots: DataFrame
    drugs: DataFrame
    prescribers: DataFrame
    pharmacies: DataFrame
    plans: DataFrame


def refresh(lake: Lake, sources: Sources, up_to: int | None = None) -> P.LandingResult:
    """Take in what has arrived since the last run (and by ``up_to``, in microseconds), and bring gold up to date.

    New fill files are landed and new patient extracts applied; then all silver and gold tables
    become current together, the file mark moves on, and the run is logged.  A run that
    fails leaves all tables as they were, and the next one takes in the same files again.
    """
    snapshots = sources.snapshots
    if up_to is not None:
        snapshots = snapshots.filter(F.col("snapshot_at") <= CF.instant(up_to))

    def then(new: Lake) -> None:
        PP.load_history(new, snapshots)
        dimensions = G.dimension_sources(
            PP.read_history(new), sources.prescribers, sources.pharmacies, sources.plans, sources.drugs, None
        )
        G.build_star_schema(new, P.read_clean(new), sources.drugs, dimensions)

    return P.incremental_fills_load(
        lake, sources.landing, sources.drugs, sources.prescribers, upper_mark=up_to, pipeline_name="lake_refresh", then=then
    )


def table_changes(old: DataFrame | None, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row with the size of ``new`` and how many keys were inserted, updated and deleted since ``old``.

    A key is updated if any other column differs, null being equal to null.  Rows are compared
    by digests, so a table is shuffled by key without its columns; a first version is only counted.
    """
    if old is None:
        size, none = F.count(F.lit(1)), F.lit(0).cast("long")
        return new.agg(size.alias("row_count"), size.alias("inserted"), none.alias("updated"), none.alias("deleted"))
    rest = [c for c in new.columns if c not in keys]

    def digests(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], CF.fingerprint(*rest).alias(name))

    same = [F.col(f"before_{k}").eqNullSafe(F.col(f"after_{k}")) for k in keys]
    both = digests(old, "before").join(digests(new, "after"), same, "full_outer")
    before, after = F.col("before"), F.col("after")
    return both.agg(
        F.count(after).alias("row_count"),
        F.count_if(before.isNull()).alias("inserted"),
        F.count_if(before != after).alias("updated"),
        F.count_if(after.isNull()).alias("deleted"),
    )


def gold_changes(lake: Lake, earlier: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Changes of every gold table since its ``earlier`` version, and the present versions for the next call."""
    now = {name: lake.read("gold", name) for name in lake.tables("gold")}
    rows = None
    for name, table in now.items():
        changed = table_changes(earlier.get(name), table, GOLD_KEYS.get(name, table.columns[:1]))
        changed = changed.select(F.lit(name).alias("table_name"), "*")
        rows = changed if rows is None else rows.unionByName(changed)
    return rows, now
