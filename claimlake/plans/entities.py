"""Control-table driven loads: every active entity to silver by its route.

The control table has one row per entity (a handful), read to the driver; each
entity's load is an ordinary distributed job.  The route is ``source_type`` + ``_`` +
``load_type``; an active entity with an unknown route fails the job before anything
is loaded.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.operators import history as H
from claimlake.operators.cleanse import drug_reference
from claimlake.operators.dedupe import dedupe_by_key
from claimlake.plans import runs
from claimlake.plans.labels import ingest_labels
from claimlake.plans.patients import PATIENT_TIE_ORDER
from claimlake.schemas import PATIENT_COLUMNS, PATIENT_TRACKED_COLUMNS
from claimlake.sinks.tables import Lake

ROUTES = ("sql_full", "sql_scd2", "shortcut_shortcut", "api_api_paginated")


class UnknownRouteError(ValueError):
    """An active entity's route has no loader."""


def is_active(c: str = "is_active") -> F.Column:
    """``true``/``1`` are active and ``false``/``0`` inactive, in any case, blanks ignored."""
    v = F.lower(F.trim(F.col(c)))
    return F.when(v.isin("true", "1"), F.lit(True)).when(v.isin("false", "0"), F.lit(False))


def routed(config: DataFrame) -> DataFrame:
    """The control table with ``route`` and ``active`` resolved."""
    return config.withColumns(
        {"route": F.concat_ws("_", F.col("source_type"), F.col("load_type")), "active": is_active()}
    )


@dataclass
class Sources:
    """Where each route reads from.

    ``table`` reads a source table by name (the operations database copy); ``snapshots``
    are the patient extracts; ``formulary`` exposes the shared drug reference in place;
    ``label_responses`` are the landed drug-label API responses.
    """

    table: Callable[[str], DataFrame]
    snapshots: DataFrame
    formulary: Callable[[], DataFrame]
    label_responses: DataFrame
    max_labels: int | None = None


def _count_write(lake: Lake, df: DataFrame, table: str) -> int:
    obs = Observation(f"rows-{table}")
    lake.overwrite(df.observe(obs, F.count(F.lit(1)).alias("rows")), "silver", table)
    return int(obs.get.get("rows", 0))


def load_entity(lake: Lake, entity: dict, sources: Sources) -> int:
    """Load one active entity to its silver table; returns the rows written."""
    route, name, key = entity["route"], entity["entity_name"], entity["primary_key"]
    if route == "sql_full":
        rows = dedupe_by_key(sources.table(entity["sink_table"]), [key])
        return _count_write(lake, rows, name)
    if route == "sql_scd2":
        snaps = sources.snapshots
        latest = CF.instant(snaps.agg(F.unix_micros(F.max("snapshot_at"))).first()[0])
        extract = H.collapse_extract(
            snaps.filter(F.col("snapshot_at") == latest), key, PATIENT_COLUMNS, PATIENT_TIE_ORDER
        )
        return _count_write(lake, H.initial_load(extract, latest, PATIENT_TRACKED_COLUMNS), name)
    if route == "shortcut_shortcut":
        return _count_write(lake, drug_reference(sources.formulary()), name)
    if route == "api_api_paginated":
        silver = ingest_labels(lake, sources.label_responses, max_records=sources.max_labels)
        return silver.count()
    raise UnknownRouteError(f"entity {name!r} has unknown route {route!r}")


def load_entities(lake: Lake, config: DataFrame, sources: Sources, run_id: str | None = None) -> DataFrame:
    """Load every active entity and return one outcome row per control-table row.

    Inactive entities are skipped.  Each active entity appends a run-log row; the
    ``handler`` column is ignored.
    """
    spark = lake.spark
    entities = [r.asDict() for r in routed(config).orderBy("entity_name").collect()]
    unknown = [e for e in entities if e["active"] and e["route"] not in ROUTES]
    run_id = run_id or runs.new_run_id()
    for e in unknown:
        runs.log_run(lake, run_id, "load_entities", e["entity_name"], "failed", None, f"unknown route {e['route']!r}")
    if unknown:
        raise UnknownRouteError(f"unknown routes: {[(e['entity_name'], e['route']) for e in unknown]}")
    outcomes = []
    for e in entities:
        if not e["active"]:
            outcomes.append((e["entity_name"], e["route"], e["active"], "skipped", None))
            continue
        with runs.logged_run(lake, "load_entities", e["entity_name"], run_id) as run:
            run.rows_processed = load_entity(lake, e, sources)
        outcomes.append((e["entity_name"], e["route"], True, "loaded", run.rows_processed))
    schema = "entity_name string, route string, active boolean, status string, rows_written bigint"
    return spark.createDataFrame(outcomes, schema)
