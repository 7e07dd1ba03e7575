"""Shared pieces of the runnable jobs: session setup, source tables and the lazy claims chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import session
from claimlake.operators import cleanse as C
from claimlake.operators import star as S
from claimlake.plans.gold import FACT
from claimlake.sinks.tables import Lake
from claimlake.sources.tables import TableFolder

LASTING_LAKE_CONF = "claimlake.lake.lasting"


def source(spark: SparkSession, tables_dir: str) -> TableFolder:
    """Configure the session and open the folder of source tables."""
    session.configure(spark)
    return TableFolder(spark, tables_dir)


def new_lake(spark: SparkSession, job: str) -> Lake:
    """The lake the session names as lasting, or a fresh one for this run of ``job``."""
    return lasting_lake(spark) or Lake.for_run(spark, job)


def lasting_lake(spark: SparkSession) -> Lake | None:
    """The lake that runs share, so that each builds on what earlier ones stored, if one is named."""
    root = spark.conf.get(LASTING_LAKE_CONF, None)
    return Lake(spark, root) if root else None


def flagged_fills(t: TableFolder) -> DataFrame:
    """All raw fills cleansed, with the ``quarantined`` flag (lazy: nothing is written)."""
    return C.cleanse(t.read("fills_raw"), t.read("formulary_drugs"), t.read("prescriber_roster"))


def clean_fills(t: TableFolder) -> DataFrame:
    """Clean (not quarantined) fills."""
    return flagged_fills(t).filter(~F.col("quarantined")).drop("quarantined")


def gold_fact(t: TableFolder) -> DataFrame:
    """The gold claims fact: as stored in the lasting lake, else built lazily from the source tables.

    Reports that only need a few fact columns let the optimizer prune everything else
    through the chain.
    """
    lake = lasting_lake(t.spark)
    if lake and lake.exists("gold", FACT):
        return lake.read("gold", FACT)
    return S.enrich_fact(clean_fills(t), t.read("formulary_drugs"))
