"""Star schema: the gold claims fact, the date dimension and joins to dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.operators.cleanse import drug_reference
from claimlake.schemas import CLEAN_FILL_COLUMNS, DRUG_ATTRIBUTE_COLUMNS


def enrich_fact(clean: DataFrame, drugs: DataFrame, date_col: str = "fill_date_parsed") -> DataFrame:
    """The gold fact: clean fills with drug class and flags, plus an integer date key.

    The formulary is reduced to one row per code before the left join, so every clean
    fill appears exactly once; unknown codes get null attributes.  ``date_key`` is the
    ``yyyyMMdd`` of the fill's UTC day, null for a null date.
    """
    attrs = drug_reference(drugs).select("ndc", *DRUG_ATTRIBUTE_COLUMNS)
    cols = [c for c in CLEAN_FILL_COLUMNS if c in clean.columns]
    return (
        clean.select(*cols)
        .join(attrs, "ndc", "left")
        .select(*cols, *DRUG_ATTRIBUTE_COLUMNS, CF.date_key(date_col).alias("date_key"))
    )


def date_dimension(fact: DataFrame, date_col: str = "fill_date_parsed") -> DataFrame:
    """One row per UTC calendar day with at least one fill; null dates give no row.

    ``day_of_week`` runs from 1 (Sunday) to 7 (Saturday).
    """
    days = fact.select(F.to_date(date_col).alias("date")).filter(F.col("date").isNotNull()).distinct()
    return days.select(
        "date",
        CF.date_key("date").alias("date_key"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofweek("date").alias("day_of_week"),
    )


def with_date_attributes(fact: DataFrame, key_col: str, attributes: dict[str, str]) -> DataFrame:
    """Calendar attributes (``year``, ``month``, ``day``) of an integer ``yyyyMMdd`` key.

    Equal to joining the date dimension built from the same fact; null keys give nulls.
    """
    key = F.col(key_col)
    parts = {
        "year": (key / 10000).cast("int"),
        "month": ((key / 100).cast("int") % 100).cast("int"),
        "day": (key % 100).cast("int"),
    }
    return fact.withColumns({name: parts[src] for name, src in attributes.items()})


def attach(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, attributes: dict[str, str]) -> DataFrame:
    """Left join one dimension, adding its attributes under the given names.

    The dimension must already be unique on its key, so the fact keeps its row count;
    unmatched and null keys give null attributes.
    """
    right = dim.select(F.col(dim_key).alias("__dim_key"), *[F.col(src).alias(dst) for dst, src in attributes.items()])
    joined = fact.join(right, fact[fact_key] == right["__dim_key"], "left")
    return joined.drop("__dim_key")


def star_join(fact: DataFrame, dimensions: Sequence[tuple[DataFrame, str, str, dict[str, str]]]) -> DataFrame:
    """Relate the fact to each ``(dimension, fact_key, dim_key, {name: column})`` in turn.

    Only the dimensions named are joined.  Small dimensions become broadcast joins when
    their runtime size allows; large ones (patients) shuffle on the key, with skewed
    keys split by adaptive execution.
    """
    out = fact
    for dim, fact_key, dim_key, attributes in dimensions:
        out = attach(out, dim, fact_key, dim_key, attributes)
    return out


def point_in_time_join(
    fact: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    attributes: dict[str, str],
    start_col: str = "effective_start_date",
    end_col: str = "effective_end_date",
    open_start: bool = True,
) -> DataFrame:
    """Attach to each fact row the version valid at its time, or nulls.

    A version matches when the keys are equal and ``start <= t < end`` (an open end
    when null).  With ``open_start`` a key's first version counts as valid from the
    beginning of time, so facts older than the first extract still match.  Versions of
    one key do not overlap, so each fact row matches at most one version; the join is
    an equi-join on the key with the interval as a filter, and a key has only as many
    candidate versions as it has recorded changes.
    """
    first_start = F.min(start_col).over(Window.partitionBy(key))
    versions = history.select(
        F.col(key).alias("__k"),
        (F.when(F.col(start_col) == first_start, F.lit(None)).otherwise(F.col(start_col)) if open_start else F.col(start_col)).alias(
            "__start"
        ),
        F.col(end_col).alias("__end"),
        *[F.col(src).alias(dst) for dst, src in attributes.items()],
    )
    t = F.col(time_col)
    cond = (
        (fact[key] == versions["__k"])
        & t.isNotNull()
        & (versions["__start"].isNull() | (versions["__start"] <= t))
        & (versions["__end"].isNull() | (t < versions["__end"]))
    )
    return fact.join(versions, cond, "left").drop("__k", "__start", "__end")

