"""Cleansing of landed claims: typing, deduplication, drug names and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.operators.dedupe import dedupe_by_key, dedupe_repeated, first_by_columns
from claimlake.schemas import CLEAN_FILL_COLUMNS, MONEY_COLUMNS


def dedupe_fills(
    raw: DataFrame, key: str = "fill_id", ingested_col: str = "_ingested_at", repeated: DataFrame | None = None
) -> DataFrame:
    """One raw row per claim key, preferring the most recently ingested submission.

    Resubmissions share the claim key; the survivor has the latest ingest time (text
    that does not parse counts as oldest), then sorts first by the remaining columns.
    With the ``repeated`` claim keys of ``raw`` only resubmitted claims are shuffled.
    """
    order = [CF.parse_iso_local(ingested_col).desc_nulls_last()]
    return dedupe_by_key(raw, [key], order) if repeated is None else dedupe_repeated(raw, [key], repeated, order)


def parse_fill_dates(df: DataFrame, date_col: str = "fill_date", parsed_col: str = "fill_date_parsed") -> DataFrame:
    """Replace the mixed-format date text with a timestamp; unknown layouts give null."""
    return df.withColumn(parsed_col, CF.parse_fill_date(date_col)).drop(date_col)


def fix_days_supply(df: DataFrame, col: str = "days_supply") -> DataFrame:
    """Type days supply as INT and make negative entries positive."""
    return df.withColumn(col, CF.parse_abs_int(col))


def cast_currency(df: DataFrame, columns=MONEY_COLUMNS) -> DataFrame:
    """Type money text as DECIMAL(10,2); invalid or oversized amounts become null."""
    return df.withColumns({c: CF.parse_money(c) for c in columns})


def formulary_names(drugs: DataFrame, key: str = "ndc", name_col: str = "drug_name") -> DataFrame:
    """One authoritative spelling per drug code: the smallest name by code point."""
    return drugs.groupBy(key).agg(F.min(name_col).alias(name_col)).filter(F.col(key).isNotNull())


def standardize_drug_names(fills: DataFrame, drugs: DataFrame, key: str = "ndc", name_col: str = "drug_name") -> DataFrame:
    """Replace each fill's drug name with the formulary spelling; unknown codes give null.

    The lookup side is made unique per code first, so repeated formulary rows cannot
    multiply fills.  The formulary is small and its aggregate is planned as a broadcast
    once adaptive execution sees its size.
    """
    names = formulary_names(drugs, key, name_col)
    return fills.drop(name_col).join(names, key, "left")


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key``, without null."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


def flag_unknown_key(df: DataFrame, valid: DataFrame, key: str, flag: str = "quarantined", unique: bool = False) -> DataFrame:
    """Add ``flag``: true when ``key`` is null or absent from ``valid``'s keys.

    One left join against the distinct valid keys; every input row appears once.  With
    ``unique``, ``valid`` holds the distinct keys already.  If they are stored as well, Spark can
    split a key with very many rows, which it can't while it still has to make them distinct.
    """
    known = (valid if unique else distinct_keys(valid, key)).select(F.col(key).alias("__key"))
    return (
        df.join(known, CF.spread_nulls(key, next(c for c in df.columns if c != key)) == F.col("__key"), "left")
        .withColumn(flag, F.col(key).isNull() | F.col("__key").isNull())
        .drop("__key")
    )


def quarantine_split(
    df: DataFrame, valid: DataFrame, key: str = "prescriber_id", flag: str = "quarantined"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, quarantine) by whether ``key`` exists in ``valid``.

    Null keys are quarantined.  Both outputs come from one flagged plan; a load that
    stores both writes the flagged frame once, partitioned by the flag, rather than
    computing it twice (see :func:`claimlake.plans.fills.cleanse_to_silver`).
    """
    flagged = flag_unknown_key(df, valid, key, flag)
    return flagged.filter(~F.col(flag)).drop(flag), flagged.filter(F.col(flag)).drop(flag)


def with_rejected_flag(fills: DataFrame, code_col: str = "reject_code", flag: str = "rejected") -> DataFrame:
    """Add ``rejected``: true when the reject code holds anything but blanks."""
    return fills.withColumn(flag, CF.non_blank(code_col).isNotNull())


def split_rejected(fills: DataFrame, code_col: str = "reject_code") -> tuple[DataFrame, DataFrame]:
    """Split claims into (paid, rejected) by the reject code, never by amounts."""
    rejected = CF.non_blank(code_col).isNotNull()
    return fills.filter(~rejected), fills.filter(rejected)


def type_fill_columns(df: DataFrame) -> DataFrame:
    """Type the remaining raw claim columns: counts as INT, the refill flag, ingest time."""
    return df.withColumns(
        {
            "quantity_dispensed": CF.parse_int("quantity_dispensed"),
            "refill_number": CF.parse_int("refill_number"),
            "is_refill": CF.parse_bool("is_refill"),
            "_ingested_at": CF.parse_iso_local("_ingested_at"),
        }
    )


def cleanse(
    raw: DataFrame,
    drugs: DataFrame,
    prescribers: DataFrame,
    unique_prescribers: bool = False,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """All landed raw fills to typed, deduplicated claims with a ``quarantined`` flag.

    Steps: keep one row per claim, parse the fill date, take the formulary drug name,
    fix the days-supply sign, type money and the other columns, then flag claims whose
    prescriber is null or unknown.  File metadata columns are dropped.  The single
    shuffle of the plan is on ``fill_id`` (see :func:`dedupe_fills` for ``repeated``); the
    formulary and roster lookups are joins against small, deduplicated key sets.
    """
    deduped = dedupe_fills(raw, repeated=repeated)
    typed = (
        deduped.transform(parse_fill_dates)
        .transform(lambda d: standardize_drug_names(d, drugs))
        .transform(fix_days_supply)
        .transform(cast_currency)
        .transform(type_fill_columns)
    )
    flagged = flag_unknown_key(typed, prescribers, "prescriber_id", unique=unique_prescribers)
    return flagged.select(*CLEAN_FILL_COLUMNS, "quarantined")


def stamp_ingestion(df: DataFrame, as_of=None, col: str = "_ingested_at") -> DataFrame:
    """Add the load time to a landed batch: ``as_of`` when given, else the query's clock.

    Passing ``as_of`` makes reruns stamp the same value; the clock is read once per query.
    """
    stamp = CF.instant(as_of) if as_of is not None else F.current_timestamp()
    return df.withColumn(col, stamp)


def drug_reference(drugs: DataFrame) -> DataFrame:
    """The formulary with one row per drug code (first by the other columns)."""
    return first_by_columns(drugs, "ndc")
