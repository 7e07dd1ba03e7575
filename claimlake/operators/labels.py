"""Drug-label API responses: page selection, record flattening and latest label per code.

Responses of a ``skip``/``limit`` paged API are landed one row per request
(``request_skip``, ``fetched_at``, ``http_status``, ``body``).  Everything below works
on that table with built-in JSON functions: records are exploded on the executors,
never gathered in the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.dedupe import dedupe_by_key
from claimlake.schemas import LABEL_PAGE_SCHEMA, LABEL_RECORD_SCHEMA

# Longest warnings text kept on a flattened label, in characters.
WARNINGS_MAX_CHARS = 2000

OPENFDA_FIELDS = {
    "ndc": "product_ndc",
    "brand_name": "brand_name",
    "generic_name": "generic_name",
    "manufacturer_name": "manufacturer_name",
    "route": "route",
}

FLAT_LABEL_COLUMNS = ["ndc", "brand_name", "generic_name", "manufacturer_name", "route", "warnings", "_raw_json"]


class PageFetchError(RuntimeError):
    """A page the scan needs never returned a successful response."""


def latest_successful_pages(responses: DataFrame) -> DataFrame:
    """Per ``request_skip``, the latest whole response with HTTP status 200 (ties: highest fetch id).

    A body that was cut off is no JSON object and counts as a failed request.
    """
    ok = responses.filter((F.col("http_status") == 200) & F.json_object_keys("body").isNotNull())
    return dedupe_by_key(ok, ["request_skip"], [F.col("fetched_at").desc(), F.col("fetch_id").desc()])


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of each page: ``position`` = skip + index, the record's JSON text.

    Records are parsed as JSON text, so every field of the record is kept, including
    those the flattening does not read.
    """
    parsed = pages.select(
        "request_skip", "fetched_at", F.from_json("body", LABEL_PAGE_SCHEMA).alias("__page")
    )
    return parsed.select(
        "request_skip",
        "fetched_at",
        F.posexplode(F.coalesce(F.col("__page.results"), F.array().cast("array<string>"))).alias("__idx", "record_json"),
    ).select(
        (F.col("request_skip").cast("bigint") + F.col("__idx")).alias("position"),
        "record_json",
        F.col("fetched_at").alias("ingested_at"),
    )


def page_sizes(pages: DataFrame) -> DataFrame:
    """Per page: skip, number of records and the reported total."""
    parsed = pages.select("request_skip", F.from_json("body", LABEL_PAGE_SCHEMA).alias("__page"))
    return parsed.select(
        "request_skip",
        F.coalesce(F.size(F.col("__page.results")), F.lit(0)).alias("records"),
        F.col("__page.meta.results.total").alias("total"),
    )


def scan_pages(responses: DataFrame, page_size: int = 100, max_records: int | None = None) -> DataFrame:
    """Records of a paged API up to its total, or ``max_records`` if less, stopping at an empty page.

    The total is the one reported by the page at skip 0; pages are read at skip 0,
    ``page_size``, ... while the skip is below the cap; the first empty page ends the
    scan.  A page the scan needs that never returned status 200 raises
    :class:`PageFetchError`.  With no response at skip 0 the result is empty.

    The bounds are two single-row aggregates; the records themselves stay distributed.
    """
    pages = latest_successful_pages(responses)
    sizes = page_sizes(pages)
    head = sizes.filter(F.col("request_skip") == 0).select("total").collect()
    spark = responses.sparkSession
    if not head:
        if responses.filter(F.col("request_skip") == 0).limit(1).count() > 0:
            raise PageFetchError("page at skip 0 never returned a whole page")
        return spark.createDataFrame([], "position bigint, record_json string, ingested_at timestamp")
    total = head[0]["total"] or 0
    cap = int(total) if max_records is None else min(int(total), max_records)
    stop = sizes.filter(
        (F.col("records") == 0) & (F.col("request_skip") < cap) & (F.col("request_skip") % page_size == 0)
    ).agg(F.min("request_skip")).collect()[0][0]
    limit = cap if stop is None else min(cap, int(stop))
    needed = spark.range(0, limit, page_size).withColumnRenamed("id", "request_skip")
    missing = needed.join(pages.select(F.col("request_skip").cast("bigint")), "request_skip", "left_anti")
    first_missing = missing.agg(F.min("request_skip")).collect()[0][0]
    if first_missing is not None:
        raise PageFetchError(f"page at skip {first_missing} never returned a whole page")
    wanted = pages.filter((F.col("request_skip") < limit) & (F.col("request_skip") % page_size == 0))
    return page_records(wanted).filter(F.col("position") < cap)


def _first(arr) -> F.Column:
    return F.get(arr, 0)


def flatten_records(records: DataFrame, json_col: str = "record_json") -> DataFrame:
    """Seven columns per label record, keeping the record's JSON as ``_raw_json``.

    The first element of each ``openfda`` array (null when the struct, the array or the
    element is missing, or the array is empty); warnings joined by single spaces and cut
    to 2,000 characters, null when missing or empty.  Values are not trimmed or recased.
    """
    rec = F.from_json(F.col(json_col), LABEL_RECORD_SCHEMA)
    keep = [c for c in records.columns if c != json_col]
    parsed = records.select(*keep, F.col(json_col).alias("_raw_json"), rec.alias("__r"))
    warnings = F.col("__r.warnings")
    joined = F.when(F.size(warnings) > 0, F.substring(F.array_join(warnings, " "), 1, WARNINGS_MAX_CHARS))
    return parsed.select(
        *keep,
        *[_first(F.col(f"__r.openfda.{src}")).alias(dst) for dst, src in OPENFDA_FIELDS.items()],
        joined.alias("warnings"),
        "_raw_json",
    )


def latest_label_per_code(labels: DataFrame, key: str = "ndc", time_col: str = "ingested_at") -> DataFrame:
    """The most recently ingested label per code (null codes one group); ties to the smallest position."""
    return dedupe_by_key(labels, [key], [F.col(time_col).desc_nulls_last(), F.col("position").asc()])


def blend_with_labels(drugs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each formulary drug with the label matched on normalised generic name.

    The match key is ``lower(trim(generic_name))`` on both sides; labels are first
    reduced to one per key (smallest code, nulls last, then smallest raw JSON), so the
    left join keeps one row per drug.  A null key never matches.
    """
    key = F.lower(F.trim(F.col("generic_name")))
    per_key = dedupe_by_key(
        labels.withColumn("__match", key).filter(F.col("__match").isNotNull()),
        ["__match"],
        [F.col("ndc").asc_nulls_last(), F.col("_raw_json").asc_nulls_last()],
    ).select(
        "__match",
        F.col("ndc").alias("label_ndc"),
        F.col("brand_name").alias("label_brand_name"),
        F.col("manufacturer_name").alias("label_manufacturer_name"),
        F.col("route").alias("label_route"),
        F.col("warnings").alias("label_warnings"),
    )
    left = drugs.select("ndc", "drug_name", "generic_name", "drug_class").withColumn("__match", key)
    return left.join(per_key, "__match", "left").drop("__match")

