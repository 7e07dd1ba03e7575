"""Landed API pages: scan bounds, failures, flattening and the label blend."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from claimlake.operators import labels as L

SCHEMA = "fetch_id long, request_skip int, request_limit int, fetched_at timestamp, http_status int, body string"
T0 = dt.datetime(2025, 1, 1)


def record(i, ndc=None, generic=None, warnings=None, openfda=True):
    # Made-up label records for the test.
    rec = {"id": f"r{i}", "effective_time": "20240101"}
    if openfda:
        rec["openfda"] = {
            "product_ndc": [ndc] if ndc else [],
            "brand_name": [f"BRAND{i}"],
            "generic_name": [generic] if generic else [],
            "manufacturer_name": ["Maker"],
            "route": ["ORAL"],
        }
    if warnings is not None:
        rec["warnings"] = warnings
    return rec


def page(skip, total, records):
    return json.dumps({"meta": {"results": {"skip": skip, "limit": 100, "total": total}}, "results": records})


def responses(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_scan_caps_at_min_total_and_max_records(spark):
    rows = [
        (0, 0, 100, T0, 200, page(0, 250, [record(i) for i in range(100)])),
        (1, 100, 100, T0, 200, page(100, 250, [record(i) for i in range(100, 200)])),
        (2, 200, 100, T0, 200, page(200, 250, [record(i) for i in range(200, 250)])),
    ]
    got = L.scan_pages(responses(spark, rows), page_size=100, max_records=150)
    positions = sorted(r.position for r in got.collect())
    assert positions == list(range(150))
    assert L.scan_pages(responses(spark, rows), 100, 5000).count() == 250


def test_scan_retries_and_refetches_use_latest_success(spark):
    rows = [
        (0, 0, 100, T0, 200, page(0, 120, [record(i) for i in range(100)])),
        (1, 100, 100, T0, 503, '{"error": "unavailable"}'),
        (2, 100, 100, T0 + dt.timedelta(seconds=5), 200, page(100, 120, [record(i, ndc="OLD") for i in range(100, 120)])),
        (3, 100, 100, T0 + dt.timedelta(days=1), 200, page(100, 120, [record(i, ndc="NEW") for i in range(100, 120)])),
    ]
    got = L.flatten_records(L.scan_pages(responses(spark, rows)))
    assert got.count() == 120
    assert {r.ndc for r in got.filter("position >= 100").collect()} == {"NEW"}


def test_scan_fails_on_page_that_never_succeeded(spark):
    rows = [
        (0, 0, 100, T0, 200, page(0, 150, [record(i) for i in range(100)])),
        (1, 100, 100, T0, 429, '{"error": "slow down"}'),
    ]
    with pytest.raises(L.PageFetchError):
        L.scan_pages(responses(spark, rows))


def test_scan_stops_at_empty_page_and_handles_zero_total(spark):
    rows = [
        (0, 0, 100, T0, 200, page(0, 400, [record(i) for i in range(100)])),
        (1, 100, 100, T0, 200, page(100, 400, [])),
        (2, 300, 100, T0, 200, page(300, 400, [record(i) for i in range(300, 400)])),
    ]
    assert L.scan_pages(responses(spark, rows)).count() == 100
    zero = [(0, 0, 100, T0, 200, page(0, 0, []))]
    assert L.scan_pages(responses(spark, zero)).count() == 0
    assert L.scan_pages(responses(spark, [])).count() == 0


def test_flatten_missing_and_empty_fields_and_long_warnings(spark):
    long_warning = ["é" * 1500, "x" * 1500]
    recs = [
        record(0, ndc="111-22", generic=" Aspirin ", warnings=long_warning),
        record(1, openfda=False, warnings=[]),
        record(2, ndc=None, generic=None),
    ]
    rows = [(0, 0, 100, T0, 200, page(0, 3, recs))]
    got = {r.position: r for r in L.flatten_records(L.page_records(L.latest_successful_pages(responses(spark, rows)))).collect()}
    assert got[0].ndc == "111-22" and got[0].generic_name == " Aspirin "
    assert len(got[0].warnings) == 2000 and got[0].warnings.startswith("é" * 1500 + " ")
    assert got[1].ndc is None and got[1].brand_name is None and got[1].warnings is None
    assert got[2].ndc is None and got[2].brand_name == "BRAND2" and got[2].warnings is None
    assert json.loads(got[0]._raw_json)["id"] == "r0"


def test_latest_label_per_code_groups_null_codes(spark):
    rows = [
        (0, 0, 100, T0, 200, page(0, 4, [record(0, ndc="A"), record(1, ndc="A"), record(2), record(3)])),
    ]
    flat = L.flatten_records(L.page_records(L.latest_successful_pages(responses(spark, rows))))
    got = sorted((r.ndc or "", r.position) for r in L.latest_label_per_code(flat).collect())
    assert got == [("", 2), ("A", 0)]


def test_blend_matches_on_normalised_generic_name_one_row_per_drug(spark):
    drugs = spark.createDataFrame(
        [("1", "Aspirin", "aspirin", "NSAID"), ("2", "Other", None, "X")], "ndc string, drug_name string, generic_name string, drug_class string"
    )
    labels = spark.createDataFrame(
        [("Z9", "B1", " ASPIRIN ", "M", "ORAL", "w", "{}"), (None, "B2", "aspirin", "M", "ORAL", "w", "{}"), ("A1", "B3", "Aspirin", "M", "ORAL", "w", "{}"), ("Q", "B4", None, "M", "ORAL", "w", "{}")],
        "ndc string, brand_name string, generic_name string, manufacturer_name string, route string, warnings string, _raw_json string",
    )
    got = {r.ndc: r for r in L.blend_with_labels(drugs, labels).collect()}
    assert len(got) == 2
    assert got["1"].label_ndc == "A1" and got["1"].label_brand_name == "B3"
    assert got["2"].label_ndc is None


def test_http_page_source_reads_pages_in_parallel_up_to_cap(spark, scratch):
    import os

    from claimlake.sources.label_api import LabelApiDataSource

    folder = f"{scratch}/api-pages"
    os.makedirs(folder, exist_ok=True)
    for skip in (0, 100, 200):
        n = 100 if skip < 200 else 30
        with open(f"{folder}/page-{skip}.json", "w", encoding="utf-8") as fh:
            fh.write(page(skip, 230, [record(skip + i, ndc=f"N{skip + i}") for i in range(n)]))
    spark.dataSource.register(LabelApiDataSource)
    df = (
        spark.read.format("label_api")
        .option("url_template", f"file://{folder}/page-{{skip}}.json")
        .option("max_records", "150")
        .option("max_partitions", "2")
        .load()
    )
    rows = df.collect()
    assert sorted(r.position for r in rows) == list(range(150))
    flat = L.flatten_records(df)
    assert {r.position: r.ndc for r in flat.collect()}[120] == "N120"
