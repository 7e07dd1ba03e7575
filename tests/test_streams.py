"""Streams: restarts neither lose nor repeat, redeliveries drop, windows close once, files load once."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from claimlake.jobs.common import source
from claimlake.operators import cleanse as C
from claimlake.plans import fills as P
from claimlake.sinks.tables import Lake
from claimlake.streaming import events as SE
from claimlake.streaming import files as SF
from claimlake.streaming import status as ST

MESSAGE_SCHEMA = "event_seq long, enqueued_at timestamp, payload string"


def event(eid, fill, pharmacy, status, ts):
    # Made-up adjudication messages for the test.
    return json.dumps(
        {"event_id": eid, "event_type": "claim_adjudicated", "fill_id": fill, "pharmacy_id": pharmacy, "status": status, "event_timestamp": ts}
    )


def write_messages(spark, folder, name, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_event_ingest_restart_neither_loses_nor_repeats(spark, scratch):
    base = f"{scratch}/events-restart"
    src = f"{base}/source"
    t = dt.datetime(2024, 1, 1, 10)
    write_messages(spark, src, "part-a", [(0, t, event("e0", "F1", "H1", "APPROVED", "2024-01-01T10:00:00Z")), (1, t, '{"event_id": "e1", ')])
    schema = spark.read.parquet(f"{src}/part-a").schema

    def stream():
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)

    SE.ingest_events(stream(), f"{base}/bronze", f"{base}/ck")
    write_messages(spark, src, "part-b", [(2, t, event("e0", "F1", "H1", "APPROVED", "2024-01-01T10:00:00Z"))])
    SE.ingest_events(stream(), f"{base}/bronze", f"{base}/ck")
    SE.ingest_events(stream(), f"{base}/bronze", f"{base}/ck")
    rows = spark.read.parquet(f"{base}/bronze").collect()
    assert sorted(r.event_seq for r in rows) == [0, 1, 2]
    truncated = [r for r in rows if r.event_seq == 1][0]
    assert truncated.event_id is None and truncated._raw == '{"event_id": "e1", '


def test_dedupe_across_batches_and_side_output(spark, scratch):
    base = f"{scratch}/events-dedupe"
    bronze = f"{base}/bronze"
    ts = "2024-01-01T10:00:00Z"
    batch1 = [(0, "e0", "H1", "APPROVED", ts), (1, None, "H1", "APPROVED", ts)]
    batch2 = [(2, "e0", "H1", "APPROVED", ts), (3, "e2", "H2", "REJECTED", "2024-01-02T11:30:00Z")]
    schema = "event_seq long, event_id string, pharmacy_id string, status string, ts string"

    def land(rows, name):
        df = spark.createDataFrame(rows, schema).select(
            "event_seq",
            "event_id",
            F.lit("claim_adjudicated").alias("event_type"),
            F.lit("F1").alias("fill_id"),
            "pharmacy_id",
            "status",
            F.to_timestamp("ts", "yyyy-MM-dd'T'HH:mm:ssX").alias("event_timestamp"),
        )
        df.coalesce(1).write.mode("append").parquet(bronze)
        return df.schema

    s = land(batch1, "a")
    SE.sort_events(SE.stream_of_table(spark, bronze, s), f"{base}/silver", f"{base}/ck")
    land(batch2, "b")
    SE.sort_events(SE.stream_of_table(spark, bronze, s), f"{base}/silver", f"{base}/ck")
    table = SE.EventTable(spark, f"{base}/silver")
    assert sorted(r.event_id for r in table.events().collect()) == ["e0", "e2"]
    assert table.of_kind(SE.MALFORMED).count() == 1 and table.of_kind(SE.REPEATED).count() == 1
    assert sorted(tuple(r) for r in table.all_windows().collect()) == [
        ("H1", dt.datetime(2024, 1, 1, 10), 1, 0, 1),
        ("H2", dt.datetime(2024, 1, 2, 11), 0, 1, 1),
    ]


def made_up_messages(count=300):
    """Messages of a month, some repeated, some up to twelve days behind, some without id or time."""
    rng = random.Random(3)
    rows, copies = [], []
    for seq in range(count):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=2.4 * seq) - dt.timedelta(days=rng.choice([0] * 6 + [3, 12]), minutes=rng.randrange(90))
        row = (f"e{seq}", "claim_adjudicated", f"F{seq}", rng.choice(["H1", "H2", None]), rng.choice(["APPROVED", "REJECTED", None]), at)
        if copies and rng.random() < 0.3:
            row = rng.choice(copies)
        elif rng.random() < 0.1:
            row = (None, *row[1:]) if rng.random() < 0.5 else (*row[:5], None)
        else:
            copies.append(row)
        rows.append((seq, *row))
    return rows


def kinds_one_by_one(rows):
    """The kind of each message, found by going through all of them in order."""
    kinds, seen, greatest = {}, set(), None
    for seq, event_id, *_, at in rows:
        if event_id is None or at is None:
            kinds[seq] = SE.MALFORMED
        elif greatest and at < greatest - dt.timedelta(days=7):
            kinds[seq] = SE.LATE
        else:
            kinds[seq] = SE.REPEATED if event_id in seen else SE.EVENT
            seen.add(event_id)
        greatest = max(filter(None, (greatest, at)), default=None)
    return kinds


def test_events_and_windows_do_not_depend_on_the_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(SE, "STRETCH", 16)
    rows = made_up_messages()
    kinds = kinds_one_by_one(rows)
    assert set(kinds.values()) == {SE.EVENT, SE.REPEATED, SE.LATE, SE.MALFORMED}
    windows = Counter((r[4], r[6].replace(minute=0, second=0)) for r in rows if kinds[r[0]] == SE.EVENT)
    schema = "event_seq long, event_id string, event_type string, fill_id string, pharmacy_id string, status string, event_timestamp timestamp"
    cuts = {
        "one": [rows],
        "in order": [rows[:40], rows[40:41], rows[41:200], rows[200:]],
        # One batch is held up, and another is read twice, as after a stop before its commit was noted.
        "out of order": [rows[:100], rows[180:], rows[100:180], rows[180:]],
    }
    for name, batches in cuts.items():
        table = SE.EventTable(spark, f"{scratch}/cuts/{name.replace(' ', '-')}")
        for batch in batches:
            table.add(spark.createDataFrame(batch, schema))
        assert {r.event_seq: r.kind for r in table.messages().collect()} == kinds, name
        counted = table.all_windows().collect()
        assert {(r.pharmacy_id, r.window_start): r.events for r in counted} == windows and len(counted) == len(windows), name
        assert table.closed_windows().count() > 0.5 * len(windows)


def _write_csv(path, header, rows, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join("" if v is None else str(v) for v in r) + "\n")
    stamp = mtime.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def test_fill_file_stream_loads_each_file_once_even_with_old_mtime(spark, scratch, tiny_tables):
    t = source(spark, tiny_tables)
    raw = t.read("fills_raw")
    cols = raw.columns[:21]
    files = [r._source_file for r in raw.select("_source_file").distinct().orderBy("_source_file").limit(3).collect()]
    lake = Lake(spark, f"{scratch}/file-stream")
    root = f"{scratch}/file-stream-landing"
    by_file = {f: [tuple(r) for r in raw.filter(F.col("_source_file") == f).select(*cols).collect()] for f in files}
    _write_csv(f"{root}/{files[0]}", cols, by_file[files[0]], dt.datetime(2024, 6, 1))
    _write_csv(f"{root}/{files[1]}", cols, by_file[files[1]], dt.datetime(2024, 6, 2))
    drugs, roster = t.read("formulary_drugs"), t.read("prescriber_roster")
    SF.fills_file_stream(lake, root, f"{scratch}/file-stream-ck", drugs, roster)
    # A late file whose modification time is older than everything already loaded.
    _write_csv(f"{root}/{files[2]}", cols, by_file[files[2]], dt.datetime(2023, 1, 1))
    SF.fills_file_stream(lake, root, f"{scratch}/file-stream-ck", drugs, roster)
    SF.fills_file_stream(lake, root, f"{scratch}/file-stream-ck", drugs, roster)
    landed = {r.source_file: r.rows_landed for r in SF.files_landed(lake).collect()}
    assert landed == {f: len(by_file[f]) for f in files}
    expected = C.cleanse(raw.filter(F.col("_source_file").isin(files)), drugs, roster)
    clean = P.read_clean(lake)
    quarantine = P.read_quarantine(lake)
    assert clean.exceptAll(expected.filter(~F.col("quarantined")).drop("quarantined")).count() == 0
    assert expected.filter(~F.col("quarantined")).drop("quarantined").exceptAll(clean).count() == 0
    assert quarantine.count() == expected.filter(F.col("quarantined")).count()


def test_claim_status_does_not_depend_on_order_batches_or_restarts(spark, scratch, monkeypatch):
    rng = random.Random(8)
    start = dt.datetime(2024, 1, 1)
    pick = lambda values: rng.choice(values)
    rows = [
        (seq, pick([None, *(f"e{i}" for i in range(60))]), "t", "HOT" if seq % 3 == 0 else pick([None, "F1", "F2"]),
         pick([None, "H1"]), pick(["APPROVED", "rejected ", None]), start + dt.timedelta(days=rng.randrange(400)), "raw")
        for seq in range(300)
    ]
    schema = "event_seq long, event_id string, event_type string, fill_id string, pharmacy_id string, status string, event_timestamp timestamp, _raw string"
    good = [r for r in rows if None not in (r[1], r[3], r[5])]
    expected = set()
    for fill in {r[3] for r in good}:
        own = [r for r in good if r[3] == fill]
        last = max(own, key=lambda r: (r[6], r[1], r[0]))
        expected.add((fill, last[5], last[4], last[6], len({r[1] for r in own})))
    monkeypatch.setattr(ST, "MERGE_AFTER", 3)
    for name, size in (("one", 300), ("many", 60)):
        root, mixed = f"{scratch}/claim-status-{name}", rng.sample(rows, len(rows))
        for at in [*range(0, 300, size), 0]:  # the first batch comes twice
            # A new object each time, as after a restart.
            ST.ClaimStatusTable(Lake(spark, root)).add(spark.createDataFrame(mixed[at : at + size], schema))
        table = ST.ClaimStatusTable(Lake(spark, root))
        found = [tuple(r) for r in table.status().collect()]
        assert len(found) == len(expected) and set(found) == expected
        assert sorted(r.event_seq for r in table.unusable().collect()) == [r[0] for r in rows if r not in good]
