"""The current adjudication status of every claim, kept up to date from the event stream.

There is no bound on how late an event may arrive, so nothing may be forgotten.  What is known lies in
tables of the lake, not in the memory of the stream: how far each claim has come, and which events
have been counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlake.schemas import EVENT_COLUMNS
from claimlake.sinks.tables import Lake

STATUS_TABLE, COUNTED_TABLE, UNUSABLE_TABLE = "claim_status", "claim_status_events", "claim_status_unusable"
NEEDED = ("event_id", "fill_id", "status", "event_timestamp")
STATUS_SCHEMA = (
    "fill_id string, latest struct<event_timestamp: timestamp, event_id: string, event_seq: bigint, status: string, pharmacy_id: string>, "
    "events bigint"
)
COUNTED_SCHEMA = "fill_id string, event_id string"
UNUSABLE_SCHEMA = "event_seq bigint, event_id string, fill_id string, status string, event_timestamp timestamp, _raw string"
# Batches after which the rows that they added to a table are merged.
MERGE_AFTER = 50


def _merged_status(rows: DataFrame) -> DataFrame:
    return rows.groupBy("fill_id").agg(F.max("latest").alias("latest"), F.sum("events").alias("events"))


class ClaimStatusTable:
    """The status of each claim by its latest event, with the number of its distinct events.

    The latest event has the greatest ``event_timestamp``, then ``event_id``, then ``event_seq``.  Each batch
    adds one row for every claim it has events of: the latest one among them, and how many were
    never counted before.  The greatest and the sum of such rows don't depend on their order, so neither does the
    result depend on how the messages are ordered or cut into batches.  All tables of a batch become
    current together, and a batch that is read again counts nothing twice.  Messages that lack
    their event, claim, status or time are kept in a side table.
    """

    def __init__(self, lake: Lake):
        self.lake = lake

    def status(self) -> DataFrame:
        """One row per claim: ``fill_id``, ``status``, ``pharmacy_id``, ``status_at`` and ``events``."""
        rows = _merged_status(self.lake.read_series("silver", STATUS_TABLE, STATUS_SCHEMA))
        return rows.select("fill_id", "latest.status", "latest.pharmacy_id", F.col("latest.event_timestamp").alias("status_at"), "events")

    def unusable(self) -> DataFrame:
        """The messages that don't count, each once."""
        return self.lake.read_series("silver", UNUSABLE_TABLE, UNUSABLE_SCHEMA).dropDuplicates(["event_seq"])

    def add(self, batch: DataFrame) -> None:
        """Take in a batch of parsed messages."""
        usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in NEEDED])
        latest = F.max(F.struct("event_timestamp", "event_id", "event_seq", "status", "pharmacy_id")).alias("latest")
        # A row per event first: a claim with very many of them is then spread over many tasks.
        events = batch.filter(usable).groupBy("fill_id", "event_id").agg(latest)
        counted = self.lake.read_series("silver", COUNTED_TABLE, COUNTED_SCHEMA).withColumn("counted", F.lit(True))
        events = events.join(counted, ["fill_id", "event_id"], "left").withColumn("is_new", F.col("counted").isNull())
        with self.lake.together() as new:
            claims = events.groupBy("fill_id").agg(F.max("latest").alias("latest"), F.count_if("is_new").alias("events"))
            self._add_rows(new, STATUS_TABLE, claims, STATUS_SCHEMA, _merged_status)
            self._add_rows(new, COUNTED_TABLE, events.filter("is_new").select("fill_id", "event_id"), COUNTED_SCHEMA)
            others = batch.filter(~usable).select("event_seq", *NEEDED, "_raw")
            self._add_rows(new, UNUSABLE_TABLE, others, UNUSABLE_SCHEMA, lambda rows: rows.dropDuplicates(["event_seq"]))

    @staticmethod
    def _add_rows(lake: Lake, table: str, rows: DataFrame, schema: str, merge=lambda rows: rows) -> None:
        """Add rows to a table in a new version of its series, or start a new series with all rows merged."""
        series = lake.series("silver", table)
        if len(series) < MERGE_AFTER:
            lake.commit_version(rows, "silver", table, after=series[-1].path if series else None)
        else:
            known = lake.read_series("silver", table, schema)
            lake.commit_version(merge(known.unionByName(rows)), "silver", table)


def keep_claim_status(messages: DataFrame, table: ClaimStatusTable, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Add a stream of parsed messages (``event_seq``, the event's fields and ``_raw``) to ``table``."""
    rows = messages.select("event_seq", *EVENT_COLUMNS, "_raw")
    writer = rows.writeStream.foreachBatch(lambda batch, _: table.add(batch)).option("checkpointLocation", checkpoint)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query
