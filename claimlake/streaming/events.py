"""Adjudication event streams: bronze landing, deduplication and hourly status counts.

Each stage is a Structured Streaming query with its own checkpoint, so a stop and restart
neither loses nor repeats a message.  Bronze is written by Spark's file sink.  The second stage
sorts every message into one of four kinds, and closes hourly windows as time goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlake.functions import instant
from claimlake.operators.events import hourly_status_counts, is_valid_event, parse_events
from claimlake.schemas import EVENT_COLUMNS
from claimlake.session import new_run_id
from claimlake.sinks.tables import Lake

# How late an event may arrive and still count, in days.
LATENESS_DAYS = 7
MICROS_PER_HOUR = 3_600_000_000
# Messages over which a running maximum is taken in one task.
STRETCH = 1 << 16

EVENT, REPEATED, LATE, MALFORMED = "event", "repeated", "late", "malformed"
COMMITS = "number long, part string, first_seq long, last_seq long, greatest long, windows_from long, closed long"
MESSAGES = f"event_seq long, {' string, '.join(EVENT_COLUMNS[:-1])} string, event_timestamp timestamp, kind string, part string"
HOURLY = "pharmacy_id string, window_start timestamp, approved bigint, rejected bigint, events bigint"
# File streams skip files older than this, compared with the newest one seen.
ANY_AGE = "36500d"


def _run(writer, path: str | None, until_caught_up: bool) -> StreamingQuery:
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start(path)
    if until_caught_up:
        query.awaitTermination()
    return query


def ingest_events(messages: DataFrame, bronze_path: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Append every message to bronze, parsed by the declared schema, payload kept as ``_raw``.

    ``messages`` is a stream of ``(event_seq, enqueued_at, payload)``; redeliveries and
    malformed payloads are kept.  With ``until_caught_up`` the query processes what is
    present, then stops.
    """
    parsed = parse_events(messages, keep=("event_seq", "enqueued_at"))
    writer = parsed.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _run(writer, bronze_path, until_caught_up)


class EventTable:
    """All messages of a stream sorted into events, repeated deliveries, late and malformed messages.

    A message is malformed if it lacks its ``event_id`` or ``event_timestamp``, and late if a message with a
    smaller ``event_seq`` was more than the lateness bound ahead of it.  Of the others, the first copy of each id
    is the event.  Messages are added in batches, and the result doesn't depend on how the stream is cut
    into them.  Normally a batch follows all earlier ones: then only the events within the
    lateness bound are looked at again.  If one begins before the end of what is stored (a message that was
    held up, or a batch read again), everything from there on is sorted anew.

    Each batch writes a part of its own, which counts once a row in the log of commits names it.  A
    part replaces what earlier ones hold from its first message on, so nothing is rewritten in place.
    """

    def __init__(self, spark: SparkSession, path: str, lateness_days: int = LATENESS_DAYS):
        self.spark, self.path, self.lateness = spark, path.rstrip("/"), 24 * lateness_days * MICROS_PER_HOUR

    def _read(self, name: str, schema: str) -> DataFrame:
        return Lake(self.spark, self.path).read_path(f"{self.path}/{name}", schema)

    def _commits(self) -> DataFrame:
        """The commits, each with the first message and the first window that later ones replace."""
        later = Window.orderBy("number").rowsBetween(1, Window.unboundedFollowing)  # one row per batch
        return self._read("commits", COMMITS).select(
            "part", F.min("first_seq").over(later).alias("until_seq"), F.min("windows_from").over(later).alias("until_window")
        )

    def messages(self) -> DataFrame:
        """Every message once, with its ``kind``."""
        rows = self._read("messages", MESSAGES)
        kept = rows.join(self._commits(), "part").filter(F.col("until_seq").isNull() | (F.col("event_seq") < F.col("until_seq")))
        return kept.drop("part", "until_seq", "until_window")

    def of_kind(self, kind: str) -> DataFrame:
        return self.messages().filter(F.col("kind") == kind).drop("kind")

    def events(self) -> DataFrame:
        """The distinct events, with the fields of their first copies."""
        return self.of_kind(EVENT).select(*EVENT_COLUMNS)

    def closed_windows(self) -> DataFrame:
        """Hourly counts per pharmacy of the windows that no later event can change."""
        rows = self._read("windows", f"{HOURLY}, part string").join(self._commits(), "part")
        return rows.filter(F.col("until_window").isNull() | (F.col("window_start") < F.timestamp_micros("until_window"))).select(
            "pharmacy_id", "window_start", "approved", "rejected", "events"
        )

    def all_windows(self) -> DataFrame:
        """The counts of all windows once the input is complete: those closed, and what the open ones hold."""
        closed = self._read("commits", COMMITS).agg(F.max("closed")).first()[0]
        events = self.events()
        if closed is not None:
            events = events.filter(F.col("event_timestamp") >= instant(closed))
        return self.closed_windows().unionByName(hourly_status_counts(events))

    def add(self, batch: DataFrame) -> None:
        """Sort a batch of parsed messages, close the windows that are over, and commit both together."""
        batch = batch.select("event_seq", *EVENT_COLUMNS).dropDuplicates(["event_seq"])
        seq, at = F.col("event_seq"), F.unix_micros("event_timestamp")
        first, last, top = batch.agg(F.min(seq), F.max(seq), F.max(at)).first()
        if first is None:
            return
        number, stored_last, greatest, closed = self._read("commits", COMMITS).agg(
            F.max("number"), F.max("last_seq"), F.max("greatest"), F.max("closed")
        ).first()
        windows_from = closed
        if stored_last is not None and first <= stored_last:
            known = self.messages().drop("kind")
            batch = known.filter(seq >= first).unionByName(batch.select(*known.columns)).dropDuplicates(["event_seq"])
            greatest = known.filter(seq < first).agg(F.max(at)).first()[0]
            last, top, lowest = batch.agg(F.max(seq), F.max(at), F.min(at)).first()
            if None not in (closed, lowest):
                windows_from = min(closed, lowest - lowest % MICROS_PER_HOUR)
        part = f"p{new_run_id()}"
        self._sorted(batch, first, greatest).write.partitionBy("kind").parquet(f"{self.path}/messages/part={part}")

        greatest = max((t for t in (greatest, top) if t is not None), default=None)
        if greatest is not None:
            closed = max(greatest - self.lateness, closed or greatest - self.lateness)
            closed -= closed % MICROS_PER_HOUR
            new = self.spark.read.parquet(f"{self.path}/messages/part={part}").filter(F.col("kind") == EVENT).select(*EVENT_COLUMNS)
            events = self.of_kind(EVENT).filter(seq < first).select(*EVENT_COLUMNS).unionByName(new).filter(F.col("event_timestamp") < instant(closed))
            if windows_from is not None:
                events = events.filter(F.col("event_timestamp") >= instant(windows_from))
            hourly_status_counts(events).write.parquet(f"{self.path}/windows/part={part}")
        # Nothing was closed before the first commit, so it replaces no window.
        commit = [((number or 0) + 1, part, first, last, greatest, windows_from, closed)]
        self.spark.createDataFrame(commit, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def _sorted(self, batch: DataFrame, first: int, greatest: int | None) -> DataFrame:
        """The batch with the kind of each message; ``greatest`` is the latest event time before it."""
        stretch = F.floor(F.col("event_seq") / STRETCH)
        rows = batch.select("event_seq", *EVENT_COLUMNS, F.unix_micros("event_timestamp").alias("at"), stretch.alias("stretch"))
        # A running maximum in two steps: over stretches of messages, of which there are few, and inside each.
        earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
        before = rows.groupBy("stretch").agg(F.max("at").alias("top")).select("stretch", F.max("top").over(earlier).alias("before"))
        inside = Window.partitionBy("stretch").orderBy("event_seq").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("inside", F.max("at").over(inside)).join(before, "stretch")
        ahead = F.greatest("inside", "before", F.lit(greatest).cast("long"))
        late = F.coalesce(F.col("at") < ahead - self.lateness, F.lit(False))
        kind = F.when(~is_valid_event(), MALFORMED).when(late, LATE).otherwise(EVENT)
        rows = rows.select("event_seq", *EVENT_COLUMNS, kind.alias("kind"))

        # The first copy of each id is the event, unless an earlier batch has one.  Copies have equal times, so
        # that one lies within the lateness bound too.
        stored = self.of_kind(EVENT).filter(F.col("event_seq") < first)
        if greatest is not None:
            stored = stored.filter(F.col("event_timestamp") >= instant(greatest - self.lateness))
        valid = rows.filter(F.col("kind") == EVENT).select("event_id", "event_seq")
        firsts = valid.unionByName(stored.select("event_id", "event_seq")).groupBy(F.col("event_id").alias("of")).agg(F.min("event_seq").alias("first_copy"))
        repeated = (F.col("kind") == EVENT) & F.col("first_copy").isNull()
        firsts = firsts.filter(F.col("first_copy") >= first).select("first_copy")
        return rows.join(firsts, F.col("event_seq") == F.col("first_copy"), "left").select(
            "event_seq", *EVENT_COLUMNS, F.when(repeated, REPEATED).otherwise(F.col("kind")).alias("kind")
        )


def sort_events(events: DataFrame, path: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Add a stream of parsed messages to the :class:`EventTable` at ``path``."""
    table = EventTable(events.sparkSession, path)
    writer = events.writeStream.foreachBatch(lambda batch, _: table.add(batch)).option("checkpointLocation", checkpoint)
    return _run(writer, None, until_caught_up)


def stream_of_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table written by an earlier stage, read as a stream from its start, whatever the age of its files."""
    return spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).parquet(path)
