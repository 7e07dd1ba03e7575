"""Removal of passages of several lines that repeat across documents.

Texts are cut into chunks of a few lines.  A rolling hash over every two neighbouring lines tells
where, so the cuts inside a passage are the same wherever it stands, whatever is before it.  A
chunk of several lines that occurred before is removed as a whole.

What is left of a passage lies before its first cut or after its last one, or the passage has
no cut at all.  There, every two neighbouring lines are looked up together, which extends the removed
chunks over the equal lines around them.  Long lines are looked up alone, as one of them may be a passage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.shared import settle, settle_columns

SPACES = "\t\n\x0b\f\r "
#: Lines of a chunk on average.
CHUNK_LINES = 4
#: Size of the bitmap that tells most untouched rows from those with lines to remove.
BITMAP_BITS = 1 << 26


def chunks(docs: DataFrame, long_line: int = 20) -> DataFrame:
    """The chunks of all texts, one row each: ``id``, ``doc_id``, ``doc``, ``start`` and their ``lines``.

    ``key`` and ``check`` are two hashes of all lines of a chunk, null if it has only one.  Each line
    has ``keys`` by which it is found beside its neighbours: hashes of the line and the next one
    and of the line and the one before, or of the line alone if it has ``long_line`` words.  Lines
    without words are passed over.
    """
    words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    lines = (
        docs.select("doc_id", "doc", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .where(F.length(F.trim("line", F.lit(SPACES))) > 0)
        .select("doc_id", "doc", "pos", F.xxhash64("line").alias("h"), words.cast("int").alias("words"))
        .repartition("doc")
        .dropDuplicates(["doc", "pos"])
    )
    text = Window.partitionBy("doc").orderBy("pos")
    lines = lines.withColumns({"seq": F.row_number().over(text), "before": F.lag("h").over(text), "after": F.lead("h").over(text)})
    rolling = F.xxhash64("before", "h", F.lit("cut"))
    ends = F.when(F.col("before").isNotNull() & (F.pmod(rolling, F.lit(CHUNK_LINES)) == 0), 1).otherwise(0)
    number = F.coalesce(F.sum(ends).over(text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pairs = F.array(
        F.when(F.col("after").isNotNull(), F.xxhash64("h", "after", F.lit("first"))),
        F.when(F.col("before").isNotNull(), F.xxhash64("before", "h", F.lit("second"))),
    )
    alone = F.array(F.xxhash64("h", F.lit("alone")))
    keys = F.when(F.col("words") >= long_line, alone).otherwise(F.array_compact(pairs))
    line = F.struct("pos", "seq", "h", "words", keys.alias("keys"))
    chunked = lines.withColumn("number", number).groupBy("doc", "number").agg(
        F.min("doc_id").alias("doc_id"), F.min("pos").alias("start"), F.array_sort(F.collect_list(line)).alias("lines")
    )
    several = F.size("lines") > 1
    return chunked.select(
        F.xxhash64("doc", "number").alias("id"), "doc_id", "doc", "start", "lines",
        F.when(several, F.xxhash64("lines.h")).alias("key"),
        F.when(several, F.xxhash64("lines.h", F.lit("check"))).alias("check"),
    )


def repeated_lines(docs: DataFrame, min_words: int = 40, long_line: int = 20) -> tuple[DataFrame, DataFrame]:
    """The lines to remove (``doc``, ``pos``) with the ``run`` each is in, and the lines of repeated chunks that stay.

    ``first_doc`` and ``first_pos`` tell where the equal line stays, for lines not removed with a chunk.

    Of each repeated chunk, pair of lines or long line, the occurrence in the smallest ``doc_id``
    stays.  Runs of repeated lines with fewer than ``min_words`` words in all stay too, as
    titles, licence lines and other short lines repeat for good reasons.
    """
    stored = settle_columns(chunks(docs, long_line))
    place = F.struct("doc_id", "doc", "start", "id")
    whole = stored.where("key IS NOT NULL").select("id", "key", "check", place.alias("place"))
    seen = settle(
        whole.groupBy("key")
        .agg(F.min("place").alias("first"), F.count("*").alias("n"), (F.min("check") == F.max("check")).alias("same"))
        .where("n > 1 AND same")
        .select("key", "first")
    )
    again = settle(whole.join(seen, "key").where(F.col("id") != F.col("first.id")).select("id"))
    firsts = seen.select("first.id")
    removed, left = (
        flagged(stored, ids, "id").where("maybe").join(ids, "id", "left_semi").select("doc", F.inline("lines")) for ids in (again, firsts)
    )

    # The rest, line by line.  A removed chunk is never the first place of a pair, as its first copy has the same pairs.
    marked = flagged(stored, again, "id")
    rest = marked.where("NOT maybe").union(marked.where("maybe").join(again, "id", "left_anti").select(marked.columns))
    keyed = rest.select("doc_id", "doc", F.inline("lines")).withColumn("key", F.explode("keys")).drop("keys")
    place = F.struct("doc_id", "doc", "pos")
    known = settle(
        keyed.groupBy("key")
        # Equal hashes of pairs count only if those of the lines themselves agree as well.
        .agg(F.min(place).alias("first"), F.count("*").alias("n"), (F.min("h") == F.max("h")).alias("same"))
        .where("n > 1 AND same")
        .select("key", "first")
    )
    beside = (
        keyed.join(known, "key")
        .where(~place.eqNullSafe(F.col("first")))
        .groupBy("doc", "pos", "seq", "words")
        .agg(F.min("first").alias("first"))
    )
    text = Window.partitionBy("doc").orderBy("seq")
    found = (
        removed.select("doc", "pos", "seq", "words")
        .unionByName(beside, allowMissingColumns=True)
        .withColumn("run", F.col("seq") - F.row_number().over(text))
        .withColumn("run_words", F.sum("words").over(Window.partitionBy("doc", "run")))
        .where(F.col("run_words") >= min_words)
        .select("doc", "pos", "run", F.col("first.doc").alias("first_doc"), F.col("first.pos").alias("first_pos"))
    )
    return found, left.select("doc", "pos")


def flagged(keyed: DataFrame, marked: DataFrame, key: str = "doc") -> DataFrame:
    """``keyed`` with ``maybe``: false only if ``key``, a hash, is not among those of ``marked``.

    The keys are marked in a bitmap of fixed size, which is broadcast, so that rows of others
    need not be shuffled to find that out.  With very many keys more of them are taken for marked
    ones; what follows must look at ``key`` itself.
    """
    slot = F.pmod(key, F.lit(BITMAP_BITS))
    word, bit = F.shiftright(slot, 6), F.pmod(slot, F.lit(64)).cast("int")
    marks = (
        marked.select(word.alias("word"), bit.alias("bit"))
        .groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    )
    maybe = F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))
    return (
        keyed.withColumn("word", word)
        .join(F.broadcast(marks), "word", "left")
        .withColumn("maybe", maybe)
        .drop("word", "bits")
    )


def unlike_hashes(keyed: DataFrame, found: DataFrame, left: DataFrame) -> DataFrame:
    """Hashes ``h`` under which lines to remove and those that stay differ in their bytes."""
    firsts = found.where("first_doc IS NOT NULL").select("first_doc", "first_pos")
    places = found.select("doc", "pos").union(firsts.union(left).distinct())
    look = places.groupBy("doc").agg(F.collect_set("pos").alias("look"))
    lines = F.transform("look", lambda i: F.col("lines")[i])
    return (
        flagged(keyed, look)
        .where("maybe")
        .select("doc", F.split("text", "\n").alias("lines"))
        .join(look, "doc")
        .select(F.explode(lines).alias("line"))
        .groupBy(F.xxhash64("line").alias("h"))
        .agg(F.min("line").alias("least"), F.max("line").alias("most"))
        .where("least <> most")
        .select("h")
    )


def drop_repeated_passages(docs: DataFrame, min_words: int = 40, long_line: int = 20, counted: bool = True) -> DataFrame:
    """``docs`` without the passages that stood in the corpus before.

    ``docs`` needs ``doc_id`` and ``text``; all rows and other columns stay as they are, and
    the column ``removed_lines`` is added (or replaced) if ``counted`` is true.  A text of which nothing is left is
    empty.  A null text stays null.  Rows with the same ``doc_id`` and text count as one
    document and are treated alike.

    Lines are found by their hashes.  Before anything is removed the bytes of all lines with
    the same hash are compared, and where they differ the lines stay.
    """
    columns = [c for c in docs.columns if not counted or c != "removed_lines"]
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.struct(*columns).alias("row"), "doc_id", "text")
    narrow = keyed.select("doc_id", "doc", "text")
    found, left = repeated_lines(narrow, min_words, long_line)
    found = settle(found)
    unlike = settle(unlike_hashes(narrow, found, left))
    if not unlike.isEmpty():
        lines = narrow.select("doc", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        doubted = lines.withColumn("h", F.xxhash64("line")).join(unlike, "h", "left_semi")
        found = found.join(doubted, ["doc", "pos"], "left_anti").withColumn("run", F.col("pos"))
    runs = found.groupBy("doc", "run").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    runs = runs.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
    rows = flagged(keyed.select("doc", "row"), found)
    touched = rows.where("maybe").join(runs, "doc", "left").select("row", "runs")
    untouched = rows.where("NOT maybe").select("row", F.lit(None).cast(runs.schema["runs"].dataType).alias("runs"))
    parted = touched.union(untouched).withColumn("lines", F.split("row.text", "\n"))

    def gap(i):
        """The lines between one removed run and the next, or an end of the text."""
        start = F.when(i == 0, 0).otherwise(F.get("runs", i - 1)["last"] + 1)
        end = F.coalesce(F.get("runs", i)["first"], F.size("lines"))
        return F.slice("lines", start + 1, end - start)

    rest = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("runs")), gap)), "\n")
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return parted.select(
        *[
            (F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(rest) if c == "text" else F.col("row")[c]).alias(c)
            for c in columns
        ],
        *([F.coalesce(removed, F.lit(0)).alias("removed_lines")] if counted else []),
    )
