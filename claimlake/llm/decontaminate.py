"""Search of training documents for passages of benchmark items, even with words replaced.

Spaced seeds are masks over a few neighbouring tokens that ignore some of the positions, so a
seed still matches if only ignored tokens were replaced.  Seeds of documents are joined with
those of the items, and around each match both texts are laid side by side and compared.
Items shorter than a mask are looked for word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.shared import settle
from claimlake.llm.words import word_hashes

#: Positions that count (1) and that are ignored (0).
MASKS = ("11011001", "10101101", "10110011")
#: Documents' seeds are checked against a bitmap of this many bits before they are joined.
BITMAP_BITS = 1 << 26


def seeds(
    hashes: np.ndarray, starts: np.ndarray, masks: tuple[str, ...] = MASKS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the places at which it fits into a text, and the seeds there."""
    span = len(masks[0])
    if len(hashes) < span:
        return
    whole = np.ones(len(hashes) - span + 1, dtype=bool)
    for back in range(1, span):  # a seed must not reach into the next text
        cut = starts[1:-1] - back
        whole[cut[(cut >= 0) & (cut < len(whole))]] = False
    at = np.flatnonzero(whole)
    for number, mask in enumerate(masks):
        seed = np.full(len(whole), number + 1, dtype=np.uint64)
        for i, counts in enumerate(mask):
            if counts == "1":
                seed = (seed ^ hashes[i : i + len(whole)]) * np.uint64(0x9E3779B97F4A7C15)
                seed ^= seed >> np.uint64(29)
        yield at, seed[at]


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, starts = word_hashes(batch.column(1))
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for at, seed in seeds(hashes, starts):
            text = np.searchsorted(starts, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[text]), pa.array(at - starts[text]), pa.array(seed.view(np.int64))], ["item", "item_at", "seed"]
            )


def _bitmap(item_seeds: DataFrame) -> np.ndarray:
    """A bitmap with a bit set for each seed; its size is fixed, however many seeds there are."""
    bit = F.pmod("seed", F.lit(BITMAP_BITS))
    rows = (
        item_seeds.groupBy(F.floor(bit / 8).cast("int").alias("byte"))
        .agg(F.bit_or(F.expr(f"shiftleft(1, cast(pmod(pmod(seed, {BITMAP_BITS}), 8) AS int))")).alias("bits"))
        .toPandas()
    )
    out = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    out[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    return out


def _marked(bits: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Which seeds have their bit set in a bitmap."""
    bit = seed & np.uint64(BITMAP_BITS - 1)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _stretches(docs: DataFrame, bitmap: np.ndarray, margin: int) -> DataFrame:
    """The stretches of documents that may hold seeds of an item, as hashes of their words."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    span = len(MASKS[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            hashes, starts = word_hashes(batch.column(1))
            found = []
            for at, seed in seeds(hashes, starts):
                hit = _marked(bits, seed)
                found.append(np.stack([at[hit], seed[hit].view(np.int64)], axis=1))
            if not found or not sum(map(len, found)):
                continue
            hits = np.concatenate(found)
            hits = hits[np.argsort(hits[:, 0], kind="stable")]
            text = np.searchsorted(starts, hits[:, 0], side="right") - 1
            new = np.flatnonzero((np.diff(text) != 0) | (np.diff(hits[:, 0]) > 2 * margin)) + 1
            rows = []
            for part in np.split(np.arange(len(hits)), new):
                t = text[part[0]]
                first = max(starts[t], hits[part[0], 0] - margin)
                last = min(starts[t + 1], hits[part[-1], 0] + span + margin)
                own = hits[part]
                rows.append(
                    (batch.column(0)[t].as_py(), int(first - starts[t]), hashes[first:last].tobytes(),
                     [{"seed": s, "at": a} for a, s in zip((own[:, 0] - first).tolist(), own[:, 1].tolist())])
                )
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc", "start", "words", "hits"]
            )

    types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int64())]))]
    return docs.mapInArrow(run, "doc long, start long, words binary, hits array<struct<seed: long, at: long>>")


def _short_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The items with fewer words than a mask is long, each with one seed of all its words."""
    for batch in batches:
        hashes, starts = word_hashes(batch.column(1))
        lengths = np.diff(starts)
        for length in range(1, len(MASKS[0])):
            whole = np.flatnonzero(lengths == length)
            for at, seed in seeds(hashes, starts, ("1" * length,)):
                own = seed[np.searchsorted(at, starts[whole])].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(whole)), pa.array(np.full(len(whole), length)), pa.array(own)],
                    ["item", "length", "seed"],
                )


def _short_passages(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Where documents hold a short item word for word, once for each document and item; None without short items."""
    worded = items.where(F.col("text").rlike(r"[\pL\pN]"))
    short = settle(worded.mapInArrow(_short_items, "item long, length long, seed long"))
    lengths = [r.length for r in short.select("length").distinct().collect()]
    if not lengths:
        return None
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(short))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, starts = word_hashes(batch.column(1))
            for length in lengths:
                for at, seed in seeds(hashes, starts, ("1" * length,)):
                    hit = _marked(shared.value, seed)
                    at, seed = at[hit], seed[hit].view(np.int64)
                    text = np.searchsorted(starts, at, side="right") - 1
                    order = np.lexsort((at, seed, text))
                    at, seed, text = at[order], seed[order], text[order]
                    first = np.ones(len(at), dtype=bool)
                    first[1:] = (np.diff(text) != 0) | (seed[1:] != seed[:-1])
                    at, seed, text = at[first], seed[first], text[first]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text)), pa.array(seed), pa.array(at - starts[text])], ["doc", "seed", "doc_start"]
                    )

    found = docs.mapInArrow(run, "doc long, seed long, doc_start long").join(short, "seed")
    return found.select("doc", "item", F.col("length").alias("matching"), "length", "doc_start", F.lit(0).cast("long").alias("item_start"))


def overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The best common stretch if word ``i`` of the item lies at ``i + shift`` of the document.

    Returns how many words agree in it, its length and where it starts in the item.  A word
    that differs costs as much as two that agree bring, so a stretch has few replaced words.
    """
    first, last = max(0, -shift), min(len(item), len(doc) - shift)
    same = item[first:last] == doc[first + shift : last + shift]
    best, score, start = (0, 0, 0), 0, 0
    top = 0
    for i, equal in enumerate(same.tolist()):
        if score <= 0:
            score, start = 0, i
        score += 1 if equal else -2
        if score > top:
            top, best = score, (int(same[start : i + 1].sum()), i + 1 - start, first + start)
    return best


def _compared(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    names = ["doc", "item", "matching", "length", "doc_start", "item_start"]
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            doc, item = np.frombuffer(r["words"], np.uint64), np.frombuffer(r["item_words"], np.uint64)
            same, length, start = overlap(doc, item, r["shift"])
            if same >= min(min_words, 0.8 * len(item)):
                rows.append((r["doc"], r["item"], same, length, r["start"] + start + r["shift"], start))
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Passages that documents share with benchmark items, one row per document and item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    Returns ``doc_id``, ``doc`` (a hash of ``doc_id`` and text, which tells apart rows with
    the same id), ``item_id``, ``matching`` (words that agree), ``length`` of the stretch and
    where it starts in either text, counted in words.  A stretch counts from ``min_words``
    agreeing words, or four fifths of a shorter item.  Items with fewer words than a mask is
    long must agree in all words, so an item of one word is found wherever that word stands.
    Null texts have no words; an empty side gives an empty result.
    Items may share an ``item_id`` or have none; each text of an id that is found has its row.
    """
    keyed_items = benchmark.select(F.xxhash64("item_id", "text").alias("item"), "item_id", F.col("text").cast("string"))
    items = settle(keyed_items.dropDuplicates(["item"]))
    item_seeds = settle(items.select("item", "text").mapInArrow(_item_seeds, "item long, item_at long, seed long"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, starts = word_hashes(batch.column(1))
            words = [hashes[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], ["item", "item_words"])

    item_words = settle(items.select("item", "text").mapInArrow(hashed, "item long, item_words binary"))
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.col("text").cast("string"))
    stretches = _stretches(keyed, _bitmap(item_seeds), 2 * min_words)
    stretches = settle(stretches.withColumn("stretch", F.monotonically_increasing_id()))
    sides = (
        stretches.select("stretch", F.explode("hits").alias("hit"))
        .select("stretch", F.col("hit.seed").alias("seed"), F.col("hit.at").alias("at"))
        .join(item_seeds, "seed")
        .select("stretch", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    compared = (
        sides.join(item_words, "item")
        .join(stretches.select("stretch", "doc", "start", "words"), "stretch")
        .select("doc", "start", "words", "item", "item_words", "shift")
        .mapInArrow(
            lambda batches: _compared(batches, min_words),
            "doc long, item long, matching long, length long, doc_start long, item_start long",
        )
    )
    short = _short_passages(keyed, items.select("item", "text"))
    if short is not None:
        compared = compared.union(short)
    best = compared.groupBy("doc", "item").agg(
        F.max(F.struct("matching", "length", "doc_start", "item_start")).alias("best")
    )
    ids = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"))
    named = best.join(items.select("item", F.col("item_id").cast("long")), "item")
    return named.join(ids, "doc").select("doc_id", "doc", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """``docs`` without the documents that hold a passage of a benchmark item; columns stay as they are."""
    found = settle(overlaps(docs, benchmark, min_words).select("doc").distinct())
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.struct("*").alias("row"))
    return keyed.join(found, "doc", "left_anti").select("row.*")
