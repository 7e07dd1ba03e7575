"""Packing tokenised documents into training sequences of fixed length, by a grouping genetic algorithm.

The genes are whole sequences: a crossover copies the best filled sequences of one packing
into another, drops the sequences there that hold the same pieces twice, and places the
pieces this displaced by best fit.  Pieces are dealt at random into blocks of equal size.
Several islands evolve packings of each block in tasks of their own, and between epochs the
best packing of every island moves on to the next one.
"""

from __future__ import annotations

import os
import random
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlake.llm.shared import settle

#: Words whose ids a task remembers; it starts anew beyond that.
REMEMBERED_WORDS = 1_000_000
#: A letter and the marks that end its word, which a tokenizer that ignores case and space keeps apart.
WORD_AND_MARKS = r"([a-zà-öø-ÿ])([.,;:!?#$%&*]+) "


class WordTokenizer:
    """Ids of whole texts from a tokenizer that never joins tokens across spaces or line feeds.

    Each distinct word is tokenised once and remembered, which gives the same ids as the
    tokenizer gives for the whole text, several times faster.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        probe = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("Ab.", "ab .")]
        self.folds_case = probe[0] == probe[1]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of some words, as little-endian unsigned 32-bit integers."""
        for word, coded in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = array("I", coded.ids).tobytes()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the texts in one array, and where each text starts in it (and the last ends)."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        if self.folds_case and not pc.any(pc.match_substring(texts, "<|")).as_py():
            # Fewer distinct words, the same ids; the names of special tokens must stay as they are.
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), WORD_AND_MARKS, r"\1 \2 ")
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.learn([w for w in distinct if w not in self.known])
        each = [self.known[w] for w in distinct]
        size = np.fromiter(map(len, each), np.int64, len(each)) // 4
        pool = np.frombuffer(b"".join(each), dtype="<u4")
        word = coded.indices.to_numpy()
        count = size[word]
        ends = np.concatenate(([0], np.cumsum(count)))
        first = np.cumsum(size) - size
        ids = pool[np.repeat(first[word] - ends[:-1], count) + np.arange(ends[-1])]
        starts = np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy())))
        return ids, ends[starts]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process, kept from task to task with the words it has learnt."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
    return WordTokenizer(definition)


def tokenized(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every document as token ids, ended by ``end_id`` and cut into pieces of at most ``capacity``.

    ``definition`` is the text of a tokenizer file.  Returns one row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers).  Only documents longer than ``capacity`` are
    cut.  A null text counts as empty, so it is one piece that holds ``end_id`` alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, bounds = tokenizer.ids(part.column(1))
                rows = []
                for doc, first, last in zip(part.column(0).to_pylist(), bounds[:-1], bounds[1:]):
                    own = ids[first:last].tobytes() + end
                    for n, start in enumerate(range(0, len(own), 4 * capacity)):
                        piece = own[start : start + 4 * capacity]
                        rows.append((doc, n, start // 4, len(piece) // 4, piece))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def best_fit(bins: list[list[int]], order: list[int], sizes: list[int], capacity: int) -> list[list[int]]:
    """Place the items of ``order``, each into the fullest bin that still has room for it."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r is set if some bin has room for exactly r more
    for b, items in enumerate(bins):
        r = capacity - sum(sizes[i] for i in items)
        room[r].append(b)
        free |= 1 << r
    for i in order:
        size = sizes[i]
        fits = free >> size
        if fits:
            r = size + (fits & -fits).bit_length() - 1
            b = room[r].pop()
            if not room[r]:
                free ^= 1 << r
            bins[b].append(i)
        else:
            r, b = capacity, len(bins)
            bins.append([i])
        room[r - size].append(b)
        free |= 1 << (r - size)
    return bins


def fitness(bins: list[list[int]], sizes: list[int], capacity: int) -> tuple[int, float]:
    """Better packings compare greater: fewer bins first, then fuller ones among them."""
    return -len(bins), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(
    one: list[list[int]], two: list[list[int]], sizes: list[int], capacity: int, share: float
) -> list[list[int]]:
    """Put the best filled ``share`` of the bins of ``two`` into ``one`` and mend the rest by best fit."""
    ranked = sorted(two, key=lambda b: -sum(sizes[i] for i in b))
    put = [list(b) for b in ranked[: max(1, int(share * len(ranked)))]]
    taken = {i for b in put for i in b}
    loose = []
    for b in one:
        if taken.isdisjoint(b):
            put.append(list(b))
        else:
            loose += [i for i in b if i not in taken]
    return best_fit(put, sorted(loose, key=lambda i: -sizes[i]), sizes, capacity)


def evolve(
    elites: list[list[list[int]]], sizes: list[int], capacity: int, rng: random.Random, population: int, generations: int
) -> list[list[int]]:
    """The best packing after some generations that start from ``elites`` and new random packings."""
    least = -(-sum(sizes) // capacity)  # no packing can have fewer bins
    alive = list(elites)
    while len(alive) < population and all(len(p) > least for p in alive):
        noise = 0.0 if not alive else 0.1 * rng.random()
        order = sorted(range(len(sizes)), key=lambda i: -sizes[i] * (1 + noise * rng.random()))
        alive.append(best_fit([], order, sizes, capacity))
    score = [fitness(p, sizes, capacity) for p in alive]
    for _ in range(generations if len(alive) > 1 else 0):
        if -max(score)[0] == least:
            break
        one, two = rng.sample(range(len(alive)), 2)
        child = crossover(alive[one], alive[two], sizes, capacity, rng.uniform(0.3, 0.8))
        worst = min(range(len(alive)), key=score.__getitem__)
        if (own := fitness(child, sizes, capacity)) > score[worst]:
            alive[worst], score[worst] = child, own
    return alive[max(range(len(alive)), key=score.__getitem__)]


def place(
    pieces: DataFrame,
    capacity: int = 2048,
    block_size: int = 2048,
    islands: int = 3,
    epochs: int = 2,
    population: int = 4,
    generations: int = 12,
) -> DataFrame:
    """Pack pieces into as few sequences of ``capacity`` as the search finds.

    ``pieces`` needs ``item`` (a unique integer) and ``length`` (1 to ``capacity``), and must
    be stored, as its rows are read once per epoch.  Returns ``item``, ``sequence_id`` and
    ``offset``; the offsets within a sequence have no gaps.  The number of blocks follows the
    number of pieces, so the work of a task does not.  An empty table gives an empty result.
    """
    blocks = max(1, round(pieces.count() / block_size))
    schema = "block long, island int, item long, length long, bin int, score long"

    def epoch(number: int):
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["origin", "item"], kind="stable")
            origins = [g for _, g in rows.groupby("origin")]
            items, sizes = origins[0]["item"].to_numpy(), origins[0]["length"].tolist()
            elites = []
            if number:
                for g in origins:
                    bins: dict[int, list[int]] = {}
                    for i, b in enumerate(g["bin"].tolist()):
                        bins.setdefault(b, []).append(i)
                    elites.append(list(bins.values()))
            rng = random.Random(f"{number} {key}")
            best = evolve(elites, sizes, capacity, rng, population, generations)
            of = np.empty(len(items), np.int32)
            for b, members in enumerate(best):
                of[members] = b
            return pd.DataFrame(
                {"block": key[0], "island": key[1], "item": items, "length": sizes, "bin": of, "score": len(best)}
            )

        return run

    state = pieces.select(
        F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
        "item",
        "length",
        F.lit(0).alias("bin"),
        F.lit(0).alias("origin"),
    )
    for number in range(epochs):
        best = settle(state.groupBy("block", "island").applyInPandas(epoch(number), schema))
        targets = F.array(F.col("island"), (F.col("island") + 1) % islands)
        state = best.select(
            "block", F.explode(targets).alias("to"), "item", "length", "bin", F.col("island").alias("origin")
        ).withColumnRenamed("to", "island")
    winners = best.groupBy("block").agg(F.min_by("island", F.struct("score", "island")).alias("island"))
    chosen = best.join(F.broadcast(winners) if blocks <= 100_000 else winners, ["block", "island"], "left_semi")
    chosen = chosen.select("item", "length", (F.col("block") * (1 << 20) + F.col("bin")).alias("sequence_id"))
    return chosen.select(
        "item",
        "sequence_id",
        F.expr("sum(length) OVER (PARTITION BY sequence_id ORDER BY item) - length").alias("offset"),
    )


def pack(docs: DataFrame, definition: str, capacity: int = 2048, **search: int) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids.

    ``docs`` needs ``doc_id`` and ``text``.  Returns the columns of ``tokenized`` with
    ``ids_crc32`` in place of ``ids``, and ``sequence_id`` and ``offset``.  Repeated rows are
    packed as often as they occur.  ``search`` is passed on to ``place``.
    """
    pieces = tokenized(docs, definition, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    pieces = settle(pieces.withColumn("item", F.monotonically_increasing_id()))
    return pieces.join(place(pieces.select("item", "length"), capacity, **search), "item").drop("item")
