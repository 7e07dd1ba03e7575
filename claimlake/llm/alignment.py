"""Alignment of the tokens of two tokenizers over the same texts, and how they go together.

Both tokenizers cut a text's bytes at places of their own.  Where both cut, a group of tokens
of either kind ends, and all tokens in a group belong together.  The groups of many documents are found in
lockstep: one array holds, for every document, the next token of each tokenizer, and each step
moves all documents on by the token that ends first, or by both where they end together.
Documents that are finished leave the array.

Over the corpus it is counted how many documents link two ids, which shows the usual
counterpart of each id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.encoders import byte_symbols, encoder, gathered, portions
from claimlake.llm.shared import new_folder, settle

#: Long documents take several places in the array, each for about so many tokens.
LANE = 256
#: Groups with more pairs of tokens than this are counted by distinct ids before they are paired.
PAIRS = 4096
#: Bits for an id of the second tokenizer in the number of a pair of ids.
ID_BITS = 20
#: Bits for the place of a pair in its block, as long as Spark's arrays can be.
AT_BITS = 31

Table = tuple[np.ndarray, np.ndarray]


def _table(tokens: list[bytes]) -> Table:
    """The bytes of all tokens in one array, and how many each has."""
    return np.frombuffer(b"".join(tokens), np.uint8), np.fromiter(map(len, tokens), np.int64, len(tokens))


@lru_cache(maxsize=1)
def byte_level_tokens(definition: str) -> Table:
    """What each id of a byte-level tokenizer stands for, as bytes."""
    from tokenizers import Tokenizer

    own = {symbol: byte for byte, symbol in byte_symbols().items()}
    by_id = Tokenizer.from_str(definition).get_vocab(with_added_tokens=True)
    tokens = [b""] * (max(by_id.values()) + 1)
    for token, i in by_id.items():
        tokens[i] = bytes(own[c] for c in token) if all(c in own for c in token) else token.encode()
    return _table(tokens)


@lru_cache(maxsize=1)
def sentence_piece_tokens(model: bytes) -> Table:
    """What each id of a sentencepiece model stands for, as bytes."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    return _table([bytes([int(p[3:-1], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])


def common_cuts(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where both token sequences end together, as the numbers of tokens of either kind before the cut.

    ``a`` and ``b`` hold the byte offsets at which the tokens of all documents end, counted
    through; the documents start at the tokens ``first_a`` and ``first_b``.
    """
    # A place in the middle of a long document where both end can start a place of its own in the array.
    middle = np.arange(LANE, len(a), LANE)
    match = np.searchsorted(b, a[middle - 1])
    meets = b[np.minimum(match, len(b) - 1)] == a[middle - 1]
    at_a = np.unique(np.concatenate((first_a, middle[meets])))
    at_b = np.unique(np.concatenate((first_b, match[meets] + 1)))
    stop = np.append(at_a[1:], len(a))
    cuts = []
    while len(at_a):
        end_a, end_b = a[at_a], b[at_b]
        at_a = at_a + (end_a <= end_b)
        at_b = at_b + (end_b <= end_a)
        cut = end_a == end_b
        cuts.append((at_a[cut], at_b[cut]))
        going = at_a < stop  # a document's last token always ends in a cut
        if not going.all():
            at_a, at_b, stop = at_a[going], at_b[going], stop[going]
    found_a, found_b = (np.sort(np.concatenate([c[i] for c in cuts] or [np.empty(0, np.int64)])) for i in (0, 1))
    return found_a, found_b


def linked_ids(
    ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, doc: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of ids linked in each document: the document, the pair's number and how many links it has."""
    start_a, start_b = (np.concatenate(([0], c[:-1])) for c in (cuts_a, cuts_b))
    n_a, n_b = cuts_a - start_a, cuts_b - start_b
    pairs = n_a * n_b
    small = np.flatnonzero(pairs <= PAIRS)
    group = np.repeat(small, pairs[small])
    nth = np.arange(len(group)) - np.repeat(np.cumsum(pairs[small]) - pairs[small], pairs[small])
    over, under = np.divmod(nth, n_b[group])
    number = doc[group] << 2 * ID_BITS | ids_a[start_a[group] + over].astype(np.int64) << ID_BITS | ids_b[start_b[group] + under]
    number, times = np.unique(number, return_counts=True)
    large = np.flatnonzero(pairs > PAIRS)
    if len(large):
        numbers, weights = [number], [times]
        for g in large:
            one, times_one = np.unique(ids_a[start_a[g] : cuts_a[g]], return_counts=True)
            two, times_two = np.unique(ids_b[start_b[g] : cuts_b[g]], return_counts=True)
            numbers.append((doc[g] << 2 * ID_BITS | one.astype(np.int64)[:, None] << ID_BITS | two[None]).ravel())
            weights.append((times_one[:, None] * times_two[None]).ravel())
        number, place = np.unique(np.concatenate(numbers), return_inverse=True)
        times = np.zeros(len(number), np.int64)
        np.add.at(times, place, np.concatenate(weights))
    return number >> 2 * ID_BITS, number & (1 << 2 * ID_BITS) - 1, times


def written_groups(
    ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All ids in decimal in the order of their groups, each with the mark that follows it, and where each group starts.

    ``words`` holds every id three times, followed by ``,``, ``|`` and ``;``.
    """
    last_a, last_b = (np.zeros(len(ids), bool) for ids in (ids_a, ids_b))
    last_a[cuts_a - 1] = last_b[cuts_b - 1] = True
    size_a, size_b = (np.diff(c, prepend=0) for c in (cuts_a, cuts_b))
    out = np.empty(len(ids_a) + len(ids_b), np.int64)
    out[np.arange(len(ids_a)) + np.repeat(cuts_b - size_b, size_a)] = 3 * ids_a.astype(np.int64) + last_a
    out[np.arange(len(ids_b)) + np.repeat(cuts_a, size_b)] = 3 * ids_b.astype(np.int64) + 2 * last_b
    return words[out], np.concatenate(([0], cuts_a + cuts_b))


class Aligner:
    """Aligns the texts of a task, given the definitions of both tokenizers.

    At the end of a ``with`` block it forgets the pieces of these texts, as Python processes outlive their tasks.
    """

    def __init__(self, definition: str, model: bytes):
        self.encoder = encoder(definition, special=False, model=model)
        self.tables = byte_level_tokens(definition), sentence_piece_tokens(model)
        most = max(len(size) for _, size in self.tables)
        if most > 1 << ID_BITS:
            raise ValueError("a tokenizer has too many tokens")
        self.words = np.array([f"{i}{mark}" for i in range(most) for mark in ",|;"], dtype=object)

    def __enter__(self) -> Aligner:
        return self

    def __exit__(self, *_) -> None:
        self.encoder.forget()
        pa.default_memory_pool().release_unused()

    def _tokens(self, texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Which texts both tokenizers give back, and the ids and bounds of those by tokenizer."""
        spaced = pc.binary_join_element_wise(" ", texts, "")
        plain = spaced.cast(pa.binary()).to_pylist()
        fine = np.fromiter((len(t) > 1 for t in plain), bool, len(plain))
        coded = self.encoder.ids(spaced)
        for (ids, bounds), (pool, size) in zip(coded, self.tables):
            data, ends = gathered(pool, size, ids)
            data, ends = data.tobytes(), ends[bounds].tolist()
            fine &= np.fromiter((data[a:b] == t for a, b, t in zip(ends[:-1], ends[1:], plain)), bool, len(plain))
        kept = []
        for ids, bounds in coded:
            count = np.diff(bounds)
            kept.append((ids[np.repeat(fine, count)], np.concatenate(([0], np.cumsum(count * fine)))))
        return fine, kept

    def align(self, docs: pa.Array, texts: pa.Array, block: int) -> dict:
        """One block of documents: their counts, and their distinct linked pairs with the number of links."""
        n = len(docs)
        fine, ((ids_a, bounds_a), (ids_b, bounds_b)) = self._tokens(pc.fill_null(texts, ""))
        ends_a, ends_b = (np.cumsum(size[ids]) for ids, (_, size) in zip((ids_a, ids_b), self.tables))
        cuts_a, cuts_b = common_cuts(ends_a, ends_b, bounds_a[:-1][fine], bounds_b[:-1][fine])
        doc = np.searchsorted(bounds_a, cuts_a - 1, side="right") - 1
        links = np.diff(cuts_a, prepend=0) * np.diff(cuts_b, prepend=0)
        words, starts = written_groups(ids_a, ids_b, cuts_a, cuts_b, self.words)
        ends = starts[np.searchsorted(cuts_a, bounds_a, side="right")].tolist()
        of, number, times = linked_ids(ids_a, ids_b, cuts_a, cuts_b, doc)
        pairs, held = np.unique(number, return_counts=True)
        place = np.searchsorted(pairs, number)
        return {
            "block": block,
            "doc_ids": docs.to_pylist(),
            "n_a": np.diff(bounds_a),
            "n_b": np.diff(bounds_b),
            "n_groups": np.bincount(doc, minlength=n),
            "n_links": np.bincount(doc, links, n).astype(np.int64),
            "groups": ["".join(words[a:b].tolist())[:-1] for a, b in zip(ends[:-1], ends[1:])],
            "pairs": pairs,
            "held": held,
            # Which of ``pairs`` each document has, and how often: small numbers, which compress well.
            "of": pa.compress(of.astype("<u4").tobytes(), "zstd", asbytes=True),
            "place": pa.compress(np.diff(place, prepend=0).astype("<i4").tobytes(), "zstd", asbytes=True),
            "times": pa.compress(times.astype("<i8").tobytes(), "zstd", asbytes=True),
            "size": len(of),
        }


BLOCKS = (
    "block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups array<string>, pairs array<long>, held array<long>, of binary, place binary, times binary, size long"
)


def _blocks(docs: DataFrame, definition: str, model: bytes, digests: bool) -> DataFrame:
    """Stored blocks of aligned documents; ``groups`` holds digests of the groups instead of their text if wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        with Aligner(definition, model) as aligner:
            for whole in batches:
                for batch in portions(whole, 1, 2_500_000):
                    row = aligner.align(batch.column(0), batch.column(1), number)
                    number += 1
                    if digests:
                        row["groups"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in row["groups"]]
                    yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

    types = {"long": pa.int64(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (f.split() for f in BLOCKS.split(", "))])
    path = new_folder(docs.sparkSession, "aligned")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.mapInArrow(run, BLOCKS).write.parquet(path)
    return docs.sparkSession.read.schema(BLOCKS).parquet(path)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For each linked ``pair`` of ids: in how many documents it is (``n``), and whether its first id has no better one."""
    counts = settle(
        blocks.select(F.explode(F.arrays_zip("pairs", "held")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.held").alias("n"))
    )
    first = F.shiftright("pair", ID_BITS)
    most = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))
    return counts.withColumn("a", first).join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align(docs: DataFrame, definition: str, model: bytes, digests: bool = False) -> DataFrame:
    """Alignment of every document's tokens: counts of tokens, groups and links, and the groups themselves.

    ``definition`` is the text of a byte-level tokenizer's file and ``model`` the content of a
    sentencepiece model that puts a space before a text; the first tokenizer gets the text
    with that space.  ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (pairs of tokens in a group), ``n_best`` (links
    to the usual counterpart of their first id: no other is linked to it in more documents),
    ``count_sum`` (documents that link the same ids, summed over links) and ``groups``: ids in
    decimal, as in ``a1,a2|b1;a3|b2,b3``, or their SHA-256 if ``digests`` is true.

    Null and empty texts, and those that the tokens of either tokenizer don't give back byte by
    byte, have no tokens.  Repeated rows count as documents of their own.
    """
    blocks = _blocks(docs, definition, model, digests)
    counts = pair_counts(blocks)
    wanted = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair")
    # One row per distinct pair in a block, whose size is bounded, so these lists are too.  Each answer is one
    # number, negative for the best: structs would take several times the memory.
    answer = (F.col("n") * F.lit(1 << AT_BITS) + F.col("at")) * F.when(F.col("best"), -1).otherwise(1)
    answers = wanted.groupBy("block").agg(F.collect_list(answer).alias("answers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = {name: batch.column(i)[r] for i, name in enumerate(batch.schema.names)}
                docs, size = len(row["doc_ids"]), row["size"].as_py()
                n_best = count_sum = np.zeros(docs, np.int64)
                if size:
                    answer = row["answers"].values.to_numpy()
                    at = np.abs(answer) & (1 << AT_BITS) - 1
                    n, best = np.empty((2, len(at)), np.int64)
                    n[at], best[at] = np.abs(answer) >> AT_BITS, answer < 0
                    of, place, times = (
                        np.frombuffer(pa.decompress(row[name].as_buffer(), size * int(kind[-1]), "zstd"), kind)
                        for name, kind in (("of", "<u4"), ("place", "<i4"), ("times", "<i8"))
                    )
                    place = np.cumsum(place)
                    first = np.flatnonzero(np.diff(of, prepend=-1))
                    count_sum, n_best = np.zeros((2, docs), np.int64)
                    count_sum[of[first]] = np.add.reduceat(times * n[place], first)
                    n_best[of[first]] = np.add.reduceat(times * best[place], first)
                own = [row[name].values for name in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(n_best), pa.array(count_sum), row["groups"].values],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
                )

    return blocks.drop("pairs", "held").join(answers, "block", "left").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )
