"""Files of token ids that give any token without decoding what stands around it.

Ids are stored as directly addressable codes.  The lowest byte of every id lies in a first
level, the next byte of those that need one in a second level, and so on.  A bitmap for each level
tells which ids go on, and a directory of counts tells where they do, so an id is put together
from one byte of each level, and frequent small ids take less room.

A corpus is a Parquet table with one row per segment of about a million ids: the documents in
it, in ascending order of ``doc_id``, and their codes.  Segments of one part follow each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.encoders import encoder, portions

#: Bits of a bitmap for which the directory has one count.
BLOCK = 512
SEGMENTS = "part int, segment int, doc_ids array<bigint>, starts array<bigint>, n_tokens bigint, codes binary"
SCHEMA = pa.schema(
    [("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
     ("n_tokens", pa.int64()), ("codes", pa.binary())]
)


def coded(ids: np.ndarray) -> bytes:
    """Ids (unsigned 32-bit) as directly addressable codes.

    Layout, little-endian: the number of levels and the length of each (unsigned 64-bit), then
    for each level its bytes and, but for the last, the directory (unsigned 64-bit) and the bitmap.
    """
    levels, lengths = [], []
    rest = np.asarray(ids, np.uint32)
    while True:
        more = rest > 255
        levels.append((rest & 255).astype(np.uint8).tobytes())
        lengths.append(len(rest))
        if not more.any():
            break
        ones = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint64)
        levels += [(np.cumsum(ones) - ones).astype("<u8").tobytes(), np.packbits(more, bitorder="little").tobytes()]
        rest = rest[more] >> 8
    return np.array([len(lengths), *lengths], "<u8").tobytes() + b"".join(levels)


class Codes:
    """Access to the ids in a value of :func:`coded`, one by one or in stretches."""

    def __init__(self, data: bytes):
        count = int(np.frombuffer(data, "<u8", 1)[0])
        lengths = np.frombuffer(data, "<u8", count, 8).tolist()
        self.levels, at = [], 8 * (count + 1)
        for n, length in enumerate(lengths):
            level = np.frombuffer(data, np.uint8, length, at)
            at += length
            if n == count - 1:
                self.levels.append((level, None, None))
                break
            blocks = -(-length // BLOCK)
            self.levels.append((level, np.frombuffer(data, "<u8", blocks, at), np.frombuffer(data, np.uint8, -(-length // 8), at + 8 * blocks)))
            at += 8 * blocks + -(-length // 8)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    @staticmethod
    def _rank(directory: np.ndarray, bitmap: np.ndarray, i: int) -> int:
        """How many ids before ``i`` go on in the next level."""
        if i >= BLOCK * len(directory):
            return int(directory[-1]) + int(np.bitwise_count(bitmap[BLOCK // 8 * (len(directory) - 1) :]).sum())
        whole = int(np.bitwise_count(bitmap[i // BLOCK * (BLOCK // 8) : i // 8]).sum())
        return int(directory[i // BLOCK]) + whole + (int(bitmap[i // 8]) & ((1 << i % 8) - 1) if i % 8 else 0).bit_count()

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for n, (level, directory, bitmap) in enumerate(self.levels):
            value |= int(level[i]) << 8 * n
            if bitmap is None or not bitmap[i // 8] >> i % 8 & 1:
                break
            i = self._rank(directory, bitmap, i)
        return value

    def stretch(self, first: int, last: int) -> np.ndarray:
        """The ids from ``first`` up to but not including ``last``; only their own bytes are read."""
        out = np.zeros(max(0, last - first), np.uint32)
        at = np.arange(len(out))
        for n, (level, directory, bitmap) in enumerate(self.levels):
            out[at] |= level[first:last].astype(np.uint32) << np.uint32(8 * n)
            if bitmap is None or not len(at):
                break
            bits = np.unpackbits(bitmap[first // 8 : -(-last // 8)], bitorder="little")[first % 8 :][: last - first]
            at = at[bits.astype(bool)]
            first, last = self._rank(directory, bitmap, first), self._rank(directory, bitmap, last)
        return out


def write(docs: DataFrame, definition: str, path: str, end_id: int = 0, segment: int = 1 << 20) -> None:
    """Tokenise the ``text`` of all ``docs`` and write their ids to the new folder ``path``.

    ``definition`` is the text of the file of a byte-level tokenizer.  Each document ends with
    ``end_id``; a null text counts as empty.  Repeated rows are written as often as they occur,
    documents without ``doc_id`` come first, and an empty table gives files without segments.
    A segment ends after the document that fills it up to ``segment`` ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number = encoder(definition), TaskContext.get().partitionId(), 0
        doc_ids, own, held = [], [], 0

        def filled() -> pa.RecordBatch:
            starts = np.cumsum([0, *map(len, own[:-1])])
            row = [[part], [number], [doc_ids], [starts], [held], [coded(np.concatenate(own))]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, SCHEMA.types)], schema=SCHEMA)

        for whole in batches:
            for batch in portions(whole, 1, 8_000_000):
                ((ids, bounds),) = tokenizer.ids(batch.column(1))
                for doc, first, last in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    doc_ids.append(doc)
                    own.append(np.append(ids[first:last], np.uint32(end_id)))
                    held += len(own[-1])
                    if held >= segment:
                        yield filled()
                        doc_ids, own, held, number = [], [], 0, number + 1
        if own:
            yield filled()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # The hash spreads documents that share an id, or have none, over several parts.
    order = ["doc_id", F.xxhash64("text")]
    texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, SEGMENTS).write.parquet(path)


def read(files: DataFrame) -> DataFrame:
    """Each document of the written table ``files``: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it in the whole corpus.  The checksum is that
    of the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, segment, doc_ids, starts, n, codes in zip(*(c.to_pylist() if c.type != pa.binary() else c for c in batch.columns)):
                own = Codes(codes.as_buffer())
                ends = [*starts[1:], n]
                sums = [zlib.crc32(own.stretch(a, b).astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                rows = len(doc_ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * rows, pa.int32()), pa.array([segment] * rows, pa.int32()), pa.array(doc_ids, pa.int64()),
                     pa.array(starts, pa.int64()), pa.array(np.subtract(ends, starts), pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "segment", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    def before(order: Window) -> F.Column:
        return F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", before(Window.orderBy("part")).alias("part_start"))
    segments = files.select("part", "segment", F.col("n_tokens").alias("n"))
    segments = segments.select("part", "segment", before(Window.partitionBy("part").orderBy("segment")).alias("segment_start"))
    rows = files.select(*SCHEMA.names).mapInArrow(
        run, "part int, segment int, doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    return rows.join(segments, ["part", "segment"]).join(parts, "part").select(
        "doc_id", (F.col("part_start") + F.col("segment_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokens_at(files: DataFrame, places: DataFrame) -> DataFrame:
    """The ``token`` at each distinct ``position`` (from 0) of the documents ``doc_id`` in ``places``, by direct access.

    Places beyond the end of a document, or in none, give no row.
    """
    documents = files.select(
        "part", "segment", "n_tokens", F.explode(F.arrays_zip("doc_ids", "starts", F.slice("starts", 2, F.size("starts")).alias("next"))).alias("d")
    )
    found = (
        places.select("doc_id", "position").distinct()
        .join(documents.withColumn("doc_id", F.col("d.doc_ids")), "doc_id")
        .withColumn("at", F.col("d.starts") + F.col("position"))
        .where((F.col("position") >= 0) & (F.col("at") < F.coalesce("d.next", "n_tokens")))
    )
    wanted = found.groupBy("part", "segment").agg(F.collect_list(F.struct("doc_id", "position", "at")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
                own = Codes(codes.as_buffer())
                rows = [(w["doc_id"], w["position"], own[w["at"]]) for w in wanted]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "position", "token"])

    return (
        files.select("part", "segment", "codes").join(wanted, ["part", "segment"]).select("codes", "wanted")
        .mapInArrow(run, "doc_id long, position long, token long")
    )
