"""Token alignment, token files and vector codes against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimlake.llm import alignment, encoders, queries, token_files, vector_codes

BITS = [" ", "  ", "\n", "\n\n", "\t", " ", "　", "\x85", "a", "the", "It's", "'s", "don't", "5", "2024", "é", "é", "<|endoftext|>",
        "中文", "\U0001f642", ".", ",", "...", "\x00", "\x0b", "\r\n", "_", "<0x0A>", "<s>", "ß", "​", "end.", "x,y", "ça", "▁"]


@pytest.fixture(scope="module")
def texts():
    """Texts made up of odd pieces, so that white space, marks and names of special tokens meet in all ways."""
    rng = random.Random(11)
    out = ["".join(rng.choice(BITS) for _ in range(rng.randint(1, 14))) for _ in range(400)]
    prose = ["".join(rng.choice(BITS[8:15]) + " " for _ in range(rng.randint(1, 60))) for _ in range(100)]
    return [*out, *prose, *prose[:20], None, "", "word " * 3000, "=" * 5000]


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    definition, model = queries.tokenizer_file(queries.BYTE_TOKENIZER).decode(), queries.tokenizer_file(queries.PIECE_TOKENIZER)
    return definition, model, Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)


def documents(spark, texts):
    rows = [(i, t, "mine", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, start string, block int").repartition(5)


@pytest.mark.parametrize("special", [True, False])
def test_pieces_give_the_ids_of_whole_texts(texts, tokenizers, special):
    definition, model, whole, pieces = tokenizers
    whole.encode_special_tokens = not special
    known = [t for t in texts if t]
    plain = [t for t in known if "▁" not in t]
    for parts, spaced, expected in (
        (encoders.byte_level(definition, special), known, [e.ids for e in whole.encode_batch(known, add_special_tokens=False)]),
        (encoders.sentence_pieces(model), [" " + t for t in plain], pieces.encode(plain)),
    ):
        encoder = encoders.Encoder(parts)
        for _ in range(2):  # the second time from memory
            ((ids, bounds),) = encoder.ids(pa.array(spaced))
            assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == expected


def test_a_full_memory_keeps_the_frequent_pieces(tokenizers, monkeypatch):
    definition, _, whole, _ = tokenizers
    whole.encode_special_tokens = False
    monkeypatch.setattr(encoders, "REMEMBERED", 2000)
    encode, uncut = encoders.byte_level(definition, True)
    asked = Counter()

    def counted(pieces):
        asked.update(pieces)
        return encode(pieces)

    encoder = encoders.Encoder((counted, uncut))
    for n in range(40):
        texts = [f"so the end comes x{n}y{i}z, the\x00end" if i == 5 else f"so the end comes x{n}y{i}z" for i in range(30)]
        ((ids, bounds),) = encoder.ids(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
        assert encoder.characters == sum(map(len, encoder.known)) < 3000
    assert [asked[w] for w in ("so", " the", " end", " comes")] == [1] * 4


def brute_alignment(texts, definition, whole, pieces):
    """Groups by comparing the byte offsets of all token ends, and links by pairing all tokens of a group."""
    whole.encode_special_tokens = True
    pool, size = alignment.byte_level_tokens(definition)
    start = np.cumsum(size) - size
    out, holders = [], Counter()
    for text in texts:
        source = " " + (text or "")
        a = [(i, pool[start[i] : start[i] + size[i]].tobytes()) for i in whole.encode(source, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in side) != source.encode() for side in (a, b)):
            out.append([])
            continue
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
        groups, last = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append(tuple([i for (i, _), e in zip(side, own) if last < e <= cut] for side, own in zip((a, b), ends)))
            last = cut
        out.append(groups)
        holders.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    most = defaultdict(int)
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    rows = {}
    for i, groups in enumerate(out):
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        text = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        rows[i] = (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                   sum(holders[k] == most[k[0]] for k in links), sum(holders[k] for k in links), text)
    return rows


def test_alignment_equals_brute_force(spark, texts, tokenizers):
    definition, model, whole, pieces = tokenizers
    expected = brute_alignment(texts, definition, whole, pieces)
    rows = alignment.align(documents(spark, texts), definition, model).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected and len(rows) == len(texts)
    digests = {r.doc_id: r.groups for r in alignment.align(documents(spark, texts), definition, model, digests=True).collect()}
    assert digests == {i: hashlib.sha256(e[-1].encode()).hexdigest() if e[-1] else "" for i, e in expected.items()}
    assert alignment.align(documents(spark, []), definition, model).count() == 0


def test_a_finished_task_remembers_no_texts(texts, tokenizers):
    """Python processes outlive their tasks, and later steps need the memory."""
    with alignment.Aligner(*tokenizers[:2]) as aligner:
        aligner.align(pa.array(range(len(texts))), pa.array(texts, pa.string()), 0)
        assert aligner.encoder.known
    assert not aligner.encoder.known


def test_large_groups_are_counted_by_distinct_ids():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 9, 300), rng.integers(0, 9, 200)
    doc, number, times = alignment.linked_ids(a, b, np.array([100, 101, 300]), np.array([80, 81, 200]), np.array([0, 0, 1]))
    expected = Counter((0, x, y) for x in a[:100] for y in b[:80])
    expected.update([(0, a[100], b[80])])
    expected.update((1, x, y) for x in a[101:] for y in b[81:])
    assert {(d, n >> alignment.ID_BITS, n & 0xFFFFF): t for d, n, t in zip(doc, number, times)} == expected


@pytest.mark.parametrize("top", [200, 256, 70_000, 1 << 32])
def test_any_id_is_read_without_the_others(top):
    rng = np.random.default_rng(top)
    for count in (1, 7, 512, 513, 5000):
        ids = (top * rng.random(count) ** 3).astype(np.uint32)
        codes = token_files.Codes(token_files.coded(ids))
        assert [codes[i] for i in range(0, count, 1 + count // 600)] == ids[:: 1 + count // 600].tolist()
        for _ in range(20):
            first, last = np.sort(rng.integers(0, count + 1, 2))
            assert (codes.stretch(first, last) == ids[first:last]).all()
        with pytest.raises(IndexError):
            codes[count]
    assert len(token_files.Codes(token_files.coded(np.empty(0, np.uint32)))) == 0


def test_token_files_are_an_exact_round_trip(spark, scratch, texts, tokenizers):
    definition, _, whole, _ = tokenizers
    whole.encode_special_tokens = False
    path = f"{scratch}/token-files"
    token_files.write(documents(spark, texts), definition, path, segment=700)
    files = spark.read.parquet(path)
    assert files.count() > 10
    start, expected, ids = 0, {}, {}
    for i, text in enumerate(texts):
        ids[i] = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        expected[i] = (start, len(ids[i]), zlib.crc32(np.array(ids[i], "<u4").tobytes()))
        start += len(ids[i])
    assert {r.doc_id: tuple(r)[1:] for r in token_files.read(files).collect()} == expected
    places = [(i, p) for i in range(0, len(texts), 9) for p in (0, len(ids[i]) // 2, len(ids[i]) - 1, len(ids[i]), -1)]
    found = token_files.tokens_at(files, spark.createDataFrame([*places, (10**6, 0)], "doc_id long, position long")).collect()
    assert {tuple(r) for r in found} == {(i, p, ids[i][p]) for i, p in places if 0 <= p < len(ids[i])}


def test_token_files_of_no_and_of_repeated_documents(spark, scratch, tokenizers):
    definition = tokenizers[0]
    token_files.write(documents(spark, []), definition, f"{scratch}/no-tokens")
    assert token_files.read(spark.read.parquet(f"{scratch}/no-tokens")).count() == 0
    docs = spark.createDataFrame([(None, "x y")] * 3 + [(1, "x")] * 4, "doc_id long, text string")
    token_files.write(docs, definition, f"{scratch}/repeated-tokens")
    rows = sorted(token_files.read(spark.read.parquet(f"{scratch}/repeated-tokens")).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 3), (None, 3, 3), (None, 6, 3)] + [(1, 9 + 2 * i, 2) for i in range(4)]


def brute_codes(rows, parts=8, entries=16, rounds=6):
    """Every part compared with every entry, in whole numbers."""
    ids = [r[0] for r in rows]
    x = np.floor(4096 * np.array([r[1] for r in rows], np.float64)).astype(np.int64).reshape(len(rows), parts, -1)
    books = x[np.argsort(ids, kind="stable")[:entries]].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        away = ((x.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = away.argmin(axis=2)
        for p, e in np.ndindex(books.shape[:2]):
            if not last and (codes[p] == e).any():
                books[p, e] = x[codes[p] == e, p].sum(axis=0) // (codes[p] == e).sum()
    return codes.T, away.min(axis=2).sum(axis=0), books


@pytest.mark.parametrize("count", [900, 5])
def test_vector_codes_equal_an_exhaustive_search(spark, count):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(12, 32))
    rows = [(int(i), (centres[i % 12] + 0.2 * rng.normal(size=32)).astype(np.float32).tolist(), int(i % 3) if i % 7 else None) for i in rng.permutation(count)]
    rows += [(count + i, rows[0][1], 1) for i in range(30)]  # repeated vectors tie everywhere
    odd = [(-1, None, 1), (-2, [float("nan")] * 32, 1), (-3, [float("inf")] * 32, 1), (-4, [None] * 32, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("code", F.lit("mine"))
    coded, books = vector_codes.compress(table.repartition(3))
    codes, error, expected = brute_codes(rows)
    assert (books == expected).all()
    got = {r.vec_id: r for r in vector_codes.with_label_errors(coded).collect()}
    by_label = Counter()
    for r, e in zip(rows, error.tolist()):
        by_label[r[2]] += e
    assert {i: (r.code, r.error, r.label_error) for i, r in got.items()} == {
        r[0]: (bytes(c.tolist()).hex(), e, by_label[r[2]]) for r, c, e in zip(rows, codes, error.tolist())
    }
    left = os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:").rsplit("/", 1)[0])
    assert sum(name.startswith("vectors-") for name in left) <= 2  # rounds delete what earlier ones wrote


def test_no_vectors_and_unequal_vectors(spark):
    empty = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress(empty)
    assert vector_codes.with_label_errors(coded).count() == 0 and books.shape == (8, 0, 0)
    unequal = spark.createDataFrame([(1, [1.0] * 8, 1), (2, [1.0] * 16, 1)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(ValueError):
        vector_codes.compress(unequal)
