"""Token ids of many whole texts at once, from public tokenizer files.

Tokenizers spend most of their time on words that they have met before.  A text is therefore
cut where no token can reach across, each distinct piece is tokenised once and remembered, and
the ids of the texts are put together from those of their pieces.  The ids are the same as the
tokenizer gives for the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of pieces whose ids a task remembers; beyond that it forgets the rarer ones.
REMEMBERED = 6_000_000
CUT = "\x00"
#: Pieces that a byte-level tokenizer is given as one text.
TOGETHER = 100
SPACE = r"[\t-\r\x{85}\pZ]"
Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def gathered(pool: np.ndarray, size: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``chosen`` slices of ``pool`` one after the other, and where each starts (and the last ends).

    The slices lie in ``pool`` without gaps and have the lengths ``size``.
    """
    bounds = np.concatenate(([0], np.cumsum(size, dtype=np.int64))) * pool.itemsize
    slices = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(bounds), pa.py_buffer(pool)])
    _, ends, data = slices.take(pa.array(chosen)).buffers()
    ends = np.frombuffer(ends, np.int64, len(chosen) + 1) // pool.itemsize
    return np.frombuffer(data or b"", pool.dtype, ends[-1]), ends


def joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of several pieces one after the other, and how many each piece has."""
    size = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.uint32, size.sum()), size


class Encoder:
    """Token ids of whole texts from one or more tokenizers, put together from those of their pieces.

    Of each tokenizer it is given a function for the ids of some pieces (one after the other, and
    how many each piece has), and a pattern.  Texts are cut before
    spaces, line feeds and punctuation marks that follow a letter.  No token may reach across
    such a cut, except in texts that match the pattern, which are only cut before the marks.
    """

    def __init__(self, *tokenizers: tuple[Encode, str]):
        self.encode = [encode for encode, _ in tokenizers]
        self.uncut = "|".join([CUT, *(pattern for _, pattern in tokenizers)])
        self.forget()

    def forget(self) -> None:
        """Give back the memory of all remembered pieces."""
        self.known: dict[str, int] = {}
        self.characters = 0
        self.uses = np.empty(0, np.int64)
        self.pools = [(np.empty(0, np.uint32), np.empty(0, np.int64)) for _ in self.encode]

    def _forget_rare(self) -> None:
        """Keep only the pieces met most often, with half of the characters allowed."""
        pieces = list(self.known)
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-self.uses, kind="stable")
        kept = order[np.cumsum(length[order]) <= REMEMBERED // 2]
        self.known = {pieces[i]: n for n, i in enumerate(kept.tolist())}
        self.characters = int(length[kept].sum())
        self.uses = self.uses[kept] // 2  # so that pieces of earlier texts make room in time
        for i, (pool, size) in enumerate(self.pools):
            self.pools[i] = gathered(pool, size, kept)[0], size[kept]

    def _pieces(self, texts: pa.Array) -> pa.Array:
        marked = texts
        for character in " \n":
            marked = pc.replace_substring(marked, character, CUT + character)
        pieces = pc.split_pattern(pc.if_else(pc.match_substring_regex(texts, self.uncut), texts, marked), CUT)
        if pc.any(pc.match_substring(texts, CUT)).as_py():  # a text that holds the mark itself is one piece
            pieces = pa.array([[t] if CUT in t else p for t, p in zip(texts.to_pylist(), pieces.to_pylist())], pieces.type)
        return pieces

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The numbers under which ``words`` are remembered, after tokenising those not known yet."""
        distinct = words.to_numpy(zero_copy_only=False).tolist()
        if self.characters > REMEMBERED:
            self._forget_rare()
        numbers = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        unknown = np.flatnonzero(numbers < 0)
        new = [distinct[i] for i in unknown.tolist()]
        numbers[unknown] = np.arange(len(self.known), len(self.known) + len(new))
        self.characters += sum(map(len, new))
        self.known.update(zip(new, numbers[unknown].tolist()))
        self.uses = np.concatenate((self.uses, np.zeros(len(new), np.int64)))
        self.uses[numbers] += 1
        for i, (encode, (pool, size)) in enumerate(zip(self.encode, self.pools)):
            ids, sizes = encode(new)
            self.pools[i] = np.concatenate((pool, ids)), np.concatenate((size, sizes))
        return numbers

    def ids(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """By tokenizer: the ids of all the texts in one array, and where each text starts in it (and the last ends)."""
        pieces = self._pieces(pc.fill_null(texts, ""))
        coded = pieces.flatten().dictionary_encode()
        if pc.any(pc.match_substring(coded.dictionary, CUT)).as_py():
            parts = pa.array([[w] for w in coded.dictionary.to_pylist()], pa.list_(pa.string()))
        else:
            parts = pc.split_pattern(pc.replace_substring_regex(coded.dictionary, r"(\pL)([.,;:!?])", rf"\1{CUT}\2"), CUT)
        words = parts.flatten().dictionary_encode()
        chosen = self._numbers(words.dictionary)[words.indices.to_numpy()]
        found = []
        for pool, size in self.pools:
            ids, bounds = gathered(pool, size, chosen)  # of each distinct piece
            ids, bounds = gathered(ids, np.diff(bounds[_bounds(parts)]), coded.indices.to_numpy())
            found.append((ids, bounds[_bounds(pieces)]))
        return found


def _bounds(lists: pa.Array) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer.

    Printable characters of Latin-1 stand for their own byte, and the other bytes have the
    characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(rest)}


def portions(batch: pa.RecordBatch, column: int, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``size`` bytes of text in a column, but at least one row each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(first, last - first)
        first = last


def byte_level(definition: str, special: bool) -> tuple[Encode, str]:
    """A byte-level BPE tokenizer for an ``Encoder``, given the text of its file.

    With ``special``, the names of special tokens in a text become those tokens; else they are plain text.
    Many short pieces take the tokenizer far longer than one text, so they are joined by a mark that is
    a token of its own, across which no other token can reach.
    """
    from tokenizers import AddedToken, Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
    plain, marked = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
    plain.encode_special_tokens = marked.encode_special_tokens = not special
    marked.add_tokens([AddedToken(CUT, normalized=False)])
    mark = marked.token_to_id(CUT)

    def some(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = CUT.join([*pieces, ""])
        if text.count(CUT) > len(pieces):  # a piece holds the mark itself
            return joined([e.ids for e in plain.encode_batch_fast(pieces, add_special_tokens=False)])
        ids = np.array(marked.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        return ids[ids != mark], np.diff(np.flatnonzero(ids == mark), prepend=-1) - 1

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = zip(*(some(pieces[i : i + TOGETHER]) for i in range(0, len(pieces) or 1, TOGETHER)))
        return np.concatenate(ids), np.concatenate(sizes)

    # Of several white-space characters, all but the one before a word are one token.
    return encode, rf"{SPACE}[ \n](?:{SPACE}|\z)" + (r"|<\|" if special else "")


def sentence_pieces(model: bytes) -> tuple[Encode, str]:
    """A sentencepiece model for an ``Encoder``, which adds no space before a text.

    The model's pieces must hold spaces only at their start and no letter before a punctuation mark.
    """
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    spec = ModelProto.FromString(model)
    spec.normalizer_spec.add_dummy_prefix = False
    processor = SentencePieceProcessor(model_proto=spec.SerializeToString())
    return lambda pieces: joined(processor.encode(pieces, num_threads=1) if pieces else []), "  "


@lru_cache(maxsize=1)
def encoder(definition: str, special: bool = True, model: bytes | None = None) -> Encoder:
    """The encoder of a byte-level tokenizer, and of a sentencepiece model if given; kept from task to task."""
    return Encoder(byte_level(definition, special), *([sentence_pieces(model)] if model else []))
