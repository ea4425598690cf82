"""Pack tokenised documents into training sequences of fixed length with little padding.

Harmonic packing: a piece longer than a (k+1)-th of a sequence, but not longer
than a k-th, belongs to class k, and k pieces of that class always fit into one
sequence. So a sequence of class k is simply closed at its k-th piece. No
sequence depends on another, and each worker packs the documents it holds. The
space left at the end of a sequence is filled with the next part of a few
documents kept for that purpose, the only ones that are cut at other places than
the sequence length.
"""

from __future__ import annotations

import json
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from drover.llm.common import in_parts, text_or_empty

SEQUENCE = 2048
CLASSES = 64
# Gaps shorter than this are padded: a shorter part of a document teaches nothing.
LEAST_PART = 16
END_OF_DOCUMENT = 1
# Words and parts of words a worker remembers in each of two generations, some 100 bytes each.
REMEMBERED = 250_000

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


# How byte-level vocabularies write bytes: visible Latin-1 characters stand for themselves, the
# others, in order, for the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class Remembered(dict):
    """Values of a function, with bounded memory.

    When full, it becomes the older generation, from which keys that are still
    in use come back; the older generation before it is forgotten.
    """

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        self.compute = compute
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.compute(key)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokens:
    """Token ids (little-endian unsigned 32-bit) of texts, with each word tokenised once.

    For lower-casing byte-level tokenizers that split words by one pattern, whose
    tokens never span a space or line feed. Words of visible characters below
    U+0130 go straight to the tokenizer's merge table, as normalisation only
    changes their case; all others take the tokenizer's full way.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merges = self.tokenizer.model
        self.split = regex.compile(json.loads(vocabulary)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.pieces = Remembered(self.piece)
        self.words = Remembered(self.word)

    def piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return _packed([t.id for t in self.merges.tokenize(piece)])

    def word(self, word: str) -> bytes:
        if word.isprintable() and (word.isascii() or max(word) < "\u0130") and "<|" not in word:
            return b"".join(map(self.pieces.__getitem__, self.split(word.lower())))
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """The tokenizer of this process, which its tasks share with all words that they remember."""
    return WordTokens(vocabulary)


class HarmonicPacker:
    """Places pieces of documents in sequences; ``rows`` holds those of closed sequences."""

    def __init__(self, first_sequence: int, sequence: int = SEQUENCE) -> None:
        self.next, self.sequence = first_sequence, sequence
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.spare: list[tuple] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Take a whole document; cuts it only where it fills a sequence by itself."""
        total = len(ids) // 4
        at = 0
        while total - at >= self.sequence:
            self.close([(doc_id, at, ids[4 * at : 4 * (at + self.sequence)], total)])
            at += self.sequence
        if at == total:
            return
        piece = (doc_id, at, ids[4 * at :], total)
        if sum(len(p[2]) for p in self.spare) < 4 * self.sequence:
            self.spare.append(piece)
            return
        kind = min(self.sequence // (total - at), CLASSES)
        held = self.open[kind]
        held.append(piece)
        if len(held) == kind:
            del self.open[kind]
            self.close(held)

    def close(self, pieces: list[tuple]) -> None:
        """Give ``pieces`` the next sequence, after filling its gap from the spare documents."""
        gap = self.sequence - sum(len(p[2]) // 4 for p in pieces)
        while self.spare and gap >= LEAST_PART:
            doc_id, start, ids, total = self.spare.pop()
            pieces.append((doc_id, start, ids[: 4 * gap], total))
            if len(ids) > 4 * gap:
                self.spare.append((doc_id, start + gap, ids[4 * gap :], total))
            gap -= len(pieces[-1][2]) // 4
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, ids, total, self.next, offset))
            offset += len(ids) // 4
        self.next += 1

    def finish(self) -> None:
        """Close what is open: the last pieces follow one another and are cut where a sequence ends."""
        rest = self.spare + [p for held in self.open.values() for p in held]
        self.spare, self.open = [], defaultdict(list)
        held, room = [], self.sequence
        for doc_id, start, ids, total in rest:
            while ids:
                part, ids = ids[: 4 * room], ids[4 * room :]
                held.append((doc_id, start, part, total))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    self.close(held)
                    held, room = [], self.sequence
        if held:
            self.close(held)

    def take(self) -> pa.RecordBatch:
        """The rows so far, which are then forgotten."""
        rows, self.rows = self.rows, []
        columns = zip(*rows) if rows else [()] * len(PIECES)
        return pa.record_batch([pa.array(c, PIECES.field(i).type) for i, c in enumerate(columns)], schema=PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of all documents of ``docs`` (``doc_id``, ``text``) with their places in sequences.

    Every token of a document, and the end mark after it, lies in exactly one
    piece: ``start`` and ``length`` count tokens of the document, ``token_ids``
    holds them as little-endian unsigned 32-bit numbers, ``sequence_id`` and
    ``offset`` say where they go. Only the last sequence of a task has notable
    padding. A null or empty text is a single end mark; repeated rows are
    separate documents. The tokenizer file is read on the driver and sent along.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = struct.pack("<I", END_OF_DOCUMENT)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(shared.value)
        packer = HarmonicPacker(TaskContext.get().partitionId() << 36, sequence)
        for batch in in_parts(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                packer.add(doc_id, words.encode(text) + end)
                if len(packer.rows) >= 4096:
                    yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(pack, from_arrow_schema(PIECES))
