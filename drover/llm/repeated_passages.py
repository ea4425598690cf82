"""Remove passages that an earlier document has too, found by sorting suffixes.

Every place where a match could start must be compared with every other such place of
the corpus. Of each 50 bytes the 16 with the smallest hash decide where they are
compared, so equal ones always meet, and neighbouring places mostly go together as one
stretch. Stretches whose 16 bytes only one document has are never moved, and equal
stretches are sorted once, whatever the number of documents that have them.

A task sorts the suffixes of its stretches in two stages: those that are smaller than
the suffix after them are sorted directly; scanning the buckets of first letters from
the smallest on then puts every other suffix in its place, as the suffix after it has
been placed before. Neighbours in that order with 50 bytes in common are the matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drover.llm.common import dealt_groups, in_parts, stored, text_or_empty, whole_groups

MATCH = 50
GRAM = 16
# Bytes of text that are hashed at once, places in one stretch, and stretches sorted at once.
BLOCK = 1 << 20
LONGEST = 4096
CELL = 16_384


def _eights(data: bytes, places: int) -> np.ndarray:
    """The eight bytes from each of the first ``places`` places on as a number that sorts like them; zeros follow the end."""
    padded = data + bytes(places + 16 - len(data) if places > len(data) - 8 else 8)
    found = np.empty(places, dtype=np.uint64)
    for shift in range(min(8, places)):
        part = found[shift::8]
        part[:] = np.frombuffer(padded, dtype=">u8", count=len(part), offset=shift)
    return found


def _least_grams(data: bytes) -> np.ndarray:
    """For each place of ``data`` with ``MATCH`` bytes after it, the smallest hash of the ``GRAM`` bytes long parts of these."""
    eights = _eights(data, len(data) - GRAM + 9)
    mixed = (eights[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ eights[8:]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    width, wanted = 1, MATCH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        mixed = np.minimum(mixed[:-step], mixed[step:])
        width += step
    return mixed


def cut_stretches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, first place, number of places and key of the stretches of all ``texts``, some texts at a time."""
    held: list[bytes] = []
    numbers: list[int] = []
    offsets: list[int] = []

    def measure() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(part) for part in held])
        begins = np.cumsum(sizes) - sizes
        keys = _least_grams(b"".join(held))
        usable = np.ones(len(keys), dtype=bool)
        for end in (begins + sizes)[:-1].tolist():
            usable[end - MATCH + 1 : end] = False
        place = np.flatnonzero(usable)
        key = keys[place]
        first = np.flatnonzero(np.r_[True, (np.diff(place) > 1) | (key[1:] != key[:-1]) | (place[1:] % LONGEST == 0)])
        count = np.diff(np.r_[first, len(place)])
        part = np.searchsorted(begins, place[first], side="right") - 1
        return np.array(numbers)[part], place[first] - begins[part] + np.array(offsets)[part], count, key[first].view(np.int64)

    size = 0
    for number, text in enumerate(texts):
        for offset in range(0, len(text) - MATCH + 1, BLOCK):
            held.append(text[offset : offset + BLOCK + MATCH - 1])
            numbers.append(number)
            offsets.append(offset)
            size += len(held[-1])
            if size >= BLOCK:
                yield measure()
                held, numbers, offsets, size = [], [], [], 0
    if held:
        yield measure()


def _sorted_directly(places: np.ndarray, eights: np.ndarray) -> np.ndarray:
    """``places`` in the order of the ``MATCH`` bytes from each on."""
    order = np.argsort(eights[places])
    places = places[order]
    for shift in range(8, MATCH, 8):
        before = eights[places + shift - 8]
        if shift == 8:
            group = np.cumsum(np.r_[False, before[1:] != before[:-1]])
        else:
            group = np.cumsum(np.r_[False, (before[1:] != before[:-1]) | (group[1:] != group[:-1])])
        tied = np.r_[False, group[1:] == group[:-1]]
        tied[:-1] |= tied[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        order = np.lexsort((eights[places[at] + shift], group[at]))
        places[at] = places[at[order]]
    return places


def sort_suffixes(data: bytes, wanted: np.ndarray) -> np.ndarray:
    """The places where ``wanted`` is true, in the order of the ``MATCH`` bytes from each on.

    Suffixes that are equal that far may come in any order.
    """
    # The two bytes at the end give the last suffix that is smaller than its successor.
    letters = np.frombuffer(data + b"\0\xff", dtype=np.uint8)
    eights = _eights(data + b"\0\xff", len(letters) + MATCH + 6)
    ends = np.flatnonzero(np.r_[letters[1:] != letters[:-1], True])
    smaller = np.r_[letters[ends[:-1]] < letters[ends[:-1] + 1], False]
    smaller = np.repeat(smaller, np.diff(np.r_[-1, ends]))
    # From each wanted place on, suffixes are needed up to the next one that is sorted directly.
    direct = np.flatnonzero(smaller)
    last = np.flatnonzero(wanted & ~np.r_[wanted[1:], False])
    needed = np.zeros(len(letters), dtype=bool)
    needed[: len(wanted)] = wanted
    for place, end in zip(last.tolist(), direct[np.searchsorted(direct, last)].tolist()):
        needed[place : end + 1] = True

    direct = _sorted_directly(np.flatnonzero(needed & smaller), eights)
    induced = needed & ~smaller
    bounds = np.searchsorted(letters[direct], np.arange(257))
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for letter in range(256):
        at = np.concatenate(placed[letter]) if placed[letter] else direct[:0]
        larger = [at]
        while len(at):
            at = at[at > 0] - 1
            at = at[induced[at] & (letters[at] == letter)]
            larger.append(at)
        bucket = np.concatenate([*larger, direct[bounds[letter] : bounds[letter + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[induced[before] & (letters[before] > letter)]
        before = before[np.argsort(letters[before], kind="stable")]
        if len(before):
            first = letters[before]
            cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
            for part in np.split(before, cuts):
                placed[letters[part[0]]].append(part)
    order = np.concatenate(order)
    return order[needed[order] & np.r_[wanted, False, False][order]]


def first_documents(stretches: list[bytes], documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the places of each stretch the smallest of ``documents`` (one a stretch) that has the ``MATCH`` bytes from there on.

    Returns stretch, first place, number of places and document of each run of places with the same one.
    """
    data = b"".join(stretches)
    sizes = np.array([len(s) for s in stretches])
    begins = np.cumsum(sizes) - sizes
    stretch = np.repeat(np.arange(len(stretches)), sizes)
    wanted = np.arange(len(data)) <= (begins + sizes - MATCH)[stretch]
    order = sort_suffixes(data, wanted)
    eights = _eights(data, len(data) + 8)
    common = np.ones(len(order) - 1, dtype=bool)
    for shift in (*range(0, MATCH - 8, 8), MATCH - 8):
        at = eights[order + shift]
        common &= at[1:] == at[:-1]
    groups = np.flatnonzero(np.r_[True, ~common])
    least = np.minimum.reduceat(documents[stretch[order]], groups)
    found = np.empty(len(data), dtype=np.int64)
    found[order] = np.repeat(least, np.diff(np.r_[groups, len(order)]))
    place = np.flatnonzero(wanted)
    document, stretch = found[place], stretch[place]
    first = np.flatnonzero(np.r_[True, (document[1:] != document[:-1]) | (stretch[1:] != stretch[:-1])])
    return stretch[first], place[first] - begins[stretch[first]], np.diff(np.r_[first, len(place)]), document[first]


def without(text: bytes, spans: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], bytes]:
    """``spans`` (start, end) joined where they touch, and what they leave of ``text``."""
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([start, end])
    edges = [0, *(edge for span in joined for edge in span), len(text)]
    return [tuple(span) for span in joined], b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` and ``kept`` of each row of ``docs`` (``doc_id``, ``text``).

    Every byte goes that lies in ``MATCH`` bytes which also start somewhere in a document with
    a smaller id. Texts are compared as delivered, in UTF-8. ``spans`` has ``start`` and ``end``
    of each removed part, ``kept`` the bytes that are left; a part may end inside of a
    character. A null text is an empty one. Rows that share an id are not compared with each
    other, and a row without an id neither loses anything nor makes others lose it.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
    # Rows that share an id are told apart by their text.
    texts = texts.withColumn("content", F.xxhash64("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            ids, contents = batch["doc_id"].to_numpy(), batch["content"].to_numpy()
            for number, start, count, key in cut_stretches([text.encode() for text in batch["text"].to_pylist()]):
                yield pa.record_batch([ids[number], contents[number], key, start, count.astype(np.int32)], names=["doc_id", "content", "key", "start", "count"])

    usable = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= MATCH))
    # Cutting twice takes less than storing all places.
    places = usable.mapInArrow(cut, "doc_id bigint, content bigint, key bigint, start bigint, count int")
    shared = places.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key")
    shared = places.join(stored(shared, "shared"), "key")
    lists = stored(shared.groupBy("doc_id", "content").agg(F.collect_set(F.struct("start", "count", "key")).alias("places")), "lists")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            number = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["places"]).to_numpy())
            start, count, key = (column.to_numpy() for column in batch["places"].flatten().flatten())
            texts = [text.encode() for text in batch["text"].to_pylist()]
            ends = start + count + MATCH - 1
            parts = [texts[n][a:b] for n, a, b in zip(number.tolist(), start.tolist(), ends.tolist())]
            ids, contents = batch["doc_id"].to_numpy()[number], batch["content"].to_numpy()[number]
            yield pa.record_batch([ids, contents, start, key, pa.array(parts, pa.binary())], names=["doc_id", "content", "start", "key", "stretch"])

    picked = usable.join(lists, ["doc_id", "content"]).mapInArrow(pick, "doc_id bigint, content bigint, start bigint, key bigint, stretch binary")
    picked = stored(picked, "stretches").withColumn("digest", F.xxhash64("stretch"))
    least_most = (F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
    distinct = stored(picked.groupBy("key", "stretch").agg(*least_most), "distinct").withColumn("digest", F.xxhash64("stretch"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", CELL):
            stretch, start, count, first = first_documents(table["stretch"].to_pylist(), table["doc_id"].to_numpy())
            keys, digests, last = (table[name].to_numpy()[stretch] for name in ("key", "digest", "last"))
            kept = first < last
            columns = (keys, digests, start, start + count + MATCH - 1, first)
            yield pa.record_batch([column[kept] for column in columns], names=["key", "digest", "from", "to", "first"])

    groups = dealt_groups(distinct, "key", "digest", CELL)
    earlier = stored(groups.mapInArrow(compare, "key bigint, digest bigint, from bigint, to bigint, first bigint"), "earlier")
    spans = picked.drop("stretch").join(earlier, ["key", "digest"]).where("first < doc_id")
    span = F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))
    spans = stored(spans.groupBy("doc_id", "content").agg(F.collect_set(span).alias("spans")), "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in in_parts(batches):
            texts = [text.encode() for text in batch["text"].to_pylist()]
            left = [without(text, [(s["start"], s["end"]) for s in spans or ()]) for text, spans in zip(texts, batch["spans"].to_pylist())]
            removed = [[{"start": a, "end": b} for a, b in spans] for spans, _ in left]
            yield pa.record_batch([batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(removed, kind), pa.array([kept for _, kept in left], pa.binary())],
                                  names=["doc_id", "n_bytes", "spans", "kept"])

    found = texts.join(spans, ["doc_id", "content"], "left").select("doc_id", "text", "spans")
    return found.mapInArrow(remove, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
