"""Repeated 100-byte strings across all documents, by depth-limited radix passes over suffixes.

A full suffix array would hold every byte position. Only as much order as the
threshold needs is built, most significant digit first, and only for suffixes
that still have company:

1. Every 100-byte string chooses one of its :data:`GRAM`-byte grams, the one
   with the smallest hash, so equal strings choose equal grams. Consecutive
   strings mostly choose the same one and stay together as a run. The first
   digit of a run is its gram; a gram found once is done.
2. The second digit is all the text the run covers. Of runs equal in both, all
   but the earliest are repeats as a whole. This settles the inside of long
   copies without looking at single positions.
3. Runs that share a gram but not the rest, at the edges of copies, are
   ordered by their single 100-byte strings. Equal groups are the repeats.

Each task first orders what it has read and sends on one entry per digit, so
a passage that many documents share does not gather in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyload.llm.arrays import Block, mix, running_hash, text_blocks, unshift
from steadyload.llm.staging import compressed, restored, staged

#: Bytes of a string that counts as repeated.
LENGTH = 100
GRAM = 40
#: Entries ordered in a task before they are sent on, and those that meet in one bucket.
PAGE_ENTRIES, BUCKET_ENTRIES = 1_500_000, 4_000_000

#: A stretch of one document's bytes with the digits it is ordered by; ``many`` marks a first digit with several second ones.
ENTRY = np.dtype([("digit", "u8"), ("rest", "u8"), ("doc", "i8"), ("check", "u2"), ("start", "i4"), ("span", "i2"), ("many", "?")])
#: Bits kept of the second digit. With a bucket and 32 bits of the first, about 90 bits tell strings apart.
REST_BITS = 48
MARKS = "doc_id bigint, check bigint, first int, last int, ask boolean"


def run_entries(block: Block, docs: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """One entry per run of strings that choose the same gram."""
    grams = LENGTH - GRAM + 1
    size = len(block.data)
    if size < LENGTH:
        return np.zeros(0, ENTRY)
    sums, back = running_hash(block.data), unshift(size)
    hashes = mix((sums[GRAM:] - sums[:-GRAM]) * back[: size - GRAM + 1])
    # The smallest half hash, and of equal ones the leftmost, over windows that double in width.
    least, width = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * width <= grams:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: size - LENGTH + 1], least[grams - width :][: size - LENGTH + 1])
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lengths = np.diff(block.offsets)
    fits = np.maximum(lengths - LENGTH + 1, 0)
    begin = np.repeat(block.offsets[:-1] - np.cumsum(fits) + fits, fits) + np.arange(fits.sum())
    if not len(begin):
        return np.zeros(0, ENTRY)
    edges = np.flatnonzero(np.diff(chosen[begin], prepend=-1))
    low, high = begin[edges], begin[np.append(edges[1:], len(begin)) - 1]
    text = np.searchsorted(block.offsets, low, "right") - 1
    entries = np.zeros(len(low), ENTRY)
    entries["digit"] = hashes[chosen[low]]
    whole = (sums[high + LENGTH] - sums[low]) * back[low]
    entries["rest"] = mix(whole + mix((chosen[low] - low + (high - low) * LENGTH).astype(np.uint64))) >> np.uint64(64 - REST_BITS)
    entries["doc"], entries["check"] = docs[text], checks[text]
    entries["start"], entries["span"] = low - block.offsets[text], high - low
    return entries


def string_entries(data: np.ndarray, doc: int, check: int, asked: list[tuple[int, int]]) -> np.ndarray:
    """One entry per 100-byte string that starts in the asked stretches of a document."""
    begin = np.unique(np.concatenate([np.arange(first, last + 1) for first, last in asked]))
    sums, back = running_hash(data), unshift(len(data))
    entries = np.zeros(len(begin), ENTRY)
    entries["digit"] = mix((sums[begin + LENGTH] - sums[begin]) * back[begin])
    # The string's own middle, hashed alone, makes an accidental match of both digits out of the question.
    entries["rest"] = mix((sums[begin + 70] - sums[begin + 30]) * back[begin + 30]) >> np.uint64(64 - REST_BITS)
    entries["doc"], entries["check"], entries["start"] = doc, check, begin
    return entries


def ordered(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Entries by digits and place; which begin a class of equal digits, which repeat an earlier one, which have an unlike neighbour."""
    entries = entries[np.lexsort((entries["start"], entries["doc"], entries["rest"], entries["digit"]))]
    digit = np.concatenate([[True], entries["digit"][1:] != entries["digit"][:-1]])
    kind = digit | np.concatenate([[True], entries["rest"][1:] != entries["rest"][:-1]])
    head = entries[np.flatnonzero(kind)[np.cumsum(kind) - 1]]
    repeats = ((entries["doc"] != head["doc"]) | (entries["start"] != head["start"])) & ~entries["many"]
    group = np.cumsum(digit) - 1
    mixed = (np.bincount(group, kind) > 1) | (np.bincount(group, entries["many"]) > 0)
    return entries, kind, repeats, mixed[group]


def marks_of(entries: np.ndarray, ask: bool) -> pa.RecordBatch:
    """Stretches of string starts, neighbours joined."""
    entries = entries[np.lexsort((entries["start"], entries["check"], entries["doc"]))]
    last = entries["start"] + entries["span"].astype(np.int32)
    same = (entries["doc"][1:] == entries["doc"][:-1]) & (entries["check"][1:] == entries["check"][:-1])
    edges = np.flatnonzero(np.concatenate([[True], ~same | (entries["start"][1:] != last[:-1] + 1)])[: len(entries)])
    ends = last[np.append(edges[1:], len(entries)) - 1] if len(edges) else last
    kept = entries[edges]
    columns = [pa.array(kept["doc"]), pa.array(kept["check"].astype(np.int64)), pa.array(kept["start"]), pa.array(ends.astype(np.int32))]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(kept), ask))], ["doc_id", "check", "first", "last", "ask"])


def packed(bucket: int, body: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int64()), pa.array([body], pa.binary())], ["bucket", "body"])


def columns_of(entries: np.ndarray, buckets: int) -> bytes:
    """Entries of one bucket, column by column and byte by byte, so that bytes which hardly change compress away."""
    entries = entries.copy()
    entries["digit"] = entries["digit"] // np.uint64(buckets) & np.uint64(0xFFFFFFFF)
    planes = [np.ascontiguousarray(entries[name]).view(np.uint8).reshape(len(entries), -1).T for name in ENTRY.names]
    return b"".join(plane.tobytes() for plane in planes)


def entries_of(body: bytes) -> np.ndarray:
    """What :func:`columns_of` packed; of the first digit, only what tells it apart in its bucket."""
    entries = np.zeros(len(body) // ENTRY.itemsize, ENTRY)
    planes, at = np.frombuffer(body, np.uint8).reshape(ENTRY.itemsize, -1), 0
    for name in ENTRY.names:
        kind = ENTRY[name]
        entries[name] = np.ascontiguousarray(planes[at : at + kind.itemsize].T).view(kind).ravel()
        at += kind.itemsize
    return entries


def radix_pass(source: DataFrame, entries: Callable[[pa.RecordBatch], Iterator[np.ndarray]], buckets: int) -> DataFrame:
    """Stretches of repeated strings, and those to ``ask`` about string by string.

    ``first`` and ``last`` are the starts of the first and last string.
    """

    def settle(found: list[np.ndarray], number: int) -> Iterator[pa.RecordBatch]:
        rows, kind, repeats, mixed = ordered(np.concatenate(found))
        for ask, part in ((False, rows[repeats]), (True, rows[kind & mixed])):
            if len(part):
                yield packed(buckets + number % buckets, marks_of(part, ask).serialize().to_pybytes())
        digit = np.concatenate([[True], rows["digit"][1:] != rows["digit"][:-1]])
        sent = rows[digit].copy()
        sent["many"] = mixed[digit]
        bucket = (sent["digit"] % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((sent["start"], sent["doc"], bucket))
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for part in np.flatnonzero(np.diff(edges)).tolist():
            yield packed(part, columns_of(sent[order[edges[part] : edges[part + 1]]], buckets))

    def send(batches):
        from pyspark import TaskContext

        found, count, number = [], 0, TaskContext.get().partitionId()
        for batch in batches:
            for part in entries(batch):
                found.append(part)
                count += len(part)
                if count >= PAGE_ENTRIES:
                    yield from settle(found, number)
                    found, count, number = [], 0, number + 7919
        if count:
            yield from settle(found, number)

    def meet(table: pa.Table) -> pa.Table:
        bodies = table["body"].to_pylist()
        if table["bucket"][0].as_py() >= buckets:
            schema = marks_of(np.zeros(0, ENTRY), False).schema
            return pa.Table.from_batches([pa.ipc.read_record_batch(pa.py_buffer(body), schema) for body in bodies])
        rows, kind, repeats, mixed = ordered(np.concatenate([entries_of(body) for body in bodies]))
        return pa.Table.from_batches([marks_of(rows[repeats], False), marks_of(rows[kind & mixed & ~rows["many"]], True)])

    return source.mapInArrow(send, "bucket bigint, body binary").groupBy("bucket").applyInArrow(meet, MARKS)


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``removed`` and ``kept``: each text without strings that also start earlier.

    A byte goes if a 100-byte string over it starts in a document with a
    smaller ``key``, or earlier in its own; all strings are judged on the
    input. ``removed`` lists the maximal removed stretches as ``first`` byte
    and ``end``, and ``kept`` is binary, as a cut can part a character.

    ``key`` is an integer; a null counts as the largest. Null texts are empty.
    Rows that repeat both key and text are treated alike, neither earlier than
    the other. An empty table gives an empty result.
    """
    missing = (1 << 63) - 1
    rows = documents.select(
        F.coalesce(F.col(key).cast("bigint"), F.lit(missing)).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    ).withColumn("check", F.crc32("text") % 65536)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(least, size // (LENGTH - GRAM) * 2 // BUCKET_ENTRIES)

    def runs(batch):
        docs, checks = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False).astype(np.uint16)
        for block in text_blocks(batch.column(1)):
            part = slice(block.row, block.row + block.size)
            yield run_entries(block, docs[part], checks[part])

    def strings(batch):
        asked = batch.column(3).to_pylist()
        for block in text_blocks(batch.column(1)):
            for i in range(block.size):
                row, data = block.row + i, block.data[block.offsets[i] : block.offsets[i + 1]]
                yield string_entries(data, batch.column(0)[row].as_py(), batch.column(2)[row].as_py(), [(a["first"], a["last"]) for a in asked[row]])

    coarse = staged(radix_pass(rows.select("doc_id", "text", "check"), runs, buckets), "repeat-runs")
    asked = coarse.filter("ask").groupBy("doc_id", "check").agg(F.collect_list(F.struct("first", "last")).alias("asked"))
    texts = rows.join(staged(asked, "repeat-edges"), ["doc_id", "check"]).select("doc_id", "text", "check", "asked")
    fine = radix_pass(texts, strings, buckets).filter("not ask")
    marks = coarse.filter("not ask").unionByName(fine).groupBy("doc_id", "check").agg(F.collect_list(F.struct("first", "last")).alias("marks"))

    @F.arrow_udf("struct<removed: array<struct<first: int, end: int>>, kept: binary>")
    def cut(texts, marks):
        removed, kept = [], []
        for text, spans in zip(restored(texts), marks.to_pylist()):
            merged: list[list[int]] = []
            for first, last in sorted((span["first"], span["last"]) for span in spans or ()):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], last + LENGTH)
                else:
                    merged.append([first, last + LENGTH])
            edges = [0, *(edge for span in merged for edge in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"first": first, "end": end} for first, end in merged])
        kinds = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])), pa.binary()
        return pa.StructArray.from_arrays([pa.array(removed, kinds[0]), pa.array(kept, kinds[1])], ["removed", "kept"])

    packed_rows = rows.select("doc_id", "check", F.octet_length("text").cast("bigint").alias("n_bytes"), compressed("text").alias("text"))
    return (
        packed_rows.join(staged(marks, "repeat-marks"), ["doc_id", "check"], "left")
        .select(
            F.when(F.col("doc_id") != missing, F.col("doc_id")).alias(key),
            "n_bytes",
            cut("text", "marks").alias("cut"),
        )
        .select(key, "n_bytes", "cut.removed", "cut.kept")
    )
