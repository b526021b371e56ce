"""Passages copied from earlier documents, by relative Lempel-Ziv parsing.

A document is written as factors: stretches of words that an earlier document
holds too, each named by that document and the place in it. A factor counts
from 13 words on; what lies between factors is the document's own.

1. Each task takes documents as a reference block, indexes all their 13-word
   windows, and factors them against it. A window that an earlier document of
   the block holds is settled there.
2. The windows left, a block's first ones, are dealt to further reference
   blocks by their hash, where the windows of all documents meet. So every
   document is compared with every block that can hold a part of it, and with
   no other. A passage that thousands of documents share arrives there once
   per task.
3. A document's matches are put together again and parsed greedily: a factor
   grows as long as the next window continues the same source. Where it ends,
   windows that reach over the boundary have been looked up as well, so no
   copied word is lost between two factors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steadyload.llm.arrays import STEP, Words, mix, split_words, text_blocks
from steadyload.llm.staging import compressed, restored, staged

#: Words of the shortest factor.
WINDOW = 13
#: Windows of a task's reference block, and those that meet in one block by hash.
BLOCK_WINDOWS, BUCKET_WINDOWS = 1_000_000, 1_000_000
#: Matches are fewer than windows, so their parts cover the documents of so many parts of windows.
MATCH_PARTS = 4
#: Stands for a missing id, which counts as the largest.
NO_ID = (1 << 63) - 1

#: A window and where it starts. ``check`` tells texts apart that share an id.
ENTRY = np.dtype([("hash", "u8"), ("doc", "i8"), ("check", "u2"), ("start", "i4")])
#: ``count`` consecutive windows that begin at ``start``, found in ``source`` from ``at`` on.
MATCH = np.dtype([("doc", "i8"), ("check", "u2"), ("start", "i4"), ("count", "i4"), ("source", "i8"), ("at", "i4")])
#: Sorted by these, so that differences of neighbours are small.
SORTED = ("doc", "check", "start")


def packed(rows: np.ndarray) -> bytes:
    """Rows as byte planes, sorted columns as differences: what hardly changes compresses away."""
    planes = []
    for name in rows.dtype.names:
        column = np.ascontiguousarray(rows[name])
        column = np.diff(column, prepend=column.dtype.type(0)) if name in SORTED else column
        planes.append(np.ascontiguousarray(column.view(np.uint8).reshape(len(rows), -1).T).tobytes())
    return b"".join(planes)


def unpacked(body: bytes, kind: np.dtype) -> np.ndarray:
    rows = np.zeros(len(body) // kind.itemsize, kind)
    planes, at = np.frombuffer(body, np.uint8).reshape(kind.itemsize, -1), 0
    for name in kind.names:
        size = kind[name].itemsize
        column = np.ascontiguousarray(planes[at : at + size].T).view(kind[name]).ravel()
        rows[name] = np.cumsum(column, dtype=column.dtype) if name in SORTED else column
        at += size
    return rows


def windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and starting word of every window."""
    count = max(len(words.hashes) - WINDOW + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for j in range(WINDOW):
        hashes = hashes * np.uint64(STEP) + words.hashes[j : j + count]
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[:count]
    whole = np.flatnonzero(np.arange(count) + WINDOW <= words.first[1:][text])
    return mix(hashes[whole]), text[whole], whole - words.first[text[whole]]


def entries_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    docs, checks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
    for block in text_blocks(batch.column(2)):
        hashes, text, start = windows(split_words(block))
        entries = np.zeros(len(hashes), ENTRY)
        entries["hash"], entries["start"] = hashes, start
        entries["doc"], entries["check"] = docs[block.row + text], checks[block.row + text]
        yield entries


def by_document(rows: np.ndarray) -> np.ndarray:
    """Rows in order of document, check and start."""
    return rows[np.lexsort([np.ascontiguousarray(rows[name]) for name in reversed(SORTED)])]


def looked_up(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Matches of windows that an earlier document of the block holds, and the entries of the earliest holders, by document."""
    entries = by_document(entries)
    hashes = np.ascontiguousarray(entries["hash"])
    order = np.argsort(hashes, kind="stable")
    new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    # Equal windows keep the order of their documents, so the first of them is the source.
    source = np.empty(len(order), np.int64)
    source[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    docs = np.ascontiguousarray(entries["doc"])
    copied = docs > docs[source]
    matches, source = np.zeros(copied.sum(), MATCH), source[copied]
    for name in SORTED:
        matches[name] = entries[name][copied]
    matches["count"], matches["source"], matches["at"] = 1, docs[source], entries["start"][source]
    return joined(matches), entries[~copied]


def joined(matches: np.ndarray) -> np.ndarray:
    """Matches in order of their documents, those that continue each other as one."""
    matches = by_document(matches)
    before, after = matches[:-1], matches[1:]
    follows = (after["doc"] == before["doc"]) & (after["check"] == before["check"]) & (after["source"] == before["source"])
    for name in ("start", "at"):
        follows &= after[name] == before[name] + before["count"]
    edges = np.flatnonzero(np.concatenate([[True], ~follows])[: len(matches)])
    longest = matches[edges]
    if len(edges):
        longest["count"] = np.add.reduceat(matches["count"], edges)
    return longest


def factors_of(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factors that follow each other without overlap, as matches whose ``count`` is in words; and each one's text number."""
    matches = joined(matches)
    text = np.cumsum((np.diff(matches["doc"], prepend=0) != 0) | (np.diff(matches["check"].astype(np.int64), prepend=-1) != 0)) - 1
    base = text.astype(np.int64) << 32
    ends = base + matches["start"] + matches["count"] + WINDOW - 1
    covered = np.maximum.accumulate(ends)
    begin = np.maximum(base + matches["start"], np.concatenate([np.zeros(1, np.int64), covered[:-1]])[: len(matches)])
    kept = np.flatnonzero(ends > begin)
    factors, begin = matches[kept], begin[kept] - base[kept]
    factors["at"] += (begin - factors["start"]).astype(np.int32)
    factors["count"], factors["start"] = ends[kept] - base[kept] - begin, begin
    return factors, text[kept]


def dealt(rows: np.ndarray, part: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """The rows of each part, packed, in the order they have."""
    part = part.astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    for number in np.flatnonzero(np.diff(edges)).tolist():
        yield number, packed(rows[order[edges[number] : edges[number + 1]]])


FACTORS = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("source", pa.int64()), ("source_start", pa.int32())]))


def document_factors(rows: DataFrame, parts: int) -> DataFrame:
    """``doc_id``, ``check`` and ``factors`` of every document with at least one factor.

    ``rows`` has ``doc_id``, ``check`` and ``text``. Windows go to the first
    ``parts`` parts, by hash, and matches to further ones, by document.
    """
    groups = -(-parts // MATCH_PARTS)
    schema = pa.schema([("part", pa.int64()), ("body", pa.binary())])

    def batch_of(found: list[tuple[int, bytes]]) -> pa.RecordBatch:
        numbers, bodies = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(bodies, pa.binary())], schema=schema)

    def by_group(matches: np.ndarray) -> list[tuple[int, bytes]]:
        group = mix(matches["doc"].astype(np.uint64)) % np.uint64(groups)
        return [(parts + number, body) for number, body in dealt(matches, group, groups)]

    def settle(found: list[np.ndarray]) -> pa.RecordBatch:
        matches, first = looked_up(np.concatenate(found))
        return batch_of(by_group(matches) + list(dealt(first, first["hash"] % np.uint64(parts), parts)))

    def factor_block(batches):
        found, count = [], 0
        for batch in batches:
            for entries in entries_of(batch):
                found.append(entries)
                count += len(entries)
                if count >= BLOCK_WINDOWS:
                    yield settle(found)
                    found, count = [], 0
        if count:
            yield settle(found)

    def meet(table: pa.Table) -> pa.Table:
        part, bodies = table["part"][0].as_py(), table["body"].to_pylist()
        if part >= parts:
            return table.select(["part", "body"])
        matches, _ = looked_up(np.concatenate([unpacked(body, ENTRY) for body in bodies]))
        return pa.Table.from_batches([batch_of(by_group(matches))])

    def parse(table: pa.Table) -> pa.Table:
        factors, text = factors_of(np.concatenate([unpacked(body, MATCH) for body in table["body"].to_pylist()]))
        first = np.flatnonzero(np.diff(text, prepend=-1))
        fields = [pa.array(factors[name]) for name in ("start", "count", "source", "at")]
        values = pa.StructArray.from_arrays(fields, fields=list(FACTORS.value_type))
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(text)).astype(np.int32)), values)
        columns = [pa.array(factors["doc"][first]), pa.array(factors["check"][first].astype(np.int32)), lists]
        return pa.table(columns, ["doc_id", "check", "factors"])

    packed_rows = "part bigint, body binary"
    return (
        rows.select("doc_id", "check", "text")
        .mapInArrow(factor_block, packed_rows)
        .groupBy("part")
        .applyInArrow(meet, packed_rows)
        .groupBy("part")
        .applyInArrow(parse, "doc_id bigint, check int, factors array<struct<start: int, words: int, source: bigint, source_start: int>>")
    )


@F.arrow_udf(T.StructType([T.StructField("n_words", T.LongType()), T.StructField("kept", T.StringType())]))
def without_factors(texts, factors):
    """The number of words, and those outside of factors with one space between."""
    counts, kept = [], []
    for text, copied in zip(restored(texts), factors.to_pylist()):
        words = text.split()
        edges = [0, *(edge for f in copied or () for edge in (f["start"], f["start"] + f["words"])), len(words)]
        counts.append(len(words))
        kept.append(b" ".join(word for a, b in zip(edges[::2], edges[1::2]) for word in words[a:b]))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "kept"])


def without_copied_passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``factors`` and ``kept``: each text without passages that start in an earlier document.

    Words end at ASCII white space and are compared as they are. A word goes
    if a 13-word window over it also starts in a document with a smaller
    ``key``; windows are judged on the input. ``factors`` lists the stretches
    removed by first word and length, each with an earlier document that holds
    it and the place there; it is null where nothing goes. ``kept`` has one
    space between words.

    ``key`` is an integer; a null counts as the largest. A null text has no
    words. Rows that share a key are not earlier than each other. An empty
    table gives an empty result, and other columns are ignored.
    """
    rows = documents.select(
        F.coalesce(F.col(key).cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    ).withColumn("check", (F.crc32("text") % 65536).cast("int"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About one window in six bytes.
    factors = staged(document_factors(rows, size // 6 // BUCKET_WINDOWS + 1), "copied-passages")
    return (
        rows.select("doc_id", "check", compressed("text").alias("text"))
        .join(factors, ["doc_id", "check"], "left")
        .select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias(key), without_factors("text", "factors").alias("cut"), "factors")
        .select(key, "cut.n_words", "factors", "cut.kept")
    )
