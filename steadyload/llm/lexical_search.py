"""Ranked keyword search with a length-stratified index.

A document's score depends on its length only through the normaliser ``m``, a
small whole number, so documents are indexed in strata of equal ``m``:

1. One pass over the texts keeps, per document, its length and how often each
   searched term occurs. Everything after it reads this index and no text.
2. Documents are sorted by ``m`` and dealt to tasks. In a stratum, the
   postings of a term are ordered by frequency, most frequent first, and a
   term's impact is computed once for each frequency.
3. The first posting of each list bounds what a stratum can give an item.
   Strata are visited from the highest bound down, until no bound reaches the
   last place of the ranking found so far.

Each task ranks its own documents; the best of these rankings are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from steadyload.llm.arrays import text_blocks
from steadyload.llm.decontamination import plain_words, words_of
from steadyload.llm.staging import staged

#: Normaliser of a document: BASE + SLOPE * its length over the mean length, all in whole numbers.
BASE, SLOPE = 75, 25
#: Postings that a task ranks at a time.
SEGMENT_POSTINGS = 4_000_000
#: Items whose texts have at most about this many bytes are searched for at a time.
ITEM_BYTES = 32 << 20
#: Stands for a missing id, which comes last among equal scores.
NO_ID = (1 << 63) - 1


class Item(NamedTuple):
    """A searched text: places of its distinct terms in the term list, and how often it repeats each."""

    terms: np.ndarray
    times: np.ndarray


class Segment(NamedTuple):
    """Postings of some documents, by stratum, term and falling frequency.

    ``lists`` holds the key (stratum and term) of each list and ``first`` where
    it starts. ``documents`` counts each stratum's documents.
    """

    lists: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    impacts: np.ndarray
    documents: np.ndarray


def stretches(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places in stretches that start at ``first``."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def posting_lists(column: pa.Array, terms: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Per text: its number of words, the places of the searched terms it holds, and how often it holds each."""
    lengths, found, times, sizes = [], [], [], []
    for block in text_blocks(column):
        words = plain_words(block)
        lengths.append(np.diff(words.first))
        if len(terms) and len(words.hashes):
            place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
            known = terms[place] == words.hashes
            owner = np.repeat(np.arange(block.size), lengths[-1])[known]
            pairs, counts = np.unique(owner * len(terms) + place[known], return_counts=True)
        else:
            pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        found.append(pairs % max(len(terms), 1))
        times.append(counts)
        sizes.append(np.bincount(pairs // max(len(terms), 1), minlength=block.size))
    joined = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
    edges = pa.array(np.concatenate([[0], np.cumsum(joined(sizes, np.int64))]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(edges, pa.array(joined(part, np.int32))) for part in (found, times)]
    return pa.array(joined(lengths, np.int64)), *lists


def text_index(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id``, ``length``, ``terms`` and ``times`` of every document with at least one word."""

    def scan(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *posting_lists(batch.column(1), terms)], ["doc_id", "length", "terms", "times"])

    return staged(
        documents.mapInArrow(scan, "doc_id bigint, length bigint, terms array<int>, times array<int>").filter("length > 0"),
        "search-index",
    )


def term_weights(index: DataFrame, terms: int, documents: int) -> np.ndarray:
    """How much each term tells, from the number of documents that hold it."""
    held = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("documents")).collect()
    weights = np.zeros(terms, np.int64)
    for row in held:
        weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["documents"] + 1)))
    return weights


def build_segment(norms: np.ndarray, owners: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray) -> Segment:
    """Index documents with these normalisers; ``owners`` are the postings' documents."""
    levels, stratum = np.unique(norms, return_inverse=True)
    keys = stratum[owners] * len(weights) + terms
    order = np.lexsort((-times, keys))
    keys, times, owners = keys[order], times[order].astype(np.int64), owners[order]
    new_list = np.diff(keys, prepend=-1) != 0
    new_impact = np.flatnonzero(new_list | (np.diff(times, prepend=-1) != 0))
    frequency, key = times[new_impact], keys[new_impact]
    impact = weights[key % len(weights)] * (1_000_000_000 * frequency // (1000 * frequency + 12 * levels[key // len(weights)]))
    impacts = np.repeat(impact, np.diff(np.append(new_impact, len(keys))))
    first = np.flatnonzero(new_list)
    return Segment(keys[first], np.append(first, len(keys)), owners, impacts, np.bincount(stratum))


def best_of(segment: Segment, ids: np.ndarray, item: Item, terms: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the segment's ``count`` best documents for an item."""
    strata = len(segment.documents)
    best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(segment.lists) or not len(item.terms):
        return best, scores
    wanted = np.arange(strata)[:, None] * terms + item.terms
    lists = np.minimum(np.searchsorted(segment.lists, wanted), len(segment.lists) - 1)
    there = segment.lists[lists] == wanted
    bounds = np.where(there, segment.impacts[segment.first[lists]] * item.times, 0).sum(axis=1)
    visits = np.argsort(-bounds, kind="stable")
    # Each round visits about as many documents as all before it.
    seen = np.cumsum(segment.documents[visits])
    at = 0
    while at < strata and bounds[visits[at]] > 0:
        if len(scores) == count and bounds[visits[at]] < scores[-1]:
            break
        end = max(at + 1, int(np.searchsorted(seen, 2 * max(seen[at], 10 * count), "right")))
        part = visits[at:end]
        chosen, times = lists[part][there[part]], np.broadcast_to(item.times, there.shape)[part][there[part]]
        sizes = segment.first[chosen + 1] - segment.first[chosen]
        posting = stretches(segment.first[chosen], sizes)
        owners = segment.owners[posting]
        order = np.argsort(owners, kind="stable")
        edges = np.flatnonzero(np.diff(owners[order], prepend=-1))
        sums = np.add.reduceat((segment.impacts[posting] * np.repeat(times, sizes))[order], edges)
        best, scores = np.concatenate([best, owners[order][edges]]), np.concatenate([scores, sums])
        if len(scores) > count:
            # Only what reaches the last place can stay; ties are settled by id.
            near = scores >= np.partition(scores, -count)[-count]
            best, scores = best[near], scores[near]
        order = np.lexsort((ids[best], -scores))[:count]
        best, scores = best[order], scores[order]
        at = end
    return best[scores > 0], scores[scores > 0]


def rankings(batches: Iterator[pa.RecordBatch], items: list[Item], weights: np.ndarray, count: int) -> Iterator[pa.RecordBatch]:
    """``item``, ``doc_id`` and ``score``: each item's best documents of every segment."""

    def ranked(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, norms = (np.concatenate([part.column(i).to_numpy() for part in parts]) for i in (0, 1))
        sizes = np.concatenate([np.diff(part.column(2).offsets.to_numpy()) for part in parts])
        terms, times = (np.concatenate([part.column(i).flatten().to_numpy() for part in parts]) for i in (2, 3))
        segment = build_segment(norms, np.repeat(np.arange(len(ids)), sizes), terms, times, weights)
        found = [best_of(segment, ids, item, len(weights), count) for item in items]
        number = np.repeat(np.arange(len(items)), [len(best) for best, _ in found])
        joined = [np.concatenate([np.zeros(0, np.int64), *column]) for column in (zip(*found) if found else ((), ()))]
        return pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids[joined[0]]), pa.array(joined[1])], ["item", "doc_id", "score"])

    parts, postings = [], 0
    for batch in batches:
        parts.append(batch)
        postings += len(batch.column(2).flatten())
        if postings >= SEGMENT_POSTINGS:
            yield ranked(parts)
            parts, postings = [], 0
    if parts:
        yield ranked(parts)


def search_items(documents: DataFrame, rows: list, item_type, count: int) -> DataFrame:
    """The ranking of these items: ``item_id``, ``rank``, ``doc_id`` and ``score``."""
    spark = documents.sparkSession
    hashes = [np.unique(words_of(row["text"]).hashes, return_counts=True) for row in rows]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(found for found, _ in hashes)]))
    items = [Item(np.searchsorted(terms, found), times) for found, times in hashes]
    ids = [row["item_id"] for row in rows]
    index = text_index(documents, terms)
    total = index.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("length"), F.lit(1)).alias("words")).first()
    weights = term_weights(index, len(terms), total["documents"])
    item_kind = to_arrow_type(item_type)

    def rank(batches):
        yield from rankings(batches, items, weights, count)

    def name(batches):
        for batch in batches:
            named = pa.array([ids[i] for i in batch.column(0).to_pylist()], item_kind)
            yield pa.RecordBatch.from_arrays([named, *batch.columns[1:]], ["item_id", "rank", "doc_id", "score"])

    norm = F.expr(f"{BASE} + ({SLOPE} * length * {total['documents']}L) div {total['words']}L").alias("norm")
    found = (
        index.select("doc_id", norm, "terms", "times")
        .repartitionByRange("norm", "doc_id")
        .sortWithinPartitions("norm")
        .mapInArrow(rank, "item bigint, doc_id bigint, score bigint")
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = staged(found, "search-rankings").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    kind = item_type.simpleString()
    return best.select("item", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score").mapInArrow(
        name, f"item_id {kind}, rank int, doc_id bigint, score bigint"
    )


def ranked_documents(
    documents: DataFrame,
    items: DataFrame,
    count: int = 20,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    item_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """The ``count`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Terms are runs of letters and digits, with A-Z lower-cased. A document
    without terms is not in the index; one that shares none with an item is not
    in its ranking. Of equal scores the smaller ``key``, an integer, comes
    first, and a null one last. Items without terms, or with a null text, have
    no rows. Rows that repeat an id are ranked each. An empty table on either
    side gives an empty result. Items above ``item_bytes`` are searched for in
    parts; weights come from all documents, so this changes no score.
    """
    asked = staged(items.select(F.col(item).alias("item_id"), F.col(item_text).alias("text")).filter("text is not null"), "search-items")
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(-(-total // item_bytes), 1)
    rows = documents.select(F.coalesce(F.col(key).cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    found = None
    for part in range(parts):
        chosen = asked.filter(F.pmod(F.xxhash64("text", "item_id"), F.lit(parts)) == part).collect()
        ranking = search_items(rows, chosen, asked.schema["item_id"].dataType, count)
        found = ranking if found is None else found.unionByName(ranking)
    return found.withColumnsRenamed({"item_id": item, "doc_id": key})
