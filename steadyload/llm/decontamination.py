"""Finding benchmark items in training text with a BM25 index and block-max WAND.

The items are the indexed side and every passage of every document is a query.
An item's BM25 scores are divided by what the item scores against itself, so
one threshold fits all items. Passages overlap so far that any item lies whole
in at least one.

Most passages end at a bound: an item's common words can give at most half of
the threshold, so its other, telling words must give the rest. Their lists are
short and are summed for a block of texts at once. Passages in which some item
gets that far go through block-max WAND, and items it retrieves are confirmed
by the word runs of their question and of their answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyload.llm.arrays import Block, Words, fold_case, shingles, split_words, text_blocks
from steadyload.llm.staging import staged

K1, B = 1.2, 0.75
#: Postings per block of an inverted list.
POSTINGS_BLOCK = 64
#: Share of its own score that an item must reach in a passage.
THRESHOLD = 0.5
#: Share of an item's word runs that must occur in the passage, for question and answer.
LEAST_OVERLAP = 0.6
RUN = 3
#: Items whose texts have at most about this many bytes are indexed and sent to the tasks at a time.
INDEX_BYTES = 32 << 20


class Postings(NamedTuple):
    """An inverted list: item numbers, their impacts, and the largest impact of each block and of all."""

    items: list[int]
    impacts: list[float]
    block_max: list[float]
    most: float


class Index(NamedTuple):
    """The items' terms and lists; telling terms' lists again as flat arrays, from ``first`` per term.

    ``needed`` is what an item's telling words must give to reach the threshold.
    """

    terms: np.ndarray
    postings: list[Postings]
    first: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    needed: np.ndarray
    parts: list[list[tuple[int, np.ndarray]]]
    passage_words: int


def plain_words(block: Block) -> Words:
    """Words as runs of letters and digits, in lower case."""
    codes = np.arange(256)
    letters = (codes > 127) | np.isin(codes, np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", np.uint8))
    return split_words(block, fold_case(), ~letters)


def words_of(text: str) -> Words:
    return plain_words(next(text_blocks(pa.array([text]), 1 << 40)))


def question_and_answer(text: str) -> tuple[str, str]:
    """The item's last sentence is its answer; a single sentence is both."""
    sentences = [s for s in re.split(r"(?<=[.?!:\n])\s+", text.strip()) if re.search(r"\w", s)]
    return (" ".join(sentences[:-1]), sentences[-1]) if len(sentences) > 1 else (text, text)


def runs_of(words: Words) -> tuple[int, np.ndarray]:
    """The length of the runs compared, shorter for a text of one or two words, and the distinct runs."""
    size = int(min(RUN, max(len(words.hashes), 1)))
    return size, np.unique(shingles(words, size)[0])


class Statistics(NamedTuple):
    """Number, mean and greatest length of all items, and the number of items with each word."""

    items: int
    mean: float
    longest: int
    holders: dict[int, int]


def item_words(items: DataFrame) -> DataFrame:
    """``part``, ``length`` and distinct ``words`` (hashes) of every item."""

    def split(batches):
        for batch in batches:
            found = [words_of(text).hashes for text in batch.column(1).to_pylist()]
            distinct = [np.unique(hashes).view(np.int64) for hashes in found]
            columns = [batch.column(0), pa.array([len(hashes) for hashes in found], pa.int64()), pa.array(distinct, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "length", "words"])

    return staged(items.select("part", "text").mapInArrow(split, "part bigint, length bigint, words array<bigint>"), "item-words")


def statistics(words: DataFrame, part: int) -> Statistics:
    """Figures of all items, with the words of one part only, as that part is indexed alone."""
    whole = words.agg(F.count(F.lit(1)).alias("items"), F.avg("length").alias("mean"), F.max("length").alias("longest")).first()
    each = words.select("part", F.explode("words").alias("word"))
    holders = each.groupBy("word").agg(F.count(F.lit(1)).alias("items"), F.max((F.col("part") == part).cast("int")).alias("here"))
    held = {row["word"] & 0xFFFFFFFFFFFFFFFF: row["items"] for row in holders.filter("here = 1").collect()}
    return Statistics(whole["items"], max(whole["mean"] or 1, 1), whole["longest"] or 0, held)


def build_index(texts: list[str], known: Statistics) -> Index:
    """The inverted index of these items, impacts relative to each item's own score."""
    words = [words_of(text) for text in texts]
    lengths = np.array([len(w.hashes) for w in words], float)
    counts = [np.unique(w.hashes, return_counts=True) for w in words]
    lists: dict[int, list[tuple[int, float]]] = defaultdict(list)
    for item, (terms, times) in enumerate(counts):
        frequency = np.array([known.holders[t] for t in terms.tolist()], float)
        rarity = np.log(1 + (known.items - frequency + 0.5) / (frequency + 0.5))
        impact = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[item] / known.mean))
        for term, value in zip(terms.tolist(), (impact / max(impact.sum(), 1e-9)).tolist()):
            lists[term].append((item, value))
    terms = np.array(sorted(lists), np.uint64)
    postings = []
    for term in terms.tolist():
        items, impacts = map(list, zip(*lists[term]))
        blocks = [max(impacts[i : i + POSTINGS_BLOCK]) for i in range(0, len(impacts), POSTINGS_BLOCK)]
        postings.append(Postings(items, impacts, blocks, max(impacts)))
    telling = np.ones(len(postings), bool)
    spent = np.zeros(len(texts))
    for number in sorted(range(len(postings)), key=lambda i: -len(postings[i].items)):
        items, impacts = postings[number].items, postings[number].impacts
        if (spent[items] + impacts <= THRESHOLD / 2).all():
            spent[items] += impacts
            telling[number] = False
    kept = [p if t else Postings([], [], [], 0.0) for p, t in zip(postings, telling)]
    first = np.concatenate([[0], np.cumsum([len(p.items) for p in kept])]).astype(np.int64)
    items = np.array([item for p in kept for item in p.items], np.int64)
    impacts = np.array([impact for p in kept for impact in p.impacts], float)
    parts = [[runs_of(words_of(part)) for part in question_and_answer(text)] for text in texts]
    return Index(terms, postings, first, items, impacts, THRESHOLD - spent, parts, 2 * max(known.longest, 32))


def block_max_wand(lists: list[Postings], threshold: float) -> list[tuple[int, float]]:
    """Every item whose impacts over the lists reach the threshold, with the sum."""
    found, cursors = [], [[postings.items[0], 0, postings] for postings in lists]

    def move(cursor: list, item: int) -> None:
        cursor[1] = bisect_left(cursor[2].items, item, cursor[1])
        cursor[0] = cursor[2].items[cursor[1]] if cursor[1] < len(cursor[2].items) else None

    while cursors:
        cursors.sort(key=lambda cursor: cursor[0])
        bound, pivot = 0.0, None
        for place, cursor in enumerate(cursors):
            bound += cursor[2].most
            if bound >= threshold:
                pivot = place
                break
        if pivot is None:
            break
        item = cursors[pivot][0]
        while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
            pivot += 1
        upto = cursors[: pivot + 1]
        bound, block_end = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else None
        for cursor in upto:
            place = bisect_left(cursor[2].items, item, cursor[1])
            if place < len(cursor[2].items):
                block = place // POSTINGS_BLOCK
                bound += cursor[2].block_max[block]
                last = cursor[2].items[min((block + 1) * POSTINGS_BLOCK, len(cursor[2].items)) - 1] + 1
                block_end = last if block_end is None else min(block_end, last)
        if bound < threshold:
            for cursor in upto:
                move(cursor, max(block_end or item + 1, item + 1))
        else:
            score = 0.0
            for cursor in upto:
                move(cursor, item)
                if cursor[0] == item:
                    score += cursor[2].impacts[cursor[1]]
                    move(cursor, item + 1)
            if score >= threshold:
                found.append((item, score))
        cursors = [cursor for cursor in cursors if cursor[0] is not None]
    return found


def promising(place: np.ndarray, known: np.ndarray, first: np.ndarray, index: Index) -> list[tuple[int, int, int]]:
    """Text, first and last word of the passages in which an item's telling words reach their share.

    Passages start every half passage, so a word lies in up to two of them. A
    word that a passage repeats counts once.
    """
    half = index.passage_words // 2
    at = np.flatnonzero(known & (index.first[place + 1] > index.first[place]))
    begin, many = index.first[place[at]], index.first[place[at] + 1] - index.first[place[at]]
    posting = np.repeat(begin - np.cumsum(many) + many, many) + np.arange(many.sum())
    at = np.repeat(at, many)
    text = np.searchsorted(first, at, "right") - 1
    number = (at - first[text]) // half
    passage = text + first[text] // half + number
    passage = np.concatenate([passage, passage - 1])
    text, number = np.concatenate([text, text]), np.concatenate([number, number - 1])
    pair = passage * len(index.parts) + np.tile(index.items[posting], 2)
    term = np.tile(place[at], 2)
    valid = np.flatnonzero(number >= 0)
    _, once = np.unique(pair[valid] * len(index.terms) + term[valid], return_index=True)
    order = valid[once]
    edges = np.flatnonzero(np.diff(pair[order], prepend=-1))
    if not len(edges):
        return []
    sums = np.add.reduceat(np.tile(index.impacts[posting], 2)[order], edges)
    reached = order[edges]
    chosen = reached[sums >= index.needed[pair[reached] % len(index.parts)] - 1e-9]
    spans = {(int(text[i]), int(first[text[i]] + number[i] * half)) for i in chosen}
    return [(row, start, min(start + 2 * half, int(first[row + 1]))) for row, start in sorted(spans)]


def leaks_in(block: Block, index: Index) -> dict[tuple[int, int], tuple[float, float, float]]:
    """Score, question and answer overlap of each item found, by row and item number."""
    words = plain_words(block)
    found: dict[tuple[int, int], tuple[float, float, float]] = {}
    if not len(words.hashes) or not len(index.terms):
        return found
    place = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
    known = index.terms[place] == words.hashes
    for text, start, end in promising(place, known, words.first, index):
        query = np.unique(place[start:end][known[start:end]]).tolist()
        hits = block_max_wand([index.postings[term] for term in query], THRESHOLD)
        if not hits:
            continue
        passage = Words(words.hashes[start:end], None, None, np.array([0, end - start]))
        runs = {size: shingles(passage, size)[0] for size in range(1, RUN + 1)}
        for item, score in hits:
            question, answer = (float(np.isin(part, runs[size]).mean()) for size, part in index.parts[item])
            key = (block.row + text, item)
            if min(question, answer) >= LEAST_OVERLAP and (score, question, answer) > found.get(key, (0.0,)):
                found[key] = (score, question, answer)
    return found


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``question_overlap``, ``answer_overlap`` of every item found in a document.

    Items without words, and null texts on either side, match nothing. A
    benchmark above ``index_bytes`` is searched in parts, one index after the
    other; word frequencies and lengths are those of all items, so the parts
    change no score. Documents that repeat an id are reported each.
    """
    items = benchmark.select(F.col(item).alias("item_id"), F.col(item_text).alias("text")).filter("text rlike '[^ ]'")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(-(-total // index_bytes), 1)
    items = staged(items.withColumn("part", F.pmod(F.xxhash64("text", "item_id"), F.lit(parts))), "items")
    words, found = item_words(items), None
    for part in range(parts):
        rows = items.filter(F.col("part") == part).collect()
        index = build_index([row["text"] for row in rows], statistics(words, part))
        texts = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
        leaks = search(texts, index, [row["item_id"] for row in rows], items.schema["item_id"].dataType)
        found = leaks if found is None else found.unionByName(leaks)
    return found.withColumnsRenamed({"doc_id": key, "item_id": item})


def search(documents: DataFrame, index: Index, ids: list, item_type) -> DataFrame:
    """Leaks of the indexed items, from one pass over the documents."""

    def find(batches):
        for batch in batches:
            found = {}
            for block in text_blocks(batch.column(1)):
                found |= leaks_in(block, index)
            rows = pa.array([row for row, _ in found], pa.int64())
            values = list(zip(*found.values())) or [(), (), ()]
            columns = [batch.column(0).take(rows), pa.array([ids[i] for _, i in found], item_kind)]
            columns += [pa.array(column, pa.float64()) for column in values]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    from pyspark.sql.pandas.types import to_arrow_type

    item_kind = to_arrow_type(item_type)
    key_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(
        find,
        f"doc_id {key_type}, item_id {item_type.simpleString()}, score double, question_overlap double, answer_overlap double",
    )
