"""Ranked search, copied passages and conversation repair against brute force on small made-up rows."""

import collections
import hashlib
import heapq
import math
import random
import re

import pytest

from steadyload.llm import reference_parsing
from steadyload.llm.conversation_repair import cheapest_edits, repair_conversations, transcript_digests
from steadyload.llm.lexical_search import ranked_documents
from steadyload.llm.reference_parsing import without_copied_passages

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CLASHING = "doc_id bigint, text string, rank int, score string, item string, kept string, factors string, part int"


def prose(count, seed, vocabulary=60):
    pick = random.Random(seed)
    return " ".join(f"w{min(pick.randrange(vocabulary), pick.randrange(vocabulary))}" for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    shared = prose(30, 1)
    return {
        1: None, 2: "", 3: " \t\n", 4: "Één W1 w2-w3", 5: prose(400, 2), 6: prose(40, 3) + " " + shared, 7: shared + "\n\n" + prose(50, 4),
        8: prose(12, 5), 9: prose(12, 5), 10: prose(13, 6), 11: prose(13, 6).replace(" ", "\x0b "), 12: "ha " * 300, 13: "ha " * 20,
        14: prose(4000, 7), 15: prose(400, 2), 16: prose(20, 8) + " " + prose(400, 2)[300:900] + " " + shared,
    } | {100 + n: prose(3 + n % 7, n % 40) for n in range(150)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, 1, "x", "y", "z", "f", 2) for i, text in texts.items()]
    return spark.createDataFrame(rows, CLASHING).repartition(3)


def rankings(texts, items, count):
    """Scores by the formula, over all documents."""
    terms = lambda text: collections.Counter(TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    held = {i: found for i, text in texts.items() if (found := terms(text))}
    total, holders = sum(sum(found.values()) for found in held.values()), collections.Counter(t for found in held.values() for t in found)
    rows = []
    for item, text in items.items():
        scores = []
        for i, found in held.items():
            m = 75 + 25 * sum(found.values()) * len(held) // total
            weigh = lambda t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1)))
            score = sum(n * weigh(t) * (10**9 * found[t] // (1000 * found[t] + 12 * m)) for t, n in terms(text).items() if t in found)
            scores += [(-score, i)] if score > 0 else []
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(heapq.nsmallest(count, scores), 1)]
    return sorted(rows)


def test_ranked_search(spark, documents, texts):
    items = {0: prose(40, 2), 1: "w1 W1 w1 w59", 2: "ÉÉN één", 3: "unheard of", 4: "", 5: None, 6: prose(12, 5)}
    asked = spark.createDataFrame(list(items.items()), "item_id int, text string")
    expected = rankings(texts, items, 20)
    assert sorted(map(tuple, ranked_documents(documents, asked).collect())) == expected
    assert sorted(map(tuple, ranked_documents(documents, asked, item_bytes=100).collect())) == expected
    assert ranked_documents(documents.filter("false"), asked).count() == 0
    assert ranked_documents(documents, asked.filter("false")).count() == 0


def test_equal_scores_rank_by_id_with_a_missing_one_last(spark):
    rows = spark.createDataFrame([(None, "a b"), (7, "a c"), (5, "a d"), (5, "a e"), (9, "z")], "doc_id bigint, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert [(r.rank, r.doc_id) for r in ranked_documents(rows, items).orderBy("rank").collect()] == [(1, 5), (2, 5), (3, 7), (4, None)]


def kept_words(texts):
    """Word count and remaining words of each text, from all windows of earlier ones."""
    seen, expected = set(), {}
    for i in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        windows = [tuple(words[at : at + 13]) for at in range(len(words) - 12)]
        gone = {at + j for at, window in enumerate(windows) if window in seen for j in range(13)}
        seen.update(windows)
        expected[i] = (len(words), " ".join(word for at, word in enumerate(words) if at not in gone))
    return expected


@pytest.mark.parametrize("block", [reference_parsing.BLOCK_WINDOWS, 40])
def test_copied_passages(documents, texts, monkeypatch, block):
    monkeypatch.setattr(reference_parsing, "BLOCK_WINDOWS", block)
    found = without_copied_passages(documents).collect()
    assert {r.doc_id: (r.n_words, r.kept) for r in found} == kept_words(texts)
    words = {i: (text or "").split() for i, text in texts.items()}
    for row in found:
        for factor in row.factors or ():
            here, there = words[row.doc_id], words[factor.source]
            assert factor.source < row.doc_id
            assert here[factor.start : factor.start + factor.words] == there[factor.source_start : factor.source_start + factor.words]


def test_copied_passages_with_missing_and_repeated_ids(spark, documents):
    text = prose(20, 9)
    rows = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text + " w1")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 99, r.kept) for r in without_copied_passages(rows).collect()) == [(3, text), (3, text + " w1"), (99, ""), (99, "")]
    assert without_copied_passages(documents.filter("false")).count() == 0


def cheapest_by_listing(letters):
    """Cost and edits by trying lists of edits in order of cost, then alphabet."""
    following = {0: (2, {"s": 1, "u": 2}), 1: (2, {"u": 2}), 2: (3, {"a": 3}), 3: (2, {"u": 2})}
    heap, done = [(0, "", 0, 0)], set()
    while heap:
        cost, edits, used, last = heapq.heappop(heap)
        if used == len(letters) and last in (0, 3):
            return cost, edits
        if (used, last) in done:
            continue
        done.add((used, last))
        then, kept = following[last]
        heapq.heappush(heap, (cost + 2, edits + "I", used, then))
        if used < len(letters):
            letter, extra = letters[used].lower(), int(letters[used].isupper())
            heapq.heappush(heap, (cost + 3, edits + "D", used + 1, last))
            if letter != "x":
                heapq.heappush(heap, (cost + 2 + extra, edits + "R", used + 1, then))
            if letter in kept:
                heapq.heappush(heap, (cost + extra, edits + "K", used + 1, kept[letter]))


def test_cheapest_edits():
    pick = random.Random(3)
    for _ in range(3000):
        letters = "".join(pick.choice("suuaaoSUAOx") for _ in range(pick.randrange(10)))
        assert cheapest_edits(letters) == cheapest_by_listing(letters)


def test_conversation_repair(spark):
    # Made-up turns with every kind of fault.
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 5, "assistant", "No question?"), (2, 7, "user", "Cut o"), (2, 7, "user", "Cut o"), (2, None, "user", " \n"),
        (3, 1, None, None), (4, 1, "tool", "Output."), (4, 2, "assistant", "Fine."), (None, 1, "user", "Lost id."),
    ]
    rows = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id int, turn int, role string, text string, audit string, place int")
    report, repaired = repair_conversations(rows)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 1, 1, 1, 1, *cheapest_by_listing("xaUx")),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 1, 2, "RK"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    texts = {}
    for r in repaired.collect():
        texts.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert texts[4] == [(1, "user", "Output."), (2, "assistant", "Fine.")]
    assert texts[None] == [(1, "user", "Lost id."), (2, "assistant", "")]
    assert 3 not in texts
    digests = {r.conv_id: r.sha256 for r in transcript_digests(repaired).collect()}
    assert digests[None] == hashlib.sha256(b"user:Lost id.\nassistant:").hexdigest() and set(digests) == set(texts)
    empty = repair_conversations(rows.filter("false"))
    assert [part.count() for part in empty] == [0, 0]
