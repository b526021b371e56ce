"""Each operator against brute force on small rows made up for the tests, odd ones among them."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from steadyload.llm import chat, repeated_text
from steadyload.llm.decontamination import find_leaks
from steadyload.llm.exact_dedup import exact_duplicates
from steadyload.llm.licenses import TEMPLATES, license_scan
from steadyload.llm.mixing import mix_sources, mixed_documents
from steadyload.llm.quality import quality_scores
from steadyload.llm.repeated_text import without_repeats
from steadyload.llm.sharding import with_shards
from steadyload.llm.similarity import document_sets, similar_groups
from steadyload.llm.toxicity import toxicity_scores

SCHEMA = "doc_id bigint, text string, source string, score string, size string, shard string"
FILTER_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def words(count, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    long = words(900, 1)
    edited = long.split()
    edited[100] = "changed"
    shared = words(40, 2)
    return {
        1: long, 2: " ".join(edited), 3: long.replace(" ", "\t "), 4: None, 5: "", 6: " \n", 7: "one two", 8: "One  two",
        9: words(30, 3) + " " + shared + " " + words(30, 4), 10: words(50, 5) + " " + shared, 11: "ha " * 200, 12: "ä" * 90 + words(60, 6),
        13: long, 14: words(3000, 7),
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, [None, "a", "b"][i % 3], "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.filter("false")


def test_exact_duplicates(documents, nothing, texts):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    for row in exact_duplicates(documents, bucket_entries=4).collect():
        same = [i for i, t in normal.items() if t == normal[row.doc_id]]
        digest = hashlib.sha256(normal[row.doc_id].encode()).hexdigest()
        assert tuple(row) == (row.doc_id, min(same), len(same), row.doc_id == min(same), digest)
    assert exact_duplicates(nothing).count() == 0


def test_exact_duplicates_keep_one_of_repeated_rows(documents):
    twice = documents.filter("doc_id = 1").union(documents.filter("doc_id = 1"))
    assert sorted(r.kept for r in exact_duplicates(twice).collect()) == [False, True]


def test_similar_groups(documents, nothing, texts):
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    sets = {}
    for i, text in texts.items():
        found = FILTER_WORDS.findall(fold(text))
        sets[i] = {tuple(found[j : j + 5]) for j in range(len(found) - 4)} if len(found) > 4 else {tuple(found)} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.permutations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    assert {tuple(r) for r in similar_groups(documents).collect()} == {(i, len(s), root[i]) for i, s in sets.items()}
    assert similar_groups(nothing).count() == 0


def test_adjacent_copies_that_fill_a_page_each(spark):
    long = words(200, 13)
    rows = spark.createDataFrame([(i, long) for i in range(5)], "doc_id bigint, text string").coalesce(1)
    found = document_sets(rows, page_shingles=100).collect()
    assert sorted((r.doc_id, r.n_shingles, r.open) for r in found) == [(i, 196, True) for i in range(5)]


def first_occurrences(texts):
    """Each text's bytes without the 100-byte strings that start earlier."""
    seen, expected = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            piece = data[at : at + 100]
            if piece in seen:
                gone.update(range(at, at + 100))
            seen.add(piece)
        expected[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    return expected


def test_without_repeats(documents, nothing, texts):
    found = {r.doc_id: bytes(r.kept) for r in without_repeats(documents).collect()}
    assert found == first_occurrences(texts)
    assert without_repeats(nothing).count() == 0


def test_without_repeats_over_many_pages(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "PAGE_ENTRIES", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    # Neighbours begin alike, and copies of both follow on other pages.
    first = [f"{words(20, 300 + n // 2)} {words(20, 400 + n)}" for n in range(80)]
    texts = dict(enumerate(first + first[::3] + first[::2]))
    rows = session.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartitionByRange(4, "doc_id")
    found = {r.doc_id: bytes(r.kept) for r in without_repeats(rows).collect()}
    assert found == first_occurrences(texts)


def test_mix_reaches_targets_and_repeats_rows(spark, nothing):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("w "), F.repeat(F.lit("w "), (F.col("id") % 40).cast("int"))).alias("text"),
        F.when(F.col("id") % 3 == 0, None).otherwise(F.when(F.col("id") % 50 == 1, "small").otherwise("big")).alias("source"),
    )
    mixed = mix_sources(rows)
    per_source = mixed.groupBy("target").agg(F.sum("taken").alias("taken"), F.max("source_size").alias("size")).collect()
    assert len(per_source) == 3
    for row in per_source:
        assert abs(row["taken"] - row["target"]) <= 40 and row["target"] <= 3 * row["size"] + 1e-6
    assert abs(sum(r["target"] for r in per_source) - sum(r["size"] for r in per_source)) < 1e-6
    assert mixed_documents(rows).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(nothing).count() == 0


def test_shards_are_gapless_and_grow_into_the_new_one(documents, spark, nothing):
    rows = spark.range(5000).select(F.when(F.col("id") > 3, F.col("id")).alias("doc_id"), F.lit("old").alias("slot"))
    placed = with_shards(rows, "doc_id", [1.0, 1.0, 2.0])
    shards = placed.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    assert all(r["n"] == r["slots"] == r["last"] + 1 for r in shards)
    assert 2200 < max(r["n"] for r in shards) < 2800
    grown = with_shards(rows, "doc_id", [1.0, 1.0, 2.0, 1.0]).select("doc_id", F.col("shard").alias("grown"))
    moved = placed.join(grown, "doc_id").filter("shard <> grown")
    assert moved.count() > 0 and moved.filter("grown <> 3").count() == 0
    assert with_shards(nothing, "doc_id", [1.0]).count() == 0


def test_escaping_is_reversible_and_hides_control_strings(spark):
    pieces = ["\\", "<", "|", "[", "/", "s>", "INST]"]
    every = [("".join(p),) for n in range(5) for p in itertools.product(pieces, repeat=n)]
    rows = spark.createDataFrame(every, "t string").withColumn("e", chat.escaped(F.col("t")))
    assert rows.filter(chat.unescaped(F.col("e")) != F.col("t")).count() == 0
    assert rows.filter(r"e rlike '<\\|' or e rlike '</?s>' or e rlike '\\[/?INST\\]'").count() == 0


def test_chat_examples_read_back(spark):
    # Made-up turns, with missing parts and a closing user turn.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>\n"), (1, 2, "user", None), (1, 3, "assistant", "b\\"), (1, 4, None, "end"), (None, 0, "user", "x")]
    examples = chat.reply_examples(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    assert examples.filter("reply is not null").count() == 2
    row = chat.read_back(examples).filter("conv_id = 1").first()
    whole = "".join(f"{role or ''}\n{text or ''}\n" for conv, _, role, text in turns if conv == 1)
    assert row.n_turns == 5 and row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256("<|im_end|>\nb\\".encode()).hexdigest()


def test_leaks_are_found_inside_long_texts_only_when_whole(spark, documents, nothing):
    items = [(n, f"{words(25, 100 + n)}. {words(6, 200 + n)}.") for n in range(30)] + [(98, ""), (99, None)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    planted = [(1, words(500, 8) + " " + items[3][1].upper().replace(" ", ",  ") + " " + words(500, 9)), (2, items[4][1][:60]), (3, None)]
    docs = spark.createDataFrame(planted, "doc_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()] == [(1, 3)]
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark, index_bytes=2000).collect()] == [(1, 3)]
    assert find_leaks(nothing, benchmark).count() == 0


def test_license_notices(spark, documents):
    notices = [(100, words(20, 10) + "\nReleased under the MIT License.\n" + words(5, 11)), (101, "A license to drive is needed here.")]
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(notices, "doc_id bigint, text string"))
    found = {r.doc_id: r.license for r in license_scan(rows).collect()}
    assert found.pop(100) == "MIT" and set(found.values()) == {None}


def test_license_notices_in_running_text(spark, documents):
    notices = [(family, template) for family, group in TEMPLATES.items() for template in group]
    lines = [(100 + n, f"{words(100, 500 + n)} {template} {words(100, 600 + n)}") for n, (_, template) in enumerate(notices)]
    both = f"{words(80, 14)} Released under the MIT License. {words(40, 15)} Licensed under the Apache License, Version 2.0. {words(80, 16)}"
    rows = documents.select("doc_id", "text").union(spark.createDataFrame([*lines, (99, both)], "doc_id bigint, text string"))
    found = {r.doc_id: (r.licenses, r.notices) for r in license_scan(rows).collect()}
    assert found.pop(99) == (["Apache-2.0", "MIT"], 2)
    assert [found.pop(100 + n) for n in range(len(notices))] == [([family], 1) for family, _ in notices]
    assert set(map(str, found.values())) == {"([], 0)"}


@pytest.mark.parametrize("score, label, folds", [(toxicity_scores, "toxic", 5), (quality_scores, "quality", 3)])
def test_held_out_accuracy(spark, data_root, score, label, folds):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0
    scored = score(docs, labels, ~held).join(labels.filter(held), "doc_id").toPandas()
    assert ((scored["score"] >= 0.5) == scored[label]).mean() > 0.95
    assert scored["score"].between(0, 1).all()


def test_scores_without_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    assert toxicity_scores(documents, none, F.lit(True)).filter("score = 0").count() == documents.count()
    assert quality_scores(documents, none, F.lit(True)).filter("score = 0.5").count() == documents.count()


def test_quality_statistics_cover_documents_outside_the_training_sample(spark):
    # Made-up texts: a third are sentences, the others shouted lists.
    good = lambda n: ". ".join(words(9, 9000 + 3 * n + part).capitalize() for part in range(3)) + "."
    rows = [(n, good(n) if n % 3 == 0 else " | ".join(words(12, n).upper().split())) for n in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("quality"))
    scored = quality_scores(docs, labels, F.col("doc_id") % 2 == 0, limit=100).collect()
    assert 400 < sum(row.score >= 0.5 for row in scored) < 600
    assert sum((row.score >= 0.5) == (row.doc_id % 3 == 0) for row in scored) > 1400
