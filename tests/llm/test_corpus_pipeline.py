"""Every stage of the corpus pipeline on odd rows, and the operators without the library on the workers."""

import os
import subprocess
import sys

import pytest

import corpus_pipeline
from steadyload.llm.decontamination import find_leaks

from tests.llm.test_corpus_operators import words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, dropped string, copy int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A small data folder of made-up texts, labels and benchmark items."""
    path = str(tmp_path_factory.mktemp("corpus"))
    long, item = words(300, 1), words(40, 2)
    texts = [(1, long), (2, long + " more"), (None, long), (None, words(80, 3)), (None, words(80, 4) + " " + item), (7, item), (8, None), (9, ""), (9, words(60, 5)), (9, words(60, 5))]
    rows = [(i, text, "en", [None, "a", "b"][n % 3], 1, "x", 2) for n, (i, text) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, item), (1, None)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def kept(docs):
    return sorted((r.doc_id or 99, len(r.text or "")) for r in docs.collect())


def test_near_copies_go_by_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert left.columns == docs.columns
    # Row 2 and one row without an id copy row 1, and the last row copies the one before.
    ids = [i for i, _ in kept(left)]
    assert (ids.count(1), ids.count(2), ids.count(9), ids.count(99)) == (1, 0, 2, 2)


def test_leaks_go_by_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.drop_leaked_benchmarks(spark, docs, folder)
    assert len(kept(docs)) - len(kept(left)) == 2 and left.filter("doc_id is null").count() == 2


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, folder, name, stage):
    empty = spark.read.parquet(f"{folder}/documents.parquet").filter("false")
    assert stage(spark, empty, folder).count() == 0


def test_the_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "shard", "slot"} <= set(found.columns) and found.filter("doc_id in (2, 7)").count() == 0


def test_parts_of_a_benchmark_change_no_score(spark):
    items = spark.createDataFrame([(n, f"{words(25, 100 + n)}. {words(6, 200 + n % 5)}.") for n in range(30)], "item_id int, text string")
    docs = items.selectExpr("item_id as doc_id", "concat('before ', text, ' after') as text")
    scores = lambda **parts: sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in find_leaks(docs, items, **parts).collect())
    assert scores() == scores(index_bytes=1000) and len(scores()) >= 30


SCRIPT = """
import sys
sys.path[:0] = {paths!r}
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
import corpus_pipeline
from steadyload.llm import jobs
for job in (jobs.benchmark_leaks, jobs.document_licenses, jobs.benchmark_search, jobs.copied_passages, corpus_pipeline.run):
    job(spark, {folder!r}).count()
"""


def test_workers_need_no_copy_of_the_library(folder, tmp_path):
    root = os.path.dirname(os.path.abspath(corpus_pipeline.__file__))
    script = tmp_path / "job.py"
    script.write_text(SCRIPT.format(paths=[root], folder=folder))
    surroundings = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=surroundings, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
