"""Steps whose share of work per task must not grow with the tables."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steadyload.llm.similarity import Page, shingle_sets
from steadyload.operators import ensure_table, replace_table, writes
from steadyload.plans import common
from steadyload.workspace import new_folder, new_table_name


def test_more_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 50, raising=False)
    # Made-up versions of 500 orders, two each.
    rows = spark.range(1000).select((F.col("id") % 500).cast("string").alias("order_id"), F.col("id").alias("version"))
    latest = common.latest_per_key(rows, "order_id", ["version"]).withColumn("task", F.spark_partition_id())
    found = latest.collect()
    assert sorted(r["version"] for r in found) == list(range(500, 1000))
    assert len({r["task"] for r in found}) == 20


def test_replacing_a_partitioned_table_writes_the_new_rows_once(spark, monkeypatch):
    table = new_table_name("replaced")
    ensure_table(spark, table, T.StructType().add("id", "long").add("day", "string"), ["day"], new_folder(spark, "replaced"))
    replace_table(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id bigint, day string"), table)
    # A copy beside the table would need a folder of its own.
    monkeypatch.setattr(writes, "new_folder", lambda *_: pytest.fail("the rows were written to another folder"))
    replace_table(spark.table(table).filter("day = 'b'").withColumn("id", F.col("id") + 10), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(12, "b")]


def test_splitting_texts_into_shingles_needs_little_memory():
    # Made-up words.
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(400)) for i in range(1000)])
    tracemalloc.start()
    try:
        assert sum(1 for _ in shingle_sets(texts)) == 1000
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()


def test_shingles_are_exchanged_in_few_bytes():
    page, numbers = Page(), np.random.default_rng(1)
    for key in range(200):
        # Made-up shingle hashes.
        page.add(key, np.unique(numbers.integers(0, 1 << 63, 500, dtype=np.uint64)))
    assert sum(len(body) for _, bucket, body in page.rows(0, 0, 16) if bucket < 16) < 5 * page.count
