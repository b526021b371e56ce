"""Merges on every table layout, streams over several files, and checks with awkward values."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from steadyload.operators.merge import source, upsert
from steadyload.operators.sequence import balanced_row_number
from steadyload.operators.tables import ensure_table
from steadyload.operators.writes import append, replace_table
from steadyload.plans import loads
from steadyload.streaming import jobs as streaming
from steadyload.workspace import new_folder, new_table_name
from tests.comparing import compare, duck


@pytest.mark.parametrize("parts", [[], ["day"], ["region", "day"]])
def test_merge_moves_and_deletes_the_last_row_of_a_partition(spark, parts):
    schema = T.StructType().add("id", "string").add("v", "integer").add("region", "string").add("day", "string")
    table = new_table_name("layout")
    ensure_table(spark, table, schema, parts, new_folder(spark, "layout"))
    append(spark.createDataFrame([("a", 1, "x", "d1"), ("b", 1, "x", "d2"), ("c", 1, "y", "d3")], schema), table)
    batch = spark.createDataFrame([("a", 2, "y", "d3", False), ("b", 0, "x", "d2", True)], "id string, v int, region string, day string, gone boolean")
    report = upsert(batch, table, ["id"], update={c: source(c) for c in ("v", "region", "day")}, delete_when=F.col("gone"))
    assert (report.updated, report.deleted) == (1, 1)
    assert sorted(map(tuple, spark.table(table).select("id", "v", "region", "day").collect())) == [("a", 2, "y", "d3"), ("c", 1, "y", "d3")]


def test_row_numbers_have_no_gap_with_a_payload(spark):
    rows = spark.range(300_000).select("id", (F.col("id") % 3).alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    numbered = balanced_row_number(rows, ["g"], ["id"], slices=6)
    found = numbered.groupBy("g").agg(F.countDistinct("seq").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high")).collect()
    assert [(r["n"], r["low"], r["high"]) for r in found] == [(100_000, 1, 100_000)] * 3


def test_daily_job_creates_its_schema(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/order_feed.parquet")
    schema = new_table_name("sales")
    first = loads.daily_job(spark, feed, "2024-02-15", schema=schema)
    again = loads.daily_job(spark, feed, "2024-02-15", schema=schema)
    assert first.day_rows == again.day_rows > 0


@pytest.fixture
def several_files(spark, sf001):
    """A data folder whose feed and run log lie in three files each, the run log's first without failures."""
    folder = new_folder(spark, "several-files")
    feed = spark.read.parquet(f"{sf001}/order_feed.parquet")
    log = spark.read.parquet(f"{sf001}/job_runs.parquet")
    feed.repartition(3, "order_id").write.parquet(f"{folder}/order_feed.parquet")
    log.filter("outcome = 'SUCCESS'").coalesce(1).write.parquet(f"{folder}/job_runs.parquet")
    log.filter("outcome is null or outcome <> 'SUCCESS'").repartition(2).write.mode("append").parquet(f"{folder}/job_runs.parquet")
    return folder


@pytest.mark.parametrize("job", [streaming.streaming_feed_upsert, streaming.streaming_failure_alerts])
def test_streams_do_not_depend_on_the_number_of_files(spark, sf001, several_files, job):
    rows = lambda folder: sorted(map(str, job(spark, folder).collect()))
    assert rows(several_files) == rows(sf001)


@pytest.mark.parametrize("job", [streaming.streaming_feed_upsert, streaming.streaming_version_dedupe, streaming.streaming_day_counts, streaming.streaming_failure_alerts])
def test_streams_do_not_depend_on_the_batches(spark, sf001, job):
    folder = new_folder(spark, "ordered-files")
    for name in ("order_feed", "job_runs"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        order = ["load_date", "run_id"] if name == "order_feed" else ["started_at", "run_id"]
        rows.repartitionByRange(3, *order).write.parquet(f"{folder}/{name}.parquet")
    rows = lambda **batches: sorted(map(str, job(spark, folder, **batches).collect()))
    assert rows(files_per_batch=1) == rows()


def test_a_backlog_of_files_is_merged_once(spark, several_files, monkeypatch):
    merge, merges = streaming.upsert, []
    monkeypatch.setattr(streaming, "upsert", lambda *args, **named: merges.append(merge(*args, **named)))
    streaming.streaming_feed_upsert(spark, several_files)
    assert len(merges) == 1


def test_versions_show_their_first_arrival_in_any_order_of_files(spark, sf001, several_files):
    assert compare(streaming.streaming_version_dedupe(spark, several_files), duck(sf001), streaming.STREAMING_VERSION_DEDUPE_SQL) == []


@pytest.mark.parametrize("parts", [[], ["day"], ["region", "day"]])
def test_merge_of_new_keys_only(spark, parts):
    schema = T.StructType().add("id", "string").add("v", "integer").add("region", "string").add("day", "string")
    table = new_table_name("new_keys")
    ensure_table(spark, table, schema, parts, new_folder(spark, "new-keys"))
    for rows in ([("a", 1, "x", "d1")], [("b", 1, "x", "d1"), ("c", 1, "y", None)]):
        report = upsert(spark.createDataFrame(rows, schema), table, ["id"], update={"v": source("v")})
        assert (report.updated, report.inserted) == (0, len(rows))
    assert sorted(r.id for r in spark.table(table).collect()) == ["a", "b", "c"]


@pytest.mark.parametrize("parts", [[], ["day"]])
def test_merge_keeps_rows_before_and_after(spark, parts):
    schema = T.StructType().add("id", "string").add("v", "integer").add("day", "string")
    table = new_table_name("changes")
    ensure_table(spark, table, schema, parts, new_folder(spark, "changes"))
    append(spark.createDataFrame([("a", 1, "d1"), ("a", 2, "d2"), ("b", 1, "d1"), ("z", 1, "d1")], schema), table)
    batch = spark.createDataFrame([("a", 7, "d3", False), ("b", 0, "d1", True), ("c", 5, "d1", False)], "id string, v int, day string, gone boolean")
    report = upsert(batch, table, ["id"], update={c: source(c) for c in ("v", "day")}, delete_when=F.col("gone"), keep_changes=True)
    found = {(r.action, r.before and tuple(r.before), r.after and tuple(r.after)) for r in report.changes.collect()}
    assert found == {
        ("updated", ("a", 1, "d1"), ("a", 7, "d3")), ("updated", ("a", 2, "d2"), ("a", 7, "d3")),
        ("deleted", ("b", 1, "d1"), None), ("inserted", None, ("c", 5, "d1")),
    }
    assert sorted(map(tuple, spark.table(table).select("id", "v").collect())) == [("a", 7), ("a", 7), ("c", 5), ("z", 1)]


def test_a_failed_replacement_leaves_the_old_rows(spark):
    table = new_table_name("replaced")
    ensure_table(spark, table, T.StructType().add("id", "long"), (), new_folder(spark, "replaced"))
    replace_table(spark.range(5), table)
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        replace_table(broken, table)
    assert spark.table(table).count() == 5
    replace_table(spark.range(7), table)
    assert spark.table(table).count() == 7
