"""Daily merges against a range backfill, and the jobs that create, stamp and drop a target."""

import pytest
from pyspark.sql import functions as F

from steadyload.plans import loads, revenue, setup
from steadyload.plans.common import LEDGER_COLUMNS


@pytest.fixture
def two_days(spark, sf001, tmp_path):
    """A data folder with two extract days, made up for the test; o1 comes on both, its newest version last."""
    feed = spark.read.parquet(f"{sf001}/order_feed.parquet")
    ledger = spark.read.parquet(f"{sf001}/order_ledger.parquet")
    made = [
        ("o1", "c1", "Desk Lamp", 1, "new", "2024-01-10", "2024-01-10 08:00:00", "2024-01-10", 1),
        ("o2", "c2", "desk lamp", 2, "new", "2024-01-10", "2024-01-10 09:00:00", "2024-01-10", 1),
        ("o1", "c1", "Desk Lamp", 3, "paid", "2024-01-10", "2024-01-11 08:00:00", "2024-01-11", 2),
    ]
    names = ["order_id", "customer_id", "product", "qty", "status", "order_date", "updated_at", "load_date", "run_id"]
    rows = spark.createDataFrame(made, names).withColumn("unit_price", F.lit(10))
    rows.select(*[F.col(f.name).cast(f.dataType) for f in feed.schema]).write.parquet(f"{tmp_path}/order_feed.parquet")
    ledger.limit(0).write.parquet(f"{tmp_path}/order_ledger.parquet")
    return str(tmp_path)


def test_product_revenue_joins_spellings_of_a_name(spark, two_days):
    row = revenue.product_revenue(spark, two_days).first()
    assert (row.orders, row.units, float(row.revenue)) == (2, 5, 50.0)


def test_target_keeps_its_rows_when_created_again(spark, sf001):
    held = spark.read.parquet(f"{sf001}/order_ledger.parquet").select(*LEDGER_COLUMNS)
    again = setup.create_target_table(spark, sf001).select(*LEDGER_COLUMNS)
    assert again.count() == held.count()
    assert again.groupBy("order_date").count().exceptAll(held.groupBy("order_date").count()).isEmpty()


def test_create_if_absent_keeps_the_first_batch(spark, two_days):
    kept = setup.create_if_absent_load(spark, two_days, "2024-01-10", "2024-01-11")
    assert sorted((r.order_id, r.load_date) for r in kept.collect()) == [("o1", "2024-01-10"), ("o2", "2024-01-10")]


def test_dropped_target_is_gone(spark, sf001):
    row = setup.drop_target_table(spark, sf001).first()
    assert row.rows > 0 and row.existed_before and row.dropped and row.second_drop_ok
    assert not spark.catalog.tableExists(row.table)


def test_stamp_tags_every_row_with_the_day_and_one_time(spark, two_days):
    rows = setup.stamp_load_columns(spark, two_days, "2024-01-11").collect()
    assert [(r.order_id, r.order_date) for r in rows] == [("o1", "2024-01-11")]
    assert len({r._loaded_at for r in rows} - {None}) == 1


def test_backfill_report_counts_every_calendar_day(spark, two_days):
    report = {str(r.day): (r.batch_rows, r.target_rows, r.updated_keys) for r in loads.backfill_day_report(spark, two_days, "2024-01-10", "2024-01-12").collect()}
    assert report == {"2024-01-10": (2, 2, 0), "2024-01-11": (1, 0, 0), "2024-01-12": (0, 0, 0)}
