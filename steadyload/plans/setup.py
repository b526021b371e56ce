"""Table setup jobs and the batch-shaping steps every load starts with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steadyload.operators.tables import create_if_absent, drop_table, ensure_schema, ensure_table
from steadyload.operators.writes import append, stage
from steadyload.plans.common import LEDGER_COLUMNS, feed, ledger, load_time
from steadyload.plans.loads import day_batch
from steadyload.sources.feed import read_order_feed
from steadyload.sources.tables import table_path
from steadyload.workspace import new_folder, new_table_name

# The target table as declared: ledger columns, partitioned by order_date (stored last).
TARGET_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
        T.StructField("order_date", T.StringType()),
    ]
)


def create_target(spark: SparkSession, schema_name: str, table: str, location: str) -> bool:
    """Create the namespace and the empty target table if absent; returns True if created."""
    ensure_schema(spark, schema_name, new_folder(spark, "namespace"))
    return ensure_table(spark, f"{schema_name}.{table}", TARGET_SCHEMA, ["order_date"], location)


def create_target_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, fill from the ledger, create again (a no-op), then re-create the
    table over its existing files after a drop: the rows are all still there."""
    schema_name = new_table_name("orders_ns")
    location = new_folder(spark, "create-target")
    create_target(spark, schema_name, "orders", location)
    name = f"{schema_name}.orders"
    append(ledger(spark, data_dir), name)
    create_target(spark, schema_name, "orders", location)
    drop_table(spark, name)
    create_target(spark, schema_name, "orders", location)
    return spark.table(name)


def create_if_absent_load(spark: SparkSession, data_dir: str, first: str = "2024-02-15", second: str = "2024-02-16") -> DataFrame:
    """Create a table from the first batch; the second call finds it and writes nothing."""
    name = new_table_name("create_if_absent")
    location = new_folder(spark, "create-if-absent")
    feed_df = feed(spark, data_dir)
    create_if_absent(day_batch(feed_df, first), name, location=location)
    create_if_absent(day_batch(feed_df, second), name, location=location)
    return spark.table(name)


def drop_target_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a target from the ledger, drop it, and drop it again without error.

    One row: the rows the table held, whether it existed before and after
    the first drop, and whether the second drop raised nothing.
    """
    name = new_table_name("drop_target")
    create_if_absent(ledger(spark, data_dir), name, location=new_folder(spark, "drop-target"))
    held = spark.table(name).count()
    existed = spark.catalog.tableExists(name)
    drop_table(spark, name)
    gone = not spark.catalog.tableExists(name)
    drop_table(spark, name)
    return spark.createDataFrame(
        [(name, held, existed, gone, True)],
        "table string, rows bigint, existed_before boolean, dropped boolean, second_drop_ok boolean",
    )


STAMPED_COLUMNS = [c for c in LEDGER_COLUMNS if c not in ("order_date", "_loaded_at")] + ["order_date", "_loaded_at"]


def stamp(batch: DataFrame, load_date: str) -> DataFrame:
    """Tag every row with the run's load date as ``order_date`` and one load time."""
    return batch.withColumn("order_date", F.lit(load_date)).withColumn("_loaded_at", load_time()).select(*STAMPED_COLUMNS)


def stamp_load_columns(spark: SparkSession, data_dir: str, load_date: str = "2024-02-15") -> DataFrame:
    """One extract day stamped with its load date and the time of the write."""
    return stage(stamp(day_batch(feed(spark, data_dir), load_date), load_date), "stamped-batch")


def union_batches(spark: SparkSession, data_dir: str, first: str = "2024-02-14", second: str = "2024-02-15") -> DataFrame:
    """Two extract days as one batch, by position, every row kept."""
    feed_df = feed(spark, data_dir)
    return day_batch(feed_df, first).union(day_batch(feed_df, second))


UNION_BATCHES_SQL = """
SELECT * FROM order_feed WHERE load_date = '2024-02-14'
UNION ALL
SELECT * FROM order_feed WHERE load_date = '2024-02-15'
"""


def read_order_feed_job(spark: SparkSession, data_dir: str, load_date: str | None = None) -> DataFrame:
    """Feed files read under the declared schema; a missing or mistyped column fails."""
    return read_order_feed(spark, table_path(data_dir, "order_feed"), load_date)


READ_ORDER_FEED_SQL = "SELECT * FROM order_feed"
