"""Pieces the jobs share: reading tables, the order target, load times."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steadyload.functions.columns import blank, real_date
from steadyload.operators.tables import ensure_table
from steadyload.operators.writes import append, stage
from steadyload.sources.feed import FEED_COLUMNS, LEDGER_COLUMNS, read_feed_table
from steadyload.sources.tables import read_table
from steadyload.workspace import new_folder, new_table_name

__all__ = [
    "FEED_COLUMNS",
    "LEDGER_COLUMNS",
    "ORDER_TARGET_SCHEMA",
    "dealt_by_key",
    "feed",
    "ledger",
    "latest_per_key",
    "load_time",
    "new_order_target",
    "order_target_rows",
    "quarantine",
    "read_table",
    "with_order_day",
]

# The order target as stored: the ledger columns plus ``order_day``, the
# partition column. ``order_day`` is the parsed ``order_date`` (null when the
# text is not a yyyy-MM-dd date), so dirty date text never becomes a folder
# name and is kept exactly as delivered in ``order_date``.
ORDER_TARGET_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
        T.StructField("order_day", T.DateType()),
    ]
)


def feed(spark: SparkSession, data_dir: str, load_date: str | None = None) -> DataFrame:
    return read_feed_table(spark, data_dir, load_date)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_ledger").select(*LEDGER_COLUMNS)


def load_time() -> Column:
    """The time of one write, fixed on the Spark driver.

    A literal rather than ``current_timestamp()``: every row of the write
    and every recomputation of it sees the same value.
    """
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def with_order_day(df: DataFrame) -> DataFrame:
    return df.withColumn("order_day", real_date("order_date"))


def new_order_target(spark: SparkSession, start: DataFrame | None, purpose: str) -> str:
    """A fresh order target table partitioned by ``order_day``, holding ``start``."""
    name = new_table_name(purpose)
    ensure_table(spark, name, ORDER_TARGET_SCHEMA, ["order_day"], new_folder(spark, purpose))
    if start is not None:
        append(with_order_day(start.select(*LEDGER_COLUMNS)), name)
    return name


def order_target_rows(spark: SparkSession, table: str) -> DataFrame:
    """An order target's rows in ledger columns (the layout column dropped)."""
    return spark.table(table).select(*LEDGER_COLUMNS)


#: Rows that one task gets to sort when rows are dealt out by key.
TASK_ROWS = 1_000_000


def dealt_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned by ``keys``, with about :data:`TASK_ROWS` rows or fewer in a partition.

    More rows make more partitions, so what a task sorts stays the same size.
    The session's number of shuffle partitions is the least.
    """
    parts = math.ceil(df.count() / TASK_ROWS)
    if parts <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)
    return df.repartition(parts, *keys)


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (nulls lowest), then the
    row greatest on all its columns in order, nulls first.

    Rows are dealt out by key before they are compared, so a task sorts its
    share of the keys and not a whole input split, and each row crosses the
    network once. No group is ever collected whole.
    """
    columns = df.columns
    # Rows that tie on key and ``order`` can only differ in the other columns.
    others = [c for c in columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in [*order, *others]])).alias("__best")
    picked = dealt_by_key(df, key).groupBy(key).agg(best, *extra_aggs)
    extras = [c for c in picked.columns if c not in (key, "__best")]
    return picked.select(*[F.col(c if c == key else f"__best.{c}").alias(c) for c in columns], *extras)


def keyed_rows(df: DataFrame, key: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """Split into rows with a usable key and rows with a null or blank one."""
    bad = blank(key)
    return df.filter(~bad), df.filter(bad)


def quarantine(df: DataFrame, purpose: str) -> DataFrame:
    """Write rejected rows to their own folder on shared storage; returns them."""
    return stage(df, f"quarantine-{purpose}")
