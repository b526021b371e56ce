"""The order feed: raw daily extracts under a declared schema.

A feed row is one delivered version of an order. Values are kept exactly as
delivered - no trimming, case change or date parsing - because the loads
and checks downstream decide what a dirty value means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steadyload.sources.tables import table_path

# The declared columns of the order feed, in delivery order.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("load_date", T.StringType()),
        T.StructField("run_id", T.LongType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Columns of the order target table (the ledger), in table order.
LEDGER_COLUMNS = [
    "order_id",
    "customer_id",
    "product",
    "qty",
    "unit_price",
    "status",
    "order_date",
    "updated_at",
    "_loaded_at",
]

# Business columns an order version carries besides its key.
ORDER_VALUE_COLUMNS = ["customer_id", "product", "qty", "unit_price", "status", "order_date"]

_WIDENINGS = {
    T.LongType(): (T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType()),
    T.TimestampNTZType(): (T.TimestampNTZType(), T.TimestampType()),
}


class FeedSchemaError(ValueError):
    """The stored feed lacks a declared column or stores one with another type."""


def conform(df: DataFrame, schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """Project ``df`` onto ``schema``: check every column, drop extras.

    Integer columns may be stored narrower and timestamps with a zone; both
    widen without loss. Anything else that differs is an error, raised before
    any row is read.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
            continue
        allowed = _WIDENINGS.get(field.dataType, (field.dataType,))
        if stored[field.name] not in allowed:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise FeedSchemaError("; ".join(problems))
    return df.select(
        *[
            F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_order_feed(spark: SparkSession, path: str, load_date: str | None = None) -> DataFrame:
    """Read feed files at ``path`` under the declared schema.

    ``load_date`` keeps one extract day; the equality reaches the Parquet
    scan as a pushed filter (or a partition filter on a ``load_date=``
    folder layout). Copies are kept.
    """
    df = conform(spark.read.parquet(path))
    if load_date is not None:
        df = df.filter(F.col("load_date") == F.lit(load_date))
    return df


def read_feed_table(spark: SparkSession, data_dir: str, load_date: str | None = None) -> DataFrame:
    """``read_order_feed`` over the ``order_feed`` table of a data folder."""
    return read_order_feed(spark, table_path(data_dir, "order_feed"), load_date)
