"""Revenue figures from current order versions, exact and approximate.

Counting each order once at its current version is the figure repeated
loads must not inflate. Grouping by customer meets the hot customer (one
holds a tenth of all rows); every aggregation here is partially aggregated
before its shuffle, so the hot group arrives as one partial row per task.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steadyload.functions.columns import amount, product_key, product_key_function, real_date
from steadyload.plans.common import feed
from steadyload.plans.feed import current_versions
from steadyload.plans.sql import CURRENT_VERSIONS


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_versions(feed(spark, data_dir))


def revenue_by_day_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per order date, each order once."""
    return _current(spark, data_dir).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("qty").alias("units"),
        F.sum(amount()).alias("revenue"),
    )


REVENUE_BY_DAY_ONCE_SQL = f"""
WITH cur AS ({CURRENT_VERSIONS})
SELECT order_date, count(*) AS orders, sum(qty)::BIGINT AS units, sum(qty * unit_price) AS revenue
FROM cur GROUP BY order_date
"""


def revenue_per_customer(current: DataFrame) -> DataFrame:
    day = real_date("order_date")
    return current.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("qty").alias("units"),
        F.sum(amount()).alias("revenue"),
        F.min(day).alias("first_order"),
        F.max(day).alias("last_order"),
    )


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, revenue and first and last order day per customer."""
    return revenue_per_customer(_current(spark, data_dir))


_REAL_DAY = """CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END"""

CUSTOMER_REVENUE_SQL = f"""
WITH cur AS ({CURRENT_VERSIONS})
SELECT customer_id, count(*) AS orders, sum(qty)::BIGINT AS units, sum(qty * unit_price) AS revenue,
  min({_REAL_DAY}) AS first_order, max({_REAL_DAY}) AS last_order
FROM cur GROUP BY customer_id
"""


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most revenue; a top-k report.

    Customers are aggregated first, then ranked in one global window over
    one row per customer.
    """
    per_customer = revenue_per_customer(_current(spark, data_dir)).filter(
        F.col("customer_id").isNotNull() & F.col("revenue").isNotNull()
    )
    ranked = per_customer.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("customer_id"))).cast("int")
    )
    return ranked.filter(F.col("rank") <= k).select("rank", "customer_id", "orders", "revenue")


TOP_CUSTOMERS_SQL = f"""
WITH cur AS ({CURRENT_VERSIONS}),
c AS (SELECT customer_id, count(*) AS orders, sum(qty * unit_price) AS revenue FROM cur
      WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum(qty * unit_price) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id ASC) AS INTEGER) AS rank, customer_id, orders, revenue
FROM c QUALIFY rank <= 10
"""


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per normalised product name.

    Current versions are first aggregated per raw product name inside the
    JVM; the name normalisation then runs once per distinct name, and a
    second aggregation merges names that normalise alike.
    """
    per_name = _current(spark, data_dir).groupBy("product").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("qty").alias("units"),
        F.sum(amount()).alias("revenue"),
    )
    return per_name.withColumn("product_key", product_key("product")).groupBy("product_key").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def approx_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct customers per extract day.

    ``approx_count_distinct`` keeps a fixed-size sketch per group and merges
    sketches across tasks, so memory does not grow with the customer count.
    A 1% relative standard deviation keeps estimates well inside 5%.
    """
    return feed(spark, data_dir).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_id", 0.01).alias("customers"),
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, p90 and p99 of order value per order date from current versions.

    ``percentile_approx`` merges bounded summaries across tasks; accuracy
    10000 bounds the rank error at 1/10000 of a group's size.
    """
    values = _current(spark, data_dir).withColumn("value", amount()).filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], 10000)
    return values.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "order_date",
        "orders",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def misra_gries_function():
    """A Misra-Gries reduction step as a plain function (shipped to workers by value).

    It keeps at most ``size`` counters; every estimate drops by at most the
    (size+1)-th largest count, which is at most total / (size + 1).
    """

    def reduce_counts(counts, size):
        if len(counts) <= size:
            return counts
        ordered = counts.sort_values(ascending=False)
        cut = ordered.iloc[size]
        kept = ordered.iloc[:size] - cut
        return kept[kept > 0]

    return reduce_counts


def approx_top_products(spark: SparkSession, data_dir: str, share: float = 0.0075, error: float = 0.00025) -> DataFrame:
    """Products holding a large share of feed rows, from mergeable summaries.

    Each task folds its rows into a Misra-Gries summary of normalised product
    names, with as many counters as the allowed ``error`` needs, and summaries
    are summed per name. An estimate undercounts by at most ``error`` of all
    rows and never overcounts, so with the defaults every product above 1% is
    kept and none below 0.75%.
    """
    named = feed(spark, data_dir).select("product").filter(F.col("product").isNotNull())
    n = named.count()

    key_text = product_key_function()
    reduce_counts = misra_gries_function()
    size = math.ceil(1 / error)

    def summarise(batches):
        import pandas as pd

        counts = pd.Series(dtype="int64")
        for batch in batches:
            raw = batch["product"].value_counts()
            keys = raw.groupby(raw.index.map(key_text)).sum()
            counts = reduce_counts(counts.add(keys, fill_value=0), size)
        yield pd.DataFrame({"product_key": counts.index.astype(str), "rows": counts.values.astype("int64")})

    summaries = named.mapInPandas(summarise, "product_key string, rows bigint")
    merged = summaries.groupBy("product_key").agg(F.sum("rows").cast("bigint").alias("rows"))
    return merged.filter(F.col("rows") >= F.lit(n * share))
