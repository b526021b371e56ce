"""Jobs over the raw order feed: current state, copies, lateness, history.

The feed holds every delivered version of every order, with re-sent days,
exact copies and late rows. These jobs reduce it to what a load should
converge to and measure how far the raw deliveries are from that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steadyload.functions.columns import greatest_row, normalized_upper
from steadyload.operators.writes import stage
from steadyload.plans.common import FEED_COLUMNS, dealt_by_key, feed, latest_per_key
from steadyload.plans.sql import CURRENT_VERSIONS, FEED_COLS, desc_all


def current_versions(feed_df: DataFrame, counts: bool = False) -> DataFrame:
    """One row per non-null order id: its newest version.

    Greatest ``updated_at`` (nulls lowest), then ``load_date``, then
    ``run_id``, then the greatest row. With ``counts``, adds ``versions``
    (distinct non-null ``updated_at``) and ``deliveries`` (rows).

    With counts, rows are hash-partitioned once on the order id; the
    per-version and per-order aggregations then both run inside that
    partitioning, so the feed crosses the network once.
    """
    keyed = feed_df.filter(F.col("order_id").isNotNull())
    if not counts:
        return latest_per_key(keyed, "order_id", ["updated_at", "load_date", "run_id"])
    ranking = F.struct(
        F.col("updated_at").alias("k0"),
        F.col("load_date").alias("k1"),
        F.col("run_id").alias("k2"),
        greatest_row(*FEED_COLUMNS).alias("row"),
    )
    per_version = dealt_by_key(keyed, "order_id").groupBy("order_id", "updated_at").agg(
        F.max(ranking).alias("best"), F.count(F.lit(1)).alias("n")
    )
    per_order = per_version.groupBy("order_id").agg(
        F.max("best").alias("best"),
        F.count("updated_at").alias("versions"),
        F.sum("n").cast("bigint").alias("deliveries"),
    )
    return per_order.select(*[F.col(f"best.row.{c}").alias(c) for c in FEED_COLUMNS], "versions", "deliveries")


def current_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state every load should converge to: newest version per order."""
    return current_versions(feed(spark, data_dir), counts=True)


CURRENT_ORDER_STATE_SQL = f"""
WITH cur AS ({CURRENT_VERSIONS}),
counts AS (
  SELECT order_id, count(DISTINCT updated_at) AS versions, count(*) AS deliveries
  FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT cur.*, counts.versions, counts.deliveries FROM cur JOIN counts USING (order_id)
"""


def dedupe_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct feed row with the number of copies delivered."""
    return feed(spark, data_dir).groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


DEDUPE_EXACT_COPIES_SQL = f"SELECT {FEED_COLS}, count(*) AS copies FROM order_feed GROUP BY ALL"


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and orders per extract day and days of delay, for late rows."""
    rows = feed(spark, data_dir).filter(F.col("updated_at").isNotNull())
    late = rows.withColumn(
        "days_late", F.datediff(F.col("load_date").cast("date"), F.to_date("updated_at")).cast("int")
    ).filter(F.col("days_late") != 0)
    return late.groupBy("load_date", "days_late").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders")
    )


LATE_ARRIVALS_SQL = """
SELECT load_date, days_late, count(*) AS rows, count(DISTINCT order_id) AS orders FROM (
  SELECT load_date, order_id,
    CAST(date_diff('day', CAST(updated_at AS DATE), CAST(load_date AS DATE)) AS INTEGER) AS days_late
  FROM order_feed WHERE updated_at IS NOT NULL
) WHERE days_late <> 0 GROUP BY load_date, days_late
"""


def stale_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows older than a version of the same order delivered on an earlier day.

    The newest ``updated_at`` seen before each extract day is a running max
    over per-(order, day) maxima, so the window sorts one row per order and
    day rather than every delivery.
    """
    rows = feed(spark, data_dir).filter(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
    per_day = rows.groupBy("order_id", "load_date").agg(F.max("updated_at").alias("day_max"))
    earlier = Window.partitionBy("order_id").orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_day.withColumn("newest_before", F.max("day_max").over(earlier)).select(
        "order_id", "load_date", "newest_before"
    )
    return (
        rows.select("order_id", "load_date", "updated_at", "status")
        .distinct()
        .join(seen, ["order_id", "load_date"])
        .filter(F.col("updated_at") < F.col("newest_before"))
    )


STALE_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT order_id, load_date, updated_at, status FROM order_feed
           WHERE order_id IS NOT NULL AND updated_at IS NOT NULL),
nb AS (
  SELECT r.order_id, r.load_date, r.updated_at, r.status,
    (SELECT max(f.updated_at) FROM order_feed f WHERE f.order_id = r.order_id
       AND f.updated_at IS NOT NULL AND f.load_date < r.load_date) AS newest_before
  FROM r
)
SELECT * FROM nb WHERE updated_at < newest_before
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How orders move between statuses from one version to the next."""
    rows = (
        feed(spark, data_dir)
        .filter(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull() & F.col("status").isNotNull())
        .select("order_id", "updated_at", normalized_upper("status").alias("status"))
        .distinct()
    )
    ordered = Window.partitionBy("order_id").orderBy("updated_at", "status")
    steps = rows.withColumn("from_status", F.lag("status").over(ordered)).filter(
        F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status"))
    )
    return steps.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT order_id, updated_at, upper(trim(status)) AS status FROM order_feed
           WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND status IS NOT NULL),
s AS (SELECT order_id, status, lag(status) OVER (PARTITION BY order_id ORDER BY updated_at, status) AS from_status FROM v)
SELECT from_status, status AS to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM s WHERE from_status IS NOT NULL AND from_status <> status GROUP BY ALL
"""


HISTORY_COLUMNS = ["order_id", "valid_from", "valid_to", "is_current", "customer_id", "product", "qty", "unit_price", "status", "order_date"]


def status_history(feed_df: DataFrame) -> DataFrame:
    """One row per order version with its validity interval."""
    rows = feed_df.filter(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
    ranking = F.struct(F.col("load_date"), F.col("run_id"), greatest_row(*FEED_COLUMNS).alias("row"))
    versions = rows.groupBy("order_id", "updated_at").agg(F.max(ranking).alias("__best"))
    following = Window.partitionBy("order_id").orderBy("updated_at")
    return versions.select(
        "order_id",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(following).alias("valid_to"),
        *[F.col(f"__best.row.{c}").alias(c) for c in ["customer_id", "product", "qty", "unit_price", "status", "order_date"]],
    ).withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order version history table and return it.

    Rebuilt whole from the feed, so rerunning with the same feed writes the
    same rows.
    """
    return stage(status_history(feed(spark, data_dir)), "order-status-history")


ORDER_STATUS_HISTORY_SQL = f"""
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, updated_at ORDER BY load_date DESC NULLS LAST,
      run_id DESC NULLS LAST, {desc_all(FEED_COLS)}) AS rn
    FROM order_feed WHERE order_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1
)
SELECT order_id, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to,
  lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) IS NULL AS is_current,
  customer_id, product, qty, unit_price, status, order_date
FROM v
"""
