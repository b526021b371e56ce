"""Checks and repairs on the order target (the ledger).

The ledger is what earlier append-style loads left: days loaded twice,
exact copies, missing and orphaned orders, stale statuses and a few days of
wrong prices. These jobs measure that damage and repair it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyload.functions.columns import amount, greatest_row, normalized_upper
from steadyload.operators import checks
from steadyload.operators.writes import replace_table, stage
from steadyload.plans.common import LEDGER_COLUMNS, feed, latest_per_key, ledger, new_order_target, order_target_rows, quarantine, with_order_day
from steadyload.plans.feed import current_versions
from steadyload.plans.sql import CURRENT_VERSIONS, LEDGER_COLS, desc_all


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, revenue and distinct orders of the whole target."""
    return checks.totals(ledger(spark, data_dir), amount(), key="order_id")


TABLE_TOTALS_SQL = """
SELECT count(*) AS row_count, sum(qty * unit_price) AS revenue, count(DISTINCT order_id) AS distinct_orders
FROM order_ledger
"""


def day_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct orders and revenue per order date of the target."""
    return checks.partition_counts(ledger(spark, data_dir), ["order_date"], amount(), key="order_id")


DAY_ROW_COUNTS_SQL = """
SELECT order_date, count(*) AS rows, count(DISTINCT order_id) AS orders, sum(qty * unit_price) AS revenue
FROM order_ledger GROUP BY order_date
"""


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each order was loaded and how far copies inflate the total."""
    return checks.duplicate_audit(ledger(spark, data_dir), ["order_id"], amount())


DUPLICATE_AUDIT_SQL = """
WITH k AS (SELECT order_id, count(*) AS copies, sum(qty * unit_price) AS amount, min(qty * unit_price) AS smallest
           FROM order_ledger GROUP BY order_id)
SELECT sum(copies)::BIGINT AS total_rows, count(*) AS distinct_keys, (sum(copies) - count(*))::BIGINT AS surplus_rows,
  count(*) FILTER (WHERE copies > 1) AS repeated_keys, max(copies) AS max_copies,
  sum(amount) AS total_amount, sum(smallest) AS once_amount
FROM k
"""


def duplicate_keys_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids stored more than once, with how their copies differ."""
    rows = ledger(spark, data_dir).filter(F.col("order_id").isNotNull())
    business = [c for c in LEDGER_COLUMNS if c != "_loaded_at"]
    whole = rows.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    values = whole.groupBy(*business).agg(F.sum("n").alias("n"))
    per_key_rows = whole.groupBy("order_id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("_loaded_at").alias("distinct_loads"),
        F.min("_loaded_at").alias("first_loaded"),
        F.max("_loaded_at").alias("last_loaded"),
    )
    per_key_values = values.groupBy("order_id").agg(F.count(F.lit(1)).alias("distinct_values"))
    return (
        per_key_rows.filter(F.col("copies") > 1)
        .join(per_key_values, "order_id")
        .select(
            "order_id",
            F.col("copies").cast("bigint"),
            (F.col("copies") - F.col("distinct_rows")).cast("bigint").alias("exact_copies"),
            "distinct_loads",
            (F.col("distinct_values") > 1).alias("values_differ"),
            "first_loaded",
            "last_loaded",
        )
    )


DUPLICATE_KEYS_LISTING_SQL = """
WITH r AS (SELECT * FROM order_ledger WHERE order_id IS NOT NULL),
k AS (SELECT order_id, count(*) AS copies, count(DISTINCT _loaded_at) AS distinct_loads,
        min(_loaded_at) AS first_loaded, max(_loaded_at) AS last_loaded FROM r GROUP BY order_id HAVING count(*) > 1),
d AS (SELECT order_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM r) GROUP BY order_id),
v AS (SELECT order_id, count(*) AS distinct_values FROM (
        SELECT DISTINCT order_id, customer_id, product, qty, unit_price, status, order_date, updated_at FROM r)
      GROUP BY order_id)
SELECT k.order_id, k.copies, k.copies - d.distinct_rows AS exact_copies, k.distinct_loads,
  v.distinct_values > 1 AS values_differ, k.first_loaded, k.last_loaded
FROM k JOIN d USING (order_id) JOIN v USING (order_id)
"""


def revenue_inflation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date, revenue with copies against revenue counting each order once."""
    rows = ledger(spark, data_dir).withColumn("amount", amount())
    per_key = rows.groupBy("order_date", "order_id").agg(
        F.sum("amount").alias("naive"), F.min("amount").alias("once")
    )
    per_day = per_key.groupBy("order_date").agg(
        F.coalesce(F.sum("naive"), F.lit(0.0)).alias("naive"),
        F.coalesce(F.sum("once"), F.lit(0.0)).alias("once"),
    )
    return per_day.select(
        "order_date",
        "naive",
        "once",
        (F.col("naive") - F.col("once")).alias("inflation"),
        F.when(F.col("once") != 0, F.col("naive") / F.col("once")).alias("ratio"),
    )


REVENUE_INFLATION_BY_DAY_SQL = """
WITH k AS (SELECT order_date, order_id, sum(qty * unit_price) AS naive, min(qty * unit_price) AS once
           FROM order_ledger GROUP BY order_date, order_id),
d AS (SELECT order_date, coalesce(sum(naive), 0.0) AS naive, coalesce(sum(once), 0.0) AS once FROM k GROUP BY order_date)
SELECT order_date, naive, once, naive - once AS inflation, CASE WHEN once <> 0 THEN naive / once END AS ratio FROM d
"""


def ledger_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target orders the feed does not contain at all."""
    known = feed(spark, data_dir).select("order_id").filter(F.col("order_id").isNotNull())
    return (
        ledger(spark, data_dir)
        .filter(F.col("order_id").isNotNull())
        .join(known, "order_id", "left_anti")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("order_date").alias("order_date"),
            F.max("_loaded_at").alias("last_loaded"),
        )
    )


LEDGER_ORPHANS_SQL = """
SELECT order_id, count(*) AS rows, min(order_date) AS order_date, max(_loaded_at) AS last_loaded
FROM order_ledger l
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_feed f WHERE f.order_id = l.order_id)
GROUP BY order_id
"""


def ledger_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows whose unit price is at least ten times off the current feed price."""
    source_price = current_versions(feed(spark, data_dir)).select(
        "order_id", F.col("unit_price").alias("feed_price")
    )
    stored = ledger(spark, data_dir).select(
        "order_id", "order_date", F.col("unit_price").alias("ledger_price")
    ).distinct()
    both = stored.join(source_price, "order_id").filter(
        (F.col("ledger_price") > 0) & (F.col("feed_price") > 0)
    )
    big = F.greatest("ledger_price", "feed_price")
    small = F.least("ledger_price", "feed_price")
    return both.filter(big >= small * 10).select(
        "order_id",
        "order_date",
        "ledger_price",
        "feed_price",
        (F.col("ledger_price") / F.col("feed_price")).alias("factor"),
    )


LEDGER_PRICE_OUTLIERS_SQL = f"""
WITH cur AS ({CURRENT_VERSIONS}),
l AS (SELECT DISTINCT order_id, order_date, unit_price AS ledger_price FROM order_ledger)
SELECT l.order_id, l.order_date, l.ledger_price, cur.unit_price AS feed_price, l.ledger_price / cur.unit_price AS factor
FROM l JOIN cur USING (order_id)
WHERE l.ledger_price > 0 AND cur.unit_price > 0
  AND greatest(l.ledger_price, cur.unit_price) >= 10 * least(l.ledger_price, cur.unit_price)
"""


def _reconcile(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    joined = fresh.withColumn("__f", F.lit(True)).join(stored.withColumn("__t", F.lit(True)), "order_id", "full_outer")
    day = F.when(F.col("__f"), F.col("feed_date")).otherwise(F.col("ledger_date"))
    in_both = F.col("__f") & F.col("__t")
    differs = in_both & ~normalized_upper("feed_status").eqNullSafe(normalized_upper("ledger_status"))
    return joined.groupBy(day.alias("order_date")).agg(
        F.count_if(in_both).alias("in_both"),
        F.count_if(F.col("__t") & F.col("__f").isNull()).alias("only_target"),
        F.count_if(F.col("__f") & F.col("__t").isNull()).alias("only_feed"),
        F.count_if(differs).alias("status_differs"),
    )


def reconcile_target_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date: orders in both, only in the target, only in the feed,
    and orders in both whose status differs."""
    fresh = current_versions(feed(spark, data_dir)).select(
        "order_id", F.col("order_date").alias("feed_date"), F.col("status").alias("feed_status")
    )
    stored = latest_per_key(
        ledger(spark, data_dir).filter(F.col("order_id").isNotNull()),
        "order_id",
        ["_loaded_at", "updated_at"],
        [F.min("order_date").alias("ledger_date")],
    ).select("order_id", F.col("status").alias("ledger_status"), "ledger_date")
    return _reconcile(fresh, stored)


RECONCILE_TARGET_TO_FEED_SQL = f"""
WITH cur AS ({CURRENT_VERSIONS}),
f AS (SELECT order_id, order_date AS feed_date, status AS feed_status FROM cur),
t AS (
  SELECT order_id, status AS ledger_status, ledger_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC NULLS LAST,
      updated_at DESC NULLS LAST, {desc_all(LEDGER_COLS)}) AS rn,
      min(order_date) OVER (PARTITION BY order_id) AS ledger_date
    FROM order_ledger WHERE order_id IS NOT NULL) WHERE rn = 1
),
j AS (SELECT f.order_id IS NOT NULL AS in_f, t.order_id IS NOT NULL AS in_t,
        CASE WHEN f.order_id IS NOT NULL THEN f.feed_date ELSE t.ledger_date END AS order_date,
        f.feed_status, t.ledger_status
      FROM f FULL OUTER JOIN t ON f.order_id = t.order_id)
SELECT order_date,
  count(*) FILTER (WHERE in_f AND in_t) AS in_both,
  count(*) FILTER (WHERE in_t AND NOT in_f) AS only_target,
  count(*) FILTER (WHERE in_f AND NOT in_t) AS only_feed,
  count(*) FILTER (WHERE in_f AND in_t AND upper(trim(feed_status)) IS DISTINCT FROM upper(trim(ledger_status))) AS status_differs
FROM j GROUP BY order_date
"""


def day_slice(spark: SparkSession, data_dir: str, order_date: str = "2024-01-15") -> DataFrame:
    """Every target row of one order date, copies kept."""
    return ledger(spark, data_dir).filter(F.col("order_date") == F.lit(order_date))


DAY_SLICE_SQL = "SELECT * FROM order_ledger WHERE order_date = '2024-01-15'"


def sorted_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole target in a stable order for display and diffs.

    A range-partitioned sort: Spark samples the sort keys, so a hot date is
    split across tasks by order id and load time.
    """
    return ledger(spark, data_dir).orderBy(
        *[F.col(c).asc_nulls_first() for c in ["order_date", "order_id", "_loaded_at", "updated_at"]]
    )


SORTED_LISTING_SQL = """
SELECT * FROM order_ledger
ORDER BY order_date ASC NULLS FIRST, order_id ASC NULLS FIRST, _loaded_at ASC NULLS FIRST, updated_at ASC NULLS FIRST
"""


def deduplicated(rows: DataFrame) -> DataFrame:
    """One row per order id: the most recently loaded copy."""
    return latest_per_key(rows, "order_id", ["_loaded_at", "updated_at"])


def dedupe_target_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a copy of the target with one row per order id.

    Rows without an order id go to quarantine. The new content is staged
    before the table is replaced, so a failure leaves the old table whole.
    """
    rows = ledger(spark, data_dir)
    table = new_order_target(spark, rows, "dedupe_target_rewrite")
    stored = order_target_rows(spark, table)
    quarantine(stored.filter(F.col("order_id").isNull()), "dedupe-null-key")
    replace_table(with_order_day(deduplicated(stored.filter(F.col("order_id").isNotNull()))), table)
    return order_target_rows(spark, table)


DEDUPE_TARGET_REWRITE_SQL = f"""
SELECT {LEDGER_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC NULLS LAST,
    updated_at DESC NULLS LAST, {desc_all(LEDGER_COLS)}) AS rn
  FROM order_ledger WHERE order_id IS NOT NULL) WHERE rn = 1
"""


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-insensitive fingerprint of the target's business columns."""
    business = [c for c in LEDGER_COLUMNS if c != "_loaded_at"]
    return checks.fingerprint(ledger(spark, data_dir), business)
