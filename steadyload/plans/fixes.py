"""Source corrections: reduce them to one per order and merge them in.

A fix is an upsert or a delete for one order. Only one fix per order can go
into a merge, so the newest wins; fixes with an unknown kind are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steadyload.functions.columns import amount, dated_key, normalized_upper, real_date
from steadyload.operators.merge import MergeReport, source, upsert
from steadyload.operators.sequence import balanced_row_number
from steadyload.operators.tables import ensure_table
from steadyload.operators.writes import insert_by_position
from steadyload.plans.common import feed, ledger, load_time, new_order_target, order_target_rows, quarantine, read_table, with_order_day
from steadyload.workspace import new_folder, new_table_name

FIX_VALUE_COLUMNS = ["customer_id", "product", "qty", "unit_price", "status", "order_date"]
KINDS = ["UPSERT", "DELETE"]


def fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_fixes").withColumn("change", normalized_upper("change"))


def winning_fixes(fix_rows: DataFrame) -> DataFrame:
    """One fix per order: greatest ``fixed_at``, then greatest ``fix_id``;
    ``superseded`` counts the order's other valid fixes."""
    valid = fix_rows.filter(F.col("change").isin(KINDS))
    ranking = F.struct("fixed_at", "fix_id", F.struct(*valid.columns).alias("row"))
    picked = valid.groupBy("order_id").agg(F.max(ranking).alias("__best"), F.count(F.lit(1)).alias("__n"))
    return picked.select(
        "order_id",
        *[F.col(f"__best.row.{c}").alias(c) for c in valid.columns if c != "order_id"],
        (F.col("__n") - 1).alias("superseded"),
    )


def latest_fix_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one correction per order a merge may apply."""
    return winning_fixes(fixes(spark, data_dir)).select(
        "order_id", "fix_id", "change", *FIX_VALUE_COLUMNS, "fixed_at", "superseded"
    )


LATEST_FIX_PER_ORDER_SQL = """
WITH v AS (SELECT *, upper(trim(change)) AS kind FROM order_fixes WHERE upper(trim(change)) IN ('UPSERT', 'DELETE'))
SELECT order_id, fix_id, kind AS change, customer_id, product, qty, unit_price, status, order_date, fixed_at,
  count(*) OVER (PARTITION BY order_id) - 1 AS superseded
FROM v QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fixed_at DESC, fix_id DESC) = 1
"""


def fix_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose corrections tie on the latest instant and disagree."""
    rows = fixes(spark, data_dir)
    latest = rows.groupBy("order_id").agg(F.max("fixed_at").alias("fixed_at"))
    tied = rows.join(latest, ["order_id", "fixed_at"])
    per_order = tied.groupBy("order_id", "fixed_at").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.array_sort(F.collect_list("fix_id")).alias("fix_ids"),
        F.count_distinct(F.struct("change", *FIX_VALUE_COLUMNS)).alias("variants"),
    )
    return per_order.filter((F.col("fixes") > 1) & (F.col("variants") > 1)).select(
        "order_id", "fixed_at", "fixes", "fix_ids"
    )


FIX_CONFLICTS_SQL = """
WITH f AS (SELECT *, upper(trim(change)) AS kind FROM order_fixes),
t AS (SELECT * FROM f QUALIFY fixed_at = max(fixed_at) OVER (PARTITION BY order_id))
SELECT order_id, fixed_at, count(*) AS fixes, list_sort(list(fix_id)) AS fix_ids
FROM t GROUP BY order_id, fixed_at
HAVING count(*) > 1 AND count(DISTINCT (kind, customer_id, product, qty, unit_price, status, order_date)) > 1
"""


def fixes_for_unknown_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixes naming orders neither the feed nor the target has seen, per date and kind."""
    known = (
        feed(spark, data_dir)
        .select("order_id")
        .union(ledger(spark, data_dir).select("order_id"))
        .filter(F.col("order_id").isNotNull())
    )
    unknown = fixes(spark, data_dir).join(known, "order_id", "left_anti")
    return unknown.groupBy("order_date", "change").agg(
        F.count(F.lit(1)).alias("fixes"), F.count_distinct("order_id").alias("orders")
    )


FIXES_FOR_UNKNOWN_ORDERS_SQL = """
SELECT order_date, upper(trim(change)) AS change, count(*) AS fixes, count(DISTINCT order_id) AS orders
FROM order_fixes x
WHERE NOT EXISTS (SELECT 1 FROM order_feed f WHERE f.order_id = x.order_id)
  AND NOT EXISTS (SELECT 1 FROM order_ledger l WHERE l.order_id = x.order_id)
GROUP BY ALL
"""


def apply_fixes(spark: SparkSession, fix_rows: DataFrame, table: str) -> MergeReport:
    """Merge corrections into an order target: upserts replace or add orders,
    deletes remove every copy. Fixes of an unknown kind go to quarantine."""
    quarantine(fix_rows.filter(~F.coalesce(F.col("change").isin(KINDS), F.lit(False))), "unknown-fix")
    batch = winning_fixes(fix_rows)
    stamp = load_time()
    update: dict[str, Column] = {c: source(c) for c in FIX_VALUE_COLUMNS}
    update["updated_at"] = source("fixed_at")
    update["_loaded_at"] = stamp
    return upsert(
        batch,
        table,
        ["order_id"],
        update=update,
        insert={"updated_at": source("fixed_at"), "_loaded_at": stamp},
        delete_when=F.col("change") == "DELETE",
        derive=with_order_day,
    )


def apply_order_fixes(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Merge the corrections into a copy of the ledger ``runs`` times."""
    table = new_order_target(spark, ledger(spark, data_dir), "apply_order_fixes")
    fix_rows = fixes(spark, data_dir)
    for _ in range(runs):
        apply_fixes(spark, fix_rows, table)
    return order_target_rows(spark, table)


def days_to_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dates that late rows or corrections made stale, for a backfill."""
    late = (
        feed(spark, data_dir)
        .filter(F.col("updated_at").isNotNull() & (F.col("load_date").cast("date") > F.to_date("updated_at")))
        .withColumn("order_day", real_date("order_date"))
        .filter(F.col("order_day").isNotNull())
        .groupBy("order_day")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.min(F.col("load_date").cast("date")).alias("first_late"))
    )
    fixed = (
        read_table(spark, data_dir, "order_fixes")
        .withColumn("order_day", real_date("order_date"))
        .filter(F.col("order_day").isNotNull())
        .groupBy("order_day")
        .agg(F.count(F.lit(1)).alias("fixes"), F.to_date(F.min("fixed_at")).alias("first_fix"))
    )
    both = late.join(fixed, "order_day", "full_outer")
    return both.select(
        F.col("order_day").alias("order_date"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce("fixes", F.lit(0)).cast("bigint").alias("fixes"),
        F.coalesce("first_late", "first_fix").alias("first_seen"),
    )


_REAL_DAY = """CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END"""

DAYS_TO_REPROCESS_SQL = f"""
WITH l AS (SELECT {_REAL_DAY} AS d, count(*) AS late_rows, min(CAST(load_date AS DATE)) AS first_late
           FROM order_feed WHERE updated_at IS NOT NULL AND CAST(load_date AS DATE) > CAST(updated_at AS DATE)
           GROUP BY 1),
x AS (SELECT {_REAL_DAY} AS d, count(*) AS fixes, CAST(min(fixed_at) AS DATE) AS first_fix FROM order_fixes GROUP BY 1)
SELECT coalesce(l.d, x.d) AS order_date, coalesce(late_rows, 0) AS late_rows, coalesce(fixes, 0) AS fixes,
  coalesce(first_late, first_fix) AS first_seen
FROM l FULL OUTER JOIN x ON l.d = x.d WHERE coalesce(l.d, x.d) IS NOT NULL
"""


def dated_order_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable keys for keyless rows: ``FIX-<date>-<nnn>`` in fix_id order per date.

    Numbering uses balanced row numbers, so a date holding most rows is
    still spread over many tasks.
    """
    rows = read_table(spark, data_dir, "order_fixes").select("fix_id", "order_date").filter(
        F.col("order_date").isNotNull()
    )
    numbered = balanced_row_number(rows, ["order_date"], ["fix_id"], "seq")
    return numbered.select("fix_id", "order_date", "seq", dated_key("FIX", "order_date", "seq").alias("dated_key"))


DATED_ORDER_KEY_SQL = """
SELECT fix_id, order_date, row_number() OVER (PARTITION BY order_date ORDER BY fix_id) AS seq,
  'FIX-' || order_date || '-' || lpad(CAST(row_number() OVER (PARTITION BY order_date ORDER BY fix_id) AS VARCHAR), 3, '0') AS dated_key
FROM order_fixes WHERE order_date IS NOT NULL
"""

AMOUNT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("order_date", T.StringType()),
    ]
)


def insert_rows_by_position(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Seed a partitioned table by positional inserts of upsert fixes, ``runs`` times."""
    table = new_table_name("insert_rows_by_position")
    ensure_table(spark, table, AMOUNT_TABLE_SCHEMA, ["order_date"], new_folder(spark, "insert-by-position"))
    query = fixes(spark, data_dir).filter(F.col("change") == "UPSERT").select(
        "order_id", "customer_id", amount(), "order_date"
    )
    undated = F.col("order_date").isNull() | (F.col("order_date") == "")
    quarantine(query.filter(undated), "insert-by-position")
    for _ in range(runs):
        insert_by_position(query.filter(~undated), table)
    return spark.table(table)


INSERT_ROWS_BY_POSITION_SQL = """
SELECT order_id, customer_id, qty * unit_price AS amount, order_date
FROM order_fixes, range(2)
WHERE upper(trim(change)) = 'UPSERT' AND order_date IS NOT NULL AND order_date <> ''
"""


# apply_order_fixes without _loaded_at.
APPLY_ORDER_FIXES_SQL = """
WITH w AS (SELECT *, upper(trim(change)) AS kind FROM order_fixes WHERE upper(trim(change)) IN ('UPSERT', 'DELETE')
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fixed_at DESC, fix_id DESC) = 1)
SELECT l.order_id, w.customer_id, w.product, w.qty, w.unit_price, w.status, w.order_date, w.fixed_at AS updated_at
FROM order_ledger l JOIN w USING (order_id) WHERE w.kind = 'UPSERT'
UNION ALL SELECT order_id, customer_id, product, qty, unit_price, status, order_date, updated_at FROM order_ledger
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM w)
UNION ALL SELECT order_id, customer_id, product, qty, unit_price, status, order_date, fixed_at FROM w
  WHERE kind = 'UPSERT' AND order_id NOT IN (SELECT order_id FROM order_ledger WHERE order_id IS NOT NULL)
"""
