"""What each extract day changed: a change log of orders, and restated revenue.

Most rows of a daily delivery are no news: copies, days sent twice, versions
older than the one at hand. Both jobs reduce the feed to the days on which an
order's state really moved. An order's state after a day is its greatest row
among all deliveries up to then, so one running maximum over an order's days
gives every state; no day is processed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steadyload.functions.columns import blank, greatest_row
from steadyload.operators.writes import stage
from steadyload.plans.common import FEED_COLUMNS, dealt_by_key, feed
from steadyload.plans.sql import FEED_COLS, desc_all

STATE_COLUMNS = ["customer_id", "product", "qty", "unit_price", "status", "order_date"]


def daily_states(feed_df: DataFrame) -> DataFrame:
    """``order_id``, ``load_date``, ``state`` after that day and ``earlier``, the state before it (null at first).

    One row per order and extract day that delivered it. Rows are dealt out by
    order once; a day's deliveries are reduced to their greatest row there,
    and the running state needs no further exchange.
    """
    ranking = F.struct("updated_at", "load_date", "run_id", greatest_row(*STATE_COLUMNS).alias("row"))
    per_day = dealt_by_key(feed_df, "order_id").groupBy("order_id", "load_date").agg(F.max(ranking).alias("best"))
    days = Window.partitionBy("order_id").orderBy("load_date")
    running = per_day.withColumn("best", F.max("best").over(days.rowsBetween(Window.unboundedPreceding, 0)))
    state = F.struct(*[F.col(f"best.row.{c}").alias(c) for c in STATE_COLUMNS])
    states = running.select("order_id", "load_date", state.alias("state"))
    return states.withColumn("earlier", F.lag("state").over(days))


def change_log(feed_df: DataFrame) -> DataFrame:
    """One row per order and extract day that changed it, with the names of the columns that differ.

    Nulls are equal, and text is compared exactly. The values are those after
    the change. Rows without an order id are left out.
    """
    states = daily_states(feed_df.filter(~blank("order_id")))
    names = [F.when(~F.col(f"state.{c}").eqNullSafe(F.col(f"earlier.{c}")), F.lit(c)) for c in sorted(STATE_COLUMNS)]
    known = F.col("earlier").isNotNull()
    changed = F.when(known, F.array_compact(F.array(*names))).otherwise(F.array().cast("array<string>"))
    return (
        states.withColumn("changed", changed)
        .filter(~known | (F.size("changed") > 0))
        .select("order_id", "load_date", F.when(known, "UPDATE").otherwise("INSERT").alias("change"), "changed", "state.*")
    )


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log of real order changes per extract day and return it."""
    return stage(change_log(feed(spark, data_dir)), "order-change-log")


def _states_sql(where: str) -> str:
    """Every order's state after each extract day that delivered it."""
    return f"""
days AS (SELECT DISTINCT order_id, load_date FROM order_feed WHERE {where}),
states AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT d.order_id, d.load_date AS day, f.* EXCLUDE (order_id),
      row_number() OVER (PARTITION BY d.order_id, d.load_date ORDER BY f.updated_at DESC NULLS LAST, f.load_date DESC NULLS LAST,
        f.run_id DESC NULLS LAST, {desc_all(", ".join("f." + c.strip() for c in FEED_COLS.split(",")))}) AS rn
    FROM days d JOIN order_feed f ON f.order_id = d.order_id AND f.load_date <= d.load_date) WHERE rn = 1
)"""


_DIFFERENCES = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in STATE_COLUMNS)

ORDER_CHANGE_LOG_SQL = f"""
WITH {_states_sql("order_id IS NOT NULL AND NOT regexp_matches(order_id, '^\\s*$')")},
d AS (SELECT *, row_number() OVER w AS n, list_sort(list_distinct([{_DIFFERENCES}])) AS names
      FROM states WINDOW w AS (PARTITION BY order_id ORDER BY day))
SELECT order_id, day AS load_date, CASE WHEN n = 1 THEN 'INSERT' ELSE 'UPDATE' END AS change,
  CASE WHEN n = 1 THEN [] ELSE names END AS changed, {", ".join(STATE_COLUMNS)}
FROM d WHERE n = 1 OR len(names) > 0
"""


def restatements(feed_df: DataFrame) -> DataFrame:
    """Per order date and extract day that moved it: orders that entered, left or changed their value, and the totals after.

    Each change of an order becomes signed entries under the date it left and
    the date it entered, and a running sum over a date's days gives its totals.
    Amounts are summed as decimals, so what is added and taken away again
    leaves nothing behind.
    """
    states = daily_states(feed_df.filter(F.col("order_id").isNotNull()))
    value = lambda side: (F.col(f"{side}.qty") * F.col(f"{side}.unit_price")).cast("decimal(38,9)")
    known = F.col("earlier").isNotNull()
    stayed = known & F.col("state.order_date").eqNullSafe(F.col("earlier.order_date"))
    repriced = stayed & ~(F.col("state.qty").eqNullSafe(F.col("earlier.qty")) & F.col("state.unit_price").eqNullSafe(F.col("earlier.unit_price")))

    def entry(side: str, sign: int, priced: F.Column) -> F.Column:
        return F.struct(
            F.col(f"{side}.order_date").alias("order_date"),
            F.lit(sign).alias("sign"),
            priced.alias("repriced"),
            (F.lit(sign) * value(side)).alias("amount"),
            F.when(value(side).isNotNull(), sign).otherwise(0).alias("valued"),
        )

    entries = F.when(known, F.array(entry("earlier", -1, repriced), entry("state", 1, repriced))).otherwise(F.array(entry("state", 1, F.lit(False))))
    moved = states.filter(~stayed | repriced).select("load_date", F.explode(entries).alias("e")).select("load_date", "e.*")
    per_day = moved.groupBy("order_date", "load_date").agg(
        F.count_if((F.col("sign") > 0) & ~F.col("repriced")).alias("entered"),
        F.count_if((F.col("sign") < 0) & ~F.col("repriced")).alias("departed"),
        F.count_if((F.col("sign") > 0) & F.col("repriced")).alias("repriced"),
        F.sum("amount").alias("amount"),
        F.sum("valued").alias("valued"),
    )
    so_far = Window.partitionBy("order_date").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "order_date",
        "load_date",
        "entered",
        "departed",
        "repriced",
        F.sum(F.col("entered") - F.col("departed")).over(so_far).alias("orders"),
        F.when(F.sum("valued").over(so_far) > 0, F.sum("amount").over(so_far).cast("double")).alias("revenue"),
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write how each order date's revenue was restated from one extract day to the next."""
    return stage(restatements(feed(spark, data_dir)), "revenue-restatements")


# Compares whole snapshots of all orders from one extract day to the next.
REVENUE_RESTATEMENTS_SQL = f"""
WITH {_states_sql("order_id IS NOT NULL")},
spans AS (SELECT *, lead(day) OVER (PARTITION BY order_id ORDER BY day) AS until FROM states),
feed_days AS (SELECT load_date AS d, lag(load_date) OVER (ORDER BY load_date) AS p FROM (SELECT DISTINCT load_date FROM order_feed)),
now AS (SELECT d, s.* FROM feed_days JOIN spans s ON day <= d AND (until IS NULL OR until > d)),
was AS (SELECT d, s.* FROM feed_days JOIN spans s ON day <= p AND (until IS NULL OR until > p)),
pairs AS (SELECT n.d, n.order_date, w.order_date AS old_date, w.order_id IS NOT NULL AS known,
           n.qty IS DISTINCT FROM w.qty OR n.unit_price IS DISTINCT FROM w.unit_price AS repriced
         FROM now n LEFT JOIN was w ON w.d = n.d AND w.order_id = n.order_id),
moves AS (
  SELECT order_date, d, 1 AS entered, 0 AS departed, 0 AS repriced FROM pairs WHERE NOT known OR order_date IS DISTINCT FROM old_date
  UNION ALL SELECT old_date, d, 0, 1, 0 FROM pairs WHERE known AND order_date IS DISTINCT FROM old_date
  UNION ALL SELECT order_date, d, 0, 0, 1 FROM pairs WHERE known AND order_date IS NOT DISTINCT FROM old_date AND repriced),
totals AS (SELECT order_date, d, count(*) AS orders, sum(qty * unit_price) AS revenue FROM now GROUP BY ALL)
SELECT m.order_date, m.d AS load_date, sum(entered)::BIGINT AS entered, sum(departed)::BIGINT AS departed, sum(repriced)::BIGINT AS repriced,
  coalesce(any_value(t.orders), 0) AS orders, any_value(t.revenue) AS revenue
FROM moves m LEFT JOIN totals t ON t.d = m.d AND t.order_date IS NOT DISTINCT FROM m.order_date GROUP BY m.order_date, m.d
"""
