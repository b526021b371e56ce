"""The load jobs over the order feed and target, from unsafe to rerun-safe.

* ``append_load`` - the baseline that doubles a day on every rerun.
* ``static_overwrite_load`` - replaces the whole table, dropping other days.
* ``partition_overwrite_load`` - replaces the days a batch has; rerun-safe.
* ``named_partition_load`` - replaces one named day, emptying it when the
  batch is empty.
* ``merge_upsert_load`` - keyed upsert of one day, every column replaced.
* ``daily_order_load`` - the daily job: status-only update plus inserts.
* ``order_backfill`` - one merge over a range of extract days.

Each public function takes ``(spark, data_dir)``, builds its target from the
given tables in a fresh scratch table and returns the target's rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steadyload.functions.columns import blank, real_date
from steadyload.operators.merge import MergeReport, source, upsert
from steadyload.operators.tables import create_if_absent, ensure_schema, ensure_table
from steadyload.operators.writes import append, replace_partition, replace_partitions, replace_table, stage
from steadyload.plans.common import (
    FEED_COLUMNS,
    LEDGER_COLUMNS,
    feed,
    keyed_rows,
    latest_per_key,
    ledger,
    load_time,
    new_order_target,
    order_target_rows,
    quarantine,
    with_order_day,
)
from steadyload.sources.feed import FEED_SCHEMA
from steadyload.workspace import new_folder, new_table_name

# Columns a feed version sets on the target row it matches.
VERSION_COLUMNS = ["customer_id", "product", "qty", "unit_price", "status", "order_date", "updated_at"]

# Feed columns with order_date moved last, the shape of a table partitioned by it.
DAY_TABLE_COLUMNS = [c for c in FEED_COLUMNS if c != "order_date"] + ["order_date"]
DAY_TABLE_SCHEMA = T.StructType([FEED_SCHEMA[c] for c in DAY_TABLE_COLUMNS])


# --- batches -----------------------------------------------------------------


def day_batch(feed_df: DataFrame, load_date: str) -> DataFrame:
    """Feed rows of one extract day, copies kept."""
    return feed_df.filter(F.col("load_date") == F.lit(load_date))


def one_version_per_order(batch: DataFrame, by_load_date: bool = False) -> DataFrame:
    """The batch row each order is loaded from: greatest ``updated_at`` (nulls
    lowest), then ``load_date`` when a range is loaded, then ``run_id``, then
    the greatest row."""
    order = ["updated_at", "load_date", "run_id"] if by_load_date else ["updated_at", "run_id"]
    return latest_per_key(batch, "order_id", order)


def loadable(batch: DataFrame, purpose: str) -> DataFrame:
    """Batch rows with a usable order id; the others go to quarantine."""
    good, bad = keyed_rows(batch)
    quarantine(bad, purpose)
    return good


def dated_rows(batch: DataFrame, purpose: str) -> DataFrame:
    """Batch rows with an order date to partition by; the others go to quarantine."""
    no_day = F.col("order_date").isNull() | (F.col("order_date") == "")
    quarantine(batch.filter(no_day), purpose)
    return batch.filter(~no_day)


# --- the merge loads ---------------------------------------------------------


def _full_update(stamp: Column) -> dict[str, Column]:
    update = {c: source(c) for c in VERSION_COLUMNS}
    update["_loaded_at"] = stamp
    return update


def merge_day(
    spark: SparkSession,
    feed_df: DataFrame,
    table: str,
    load_date: str,
    keep_changes: bool = False,
    key_partitions: DataFrame | None = None,
) -> MergeReport:
    """Upsert one extract day: matched rows take every version column."""
    batch = one_version_per_order(loadable(day_batch(feed_df, load_date), "merge-day"))
    stamp = load_time()
    return upsert(
        batch,
        table,
        ["order_id"],
        update=_full_update(stamp),
        insert={"_loaded_at": stamp},
        derive=with_order_day,
        keep_changes=keep_changes,
        key_partitions=key_partitions,
    )


def merge_upsert_load(spark: SparkSession, data_dir: str, load_date: str = "2024-01-15", runs: int = 3) -> DataFrame:
    """Upsert one extract day into a copy of the ledger ``runs`` times."""
    table = new_order_target(spark, ledger(spark, data_dir), "merge_upsert_load")
    feed_df = feed(spark, data_dir)
    for _ in range(runs):
        merge_day(spark, feed_df, table, load_date)
    return order_target_rows(spark, table)


@dataclass(frozen=True)
class DailyLoadResult:
    table: str
    created: bool
    merge: MergeReport
    day_rows: int


def daily_job(
    spark: SparkSession,
    feed_df: DataFrame,
    load_date: str | None,
    catalog: str = "spark_catalog",
    schema: str = "default",
    table: str = "orders",
    location: str | None = None,
) -> DailyLoadResult:
    """The daily job: load one extract day into ``catalog.schema.table``.

    A missing date fails before anything is read or written. Rows without a
    usable order id are quarantined. The first run creates the table from
    the batch; every run then merges it: known orders take the batch status
    (and the load time as ``updated_at``), new orders are inserted. The
    result is the same however often a day is run. Returns the merge
    report and the target's row count for ``order_date = load_date``.
    """
    if load_date is None or str(load_date).strip() == "":
        raise ValueError("load_date is required")
    name = f"{catalog}.{schema}.{table}" if catalog else f"{schema}.{table}"
    ensure_schema(spark, f"{catalog}.{schema}" if catalog else schema)
    batch = one_version_per_order(loadable(day_batch(feed_df, load_date), "daily-load"))
    stamp = load_time()
    first = batch.select(
        *[c for c in LEDGER_COLUMNS if c not in ("updated_at", "_loaded_at")],
        stamp.alias("updated_at"),
        stamp.alias("_loaded_at"),
    )
    created = create_if_absent(
        with_order_day(first), name, partition_by=["order_day"], location=location or new_folder(spark, "daily-target")
    )
    report = upsert(
        batch,
        name,
        ["order_id"],
        update={"status": source("status"), "updated_at": stamp, "_loaded_at": stamp},
        insert={"updated_at": stamp, "_loaded_at": stamp},
        derive=with_order_day,
    )
    # The table is laid out by order_day; naming that day too leaves the other partitions unread.
    on_day = (F.col("order_date") == F.lit(load_date)) & F.col("order_day").eqNullSafe(real_date(F.lit(load_date)))
    day_rows = spark.table(name).filter(on_day).count()
    return DailyLoadResult(name, created, report, day_rows)


def daily_order_load(spark: SparkSession, data_dir: str, load_date: str = "2024-02-15", runs: int = 2) -> DataFrame:
    """The daily job run ``runs`` times on one day over a copy of the ledger."""
    table = new_order_target(spark, ledger(spark, data_dir), "daily_order_load")
    feed_df = feed(spark, data_dir)
    for _ in range(runs):
        daily_job(spark, feed_df, load_date, catalog="", schema="default", table=table)
    return order_target_rows(spark, table)


def days_between(start: str, end: str) -> list[str]:
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    return [(first + timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


def range_batch(feed_df: DataFrame, start: str, end: str) -> DataFrame:
    """Feed rows with ``start <= load_date <= end``: one pushed-down range filter."""
    return feed_df.filter(F.col("load_date").between(F.lit(start), F.lit(end)))


def checked_range(start: str | None, end: str | None) -> tuple[str, str]:
    """The range, if it has at least one day; otherwise an error, before anything is read."""
    if start is None or end is None or date.fromisoformat(start) > date.fromisoformat(end):
        raise ValueError(f"backfill range {start}..{end} is empty or reversed")
    return start, end


def backfill(spark: SparkSession, feed_df: DataFrame, table: str, start: str, end: str) -> tuple[MergeReport, DataFrame]:
    """Reprocess extract days ``start``..``end`` as one merge.

    Returns the merge report and the per-day batch counts (distinct usable
    order ids per extract day), zero for days the feed lacks.
    """
    checked_range(start, end)
    rows = loadable(range_batch(feed_df, start, end), "backfill")
    batch = one_version_per_order(rows, by_load_date=True)
    stamp = load_time()
    report = upsert(
        batch,
        table,
        ["order_id"],
        update=_full_update(stamp),
        insert={"_loaded_at": stamp},
        derive=with_order_day,
    )
    return report, day_counts(spark, rows, start, end)


def backfill_order_days(spark: SparkSession, feed_df: DataFrame, table: str, start: str, end: str) -> DataFrame:
    """Replace order days ``start``..``end`` whole with the source's current orders, in one overwrite.

    The bulk repair after a transform bug: copies and orders that the source
    no longer has vanish from the days it delivers. Days without any source
    row keep theirs, as an empty feed means an outage and not an empty day.
    Returns the batch rows per order day, zero for days the feed lacks.
    """
    checked_range(start, end)
    day = real_date("order_date")
    in_range = loadable(feed_df.filter(day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))), "order-day-backfill")
    batch = one_version_per_order(in_range, by_load_date=True).withColumn("_loaded_at", load_time())
    replace_partitions(with_order_day(batch.select(*LEDGER_COLUMNS)), table)
    return day_counts(spark, batch.select("order_id", F.col("order_date").alias("load_date")), start, end)


def day_overwrite_backfill(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2024-03-30", runs: int = 2) -> DataFrame:
    """A bulk repair of order days run ``runs`` times over a copy of the ledger."""
    checked_range(start, end)
    table = new_order_target(spark, ledger(spark, data_dir), "day_overwrite_backfill")
    for _ in range(runs):
        stage(backfill_order_days(spark, feed(spark, data_dir), table, start, end), "order-day-report")
    return order_target_rows(spark, table)


def day_counts(spark: SparkSession, rows: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct order ids per extract day over a calendar range, zero-filled."""
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")
    )
    counts = rows.groupBy(F.col("load_date").cast("date").alias("day")).agg(
        F.count_distinct("order_id").alias("batch_rows")
    )
    return calendar.join(counts, "day", "left").select(
        "day", F.coalesce("batch_rows", F.lit(0)).cast("bigint").alias("batch_rows")
    )


def order_backfill(spark: SparkSession, data_dir: str, start: str = "2024-01-10", end: str = "2024-02-08", runs: int = 2) -> DataFrame:
    """A range backfill run ``runs`` times over a copy of the ledger."""
    table = new_order_target(spark, ledger(spark, data_dir), "order_backfill")
    feed_df = feed(spark, data_dir)
    for _ in range(runs):
        backfill(spark, feed_df, table, start, end)
    return order_target_rows(spark, table)


def backfill_day_report(spark: SparkSession, data_dir: str, start: str = "2024-01-10", end: str = "2024-02-08") -> DataFrame:
    """Per calendar day of a backfill: batch keys, target rows after, and
    keys that updated an order already in the ledger."""
    led = ledger(spark, data_dir)
    table = new_order_target(spark, led, "backfill_day_report")
    feed_df = feed(spark, data_dir)
    _, counts = backfill(spark, feed_df, table, start, end)
    after = order_target_rows(spark, table)
    target_rows = after.groupBy(F.col("order_date")).agg(F.count(F.lit(1)).alias("target_rows"))
    known = led.select("order_id").distinct()
    day_keys = (
        loadable(range_batch(feed_df, start, end), "backfill-report")
        .select(F.col("load_date").cast("date").alias("day"), "order_id")
        .distinct()
    )
    updated = day_keys.join(known, "order_id", "left_semi").groupBy("day").agg(
        F.count(F.lit(1)).alias("updated_keys")
    )
    return (
        counts.join(target_rows, F.col("order_date") == F.date_format("day", "yyyy-MM-dd"), "left")
        .join(updated, "day", "left")
        .select(
            "day",
            "batch_rows",
            F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
            F.coalesce("updated_keys", F.lit(0)).cast("bigint").alias("updated_keys"),
        )
    )


# --- append and the overwrite loads -----------------------------------------


def append_day(spark: SparkSession, feed_df: DataFrame, table: str, load_date: str) -> None:
    """Append one extract day unchanged, stamped with the load time. Not rerun-safe."""
    batch = day_batch(feed_df, load_date).withColumn("_loaded_at", load_time())
    append(with_order_day(batch.select(*LEDGER_COLUMNS)), table)


def append_load(spark: SparkSession, data_dir: str, load_date: str = "2024-02-15", runs: int = 3) -> DataFrame:
    """Append one extract day to a copy of the ledger ``runs`` times."""
    table = new_order_target(spark, ledger(spark, data_dir), "append_load")
    feed_df = feed(spark, data_dir)
    for _ in range(runs):
        append_day(spark, feed_df, table, load_date)
    return order_target_rows(spark, table)


def new_day_table(spark: SparkSession, purpose: str, schema: T.StructType = DAY_TABLE_SCHEMA) -> str:
    """A fresh table partitioned by ``order_date``."""
    name = new_table_name(purpose)
    ensure_table(spark, name, schema, ["order_date"], new_folder(spark, purpose))
    return name


def days_batch(feed_df: DataFrame, days: Sequence[str]) -> DataFrame:
    return feed_df.filter(F.col("load_date").isin(list(days)))


def static_overwrite_load(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[str] = ("2024-01-14", "2024-01-15", "2024-01-16"),
    reload_day: str = "2024-01-16",
    runs: int = 2,
) -> DataFrame:
    """Load ``days``, then overwrite the whole table with ``reload_day`` ``runs`` times."""
    feed_df = feed(spark, data_dir)
    table = new_day_table(spark, "static_overwrite_load")
    replace_table(dated_rows(days_batch(feed_df, days), "static-overwrite"), table)
    for _ in range(runs):
        replace_table(dated_rows(day_batch(feed_df, reload_day), "static-overwrite"), table)
    return spark.table(table)


def partition_overwrite_start(spark: SparkSession, feed_df: DataFrame, days: Sequence[str]) -> str:
    table = new_day_table(spark, "partition_overwrite_load")
    replace_partitions(dated_rows(days_batch(feed_df, days), "partition-overwrite"), table)
    return table


def partition_overwrite_day(spark: SparkSession, feed_df: DataFrame, table: str, reload_day: str) -> None:
    replace_partitions(dated_rows(day_batch(feed_df, reload_day), "partition-overwrite"), table)


def partition_overwrite_load(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[str] = ("2024-01-14", "2024-01-15", "2024-01-16"),
    reload_day: str = "2024-01-16",
    runs: int = 2,
) -> DataFrame:
    """Load ``days``, then replace the partitions of ``reload_day``'s rows ``runs`` times."""
    feed_df = feed(spark, data_dir)
    table = partition_overwrite_start(spark, feed_df, days)
    for _ in range(runs):
        partition_overwrite_day(spark, feed_df, table, reload_day)
    return spark.table(table)


NAMED_TABLE_COLUMNS = [c for c in LEDGER_COLUMNS if c not in ("order_date", "_loaded_at")] + ["order_date"]


def named_partition_start(spark: SparkSession, data_dir: str) -> str:
    schema = T.StructType([DAY_TABLE_SCHEMA[c] for c in NAMED_TABLE_COLUMNS])
    table = new_day_table(spark, "named_partition_load", schema)
    append(ledger(spark, data_dir).select(*NAMED_TABLE_COLUMNS), table)
    return table


def named_partition_day(spark: SparkSession, feed_df: DataFrame, table: str, load_date: str) -> None:
    """Replace partition ``order_date = load_date`` with that day's orders of that date."""
    query = day_batch(feed_df, load_date).filter(F.col("order_date") == F.lit(load_date))
    replace_partition(query.select(*NAMED_TABLE_COLUMNS[:-1]), table, "order_date", load_date)


def named_partition_load(spark: SparkSession, data_dir: str, load_date: str = "2024-02-15", runs: int = 3) -> DataFrame:
    """Replace one named order-date partition of a copy of the ledger ``runs`` times."""
    table = named_partition_start(spark, data_dir)
    feed_df = feed(spark, data_dir)
    for _ in range(runs):
        named_partition_day(spark, feed_df, table, load_date)
    return spark.table(table)


def blank_key(c: str = "order_id") -> Column:
    return blank(c)


# --- reference SQL (DuckDB) ----------------------------------------------------
# For loads that stamp the load time, the SQL states every other column.

_BIZ = "order_id, customer_id, product, qty, unit_price, status, order_date, updated_at"
_BLANK = "regexp_matches(order_id, '^\\s*$')"
_ROW_DESC = (
    "order_id DESC NULLS LAST, customer_id DESC NULLS LAST, product DESC NULLS LAST, qty DESC NULLS LAST, "
    "unit_price DESC NULLS LAST, status DESC NULLS LAST, order_date DESC NULLS LAST, updated_at DESC NULLS LAST, "
    "load_date DESC NULLS LAST, run_id DESC NULLS LAST"
)


def _batch_sql(where: str, by_load_date: bool) -> str:
    middle = "load_date DESC NULLS LAST, " if by_load_date else ""
    return f"""b AS (SELECT * FROM order_feed WHERE {where} AND order_id IS NOT NULL AND NOT {_BLANK}
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, {middle}run_id DESC NULLS LAST,
  {_ROW_DESC}) = 1)"""


def _full_merge_sql(where: str, by_load_date: bool) -> str:
    return f"""WITH {_batch_sql(where, by_load_date)}
SELECT l.order_id, b.customer_id, b.product, b.qty, b.unit_price, b.status, b.order_date, b.updated_at
FROM order_ledger l JOIN b USING (order_id)
UNION ALL SELECT {_BIZ} FROM order_ledger WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM b)
UNION ALL SELECT {_BIZ} FROM b WHERE order_id NOT IN (SELECT order_id FROM order_ledger WHERE order_id IS NOT NULL)
"""


# merge_upsert_load without _loaded_at.
MERGE_UPSERT_LOAD_SQL = _full_merge_sql("load_date = '2024-01-15'", False)

# order_backfill without _loaded_at.
ORDER_BACKFILL_SQL = _full_merge_sql("load_date BETWEEN '2024-01-10' AND '2024-02-08'", True)

# day_overwrite_backfill without _loaded_at.
DAY_OVERWRITE_BACKFILL_SQL = f"""WITH {_batch_sql("""regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND try_strptime(order_date, '%Y-%m-%d') BETWEEN '2024-01-01' AND '2024-03-30'""", True)}
SELECT {_BIZ} FROM b
UNION ALL SELECT {_BIZ} FROM order_ledger WHERE order_date NOT IN (SELECT order_date FROM b)
"""

# daily_order_load without updated_at and _loaded_at.
DAILY_ORDER_LOAD_SQL = f"""WITH {_batch_sql("load_date = '2024-02-15'", False)}
SELECT l.order_id, l.customer_id, l.product, l.qty, l.unit_price, b.status, l.order_date
FROM order_ledger l JOIN b USING (order_id)
UNION ALL SELECT order_id, customer_id, product, qty, unit_price, status, order_date FROM order_ledger
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM b)
UNION ALL SELECT order_id, customer_id, product, qty, unit_price, status, order_date FROM b
  WHERE order_id NOT IN (SELECT order_id FROM order_ledger WHERE order_id IS NOT NULL)
"""

# append_load without _loaded_at: the ledger plus three copies of the day.
APPEND_LOAD_SQL = f"""
SELECT {_BIZ} FROM order_ledger
UNION ALL SELECT {_BIZ} FROM order_feed, range(3) WHERE load_date = '2024-02-15'
"""

_DAY_TABLE = "order_id, customer_id, product, qty, unit_price, status, updated_at, load_date, run_id, order_date"

STATIC_OVERWRITE_LOAD_SQL = f"""
SELECT {_DAY_TABLE} FROM order_feed WHERE load_date = '2024-01-16' AND order_date IS NOT NULL AND order_date <> ''
"""

PARTITION_OVERWRITE_LOAD_SQL = f"""
WITH r AS (SELECT * FROM order_feed WHERE load_date = '2024-01-16' AND order_date IS NOT NULL AND order_date <> '')
SELECT {_DAY_TABLE} FROM order_feed
WHERE load_date IN ('2024-01-14', '2024-01-15', '2024-01-16') AND order_date IS NOT NULL AND order_date <> ''
  AND order_date NOT IN (SELECT order_date FROM r)
UNION ALL SELECT {_DAY_TABLE} FROM r
"""

NAMED_PARTITION_LOAD_SQL = """
SELECT order_id, customer_id, product, qty, unit_price, status, updated_at, order_date FROM order_ledger
WHERE order_date <> '2024-02-15'
UNION ALL SELECT order_id, customer_id, product, qty, unit_price, status, updated_at, order_date FROM order_feed
WHERE load_date = '2024-02-15' AND order_date = '2024-02-15'
"""
