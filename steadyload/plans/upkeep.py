"""What is kept in step with the target: a summary, a run table, an index, an undo history, a copy.

Each of them is brought up to date from a merge's change set, or by comparing
day by day, so the cost follows what changed and not the size of the target.
All writes replace partitions of their own, named by the load or the order
date, so that a repeated step leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steadyload.functions.columns import amount, folder_value
from steadyload.operators import checks
from steadyload.operators.keysets import key_set
from steadyload.operators.merge import MergeReport, replace_keys
from steadyload.operators.tables import ensure_table
from steadyload.operators.writes import empty_partition, replace_partitions, stage
from steadyload.plans.common import ORDER_TARGET_SCHEMA, feed, ledger, new_order_target, order_target_rows
from steadyload.plans.fixes import apply_fixes, fixes
from steadyload.plans.loads import merge_day
from steadyload.plans.sql import desc_all
from steadyload.workspace import new_folder, new_table_name


def new_table(spark: SparkSession, purpose: str, columns: str, part: str) -> str:
    """A fresh table with these columns, partitioned by ``part``."""
    name = new_table_name(purpose)
    ensure_table(spark, name, T._parse_datatype_string(columns), [part], new_folder(spark, purpose))
    return name


def extract_days(feed_df: DataFrame, since: str) -> list[str]:
    """The extract days from ``since`` on, in order."""
    days = feed_df.filter(F.col("load_date") >= since).select("load_date").distinct().collect()
    return sorted(r["load_date"] for r in days)


def entries(changes: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the changed rows, with ``rows`` -1 as they were before and 1 as they are after."""
    side = lambda name, sign: F.when(F.col(name).isNotNull(), F.struct(*[F.col(f"{name}.{c}").alias(c) for c in columns], F.lit(sign).alias("rows")))
    both = F.array_compact(F.array(side("before", -1), side("after", 1)))
    return changes.select(F.explode(both).alias("e")).select("e.*")


# --- revenue per day ---------------------------------------------------------

SUMMARY_COLUMNS = ["order_date", "rows", "orders", "revenue"]


def day_summary(target: DataFrame) -> DataFrame:
    """Rows, orders and revenue per order date, with the partition each date is stored in."""
    totals = checks.partition_counts(target, ["order_date"], amount(), key="order_id")
    return totals.withColumn("day", folder_value("order_date"))


def refresh_summary(spark: SparkSession, table: str, summary: str, changes: DataFrame) -> DataFrame:
    """Recompute the ``summary`` of the order dates a merge touched; returns their ``day`` values.

    Other dates are neither read nor rewritten. A date without rows left disappears.
    """
    touched = stage(entries(changes, "order_date", "order_day").select(folder_value("order_date").alias("day"), "order_day").distinct(), "touched-days")
    days = [r["order_day"] for r in touched.select("order_day").distinct().collect()]
    in_days = F.col("order_day").isin([d for d in days if d]) | (F.col("order_day").isNull() if None in days else F.lit(False))
    rows = spark.table(table).filter(in_days).withColumn("day", folder_value("order_date")).join(touched.select("day"), "day", "left_semi")
    fresh = stage(day_summary(rows), "fresh-summary")
    replace_partitions(fresh, summary)
    stored = spark.table(summary).select("day").distinct()
    for gone in touched.join(fresh, "day", "left_anti").join(stored, "day", "left_semi").select("day").distinct().collect():
        empty_partition(spark, summary, gone.asDict())
    return touched.select("day")


def refresh_day_revenue(spark: SparkSession, data_dir: str, load_date: str = "2024-01-15") -> DataFrame:
    """The daily revenue summary after one extract day was merged into the target."""
    table = new_order_target(spark, ledger(spark, data_dir), "refreshed_target")
    summary = new_table(spark, "day_revenue", "order_date string, rows bigint, orders bigint, revenue double, day string", "day")
    replace_partitions(day_summary(ledger(spark, data_dir)), summary)
    report = merge_day(spark, feed(spark, data_dir), table, load_date, keep_changes=True)
    touched = refresh_summary(spark, table, summary, report.changes).withColumn("refreshed", F.lit(True))
    return spark.table(summary).join(touched, "day", "left").select(*SUMMARY_COLUMNS, F.coalesce("refreshed", F.lit(False)).alias("refreshed"))


# --- reports per load -----------------------------------------------------------

RUN_COLUMNS = "load string, inserted bigint, updated bigint, written bigint, deleted bigint, target_rows bigint, seq int"


def record_load(spark: SparkSession, runs: str, seq: int, load: str, report: MergeReport, target_rows: int) -> None:
    """Keep a merge's report in the run table; a repeated load replaces its own entry."""
    row = (load, report.inserted, report.updated, report.inserted + report.updated, report.deleted, target_rows, seq)
    replace_partitions(spark.createDataFrame([row], RUN_COLUMNS), runs)


def load_history_audit(spark: SparkSession, data_dir: str, since: str = "2024-04-06") -> DataFrame:
    """Merge every extract day from ``since`` on and then the corrections, with a report of each load."""
    table = new_order_target(spark, ledger(spark, data_dir), "audited_target")
    runs = new_table(spark, "load_runs", RUN_COLUMNS, "seq")
    feed_df = feed(spark, data_dir)

    def reports() -> Iterator[tuple[str, MergeReport]]:
        for day in extract_days(feed_df, since):
            yield day, merge_day(spark, feed_df, table, day)
        yield "fixes", apply_fixes(spark, fixes(spark, data_dir), table)

    for seq, (load, report) in enumerate(reports(), 1):
        record_load(spark, runs, seq, load, report, spark.table(table).count())
    return spark.table(runs).select("seq", "load", "inserted", "updated", "written", "deleted", "target_rows")


# --- which days hold an order ----------------------------------------------------

INDEX_COLUMNS = "order_id string, order_date string, order_day date, rows bigint, load string"
INDEX_KEY = ["order_id", "order_date", "order_day"]


def add_to_index(rows: DataFrame, index: str, load: str) -> None:
    """Add one load's ``entries`` to the index. They are summed when the index is read, so nothing is rewritten."""
    counts = rows.filter("order_id is not null").groupBy(*INDEX_KEY).agg(F.sum("rows").alias("rows")).filter("rows <> 0")
    replace_partitions(counts.withColumn("load", F.lit(load)), index)


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """``order_id``, ``order_date``, ``order_day`` and ``rows`` of the target as it is now."""
    return spark.table(index).groupBy(*INDEX_KEY).agg(F.sum("rows").alias("rows")).filter("rows > 0")


def days_ever_held(spark: SparkSession, index: str) -> DataFrame:
    """``order_id`` and ``order_day`` of every entry that was ever added.

    Enough to find the days a load must look at: a day that an order has left
    is searched in vain, but the index need not be summed for every load.
    """
    return spark.table(index).filter("rows > 0").select("order_id", "order_day")


def order_day_index(spark: SparkSession, data_dir: str, since: str = "2024-04-06") -> DataFrame:
    """Load every extract day from ``since`` on, finding the days to rewrite through the index."""
    table = new_order_target(spark, ledger(spark, data_dir), "indexed_target")
    index = new_table(spark, "order_days", INDEX_COLUMNS, "load")
    add_to_index(spark.table(table).withColumn("rows", F.lit(1)), index, "start")
    feed_df = feed(spark, data_dir)
    for day in extract_days(feed_df, since):
        report = merge_day(spark, feed_df, table, day, keep_changes=True, key_partitions=days_ever_held(spark, index))
        add_to_index(entries(report.changes, *INDEX_KEY), index, day)
    return read_index(spark, index).select("order_id", "order_date", "rows")


# --- taking a load back -----------------------------------------------------------

HISTORY_SCHEMA = (
    T.StructType().add("order_id", "string").add("before", ORDER_TARGET_SCHEMA).add("after_day", "date").add("load", "string")
)


def remember_load(changes: DataFrame, history: str, load: str) -> None:
    """Keep the rows that a load replaced. A row without an order stands for the load itself."""
    spark = changes.sparkSession
    rows = changes.select(F.coalesce("after.order_id", "before.order_id").alias("order_id"), "before", F.col("after.order_day").alias("after_day"))
    mark = spark.createDataFrame([(None, None, None)], T.StructType(HISTORY_SCHEMA.fields[:3]))
    replace_partitions(rows.unionByName(mark).withColumn("load", F.lit(load)), history)


def undo_load(spark: SparkSession, table: str, history: str, load: str) -> None:
    """Leave ``table`` as if ``load`` had never run, later loads included.

    Orders that a later load delivered again already have its values. The
    others get back the rows they had before, each copy with its own values.
    What the load replaced passes on to the next load of the same order, so
    that any load can still be undone afterwards. Loads are in order of name.
    """
    past = stage(spark.table(history).filter(F.col("load") >= load), "undo-history")
    mine = past.filter(F.col("load") == load)
    if mine.isEmpty():
        raise ValueError(f"load {load} is not in the history")
    mine = mine.filter("order_id is not null").drop("load")
    later = past.filter(F.col("load") > load)
    heirs = later.groupBy("order_id").agg(F.min("load").alias("load")).join(mine, "order_id", "left_semi")
    restored = stage(mine.join(heirs, "order_id", "left_anti"), "undo-rows")
    keys = stage(restored.select("order_id").distinct(), "undo-keys")
    count = keys.count()
    rows = restored.filter("before is not null").select("before.*")
    days = lambda column: {(r[0],) for r in restored.select(column).distinct().collect()}
    if count:
        replace_keys(table, key_set(keys, count, spark.table(table), stage), rows, days("after_day"), {(r[0],) for r in rows.select("order_day").distinct().collect()})
    own_days = later.select("order_id", "load", "after_day").distinct()
    inherited = mine.drop("after_day").join(heirs, "order_id").join(own_days, ["order_id", "load"])
    replace_partitions(later.join(heirs, ["order_id", "load"], "left_anti").unionByName(inherited), history)
    empty_partition(spark, history, {"load": load})


def undo_day_load(spark: SparkSession, data_dir: str, since: str = "2024-04-06", bad_day: str = "2024-04-08") -> DataFrame:
    """Merge every extract day from ``since`` on, then take one of them back."""
    table = new_order_target(spark, ledger(spark, data_dir), "undo_target")
    history = new_table_name("load_history")
    ensure_table(spark, history, HISTORY_SCHEMA, ["load"], new_folder(spark, "load-history"))
    feed_df = feed(spark, data_dir)
    for day in extract_days(feed_df, since):
        remember_load(merge_day(spark, feed_df, table, day, keep_changes=True).changes, history, day)
    undo_load(spark, table, history, bad_day)
    return order_target_rows(spark, table)


# --- a copy for reporting ------------------------------------------------------------


def sync_copy(spark: SparkSession, target: DataFrame, copy: str, ignore: tuple[str, ...] = ("_loaded_at",)) -> DataFrame:
    """Bring ``copy`` up to date with ``target``, writing only order dates that differ.

    ``copy`` has the target's columns and ``day``, its partition. Dates are
    first compared by fingerprint, one aggregation over each side; only those
    that differ are compared row by row. One row per date: ``rows`` in the
    target, rows ``added`` and ``removed``, and whether it was ``copied``.
    """
    columns = [c for c in target.columns if c not in ignore]
    target = target.withColumn("day", folder_value("order_date"))
    prints = lambda df, name: checks.group_fingerprints(df, ["day", "order_date"], columns).withColumnsRenamed({"rows": f"{name}_rows", "fingerprint": name})
    days = prints(target, "new").join(prints(spark.table(copy), "old").drop("order_date").withColumnRenamed("day", "old_day"), F.col("day") == F.col("old_day"), "full_outer")
    days = days.withColumn("day", F.coalesce("day", "old_day")).withColumn("same", F.coalesce(F.col("new") == F.col("old"), F.lit(False)))
    days = stage(days.select("day", "new_rows", "old_rows", "same"), "compared-days")
    differing = days.filter("not same").select("day")
    source = target.join(differing, "day", "left_semi")
    moved = stage(checks.group_diff(spark.table(copy).join(differing, "day", "left_semi"), source, ["day"], columns), "differing-days")
    replace_partitions(source, copy)
    for gone in days.filter("new_rows is null").select("day").collect():
        empty_partition(spark, copy, gone.asDict())
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    order_date = F.when(F.col("day") != "null", F.expr("substring(day, 4)"))
    found = days.join(moved, "day", "left").withColumnRenamed("new_rows", "rows")
    return found.select(order_date.alias("order_date"), count("rows"), count("added"), count("removed"), (~F.col("same")).alias("copied"))


def sync_reporting_copy(spark: SparkSession, data_dir: str, load_date: str = "2024-01-15") -> DataFrame:
    """Copy to reporting what one merged extract day changed in the target."""
    old = ledger(spark, data_dir)
    table = new_order_target(spark, old, "synced_target")
    copy = new_table_name("reporting_copy")
    ensure_table(spark, copy, T.StructType([*old.schema.fields, T.StructField("day", T.StringType())]), ["day"], new_folder(spark, "reporting-copy"))
    replace_partitions(old.withColumn("day", folder_value("order_date")), copy)
    merge_day(spark, feed(spark, data_dir), table, load_date)
    return stage(sync_copy(spark, order_target_rows(spark, table), copy), "sync-report")


# --- reference SQL (DuckDB) ------------------------------------------------------------

_BUSINESS = "order_id, customer_id, product, qty, unit_price, status, order_date, updated_at"


def _merged_sql(days: str) -> str:
    """``merged``: the ledger after merging the extract days that ``days`` selects, one after the other."""
    return f"""
batches AS (SELECT {_BUSINESS}, load_date FROM order_feed WHERE {days} AND order_id IS NOT NULL AND NOT regexp_matches(order_id, '^\\s*$')
  QUALIFY row_number() OVER (PARTITION BY order_id, load_date ORDER BY updated_at DESC NULLS LAST, run_id DESC NULLS LAST,
    {desc_all(_BUSINESS)}) = 1),
b AS (SELECT * EXCLUDE (load_date) FROM batches QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC) = 1),
merged AS (SELECT b.* FROM order_ledger l JOIN b USING (order_id)
  UNION ALL SELECT {_BUSINESS} FROM order_ledger WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM b)
  UNION ALL SELECT * FROM b WHERE order_id NOT IN (SELECT order_id FROM order_ledger WHERE order_id IS NOT NULL))"""


REFRESH_DAY_REVENUE_SQL = f"""
WITH {_merged_sql("load_date = '2024-01-15'")},
touched AS (SELECT order_date FROM b UNION SELECT order_date FROM order_ledger WHERE order_id IN (SELECT order_id FROM b))
SELECT m.order_date, count(*) AS rows, count(DISTINCT order_id) AS orders, sum(qty * unit_price) AS revenue,
  bool_or(EXISTS (SELECT 1 FROM touched t WHERE t.order_date IS NOT DISTINCT FROM m.order_date)) AS refreshed
FROM merged m GROUP BY m.order_date
"""

# undo_day_load without _loaded_at.
UNDO_DAY_LOAD_SQL = f"""WITH {_merged_sql("load_date >= '2024-04-06' AND load_date <> '2024-04-08'")} SELECT * FROM merged"""

ORDER_DAY_INDEX_SQL = f"""
WITH {_merged_sql("load_date >= '2024-04-06'")}
SELECT order_id, order_date, count(*) AS rows FROM merged WHERE order_id IS NOT NULL GROUP BY ALL
"""

SYNC_REPORTING_COPY_SQL = f"""
WITH {_merged_sql("load_date = '2024-01-15'")},
counts AS (SELECT {_BUSINESS}, sum(new)::BIGINT AS new, sum(old)::BIGINT AS old FROM (
  SELECT *, 1 AS new, 0 AS old FROM merged UNION ALL SELECT {_BUSINESS}, 0, 1 FROM order_ledger) GROUP BY ALL)
SELECT order_date, sum(new)::BIGINT AS rows, sum(greatest(new - old, 0))::BIGINT AS added, sum(greatest(old - new, 0))::BIGINT AS removed,
  bool_or(new <> old) AS copied
FROM counts GROUP BY order_date
"""
