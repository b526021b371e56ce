"""Building the target anew from its sources, so that what was put right stays right.

* ``checked_run_load`` - from complete deliveries only.
* ``corrected_order_rebuild`` - from the feed and the source's corrections,
  whichever is newer for each order.
* ``interrupted_rebuild_check`` - a replacement broken off at its critical
  moments, and what readers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steadyload.functions.columns import blank, real_date
from steadyload.operators.checks import multiset_diff
from steadyload.operators.tables import ensure_schema, ensure_table
from steadyload.operators.writes import replace_table, stage, switch_table, write_copy
from steadyload.plans.common import FEED_COLUMNS, LEDGER_COLUMNS, feed, keyed_rows, ledger, load_time, quarantine, read_table
from steadyload.plans.feed import current_versions
from steadyload.plans.fixes import FIX_VALUE_COLUMNS, KINDS, fixes, winning_fixes
from steadyload.sources.feed import FEED_SCHEMA
from steadyload.workspace import new_folder, new_table_name, remove_folder

# --- only complete deliveries -------------------------------------------------

REQUIRED_COLUMNS = ["customer_id", "product", "qty", "unit_price", "status", "order_date", "updated_at"]


def judged_runs(feed_df: DataFrame, log: DataFrame) -> DataFrame:
    """``run_id``, ``rows`` and ``reasons`` to hold the run back, for every run in the feed.

    A run is complete when the log says it succeeded, all rows it reported
    arrived, and no required column is null throughout. A run without reasons
    may load. One pass over the feed gives all counts.
    """
    delivered = feed_df.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"with_{c}") for c in REQUIRED_COLUMNS]
    )
    outcomes = log.groupBy(F.col("run_id").alias("run")).agg(
        F.max(F.coalesce(F.col("outcome") == "SUCCESS", F.lit(False))).alias("succeeded"), F.max("rows_extracted").alias("reported")
    )
    reasons = [
        F.when(~F.coalesce("succeeded", F.lit(False)), "no successful run"),
        F.when(F.col("rows") < F.col("reported"), "fewer rows than reported"),
        *[F.when(F.col(f"with_{c}") == 0, f"{c} missing in every row") for c in REQUIRED_COLUMNS],
    ]
    return delivered.join(outcomes, F.col("run_id") == F.col("run"), "left").select(
        "run_id", "rows", F.array_compact(F.array(*reasons)).alias("reasons")
    )


def load_complete_runs(spark: SparkSession, feed_df: DataFrame, log: DataFrame, schema: str, table: str) -> DataFrame:
    """Fill ``schema.table`` from complete runs; returns the held runs with their reasons, as written.

    Creates schema and table if absent. The table ends up with one row per
    order, its newest accepted version, however often this runs.
    """
    ensure_schema(spark, schema, new_folder(spark, "checked-schema"))
    name = f"{schema}.{table}"
    ensure_table(spark, name, TARGET_SCHEMA, ["order_day"], new_folder(spark, "checked-target"))
    judged = stage(judged_runs(feed_df, log), "judged-runs")
    held = judged.filter(F.size("reasons") > 0)
    accepted = feed_df.join(judged.filter(F.size("reasons") == 0).select("run_id"), "run_id", "left_semi").select(*FEED_COLUMNS)
    rows, without_key = keyed_rows(accepted)
    quarantine(without_key, "checked-run-load")
    replace_table(current_versions(rows).withColumn("order_day", real_date("order_date")), name)
    return stage(held, "held-runs")


TARGET_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("order_day", T.DateType())])


def checked_run_load(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """The target built ``runs`` times from nothing out of complete deliveries."""
    schema = new_table_name("checked")
    for _ in range(runs):
        load_complete_runs(spark, feed(spark, data_dir), read_table(spark, data_dir, "job_runs"), schema, "orders")
    return spark.table(f"{schema}.orders").select(*FEED_COLUMNS)


_MISSING = " OR ".join(f"count({c}) = 0" for c in REQUIRED_COLUMNS)

CHECKED_RUN_LOAD_SQL = f"""
WITH held AS (
  SELECT f.run_id FROM order_feed f
  LEFT JOIN (SELECT run_id, max(rows_extracted) AS reported, bool_or(coalesce(outcome = 'SUCCESS', false)) AS ok FROM job_runs GROUP BY run_id) j
    USING (run_id)
  GROUP BY f.run_id HAVING NOT coalesce(any_value(ok), false) OR coalesce(count(*) < any_value(reported), false) OR {_MISSING}
)
SELECT * FROM order_feed f WHERE run_id NOT IN (SELECT run_id FROM held) AND order_id IS NOT NULL AND NOT regexp_matches(order_id, '^\\s*$')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, load_date DESC NULLS LAST, run_id DESC NULLS LAST,
  customer_id DESC NULLS LAST, product DESC NULLS LAST, qty DESC NULLS LAST, unit_price DESC NULLS LAST, status DESC NULLS LAST,
  order_date DESC NULLS LAST) = 1
"""

# --- feed and corrections together ----------------------------------------------

CORRECTED_COLUMNS = ["order_id", *FIX_VALUE_COLUMNS, "updated_at", "source"]
CORRECTED_SCHEMA = T.StructType(
    [*[FEED_SCHEMA[c] for c in CORRECTED_COLUMNS[:-1]], T.StructField("source", T.StringType()), T.StructField("order_day", T.DateType())]
)


def corrected_orders(feed_df: DataFrame, fix_rows: DataFrame) -> DataFrame:
    """One row per order, from its newest feed version or its newest correction, whichever is later.

    A correction wins a tie, and over a version without a time. An order whose
    deciding correction is a delete is left out, so a reload can't revive it.
    """
    fix = winning_fixes(fix_rows).select("order_id", F.struct("change", "fixed_at", *FIX_VALUE_COLUMNS).alias("fix"))
    version = current_versions(feed_df).select("order_id", F.struct("updated_at", *FIX_VALUE_COLUMNS).alias("version"))
    corrected = F.col("fix").isNotNull() & F.coalesce(F.col("fix.fixed_at") >= F.col("version.updated_at"), F.lit(True))
    chosen = [F.when(corrected, F.col(f"fix.{c}")).otherwise(F.col(f"version.{c}")).alias(c) for c in FIX_VALUE_COLUMNS]
    return (
        version.join(fix, "order_id", "full_outer")
        .filter(~(corrected & (F.col("fix.change") == "DELETE")))
        .select(
            "order_id",
            *chosen,
            F.when(corrected, F.col("fix.fixed_at")).otherwise(F.col("version.updated_at")).alias("updated_at"),
            F.when(corrected, "fix").otherwise("feed").alias("source"),
        )
    )


def corrected_order_rebuild(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """The target rebuilt ``runs`` times from the whole feed and all corrections."""
    table = new_table_name("corrected_orders")
    ensure_table(spark, table, CORRECTED_SCHEMA, ["order_day"], new_folder(spark, "corrected-orders"))
    rows, without_key = keyed_rows(feed(spark, data_dir))
    fix_rows = fixes(spark, data_dir)
    usable = ~blank("order_id") & F.coalesce(F.col("change").isin(KINDS), F.lit(False))
    for _ in range(runs):
        quarantine(without_key, "rebuild-feed")
        quarantine(fix_rows.filter(~usable), "rebuild-fixes")
        replace_table(corrected_orders(rows, fix_rows.filter(usable)).withColumn("order_day", real_date("order_date")), table)
    return spark.table(table).select(*CORRECTED_COLUMNS)


CORRECTED_ORDER_REBUILD_SQL = """
WITH f AS (SELECT * FROM order_feed WHERE order_id IS NOT NULL AND NOT regexp_matches(order_id, '^\\s*$')
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, load_date DESC NULLS LAST, run_id DESC NULLS LAST,
    customer_id DESC NULLS LAST, product DESC NULLS LAST, qty DESC NULLS LAST, unit_price DESC NULLS LAST, status DESC NULLS LAST,
    order_date DESC NULLS LAST) = 1),
x AS (SELECT *, upper(trim(change)) AS kind FROM order_fixes
  WHERE upper(trim(change)) IN ('UPSERT', 'DELETE') AND NOT regexp_matches(order_id, '^\\s*$')
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fixed_at DESC, fix_id DESC) = 1)
SELECT order_id, x.customer_id, x.product, x.qty, x.unit_price, x.status, x.order_date, fixed_at AS updated_at, 'fix' AS source
FROM x LEFT JOIN f USING (order_id) WHERE kind = 'UPSERT' AND (f.updated_at IS NULL OR fixed_at >= f.updated_at)
UNION ALL
SELECT order_id, f.customer_id, f.product, f.qty, f.unit_price, f.status, f.order_date, updated_at, 'feed'
FROM f LEFT JOIN x USING (order_id) WHERE x.order_id IS NULL OR fixed_at < updated_at
"""

# --- replacements that break off ------------------------------------------------


class BrokenOff(RuntimeError):
    """Raised on purpose, to stop a replacement half-way."""


def broken_replacement(df: DataFrame, table: str, stop: str) -> list[str]:
    """Replace an unpartitioned ``table`` and stop at ``stop``; returns the folders a clean-up has to look at."""
    spark = df.sparkSession
    if stop == "while_writing":
        # The last task fails on its row, when others have stored theirs.
        bad = df.limit(1).withColumn("order_id", F.raise_error(F.lit(stop)).cast("string"))
        try:
            write_copy(df.union(bad), table)
        except Exception as error:
            if stop not in str(error):
                raise
            return []
        raise AssertionError("the write was to break off")
    path = write_copy(df, table)
    if stop == "before_switch":
        return [path]
    return [switch_table(spark, table, path)]


def interrupted_rebuild_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break off a full replacement at three moments; what readers find then, and after a second run."""
    business = [c for c in LEDGER_COLUMNS if c != "_loaded_at"]
    old = ledger(spark, data_dir)
    new = stage(current_versions(feed(spark, data_dir)).withColumn("_loaded_at", load_time()).select(*LEDGER_COLUMNS), "rebuilt-orders")
    same = lambda a, b: sum(multiset_diff(a.select(*business), b.select(*business), by=["order_date"]).first()) == 0
    results = []
    for stop in ("while_writing", "before_switch", "after_switch"):
        table = new_table_name(f"rebuild_{stop}")
        ensure_table(spark, table, old.schema, (), new_folder(spark, "rebuild"))
        replace_table(old, table)
        leftovers = broken_replacement(new, table, stop)
        found = spark.table(table)
        seen = (stop, found.count(), same(found, new if stop == "after_switch" else old))
        replace_table(new, table)
        for folder in leftovers:
            remove_folder(spark, folder)
        found = spark.table(table)
        results.append((*seen, found.count(), same(found, new)))
    return spark.createDataFrame(results, "stop string, rows_after_stop bigint, whole boolean, rows_after_retry bigint, complete boolean")
