"""Streaming jobs over the order feed and the run log.

Each job reads its source with ``readStream`` and handles every micro-batch
in ``foreachBatch``. A micro-batch may be replayed after a failure, so every
write is idempotent: state and output are stored per batch id in folders
that a replay overwrites whole (dynamic partition overwrite on ``epoch``),
or applied as a merge whose result does not change when applied twice. The
checkpoint records which input files were consumed, so a restart neither
skips nor repeats input. Results therefore do not depend on how the input
is split into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steadyload.functions.columns import blank, greatest_row, real_date
from steadyload.operators.merge import source, target, upsert
from steadyload.operators.tables import ensure_table
from steadyload.plans.common import FEED_COLUMNS, dealt_by_key, keyed_rows, latest_per_key, quarantine
from steadyload.sources.feed import FEED_SCHEMA, ORDER_VALUE_COLUMNS
from steadyload.workspace import new_folder, new_table_name

_EPOCH_MODE = "spark.sql.sources.partitionOverwriteMode"


def stream_path(data_dir: str, name: str) -> str:
    """Glob of a table's Parquet files under a data folder, a single file or a folder of parts.

    The streaming file source needs a folder or a pattern; this pattern
    matches both layouts and picks up files that land later.
    """
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The files at ``path`` as a stream; a batch takes all that have landed, or at most ``files_per_batch``.

    Every batch costs a pass over what earlier ones stored. Taking a backlog
    as one batch keeps the cost in step with the rows, not with the files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The order feed at ``path`` as a stream under its declared schema."""
    return file_stream(spark, path, FEED_SCHEMA, files_per_batch)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write one batch's rows under ``epoch=<id>``, replacing a replayed batch's rows."""
    spark = df.sparkSession
    previous = spark.conf.get(_EPOCH_MODE)
    spark.conf.set(_EPOCH_MODE, "dynamic")
    try:
        df.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("overwrite").partitionBy("epoch").parquet(path)
    finally:
        spark.conf.set(_EPOCH_MODE, previous)


def read_epochs(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written by earlier batches (all batches when ``before`` is None)."""
    try:
        # Batches without rows leave no files to infer a schema from.
        df = spark.read.schema(schema + ", epoch bigint").parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
            raise
        return spark.createDataFrame([], schema + ", epoch bigint")
    return df if before is None else df.filter(F.col("epoch") < before)


# --- feed upsert --------------------------------------------------------------

STREAM_TARGET_SCHEMA = T.StructType(list(FEED_SCHEMA.fields) + [T.StructField("order_day", T.DateType())])
_RANK = ["updated_at", "load_date", "run_id"]


def _ranking(side: Callable[[str], F.Column]) -> F.Column:
    """What a row is compared by: time, delivery, then the whole row."""
    return F.struct(*[side(c).alias(f"k{i}") for i, c in enumerate([*_RANK, *FEED_COLUMNS])])


def feed_batch_upsert(batch: DataFrame, table: str) -> None:
    """Bring ``table`` up to date with one batch of feed rows.

    Rows with a blank order id are quarantined; each order keeps its greatest
    row by (updated_at, load_date, run_id, whole row), and it replaces the
    stored row only when it is greater. Applying a batch twice leaves the
    same table.
    """
    rows, without_key = keyed_rows(batch)
    quarantine(without_key, "stream-feed-upsert")
    newer = _ranking(source) > _ranking(target)
    upsert(
        latest_per_key(rows, "order_id", _RANK),
        table,
        ["order_id"],
        update={c: F.when(newer, source(c)).otherwise(target(c)) for c in FEED_COLUMNS if c != "order_id"},
        derive=lambda df: df.withColumn("order_day", real_date("order_date")),
    )


def streaming_feed_upsert_to(spark: SparkSession, path: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep ``table`` current from the feed stream at ``path``."""
    run_to_end(feed_stream(spark, path, files_per_batch), lambda batch, epoch: feed_batch_upsert(batch, table), checkpoint)
    spark.catalog.refreshTable(table)


def streaming_feed_upsert(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The order target kept current from the feed read as a stream."""
    table = new_table_name("stream_target")
    ensure_table(spark, table, STREAM_TARGET_SCHEMA, ["order_day"], new_folder(spark, "stream-target"))
    streaming_feed_upsert_to(spark, stream_path(data_dir, "order_feed"), table, new_folder(spark, "stream-checkpoint"), files_per_batch)
    return spark.table(table).select(*FEED_COLUMNS)


# --- running day counts ------------------------------------------------------


def streaming_day_counts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running rows, distinct orders and last load date per order date.

    Each batch stores its per-date row counts and its distinct (date, order)
    pairs under its batch id; the running result aggregates all batches.
    No row is ever dropped for being late.
    """
    counts_path = new_folder(spark, "stream-day-counts")
    pairs_path = new_folder(spark, "stream-day-orders")

    def handle(batch: DataFrame, epoch: int) -> None:
        # The newest of some texts is found by sorting, so rows are counted per load date first: that leaves few to sort.
        loads = batch.groupBy("order_date", "load_date").agg(F.count(F.lit(1)).alias("rows"))
        write_epoch(loads.groupBy("order_date").agg(F.sum("rows").alias("rows"), F.max("load_date").alias("last_load_date")), counts_path, epoch)
        write_epoch(batch.filter(F.col("order_id").isNotNull()).select("order_date", "order_id").distinct(), pairs_path, epoch)

    run_to_end(feed_stream(spark, stream_path(data_dir, "order_feed"), files_per_batch), handle, new_folder(spark, "stream-checkpoint"))
    counts = read_epochs(spark, counts_path, "order_date string, rows bigint, last_load_date string").groupBy("order_date").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.max("last_load_date").alias("last_load_date")
    )
    orders = read_epochs(spark, pairs_path, "order_date string, order_id string").groupBy("order_date").agg(
        F.count_distinct("order_id").alias("orders")
    )
    return counts.join(orders, counts.order_date.eqNullSafe(orders.order_date), "left").select(
        counts.order_date, "rows", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "last_load_date"
    )


# --- version de-duplication --------------------------------------------------


_VERSIONS = "order_id string, updated_at timestamp_ntz, status string, first_load_date string, first_run_id bigint, deliveries bigint, resent boolean"


def batch_versions(batch: DataFrame) -> DataFrame:
    """One row per order version of a batch: its first arrival and its number of deliveries.

    Both aggregations run within one exchange of the rows by version.
    """
    key = ["order_id", "updated_at"]
    rows = dealt_by_key(batch.filter(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull()), *key)
    per_run = rows.groupBy(*key, "load_date", "run_id").agg(
        F.max(greatest_row(*ORDER_VALUE_COLUMNS)).alias("row"), F.count(F.lit(1)).alias("n")
    )
    first = F.min(F.struct("load_date", "run_id", F.col("row.status").alias("status"))).alias("f")
    return per_run.groupBy(*key).agg(first, F.sum("n").cast("bigint").alias("deliveries")).select(
        *key, "f.status", F.col("f.load_date").alias("first_load_date"), F.col("f.run_id").alias("first_run_id"), "deliveries"
    )


def streaming_version_dedupe(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Each order version passed downstream once, from its first arrival.

    A batch emits the versions no earlier batch emitted, taking the smallest
    (load_date, run_id) row of the batch, then the greatest row. Versions sent
    again are stored as ``resent``, for their deliveries only; these are
    added up at the end.
    """
    path = new_folder(spark, "stream-versions")
    key = ["order_id", "updated_at"]

    def handle(batch: DataFrame, epoch: int) -> None:
        stored = read_epochs(spark, path, _VERSIONS, before=epoch)
        earlier = stored.filter("not resent").select(*key, F.lit(True).alias("known"))
        found = batch_versions(batch).join(earlier, key, "left")
        write_epoch(found.withColumn("resent", F.col("known").isNotNull()).drop("known"), path, epoch)

    run_to_end(feed_stream(spark, stream_path(data_dir, "order_feed"), files_per_batch), handle, new_folder(spark, "stream-checkpoint"))
    versions = read_epochs(spark, path, _VERSIONS).drop("epoch")
    again = versions.filter("resent").groupBy(*key).agg(F.sum("deliveries").alias("more"))
    deliveries = (F.col("deliveries") + F.coalesce("more", F.lit(0))).cast("bigint").alias("deliveries")
    return versions.filter("not resent").join(again, key, "left").select(*key, "status", "first_load_date", "first_run_id", deliveries)


# --- failure alerts ---------------------------------------------------------

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("load_date", T.StringType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("outcome", T.StringType()),
    ]
)

_FAILS = "feed string, load_date string, started_at timestamp_ntz, run_id bigint"


def streaming_failure_alerts(spark: SparkSession, data_dir: str, attempts: int = 3, files_per_batch: int | None = None) -> DataFrame:
    """One alert per feed day when its third failed or crashed run streams in.

    Per day only the first ``attempts`` failures are kept as state, so state
    stays bounded however often a day fails. ``recovered`` marks days with a
    successful run anywhere in the log.
    """
    fails_path = new_folder(spark, "stream-failures")
    alerts_path = new_folder(spark, "stream-alerts")
    ok_path = new_folder(spark, "stream-successes")
    day = ["feed", "load_date"]
    path = stream_path(data_dir, "job_runs")
    stream = file_stream(spark, path, RUN_LOG_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, epoch: int) -> None:
        dated = batch.filter(~blank("load_date"))
        failed = dated.filter(F.col("outcome").isNull() | (F.col("outcome") == "FAILED")).select("feed", "load_date", "started_at", "run_id")
        earlier = read_epochs(spark, fails_path, _FAILS, before=epoch).drop("epoch")
        alerted = read_epochs(spark, alerts_path, "feed string, load_date string, alert_run_id bigint, first_failure_at timestamp_ntz", before=epoch)
        both = earlier.unionByName(failed)
        firsts = both.groupBy(*day).agg(F.array_sort(F.collect_list(F.struct("started_at", "run_id"))).alias("f")).select(
            *day, F.slice("f", 1, attempts).alias("f")
        )
        kept = firsts.select(*day, F.explode("f").alias("x")).select(*day, "x.started_at", "x.run_id")
        new_alerts = (
            firsts.filter(F.size("f") >= attempts)
            .join(alerted.select(*day), day, "left_anti")
            .select(*day, F.col("f")[attempts - 1]["run_id"].alias("alert_run_id"), F.col("f")[0]["started_at"].alias("first_failure_at"))
        )
        write_epoch(kept.join(earlier, [*day, "run_id"], "left_anti"), fails_path, epoch)
        write_epoch(new_alerts, alerts_path, epoch)
        write_epoch(dated.filter(F.col("outcome") == "SUCCESS").select(*day).distinct(), ok_path, epoch)

    run_to_end(stream, handle, new_folder(spark, "stream-checkpoint"))
    alerts = read_epochs(spark, alerts_path, "feed string, load_date string, alert_run_id bigint, first_failure_at timestamp_ntz")
    ok = read_epochs(spark, ok_path, "feed string, load_date string").select(*day).distinct().withColumn("recovered", F.lit(True))
    return alerts.join(ok, day, "left").select(
        *day, "alert_run_id", "first_failure_at", F.coalesce("recovered", F.lit(False)).alias("recovered")
    )


STREAMING_FAILURE_ALERTS_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY feed, load_date ORDER BY started_at, run_id) AS n
           FROM job_runs WHERE load_date IS NOT NULL AND trim(load_date) <> '' AND (outcome IS NULL OR outcome = 'FAILED'))
SELECT a.feed, a.load_date, a.run_id AS alert_run_id, f1.started_at AS first_failure_at,
  EXISTS (SELECT 1 FROM job_runs s WHERE s.feed = a.feed AND s.load_date = a.load_date AND s.outcome = 'SUCCESS') AS recovered
FROM f a JOIN f f1 ON f1.feed = a.feed AND f1.load_date = a.load_date AND f1.n = 1
WHERE a.n = 3
"""


STREAMING_FEED_UPSERT_SQL = """
SELECT order_id, customer_id, product, qty, unit_price, status, order_date, updated_at, load_date, run_id FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, load_date DESC NULLS LAST,
    run_id DESC NULLS LAST, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, product DESC NULLS LAST,
    qty DESC NULLS LAST, unit_price DESC NULLS LAST, status DESC NULLS LAST, order_date DESC NULLS LAST,
    updated_at DESC NULLS LAST, load_date DESC NULLS LAST, run_id DESC NULLS LAST) AS rn
  FROM order_feed WHERE order_id IS NOT NULL AND NOT regexp_matches(order_id, '^\\s*$')) WHERE rn = 1
"""

STREAMING_DAY_COUNTS_SQL = """
SELECT order_date, count(*) AS rows, count(DISTINCT order_id) AS orders, max(load_date) AS last_load_date
FROM order_feed GROUP BY order_date
"""

STREAMING_VERSION_DEDUPE_SQL = """
SELECT order_id, updated_at, status, load_date AS first_load_date, run_id AS first_run_id, deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY order_id, updated_at) AS deliveries,
    row_number() OVER (PARTITION BY order_id, updated_at ORDER BY load_date ASC NULLS FIRST, run_id ASC NULLS FIRST,
      order_id DESC NULLS LAST, customer_id DESC NULLS LAST, product DESC NULLS LAST, qty DESC NULLS LAST,
      unit_price DESC NULLS LAST, status DESC NULLS LAST, order_date DESC NULLS LAST, updated_at DESC NULLS LAST,
      load_date DESC NULLS LAST, run_id DESC NULLS LAST) AS rn
  FROM order_feed WHERE order_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1
"""
