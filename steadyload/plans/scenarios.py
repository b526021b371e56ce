"""The write modes and merges side by side on any keyed, day-partitioned batch.

These jobs take DataFrames (an order-shaped batch with a day column) and
show which write modes survive a rerun: each builds its own table, runs a
mode the stated number of times and reports the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steadyload.operators.checks import duplicate_audit
from steadyload.operators.merge import source, upsert
from steadyload.operators.tables import create_if_absent, ensure_table
from steadyload.operators.writes import append, replace_partition, replace_partitions, replace_table
from steadyload.workspace import new_folder, new_table_name


def day_table(like: DataFrame, day: str, purpose: str) -> str:
    """A fresh empty table with ``like``'s columns, partitioned by ``day``."""
    spark = like.sparkSession
    name = new_table_name(purpose)
    ordered = [f for f in like.schema.fields if f.name != day] + [like.schema[day]]
    ensure_table(spark, name, T.StructType(ordered), [day], new_folder(spark, purpose))
    return name


def per_day(table_rows: DataFrame, day: str, measure: str) -> DataFrame:
    """Rows and summed measure per day of a table."""
    return table_rows.groupBy(day).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(measure).cast(table_rows.schema[measure].dataType).alias(measure)
    )


def size(table_rows: DataFrame, measure: str) -> DataFrame:
    """Rows and summed measure of a whole table, one row."""
    return table_rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(measure), F.lit(0)).cast(table_rows.schema[measure].dataType).alias(measure),
    )


def reload_partitions(initial: DataFrame, reload: DataFrame, day: str, runs: int, purpose: str) -> DataFrame:
    """Load ``initial``, then replace the partitions ``reload`` has, ``runs`` times."""
    spark = initial.sparkSession
    table = day_table(initial, day, purpose)
    replace_partitions(initial, table)
    for _ in range(runs):
        replace_partitions(reload, table)
    return spark.table(table)


def append_times(batch: DataFrame, day: str, runs: int, purpose: str) -> DataFrame:
    """Append ``batch`` to an empty table ``runs`` times (not rerun-safe)."""
    table = day_table(batch, day, purpose)
    for _ in range(runs):
        append(batch, table)
    return batch.sparkSession.table(table)


def replace_whole(initial: DataFrame, reload: DataFrame, day: str, runs: int, purpose: str) -> DataFrame:
    """Load ``initial``, then overwrite the whole table with ``reload`` ``runs`` times."""
    table = day_table(initial, day, purpose)
    replace_partitions(initial, table)
    for _ in range(runs):
        replace_table(reload, table)
    return initial.sparkSession.table(table)


def replace_named(initial: DataFrame, rows: DataFrame, day: str, value: str, runs: int, purpose: str) -> DataFrame:
    """Load ``initial``, then replace partition ``day = value`` with ``rows`` ``runs`` times."""
    table = day_table(initial, day, purpose)
    replace_partitions(initial, table)
    for _ in range(runs):
        replace_partition(rows.drop(day), table, day, value)
    return initial.sparkSession.table(table)


def merge_times(
    start: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    day: str,
    runs: int,
    purpose: str,
    update: Sequence[str] | None = None,
    delete_when: Column | None = None,
) -> DataFrame:
    """Merge ``batch`` into a table holding ``start``, ``runs`` times.

    ``update`` lists the columns a match takes (default: all); new keys are
    inserted whole; ``delete_when`` marks batch rows that remove their match.
    """
    table = day_table(start, day, purpose)
    replace_partitions(start, table)
    columns = update if update is not None else [c for c in start.columns if c not in keys]
    for _ in range(runs):
        upsert(batch, table, keys, update={c: source(c) for c in columns}, delete_when=delete_when)
    return start.sparkSession.table(table)


def daily_upsert(
    batch: DataFrame, keys: Sequence[str], day: str, update: Sequence[str], stamp_column: str, stamp: Column, table: str | None, purpose: str
) -> str:
    """One run of a daily job on any keyed batch: create the table from the
    batch if absent, then merge it - matches take ``update`` columns."""
    stamped = batch.withColumn(stamp_column, stamp)
    if table is None:
        table = new_table_name(purpose)
    create_if_absent(stamped, table, partition_by=[day], location=new_folder(batch.sparkSession, purpose))
    upsert(stamped, table, keys, update={c: source(c) for c in update})
    return table


def audit_appends(batch: DataFrame, keys: Sequence[str], day: str, measure: str, runs: int, purpose: str) -> DataFrame:
    """Append ``batch`` ``runs`` times, then audit the table on ``keys``."""
    return duplicate_audit(append_times(batch, day, runs, purpose), keys, F.col(measure))
