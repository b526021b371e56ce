"""Repeatability checks: run a load again and see whether the table moves.

A load is safe to repeat when the table after run k equals the table after
run 1 as a multiset of rows, audit columns aside. The first run's table is
snapshotted to shared storage (the live table keeps changing), and each
later table is compared with one grouped union - no rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from steadyload.operators.checks import multiset_diff
from steadyload.operators.writes import stage
from steadyload.plans import loads
from steadyload.plans.common import feed, ledger, new_order_target, order_target_rows

AUDIT_COLUMNS = ["_loaded_at", "updated_at"]


@dataclass(frozen=True)
class Load:
    """A load under test: build its starting table, run it once, read the table."""

    name: str
    start: Callable[[SparkSession, str], str]
    run: Callable[[SparkSession, str, str], None]
    read: Callable[[SparkSession, str], DataFrame]


def _ledger_start(purpose: str) -> Callable[[SparkSession, str], str]:
    return lambda spark, data_dir: new_order_target(spark, ledger(spark, data_dir), purpose)


def _feed_run(step) -> Callable[[SparkSession, str, str], None]:
    def run(spark: SparkSession, data_dir: str, table: str) -> None:
        step(spark, feed(spark, data_dir), table)

    return run


def standard_loads() -> dict[str, Load]:
    """The project's loads with their default parameters and starting tables."""
    initial = ("2024-01-14", "2024-01-15", "2024-01-16")
    return {
        "append_load": Load(
            "append_load",
            _ledger_start("rerun_append"),
            _feed_run(lambda s, f, t: loads.append_day(s, f, t, "2024-02-15")),
            order_target_rows,
        ),
        "partition_overwrite_load": Load(
            "partition_overwrite_load",
            lambda spark, data_dir: loads.partition_overwrite_start(spark, feed(spark, data_dir), initial),
            _feed_run(lambda s, f, t: loads.partition_overwrite_day(s, f, t, "2024-01-16")),
            lambda spark, table: spark.table(table),
        ),
        "named_partition_load": Load(
            "named_partition_load",
            loads.named_partition_start,
            _feed_run(lambda s, f, t: loads.named_partition_day(s, f, t, "2024-02-15")),
            lambda spark, table: spark.table(table),
        ),
        "merge_upsert_load": Load(
            "merge_upsert_load",
            _ledger_start("rerun_merge"),
            _feed_run(lambda s, f, t: loads.merge_day(s, f, t, "2024-01-15")),
            order_target_rows,
        ),
        "daily_order_load": Load(
            "daily_order_load",
            _ledger_start("rerun_daily"),
            _feed_run(lambda s, f, t: loads.daily_job(s, f, "2024-02-15", catalog="", schema="default", table=t)),
            order_target_rows,
        ),
    }


def _compared(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in AUDIT_COLUMNS if c in df.columns])


def rerun_rows(spark: SparkSession, data_dir: str, load: Load, runs: int) -> list[tuple]:
    table = load.start(spark, data_dir)
    load.run(spark, data_dir, table)
    first = stage(_compared(load.read(spark, table)), f"rerun-snapshot-{load.name}")
    rows = []
    for run in range(2, runs + 1):
        load.run(spark, data_dir, table)
        diff = multiset_diff(first, _compared(load.read(spark, table)), by=["order_date"]).first()
        rows.append((load.name, run, diff["added"], diff["removed"], diff["added"] == 0 and diff["removed"] == 0))
    return rows


def rerun_check(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Rows added and removed by runs 2..``runs`` of each load against run 1."""
    chosen = ["append_load", "partition_overwrite_load", "merge_upsert_load", "daily_order_load"]
    every = standard_loads()
    rows = [row for name in chosen for row in rerun_rows(spark, data_dir, every[name], runs)]
    return spark.createDataFrame(rows, "load string, run int, added bigint, removed bigint, repeatable boolean")


def runs_until_stable(spark: SparkSession, data_dir: str, load: Load, limit: int) -> int | None:
    table = load.start(spark, data_dir)
    load.run(spark, data_dir, table)
    previous = stage(_compared(load.read(spark, table)), f"stable-{load.name}")
    for run in range(2, limit + 1):
        load.run(spark, data_dir, table)
        current = stage(_compared(load.read(spark, table)), f"stable-{load.name}")
        diff = multiset_diff(previous, current, by=["order_date"]).first()
        if diff["added"] == 0 and diff["removed"] == 0:
            return run
        previous = current
    return None


def rerun_until_stable(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Runs each load needs before the table stops changing (null if not within ``limit``)."""
    rows = []
    for name, load in standard_loads().items():
        k = runs_until_stable(spark, data_dir, load, limit)
        rows.append((name, k, k is not None))
    return spark.createDataFrame(rows, "load string, runs_until_stable int, stable boolean")
