"""Change log, rebuilds, upkeep of derived tables and restarts: against reference SQL, and by hand on small rows."""

import os

import pytest
from pyspark.sql import functions as F

from steadyload.operators import keysets
from steadyload.operators.tables import ensure_table
from steadyload.operators.writes import stage
from steadyload.plans import changes, loads, rebuilds, upkeep
from steadyload.plans.common import LEDGER_COLUMNS, new_order_target, order_target_rows
from steadyload.plans.feed import current_versions
from steadyload.sources.feed import FEED_SCHEMA
from steadyload.workspace import new_folder, new_table_name
from tests.comparing import compare, duck

CASES = [
    (changes.order_change_log, changes.ORDER_CHANGE_LOG_SQL),
    (changes.revenue_restatements, changes.REVENUE_RESTATEMENTS_SQL),
    (rebuilds.checked_run_load, rebuilds.CHECKED_RUN_LOAD_SQL),
    (rebuilds.corrected_order_rebuild, rebuilds.CORRECTED_ORDER_REBUILD_SQL),
    (upkeep.refresh_day_revenue, upkeep.REFRESH_DAY_REVENUE_SQL),
    (upkeep.sync_reporting_copy, upkeep.SYNC_REPORTING_COPY_SQL),
    (loads.day_overwrite_backfill, loads.DAY_OVERWRITE_BACKFILL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert compare(job(spark, data_dir).drop("_loaded_at"), duck(data_dir), sql) == []


def later(sql):
    """The reference SQL for the last days only."""
    return sql.replace("2024-04-06", "2024-04-26").replace("2024-04-08", "2024-04-27")


def test_index_and_undo_match_sql(spark, sf001):
    index = upkeep.order_day_index(spark, sf001, since="2024-04-26")
    assert compare(index, duck(sf001), later(upkeep.ORDER_DAY_INDEX_SQL)) == []
    target = upkeep.undo_day_load(spark, sf001, since="2024-04-26", bad_day="2024-04-27")
    assert compare(target.drop("_loaded_at"), duck(sf001), later(upkeep.UNDO_DAY_LOAD_SQL)) == []


def version(order, status, load, qty=1, day="2024-01-01", at="2024-01-01 00:00:00", run=1):
    return (order, "C1", "pen", qty, 2.0, status, day, at, load, run)


def feed_of(spark, rows):
    names = [f.name for f in FEED_SCHEMA]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, product string, qty long, unit_price double, status string, order_date string, updated_at string, load_date string, run_id long")
    return df.select(*[F.col(n).cast(FEED_SCHEMA[n].dataType) for n in names])


def test_only_real_changes_are_logged(spark):
    rows = [
        version("a", "PENDING", "2024-01-01"),
        version("a", "PENDING", "2024-01-02"),  # sent again
        version("a", "OLD", "2024-01-03", at="2023-12-31 00:00:00"),  # older than what is known
        version("a", "SHIPPED", "2024-01-04", qty=None, at="2024-01-02 00:00:00"),
        version(" ", "PENDING", "2024-01-01"),
    ]
    found = changes.change_log(feed_of(spark, rows)).orderBy("load_date").collect()
    assert [(r.load_date, r.change, r.changed, r.qty) for r in found] == [("2024-01-01", "INSERT", [], 1), ("2024-01-04", "UPDATE", ["qty", "status"], None)]


def test_newest_rows_are_found_within_one_exchange(spark):
    rows = stage(feed_of(spark, [version("a", "PENDING", "2024-01-01")]), "newest-rows")
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (current_versions(rows), changes.daily_states(rows))]
    for plan in plans:
        steps = [line.split("- ")[-1].split("(")[0].split(" ")[0] for line in plan.splitlines()]
        assert steps.count("Exchange") == 1 and "Sort" not in steps[steps.index("Exchange"):]


def test_incomplete_runs_are_held_with_their_reasons(spark):
    rows = [version("a", "x", "d", run=1), version("b", "x", "d", run=2), version("c", "x", "d", run=3), version("d", None, "d", run=4), version("e", "x", "d", run=5)]
    log = spark.createDataFrame([(1, "SUCCESS", 1), (2, None, None), (3, "SUCCESS", 2), (4, "SUCCESS", None)], "run_id long, outcome string, rows_extracted long")
    reasons = {r.run_id: r.reasons for r in rebuilds.judged_runs(feed_of(spark, rows), log).collect()}
    assert reasons == {1: [], 2: ["no successful run"], 3: ["fewer rows than reported"], 4: ["status missing in every row"], 5: ["no successful run"]}


def test_loads_are_undone_in_any_order(spark):
    start = feed_of(spark, [version("a", "start", "d"), version("a", "copy", "d"), version("b", "start", "d", day="2024-01-02")])
    feed = feed_of(spark, [version("a", "one", "1", day="2024-01-05"), version("n", "one", "1"), version("a", "two", "2"), version("b", "two", "2"), version("c", "two", "2")])
    table = new_order_target(spark, start.withColumn("_loaded_at", F.col("updated_at")).select(*LEDGER_COLUMNS), "undone")
    history = new_table_name("history")
    ensure_table(spark, history, upkeep.HISTORY_SCHEMA, ["load"], new_folder(spark, "history"))
    for day in ("1", "2"):
        upkeep.remember_load(loads.merge_day(spark, feed, table, day, keep_changes=True).changes, history, day)
    found = lambda: sorted((r.order_id, r.status) for r in order_target_rows(spark, table).collect())
    with pytest.raises(ValueError, match="not in the history"):
        upkeep.undo_load(spark, table, history, "0")
    upkeep.undo_load(spark, table, history, "1")
    assert found() == [("a", "two"), ("a", "two"), ("b", "two"), ("c", "two")]
    upkeep.undo_load(spark, table, history, "2")
    assert found() == [("a", "copy"), ("a", "start"), ("b", "start")]


def test_loads_of_many_keys_are_undone_in_any_order(spark, monkeypatch):
    monkeypatch.setattr(keysets, "FEW_KEYS", 0)
    test_loads_are_undone_in_any_order(spark)


def test_reports_add_up(spark, sf001):
    rows = upkeep.load_history_audit(spark, sf001, since="2024-04-28").orderBy("seq").collect()
    before = spark.read.parquet(f"{sf001}/order_ledger.parquet").count()
    for row in rows:
        assert row.target_rows == before + row.inserted - row.deleted and row.written == row.inserted + row.updated
        before = row.target_rows
    assert [r.load for r in rows] == ["2024-04-28", "2024-04-29", "fixes"] and rows[-1].deleted > 0


def test_reversed_ranges_are_refused(spark, sf001):
    with pytest.raises(ValueError, match="reversed"):
        loads.day_overwrite_backfill(spark, sf001, "2024-02-01", "2024-01-01")
