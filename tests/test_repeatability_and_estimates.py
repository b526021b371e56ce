"""Rerun checks and the approximate and learned jobs, against brute force."""

import math
import os

from pyspark.sql import functions as F

from steadyload.plans import forecasting, rerun, revenue
from tests.comparing import duck


def test_rerun_check_flags_only_append(spark, sf001):
    rows = {(r["load"], r["run"]): r for r in rerun.rerun_check(spark, sf001).collect()}
    batch = duck(sf001).sql("SELECT count(*) FROM order_feed WHERE load_date = '2024-02-15'").fetchall()[0][0]
    assert rows[("append_load", 2)]["added"] == batch
    assert rows[("append_load", 3)]["added"] == 2 * batch
    for load in ["partition_overwrite_load", "merge_upsert_load", "daily_order_load"]:
        assert rows[(load, 2)]["repeatable"] and rows[(load, 3)]["repeatable"]


def test_approx_top_products_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r["product_key"]: r["rows"] for r in revenue.approx_top_products(spark, data_dir).collect()}
    text = revenue.product_key_function()
    exact: dict[str, int] = {}
    for (product,) in duck(data_dir).sql("SELECT product FROM order_feed WHERE product IS NOT NULL").fetchall():
        key = text(product)
        exact[key] = exact.get(key, 0) + 1
    n = sum(exact.values())
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
    for key, estimate in got.items():
        assert abs(estimate - exact[key]) <= 0.001 * n


def test_failure_model_beats_constant_rate(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    scored = forecasting.run_failure_model(spark, data_dir)
    con = duck(data_dir)
    prior = con.sql(
        "SELECT avg(CASE WHEN outcome = 'SUCCESS' THEN 0.0 ELSE 1.0 END) FROM job_runs "
        "WHERE load_date IS NOT NULL AND trim(load_date) <> '' AND load_date < '2024-04-01'"
    ).fetchall()[0][0]
    labels = dict(
        con.sql(
            "SELECT run_id, CASE WHEN outcome = 'SUCCESS' THEN 0 ELSE 1 END FROM job_runs "
            "WHERE load_date IS NOT NULL AND trim(load_date) <> '' AND load_date >= '2024-04-01'"
        ).fetchall()
    )
    preds = {r["run_id"]: r["p_fail"] for r in scored.collect()}
    assert set(preds) == set(labels)

    def loss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model = sum(loss(preds[k], y) for k, y in labels.items()) / len(labels)
    base = sum(loss(prior, y) for y in labels.values()) / len(labels)
    assert model <= base + 0.01


def test_approx_customers_within_tolerance(spark, sf001):
    got = {r["load_date"]: (r["rows"], r["customers"]) for r in revenue.approx_customers_per_day(spark, sf001).collect()}
    exact = duck(sf001).sql(
        "SELECT load_date, count(*), count(DISTINCT customer_id) FROM order_feed GROUP BY load_date"
    ).fetchall()
    for day, rows, customers in exact:
        assert got[day][0] == rows
        assert abs(got[day][1] - customers) <= max(2, 0.05 * customers)
