"""Write modes and merge on small hand-built tables, including the edge cases."""

import pytest
from pyspark.sql import functions as F

from steadyload.operators import (
    MergeKeyError,
    append,
    create_if_absent,
    ensure_table,
    replace_partition,
    replace_partitions,
    replace_table,
    upsert,
)
from steadyload.operators import keysets, writes
from steadyload.operators.merge import source
from steadyload.operators.writes import BatchShapeError
from steadyload.workspace import new_folder, new_table_name

# Made-up orders for these tests.
SCHEMA = "order_id string, customer_id string, amount double, order_date string"
ROWS = [
    ("O001", "C1", 100.0, "2024-01-14"),
    ("O002", "C2", 200.0, "2024-01-15"),
    ("O003", "C3", 150.0, "2024-01-16"),
    ("O004", "C4", 120.0, "2024-01-14"),
    ("O005", "C5", 180.0, "2024-01-15"),
    ("O006", "C6", 170.0, "2024-01-16"),
]


def day_table(spark, rows=ROWS):
    name = new_table_name("t")
    df = spark.createDataFrame(rows, SCHEMA)
    ensure_table(spark, name, df.schema, ["order_date"], new_folder(spark, "t"))
    replace_partitions(df, name)
    return name


def totals(spark, name):
    r = spark.table(name).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")).first()
    return r["n"], r["s"]


def test_dynamic_overwrite_keeps_other_days(spark):
    name = day_table(spark)
    reload = spark.createDataFrame([r for r in ROWS if r[3] == "2024-01-16"], SCHEMA)
    for _ in range(3):
        replace_partitions(reload, name)
    assert totals(spark, name) == (6, 920.0)


def test_static_overwrite_drops_other_days(spark):
    name = day_table(spark)
    replace_table(spark.createDataFrame([r for r in ROWS if r[3] == "2024-01-16"], SCHEMA), name)
    assert totals(spark, name) == (2, 320.0)


def test_empty_batch_changes_nothing_but_empties_a_named_day(spark):
    name = day_table(spark)
    empty = spark.createDataFrame([], SCHEMA)
    replace_partitions(empty, name)
    assert totals(spark, name) == (6, 920.0)
    replace_partition(empty.drop("order_date"), name, "order_date", "2024-01-15")
    assert totals(spark, name) == (4, 540.0)


def test_append_is_not_rerun_safe(spark):
    name = day_table(spark, [])
    batch = spark.createDataFrame(ROWS[:3], SCHEMA)
    for _ in range(3):
        append(batch, name)
    assert totals(spark, name) == (9, 1350.0)


def test_columns_bind_by_name_and_shape_is_checked(spark):
    name = day_table(spark, [])
    swapped = spark.createDataFrame(ROWS[:1], SCHEMA).select("customer_id", "order_id", "amount", "order_date")
    append(swapped, name)
    assert spark.table(name).first()["order_id"] == "O001"
    with pytest.raises(BatchShapeError):
        append(swapped.drop("amount"), name)


def test_empty_string_partition_value_fails_and_keeps_table(spark):
    name = day_table(spark)
    bad = spark.createDataFrame([("O009", "C9", 1.0, "")], SCHEMA)
    with pytest.raises(Exception):
        replace_partitions(bad, name)
    assert totals(spark, name) == (6, 920.0)


def test_merge_rejects_null_and_repeated_keys_before_writing(spark):
    name = day_table(spark)
    update = {"amount": source("amount")}
    with pytest.raises(MergeKeyError):
        upsert(spark.createDataFrame([(None, "C1", 1.0, "2024-01-14")], SCHEMA), name, ["order_id"], update)
    with pytest.raises(MergeKeyError):
        upsert(spark.createDataFrame([ROWS[0], ROWS[0]], SCHEMA), name, ["order_id"], update)
    assert totals(spark, name) == (6, 920.0)


def test_merge_is_rerun_safe_and_moves_rows_between_days(spark):
    name = day_table(spark)
    batch = spark.createDataFrame(
        [("O001", "C1", None, "2024-01-16"), ("O007", "C7", 50.0, "2024-01-17")], SCHEMA
    )
    update = {c: source(c) for c in ["customer_id", "amount", "order_date"]}
    upsert(batch, name, ["order_id"], update)
    first = spark.table(name).toPandas()
    upsert(batch, name, ["order_id"], update)
    second = spark.table(name).toPandas()
    assert sorted(map(tuple, first.astype(str).values)) == sorted(map(tuple, second.astype(str).values))
    moved = spark.table(name).filter("order_id = 'O001'").first()
    assert moved["order_date"] == "2024-01-16" and moved["amount"] is None
    assert spark.table(name).count() == 7


def test_merge_deletes_and_empties_a_vacated_day(spark):
    name = day_table(spark)
    batch = spark.createDataFrame([("O001", "C1", 0.0, "2024-01-14"), ("O004", "C4", 0.0, "2024-01-14")], SCHEMA)
    report = upsert(batch, name, ["order_id"], {}, delete_when=F.lit(True))
    assert report.deleted == 2
    assert spark.table(name).filter("order_date = '2024-01-14'").count() == 0
    assert totals(spark, name) == (4, 700.0)


def test_create_if_absent_writes_once(spark):
    name = new_table_name("c")
    location = new_folder(spark, "c")
    assert create_if_absent(spark.createDataFrame(ROWS[:2], SCHEMA), name, location=location)
    assert not create_if_absent(spark.createDataFrame(ROWS, SCHEMA), name, location=location)
    assert spark.table(name).count() == 2


def test_failed_static_overwrite_keeps_the_old_rows(spark, monkeypatch):
    name = day_table(spark)
    broken = F.raise_error(F.lit("no space left")).cast("double")
    monkeypatch.setattr(writes, "_balanced", lambda df, parts: df.withColumn("amount", broken))
    with pytest.raises(Exception, match="no space left"):
        replace_table(spark.createDataFrame(ROWS[:1], SCHEMA), name)
    assert totals(spark, name) == (6, 920.0)


def test_static_overwrite_empties_the_partition_without_a_day(spark):
    name = day_table(spark, [*ROWS, ("O007", "C7", 5.0, None)])
    replace_table(spark.createDataFrame(ROWS[:1], SCHEMA), name)
    assert totals(spark, name) == (1, 100.0)


def test_merge_inserts_only_new_keys_when_the_update_changes_the_key(spark):
    name = day_table(spark)
    batch = spark.createDataFrame([("O001", "C1", 1.0, "2024-01-14"), ("O010", "C9", 2.0, "2024-01-14")], SCHEMA)
    report = upsert(batch, name, ["order_id"], {"order_id": F.concat(source("order_id"), F.lit("-new"))})
    assert (report.updated, report.inserted) == (1, 1)
    assert {r.order_id for r in spark.table(name).collect()} == {"O001-new", "O010"} | {r[0] for r in ROWS[1:]}


def test_a_key_pattern_takes_about_a_byte_per_key_and_loses_no_row(spark):
    table = spark.range(120_000).selectExpr("if(id % 1000 = 0, null, concat('order-', id)) AS order_id", "id")
    keys = table.filter("id % 4 = 1").select("order_id")
    found = keysets.key_set(keys, 30_000, table, writes.stage)
    assert found.pattern.agg(F.sum(8 * F.size("__pattern"))).first()[0] < 2 * 30_000
    assert found.maybe(table).filter("id % 4 = 1").count() == 30_000
    assert found.maybe(table).count() < 40_000
    assert found.without(table).agg(F.count("*"), F.count_if(F.col("id") % 4 == 1)).first()[:] == (90_000, 0)


def test_a_batch_of_many_keys_is_found_by_pattern(spark, monkeypatch):
    monkeypatch.setattr(keysets, "FEW_KEYS", 0)
    rows = [*ROWS, ROWS[1], (None, "C7", 1.0, "2024-01-14")]
    name = day_table(spark, rows)
    batch = spark.createDataFrame([("O002", "C2", 5.0, "2024-01-16"), ("O009", "C9", 7.0, "2024-01-15")], SCHEMA)
    for inserted in (1, 0):
        report = upsert(batch, name, ["order_id"], {c: source(c) for c in ("amount", "order_date")})
        assert (report.updated, report.inserted) == (3 - inserted, inserted)
    expected = [r for r in rows if r[0] != "O002"] + [("O002", "C2", 5.0, "2024-01-16")] * 2 + [("O009", "C9", 7.0, "2024-01-15")]
    assert sorted(map(repr, map(tuple, spark.table(name).collect()))) == sorted(map(repr, expected))
