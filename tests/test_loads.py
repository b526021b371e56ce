"""The load jobs against reference SQL, with load-time columns left out."""

import pytest

from steadyload.plans import fixes, loads
from tests.comparing import compare, duck

LOAD_CASES = [
    (loads.merge_upsert_load, loads.MERGE_UPSERT_LOAD_SQL, ["_loaded_at"]),
    (loads.order_backfill, loads.ORDER_BACKFILL_SQL, ["_loaded_at"]),
    (loads.daily_order_load, loads.DAILY_ORDER_LOAD_SQL, ["updated_at", "_loaded_at"]),
    (loads.append_load, loads.APPEND_LOAD_SQL, ["_loaded_at"]),
    (loads.static_overwrite_load, loads.STATIC_OVERWRITE_LOAD_SQL, []),
    (loads.partition_overwrite_load, loads.PARTITION_OVERWRITE_LOAD_SQL, []),
    (loads.named_partition_load, loads.NAMED_PARTITION_LOAD_SQL, []),
    (fixes.apply_order_fixes, fixes.APPLY_ORDER_FIXES_SQL, ["_loaded_at"]),
]


@pytest.mark.parametrize("job,sql,audit", LOAD_CASES, ids=[c[0].__name__ for c in LOAD_CASES])
def test_load_matches_sql(spark, sf001, job, sql, audit):
    assert compare(job(spark, sf001).drop(*audit), duck(sf001), sql) == []
