"""Key audit on line items: their intended key repeats, so it cannot drive a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyload.operators.checks import duplicate_audit
from steadyload.plans.common import read_table


def lineitem_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate audit of ``lineitem`` on ``(l_orderkey, l_linenumber)``."""
    items = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_extendedprice")
    return duplicate_audit(items, ["l_orderkey", "l_linenumber"], F.col("l_extendedprice"))


LINEITEM_DUPLICATE_AUDIT_SQL = """
WITH k AS (SELECT l_orderkey, l_linenumber, count(*) AS copies, sum(l_extendedprice) AS amount,
             min(l_extendedprice) AS smallest FROM lineitem GROUP BY l_orderkey, l_linenumber)
SELECT sum(copies)::BIGINT AS total_rows, count(*) AS distinct_keys, (sum(copies) - count(*))::BIGINT AS surplus_rows,
  count(*) FILTER (WHERE copies > 1) AS repeated_keys, max(copies) AS max_copies,
  sum(amount) AS total_amount, sum(smallest) AS once_amount
FROM k
"""
