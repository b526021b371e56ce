"""Fragments shared by the reference SQL of the jobs (DuckDB dialect).

The reference SQL states what a job returns over the tables registered as
views under their own names; the tests compare each job with it.
"""

FEED_COLS = "order_id, customer_id, product, qty, unit_price, status, order_date, updated_at, load_date, run_id"
LEDGER_COLS = "order_id, customer_id, product, qty, unit_price, status, order_date, updated_at, _loaded_at"


def desc_all(columns: str) -> str:
    """ORDER BY terms for "greatest on every column in order, nulls lowest"."""
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in columns.split(","))


# One row per order_id: the current version of each order in the feed.
CURRENT_VERSIONS = f"""
SELECT {FEED_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
    updated_at DESC NULLS LAST, load_date DESC NULLS LAST, run_id DESC NULLS LAST,
    {desc_all(FEED_COLS)}) AS rn
  FROM order_feed WHERE order_id IS NOT NULL
) WHERE rn = 1
"""
