"""Readers for the tables the jobs load from."""

from steadyload.sources.feed import FEED_SCHEMA, LEDGER_COLUMNS, read_order_feed
from steadyload.sources.tables import read_table

__all__ = ["FEED_SCHEMA", "LEDGER_COLUMNS", "read_order_feed", "read_table"]
