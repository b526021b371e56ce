"""Each analytic job against its reference SQL, on the small tables and the odd ones."""

import os

import pytest

from steadyload.plans import  ledger, revenue
from tests.comparing import compare, duck


def test_sorted_listing_order(spark, sf001):
    assert compare(ledger.sorted_listing(spark, sf001), duck(sf001), ledger.SORTED_LISTING_SQL, ordered=True) == []
