"""Tests for empty input handling in plans that have no plain SQL equivalent."""

import pytest

from skyhex.plans import catalog
from skyhex.plans.plain_sql import plan_names

PLANS = catalog.all_plans()


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", sorted(PLANS.keys() - plan_names()))
def test_plan_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []
