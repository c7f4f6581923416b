"""Every query with reference SQL returns what the SQL states, on the sf0.01
tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, duck
from velostar import jobs
from velostar.plans.sql import available, reference_sql

# Ordered reports: their row order is part of the result.
ORDERED = {"regional_demand", "profit_drivers", "inventory_efficiency", "efficiency_stars",
           "portfolio_rationalization"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_dir, folder, name):
    source = data_dir / folder
    df = getattr(jobs, name)(spark, str(source))
    result = duck(source).execute(reference_sql(name))
    columns = [d[0] for d in result.description]
    assert df.columns == columns
    assert_same_rows(df.collect(), result.fetchall(), ordered=name in ORDERED)
