"""Every catalog job against its DuckDB statement, on the sf0.01 tables and on the odd copy."""

from __future__ import annotations

import pytest

from bibrank.plans import catalog, reference_sql
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

# Ranks are sums of many doubles added in engine-dependent order; compare to 9 places.
PLACES = 9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_job_matches_sql(spark, name, scale):
    base = data_dir(scale)
    df = getattr(catalog, name)(spark, base)
    assert_same_rows(df, duck(base), reference_sql.BY_QUERY[name], PLACES)
