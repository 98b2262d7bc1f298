"""Every query with reference SQL returns the same rows as DuckDB, at sf0.01 and on the odd tables."""

import os

import pytest

from fleetspark.plans.catalog import find
from fleetspark.plans.oracle import reference_sql
from tests.compare import assert_same_rows

SQL = reference_sql()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, tables, name):
    folder = os.path.join(data_root, tables)
    assert_same_rows(find(name)(spark, folder), SQL[name], folder)
