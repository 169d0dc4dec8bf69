"""Every report with a DuckDB statement returns the same rows as that statement."""

import pytest

from tests.compare import compare, duck
from tests.conftest import data_root
from tillwise.plans import jobs, reference_sql

NAMES = sorted(reference_sql.oracles())


@pytest.fixture(scope="module")
def con():
    return duck(data_root("sf0.001"))


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, con, name):
    df = getattr(jobs, name)(spark, data_root("sf0.001"))
    ok, why = compare(df, con, reference_sql.oracles()[name])
    assert ok, why
