"""Every job that has a reference SQL file returns the same rows as DuckDB on it."""

import pytest

from quoteflow import queries as Q
from quoteflow.queries.oracle import reference_sql
from tests.compare import diff

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    n_spark, n_duck, only_spark, only_duck, count_spark, count_duck = diff(
        getattr(Q, name)(spark, folder), folder, SQL[name])
    assert (count_spark, count_duck) == (0, 0), (name, only_spark, only_duck)
    assert n_spark == n_duck
