"""Each job with a DuckDB statement gives the same rows as that statement."""

import os

import pytest

from ledgerhawk.plans import jobs, reference_sql
from ledgerhawk.sources.tables import SOURCE_TABLES

from compare import duckdb_rows, norm_rows, spark_rows

NAMES = sorted(reference_sql.statements())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sql = reference_sql.statements()[name]
    expected = duckdb_rows(data_dir, sql, SOURCE_TABLES)
    df = getattr(jobs, name)(spark, data_dir)
    got = spark_rows(df)
    assert norm_rows(got) == norm_rows(expected)
