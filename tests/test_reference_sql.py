"""Each job with reference SQL gives exactly the rows of that SQL, run by DuckDB."""

import os

import pytest

from scanfiler import jobs
from scanfiler.reference_sql import load_all
from scanfiler.streaming import jobs as stream_jobs
from tests.helpers import duckdb_connection, rows_of_duckdb, rows_of_spark

SQL = load_all()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def archive(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duckdb_connection(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, archive, name):
    folder, con = archive
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    df = job(spark, folder)
    expected = rows_of_duckdb(con, SQL[name])
    got = rows_of_spark(df)
    assert len(got) == len(expected)
    assert got == expected
