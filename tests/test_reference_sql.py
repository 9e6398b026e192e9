"""Queries that DuckDB can state exactly, compared with their reference SQL beside the code."""

from __future__ import annotations

import glob
import os

import pytest

from compare import assert_same_rows, duck_rows, duck_with_tables, spark_rows
from strato.plans import jobs

LIBRARY = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "strato")
SQL = {os.path.basename(p)[:-4]: p for p in glob.glob(os.path.join(LIBRARY, "**", "*.sql"), recursive=True)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    with open(SQL[name]) as fh:
        expected = duck_rows(duck_with_tables(path).sql(fh.read()))
    got = spark_rows(getattr(jobs, name)(spark, path))
    assert_same_rows(got, expected)
