"""Each job with reference SQL returns what DuckDB computes over the same tables."""

import duckdb
import pytest

from kavel.compare import diff
from kavel.plans import batch
from kavel.plans.reference_sql import reference_sql

from conftest import data_dir

TABLES = ["record_queue", "captures", "link_queue", "seen_links", "listings",
          "writer_batches", "search_areas"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, folder, name):
    expected = duck(folder).execute(reference_sql()[name]).fetchall()
    got = getattr(batch, name)(spark, folder).collect()
    problem = diff(got, expected)
    assert problem is None, f"{name}: {problem}"
