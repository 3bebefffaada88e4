"""The command line runs a named job and writes its result."""

import pytest

from kavel.__main__ import find_job, main, parse_params
from conftest import data_dir


def test_cli_runs_a_report(spark, tmp_path):
    out = str(tmp_path / "trend")
    main(["price_by_type", data_dir("sf0.01"), out, "--param", "city=Rotterdam"])
    rows = spark.read.parquet(out).collect()
    assert rows and set(rows[0].asDict()) == {"listing_type_clean", "avg_price"}


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    assert parse_params(["bins=50", "city=Alle"]) == {"bins": 50, "city": "Alle"}
