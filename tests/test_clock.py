"""Time buckets of timestamps without zone ignore the session time zone."""

import datetime as dt

import pytest

from kavel.functions.clock import truncate_ntz


@pytest.mark.parametrize("unit,expected", [
    ("hour", dt.datetime(2025, 3, 30, 2, 0)), ("minute", dt.datetime(2025, 3, 30, 2, 30)),
    ("day", dt.datetime(2025, 3, 30, 0, 0)),
])
def test_truncation_in_a_daylight_saving_gap(spark, unit, expected):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")
    try:
        df = spark.sql("SELECT timestamp_ntz'2025-03-30 02:30:45' AS t")
        assert df.select(truncate_ntz("t", unit)).collect()[0][0] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
