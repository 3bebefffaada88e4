"""Report totals kept over several loads, and the sales forecast."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from kavel.operators import load, reports, totals
from kavel.operators.forecast import sales_forecast
from kavel.plans import batch, common

from conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_totals_after_all_loads_equal_fresh_reports(spark, tmp_path, scale):
    source, out, fresh = data_dir(scale), str(tmp_path / "out"), tmp_path / "tables"
    # Three months only, to keep the test short.
    fresh.mkdir()
    shutil.copy(f"{source}/listings.parquet", fresh / "listings.parquet")
    spark.read.parquet(f"{source}/record_queue.parquet").where(F.month("enqueued_at").isin(3, 4, 7)).write.parquet(
        str(fresh / "record_queue.parquet"))
    first = batch.incremental_reports(spark, str(fresh), out).collect()
    table = load.ListingsTable(spark, f"{fresh}/listings.parquet", f"{out}/table")
    periods = reports.market_periods(table.read_stored())
    key = lambda r: (r["report"], r["city"], r["item"])
    assert sorted(first, key=key) == sorted(totals.means(totals.report_totals(periods)).collect(), key=key)
    groups = {key(r): r for r in first}
    assert len(groups) == len(first)
    for r in reports.city_month_summary(periods).collect():
        row = groups["month", r["city"], str(r["sell_month"])]
        assert row["n"] == r["n"] and row["avg_price"] == pytest.approx(r["avg_price"])
    for r in reports.price_by_type_per_city(periods).collect():
        assert groups["type", r["city"], r["listing_type_clean"]]["avg_price"] == pytest.approx(r["avg_price"])
    for r in reports.price_by_neighborhood_per_city(periods).collect():
        assert groups["neighborhood", r["city"], r["neighborhood"]]["n"] == r["n"]
    assert len({sum(r["n"] for r in first if r["report"] == name) for name in totals.REPORTS}) == 1
    if scale == "sf0.01":
        assert table.read_stored().count() > spark.read.parquet(f"{source}/listings.parquet").count()
        assert sorted(batch.incremental_reports(spark, str(fresh), out).collect(), key=key) == sorted(first, key=key)


def test_forecast_beats_last_year(spark):
    periods = common.periods(spark, data_dir("sf0.1")).cache()
    start = dt.date(2024, 1, 1)
    actual = {(r["sell_month"], r["city"]): (r["n"], r["avg_price"]) for r in reports.city_month_summary(periods).collect()}
    forecast = sales_forecast(periods).collect()
    assert sales_forecast(periods.where(F.col("sell_date") < F.lit(start))).collect() == forecast
    cities = {r["city"] for r in periods.where(F.col("sell_date") < F.lit(start)).select("city").distinct().collect()}
    assert {(r["month"], r["city"]) for r in forecast} == {(dt.date(2024, m, 1), c) for m in range(1, 7) for c in cities}
    sales = base_sales = price = base_price = 0
    for r in forecast:
        now = actual.get((r["month"], r["city"]), (0, None))
        then = actual.get((r["month"].replace(year=2023), r["city"]), (0, None))
        sales, base_sales = sales + abs(r["predicted_sales"] - now[0]), base_sales + abs(then[0] - now[0])
        if now[0] and then[0]:
            price, base_price = price + abs(r["predicted_price"] - now[1]), base_price + abs(then[1] - now[1])
    print("sales", sales, base_sales, "price", price, base_price)
    assert sales < 0.95 * base_sales and price < 0.95 * base_price
