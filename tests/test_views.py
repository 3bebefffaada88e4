"""SQL over the registered views agrees with the jobs."""

from kavel.compare import diff
from kavel.plans import batch
from kavel.plans.views import register_views
from conftest import data_dir


def test_views_answer_sql(spark):
    folder = data_dir("sf0.01")
    names = register_views(spark, folder)
    assert {"record_queue", "listings", "market_periods", "clean_records", "reject_log"} <= set(names)
    got = spark.sql("SELECT sell_month, city, avg(last_asking_price) AS avg_price "
                    "FROM market_periods GROUP BY sell_month, city").collect()
    assert diff(got, batch.price_trend(spark, folder).collect()) is None
    n_clean = spark.sql("SELECT count(*) FROM clean_records").collect()[0][0]
    n_reject = spark.sql("SELECT count(*) FROM reject_log").collect()[0][0]
    assert n_clean + n_reject == spark.sql("SELECT count(*) FROM record_queue").collect()[0][0]


def test_dashboard_views_for_one_city_and_all(spark, tmp_path):
    folder = data_dir("sf0.01")
    one = {r["view"]: r["n_rows"] for r in batch.dashboard_views(spark, folder, "Rotterdam",
                                                                  out_dir=str(tmp_path / "a")).collect()}
    assert len(one) == 10
    assert one["monthly_sales"] == batch.monthly_sales(spark, folder, "Rotterdam").count()
    every = {r["view"] for r in batch.dashboard_views(spark, folder, "Alle", out_dir=str(tmp_path / "b")).collect()}
    assert every == set(one) - {"price_by_type", "price_by_neighborhood"}
