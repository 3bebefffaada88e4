"""Plan checks: native expressions in cleaning and reports, filters at the scan."""

from kavel.plans import batch
from conftest import data_dir

FOLDER = data_dir("sf0.01")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_cleaning_and_reports(spark):
    for job in (batch.clean_records, batch.reject_reasons_summary, batch.price_trend,
                batch.duration_histogram, batch.energy_label_distribution, batch.price_by_city,
                batch.loaded_price_trend, batch.price_history, batch.load_batch_counts):
        plan = plan_of(job(spark, FOLDER))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "PythonMapInArrow" not in plan and "MapInArrow" not in plan


def test_report_filters_reach_the_scan(spark):
    plan = plan_of(batch.city_filter(spark, FOLDER, "den"))
    assert "PushedFilters: [In(city, [Amsterdam,Den," in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(batch.price_trend(spark, FOLDER))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "misc_data" not in read and "title" not in read


def test_page_reading_reads_only_html_and_keys(spark):
    plan = plan_of(batch.flag_blocked_pages(spark, FOLDER))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "worker" not in read and "url" not in read
