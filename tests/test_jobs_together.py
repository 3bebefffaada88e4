"""Jobs that hand their output on: crawl runs, and from pages through messages to a report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kavel.plans import batch
from kavel.plans.common import LOADS_CONF
from kavel.schemas import CAPTURES, LISTINGS
from kavel.sources.messages import decode_link_messages, decode_record_messages, read_link_messages
from helpers import queue
from test_extract import SEEDS, detail_page, search_page


@pytest.fixture()
def base(spark, tmp_path):
    folder = str(tmp_path / "tables")
    at = dt.datetime(2025, 8, 1, 10, 0, 0)
    site = "https://www.woonsite.example"
    # Pages made up for the test: two result pages and a detail page for each seed.
    rows = [(i, f"{site}/zoeken?search_result={i}", "search", "tilburg", "Crawler-1", 200, at,
             search_page([f"/detail/koop/tilburg/huis-{i}/{n}/" for n in (i, 9)])) for i in (1, 2)]
    rows += [(10 + i, f"{site}/detail/koop/{s['city_slug']}/{s['slug']}/{s['id']}/", "detail", None, "Scraper-1", 200,
              at, detail_page(s)) for i, s in enumerate(SEEDS)]
    spark.createDataFrame(rows, CAPTURES).write.parquet(f"{folder}/captures.parquet")
    spark.createDataFrame([], LISTINGS).write.parquet(f"{folder}/listings.parquet")
    spark.createDataFrame([], "url string").write.parquet(f"{folder}/seen_links.parquet")
    return folder


def test_crawls_keep_the_messages_of_earlier_runs(spark, base, tmp_path):
    out = str(tmp_path / "crawl")
    first = {r["url"] for r in batch.crawl_frontier(spark, base, out_dir=out).collect()}
    assert len(first) == 4
    assert batch.crawl_frontier(spark, base, out_dir=out).count() == 0
    messages = decode_link_messages(read_link_messages(spark, f"{out}/messages"))
    assert {r["url"] for r in messages.collect()} == first


def test_emitted_links_stay_on_disk(spark, base, tmp_path):
    out = str(tmp_path / "seen")
    assert batch.drop_seen_links(spark, base, out_dir=out).count() == 4
    assert batch.drop_seen_links(spark, base, out_dir=out).count() == 0
    assert spark.read.parquet(f"{out}/emitted").count() == 4


def test_pages_reach_a_report_through_messages_and_a_load(spark, base, tmp_path):
    scraped, loaded = str(tmp_path / "scraped"), str(tmp_path / "loaded")
    batch.scrape_records(spark, base, out_dir=scraped)
    table = batch.write_listings(spark, base, out_dir=loaded, messages=f"{scraped}/messages")
    assert {r["funda_id"] for r in table.collect()} == {s["id"] for s in SEEDS}
    assert batch.price_trend(spark, base).count() == 0
    spark.conf.set(LOADS_CONF, f"{loaded}/table")
    try:
        assert batch.price_trend(spark, base).count() > 0
    finally:
        spark.conf.unset(LOADS_CONF)


def test_only_whole_json_objects_decode(spark):
    # Texts made up for the test; only the first is one JSON object.
    texts = ['{"a": "b"}', '{"a": "b"} more', '{"a": "b"}{"c": "d"}', "{'a': 'b'}", '["a"]', "", None]
    got = {r["msg_id"]: r["record"] for r in decode_record_messages(queue(spark, texts)).collect()}
    assert got == {0: {"a": "b"}, **{i: None for i in range(1, 7)}}


def test_scrape_times_do_not_depend_on_the_session_time_zone(spark, base):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")
    try:
        caps = spark.read.parquet(f"{base}/captures.parquet").withColumn(
            "fetched_at", F.lit("2025-03-30 02:30:05.9").cast("timestamp_ntz"))
        from kavel.operators.extract import identify_listings
        assert {r["scraped_at"] for r in identify_listings(caps).collect()} == {"2025-03-30 02:30:05"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
