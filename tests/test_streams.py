"""Streams equal their batch forms, also after a stop and restart.

The capture and queue tables are split into several files by the test; the
first half is streamed, the query stops, the rest arrives, and the query is
restarted from its checkpoint.
"""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from kavel.plans import batch, streams
from kavel.streaming.windowed import hourly_status_counts
from conftest import data_dir

SOURCE = data_dir("sf0.01")


def split_copy(spark, src, dst, table, key, parts=4):
    """Copy ``table`` into ``parts`` files under ``dst/<table>.parquet`` (made for the test)."""
    df = spark.read.parquet(f"{src}/{table}.parquet")
    staging = f"{dst}/_staging_{table}"
    for i in range(parts):
        df.where(F.pmod(F.col(key) if isinstance(key, str) else key, F.lit(parts)) == i).coalesce(1).write.parquet(f"{staging}/{i}")
    return [f"{staging}/{i}" for i in range(parts)]


def arrive(pieces, dst, table, which):
    target = f"{dst}/{table}.parquet"
    os.makedirs(target, exist_ok=True)
    for i in which:
        for name in os.listdir(pieces[i]):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(pieces[i], name), os.path.join(target, f"p{i}-{name}"))


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    for t in ("listings", "seen_links", "search_areas", "writer_batches", "link_queue"):
        shutil.copy(f"{SOURCE}/{t}.parquet", f"{base}/{t}.parquet")
    caps = split_copy(spark, SOURCE, base, "captures", "capture_id")
    queue = split_copy(spark, SOURCE, base, "record_queue", "msg_id")
    return base, caps, queue


def run_twice(job, spark, staged, table, tmp_path, **kw):
    base, caps, queue = staged
    pieces = caps if table == "captures" else queue
    work = str(tmp_path / "work")
    fresh = str(tmp_path / "tables")
    shutil.copytree(base, fresh, ignore=shutil.ignore_patterns("_staging_*", "captures.parquet",
                                                                "record_queue.parquet"))
    arrive(pieces, fresh, table, [0, 1])
    job(spark, fresh, out_dir=work, max_files_per_trigger=1, **kw)
    arrive(pieces, fresh, table, [2, 3])
    return job(spark, fresh, out_dir=work, max_files_per_trigger=1, **kw), fresh


def test_scraper_stream_equals_batch(spark, staged, tmp_path):
    got, fresh = run_twice(streams.scrape_records_stream, spark, staged, "captures", tmp_path)
    expected = batch.scrape_records(spark, SOURCE, out_dir=str(tmp_path / "b"))
    key = lambda r: (r["capture_id"], r["funda_id"], tuple(sorted(r["record"].items())))
    assert sorted(map(key, got.collect())) == sorted(map(key, expected.collect()))


def test_crawler_stream_emits_each_url_once(spark, staged, tmp_path):
    got, fresh = run_twice(streams.crawl_frontier_stream, spark, staged, "captures", tmp_path)
    urls = [r["url"] for r in got.collect()]
    expected = [r["url"] for r in batch.crawl_frontier(spark, SOURCE, out_dir=str(tmp_path / "b")).collect()]
    assert len(urls) == len(set(urls)) and set(urls) == set(expected)


def test_writer_stream_loads_the_same_ids(spark, staged, tmp_path):
    got, fresh = run_twice(streams.write_listings_stream, spark, staged, "record_queue", tmp_path)
    ids = [r["funda_id"] for r in got.collect()]
    expected = {r["funda_id"] for r in batch.write_listings(spark, SOURCE, out_dir=str(tmp_path / "b")).collect()}
    assert len(ids) == len(set(ids)) and set(ids) == expected


def test_monthly_sales_stream_matches_its_table(spark, staged, tmp_path):
    got, fresh = run_twice(streams.monthly_sales_stream, spark, staged, "record_queue", tmp_path)
    from kavel.operators import load, reports
    table = load.ListingsTable(spark, f"{fresh}/listings.parquet", str(tmp_path / "work" / "table"))
    expected = reports.monthly_sales(reports.market_periods(table.read_stored()))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_windowed_status_counts_count_late_rows(spark, staged, tmp_path):
    got, fresh = run_twice(streams.status_counts_windowed, spark, staged, "captures", tmp_path)
    expected = hourly_status_counts(spark.read.parquet(f"{SOURCE}/captures.parquet"))
    assert sorted(map(tuple, got.select("window_start", "worker", "code", "n").collect())) == \
        sorted(map(tuple, expected.collect()))


def test_continuous_writer_processes_arriving_files(spark, staged, tmp_path):
    from kavel.streaming.writer import latest_monthly_sales, start_writer
    base, caps, queue = staged
    fresh = str(tmp_path / "tables")
    shutil.copytree(base, fresh, ignore=shutil.ignore_patterns("_staging_*", "captures.parquet",
                                                                "record_queue.parquet"))
    arrive(queue, fresh, "record_queue", [0])
    out = str(tmp_path / "work")
    query = start_writer(spark, f"{fresh}/record_queue.parquet", f"{fresh}/listings.parquet", out,
                         processing_time="1 second")
    try:
        query.processAllAvailable()
        arrive(queue, fresh, "record_queue", [1, 2, 3])
        query.processAllAvailable()
    finally:
        query.stop()
    from kavel.operators import load
    table = load.ListingsTable(spark, f"{fresh}/listings.parquet", f"{out}/table").read()
    expected = {r["funda_id"] for r in batch.write_listings(spark, SOURCE, out_dir=str(tmp_path / "b")).collect()}
    ids = [r["funda_id"] for r in table.collect()]
    assert len(ids) == len(set(ids)) and set(ids) == expected
    assert latest_monthly_sales(spark, out).count() > 0


def test_writer_stream_with_many_id_buckets(spark, staged, tmp_path, monkeypatch):
    import kavel.streaming.known_keys as known_keys
    monkeypatch.setattr(known_keys, "KEYS_PER_BUCKET", 20)
    got, fresh = run_twice(streams.write_listings_stream, spark, staged, "record_queue", tmp_path)
    ids = [r["funda_id"] for r in got.collect()]
    expected = {r["funda_id"] for r in batch.write_listings(spark, SOURCE, out_dir=str(tmp_path / "b")).collect()}
    assert len(ids) == len(set(ids)) and set(ids) == expected
    folders = os.listdir(str(tmp_path / "work" / "known_ids"))
    assert folders == ["buckets=10"]


def test_known_keys_are_those_of_earlier_batches(spark, tmp_path, monkeypatch):
    import kavel.streaming.known_keys as known_keys
    monkeypatch.setattr(known_keys, "KEYS_PER_BUCKET", 1)
    keys = lambda *names: spark.createDataFrame([(n,) for n in names], "key string")
    root, all_keys = str(tmp_path / "keys"), ["base", "more", *(f"k{i}" for i in range(5))]
    for n in [0, 1, 2, 2, 3]:  # batch 2 is replayed; the table is opened anew each time
        table = known_keys.KnownKeys(spark, root, lambda: keys("base", "more"))
        found = {r["key"] for r in table.known(keys(*all_keys), n).collect()}
        assert found == {"base", "more", *(f"k{i}" for i in range(n))}
        assert {r["key"] for r in table.known(keys("base"), n).collect()} <= found
        table.add(keys(f"k{n}"), n)


def test_live_workers_survive_stops(spark, tmp_path):
    """Links and pages arrive in pieces while the workers are stopped and started one by one."""
    from kavel.operators import load
    from kavel.streaming.live import Tables, starters
    fresh, out = str(tmp_path / "tables"), str(tmp_path / "live")
    os.makedirs(fresh)
    for t in ("listings", "seen_links"):
        shutil.copy(f"{SOURCE}/{t}.parquet", f"{fresh}/{t}.parquet")
    keys = {"captures": "capture_id", "record_queue": "msg_id", "link_queue": "length(value)"}
    pieces = {t: split_copy(spark, SOURCE, fresh, t, F.expr(key), 2) for t, key in keys.items()}
    inputs = Tables(*(f"{fresh}/{t}.parquet" for t in Tables.__dataclass_fields__))
    for t, which in (("captures", [0]), ("record_queue", [0]), ("link_queue", [])):
        arrive(pieces[t], fresh, t, which)
    workers = starters(spark, inputs, out, "1 second", 1)

    def work(*names):
        running = [workers[name]() for name in names]
        for query in running:
            query.processAllAvailable()
        for query in running:
            query.stop()

    work("scraper", "writer")
    work("crawler")
    arrive(pieces["link_queue"], fresh, "link_queue", [0, 1])
    work("scraper")
    arrive(pieces["captures"], fresh, "captures", [1])
    arrive(pieces["record_queue"], fresh, "record_queue", [1])
    work("crawler", "scraper", "writer")
    work("writer", "scraper", "crawler")

    refreshed = str(tmp_path / "refresh")
    batch.full_refresh(spark, SOURCE, out_dir=refreshed)
    listings = f"{SOURCE}/listings.parquet"
    want = load.ListingsTable(spark, listings, f"{refreshed}/table").read_stored()
    got = [r["funda_id"] for r in load.ListingsTable(spark, listings, f"{out}/writer/table").read_stored().collect()]
    assert len(got) == len(set(got)) and set(got) == {r["funda_id"] for r in want.collect()}
    records = spark.read.parquet(f"{out}/scraper/records")
    scraped = spark.read.parquet(f"{refreshed}/record_messages")
    assert sorted(r["msg_id"] for r in records.collect()) == sorted(r["capture_id"] for r in scraped.collect())
