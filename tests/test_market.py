"""The price index, lost links and the full refresh against brute-force versions."""

import datetime as dt
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from kavel.operators import clean
from kavel.operators.extract import scrape_records
from kavel.operators.price_index import price_index
from kavel.plans import batch
from kavel.plans import common as C
from kavel.sources import messages as M
from conftest import data_dir

ORIGIN = "https://www.woonsite.example"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def quarter(day):
    return dt.date(day.year, (day.month - 1) // 3 * 3 + 1, 1)


def test_price_index_is_the_fit_over_single_listings(spark, folder):
    homes = [r for r in batch.market_periods(spark, folder).collect()
             if r.last_asking_price > 0 and r.surface_area > 0 and r.listing_type is not None]
    keys = [(r.city, quarter(r.sell_date)) for r in homes]
    types = [re.split(r"[(,]", r.listing_type, maxsplit=1)[0].strip() for r in homes]
    places = {k: i for i, k in enumerate(sorted(set(keys)))}
    kinds = {t: len(places) + i for i, t in enumerate(sorted(set(types)))}
    design = np.zeros((len(homes), len(places) + len(kinds) + 1))
    for row, (key, kind, home) in enumerate(zip(keys, types, homes)):
        design[row, [places[key], kinds[kind]]] = 1
        design[row, -1] = np.log(home.surface_area)
    effects = np.linalg.lstsq(design, np.log([r.last_asking_price for r in homes]), rcond=1e-10)[0]
    got = {(r.city, r.quarter): r for r in batch.price_index_by_city_quarter(spark, folder).collect()}
    assert set(got) == set(places)
    rank = np.linalg.matrix_rank(design, tol=1e-7)
    for key, row in got.items():
        assert row.n == keys.count(key)
        base = min((k for k in places if k[0] == key[0]), key=lambda k: (-keys.count(k), k))
        difference = np.zeros(design.shape[1])
        difference[places[key]] += 1
        difference[places[base]] -= 1
        if np.linalg.matrix_rank(np.vstack((design, difference)), tol=1e-7) > rank:
            assert row.price_index is None
        else:
            assert row.price_index == pytest.approx(100 * np.exp(difference @ effects), rel=1e-6)


def test_price_index_of_a_quarter_that_shares_no_type_is_null(spark):
    # Sales made up for the test: villas and flats meet in no quarter.
    sales = [("Tilburg", dt.date(2024, 1, 5), "Villa", 100, 100), ("Tilburg", dt.date(2024, 1, 9), "Villa", 200, 200),
             ("Tilburg", dt.date(2024, 4, 5), "Villa", 200, 100), ("Tilburg", dt.date(2024, 8, 1), "Flat", 90, 50),
             ("Tilburg", dt.date(2024, 8, 1), None, 90, 50), ("Tilburg", dt.date(2024, 11, 1), "Flat", 0, 50)]
    schema = "city string, sell_date date, listing_type string, last_asking_price int, surface_area long"
    got = {r.quarter.month: (r.n, r.price_index) for r in price_index(spark.createDataFrame(sales, schema)).collect()}
    assert got == {1: (2, 100.0), 4: (1, pytest.approx(200)), 7: (1, None)}
    assert price_index(spark.createDataFrame([], schema)).count() == 0


def test_lost_links(spark, folder, tmp_path):
    def read(sql):
        return duckdb.connect().execute(sql.replace("{", f"read_parquet('{folder}/").replace("}", ".parquet')")).fetchall()

    sent = {r.url for r in batch.decode_link_messages(spark, folder).where("valid").collect()}
    known = {u for u in sent | {u for (u,) in read("SELECT url FROM {seen_links}")} if u and u.startswith("/detail/")}
    stored = {u for (u,) in read("SELECT url FROM {listings}")} | {
        r.url for r in batch.clean_records(spark, folder).select("url").collect()}
    fetches, records = defaultdict(int), defaultdict(int)
    for (url,) in read("SELECT url FROM {captures} WHERE kind = 'detail'"):
        fetches[url] += 1
    for r in batch.decode_record_messages(spark, folder).select("record").collect():
        records[(r.record or {}).get("url")] += 1
    expected = set()
    for link in known:
        page = ORIGIN + link
        if page not in stored:
            stage = "record" if records[page] else "page" if fetches[page] else "link"
            expected.add((link, stage, fetches[page], records[page]))
    got = batch.requeue_lost_links(spark, folder, out_dir=str(tmp_path / "lost")).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    messages = M.decode_link_messages(M.read_link_messages(spark, str(tmp_path / "lost/messages"))).collect()
    assert all(m.valid for m in messages) and {m.url for m in messages} == {r.url for r in got}


def test_full_refresh(spark, folder, tmp_path):
    links = {r.url for r in batch.decode_link_messages(spark, folder).where("valid").collect()}
    links |= {r.url for r in batch.crawl_frontier(spark, folder, out_dir=str(tmp_path / "crawl")).collect()}
    pages = {r.capture_id for r in C.captures(spark, folder).select("capture_id", "url").collect()
             if r.url and r.url.removeprefix(ORIGIN) in links and r.url.startswith(ORIGIN)}
    scraped = M.encode_record_messages(scrape_records(C.captures(spark, folder))).selectExpr(
        "capture_id AS msg_id", "CAST(NULL AS timestamp_ntz) AS enqueued_at", "'' AS worker", "value")
    typed = clean.valid_records(clean.typed_records(M.decode_record_messages(scraped))).collect()
    records = [((r.scraped_at, r.url, 1, "", r.msg_id), r) for r in typed if r.msg_id in pages]
    records += [((r.scraped_at, r.url, 0, r.value, 0), r) for r in C.valid_records(spark, folder).collect()]
    homes = {r.funda_id: r for r in C.stored_listings(spark, folder).collect()}
    firsts = {}
    for order, record in records:
        if record.funda_id not in homes and (
                record.funda_id not in firsts or order < firsts[record.funda_id][0]):
            firsts[record.funda_id] = (order, record)
    groups = defaultdict(list)
    for r in [*C.stored_listings(spark, folder).collect(), *(r for _, r in firsts.values())]:
        needed = (r.last_asking_price, r.surface_area, r.sell_duration, r.sell_date, r.offer_since, r.energy_label)
        if None not in needed and r.city in ("Amsterdam", "Rotterdam", "Den", "Groningen", "Tilburg", "Eindhoven", "Utrecht"):
            groups[r.sell_date.replace(day=1), r.city].append((r.last_asking_price, r.sell_duration, r.surface_area))
    expected = {k: (len(v), *(pytest.approx(sum(x) / len(v)) for x in zip(*v))) for k, v in groups.items()}
    out = str(tmp_path / "refresh")
    for _ in range(2):  # nothing is pending the second time
        got = {(r.sell_month, r.city): (r.n, r.avg_price, r.avg_days, r.avg_area)
               for r in batch.full_refresh(spark, folder, out_dir=out).collect()}
        assert got == expected
    log = spark.read.parquet(f"{out}/load_log").orderBy("batch_id").collect()
    assert [(r.outcome, r.n_rows) for r in log] == [("success", len(firsts)), ("success", 0)]
