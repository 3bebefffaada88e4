"""Jobs over stored pages and listings against plain regular expressions and Python."""

import html
import json
import re
from collections import defaultdict

import pytest

from kavel.plans import batch, common

from conftest import data_dir

ORIGIN = "https://www.woonsite.example"


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def pages(spark, folder):
    return spark.read.parquet(f"{folder}/captures.parquet").collect()


def result_hrefs(page):
    block = re.search(r'<div class="[^"]*flex flex-col gap-3 mt-4[^"]*">(.*)', page["html"], re.S)
    inside = re.split(r'<nav|<div class="pag|</main', block[1])[0] if block else ""
    return {html.unescape(h) for h in re.findall(r'<a [^>]*href="([^"]*)"', inside)}


def test_detail_links_and_those_not_stored(spark, folder, pages):
    want = {(p["capture_id"], h) for p in pages if p["kind"] == "search" and p["html"]
            for h in result_hrefs(p) if h.startswith("/detail/")}
    found = [tuple(r) for r in batch.detail_links(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    stored = {r["url"] for r in spark.read.parquet(f"{folder}/listings.parquet").collect()}
    left = {link for link in want if ORIGIN + link[1] not in stored}
    assert {(r["capture_id"], r["href"]) for r in batch.drop_stored_links(spark, folder).collect()} == left != want


def test_about_box_and_sale_history(spark, folder, pages):
    def text(pattern, page):
        box = re.search(r'<div id="about".*?(?=<section|$)', page["html"], re.S)
        found = next((m for m in re.findall(pattern, box[0] if box else "") if m), None)
        return found and html.unescape(found)

    details = [p for p in pages if p["kind"] == "detail" and p["html"]]
    want = {(p["capture_id"], text(r"<h1[^>]*><span[^>]*>([^<]*)", p), text(r'<span class="text-neutral-40[^>]*>([^<]*)', p),
             text(r'<a class="ml-2 text-secondary-70[^>]*>([^<]*)', p)) for p in details}
    assert {tuple(r) for r in batch.extract_about_box(spark, folder).collect()} == want
    history = set()
    for p in details:
        section = re.search(r'<section class="mt-6 border-b border-neutral-20.*?</section>', p["html"], re.S)
        pairs = re.findall(r"<dt>([^<]*)</dt>\s*<dd>([^<]*)", section[0] if section else "")
        history |= {(p["capture_id"], i, html.unescape(k), html.unescape(v) or None)
                    for i, (k, v) in enumerate(pair for pair in pairs if pair[0])}
    assert {tuple(r) for r in batch.extract_sale_history(spark, folder).collect()} == history


def test_blocked_page_rates(spark, folder):
    want = defaultdict(lambda: [0] * 6)
    for r in common.flagged_captures(spark, folder).collect():
        for i, hit in enumerate((True, r["is_captcha"], r["is_outage"], r["status"] == 403, r["status"] == 429,
                                 r["status"] is None)):
            want[r["fetched_at"].date(), r["kind"]][i] += hit
    got = {tuple(r[:2]): r for r in batch.blocked_page_rate_daily(spark, folder).collect()}
    assert {k: list(r[2:8]) for k, r in got.items()} == dict(want)
    assert all(r["captcha_share"] == r["captchas"] / r["pages"] for r in got.values())


def test_stored_listings_are_read_with_their_labels(spark, folder):
    raw = {r["id"]: r.asDict() for r in spark.read.parquet(f"{folder}/listings.parquet").collect()}
    got = {r["id"]: r.asDict() for r in batch.read_listings(spark, folder).collect()}
    assert got == {i: r | {"misc_data": json.loads(r["misc_data"])} for i, r in raw.items()}


def test_link_messages_are_written_for_the_scraper(spark, folder, tmp_path):
    links = {r["url"]: r for r in batch.crawl_frontier(spark, folder, out_dir=str(tmp_path / "crawl")).collect()}
    rows = batch.encode_link_messages_job(spark, folder, out_dir=str(tmp_path / "out")).collect()
    lines = [r["value"] for r in spark.read.text(str(tmp_path / "out" / "messages")).collect()]
    assert sorted(lines) == sorted(r["value"] for r in rows) and len(rows) == len(links)
    for r in rows:
        link = links[r["url"]]
        assert json.loads(r["value"]) == {"sender": link["sender"], "url": r["url"], "area": link["area"]}


def test_report_base_is_exported_whole(spark, folder, tmp_path):
    for _ in range(2):  # a second run replaces the first
        got = batch.export_market_base(spark, folder, out_dir=str(tmp_path)).collect()
    assert sorted(got) == sorted(batch.market_periods(spark, folder).collect())
    assert next((tmp_path / "market_base").glob("city=*/sell_month=*"), None)


def test_pages_become_listings(spark, folder, tmp_path):
    stored = {r["funda_id"] for r in batch.read_listings(spark, folder).collect()}
    scraped = str(tmp_path / "scraped")
    batch.scrape_records(spark, folder, out_dir=scraped)
    loaded = batch.write_listings(spark, folder, out_dir=str(tmp_path / "a"), messages=f"{scraped}/messages").collect()
    got = [r["funda_id"] for r in batch.pages_to_listings(spark, folder, out_dir=str(tmp_path / "b")).collect()]
    assert len(got) == len(set(got)) and set(got) == {r["funda_id"] for r in loaded} > stored
