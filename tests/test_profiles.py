"""Jobs without reference SQL, checked against brute-force versions in Python."""

import re
from collections import defaultdict

import duckdb
import pytest

from kavel.functions.html import Page
from kavel.plans import batch
from conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def table(folder, name, cols="*", where="true"):
    return duckdb.connect().execute(
        f"SELECT {cols} FROM read_parquet('{folder}/{name}.parquet') WHERE {where}").fetchall()


def test_price_history_matches_sequential_scan(spark, folder):
    valid = batch.clean_records(spark, folder).select(
        "funda_id", "msg_id", "scraped_at", "url", "last_asking_price").collect()
    values = dict(table(folder, "record_queue", "msg_id, value"))
    per_id = defaultdict(list)
    for r in valid:
        per_id[r["funda_id"]].append((r["scraped_at"], r["url"], values[r["msg_id"]], r["msg_id"],
                                      r["last_asking_price"]))
    expected = []
    for fid, rows in per_id.items():
        prev = None
        for at, _url, _v, mid, price in sorted(rows):
            if prev is None or price != prev:
                expected.append((fid, mid, at, price, prev))
            prev = price
    got = [tuple(r) for r in batch.price_history(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_price_history_with_coarse_and_fine_buckets(spark, folder):
    from kavel.operators.profile import price_history
    from kavel.plans import common as C
    valid = C.valid_records(spark, folder)
    a = sorted(map(tuple, price_history(valid, "minute").collect()))
    b = sorted(map(tuple, price_history(valid, "day").collect()))
    assert a == b


def test_relist_chains_match_union_find(spark, folder):
    rows = table(folder, "listings", "funda_id, postcode, title, url")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(list)
    for fid, pc, title, url in rows:
        find(fid)
        t = (title or "").strip().lower()
        if t and pc is not None:
            owners[("a", pc, t)].append(fid)
        parts = url.split("/") if url is not None else []
        if len(parts) >= 2:
            owners[("u", "/".join(parts[:-2]))].append(fid)
    for members in owners.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for fid, *_ in rows:
        groups[find(fid)].append(fid)
    expected = sorted((f, min(g), len(g)) for g in groups.values() if len(g) >= 2 for f in g)
    got = sorted(tuple(r) for r in batch.relist_chains(spark, folder).collect())
    assert got == expected


def _rank_ok(value, values, q):
    s = sorted(values)
    n = len(s)
    return any(s[r - 1] == value and abs(r - q * n) <= 0.01 * n + 1 for r in range(1, n + 1))


def test_approximate_quantiles_meet_rank_bound(spark, folder):
    periods = batch.market_periods(spark, folder).collect()
    prices, days = defaultdict(list), defaultdict(list)
    for r in periods:
        prices[(r["sell_month"], r["city"])].append(r["last_asking_price"])
        days[r["city"]].append(r["sell_duration"])
    for r in batch.approx_median_price(spark, folder).collect():
        group = prices[(r["sell_month"], r["city"])]
        assert r["n"] == len(group) and _rank_ok(r["median_price"], group, 0.5)
    for r in batch.approx_duration_quantiles(spark, folder).collect():
        group = days[r["city"]]
        assert r["n"] == len(group) and r["p10"] <= r["p50"] <= r["p90"]
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert _rank_ok(v, group, q)


def _ids_by_day(folder):
    rows = duckdb.connect().execute(f"""
        SELECT CAST(enqueued_at AS DATE), json_extract_string(value, '$.funda_id')
        FROM read_parquet('{folder}/record_queue.parquet')
        WHERE json_valid(value) AND json_type(value) = 'OBJECT'
          AND json_extract_string(value, '$.funda_id') IS NOT NULL""").fetchall()
    return rows


def test_approximate_distinct_and_heavy_hitters(spark, folder):
    rows = _ids_by_day(folder)
    per_day, msgs, counts = defaultdict(set), defaultdict(int), defaultdict(int)
    for day, fid in rows:
        per_day[day].add(fid)
        msgs[day] += 1
        counts[fid] += 1
    got = batch.approx_distinct_listings_daily(spark, folder).collect()
    assert {r["day"] for r in got} == set(per_day)
    for r in got:
        exact = len(per_day[r["day"]])
        assert abs(r["n_listings"] - exact) <= 0.02 * exact and r["n_messages"] == msgs[r["day"]]
    total = len(rows)
    top = {r["funda_id"]: r["n_messages"] for r in batch.approx_top_rescraped(spark, folder).collect()}
    for fid, n in counts.items():
        if n >= 0.01 * total:
            assert fid in top and abs(top[fid] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert fid not in top


def test_worker_health_and_page_counts(spark, folder):
    caps = table(folder, "captures", "worker, kind, status, html")
    batches = table(folder, "writer_batches", "DISTINCT worker, batch_id, outcome")
    exp = defaultdict(lambda: [0] * 8)
    pages = defaultdict(lambda: [0, 0, 0])
    for worker, kind, status, html in caps:
        title = Page(html).title if html is not None else None
        captcha = title is not None and "Je bent bijna op de pagina die" in title
        outage = kind == "search" and title is not None and "Storing" in title
        e = exp[worker]
        e[0] += 1
        e[1] += captcha
        e[2] += outage
        e[3] += status == 200
        e[4] += status == 403
        e[5] += status == 429
        p = pages[worker]
        p[0] += kind == "detail"
        p[1] += captcha
        p[2] += outage
    for worker, _bid, outcome in batches:
        exp[worker][6] += outcome == "success"
        exp[worker][7] += outcome == "failure"
    got = {r["worker"]: list(r)[1:] for r in batch.worker_health(spark, folder).collect()}
    assert got == {k: v for k, v in exp.items()}
    got_pages = {r["worker"]: list(r)[1:] for r in batch.page_counts(spark, folder).collect()}
    assert got_pages == dict(pages)


def test_conflicting_rescrapes(spark, folder):
    stored = dict(table(folder, "listings", "funda_id, last_asking_price"))
    prices = defaultdict(list)
    for r in batch.clean_records(spark, folder).select("funda_id", "last_asking_price").collect():
        prices[r[0]].append(r[1])
    expected = set()
    for fid, ps in prices.items():
        if fid in stored and any(p != stored[fid] for p in ps):
            expected.add((fid, stored[fid], len(ps), sum(p != stored[fid] for p in ps), min(ps), max(ps)))
    got = {tuple(r) for r in batch.conflicting_rescrapes(spark, folder).collect()}
    assert got == expected


def test_lost_blocked_urls(spark, folder):
    caps = table(folder, "captures", "url, status, fetched_at, html", "kind = 'detail'")
    stored = {u for (u,) in table(folder, "listings", "url")}
    loaded = {r[0] for r in batch.clean_records(spark, folder).select("url").collect()}
    per = defaultdict(list)
    for url, status, at, html in caps:
        title = Page(html).title if html is not None else None
        blocked = html is None or status in (403, 429) or (title is not None and "Je bent bijna op de pagina die" in title)
        per[url].append((blocked, at))
    expected = {(u, len(v), max(a for _, a in v)) for u, v in per.items()
                if all(b for b, _ in v) and u not in stored and u not in loaded}
    got = {tuple(r) for r in batch.lost_blocked_urls(spark, folder).collect()}
    assert got == expected


def test_discovery_counts_roll_up_the_frontier(spark, folder, tmp_path):
    rows = batch.crawl_frontier(spark, folder, out_dir=str(tmp_path / "crawl")).collect()
    per_page, per_sender = defaultdict(int), defaultdict(int)
    for r in rows:
        per_page[(r["sender"], r["first_capture_id"])] += 1
        per_sender[r["sender"]] += 1
    expected = {(s, c, n) for (s, c), n in per_page.items()} | {(s, None, n) for s, n in per_sender.items()}
    got = {tuple(r) for r in batch.discovery_counts(spark, folder).collect()}
    assert got == expected
    again = batch.crawl_frontier(spark, folder, out_dir=str(tmp_path / "crawl"))
    assert again.count() == 0


def test_rescrape_price_drift(spark, folder):
    rows = batch.clean_records(spark, folder).select("funda_id", "msg_id", "scraped_at", "url", "city",
                                                     "last_asking_price").collect()
    values = dict(table(folder, "record_queue", "msg_id, value"))
    per = defaultdict(list)
    for r in rows:
        per[r["funda_id"]].append(((r["scraped_at"], r["url"], values[r["msg_id"]], r["msg_id"]),
                                   r["city"], r["last_asking_price"]))
    agg = defaultdict(lambda: [0, 0])
    for recs in per.values():
        if len(recs) >= 2:
            city = min(recs)[1]
            agg[city][0] += 1
            agg[city][1] += len({p for _, _, p in recs}) >= 2
    expected = {(c, a, b, b / a) for c, (a, b) in agg.items()}
    got = {tuple(r) for r in batch.rescrape_price_drift(spark, folder).collect()}
    assert got == expected


def test_queue_throughput_adds_up(spark, folder):
    got = batch.queue_throughput_hourly(spark, folder).collect()
    summary = {r["stage"]: r["n"] for r in batch.reject_reasons_summary(spark, folder).collect()}
    assert sum(r["n_messages"] for r in got) == len(table(folder, "record_queue", "msg_id"))
    assert sum(r["n_accepted"] for r in got) == summary.get("accepted", 0)
    assert sum(r["n_undecodable"] for r in got) == summary.get("decode", 0)
    assert all(r["n_messages"] == r["n_accepted"] + r["n_undecodable"] + r["n_incomplete"] + r["n_unparsed"]
               for r in got)


def test_days_on_market_by_type(spark, folder):
    rows = batch.market_periods(spark, folder).where("listing_type IS NOT NULL").collect()
    groups = defaultdict(list)
    for r in rows:
        clean_type = re.split(r"[(,]", r["listing_type"], maxsplit=1)[0].strip()
        groups[(r["city"], clean_type)].append(r["sell_duration"])
    got = batch.days_on_market_by_type(spark, folder).collect()
    assert {(r["city"], r["listing_type_clean"]) for r in got} == set(groups)
    for r in got:
        g = groups[(r["city"], r["listing_type_clean"])]
        assert r["n"] == len(g) and abs(r["avg_days"] - sum(g) / len(g)) < 1e-9
        assert _rank_ok(r["median_days"], g, 0.5)


def test_relist_chains_on_a_long_chain(spark):
    from kavel.operators.homes import connected_labels
    # A made-up chain of 40 listings, each linked to the next by one key.
    edges = [(f"id{i:03d}", f"k{i}") for i in range(40)] + [(f"id{i + 1:03d}", f"k{i}") for i in range(40)]
    df = spark.createDataFrame(edges, "funda_id string, key string")
    labels = {r["funda_id"]: r["label"] for r in connected_labels(df).collect()}
    assert len(labels) == 41 and set(labels.values()) == {"id000"}


def test_agent_listing_counts(spark, folder):
    pages = table(folder, "captures", "capture_id, html", "kind = 'search' AND html IS NOT NULL")
    listings, page_sets = defaultdict(set), defaultdict(set)
    for cid, html in pages:
        last = None
        for href in Page(html).hrefs:
            if href.startswith("/detail/"):
                last = href
            elif href.startswith("/makelaar/") and last is not None:
                agent = href[len("/makelaar/"):].split("/")[0]
                parts = last.split("/")
                city = parts[3] if len(parts) > 3 else None
                listings[(agent, city)].add(last)
                page_sets[(agent, city)].add(cid)
    expected = {(a, c, len(v), len(page_sets[(a, c)])) for (a, c), v in listings.items()}
    got = {tuple(r) for r in batch.agent_listing_counts(spark, folder).collect()}
    assert got == expected
