"""Blocking episodes, versions at a sighting, levels, label sets and current values against plain Python."""

import datetime as dt
import itertools
import random
from collections import defaultdict
from math import log

import pytest

from kavel.operators import clean
from kavel.operators.current import OWN
from kavel.operators.label_sets import LABELS, missing_label_sets
from kavel.operators.levels import best_split, sales_level_shifts
from kavel.operators.load import to_exposed
from kavel.plans import batch, common

from conftest import data_dir

ORIGIN = "https://www.woonsite.example"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_blocking_episodes(spark, folder):
    hits, pages = defaultdict(list), defaultdict(list)
    for r in common.flagged_captures(spark, folder).collect():
        pages[r["worker"]].append(r["fetched_at"])
        if r["is_captcha"] or r["status"] in (403, 429) or not r["has_html"]:
            hits[r["worker"]].append(r["fetched_at"])
    want = []
    for worker, times in hits.items():
        runs = []
        for t in sorted(times):
            if runs and t - runs[-1][-1] <= dt.timedelta(minutes=10):
                runs[-1].append(t)
            else:
                runs.append([t])
        want += [(worker, r[0], r[-1], (r[-1] - r[0]).total_seconds(), len(r), sum(r[0] <= t <= r[-1] for t in pages[worker]))
                 for r in runs]
    got = sorted(tuple(r) for r in batch.blocking_episodes(spark, folder).collect())
    assert got == sorted(want) and any(w[4] > 1 for w in want)


def test_known_at_sighting(spark, folder):
    versions = defaultdict(list)
    for r in common.valid_records(spark, folder).collect():
        versions[r["url"]].append((r["scraped_at"], 1, -r["msg_id"], r["last_asking_price"]))
    for r in common.stored_listings(spark, folder).collect():
        versions[r["url"]].append((r["scraped_at"], 0, -r["id"], r["last_asking_price"]))
    want = []
    for r in common.search_links(spark, folder).collect():
        known = max((v for v in versions[ORIGIN + r["href"]] if v[0] <= r["fetched_at"]), default=None)
        want.append((r["capture_id"], r["href"], *(("none", None, None, None) if known is None else (
            "queue" if known[1] else "stored", -known[2] if known[1] else None, known[3],
            (r["fetched_at"] - known[0]).total_seconds()))))
    got = [tuple(r) for r in batch.known_at_sighting(spark, folder).collect()]
    key = lambda row: (row[0], row[1])
    assert sorted(got, key=key) == sorted(want, key=key) and {w[2] for w in want} >= {"none", "stored"}


def cost(counts, starts):
    size = len(counts)
    noise = sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / (size - 1) / 2
    parts = [counts[a:b] for a, b in zip(starts, [*starts[1:], size])]
    return sum(sum((c - sum(p) / len(p)) ** 2 for c in p) for p in parts) + 2 * log(size) * noise * len(parts)


def test_the_cheapest_split_of_all():
    rng = random.Random(7)
    for _ in range(60):
        size = rng.randrange(12, 24)
        counts = [rng.randrange(4) + 9 * (i > size // 2) * rng.randrange(2) for i in range(size)]
        splits = [[0, *s] for n in range(4) for s in itertools.combinations(range(1, size), n)
                  if all(b - a >= 6 for a, b in zip([0, *s], [*s, size]))]
        got = best_split(counts)
        assert cost(counts, got) <= min(cost(counts, s) for s in splits) + 1e-6
        assert best_split([7 * c for c in counts]) == got
    assert best_split([3] * 40) == [0] and best_split([0] * 20 + [50] * 20) == [0, 20] and best_split([1, 9] * 5) == [0]


def test_levels_cover_each_series(spark, folder):
    sold = {(r["city"], r["sell_month"]): r["n"] for r in batch.monthly_sales(spark, folder).collect()}
    periods = defaultdict(list)
    for r in batch.sales_level_shifts(spark, folder).collect():
        periods[r["city"]].append(r)
    assert set(periods) == {c for c, _ in sold}
    for city, rows in periods.items():
        rows.sort(key=lambda r: r["start_month"])
        months = sorted(m for c, m in sold if c == city)
        assert (rows[0]["start_month"], rows[-1]["end_month"]) == (months[0], months[-1])
        assert all((b["start_month"] - a["end_month"]).days in (28, 29, 30, 31) for a, b in zip(rows, rows[1:]))
        assert sum(r["n_months"] * r["mean_sales"] for r in rows) == pytest.approx(sum(n for (c, _), n in sold.items() if c == city))


def test_missing_label_sets(spark, folder):
    rows = clean.decoded_ok(common.typed_records(spark, folder)).where("input_passed").select(*LABELS).collect()
    lacking = [frozenset(n for n in LABELS if r[n] is None) for r in rows]
    want = set()
    for size in range(1, len(LABELS) + 1):
        for names in map(frozenset, itertools.combinations(LABELS, size)):
            having = [s for s in lacking if names <= s]
            if having and frozenset.intersection(*having) == names:
                want.add((",".join(sorted(names)), len(having), sum(s == names for s in having)))
    assert {tuple(r) for r in batch.missing_label_sets(spark, folder).collect()} == want and want


def test_a_removed_section_shows_up_as_one_set(spark):
    # Made-up records: a third of them lack three labels at once.
    rows = [tuple(None if i % 3 == 0 and n in ("sell_text", "offer_text", "price_text") else "x" for n in LABELS) for i in range(9)]
    found = missing_label_sets(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in LABELS)))
    assert [tuple(r) for r in found.collect()] == [("offer_text,price_text,sell_text", 3, 3)]


def test_current_listings(spark, folder, tmp_path):
    sources = defaultdict(list)
    for r in common.typed_records(spark, folder).where("record IS NOT NULL AND input_passed AND scraped_at IS NOT NULL").collect():
        sources[r["funda_id"]].append(((r["scraped_at"], 1, r["value"]), r))
    for r in to_exposed(common.stored_listings(spark, folder)).collect():
        sources[r["funda_id"]].append(((r["scraped_at"], 0, ""), r))
    want = {}
    for listing, rows in sources.items():
        rows.sort(key=lambda s: s[0], reverse=True)
        row = {c: next((r[c] for _, r in rows if r[c] is not None), None) for c in OWN}
        if all(row[c] is not None for c in OWN if c not in ("bedrooms", "building_year", "misc_data")):
            want[listing] = row | {"sell_duration": (row["sell_date"] - row["offer_since"]).days}
    got = {r["funda_id"]: r.asDict() for r in batch.current_listings(spark, folder, str(tmp_path)).collect()}
    assert {k: {c: v[c] for c in want[k]} for k, v in got.items()} == want
    loaded = {r["funda_id"] for r in batch.write_listings(spark, folder, out_dir=str(tmp_path / "load")).collect()}
    assert loaded <= set(got)
