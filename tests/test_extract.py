"""Page reading, record assembly and link discovery on pages the tests build.

All page content below is made up for the tests.
"""

import datetime as dt
import html as htmllib
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kavel.functions.html import Page, content, read_batches
from kavel.operators import clean, discover, extract
from kavel.schemas import CAPTURES
from kavel.sources.messages import decode_record_messages, encode_record_messages

ORIGIN = "https://www.woonsite.example"

SEEDS = [
    {"id": "2001", "city_slug": "tilburg", "slug": "huis-lindelaan-4", "title": "Lindelaan 4",
     "postcode": "5011 AB Tilburg", "buurt": "Centrum & Zuid", "offer": "3 maart 2025",
     "sell": "14 april 2025", "price": "€ 425.000 kosten koper", "area": "120 m²",
     "rooms": "5 kamers (3 slaapkamers)", "type_key": "Soort woonhuis",
     "type": "Eengezinswoning, tussenwoning", "label": "A", "year": "1998"},
    {"id": "2002", "city_slug": "den-haag", "slug": "appartement-kade-7", "title": "Kade 7",
     "postcode": "2511 AB Den Haag", "buurt": "Binnenhof", "offer": "1 januari 2024",
     "sell": "1 februari 2024", "price": "€ 300.000 kosten koper", "area": "85,5 m²",
     "rooms": "3 kamers", "type_key": "Soort appartement", "type": "Bovenwoning (appartement)",
     "label": "B", "year": "Voor 1906"},
]


def detail_page(s, padded=True, extra_pair=True):
    esc = htmllib.escape
    pad = "\n      " if padded else ""
    tail = "\n    " if padded else ""
    hist = "".join(f"<div><dt>{k}</dt><dd>{pad}{esc(v)}{tail}</dd></div>" for k, v in [
        ("Aangeboden sinds", s["offer"]), ("Verkoopdatum", s["sell"]), ("Looptijd", "6 weken"),
        ("Laatste vraagprijs", s["price"])])
    feats = [("Gebruiksoppervlakten", s["area"]), ("Aantal kamers", s["rooms"]),
             (s["type_key"], s["type"]), ("Energielabel", s["label"]), ("Bouwjaar", s["year"])]
    fhtml = "".join(f'<div class="kenmerk"><dl><dt>{k}</dt><dd><span>{esc(v)}</span></dd></dl></div>'
                    for k, v in feats)
    if extra_pair:
        fhtml += ('<div class="kenmerk"><dl><dt>Ligging</dt><dd><span>Aan park</span></dd>'
                  '<dt>Tuin</dt><dd><span>Achtertuin</span></dd></dl></div>'
                  '<div class="kenmerk"><dl><dt></dt><dd><span>leeg</span></dd></dl></div>')
    return (f"<!DOCTYPE html><html><head><title>{esc(s['title'])} - Verkocht</title></head><body>"
            f'<nav><a href="/detail/koop/x/y/9/">Laatst bekeken</a></nav><main>'
            f'<div id="about"><h1><span class="block">{esc(s["title"])}</span>'
            f'<span class="text-neutral-40 text-sm">{esc(s["postcode"])}</span></h1>'
            f'<div class="flex"><img src="/p.svg"><a class="ml-2 text-secondary-70" href="/b/">{esc(s["buurt"])}</a></div></div>'
            f'<section class="mt-6 border-b border-neutral-20 pb-4"><h2>Geschiedenis</h2><dl class="grid">{hist}</dl></section>'
            f'<section id="features"><h2>Kenmerken</h2>{fhtml}</section></main>'
            f"<footer><ul><li><a href='/over'>Over</a><li>x</ul></footer></body></html>")


def search_page(paths, title="Verkochte woningen - pagina 1"):
    items = "".join(f'<div class="result"><a href="{p}"><img src="/i.jpg"></a><h2><a href="{p}">t</a></h2>'
                    f'<a href="/makelaar/12/">Makelaar</a></div>' for p in paths)
    return (f"<html><head><title>{title}</title></head><body>"
            f'<a href="/detail/koop/buiten/blok/1/">outside</a>'
            f'<div class="search-results"><div class="flex flex-col gap-3 mt-4">{items}'
            f'<a href="{ORIGIN}/detail/koop/a/b/5/">featured</a></div></div></body></html>')


CAPTCHA = "<html><head><title>Je bent bijna op de pagina die je zoekt</title></head><body><p>captcha</body></html>"


def captures_df(spark, rows):
    return spark.createDataFrame(rows, CAPTURES)


def at(minute):
    return dt.datetime(2025, 1, 1, 10, minute, 7, 123456)


def test_reader_parts():
    page = Page(detail_page(SEEDS[0]))
    assert page.title == "Lindelaan 4 - Verkocht"
    assert page.about == {"Titel": "Lindelaan 4", "Postcode": "5011 AB Tilburg", "Buurt": "Centrum & Zuid"}
    assert page.history[0] == ("Aangeboden sinds", "\n      3 maart 2025\n    ")
    keys = [k for k, _ in page.features]
    assert "Ligging" in keys and "Tuin" not in keys and "" not in keys


def test_reader_edge_cases():
    assert Page("<html><head></head><body>x</body></html>").title is None
    assert Page("<title>a &amp; b</title>").title == "a & b"
    unclosed = '<div class="flex flex-col gap-3 mt-4"><p>one<p><a href="/detail/a/1/">x</a></div><a href="/detail/b/2/">y</a>'
    assert Page(unclosed).hrefs == ["/detail/a/1/"]
    assert Page(CAPTCHA).about == {"Titel": None, "Postcode": None, "Buurt": None}


def test_round_trip_pages_to_typed_rows(spark):
    rows = [(i, f"{ORIGIN}/detail/koop/{s['city_slug']}/{s['slug']}/{s['id']}/", "detail", "tilburg",
             "Scraper-t", 200, at(i), detail_page(s)) for i, s in enumerate(SEEDS)]
    rows.append((9, f"{ORIGIN}/detail/koop/tilburg/huis-x-1/77", "detail", None, "Scraper-t", 403, at(9), CAPTCHA))
    caps = captures_df(spark, rows)
    records = extract.scrape_records(caps)
    got = {r["capture_id"]: r for r in records.collect()}
    blocked = got[9]["record"]
    assert blocked["funda_id"] == "huis-x-1" and blocked["Postcode"] is None and "Titel" in blocked
    rec = got[0]["record"]
    assert rec["scraped_at"] == "2025-01-01 10:00:07" and rec["funda_id"] == "2001"
    assert rec["Buurt"] == "Centrum & Zuid" and rec["Ligging"] == "Aan park"
    # Encode as messages, decode again, clean: the seed values come back.
    messages = encode_record_messages(records).withColumnRenamed("capture_id", "msg_id")
    queue = messages.select("msg_id", F.lit(None).cast("timestamp_ntz").alias("enqueued_at"),
                            F.lit("w").alias("worker"), "value")
    decoded = decode_record_messages(queue)
    assert {r["msg_id"]: r["record"] for r in decoded.collect()} == {k: v["record"] for k, v in got.items()}
    typed = clean.typed_records(decoded)
    valid = {r["funda_id"]: r for r in clean.valid_records(typed).collect()}
    assert set(valid) == {"2001", "2002"}
    assert valid["2001"]["last_asking_price"] == 425000 and valid["2001"]["sell_duration"] == 42
    assert valid["2002"]["surface_area"] == 855 and valid["2002"]["city"] == "Den"
    assert valid["2002"]["building_year"] is None and valid["2002"]["bedrooms"] is None
    assert clean.reject_log(typed).collect()[0]["stage"] == "input"


def test_later_pair_wins_even_null(spark):
    page = ('<html><body><div id="about"><h1><span>T</span></h1></div>'
            '<section class="mt-6 border-b border-neutral-20"><dl><div><dt>Bouwjaar</dt><dd>1990</dd></div></dl></section>'
            '<section id="features"><div><dl><dt>Bouwjaar</dt><dd>geen span</dd></dl></div></section></body></html>')
    caps = captures_df(spark, [(1, f"{ORIGIN}/detail/a/b/3/", "detail", None, "s", 200, at(1), page)])
    rec = extract.assemble_records(caps).collect()[0]["record"]
    assert "Bouwjaar" in rec and rec["Bouwjaar"] is None


def test_links_flags_and_frontier(spark):
    a, b, c = "/detail/koop/tilburg/a-1/11/", "/detail/koop/utrecht/b-2/12/", "/detail/koop/breda/c-3/13/"
    rows = [
        (1, f"{ORIGIN}/zoeken?search_result=1", "search", "Den Haag", "Crawler-1", 200, at(5), search_page([a, b, a])),
        (2, f"{ORIGIN}/zoeken?search_result=2", "search", "tilburg", "Crawler-2", 200, at(1), search_page([b, c], "Storing - pagina")),
        (3, f"{ORIGIN}/zoeken?search_result=3", "search", "tilburg", "Crawler-2", 429, at(2), search_page([], "storing")),
        (4, f"{ORIGIN}/zoeken?search_result=4", "search", "tilburg", "Crawler-2", None, at(3), None),
    ]
    caps = captures_df(spark, rows)
    flags = {r["capture_id"]: (r["is_captcha"], r["is_outage"]) for r in
             extract.flag_blocked_pages(caps.select("capture_id", "kind", "html")).collect()}
    assert flags == {1: (False, False), 2: (False, True), 3: (False, False), 4: (False, False)}
    result = extract.extract_result_links(caps.select("capture_id", "kind", "html")).collect()
    assert [r["href"] for r in result if r["capture_id"] == 1][:2] == [a, a]
    assert any(r["href"].startswith(ORIGIN) for r in result)
    details = sorted((r["capture_id"], r["href"]) for r in extract.page_detail_links(
        caps.select("capture_id", "kind", "html")).collect())
    assert details == sorted([(1, a), (1, b), (2, b), (2, c)])
    listings = spark.createDataFrame([(ORIGIN + c,)], "url string")
    seen = spark.createDataFrame([("/detail/other/",)], "url string")
    links = extract.page_detail_links(caps, keep=("capture_id", "fetched_at", "worker", "area"))
    out = {r["url"]: r for r in discover.frontier(links, listings, seen).collect()}
    assert set(out) == {a, b}
    assert out[b]["first_capture_id"] == 2 and out[b]["sender"] == "Crawler-2"
    assert out[a]["area"] == "den-haag"


def test_all_pairs_option_reads_every_feature_pair(spark):
    page = detail_page(SEEDS[0])
    caps = captures_df(spark, [(1, f"{ORIGIN}/detail/a/b/3/", "detail", None, "s", 200, at(1), page)])
    first = {r["key"] for r in extract.extract_features(caps).collect()}
    every = {(r["key"], r["value"]) for r in extract.extract_features(caps, all_pairs=True).collect()}
    assert "Tuin" not in first and ("Tuin", "Achtertuin") in every and ("Ligging", "Aan park") in every
    rec = extract.assemble_records(caps, all_pairs=True).collect()[0]["record"]
    assert rec["Tuin"] == "Achtertuin"


def test_full_city_option(spark):
    from helpers import typed, variant
    from kavel.sources.messages import decode_record_messages
    from helpers import queue
    t = clean.typed_records(decode_record_messages(queue(spark, [variant(Postcode="2511 AB Den Haag")])),
                            full_city=True)
    assert t.select("city").collect()[0][0] == "Den Haag"
    assert typed(spark, [variant(Postcode="2511 AB Den Haag")]).select("city").collect()[0][0] == "Den"


def test_reader_on_tricky_markup():
    block = '<DIV CLASS="mt-4 gap-3 flex-col flex extra">'
    page = (
        "<!DOCTYPE html><html><head><TITLE>Prijs &euro; 5 &amp; meer</TITLE>"
        "<script>var s = '<a href=\"/detail/in-script/1/\">';</script></head><body>"
        '<!-- <div class="flex flex-col gap-3 mt-4"><a href="/detail/in-comment/2/"></a></div> -->'
        f'{block}<a href=/detail/unquoted/3/>x</a><a href="/detail/a&amp;b/4/">y</a>'
        "<a name=top>no href</a><br/><img src=x.png/></DIV>"
        '<a href="/detail/outside/5/">z</a></body></html>'
    )
    r = Page(page)
    assert r.title == "Prijs € 5 & meer"
    assert r.hrefs == ["/detail/unquoted/3/", "/detail/a&b/4/"]


def test_reader_text_is_first_direct_text_node():
    page = ('<div id="about"><h1><span><b>vet</b> na</span><span>tweede</span></h1>'
            '<span class="text-neutral-40"> 5011 AB Tilburg </span></div>'
            '<section class="mt-6 border-b border-neutral-20"><dl>'
            '<div><dt> </dt><dd>spatie als sleutel</dd></div>'
            '<div><dt><i>geen</i></dt><dd>x</dd></div></dl></section>')
    r = Page(page)
    assert r.about["Titel"] == " na"
    assert r.about["Postcode"] == " 5011 AB Tilburg "
    assert r.history == [(" ", "spatie als sleutel")]


def test_attributes_without_a_value_and_repeated_ones():
    page = Page('<div class="flex flex-col gap-3 mt-4"><a href>a</a><a href=/b/ HREF="/c/">b</a>'
                     "<a class=x href = '/d?a=1&amp;b=2'>c</a></div>")
    assert page.hrefs == ["", "/b/", "/d?a=1&b=2"]


def test_nested_pairs_keep_document_order_and_a_cut_page_keeps_its_last_pair():
    page = Page('<section class="mt-6 border-b border-neutral-20"><dl><div><dt>a</dt><dd>1</dd>'
                     "<div><dt>b</dt><dd>2</dd></div></div><div><dt>c</dt><dd>3")
    assert page.history == [("a", "1"), ("b", "2"), ("c", "3")]
    page = Page('<section id="features"><div><dl><dt>x</dt><dd><span>4</span>')
    assert page.features == [("x", "4")]


def test_a_list_within_a_list_takes_no_value_from_its_label():
    page = Page('<section id="features"><div><dl><dt>buiten</dt><dd><dl><dt><span>binnen</span> x</dt>'
                "<dd><span>waarde</span></dd></dl></dd></dl></div></section>")
    assert page.features == [("buiten", "binnen"), (" x", "waarde")]


def test_pages_are_cut_before_they_are_read(spark):
    page = ("<html><head><script>'<div id=\"about\">'</script></head><body><!-- <section id=features> -->"
            '<p>weg</p><div id="about"><h1><span>Kade<!-- x --> 7</span></h1></div></body></html>')
    caps = captures_df(spark, [(1, "u", "detail", None, "s", 200, at(1), page), (2, "u", "detail", None, "s", 200, at(1), CAPTCHA)])
    cut = [r[0] for r in caps.select(content()).collect()]
    assert cut == ['<div id="about"><h1><span>Kade<!----> 7</span></h1></div></body></html>', None]
    assert [r["Titel"] for r in extract.extract_about_box(caps).orderBy("capture_id").collect()] == ["Kade", None]


def test_reading_more_pages_takes_no_more_memory():
    def peak(n):
        batch = pa.record_batch({"capture_id": range(n), "html": [search_page(["/detail/a/1/"] * 20)] * n})
        tracemalloc.start()
        rows = sum(read.num_rows for read in read_batches([batch], ["capture_id"], ["hrefs"]))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == n
        return most

    peak(1)
    assert peak(600) < 1.5 * peak(150)
