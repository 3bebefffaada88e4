"""Cleaning of raw records: every rule and quirk on small made-up records."""

import datetime as dt

import pytest

from kavel.operators import clean
from helpers import ABSENT, VALID, queue, typed, variant
from kavel.sources.messages import decode_link_messages, decode_record_messages


def one(spark, record, cols):
    row = typed(spark, [record]).select(*cols).collect()[0]
    return tuple(row)


def test_valid_record_gives_expected_row(spark):
    rows = clean.valid_records(typed(spark, [VALID])).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r["last_asking_price"] == 425000 and r["surface_area"] == 120
    assert (r["total_rooms"], r["bedrooms"]) == (5, 3)
    assert (r["postcode"], r["city"]) == ("5011 AB", "Tilburg")
    assert r["sell_duration"] == 42
    assert r["building_year"] == dt.date(1998, 1, 1)
    assert r["misc_data"] == {"Ligging": "In woonwijk"}
    assert r["scraped_at"] == dt.datetime(2025, 8, 1, 10, 0, 0)
    assert r["listing_type"] == "Eengezinswoning, tussenwoning"


@pytest.mark.parametrize("text,expected", [
    ("85,5 m²", 855), ("120 m2", 1202), ("€ 425.000 kosten koper", 425000), ("Prijs op aanvraag", None),
    ("٣ m²", None), (None, None),
])
def test_amounts_join_ascii_digits(spark, text, expected):
    assert one(spark, variant(Gebruiksoppervlakten=text), ["surface_area"]) == (expected,)


def test_price_above_int_range_is_null(spark):
    assert one(spark, variant(**{"Laatste vraagprijs": "€ 2.147.483.648"}), ["last_asking_price"]) == (None,)
    assert one(spark, variant(**{"Laatste vraagprijs": "€ 2.147.483.647"}), ["last_asking_price"]) == (2147483647,)


@pytest.mark.parametrize("text,expected", [
    ("5 kamers (3 slaapkamers)", (5, 3)), ("3 kamers", (3, None)),
    ("1 kamer (1 slaapkamer)", (1, 1)), ("3 slaapkamers", (None, None)),
    ("4 kamers (2 slaapkamers)", (4, 2)), ("4 Kamers", (None, None)),
])
def test_rooms(spark, text, expected):
    assert one(spark, variant(**{"Aantal kamers": text}), ["total_rooms", "bedrooms"]) == expected


@pytest.mark.parametrize("text,expected", [
    ("3 MAART 2025", dt.date(2025, 3, 3)), ("3 maart 25", dt.date(25, 3, 3)),
    ("  3 Maart 2025 ", dt.date(2025, 3, 3)), ("31 februari 2025", None),
    ("3 mrt 2025", None), ("6 weken", None), ("3 maart 2025 x", None), ("3 maart 0", None),
])
def test_dutch_dates(spark, text, expected):
    assert one(spark, variant(Verkoopdatum=text), ["sell_date"]) == (expected,)


@pytest.mark.parametrize("text,expected", [
    ("2511 AB Den Haag", ("2511 AB", "Den")), ("5011AB Tilburg", (None, None)),
    (" 5011 AB  Tilburg ", ("5011 AB", "Tilburg")),
])
def test_postcode_city(spark, text, expected):
    assert one(spark, variant(Postcode=text), ["postcode", "city"]) == expected


@pytest.mark.parametrize("text,year,stage", [
    ("Voor 1906", None, None), ("1960-1970", None, None), ("0", None, None),
    (ABSENT, None, None), (None, None, "transform"), (" 1998 ", dt.date(1998, 1, 1), None),
    ("+1250", dt.date(1250, 1, 1), None), ("10000", None, None),
])
def test_building_year(spark, text, year, stage):
    assert one(spark, variant(Bouwjaar=text), ["building_year", "stage"]) == (year, stage)


@pytest.mark.parametrize("text,ok", [
    ("2025-08-01 10:00:00", True), ("2025-8-1 1:2:3", True), ("2025-03-04T10:00:00", False),
    ("04-03-2025 10:00:00", False), ("2025-02-30 10:00:00", False), ("2025-01-01 10:00:60", False),
    ("2025-01-01  10:00:00", False),
])
def test_scraped_at(spark, text, ok):
    got = one(spark, variant(scraped_at=text), ["scraped_at"])[0]
    assert (got is not None) == ok


def test_type_override_rules(spark):
    both = variant(**{"Soort appartement": "Bovenwoning"})
    assert one(spark, both, ["listing_type"]) == ("Eengezinswoning, tussenwoning",)
    only_flat = variant(**{"Soort woonhuis": ABSENT, "Soort appartement": "Bovenwoning"})
    assert one(spark, only_flat, ["listing_type"]) == ("Bovenwoning",)
    null_house = variant(**{"Soort woonhuis": None, "Soort appartement": "Bovenwoning"})
    assert one(spark, null_house, ["listing_type", "stage", "first_failure"]) == (None, "output", "listing_type")


@pytest.mark.parametrize("record,stage", [
    ('{"funda_id": "1"', "decode"),
    ("[1, 2]", "decode"),
    (variant(Postcode=None), "input"),
    (variant(Postcode=ABSENT), "input"),
    (variant(url=None), "input"),
    (variant(**{"Aantal kamers": None}), "transform"),
    (variant(**{"Aantal kamers": ABSENT}), "output"),
    (variant(**{"Aantal kamers": "3 slaapkamers"}), "output"),
    (variant(Postcode="5011AB Tilburg"), "transform"),
    (variant(**{"Laatste vraagprijs": "Prijs op aanvraag"}), "transform"),
    (variant(**{"Laatste vraagprijs": ABSENT}), "transform"),
    (variant(Verkoopdatum="3 mrt 2025"), "transform"),
    (variant(Verkoopdatum=ABSENT), "output"),
    (variant(scraped_at="2025-03-04T10:00:00"), "transform"),
    (variant(Energielabel=ABSENT), "output"),
    (variant(Titel=""), None),
    (variant(Verkoopdatum="1 maart 2025"), None),
])
def test_reject_stages(spark, record, stage):
    assert one(spark, record, ["stage"]) == (stage,)


def test_negative_duration_is_kept(spark):
    rec = variant(Verkoopdatum="1 maart 2025", **{"Aangeboden sinds": "3 maart 2025"})
    assert one(spark, rec, ["sell_duration", "stage"]) == (-2, None)


def test_misc_keeps_nulls_and_drops_used_labels(spark):
    rec = variant(Tuin=None, postcode="x", city="y", Looptijd="2 weken")
    (misc,) = one(spark, rec, ["misc_data"])
    assert misc == {"Ligging": "In woonwijk", "Tuin": None}


def test_accepted_plus_rejected_is_input(spark):
    records = [VALID, '{"x"', variant(Postcode=None), variant(Bouwjaar=None),
               variant(Energielabel=ABSENT), VALID]
    t = typed(spark, records)
    assert clean.valid_records(t).count() + clean.reject_log(t).count() == len(records)
    summary = {r["stage"]: (r["n"], r["share"]) for r in clean.reject_reasons_summary(t).collect()}
    assert summary["accepted"] == (2, pytest.approx(2 / 6))
    assert sum(n for n, _ in summary.values()) == 6


def test_unicode_escapes_decode_like_raw_text(spark):
    escaped = '{"funda_id": "1", "Laatste vraagprijs": "\\u20ac 5", "Postcode": "1 A B"}'
    raw = '{"funda_id": "1", "Laatste vraagprijs": "€ 5", "Postcode": "1 A B"}'
    rows = typed(spark, [escaped, raw]).select("price_text").collect()
    assert rows[0][0] == rows[1][0] == "€ 5"


def test_results_do_not_depend_on_partitioning(spark):
    t = typed(spark, [VALID, variant(funda_id="2"), variant(Postcode=None)])
    a = sorted(map(tuple, clean.valid_records(t).drop("misc_data").collect()))
    b = sorted(map(tuple, clean.valid_records(t.repartition(3)).drop("misc_data").collect()))
    assert a == b


def test_text_after_a_message_makes_it_undecodable(spark):
    # Deliberately corrupted messages, made up for the test.
    broken = ['{"funda_id":"1"}] x', '{"funda_id":"1"}]', '{"funda_id":"1"} x', '{"funda_id":"1"},{"b":"c"}', '{"a":"b"},']
    messages = queue(spark, [*broken, '{"funda_id":"1"}'])
    decoded = decode_record_messages(messages)
    assert [r["record"] for r in decoded.orderBy("msg_id").collect()] == [None] * 5 + [{"funda_id": "1"}]
    log = {r["msg_id"]: r["stage"] for r in clean.reject_log(clean.typed_records(decoded)).collect()}
    assert [log[i] for i in range(6)] == ["decode"] * 5 + ["input"]
    links = decode_link_messages(queue(spark, ['{"url":"/u"}] x', '{"url":"/u"}']).coalesce(1))
    assert [r["valid"] for r in links.collect()] == [False, True]
