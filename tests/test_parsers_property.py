"""Parsers agree with plain-Python versions on generated texts.

Each example is a batch of generated strings checked in one Spark job.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kavel.functions import text as T

MONTHS = T.DUTCH_MONTHS
WHITESPACE = [" ", "  ", " ", "\t", "\n"]

pieces = st.one_of(
    st.sampled_from(["kamer", "kamers", "slaapkamer", "slaapkamers", "(", ")", "m²", "€", ".", ",",
                     "maart", "MEI", "Juni", "mrt", "februari", "Voor", "-"]),
    st.integers(min_value=0, max_value=40000).map(str),
    st.sampled_from(WHITESPACE),
    st.text(alphabet="0123456789٣ ab", max_size=4),
)
texts = st.lists(pieces, max_size=8).map("".join)
batches = st.lists(st.one_of(texts, st.none()), min_size=1, max_size=60)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def py_digits(s, limit):
    if s is None:
        return None
    d = "".join(c for c in s if c in "0123456789")
    return int(d) if d and int(d) <= limit else None


def py_rooms(s):
    if s is None:
        return None, None
    total = re.search(r"([0-9]+)\s+kamer", s)
    beds = re.search(r"\(([0-9]+)\s+slaapkamers?\)", s)
    as_int = lambda m: int(m.group(1)) if m and int(m.group(1)) < 2 ** 31 else None
    return as_int(total), as_int(beds)


def py_date(s):
    if s is None:
        return None
    parts = s.lower().split()
    if len(parts) != 3 or not re.fullmatch("[0-9]+", parts[0]) or not re.fullmatch("[0-9]+", parts[2]):
        return None
    if parts[1] not in MONTHS:
        return None
    try:
        return dt.date(int(parts[2]), MONTHS.index(parts[1]) + 1, int(parts[0]))
    except ValueError:
        return None


def py_postcode(s):
    parts = s.split() if s is not None else []
    return (f"{parts[0]} {parts[1]}", parts[2]) if len(parts) >= 3 else (None, None)


def run(spark, values, *cols):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [tuple(r)[1:] for r in df.select("i", *cols).orderBy("i").collect()]


@SETTINGS
@given(batches)
def test_amounts(spark, values):
    got = run(spark, values, T.amount_int("s"), T.amount_long("s"))
    assert got == [(py_digits(v, 2 ** 31 - 1), py_digits(v, 2 ** 63 - 1)) for v in values]


@SETTINGS
@given(batches)
def test_rooms(spark, values):
    got = run(spark, values, T.total_rooms("s"), T.bedrooms("s"))
    assert got == [py_rooms(v) for v in values]


dates = st.tuples(st.integers(0, 40).map(str), st.sampled_from(MONTHS + ["MAART", "Mei", "mrt", "x"]),
                  st.sampled_from(["2025", "25", "0", "9999", "10000", "2024"]),
                  st.sampled_from(WHITESPACE)).map(lambda t: t[3].join(t[:3]))


@SETTINGS
@given(st.lists(st.one_of(dates, texts), min_size=1, max_size=60))
def test_dates(spark, values):
    got = run(spark, values, T.dutch_date("s"))
    assert got == [(py_date(v),) for v in values]


@SETTINGS
@given(batches)
def test_postcode_city(spark, values):
    got = run(spark, values, T.postcode("s"), T.city("s"))
    assert got == [py_postcode(v) for v in values]
