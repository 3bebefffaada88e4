"""Native column expressions for the Dutch texts of a listing page.

Everything here is a Catalyst expression, so the cleaning step stays inside
whole-stage code generation.  Java regexes get ``(?U)`` so that a no-break
space counts as whitespace, and only ASCII digits are read as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full Dutch month names, January to December.
DUTCH_MONTHS = ["januari", "februari", "maart", "april", "mei", "juni", "juli",
                "augustus", "september", "oktober", "november", "december"]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Split at runs of Unicode whitespace, ignoring leading and trailing runs."""
    return F.regexp_extract_all(col(text), F.lit(r"(?U)\S+"), 0)


def nullif_empty(c: Column) -> Column:
    return F.when(c != "", c)


def joined_digits(text) -> Column:
    """All ASCII digits of ``text`` in order, or null when there are none."""
    return nullif_empty(F.regexp_replace(col(text), "[^0-9]", ""))


def amount_int(text) -> Column:
    """Joined digits as an int; null when digitless or above 2147483647."""
    return joined_digits(text).try_cast("int")


def amount_long(text) -> Column:
    """Joined digits as a bigint; null when digitless or too large."""
    return joined_digits(text).try_cast("bigint")


def total_rooms(text) -> Column:
    """Digits before whitespace and ``kamer`` (first occurrence), as an int."""
    return nullif_empty(F.regexp_extract(col(text), r"(?U)([0-9]+)\s+kamer", 1)).try_cast("int")


def bedrooms(text) -> Column:
    """Digits of the first ``(N slaapkamer)`` or ``(N slaapkamers)``, as an int."""
    return nullif_empty(
        F.regexp_extract(col(text), r"(?U)\(([0-9]+)\s+slaapkamers?\)", 1)).try_cast("int")


def _valid_date(y: Column, m: Column, d: Column) -> Column:
    ts = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(y.between(1, 9999), ts.cast("date"))


def date_tokens(text) -> Column:
    """Tokens of the lower-cased date text."""
    return tokens(F.lower(col(text)))


def dutch_date(text) -> Column:
    """``3 maart 2025`` as a date: day, full month name in any case, year.

    Exactly three tokens are required; day and year are ASCII digits and the
    date must exist with a year from 1 to 9999.  Otherwise null.
    """
    return dutch_date_of_tokens(date_tokens(text))


def dutch_date_of_tokens(parts) -> Column:
    """``dutch_date`` over an already split, lower-cased token array."""
    parts = col(parts)
    day, month_name, year = (F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3))
    month = F.array_position(F.array(*[F.lit(m) for m in DUTCH_MONTHS]), month_name)
    ok = (F.size(parts) == 3) & day.rlike("^[0-9]+$") & year.rlike("^[0-9]+$") & (month > 0)
    return F.when(ok, _valid_date(year.try_cast("int"), month.cast("int"), day.try_cast("int")))


def postcode(text) -> Column:
    """Tokens 1 and 2 joined by one space, when there are three or more tokens."""
    return postcode_of_tokens(tokens(text))


def postcode_of_tokens(parts) -> Column:
    parts = col(parts)
    return F.when(F.size(parts) >= 3,
                  F.concat_ws(" ", F.element_at(parts, 1), F.element_at(parts, 2)))


def city(text) -> Column:
    """Token 3 of the postcode text (so ``Den Haag`` gives ``Den``)."""
    return city_of_tokens(tokens(text))


def city_of_tokens(parts) -> Column:
    parts = col(parts)
    return F.when(F.size(parts) >= 3, F.element_at(parts, 3))


def full_city(text) -> Column:
    """Every token after the postcode, joined by single spaces."""
    return full_city_of_tokens(tokens(text))


def full_city_of_tokens(parts) -> Column:
    parts = col(parts)
    return F.when(F.size(parts) >= 3, F.array_join(F.slice(parts, 3, F.size(parts) - 2), " "))


def building_year(text) -> Column:
    """1 January of an optionally signed year 1..9999; null for other texts."""
    digits = F.regexp_extract(col(text), r"(?U)^\s*([+-]?[0-9]+)\s*$", 1)
    year = nullif_empty(digits).try_cast("int")
    return F.when(year.between(1, 9999), _valid_date(year, F.lit(1), F.lit(1)))


_STAMP = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def scrape_time(text) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` (one-digit fields allowed) as a timestamp without zone."""
    t = col(text)
    part = [F.regexp_extract(t, _STAMP, i).try_cast("int") for i in range(1, 7)]
    y, mo, d, h, mi, s = part
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, s)
    ok = t.rlike(_STAMP) & y.between(1, 9999) & (h < 24) & (mi < 60) & (s < 60)
    return F.when(ok, ts)


def simplified_type(text) -> Column:
    """The type cut before its first ``(`` or ``,``, surrounding whitespace removed."""
    head = F.split(col(text), r"[(,]", 2).getItem(0)
    return F.regexp_replace(head, r"(?U)^\s+|\s+$", "")


def url_id(url) -> Column:
    """The second-to-last piece of ``url`` split at ``/``."""
    return F.try_element_at(F.split(col(url), "/"), F.lit(-2))
