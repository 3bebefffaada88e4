"""Cleaning of raw records into typed listing rows, with a reject log.

All steps are native column expressions over the decoded record map, fused
into one projection by whole-stage code generation: a raw message is read
once and yields either a typed row or a reject with the first failing stage.

Stages, in the order a message meets them:

``decode``     the value is not a JSON object;
``input``      ``funda_id``, ``url``, ``scraped_at`` or ``Postcode`` is absent or null;
``transform``  a parser rejects the text (rooms key null, fewer than three
               postcode tokens, price or area null/digitless/too large, a date
               text that does not parse, building-year key null, bad scrape time);
``output``     a required typed field is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kavel.functions import text as T
from kavel.sources.messages import decode_record_messages, settled

# Page label of each mapped column.
FIELD_LABELS = {
    "funda_id": "funda_id", "url": "url", "scraped_at_text": "scraped_at",
    "title": "Titel", "price_text": "Laatste vraagprijs",
    "area_text": "Gebruiksoppervlakten", "rooms_text": "Aantal kamers",
    "sell_text": "Verkoopdatum", "offer_text": "Aangeboden sinds",
    "neighborhood": "Buurt", "energy_label": "Energielabel",
    "building_year_text": "Bouwjaar", "postcode_text": "Postcode",
}

# Labels that have a column of their own, or are derived or dropped, and so
# stay out of the overflow map (exact, case-sensitive keys).
USED_LABELS = [
    "Titel", "Laatste vraagprijs", "Gebruiksoppervlakten", "Soort appartement",
    "Soort woonhuis", "Verkoopdatum", "Aangeboden sinds", "Buurt", "Energielabel",
    "Bouwjaar", "Aantal kamers", "funda_id", "url", "scraped_at", "Postcode",
    "postcode", "Looptijd", "city",
]

# Keys a raw record needs before it is transformed.
REQUIRED_INPUT = ["funda_id", "url", "scraped_at", "Postcode"]

# Typed fields that must be non-null after the transform, in check order.
REQUIRED_OUTPUT = [
    "funda_id", "title", "last_asking_price", "surface_area", "total_rooms",
    "listing_type", "sell_date", "offer_since", "sell_duration", "city",
    "postcode", "neighborhood", "energy_label", "scraped_at", "url",
]

CLEAN_COLUMNS = [
    "msg_id", "funda_id", "title", "last_asking_price", "surface_area", "bedrooms",
    "total_rooms", "listing_type", "sell_date", "offer_since", "sell_duration",
    "city", "postcode", "neighborhood", "energy_label", "building_year",
    "scraped_at", "url", "misc_data",
]

# Columns kept when typed messages are written once for several later steps
# (the reject log, the valid rows and the first-wins order need no more).
STAGED_COLUMNS = ["enqueued_at", "worker", "value", "stage", "reason"] + CLEAN_COLUMNS

FIELD_COLUMNS = [
    "msg_id", "funda_id", "url", "scraped_at_text", "title", "price_text", "area_text",
    "rooms_text", "has_rooms", "listing_type", "sell_text", "offer_text", "neighborhood",
    "energy_label", "building_year_text", "has_building_year", "postcode_text",
]


def _m(key: str) -> Column:
    return F.col("record")[key]


def _has(key: str) -> Column:
    return F.map_contains_key(F.col("record"), F.lit(key))


def record_fields() -> list[Column]:
    """The mapped labels of ``record`` under their target names."""
    cols = [_m(label).alias(name) for name, label in FIELD_LABELS.items()]
    cols += [
        F.when(_has("Soort woonhuis"), _m("Soort woonhuis"))
         .otherwise(_m("Soort appartement")).alias("listing_type"),
        _has("Aantal kamers").alias("has_rooms"),
        _has("Bouwjaar").alias("has_building_year"),
    ]
    return cols


def misc_data() -> Column:
    """Every entry of ``record`` whose key has no column of its own."""
    used = F.array(*[F.lit(k) for k in USED_LABELS])
    return F.map_filter("record", lambda k, v: ~F.array_contains(used, k))


def _first_null(names: list[str]) -> Column:
    return F.coalesce(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names])


def typed_records(decoded: DataFrame, full_city: bool = False) -> DataFrame:
    """Every decoded message with all parsed columns, ``stage`` and ``reason``.

    ``city`` is the third token of the postcode text (``Den Haag`` gives
    ``Den``, which the reports rely on); ``full_city`` keeps every token
    after the postcode instead.

    ``stage`` is null for a valid message.  Expects ``msg_id``, ``value`` and
    ``record`` columns (the output of ``decode_record_messages``); other
    columns pass through.
    """
    # Each step is its own projection so that every costly expression (JSON
    # decode, regex splits) is computed once and then referenced.
    fields = decoded.select("*", *record_fields())
    split = fields.select(
        "*",
        T.date_tokens("sell_text").alias("_sell_tokens"),
        T.date_tokens("offer_text").alias("_offer_tokens"),
        T.tokens("postcode_text").alias("_postcode_tokens"),
    )
    parsed = split.select(
        "*",
        T.amount_int("price_text").alias("last_asking_price"),
        T.amount_long("area_text").alias("surface_area"),
        T.total_rooms("rooms_text").alias("total_rooms"),
        T.bedrooms("rooms_text").alias("bedrooms"),
        T.dutch_date_of_tokens("_sell_tokens").alias("sell_date"),
        T.dutch_date_of_tokens("_offer_tokens").alias("offer_since"),
        T.postcode_of_tokens("_postcode_tokens").alias("postcode"),
        (T.full_city_of_tokens("_postcode_tokens") if full_city
         else T.city_of_tokens("_postcode_tokens")).alias("city"),
        T.building_year("building_year_text").alias("building_year"),
        T.scrape_time("scraped_at_text").alias("scraped_at"),
        misc_data().alias("misc_data"),
    ).drop("_sell_tokens", "_offer_tokens", "_postcode_tokens") \
        .withColumn("sell_duration", F.datediff("sell_date", "offer_since"))

    input_missing = F.coalesce(*[
        F.when(_m(k).isNull(), F.lit(k)) for k in REQUIRED_INPUT])
    transform_reason = F.coalesce(
        F.when(F.col("has_rooms") & F.col("rooms_text").isNull(), F.lit("rooms key null")),
        F.when(F.col("postcode").isNull(), F.lit("fewer than three postcode tokens")),
        F.when(F.col("last_asking_price").isNull(), F.lit("price null, digitless or too large")),
        F.when(F.col("surface_area").isNull(), F.lit("surface area null or digitless")),
        F.when(F.col("sell_text").isNotNull() & F.col("sell_date").isNull(),
               F.lit("sale date does not parse")),
        F.when(F.col("offer_text").isNotNull() & F.col("offer_since").isNull(),
               F.lit("offer date does not parse")),
        F.when(F.col("has_building_year") & F.col("building_year_text").isNull(),
               F.lit("building year key null")),
        F.when(F.col("scraped_at").isNull(), F.lit("scraped_at does not parse")),
    )
    first_failure = _first_null(REQUIRED_OUTPUT)
    staged = parsed.select(
        "*",
        F.when(F.col("record").isNull(), F.lit("decode"))
         .when(input_missing.isNotNull(), F.lit("input"))
         .when(transform_reason.isNotNull(), F.lit("transform"))
         .when(first_failure.isNotNull(), F.lit("output")).alias("stage"),
        F.when(F.col("record").isNull(), F.lit("value is not a JSON object"))
         .when(input_missing.isNotNull(), F.concat(F.lit("missing "), input_missing))
         .when(transform_reason.isNotNull(), transform_reason)
         .when(first_failure.isNotNull(), F.concat(F.lit("missing "), first_failure))
         .alias("reason"),
        input_missing.isNull().alias("input_passed"),
        transform_reason.isNull().alias("transform_passed"),
        first_failure.alias("first_failure"),
    )
    return settled(staged)


def decoded_ok(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("record").isNotNull())


def map_record_fields(typed: DataFrame) -> DataFrame:
    return decoded_ok(typed).select(*FIELD_COLUMNS)


def parse_amounts(typed: DataFrame) -> DataFrame:
    return decoded_ok(typed).select("msg_id", "last_asking_price", "surface_area")


def parse_rooms(typed: DataFrame) -> DataFrame:
    return decoded_ok(typed).select("msg_id", "total_rooms", "bedrooms")


def parse_dutch_dates(typed: DataFrame) -> DataFrame:
    return decoded_ok(typed).select("msg_id", "sell_date", "offer_since")


def split_postcode_city(typed: DataFrame) -> DataFrame:
    return decoded_ok(typed).where(F.col("postcode_text").isNotNull()) \
        .select("msg_id", "postcode", "city")


def parse_building_year(typed: DataFrame) -> DataFrame:
    rejected = F.col("has_building_year") & F.col("building_year_text").isNull()
    return decoded_ok(typed).select("msg_id", "building_year", rejected.alias("rejected"))


def sell_duration(typed: DataFrame) -> DataFrame:
    return decoded_ok(typed).select("msg_id", "sell_duration")


def parse_scraped_at(typed: DataFrame) -> DataFrame:
    return decoded_ok(typed).select("msg_id", "scraped_at")


def collect_misc_data(typed: DataFrame) -> DataFrame:
    return decoded_ok(typed).select("msg_id", "misc_data")


def check_required_input(typed: DataFrame) -> DataFrame:
    return decoded_ok(typed).select("msg_id", F.col("input_passed").alias("passed"))


def check_typed_output(typed: DataFrame) -> DataFrame:
    checked = decoded_ok(typed).where(F.col("input_passed") & F.col("transform_passed"))
    return checked.select("msg_id", F.col("first_failure").isNull().alias("passed"),
                          "first_failure")


def valid_records(typed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the messages that pass every stage."""
    return typed.where(F.col("stage").isNull()).select(*CLEAN_COLUMNS, *extra)


def reject_log(typed: DataFrame) -> DataFrame:
    """One row per rejected message: ``msg_id``, ``stage``, ``reason``, ``value``."""
    return typed.where(F.col("stage").isNotNull()).select("msg_id", "stage", "reason", "value")


def quarantine(typed: DataFrame) -> DataFrame:
    """Messages that are not JSON objects, exactly as they arrived."""
    return typed.where(F.col("stage") == "decode").select("msg_id", "enqueued_at", "worker", "value")


def reject_reasons_summary(typed: DataFrame) -> DataFrame:
    """Count and share of messages per outcome (``accepted`` or a reject stage)."""
    per_stage = typed.groupBy(F.coalesce("stage", F.lit("accepted")).alias("stage")) \
        .agg(F.count(F.lit(1)).alias("n"))
    # At most five rows remain, so one window over them is cheap.
    total = F.sum("n").over(Window.partitionBy())
    return per_stage.select("stage", "n", (F.col("n") / total).alias("share"))
