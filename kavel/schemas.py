"""Explicit schemas of every table the jobs read or write.

Tables are always read with these schemas, never by inference, so a batch
read and a stream read of the same folder see the same columns and types.
"""

from pyspark.sql.types import (
    BooleanType, DateType, IntegerType, LongType, MapType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


RECORD_QUEUE = _struct(
    ("msg_id", LongType()), ("enqueued_at", TimestampNTZType()),
    ("worker", StringType()), ("value", StringType()),
)

CAPTURES = _struct(
    ("capture_id", LongType()), ("url", StringType()), ("kind", StringType()),
    ("area", StringType()), ("worker", StringType()), ("status", IntegerType()),
    ("fetched_at", TimestampNTZType()), ("html", StringType()),
)

LINK_QUEUE = _struct(("enqueued_at", TimestampNTZType()), ("value", StringType()))

SEEN_LINKS = _struct(("url", StringType()))

WRITER_BATCHES = _struct(
    ("batch_id", LongType()), ("worker", StringType()),
    ("flushed_at", TimestampNTZType()), ("outcome", StringType()),
    ("n_rows", IntegerType()),
)

SEARCH_AREAS = _struct(
    ("area_id", IntegerType()), ("name", StringType()), ("slug", StringType()),
    ("selected", BooleanType()),
)

# Columns of a typed listing, in table order, without the surrogate key.
LISTING_FIELDS = [
    ("funda_id", StringType()), ("title", StringType()),
    ("last_asking_price", IntegerType()), ("surface_area", LongType()),
    ("bedrooms", IntegerType()), ("total_rooms", IntegerType()),
    ("listing_type", StringType()), ("sell_date", DateType()),
    ("offer_since", DateType()), ("sell_duration", IntegerType()),
    ("city", StringType()), ("postcode", StringType()),
    ("neighborhood", StringType()), ("energy_label", StringType()),
    ("building_year", DateType()), ("scraped_at", TimestampNTZType()),
    ("url", StringType()),
]

# The stored table: leftover labels are kept as JSON object text.
LISTINGS = _struct(("id", LongType()), *LISTING_FIELDS, ("misc_data", StringType()))

# The same table as the jobs expose it: leftover labels as a map.
LISTINGS_MAP = _struct(
    ("id", LongType()), *LISTING_FIELDS,
    ("misc_data", MapType(StringType(), StringType())),
)

LISTING_COLUMNS = [f.name for f in LISTINGS.fields]

RAW_MAP = MapType(StringType(), StringType())

LINK_MESSAGE = _struct(("sender", StringType()), ("url", StringType()), ("area", StringType()))

REJECTS = _struct(
    ("msg_id", LongType()), ("stage", StringType()), ("reason", StringType()),
    ("value", StringType()),
)

LOAD_LOG = _struct(
    ("batch_id", LongType()), ("worker", StringType()),
    ("flushed_at", TimestampNTZType()), ("outcome", StringType()),
    ("n_rows", IntegerType()),
)

TABLE_SCHEMAS = {
    "record_queue": RECORD_QUEUE,
    "captures": CAPTURES,
    "link_queue": LINK_QUEUE,
    "seen_links": SEEN_LINKS,
    "listings": LISTINGS,
    "writer_batches": WRITER_BATCHES,
    "search_areas": SEARCH_AREAS,
}
