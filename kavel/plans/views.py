"""Temporary views over a table folder, for ad-hoc SQL with ``spark.sql``.

The input tables are registered under their own names; derived views give
the typed listings (leftover labels as a map), the report base with its
periods, the clean records and the reject log.  Views are lazy: nothing is
computed until a query uses them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from kavel import schemas
from kavel.operators import clean, reports
from kavel.plans import common as C
from kavel.sources import tables

DERIVED = ["listings_typed", "market_periods", "clean_records", "reject_log"]


def register_views(spark: SparkSession, base: str) -> list[str]:
    """Register the tables under ``base`` and the derived views; return their names."""
    C.session(spark)
    names = []
    for name in schemas.TABLE_SCHEMAS:
        tables.read_table(spark, base, name).createOrReplaceTempView(name)
        names.append(name)
    typed = C.typed_records(spark, base)
    derived = {
        "listings_typed": C.listings(spark, base),
        "market_periods": reports.market_periods(C.stored_listings(spark, base)),
        "clean_records": clean.valid_records(typed),
        "reject_log": clean.reject_log(typed),
    }
    for name in DERIVED:
        derived[name].createOrReplaceTempView(name)
        names.append(name)
    return names
