import json

from pyspark.sql import functions as F

from kavel.operators import clean
from kavel.schemas import RECORD_QUEUE
from kavel.sources.messages import decode_record_messages

# A made-up, valid raw record used as the base of the edge cases.
VALID = {
    "funda_id": "1001",
    "url": "https://www.woonsite.example/detail/koop/tilburg/huis-lindelaan-4/1001/",
    "scraped_at": "2025-08-01 10:00:00", "Titel": "Lindelaan 4", "Postcode": "5011 AB Tilburg",
    "Buurt": "Centrum", "Aangeboden sinds": "3 maart 2025", "Verkoopdatum": "14 april 2025",
    "Looptijd": "6 weken", "Laatste vraagprijs": "€ 425.000 kosten koper",
    "Gebruiksoppervlakten": "120 m²", "Aantal kamers": "5 kamers (3 slaapkamers)",
    "Soort woonhuis": "Eengezinswoning, tussenwoning", "Energielabel": "A", "Bouwjaar": "1998",
    "Ligging": "In woonwijk",
}

ABSENT = object()


def variant(**changes):
    """The valid record with some labels changed (ABSENT removes a label)."""
    rec = dict(VALID)
    for key, value in changes.items():
        if value is ABSENT:
            rec.pop(key, None)
        else:
            rec[key] = value
    return rec


def queue(spark, values):
    """A record-queue frame of the given message texts (dicts become JSON)."""
    rows = [(i, None, "Scraper-test", v if isinstance(v, str) or v is None else json.dumps(v, ensure_ascii=False))
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "msg_id long, enqueued_at timestamp_ntz, worker string, value string")
    return df.withColumn("enqueued_at", F.to_timestamp_ntz(F.lit("2025-08-01 12:00:00")))


def typed(spark, values):
    return clean.typed_records(decode_record_messages(queue(spark, values)))


__all__ = ["RECORD_QUEUE", "VALID", "ABSENT", "variant", "queue", "typed"]
