"""Insert-only loading on small made-up tables written to a scratch folder."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kavel.operators import load
from kavel.plans import batch
from kavel.schemas import LISTINGS
from helpers import queue, variant


def stored_row(funda_id, price, rid=1):
    """A stored listing row made up for the test."""
    return (rid, funda_id, "Oud 1", price, 50, 1, 2, "Villa", dt.date(2020, 1, 1), dt.date(2019, 12, 1),
            31, "Tilburg", "5011 AB", "Centrum", "A", None, dt.datetime(2024, 7, 1, 0, 0, 0),
            f"https://www.woonsite.example/detail/koop/tilburg/oud-1/{funda_id}/", '{"Tuin": "ja"}')


@pytest.fixture()
def tables_dir(spark, tmp_path):
    base = str(tmp_path / "tables")
    spark.createDataFrame([stored_row("1", 100)], LISTINGS).write.parquet(f"{base}/listings.parquet")
    # Queue messages made up for the test, one rule each.
    records = [
        variant(funda_id="1", **{"Laatste vraagprijs": "€ 1"}),                        # stored id
        variant(funda_id="2", scraped_at="2025-08-02 10:00:00", **{"Laatste vraagprijs": "€ 200"}),
        variant(funda_id="2", scraped_at="2025-08-01 10:00:00", **{"Laatste vraagprijs": "€ 201"}),
        variant(funda_id="3", scraped_at="2025-08-01 09:00:00", Postcode=None),       # invalid first
        variant(funda_id="3", scraped_at="2025-08-01 11:00:00", **{"Laatste vraagprijs": "€ 300"}),
        variant(funda_id="4", **{"Laatste vraagprijs": "€ 9.999.999.999"}),           # too large
        variant(funda_id="5"),
        variant(funda_id="5"),                                                          # redelivered
        '{"funda_id": "6"',                                                              # undecodable
    ]
    queue(spark, records).write.parquet(f"{base}/record_queue.parquet")
    return base


def test_first_valid_record_wins_and_stored_rows_win(spark, tables_dir, tmp_path):
    out = str(tmp_path / "run")
    table = {r["funda_id"]: r for r in batch.write_listings(spark, tables_dir, out_dir=out).collect()}
    assert set(table) == {"1", "2", "3", "5"}
    assert table["1"]["last_asking_price"] == 100 and table["1"]["misc_data"] == {"Tuin": "ja"}
    assert table["2"]["last_asking_price"] == 201
    assert table["3"]["last_asking_price"] == 300
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert sorted(r["stage"] for r in rejects) == ["decode", "input", "transform"]
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    log = spark.read.parquet(f"{out}/load_log").collect()
    assert [(r["outcome"], r["n_rows"]) for r in log] == [("success", 3)]


def test_replay_changes_nothing(spark, tables_dir, tmp_path):
    out = str(tmp_path / "run")
    first = sorted(map(str, batch.write_listings(spark, tables_dir, out_dir=out).collect()))
    second = sorted(map(str, batch.write_listings(spark, tables_dir, out_dir=out).collect()))
    assert first == second
    assert batch.insert_new_listings(spark, tables_dir, out_dir=out).count() == 0


def test_later_loads_keep_earlier_ones(spark, tables_dir, tmp_path):
    whole = spark.read.parquet(f"{tables_dir}/record_queue.parquet")
    out = str(tmp_path / "run")
    for part in (0, 1):
        half = str(tmp_path / f"half{part}")
        spark.read.parquet(f"{tables_dir}/listings.parquet").write.parquet(f"{half}/listings.parquet")
        whole.where(F.col("msg_id") % 2 == part).write.parquet(f"{half}/record_queue.parquet")
        table = batch.write_listings(spark, half, out_dir=out)
    assert sorted(r["funda_id"] for r in table.collect()) == ["1", "2", "3", "5"]


def test_an_attempt_that_broke_off_is_replaced(spark, tmp_path):
    folder = tmp_path / "loads"
    assert load.next_number(spark, str(folder), "batch_id") == 0
    for name, done in (("batch_id=0", True), ("batch_id=1", False)):
        (folder / name).mkdir(parents=True)
        if done:
            (folder / name / "_SUCCESS").touch()
    assert load.next_number(spark, str(folder), "batch_id") == 1


def test_ids_are_stable_distinct_and_never_stored(spark, tables_dir, tmp_path):
    ids = {r["funda_id"]: r["id"] for r in batch.assign_listing_ids(spark, tables_dir).collect()}
    again = {r["funda_id"]: r["id"] for r in batch.assign_listing_ids(spark, tables_dir).collect()}
    assert ids == again and len(set(ids.values())) == len(ids)
    assert all(i is not None and i < 0 for i in ids.values())
    slugs = spark.createDataFrame([("huis-a-1",), ("0123",), ("123",), ("999999999999999999",)], "funda_id string")
    got = [r["id"] for r in load.assign_listing_ids(slugs).collect()]
    assert len(set(got)) == 4 and all(i < 0 for i in got)


def test_order_of_rows_does_not_matter(spark, tables_dir):
    valid = batch.clean_records(spark, tables_dir).withColumn("value", F.lit("v"))
    stored = spark.read.parquet(f"{tables_dir}/listings.parquet")
    a = sorted(map(str, load.insert_new_listings(valid, stored).collect()))
    b = sorted(map(str, load.insert_new_listings(valid.repartition(5), stored).collect()))
    assert a == b
