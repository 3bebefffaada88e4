"""The price model beats the per-city median baseline on later sales."""

import statistics
from collections import defaultdict

import datetime as dt
import pytest

from kavel.operators.reports import qualifies
from kavel.plans import batch, common
from conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_model_beats_city_median(spark, scale):
    folder = data_dir(scale)
    rows = qualifies(common.stored_listings(spark, folder)).select(
        "funda_id", "city", "sell_date", "last_asking_price").collect()
    split = dt.date(2024, 1, 1)
    train = [r for r in rows if r["sell_date"] < split]
    evaluate = {r["funda_id"]: r for r in rows if r["sell_date"] >= split}
    by_city = defaultdict(list)
    for r in train:
        by_city[r["city"]].append(r["last_asking_price"])
    overall = statistics.median(r["last_asking_price"] for r in train)
    pred = {r["funda_id"]: r["predicted_price"] for r in batch.price_model(spark, folder).collect()}
    assert set(pred) == set(evaluate) and all(v is not None for v in pred.values())

    def err(p, y):
        return abs(p - y) / y

    model = statistics.median(err(pred[f], r["last_asking_price"]) for f, r in evaluate.items())
    base = statistics.median(
        err(statistics.median(by_city[r["city"]]) if by_city[r["city"]] else overall, r["last_asking_price"])
        for r in evaluate.values())
    assert model <= 0.8 * base
