"""Asking-price model for sold homes, trained and applied with Spark ML.

The model is a log-linear regression with Huber loss, so that floor areas
stored with joined digits (855 for 85,5 m2) do not drag the fit: the log of the price is fitted on the
log floor area, rooms, bedrooms, building year, the energy-label rank and
one-hot city and simplified property type.  Every
stage is a distributed Spark ML estimator, so training scales with the
table; unseen categories and missing numbers are mapped to a fixed
"unknown" level, so every evaluation row gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavel.functions.text import simplified_type
from kavel.operators.reports import ENERGY_LABELS

SPLIT_DATE = "2024-01-01"


def features(listings: DataFrame) -> DataFrame:
    """Numeric model inputs; nulls become zero with an indicator column."""
    ranks = F.create_map(*[x for i, lab in enumerate(ENERGY_LABELS, 1)
                           for x in (F.lit(lab), F.lit(float(i)))])
    area = F.greatest(F.col("surface_area").cast("double"), F.lit(1.0))
    year = F.year("building_year").cast("double")
    label = ranks[F.lower(F.regexp_replace("energy_label", r"(?U)\s+$", ""))]
    return listings.select(
        "*",
        F.log(area).alias("f_log_area"),
        F.coalesce(F.col("total_rooms").cast("double"), F.lit(0.0)).alias("f_rooms"),
        F.coalesce(F.col("bedrooms").cast("double"), F.lit(0.0)).alias("f_bedrooms"),
        F.col("bedrooms").isNull().cast("double").alias("f_no_bedrooms"),
        F.coalesce((year - 1900.0) / 100.0, F.lit(0.0)).alias("f_year"),
        F.col("building_year").isNull().cast("double").alias("f_no_year"),
        F.coalesce(label, F.lit(6.0)).alias("f_label"),
        F.coalesce(F.col("city"), F.lit("")).alias("c_city"),
        F.coalesce(simplified_type("listing_type"), F.lit("")).alias("c_type"),
        F.log(F.col("last_asking_price").cast("double")).alias("label_log_price"),
    )


NUMERIC = ["f_log_area", "f_rooms", "f_bedrooms", "f_no_bedrooms", "f_year", "f_no_year",
           "f_label"]


def price_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=["c_city", "c_type"], outputCols=["i_city", "i_type"],
                        handleInvalid="keep")
    hot = OneHotEncoder(inputCols=["i_city", "i_type"], outputCols=["v_city", "v_type"],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=NUMERIC + ["v_city", "v_type"], outputCol="features",
                          handleInvalid="keep")
    reg = LinearRegression(featuresCol="features", labelCol="label_log_price",
                           predictionCol="log_pred", loss="huber", epsilon=1.35,
                           regParam=0.001, elasticNetParam=0.0, maxIter=200, tol=1e-4)
    return Pipeline(stages=[idx, hot, vec, reg])


def price_model(rows: DataFrame, split_date: str = SPLIT_DATE) -> DataFrame:
    """Fit on sales before ``split_date``; predict every sale on or after it."""
    feats = features(rows)
    train = feats.where(F.col("sell_date") < F.lit(split_date).cast("date")) \
        .where(F.col("last_asking_price") > 0)
    evaluate = feats.where(F.col("sell_date") >= F.lit(split_date).cast("date"))
    fitted = price_pipeline().fit(train)
    scored = fitted.transform(evaluate)
    return scored.select("funda_id", F.exp("log_pred").alias("predicted_price"))
