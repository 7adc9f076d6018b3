"""What customers will spend, learned from what they spent before."""

from __future__ import annotations

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import to_cents, utc_timestamp_literal

YEARS = 3
FEATURES = [f"spent_{year}" for year in range(1, YEARS + 1)]


def yearly_spend(purchases: DataFrame, cutoff: str) -> DataFrame:
    """``customer_id, years, first_year``: exact spend around ``cutoff`` (UTC) of everybody who bought before it.

    ``years[0]`` is the year from ``cutoff`` on, ``years[1]`` the one before it, and so on.
    ``first_year`` counts back to the year of the first purchase.
    """
    def moment(years_before: int):
        return utc_timestamp_literal(purchases, "purchased_at", str(pd.Timestamp(cutoff) - pd.DateOffset(years=years_before)))

    at, cents = F.col("purchased_at"), F.col("cents")
    within = [F.sum(F.when((at >= moment(y)) & (at < moment(y - 1)), cents)) for y in range(YEARS + 2)]
    years = F.array(*[F.coalesce(s, F.lit(0)).cast("decimal(18,2)") for s in within])
    first = F.when(F.min(at) < moment(1), 2).when(F.min(at) < moment(0), 1)
    priced = purchases.where(F.col("amount").isNotNull()).withColumn("cents", to_cents("amount"))
    return priced.groupBy("customer_id").agg(years.alias("years"), first.alias("first_year")).where(F.col("first_year").isNotNull())


def examples(spend: DataFrame, year: int) -> DataFrame:
    """``customer_id, actual, spent_1, spent_2, spent_3``: the spend of one year and of those before it."""
    before = [F.col("years")[year + i].cast("double").alias(name) for i, name in enumerate(FEATURES, 1)]
    return spend.select("customer_id", F.col("years")[year].alias("actual"), *before)


def fit_spend_model(spend: DataFrame) -> PipelineModel:
    """A linear model of a year's spend from that of the three years before.

    It learns the last year before the cut-off from customers known by then. Repeating last year's spend
    and predicting the mean are both such models, so on that year neither can do better. Without
    such customers everybody counts, which gives the mean.
    """
    known = spend.where(F.col("first_year") > 1)
    rows = examples(spend if known.isEmpty() else known, 1).withColumn("actual", F.col("actual").cast("double"))
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="actual", predictionCol="predicted"),
    ]).fit(rows)


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """``model, same_as_last_year, mean_of_last_year``: root mean squared errors of the model and two simple guesses.

    Takes ``predicted, actual, spent_1``.
    """
    mean = predictions.agg(F.avg("spent_1")).first()[0] or 0.0
    actual = F.col("actual").cast("double")
    guesses = {"model": F.col("predicted"), "same_as_last_year": F.col("spent_1"), "mean_of_last_year": F.lit(mean)}
    return predictions.agg(*[F.sqrt(F.avg((guess - actual) * (guess - actual))).alias(name) for name, guess in guesses.items()])
