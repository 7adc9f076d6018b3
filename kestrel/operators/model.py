"""A learned rating model: regularised user and item biases plus ALS factors on the residuals.

The prediction for user u and item i is ``mu + b_u + b_i + x_u . y_i``, clipped to the rating
scale. Biases are closed-form regularised means computed with two aggregations; the factors come
from Spark ML's distributed alternating least squares fitted to what the biases leave over.
:func:`fit_rating_model` picks, on a time-based validation split of the training rows, whichever
of the item-mean baseline, the bias model and the full model predicts best, and refits that
choice on all training rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions import utc_timestamp_literal
from kestrel.operators.common import number_rows
from kestrel.session import materialize

log = logging.getLogger(__name__)

MIN_RATING, MAX_RATING = 0.5, 5.0


@dataclass
class RatingModel:
    """Fitted parts of the model; ``kind`` is ``item_mean``, ``biases`` or ``factors``."""

    kind: str
    mu: float
    item_bias: DataFrame  # item_id, b_i (for item_mean: item_id, item_mean)
    user_bias: DataFrame | None  # user_id, b_u
    factors: ALSModel | None
    user_numbers: DataFrame | None = None  # user_id, user_no: the factors know users and items
    item_numbers: DataFrame | None = None  # item_id, item_no  by dense numbers, whatever their ids

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``user_id, item_id, predicted`` for the given pairs."""
        if self.kind == "item_mean":
            scored = pairs.join(self.item_bias, "item_id", "left").withColumn(
                "raw", F.coalesce(F.col("item_mean"), F.lit(self.mu))
            )
        else:
            scored = (
                pairs.join(self.item_bias, "item_id", "left")
                .join(self.user_bias, "user_id", "left")
                .withColumn(
                    "raw",
                    F.lit(self.mu) + F.coalesce(F.col("b_i"), F.lit(0.0)) + F.coalesce(F.col("b_u"), F.lit(0.0)),
                )
            )
            if self.kind == "factors":
                numbered = scored.join(self.user_numbers, "user_id", "left").join(self.item_numbers, "item_id", "left")
                residual = self.factors.transform(numbered.fillna(-1, ["user_no", "item_no"]))
                scored = residual.withColumn(
                    "raw", F.col("raw") + F.nanvl(F.col("prediction").cast("double"), F.lit(0.0))
                )
        return scored.select("user_id", "item_id", self.clipped(F.col("raw")).alias("predicted"))

    def vectors(self) -> tuple[DataFrame, DataFrame]:
        """``user_id, factors`` and ``item_id, factors``; their inner products order items for a user as the
        predictions do, and lack only the user's own bias and the global mean."""
        of_users = self.factors.userFactors.join(self.user_numbers, F.col("id") == F.col("user_no"))
        of_items = self.factors.itemFactors.join(self.item_numbers, F.col("id") == F.col("item_no")).join(self.item_bias, "item_id")
        wide = F.col("features").cast("array<double>")
        return (
            of_users.select("user_id", F.array_append(wide, F.lit(1.0)).alias("factors")),
            of_items.select("item_id", F.array_append(wide, F.col("b_i")).alias("factors")),
        )

    def clipped(self, raw: Column) -> Column:
        """A prediction within the rating scale."""
        return F.least(F.greatest(raw, F.lit(MIN_RATING)), F.lit(MAX_RATING))

    def release(self) -> None:
        """Drop the cached bias tables of a model that is no longer needed."""
        for table in (self.item_bias, self.user_bias):
            if table is not None:
                table.unpersist()

    def save(self, path: str) -> None:
        self.item_bias.write.parquet(f"{path}/item_bias")
        if self.user_bias is not None:
            self.user_bias.write.parquet(f"{path}/user_bias")
        if self.factors is not None:
            self.factors.write().overwrite().save(f"{path}/factors")
            self.user_numbers.write.parquet(f"{path}/user_numbers")
            self.item_numbers.write.parquet(f"{path}/item_numbers")
        spark = self.item_bias.sparkSession
        spark.createDataFrame([(self.kind, self.mu)], "kind string, mu double").write.parquet(
            f"{path}/meta"
        )


def item_means(train: DataFrame) -> DataFrame:
    return train.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))


def fit_biases(train: DataFrame, item_reg: float = 25.0, user_reg: float = 10.0) -> tuple[float, DataFrame, DataFrame]:
    """Global mean with shrunken item and user offsets (two passes of grouped means)."""
    mu = train.agg(F.avg("rating")).first()[0] or 0.0
    # Written first: only then can adaptive execution split a popular item's ratings in the join.
    item_bias = materialize(
        train.groupBy("item_id").agg(
            (F.sum(F.col("rating") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(item_reg))).alias("b_i")
        ),
        "item-biases",
    )
    user_bias = (
        train.join(item_bias, "item_id")
        .groupBy("user_id")
        .agg((F.sum(F.col("rating") - F.lit(mu) - F.col("b_i")) / (F.count(F.lit(1)) + F.lit(user_reg))).alias("b_u"))
    )
    return mu, item_bias, user_bias


def fit(train: DataFrame, kind: str, rank: int = 8, reg: float = 0.15, max_iter: int = 10, seed: int = 42) -> RatingModel:
    """Fit one model kind on ``train`` (``user_id, item_id, rating``)."""
    train = train.select("user_id", "item_id", "rating")
    if kind == "item_mean":
        mu = train.agg(F.avg("rating")).first()[0] or 0.0
        return RatingModel(kind, mu, item_means(train), None, None)
    mu, item_bias, user_bias = fit_biases(train)
    item_bias = item_bias.persist()
    user_bias = user_bias.persist()
    if kind == "biases":
        return RatingModel(kind, mu, item_bias, user_bias, None)
    users = number_rows(train.select("user_id").distinct(), ["user_id"], "user_no")
    items = number_rows(train.select("item_id").distinct(), ["item_id"], "item_no")
    residuals = (
        train.join(item_bias, "item_id")
        .join(items, "item_id")
        .join(user_bias, "user_id")
        .join(users, "user_id")
        .select("user_no", "item_no", (F.col("rating") - F.lit(mu) - F.col("b_i") - F.col("b_u")).alias("residual"))
    )
    als = ALS(
        userCol="user_no", itemCol="item_no", ratingCol="residual", rank=rank, regParam=reg,
        maxIter=max_iter, seed=seed, coldStartStrategy="nan", nonnegative=False,
    )
    return RatingModel(kind, mu, item_bias, user_bias, als.fit(residuals), users, items)


def rmse(predictions: DataFrame, truth: DataFrame) -> float:
    """Root mean squared error of ``predicted`` against ``rating`` on (user_id, item_id)."""
    joined = predictions.join(truth.select("user_id", "item_id", "rating"), ["user_id", "item_id"])
    value = joined.agg(F.sqrt(F.avg((F.col("predicted") - F.col("rating")) ** 2))).first()[0]
    return float("inf") if value is None else float(value)


def known_pairs(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Rows whose user and item both occur in ``train`` and whose pair does not."""
    users = train.select("user_id").distinct()
    items = train.select("item_id").distinct()
    return (
        rows.join(users, "user_id", "left_semi")
        .join(items, "item_id", "left_semi")
        .join(train.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    )


def fit_rating_model(
    train: DataFrame, validation_cutoff: str, kinds: tuple[str, ...] = ("item_mean", "biases", "factors")
) -> RatingModel:
    """Choose the model kind of ``kinds`` on rows before/after the UTC time ``validation_cutoff``, then refit
    on all of ``train``. Without any earlier row it is the item mean."""
    boundary = utc_timestamp_literal(train, "rated_at", validation_cutoff)
    early = train.where(F.col("rated_at") < boundary)
    if early.isEmpty():
        return fit(train, "item_mean")
    held = materialize(known_pairs(train.where(F.col("rated_at") >= boundary), early), "held-out-ratings")
    scores = {}
    for kind in kinds:
        model = fit(early, kind)
        scores[kind] = rmse(model.predict(held.select("user_id", "item_id")), held)
        model.release()
    best = min(scores, key=lambda k: (scores[k], k != "item_mean"))
    log.info("validation RMSE by model kind: %s; chosen: %s", scores, best)
    return fit(train, best)
