"""Rating statistics: histograms, popularity, per-item and per-user summaries, data quality.

Input is a ``ratings`` DataFrame with ``user_id, item_id, rating`` and, where noted,
``rated_at, received_at``. Unless stated otherwise rows with a NULL rating are ignored and every
other row counts, repeated deliveries and re-ratings included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import month_start, utc_date
from kestrel.operators.common import attach_names, top_k_per_group

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "received_at"]


def rated(ratings: DataFrame) -> DataFrame:
    """Rows that carry a rating."""
    return ratings.where(F.col("rating").isNotNull())


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """``rating, n``: rows per distinct rating value, ascending, no empty buckets."""
    return rated(ratings).groupBy("rating").agg(F.count(F.lit(1)).alias("n")).orderBy("rating")


def item_rating_counts(ratings: DataFrame) -> DataFrame:
    """``item_id, n``: rating rows per item (rows, not distinct users). Unordered."""
    return rated(ratings).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


item_popularity = item_rating_counts


def most_popular_item(ratings: DataFrame) -> DataFrame:
    """The one item with the most rating rows; the larger id wins a tie. No rows on empty input."""
    return item_rating_counts(ratings).orderBy(F.col("n").desc(), F.col("item_id").desc()).limit(1)


def top_items(ratings: DataFrame, titles: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, title, n``: the k most-rated items, listed from least to most rated.

    The larger id wins ties at the cut; titles are NULL for items missing from the catalogue.
    """
    named = attach_names(item_rating_counts(ratings), titles, "item_id", ["title"])
    top = named.orderBy(F.col("n").desc(), F.col("item_id").desc()).limit(k)
    return top.select("item_id", "title", "n").orderBy("n", "item_id")


def _per_key_then_total(ratings: DataFrame, key: str, other: str) -> DataFrame:
    """Aggregate per (key, other) first, then per key: distinct counts without an Expand."""
    per_pair = rated(ratings).groupBy(key, other).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("s"),
        F.min("rating").alias("lo"),
        F.max("rating").alias("hi"),
    )
    return per_pair.groupBy(key).agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("distinct_other"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
        F.min("lo").alias("min_rating"),
        F.max("hi").alias("max_rating"),
    )


def item_rating_stats(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """``item_id, title, n, raters, mean_rating, min_rating, max_rating`` per rated item."""
    stats = _per_key_then_total(ratings, "item_id", "user_id").withColumnRenamed("distinct_other", "raters")
    return attach_names(stats, titles, "item_id", ["title"]).select(
        "item_id", "title", "n", "raters", "mean_rating", "min_rating", "max_rating"
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """``user_id, n, items, mean_rating, first_rated_at, last_rated_at`` per user."""
    per_pair = rated(ratings).groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("s"),
        F.min("rated_at").alias("first"),
        F.max("rated_at").alias("last"),
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("items"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
        F.min("first").alias("first_rated_at"),
        F.max("last").alias("last_rated_at"),
    )


def monthly_rating_volume(ratings: DataFrame) -> DataFrame:
    """``month, n, users, items, mean_rating`` per UTC calendar month of ``rated_at``.

    One scan: Spark rewrites the two distinct counts into a single expanded aggregation that
    combines map-side per (month, user) and (month, item).
    """
    r = rated(ratings).withColumn("month", month_start(ratings, "rated_at"))
    return (
        r.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.countDistinct("user_id").alias("users"),
            F.countDistinct("item_id").alias("items"),
            F.avg("rating").alias("mean_rating"),
        )
        .orderBy("month")
    )


def item_genres(titles: DataFrame) -> DataFrame:
    """``item_id, title, genre``: one row per distinct pipe-separated genre of an item; none for
    NULL or unlisted genres."""
    g = titles.select("item_id", "title", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre"))
    return g.where((F.col("genre") != "") & (F.col("genre") != "(no genres listed)")).distinct()


def top_items_by_genre(ratings: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """``genre, rank, item_id, title, n``: per genre the k most-rated items, ties by item id."""
    counts = item_rating_counts(ratings)
    genre_items = item_genres(titles).join(counts, "item_id")
    ranked = top_k_per_group(genre_items, ["genre"], [F.col("n").desc(), F.col("item_id").asc()], k)
    return ranked.select("genre", F.col("rank").cast("int"), "item_id", "title", "n")


def duplicate_rating_rows(ratings: DataFrame) -> DataFrame:
    """Distinct rows delivered at least twice, equal in all five columns, with their ``copies``."""
    return (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


HALF_STEP_RATINGS = [x / 2 for x in range(1, 11)]


def ratings_quality_report(ratings: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """One row of dirt counts: NULL and out-of-range ratings, repeats, re-ratings and late rows.

    ``repeat_rows`` is rows minus distinct rows; ``rerated_pairs`` counts (user, item) pairs with at
    least two distinct rows; ``late_rows`` arrived more than ``lateness_seconds`` after rating.
    """
    distinct_rows = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    late = F.col("received_at") > F.col("rated_at") + F.make_dt_interval(secs=F.lit(lateness_seconds))
    in_range = F.col("rating").isin(HALF_STEP_RATINGS)
    per_pair = distinct_rows.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("rows"),
        F.sum(F.when(F.col("rating").isNull(), F.col("copies")).otherwise(0)).alias("null_rating"),
        F.sum(F.when(F.col("rating").isNotNull() & ~in_range, F.col("copies")).otherwise(0)).alias("out_of_range"),
        F.sum(F.when(late, F.col("copies")).otherwise(0)).alias("late_rows"),
    )
    return per_pair.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("null_rating"), F.lit(0)).cast("bigint").alias("null_rating"),
        F.coalesce(F.sum("out_of_range"), F.lit(0)).cast("bigint").alias("out_of_range"),
        F.coalesce(F.sum(F.col("rows") - F.col("versions")), F.lit(0)).cast("bigint").alias("repeat_rows"),
        F.count_if(F.col("versions") >= 2).cast("bigint").alias("rerated_pairs"),
        F.coalesce(F.sum("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each item.

    NULL ratings are ignored. Per (user, item) the row with the latest ``rated_at`` wins, then the
    latest ``received_at``, then the higher rating. The pick is a plain ``max`` over a struct, so it
    combines map-side and is idempotent: reducing an already reduced table changes nothing.
    """
    best = rated(ratings).groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", "received_at", "rating")).alias("best")
    )
    return best.select("user_id", "item_id", "best.rating", "best.rated_at", "best.received_at")


def ratings_by_month(ratings: DataFrame) -> DataFrame:
    """All rows with a ``month`` column: the first day of the UTC month of ``rated_at``."""
    return ratings.withColumn("month", month_start(ratings, "rated_at"))


def top_items_by_genre_per_year(ratings: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """``genre, year, rank, item_id, title, n``: per genre and UTC year of rating, the k most-rated
    items (rows counted, NULL ratings ignored, ties by item id)."""
    per_year = (
        rated(ratings)
        .withColumn("year", F.year(utc_date(ratings, "rated_at")))
        .groupBy("item_id", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    genre_items = item_genres(titles).join(per_year, "item_id")
    ranked = top_k_per_group(
        genre_items, ["genre", "year"], [F.col("n").desc(), F.col("item_id").asc()], k
    )
    return ranked.select("genre", "year", F.col("rank").cast("int"), "item_id", "title", "n")


def rating_events(ratings: DataFrame) -> DataFrame:
    """The rated rows that count: of one user, item and ``rated_at``, the row received last, then the
    higher rating. Applying it again, or to parts first and then to their union, changes nothing."""
    last = F.max(F.struct("received_at", "rating")).alias("last")
    events = rated(ratings).groupBy("user_id", "item_id", "rated_at").agg(last)
    return events.select("user_id", "item_id", "last.rating", "rated_at", "last.received_at")


def rating_periods(events: DataFrame) -> DataFrame:
    """``user_id, item_id, rating, valid_from, valid_to`` from :func:`rating_events`: a period starts
    where the rating changes and lasts until the next one, the current one without an end."""
    by_time = Window.partitionBy("user_id", "item_id").orderBy("rated_at")
    changed = events.withColumn("before", F.lag("rating").over(by_time)).where(~F.col("before").eqNullSafe(F.col("rating")))
    return changed.select(
        "user_id", "item_id", "rating", F.col("rated_at").alias("valid_from"), F.lead("rated_at").over(by_time).alias("valid_to")
    )
