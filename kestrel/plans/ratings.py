"""Jobs over the ``ratings`` and ``titles`` tables: statistics, quality, keyed merge, archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import approx, common
from kestrel.operators import ratings as ops
from kestrel.operators.item_quality import item_quality
from kestrel.session import derived_path, materialize, next_version, path_exists, publish, result_path
from kestrel.sources import read_table

log = logging.getLogger(__name__)


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "titles")


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating
"""


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of delivered ratings per rating value, ascending."""
    return ops.rating_histogram(_ratings(spark, tables_dir))


ITEM_RATING_COUNTS_SQL = """
SELECT item_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY item_id
"""


def item_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per item: the popularity measure of every ranking job."""
    return ops.item_rating_counts(_ratings(spark, tables_dir))


MOST_POPULAR_ITEM_SQL = """
SELECT item_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL
GROUP BY item_id ORDER BY n DESC, item_id DESC LIMIT 1
"""


def most_popular_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single item with the most rating rows (larger id wins a tie)."""
    return ops.most_popular_item(_ratings(spark, tables_dir))


TOP_ITEMS_WITH_TITLES_SQL = """
WITH c AS (SELECT item_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY item_id),
top AS (SELECT * FROM c ORDER BY n DESC, item_id DESC LIMIT 50)
SELECT top.item_id, t.title, top.n FROM top LEFT JOIN titles t ON t.item_id = top.item_id
ORDER BY n, item_id
"""


def top_items_with_titles(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k most-rated items with titles, listed from least to most rated."""
    return ops.top_items(_ratings(spark, tables_dir), _titles(spark, tables_dir), k)


ITEM_RATING_STATS_SQL = """
SELECT r.item_id, t.title, count(*) AS n, count(DISTINCT r.user_id) AS raters,
       avg(r.rating) AS mean_rating, min(r.rating) AS min_rating, max(r.rating) AS max_rating
FROM ratings r LEFT JOIN titles t ON t.item_id = r.item_id
WHERE r.rating IS NOT NULL GROUP BY r.item_id, t.title
"""


def item_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-item volume, distinct raters, mean and range, with the title."""
    return ops.item_rating_stats(_ratings(spark, tables_dir), _titles(spark, tables_dir))


USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS items, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user volume, distinct items, mean rating and active period."""
    return ops.user_rating_stats(_ratings(spark, tables_dir))


def sample_ratings(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of rating rows without replacement, for quick looks."""
    return common.sample_rows(_ratings(spark, tables_dir), fraction, seed)


TOP_ITEMS_BY_GENRE_SQL = """
WITH c AS (SELECT item_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY item_id),
g AS (SELECT DISTINCT item_id, genre FROM
        (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM titles WHERE genres IS NOT NULL)
      WHERE genre <> '' AND genre <> '(no genres listed)'),
r AS (SELECT g.genre, c.item_id, c.n,
             row_number() OVER (PARTITION BY g.genre ORDER BY c.n DESC, c.item_id) AS rank
      FROM g JOIN c ON c.item_id = g.item_id)
SELECT r.genre, CAST(r.rank AS INTEGER) AS rank, r.item_id, t.title, r.n
FROM r LEFT JOIN titles t ON t.item_id = r.item_id WHERE r.rank <= 10
"""


def top_items_by_genre(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most-rated items of each genre, with titles."""
    return ops.top_items_by_genre(_ratings(spark, tables_dir), _titles(spark, tables_dir), k)


MONTHLY_RATING_VOLUME_SQL = """
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS n,
       count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items, avg(rating) AS mean_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def monthly_rating_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating activity per calendar month: volume, distinct users and items, mean rating."""
    return ops.monthly_rating_volume(_ratings(spark, tables_dir))


DUPLICATE_RATING_ROWS_SQL = """
SELECT user_id, item_id, rating, rated_at, received_at, count(*) AS copies
FROM ratings GROUP BY user_id, item_id, rating, rated_at, received_at HAVING count(*) >= 2
"""


def duplicate_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows delivered more than once, with their number of copies."""
    return ops.duplicate_rating_rows(_ratings(spark, tables_dir))


RATINGS_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT user_id, item_id, rating, rated_at, received_at FROM ratings)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN
                        (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS out_of_range,
       count(*) - (SELECT count(*) FROM d) AS repeat_rows,
       (SELECT count(*) FROM (SELECT user_id, item_id FROM d GROUP BY 1, 2 HAVING count(*) >= 2))
           AS rerated_pairs,
       count(*) FILTER (WHERE received_at > rated_at + INTERVAL 1 HOUR) AS late_rows
FROM ratings
"""


def ratings_quality_report(spark: SparkSession, tables_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Counts of the kinds of dirt in delivered ratings."""
    return ops.ratings_quality_report(_ratings(spark, tables_dir), lateness_seconds)


LATEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY rated_at DESC, received_at DESC, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL) WHERE rn = 1
"""

def merge_latest_ratings(spark: SparkSession, updates: DataFrame, target_path: str) -> DataFrame:
    """Merge delivered ratings into the keyed table at ``target_path`` and return the table.

    The updates that are newer than the table's row of the same user and item are added to the folder,
    and reading it takes the current row of each. Nothing written is replaced, so a merge that stopped
    halfway can be repeated, and one without any news writes nothing.
    """
    newest = ops.latest_ratings(updates)
    if path_exists(spark, target_path):
        order = F.struct("rated_at", "received_at", "rating")
        current = ops.latest_ratings(spark.read.parquet(target_path)).select(
            F.col("user_id").alias("user"), F.col("item_id").alias("item"), order.alias("current")
        )
        known = F.col("user_id").eqNullSafe(F.col("user")) & F.col("item_id").eqNullSafe(F.col("item")) & (order <= F.col("current"))
        newest = materialize(newest.join(current, known, "left_anti"), "newer-ratings")
        if newest.isEmpty():
            return ops.latest_ratings(spark.read.parquet(target_path)).select(*ops.RATING_COLUMNS)
    newest.write.mode("append").parquet(target_path)
    return ops.latest_ratings(spark.read.parquet(target_path)).select(*ops.RATING_COLUMNS)


def upsert_latest_ratings(spark: SparkSession, tables_dir: str, target_path: str | None = None) -> DataFrame:
    """Merge the delivered ratings into the keyed table of each user's current rating per item.

    Without ``target_path`` the run starts a table of its own.
    """
    target = target_path or result_path(spark, "latest_ratings", tables_dir)
    return merge_latest_ratings(spark, _ratings(spark, tables_dir), target)


ARCHIVE_RATINGS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS n FROM ratings GROUP BY 1
"""


def archive_ratings_by_month(spark: SparkSession, tables_dir: str, archive_path: str | None = None) -> DataFrame:
    """Write every delivered row under the UTC month of its rating; report rows per month.

    A run replaces the archive: it writes the next version, which holds the given rows and no others.
    :func:`kestrel.session.current_version` names the one to read. Rows are gathered by month before
    writing, in parts of even size, so a month has few files and a large month several.
    """
    archive = archive_path or derived_path(spark, "ratings_by_month", tables_dir)
    months = ops.ratings_by_month(_ratings(spark, tables_dir))
    target = next_version(spark, archive)
    publish(months.hint("rebalance", "month"), target, "month")
    written = spark.read.schema(months.schema).parquet(target)
    return written.groupBy(F.col("month").cast("date").alias("month")).agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_raters_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per item (HyperLogLog++)."""
    return approx.approx_distinct_raters_per_item(_ratings(spark, tables_dir))


def approx_rating_quantiles_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile rating per item, with the exact row count."""
    return approx.approx_rating_quantiles_per_item(_ratings(spark, tables_dir))


TOP_ITEMS_BY_GENRE_PER_YEAR_SQL = """
WITH c AS (SELECT item_id, CAST(year(rated_at) AS INTEGER) AS year, count(*) AS n FROM ratings
           WHERE rating IS NOT NULL GROUP BY 1, 2),
g AS (SELECT DISTINCT item_id, genre FROM
        (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM titles WHERE genres IS NOT NULL)
      WHERE genre <> '' AND genre <> '(no genres listed)'),
r AS (SELECT g.genre, c.year, c.item_id, c.n,
             row_number() OVER (PARTITION BY g.genre, c.year ORDER BY c.n DESC, c.item_id) AS rank
      FROM g JOIN c ON c.item_id = g.item_id)
SELECT r.genre, r.year, CAST(r.rank AS INTEGER) AS rank, r.item_id, t.title, r.n
FROM r LEFT JOIN titles t ON t.item_id = r.item_id WHERE r.rank <= 10
"""


def top_items_by_genre_per_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most-rated items of each genre in each year of rating, with titles."""
    return ops.top_items_by_genre_per_year(_ratings(spark, tables_dir), _titles(spark, tables_dir), k)


RATING_HISTORY_SQL = """
WITH c AS (SELECT * FROM ratings WHERE rating IS NOT NULL QUALIFY row_number() OVER (
             PARTITION BY user_id, item_id, rated_at ORDER BY received_at DESC, rating DESC) = 1),
p AS (SELECT * FROM c QUALIFY lag(rating) OVER (PARTITION BY user_id, item_id ORDER BY rated_at) IS DISTINCT FROM rating)
SELECT user_id, item_id, rating, rated_at AS valid_from,
       lead(rated_at) OVER (PARTITION BY user_id, item_id ORDER BY rated_at) AS valid_to FROM p
"""


def merge_rating_history(spark: SparkSession, deliveries: DataFrame, path: str, earlier_path: str | None = None) -> DataFrame:
    """Write the rating history of ``deliveries`` and of the history at ``earlier_path`` to ``path``.

    Beside the periods, the folder keeps the ratings behind them. A late rating can split a period
    whose later confirmations are not visible in it, so periods are always drawn from these. The
    earlier history stays as it is.
    """
    events = ops.rating_events(deliveries)
    if earlier_path:
        events = ops.rating_events(events.unionByName(spark.read.parquet(f"{earlier_path}/events")))
    events.write.parquet(f"{path}/events")
    ops.rating_periods(spark.read.parquet(f"{path}/events")).write.parquet(f"{path}/periods")
    return spark.read.parquet(f"{path}/periods")


def rating_history_job(spark: SparkSession, tables_dir: str, earlier_path: str | None = None) -> DataFrame:
    """The full history of every user's rating of every item, late deliveries fitted in."""
    target = result_path(spark, "rating_history", tables_dir)
    return merge_rating_history(spark, _ratings(spark, tables_dir), target, earlier_path)


def fair_item_ranking_job(spark: SparkSession, tables_dir: str, weight: float = 10.0) -> DataFrame:
    """``rank, item_id, title, quality, n``: all items by how well they are liked, corrected for generous
    and harsh raters and for items with few ratings. Equal qualities go by item id."""
    found = item_quality(ops.latest_ratings(_ratings(spark, tables_dir)), weight)
    ranked = common.number_rows(found, [F.col("quality").desc(), F.col("item_id")], "rank")
    named = common.attach_names(ranked, _titles(spark, tables_dir), "item_id", ["title"])
    return named.select(F.col("rank").cast("int"), "item_id", "title", "quality", "n")
