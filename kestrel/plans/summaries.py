"""Jobs over ``purchases``, ``people`` and ``observations``: keyed totals, means and extremes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import summaries as ops
from kestrel.operators.baskets import bought_together
from kestrel.operators.forecast import examples, fit_spend_model, forecast_errors, yearly_spend
from kestrel.session import materialize, result_path
from kestrel.sources import read_table

log = logging.getLogger(__name__)

# Amount rounded to cents, half away from zero, from its shortest decimal text (DuckDB form).
_CENTS = "round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,20)), 2)"
# Element code with surrounding whitespace removed (DuckDB form).
_ELEMENT = r"regexp_replace(element, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')"
_READING_OK = "reading IS NOT NULL AND reading <> -9999"


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people")


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


CUSTOMER_SPEND_RANKING_SQL = f"""
SELECT customer_id, CAST(sum({_CENTS}) AS DECIMAL(18,2)) AS total FROM purchases
WHERE amount IS NOT NULL GROUP BY customer_id ORDER BY total DESC, customer_id
"""


def customer_spend_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount per customer, biggest spender first."""
    return ops.rank_customers(_purchases(spark, tables_dir))


CUSTOMER_MONTHLY_SPEND_SQL = f"""
SELECT customer_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month,
       CAST(sum({_CENTS}) AS DECIMAL(18,2)) AS total, count(*) AS lines
FROM purchases WHERE amount IS NOT NULL GROUP BY 1, 2
"""


def customer_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and order lines per customer per calendar month."""
    return ops.customer_monthly_spend(_purchases(spark, tables_dir))


PRODUCT_REVENUE_SQL = f"""
SELECT product_id, CAST(sum({_CENTS}) AS DECIMAL(18,2)) AS revenue, count(*) AS lines,
       count(DISTINCT customer_id) AS customers
FROM purchases WHERE amount IS NOT NULL GROUP BY product_id ORDER BY revenue DESC, product_id
"""


def product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, order lines and distinct buyers per product."""
    return ops.product_revenue(_purchases(spark, tables_dir))


def customer_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentiles of total spend across customers."""
    return ops.customer_spend_quantiles(_purchases(spark, tables_dir))


FRIENDS_BY_AGE_SQL = """
SELECT age, avg(num_friends) AS avg_friends FROM people
WHERE age IS NOT NULL AND num_friends IS NOT NULL GROUP BY age ORDER BY avg_friends DESC, age
"""


def friends_by_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean number of friends per age, highest mean first."""
    return ops.rank_ages(_people(spark, tables_dir))


FRIENDS_STATS_BY_AGE_SQL = """
SELECT age, count(*) AS people, avg(num_friends) AS avg_friends, min(num_friends) AS min_friends,
       max(num_friends) AS max_friends
FROM people WHERE age IS NOT NULL AND num_friends IS NOT NULL GROUP BY age ORDER BY age
"""


def friends_stats_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People, mean, minimum and maximum friend count per age."""
    return ops.friends_stats_by_age(_people(spark, tables_dir))


PEOPLE_DISTINCT_SQL = "SELECT DISTINCT person_id, name, age, num_friends FROM people"


def people_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person; repeated copies removed."""
    return ops.people_distinct(_people(spark, tables_dir))


STATION_MIN_TEMPERATURE_SQL = f"""
SELECT station_id, min(reading) AS min_reading FROM observations
WHERE {_ELEMENT} = 'TMIN' AND {_READING_OK} GROUP BY station_id
"""


def station_min_temperature_job(spark: SparkSession, tables_dir: str, element: str = "TMIN") -> DataFrame:
    """Lowest reading of ``element`` (default TMIN) per weather station."""
    return ops.min_reading_by_station(_observations(spark, tables_dir), element)


STATION_MAX_TEMPERATURE_SQL = f"""
SELECT station_id, max(reading) AS max_reading FROM observations
WHERE {_ELEMENT} = 'TMAX' AND {_READING_OK} GROUP BY station_id
"""


def station_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest TMAX reading per weather station."""
    return ops.max_reading_by_station(_observations(spark, tables_dir), "TMAX")


TMIN_READINGS_SQL = f"SELECT station_id, reading FROM observations WHERE {_ELEMENT} = 'TMIN'"


def tmin_readings(spark: SparkSession, tables_dir: str, element: str = "TMIN") -> DataFrame:
    """Station and reading of every record of ``element``, readings kept as they are."""
    return ops.filter_element(_observations(spark, tables_dir), element)


STATION_ELEMENT_SUMMARY_SQL = f"""
SELECT station_id, {_ELEMENT} AS element, count(*) AS n, min(reading) AS min_reading,
       max(reading) AS max_reading, avg(reading) AS mean_reading
FROM observations WHERE {_READING_OK} GROUP BY 1, 2
"""


def station_element_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count, minimum, maximum and mean reading per station and element."""
    return ops.station_element_summary(_observations(spark, tables_dir))


DAILY_TEMPERATURE_RANGE_SQL = f"""
WITH o AS (SELECT station_id, obs_date, {_ELEMENT} AS element, reading FROM observations
           WHERE {_READING_OK}),
d AS (SELECT station_id, obs_date, max(reading) FILTER (WHERE element = 'TMAX') AS tmax,
             min(reading) FILTER (WHERE element = 'TMIN') AS tmin FROM o GROUP BY 1, 2)
SELECT station_id, CAST(strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, tmax, tmin, tmax - tmin AS spread
FROM d WHERE tmax IS NOT NULL AND tmin IS NOT NULL
"""


def daily_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest TMAX minus lowest TMIN per station on days that have both."""
    return ops.daily_temperature_range(_observations(spark, tables_dir))


YEARLY_STATION_EXTREMES_SQL = f"""
WITH o AS (SELECT station_id, CAST(substr(obs_date, 1, 4) AS INTEGER) AS year, {_ELEMENT} AS element,
                  reading FROM observations WHERE {_READING_OK})
SELECT station_id, year, min(reading) FILTER (WHERE element = 'TMIN') AS min_tmin,
       max(reading) FILTER (WHERE element = 'TMAX') AS max_tmax
FROM o WHERE element IN ('TMIN', 'TMAX') GROUP BY 1, 2
"""


def yearly_station_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest TMIN and highest TMAX per station and year."""
    return ops.yearly_station_extremes(_observations(spark, tables_dir))


STATION_PRECIPITATION_TOTALS_SQL = f"""
SELECT station_id, CAST(substr(obs_date, 1, 4) AS INTEGER) AS year, CAST(sum(reading) AS BIGINT) AS total,
       count(DISTINCT obs_date) AS days
FROM observations WHERE {_ELEMENT} = 'PRCP' AND {_READING_OK} GROUP BY 1, 2
"""


def station_precipitation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total precipitation and reporting days per station and year."""
    return ops.station_precipitation_totals(_observations(spark, tables_dir))


CLEAN_OBSERVATIONS_SQL = f"""
SELECT station_id, CAST(strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, {_ELEMENT} AS element,
       reading, m_flag, q_flag, s_flag, obs_time
FROM (SELECT DISTINCT * FROM observations WHERE {_READING_OK})
"""


def clean_observations(
    spark: SparkSession, tables_dir: str, clean_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Write the validated observations and quarantine records whose reading is missing.

    Returns the cleaned table read back from where it was written.
    """
    obs = _observations(spark, tables_dir)
    clean_target = clean_path or result_path(spark, "observations_clean", tables_dir)
    quarantine_target = quarantine_path or result_path(spark, "observations_missing", tables_dir)
    ops.missing_observations(obs).write.parquet(quarantine_target)
    ops.clean_observations(obs).write.parquet(clean_target)
    return spark.read.parquet(clean_target)


STATION_MONTHLY_NORMALS_SQL = f"""
WITH o AS (SELECT station_id, CAST(substr(obs_date, 5, 2) AS INTEGER) AS month, {_ELEMENT} AS element, reading
           FROM observations WHERE {_READING_OK})
SELECT station_id, month,
       count(*) FILTER (WHERE element = 'TMIN') AS n_tmin, avg(reading) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       count(*) FILTER (WHERE element = 'TMAX') AS n_tmax, avg(reading) FILTER (WHERE element = 'TMAX') AS mean_tmax
FROM o WHERE element IN ('TMIN', 'TMAX') GROUP BY 1, 2
"""


def station_monthly_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station and calendar month over all years."""
    return ops.station_monthly_normals(_observations(spark, tables_dir))


CUSTOMER_RETENTION_SQL = """
WITH b AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month
           FROM purchases WHERE amount >= 0),
f AS (SELECT customer_id, min(month) AS cohort_month FROM b GROUP BY 1),
c AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, b.month) AS INTEGER) AS months_since,
             count(*) AS customers FROM b JOIN f USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, months_since, customers, cohort_size, customers / cohort_size AS retention
FROM c JOIN s USING (cohort_month)
"""


def customer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For customers grouped by the month of their first purchase, how many buy again in each later month."""
    return ops.customer_retention(_purchases(spark, tables_dir))


STATION_TREND_SQL = f"""
WITH r AS (SELECT station_id, month(obs_date) AS month, reading AS y, obs_date - DATE '1970-01-01' AS t
           FROM ({CLEAN_OBSERVATIONS_SQL}) WHERE element = 'TMIN'),
d AS (SELECT station_id, month, y - avg(y) OVER m AS v, t - avg(t) OVER m AS s
      FROM r WINDOW m AS (PARTITION BY station_id, month)),
f AS (SELECT station_id, count(*) AS n, count(DISTINCT month) AS k, sum(s * s) AS x,
             CASE WHEN sum(s * s) > 1e-6 THEN sum(s * v) / sum(s * s) END AS b FROM d GROUP BY station_id),
e AS (SELECT station_id, sum((v - b * s) ** 2) AS rest FROM d JOIN f USING (station_id) GROUP BY station_id)
SELECT station_id, n, 3652.5 * b AS trend,
       CASE WHEN b IS NOT NULL AND n > k + 1 THEN 3652.5 * sqrt(rest / ((n - k - 1) * x)) END AS trend_error
FROM f JOIN e USING (station_id)
"""


def station_trend_job(spark: SparkSession, tables_dir: str, element: str = "TMIN") -> DataFrame:
    """Whether each station grew warmer or colder over the years, seasons taken out, and how certain that is."""
    return ops.station_trend(_observations(spark, tables_dir), element)


def bought_together_job(
    spark: SparkSession, tables_dir: str, min_support_pct: int = 10, min_confidence_pct: int = 50
) -> DataFrame:
    """Rules for offers: products that the buyers of certain other products buy more often than chance."""
    return bought_together(_purchases(spark, tables_dir), min_support_pct, min_confidence_pct)


def customer_spend_forecast_job(
    spark: SparkSession, tables_dir: str, cutoff: str = "2019-01-01", model_path: str | None = None
) -> DataFrame:
    """``customer_id, predicted, actual``: each customer's spend in the year from ``cutoff`` (UTC) on, as
    forecast from earlier purchases and as it turned out.

    Saves the model with its predictions (``predictions``) and errors (``report``) beside it.
    """
    target = model_path or result_path(spark, "spend_forecast", tables_dir)
    spend = materialize(yearly_spend(_purchases(spark, tables_dir), cutoff), "yearly-spend")
    if spend.isEmpty():
        return spark.createDataFrame([], "customer_id bigint, predicted double, actual decimal(18,2)")
    model = fit_spend_model(spend)
    model.save(f"{target}/model")
    model.transform(examples(spend, 0)).select("customer_id", "predicted", "actual", "spent_1").write.parquet(f"{target}/predictions")
    predictions = spark.read.parquet(f"{target}/predictions")
    forecast_errors(predictions).write.parquet(f"{target}/report")
    log.info("spend forecast errors: %s", spark.read.parquet(f"{target}/report").first().asDict())
    return predictions.select("customer_id", "predicted", "actual")
