"""Keyed summaries of purchases, people and weather observations.

Money is summed exactly: each DOUBLE amount is rounded to cents from its shortest decimal form
(see :func:`kestrel.functions.to_cents`) and the DECIMAL values are added, so totals do not depend
on the order in which partitions are combined.

Weather elements are compared after stripping surrounding whitespace, case kept, so ``' TMIN '``
matches ``TMIN`` while ``tmin`` does not. A NULL reading or the missing-value code -9999 is not a
reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import month_start, strip_whitespace, to_cents, yyyymmdd_to_date

MISSING_READING = -9999
DAYS_PER_DECADE = 3652.5
OBSERVATION_COLUMNS = [
    "station_id", "obs_date", "element", "reading", "m_flag", "q_flag", "s_flag", "obs_time",
]


# --- purchases ---------------------------------------------------------------------------------

def _priced(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("amount").isNotNull()).withColumn("cents", to_cents("amount"))


def spend_by_customer(purchases: DataFrame) -> DataFrame:
    """``customer_id, total``: exact DECIMAL(18,2) sum of rounded amounts; refunds subtract."""
    return _priced(purchases).groupBy("customer_id").agg(
        F.sum("cents").cast("decimal(18,2)").alias("total")
    )


def rank_customers(purchases: DataFrame) -> DataFrame:
    """All customers with their total, biggest spender first (ties by customer id)."""
    return spend_by_customer(purchases).orderBy(F.col("total").desc(), F.col("customer_id").asc())


def customer_monthly_spend(purchases: DataFrame) -> DataFrame:
    """``customer_id, month, total, lines`` per UTC calendar month of ``purchased_at``."""
    return (
        _priced(purchases)
        .withColumn("month", month_start(purchases, "purchased_at"))
        .groupBy("customer_id", "month")
        .agg(F.sum("cents").cast("decimal(18,2)").alias("total"), F.count(F.lit(1)).alias("lines"))
    )


def product_revenue(purchases: DataFrame) -> DataFrame:
    """``product_id, revenue, lines, customers``, highest revenue first (ties by product id)."""
    per_buyer = _priced(purchases).groupBy("product_id", "customer_id").agg(
        F.sum("cents").alias("s"), F.count(F.lit(1)).alias("n")
    )
    return (
        per_buyer.groupBy("product_id")
        .agg(
            F.sum("s").cast("decimal(18,2)").alias("revenue"),
            F.sum("n").alias("lines"),
            F.count(F.lit(1)).alias("customers"),
        )
        .orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    )


def customer_spend_quantiles(
    purchases: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """``quantile, total_estimate``: approximate percentiles of per-customer totals.

    Uses Spark's mergeable quantile sketch; the rank error is at most about ``1/accuracy`` of the
    number of customers.
    """
    totals = spend_by_customer(purchases)
    q = totals.agg(F.percentile_approx("total", list(quantiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"), F.col("v").alias("t"))
    return q.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.t").cast("decimal(18,2)").alias("total_estimate")
    )


# --- people ------------------------------------------------------------------------------------

def _with_age_and_friends(people: DataFrame) -> DataFrame:
    return people.where(F.col("age").isNotNull() & F.col("num_friends").isNotNull())


def avg_friends_by_age(people: DataFrame) -> DataFrame:
    """``age, avg_friends``: unrounded mean friend count per age."""
    return _with_age_and_friends(people).groupBy("age").agg(F.avg("num_friends").alias("avg_friends"))


def rank_ages(people: DataFrame) -> DataFrame:
    """All ages by mean friend count, highest first (ties by age)."""
    return avg_friends_by_age(people).orderBy(F.col("avg_friends").desc(), F.col("age").asc())


def friends_stats_by_age(people: DataFrame) -> DataFrame:
    """``age, people, avg_friends, min_friends, max_friends`` by ascending age."""
    return (
        _with_age_and_friends(people)
        .groupBy("age")
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.avg("num_friends").alias("avg_friends"),
            F.min("num_friends").alias("min_friends"),
            F.max("num_friends").alias("max_friends"),
        )
        .orderBy("age")
    )


def people_distinct(people: DataFrame) -> DataFrame:
    """One row per ``person_id``; repeated rows of a person are copies, so any one is kept."""
    return people.dropDuplicates(["person_id"])


# --- observations ------------------------------------------------------------------------------

def _readings(observations: DataFrame) -> DataFrame:
    r = F.col("reading")
    return observations.where(r.isNotNull() & (r != F.lit(MISSING_READING))).withColumn(
        "element", strip_whitespace("element")
    )


def filter_element(observations: DataFrame, element: str = "TMIN") -> DataFrame:
    """``station_id, reading`` of every record whose stripped element equals ``element`` exactly.

    Readings are kept as they are, NULLs and the missing-value code included.
    """
    return observations.where(strip_whitespace("element") == F.lit(element)).select("station_id", "reading")


def min_reading_by_station(observations: DataFrame, element: str = "TMIN") -> DataFrame:
    """``station_id, min_reading``: lowest raw reading of ``element`` per station. Unordered."""
    return (
        _readings(observations)
        .where(F.col("element") == F.lit(element))
        .groupBy("station_id")
        .agg(F.min("reading").alias("min_reading"))
    )


def max_reading_by_station(observations: DataFrame, element: str = "TMAX") -> DataFrame:
    """``station_id, max_reading``: highest raw reading of ``element`` per station."""
    return (
        _readings(observations)
        .where(F.col("element") == F.lit(element))
        .groupBy("station_id")
        .agg(F.max("reading").alias("max_reading"))
    )


def station_element_summary(observations: DataFrame) -> DataFrame:
    """``station_id, element, n, min_reading, max_reading, mean_reading``."""
    return _readings(observations).groupBy("station_id", "element").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        F.avg("reading").alias("mean_reading"),
    )


def daily_temperature_range(observations: DataFrame) -> DataFrame:
    """``station_id, obs_date, tmax, tmin, spread`` on days with both a TMAX and a TMIN reading."""
    r = _readings(observations).where(F.col("element").isin("TMAX", "TMIN"))
    day = r.groupBy("station_id", "obs_date").agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("reading"))).alias("tmax"),
        F.min(F.when(F.col("element") == "TMIN", F.col("reading"))).alias("tmin"),
    )
    return day.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull()).select(
        "station_id",
        yyyymmdd_to_date("obs_date").alias("obs_date"),
        "tmax",
        "tmin",
        (F.col("tmax") - F.col("tmin")).alias("spread"),
    )


def yearly_station_extremes(observations: DataFrame) -> DataFrame:
    """``station_id, year, min_tmin, max_tmax`` per station and year with a TMIN or TMAX reading."""
    r = _readings(observations).where(F.col("element").isin("TMAX", "TMIN"))
    return r.groupBy("station_id", F.substring("obs_date", 1, 4).cast("int").alias("year")).agg(
        F.min(F.when(F.col("element") == "TMIN", F.col("reading"))).alias("min_tmin"),
        F.max(F.when(F.col("element") == "TMAX", F.col("reading"))).alias("max_tmax"),
    )


def station_precipitation_totals(observations: DataFrame) -> DataFrame:
    """``station_id, year, total, days``: PRCP sum (tenths of mm) and distinct reporting days."""
    r = _readings(observations).where(F.col("element") == "PRCP")
    per_day = r.groupBy("station_id", F.substring("obs_date", 1, 4).cast("int").alias("year"), "obs_date").agg(
        F.sum(F.col("reading").cast("bigint")).alias("s")
    )
    return per_day.groupBy("station_id", "year").agg(
        F.sum("s").cast("bigint").alias("total"), F.count(F.lit(1)).alias("days")
    )


def clean_observations(observations: DataFrame) -> DataFrame:
    """Validated records: readings present, element stripped, ``obs_date`` a DATE, exact repeats
    collapsed (rows equal in all eight source columns become one row)."""
    r = F.col("reading")
    kept = observations.where(r.isNotNull() & (r != F.lit(MISSING_READING))).select(*OBSERVATION_COLUMNS)
    return kept.dropDuplicates(OBSERVATION_COLUMNS).select(
        "station_id",
        yyyymmdd_to_date("obs_date").alias("obs_date"),
        strip_whitespace("element").alias("element"),
        "reading",
        "m_flag",
        "q_flag",
        "s_flag",
        "obs_time",
    )


def missing_observations(observations: DataFrame) -> DataFrame:
    """The quarantined records: those whose reading is NULL or the missing-value code."""
    r = F.col("reading")
    return observations.where(r.isNull() | (r == F.lit(MISSING_READING)))


def station_monthly_normals(observations: DataFrame) -> DataFrame:
    """``station_id, month, n_tmin, mean_tmin, n_tmax, mean_tmax``: per station and calendar month
    (1-12) the mean TMIN and TMAX readings over all years."""
    r = _readings(observations).where(F.col("element").isin("TMAX", "TMIN"))
    tmin = F.when(F.col("element") == "TMIN", F.col("reading"))
    tmax = F.when(F.col("element") == "TMAX", F.col("reading"))
    return r.groupBy("station_id", F.substring("obs_date", 5, 2).cast("int").alias("month")).agg(
        F.count(tmin).alias("n_tmin"),
        F.avg(tmin).alias("mean_tmin"),
        F.count(tmax).alias("n_tmax"),
        F.avg(tmax).alias("mean_tmax"),
    )


def customer_retention(purchases: DataFrame) -> DataFrame:
    """``cohort_month, months_since, customers, cohort_size, retention``.

    A cohort is the customers whose first purchase fell in one UTC month; refunds and missing
    amounts are no purchases. Each customer is reduced to the set of their months in one shuffle.
    """
    bought = purchases.where(F.col("amount") >= 0).select("customer_id", month_start(purchases, "purchased_at").alias("month"))
    active = bought.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    months = active.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = months.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("customers"))
    first = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", first).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def station_trend(observations: DataFrame, element: str = "TMIN") -> DataFrame:
    """``station_id, n, trend, trend_error``: change of ``element`` per decade at each station.

    Readings and their dates are compared with their means over the same calendar month of all years,
    so seasons and months that are missing in some years don't count as a trend. ``trend`` is the
    slope of the least-squares line and ``trend_error`` its standard error, both in the unit of the
    readings for each 3652.5 days. Both are NULL where a station's dates show no spread within any
    month; the error is also NULL where too few readings are left to estimate it.

    One sum for each station and month holds all that the line needs. The sums are exact integers,
    so adding a constant to all readings of a month changes nothing.
    """
    kept = clean_observations(observations).where(F.col("element") == F.lit(element))
    t, y = F.unix_date("obs_date").cast("decimal(10,0)"), F.col("reading").cast("decimal(10,0)")
    months = kept.groupBy("station_id", F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(v).alias(name) for name, v in {"t": t, "y": y, "tt": t * t, "ty": t * y, "yy": y * y}.items()],
    )

    def spread(products: str, a: str, b: str):
        n = F.col("n").cast("decimal(18,0)")
        return F.sum((n * F.col(products) - F.col(a) * F.col(b)).cast("double") / F.col("n")).alias(products)

    fit = months.groupBy("station_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"), spread("tt", "t", "t"), spread("ty", "t", "y"), spread("yy", "y", "y")
    )
    xx, free = F.col("tt"), F.col("n") - F.col("k") - 1
    slope = F.when(xx > 0, F.col("ty") / xx)
    left = F.greatest(F.col("yy") - slope * F.col("ty"), F.lit(0.0))
    error = F.when((xx > 0) & (free > 0), F.sqrt(left / (free * xx)))
    return fit.select("station_id", "n", (DAYS_PER_DECADE * slope).alias("trend"), (DAYS_PER_DECADE * error).alias("trend_error"))
