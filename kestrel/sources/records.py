"""Headerless comma-separated record files: people, purchases and weather observations.

Leading fields are read as text in the reader's default mode and cast explicitly, so rows with
extra trailing fields are accepted while a missing or malformed required field fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import checked_bigint, checked_int, is_decimal_text


def _raw(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", "false").option("mode", "PERMISSIVE").csv(path)


def _checked_decimal(c: Column, what: str) -> Column:
    return F.when(is_decimal_text(c), F.round(c.cast("decimal(38,20)"), 2).cast("decimal(18,2)")).otherwise(
        F.raise_error(F.concat(F.lit(f"not a decimal {what}: "), F.coalesce(c, F.lit("NULL"))))
    )


def _require(df: DataFrame, n: int, what: str) -> DataFrame:
    missing = [f"_c{i}" for i in range(n) if f"_c{i}" not in df.columns]
    if missing:
        raise ValueError(f"{what} file has fewer than {n} fields")
    return df


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """``person_id, name, age, num_friends`` from ``id,name,age,friends`` lines."""
    raw = _require(_raw(spark, path), 4, "people")
    return raw.select(
        checked_bigint(F.col("_c0"), "person id").alias("person_id"),
        F.col("_c1").alias("name"),
        checked_int(F.col("_c2"), "age").alias("age"),
        checked_int(F.regexp_replace("_c3", r"\r\z", ""), "friend count").alias("num_friends"),
    )


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """``customer_id, amount`` from ``customer,product,amount`` lines; amounts become DECIMAL(18,2)."""
    raw = _require(_raw(spark, path), 3, "purchases")
    return raw.select(
        checked_bigint(F.col("_c0"), "customer id").alias("customer_id"),
        _checked_decimal(F.regexp_replace("_c2", r"\r\z", ""), "amount").alias("amount"),
    )


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """``station_id, element, reading`` from ``station,date,element,reading,...`` lines."""
    raw = _require(_raw(spark, path), 4, "observations")
    return raw.select(
        F.col("_c0").alias("station_id"),
        F.col("_c2").alias("element"),
        checked_int(F.regexp_replace("_c3", r"\r\z", ""), "reading").alias("reading"),
    )
