"""Spend forecasts: no look ahead, exact outcomes, and errors no larger than those of simple guesses."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from kestrel.plans.summaries import customer_spend_forecast_job


@pytest.mark.parametrize("tables", ["tables_mid", "tables_odd"])
def test_forecast_beats_simple_guesses(spark, request, tmp_path, tables):
    target = str(tmp_path / "forecast")
    found = customer_spend_forecast_job(spark, request.getfixturevalue(tables), model_path=target)
    errors = spark.read.parquet(f"{target}/report").first()
    assert errors.model < min(errors.same_as_last_year, errors.mean_of_last_year)
    assert found.where(F.isnan("predicted") | F.col("predicted").isNull()).count() == 0
    assert len(PipelineModel.load(f"{target}/model").stages) == 2


def test_later_purchases_do_not_reach_the_forecast(spark, tables_small, tmp_path):
    purchases = spark.read.parquet(f"{tables_small}/purchases.parquet")
    later = F.col("purchased_at") >= F.lit("2019-01-01").cast("timestamp_ntz")
    changed = str(tmp_path / "changed")
    os.makedirs(changed)
    purchases.withColumn("amount", F.when(later, F.lit(1.005)).otherwise(F.col("amount"))).write.parquet(f"{changed}/purchases.parquet")
    before, after = ({r.customer_id: r for r in customer_spend_forecast_job(spark, d).collect()} for d in (tables_small, changed))
    assert set(before) == set(after)
    for customer, row in after.items():
        assert row.predicted == pytest.approx(before[customer].predicted)
    lines = {r.customer_id: r["count"] for r in purchases.where(later).groupBy("customer_id").count().collect()}
    assert all(row.actual == lines.get(customer, 0) * Decimal("1.01") for customer, row in after.items())


@pytest.mark.parametrize("rows", [[], [(1, dt.datetime(2018, 12, 31), 5.0)], [(1, dt.datetime(2019, 1, 1), 5.0)]])
def test_short_histories(spark, tmp_path, rows):
    table = [(c, 7, amount, at) for c, at, amount in rows]
    spark.createDataFrame(table, "customer_id long, product_id long, amount double, purchased_at timestamp_ntz").write.parquet(
        str(tmp_path / "purchases.parquet"))
    found = [tuple(r) for r in customer_spend_forecast_job(spark, str(tmp_path)).collect()]
    assert found == ([(1, 5.0, Decimal("0.00"))] if rows and rows[0][1].year == 2018 else [])
