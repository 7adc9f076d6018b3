"""Keyed summaries: exact money, friend means and weather extremes on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kestrel.operators import summaries as S

TS = dt.datetime(2019, 3, 5, 12, 0, 0)


def test_money_is_rounded_half_away_from_zero_then_summed(spark):
    rows = [(1, 7, 0.10, TS), (1, 8, 0.20, TS), (2, 7, 0.30, TS), (3, 9, 5.00, TS), (3, 9, -1.00, TS),
            (4, 1, 12.345, TS), (5, 1, -0.005, TS), (6, 1, None, TS), (7, 1, 0.125, TS)]
    df = spark.createDataFrame(rows, "customer_id long, product_id long, amount double, purchased_at timestamp")
    got = [tuple(r) for r in S.rank_customers(df).collect()]
    assert got == [(4, Decimal("12.35")), (3, Decimal("4.00")), (1, Decimal("0.30")), (2, Decimal("0.30")),
                   (7, Decimal("0.13")), (5, Decimal("-0.01"))]
    monthly = S.customer_monthly_spend(df).where("customer_id = 1").first()
    assert (monthly.month, monthly.total, monthly.lines) == (dt.date(2019, 3, 1), Decimal("0.30"), 2)


def test_friends_by_age(spark):
    rows = [(0, "Ann", 30, 10), (1, "Bo", 30, 15), (2, "Cy", 40, 20), (3, "Di", 25, 20), (4, None, None, 3),
            (1, "Bo", 30, 15)]
    df = spark.createDataFrame(rows, "person_id long, name string, age int, num_friends int")
    got = [tuple(r) for r in S.rank_ages(df).collect()]
    assert got == [(25, 20.0), (40, 20.0), (30, 40 / 3)]
    assert S.people_distinct(df).count() == 5


def test_weather_elements_are_stripped_but_case_sensitive(spark):
    rows = [("A", "18700101", "TMIN", -75), ("A", "18700101", " TMIN ", -148), ("A", "18700101", "tmin", -999),
            ("A", "18700101", "TMIN\t", -9999), ("B", "18700101", "TMIN", 5), ("B", "18700101", "TMIN", None),
            ("C", "18700101", "TMAX", 9), ("A", "18700101", "TMAX", 20)]
    df = spark.createDataFrame(rows, "station_id string, obs_date string, element string, reading int")
    assert sorted(tuple(r) for r in S.min_reading_by_station(df).collect()) == [("A", -148), ("B", 5)]
    assert S.filter_element(df).count() == 5
    spans = [tuple(r) for r in S.daily_temperature_range(df).collect()]
    assert spans == [("A", dt.date(1870, 1, 1), 20, -148, 168)]
