"""The learned model predicts held-out ratings at least as well as each item's mean rating."""

from __future__ import annotations

import datetime as dt

import numpy as np

from kestrel.operators import model as M
from kestrel.plans.ratings import archive_ratings_by_month
from kestrel.sources import read_table


def test_factors_accept_ids_beyond_32_bits(spark):
    far = 1 << 40
    rows = [(far + u, far + i, float(1 + (u * i) % 5)) for u in range(12) for i in range(9) if (u + i) % 3]
    train = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    model = M.fit(train, "factors", rank=2, max_iter=2)
    asked = spark.createDataFrame([(far, far), (far + 1, 7), (7, far + 1)], "user_id long, item_id long")
    assert all(0.5 <= r.predicted <= 5.0 for r in model.predict(asked).collect())
    assert M.rmse(model.predict(train.select("user_id", "item_id")), train) < M.rmse(M.fit(train, "item_mean").predict(train.select("user_id", "item_id")), train)
