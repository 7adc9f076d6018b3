"""How well items are liked, corrected for generous and harsh raters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kestrel.session import materialize


def item_quality(latest: DataFrame, weight: float = 10.0, tolerance: float = 1e-5, max_rounds: int = 500) -> DataFrame:
    """``item_id, quality, n`` from each user's current rating of each item.

    A rating is taken as the mean of all ratings plus an effect of the item plus one of the user. Effects
    minimise the squared error plus ``weight`` times their own squares, which draws items and users with
    few ratings towards the mean. ``quality`` is the mean plus the item's effect.

    With the users' effects eliminated, the items' effects solve a linear system, here by the conjugate
    gradient method. Every round is one pass over the ratings: summed by user, then by item. The system's
    smallest eigenvalue is at least ``weight``, so once the residual is below ``weight * tolerance`` no
    quality is off by more than ``tolerance``.
    """
    pairs = materialize(latest.select("user_id", "item_id", "rating"), "current-ratings")
    mean = pairs.agg(F.avg("rating")).first()[0]
    if mean is None:
        return pairs.select("item_id", F.col("rating").alias("quality"), F.lit(0).cast("long").alias("n"))
    count, above = F.count(F.lit(1)), F.sum(F.col("rating") - mean)

    def over_users(value: DataFrame) -> DataFrame:
        """``item_id, back``: for each item the sum of ``share`` over the users who rated it."""
        return pairs.join(value, "user_id").groupBy("item_id").agg(F.sum("share").alias("back"))

    by_user = pairs.groupBy("user_id").agg((above / (count + weight)).alias("share"))
    items = pairs.groupBy("item_id").agg(count.alias("n"), above.alias("above"))
    scale = F.col("n") + weight
    residual = F.col("above") - F.col("back")

    def written(state: DataFrame) -> tuple[DataFrame, float, float]:
        seen = Observation()
        sizes = [F.sum(F.col("r") * F.col("r")).alias("rr"), F.sum(F.col("r") * F.col("r") / scale).alias("rz")]
        table = materialize(state.observe(seen, *sizes), "item-effects")
        return table, seen.get["rr"], seen.get["rz"]

    start = items.join(over_users(by_user), "item_id").select("item_id", "n", F.lit(0.0).alias("a"), residual.alias("r"))
    state, rr, rz = written(start.withColumn("d", F.col("r") / scale))
    for _ in range(max_rounds):
        if rr**0.5 <= weight * tolerance:
            return state.select("item_id", (F.lit(mean) + F.col("a")).alias("quality"), "n")
        sums = pairs.join(state.select("item_id", "d"), "item_id").groupBy("user_id").agg((F.sum("d") / (count + weight)).alias("share"))
        seen = Observation()
        moved = state.join(over_users(sums), "item_id").withColumn("q", scale * F.col("d") - F.col("back")).drop("back")
        moved = materialize(moved.observe(seen, F.sum(F.col("d") * F.col("q")).alias("dq")), "item-directions")
        step = rz / seen.get["dq"]
        stepped = moved.select("item_id", "n", "d", (F.col("a") + step * F.col("d")).alias("a"), (F.col("r") - step * F.col("q")).alias("r"))
        before = rz
        state, rr, rz = written(stepped)
        state = state.withColumn("d", F.col("r") / scale + (rz / before) * F.col("d"))
    raise RuntimeError(f"item effects did not settle in {max_rounds} rounds")
