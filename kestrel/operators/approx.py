"""Approximate aggregates over ratings: sketches whose memory does not grow with the data.

* distinct raters per item use HyperLogLog++ (``approx_count_distinct``);
* rating quantiles per item use Spark's mergeable quantile summaries (``percentile_approx``);
* MinHash signatures summarise each item's rater set in a fixed number of values, so candidate
  neighbours of an item are found by comparing signatures instead of joining co-ratings.

All of them aggregate partially on the map side, so a hot item never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ratings import rated


def approx_distinct_raters_per_item(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``item_id, raters_estimate``: estimated distinct users per item (relative error ~``rsd``)."""
    return rated(ratings).groupBy("item_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("raters_estimate")
    )


def approx_rating_quantiles_per_item(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``item_id, n, p50, p90``: exact row count with approximate median and 90th percentile.

    The rank error of each estimate is at most about ``n / accuracy``.
    """
    q = rated(ratings).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("item_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def minhash_signatures(ratings: DataFrame, num_hashes: int = 64, seed: int = 17) -> DataFrame:
    """``item_id, h, value``: for each of ``num_hashes`` hash functions, the minimum hash of the
    item's raters. Distinct raters only matter, so repeats and re-ratings change nothing.
    """
    raters = rated(ratings).select("item_id", "user_id")
    hashes = F.explode(F.sequence(F.lit(0), F.lit(num_hashes - 1))).alias("h")
    rows = raters.select("item_id", "user_id", hashes)
    rows = rows.withColumn("value", F.xxhash64(F.col("user_id"), F.col("h"), F.lit(seed)))
    return rows.groupBy("item_id", "h").agg(F.min("value").alias("value"))


def minhash_index(ratings: DataFrame, num_hashes: int = 64, bands: int = 16, seed: int = 17) -> DataFrame:
    """``item_id, signature, band_keys``: one row per item, written once and queried many times.

    ``signature`` holds the item's ``num_hashes`` minimum hashes in hash order; ``band_keys`` holds
    one key per band of ``num_hashes / bands`` consecutive values. Both arrays have a fixed length,
    so no row grows with the number of raters.
    """
    if num_hashes % bands:
        raise ValueError("num_hashes must be a multiple of bands")
    rows_per_band = num_hashes // bands
    sig = minhash_signatures(ratings, num_hashes, seed)
    packed = sig.groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("h", "value"))).alias("s"))
    values = F.transform(F.col("s"), lambda x: x["value"])
    keys = F.array(
        *[F.xxhash64(F.slice(F.col("signature"), b * rows_per_band + 1, rows_per_band)) for b in range(bands)]
    )
    return packed.select("item_id", values.alias("signature")).withColumn("band_keys", keys)


def minhash_candidates(index: DataFrame, item_ids: list[int], min_jaccard: float = 0.0) -> DataFrame:
    """``query_item_id, item_id, jaccard_estimate, shared_bands`` from a :func:`minhash_index`.

    An item is a candidate when one of its band keys equals the query item's key for the same
    band. Only the query items' bands are matched against the index, so no pair of two unrelated
    items is ever formed. ``jaccard_estimate`` is the share of equal signature positions.
    """
    def bands_of(df: DataFrame) -> DataFrame:
        return df.select("item_id", F.posexplode("band_keys").alias("band", "band_key"))

    queries = index.where(F.col("item_id").isin([int(i) for i in item_ids]))
    query_bands = bands_of(queries).withColumnRenamed("item_id", "query_item_id")
    matches = (
        bands_of(index)
        .join(query_bands, ["band", "band_key"])
        .where(F.col("item_id") != F.col("query_item_id"))
        .groupBy("query_item_id", "item_id")
        .agg(F.count(F.lit(1)).alias("shared_bands"))
    )
    query_sigs = queries.select(F.col("item_id").alias("query_item_id"), F.col("signature").alias("q"))
    scored = (
        matches.join(query_sigs, "query_item_id")
        .join(index.select("item_id", "signature"), "item_id")
        .withColumn(
            "jaccard_estimate",
            F.aggregate(F.zip_with("q", "signature", lambda a, b: (a == b).cast("int")), F.lit(0), lambda acc, x: acc + x)
            / F.size("q"),
        )
    )
    return scored.where(F.col("jaccard_estimate") >= F.lit(min_jaccard)).select(
        "query_item_id", "item_id", "jaccard_estimate", "shared_bands"
    )


def approx_similar_items_minhash(
    ratings: DataFrame,
    item_id: int,
    num_hashes: int = 64,
    bands: int = 16,
    min_jaccard: float = 0.0,
    seed: int = 17,
) -> DataFrame:
    """``item_id, jaccard_estimate, shared_bands``: candidate neighbours of one item.

    Builds the index on the fly; for repeated lookups build it once with :func:`minhash_index`,
    store it, and call :func:`minhash_candidates`.
    """
    index = minhash_index(ratings, num_hashes, bands, seed)
    found = minhash_candidates(index, [item_id], min_jaccard)
    return found.select("item_id", "jaccard_estimate", "shared_bands")
