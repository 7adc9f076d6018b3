"""Item-to-item cosine similarity over co-ratings, and what is built on it.

For two items a < b, every pair of rows of one user -- one row for a with rating x, one for b
with rating y -- is a co-rating; m rows of a and n rows of b from the same user give m x n pairs.
``strength`` is the number of pairs and ``score`` is ``sum(xy) / (sqrt(sum(x^2)) * sqrt(sum(y^2)))``
over them, or 0 when that denominator is 0. The norms cover co-raters only and nothing is
mean-centred, so a pair with a single positive co-rating scores 1; ``strength`` thresholds matter.

The score is written as three sums and a count so Spark aggregates it partially on the map side.
Two plans exist:

* the all-pairs plan (:func:`item_similarity`) joins ratings to themselves on the user and
  costs the sum over users of (ratings per user) squared -- it is the whole table, meant to be
  persisted and queried many times;
* the anchored plan (:func:`similarity_to_items`) joins only the ratings of the query items to
  the other ratings, so a lookup for one item never enumerates unrelated pairs.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.common import attach_names, top_k_per_group
from kestrel.operators.ratings import rated
from kestrel.operators.user_pairs import score_blocks
from kestrel.session import materialize


def _cosine(xy: Column, xx: Column, yy: Column) -> Column:
    return F.coalesce(F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy)), F.lit(0.0))


def _slim(ratings: DataFrame) -> DataFrame:
    return rated(ratings).select("user_id", "item_id", "rating")


# Items of a user are split into blocks of about so many rated rows for the self-join.
BLOCK_ROWS = 2000
# A task forms, sums up or stores about so many pairs.
PAIRS_AT_ONCE = 1 << 21
# Ratings in a block of users that a task holds at most.
USER_BLOCK_ROWS = 1 << 20
# Smaller blocks share out the work: tasks sum up about so many pairs of ratings, until there are so many blocks.
USER_PAIRS_OF_TASK = 1 << 26
USER_BLOCKS = 24


def _side_columns(rows: DataFrame, tag: str) -> list[Column]:
    payload = [c for c in rows.columns if c not in ("user_id", "item_id", "blocks", "block")]
    return [F.col("item_id").alias(f"item_{tag}"), *[F.col(c).alias(f"{c}_{tag}") for c in payload]]


def with_blocks(rows: DataFrame, users: DataFrame) -> DataFrame:
    """``rows`` with the number of ``blocks`` that ``users`` (``user_id, blocks``) has for their user, 1 if it has none.

    Only the few users with several blocks are joined. They are written first, so that the planner sees how few
    they are and need not shuffle the rows.
    """
    split = materialize(users.where("blocks > 1").select("user_id", F.col("blocks").alias("several")), "split-users")
    return rows.join(split, "user_id", "left").withColumn("blocks", F.coalesce("several", F.lit(1))).drop("several")


def pairs_within_users(rows: DataFrame, block_rows: int = BLOCK_ROWS, spread_by: str = "item_id") -> DataFrame:
    """Self-join of ``rows`` (``user_id, item_id, *payload``) on the user, keeping item_a < item_b.

    Output: ``user_id, item_a, *payload_a, item_b, *payload_b``. A user's pairs are quadratic in
    their number of rows, so the items of each user are hashed into one block for every
    ``block_rows`` of their rows. Every row is sent to the block pairs it can take part
    in and the join key is (user, block i, block j), so one task forms at most about ``block_rows``
    squared pairs however heavy the user. Most users have a single block. ``spread_by`` names another
    column to hash, for rows that repeat an item; it must keep its values when rows are read again.

    The rows are small next to their pairs, so tasks sized by the rows would hold more and more pairs as
    the table grows. A join of more than ``PAIRS_AT_ONCE`` pairs is therefore dealt out by their number.
    """
    return _pairs_and_tasks(rows, block_rows, spread_by)[0]


def _pairs_and_tasks(rows: DataFrame, block_rows: int, spread_by: str = "item_id") -> tuple[DataFrame, int]:
    """:func:`pairs_within_users` and the number of tasks that suits so many pairs."""
    n = F.count(F.lit(1))
    blocks = materialize(
        rows.groupBy("user_id").agg(F.ceil(n / F.lit(block_rows)).cast("int").alias("blocks"), (n.cast("double") * n / 2).alias("pairs")),
        "user-blocks",
    )
    tasks = ceil((blocks.agg(F.sum("pairs")).first()[0] or 0) / PAIRS_AT_ONCE)
    split = rows.join(blocks.drop("pairs"), "user_id").withColumn("block", F.pmod(F.xxhash64(spread_by), F.col("blocks")).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = split.select("user_id", *_side_columns(split, "a"), F.col("block").alias("i"), every_block.alias("j"))
    right = split.select("user_id", *_side_columns(split, "b"), every_block.alias("i"), F.col("block").alias("j"))
    if tasks > 1:
        left, right = (side.repartition(tasks, "user_id", "i", "j") for side in (left, right))
    pairs = left.join(right.hint("merge"), ["user_id", "i", "j"]).where(F.col("item_a") < F.col("item_b")).drop("i", "j")
    return pairs, tasks


def co_rating_pairs(ratings: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``user_id, item_a, item_b, rating_a, rating_b`` for every co-rating with item_a < item_b.

    The join is always shuffled (never a broadcast of the fact table) on the user and blocks of
    their rows, see :func:`pairs_within_users`. Rows are numbered and written first, so that many
    copies of one rating spread over the blocks like any other rows.
    """
    rows = materialize(_slim(ratings).withColumn("row", F.monotonically_increasing_id()), "numbered-ratings")
    pairs = pairs_within_users(rows, block_rows, spread_by="row")
    return pairs.select("user_id", "item_a", "item_b", "rating_a", "rating_b")


def rating_moments(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, c, s, q``: per user and item the row count, rating sum and sum of squares.

    m copies of a user's row for item a and n for item b form m x n co-ratings, whose sums are
    ``sum(xy) = s_a * s_b``, ``sum(x^2) = q_a * c_b``, ``sum(y^2) = q_b * c_a`` and ``count = c_a * c_b``.
    Joining these moments instead of raw rows gives the same scores while a heavily repeated row is
    combined map-side before any shuffle.
    """
    return _slim(ratings).groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum("rating").alias("s"),
        F.sum(F.col("rating") * F.col("rating")).alias("q"),
    )


def _pair_sums(pairs: DataFrame, keys: list[str], tasks: int = 1) -> DataFrame:
    """``*keys, score, strength``, summed up in ``tasks`` tasks if these are several.

    Few users share a pair of items, so in a large table summing before the shuffle hardly saves rows.
    """
    products = pairs.select(
        *keys,
        (F.col("s_a") * F.col("s_b")).alias("xy"),
        (F.col("q_a") * F.col("c_b")).alias("xx"),
        (F.col("q_b") * F.col("c_a")).alias("yy"),
        (F.col("c_a") * F.col("c_b")).alias("strength"),
    )
    if tasks > 1:
        products = products.repartition(tasks, *keys)
    sums = products.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("xy", "xx", "yy", "strength")])
    return sums.select(*keys, _cosine(F.col("xy"), F.col("xx"), F.col("yy")).alias("score"), "strength")


def _side(moments: DataFrame, item: str, tag: str) -> DataFrame:
    return moments.select(
        "user_id",
        F.col("item_id").alias(item),
        F.col("c").alias(f"c_{tag}"),
        F.col("s").alias(f"s_{tag}"),
        F.col("q").alias(f"q_{tag}"),
    )


def item_similarity(ratings: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``item_a, item_b, score, strength`` for every pair of items with a common rater.

    Joins per-(user, item) moments (:func:`rating_moments`) with :func:`pairs_within_users`: a
    shuffled self-join on the user, with heavy users split into item blocks. Both the join and the
    sums take more tasks as the pairs grow, so that the memory of one task does not.
    """
    moments = materialize(rating_moments(ratings), "rating-moments")
    pairs, tasks = _pairs_and_tasks(moments, block_rows)
    return _pair_sums(pairs, ["item_a", "item_b"], tasks)


def persist_similarity(similarity: DataFrame) -> DataFrame:
    """Keep the similarity table in memory (spilling to disk) for repeated lookups."""
    return similarity.persist(StorageLevel.MEMORY_AND_DISK)


def filter_similar_pairs(
    similarity: DataFrame, item_id: int, min_score: float, min_strength: int
) -> DataFrame:
    """``item_id, score, strength`` of items paired with ``item_id`` on either side of a stored
    similarity table, both measures strictly above their thresholds; ``item_id`` is the other item.
    """
    x = F.lit(item_id)
    hit = (F.col("item_a") == x) | (F.col("item_b") == x)
    return similarity.where(
        hit & (F.col("score") > F.lit(min_score)) & (F.col("strength") > F.lit(min_strength))
    ).select(
        F.when(F.col("item_a") == x, F.col("item_b")).otherwise(F.col("item_a")).alias("item_id"),
        "score",
        "strength",
    )


def similarity_to_items(ratings: DataFrame, anchors: DataFrame | list[int]) -> DataFrame:
    """``anchor_id, item_id, score, strength`` between each anchor item and every other item.

    ``anchors`` is a list of item ids (filtered at the scan) or a DataFrame with a column
    ``item_id`` (semi-joined). Only the anchors' ratings are joined to the rest on the user, so the
    cost is the co-ratings that touch an anchor, not the whole pair space. Pairs are unordered, so
    the score equals the all-pairs score of (min, max).
    """
    moments = rating_moments(ratings)
    if isinstance(anchors, DataFrame):
        anchored = moments.join(anchors.select("item_id").distinct(), "item_id", "left_semi")
    else:
        anchored = moments.where(F.col("item_id").isin([int(a) for a in anchors]))
    a = _side(anchored, "anchor_id", "a")
    # The other side enters row by row (count 1, sum r, sum of squares r^2): only the small anchor
    # side is pre-aggregated, which already keeps each user's pairs linear in their other rows.
    rows = _slim(ratings).select(
        "user_id", "item_id", F.lit(1).cast("bigint").alias("c"), F.col("rating").alias("s"),
        (F.col("rating") * F.col("rating")).alias("q"),
    )
    b = _side(rows, "item_id", "b")
    pairs = a.join(b, "user_id").where(F.col("anchor_id") != F.col("item_id"))
    return _pair_sums(pairs, ["anchor_id", "item_id"])


def similar_items_above_threshold(
    ratings: DataFrame, item_id: int, min_score: float, min_strength: int
) -> DataFrame:
    """``item_id, score, strength``: every other item passing both strict thresholds. Unordered."""
    sims = similarity_to_items(ratings, [item_id])
    return sims.where(
        (F.col("score") > F.lit(min_score)) & (F.col("strength") > F.lit(min_strength))
    ).select("item_id", "score", "strength")


def similar_items(
    ratings: DataFrame,
    titles: DataFrame | None,
    item_id: int,
    min_score: float = 0.98,
    min_strength: int = 100,
    k: int = 20,
) -> DataFrame:
    """``item_id, title, score, strength``: the k items most similar to ``item_id``.

    Items must pass both thresholds strictly; they are ranked by score, then strength, both
    descending, then item id. Titles come from ``titles`` (NULL when absent or when no catalogue
    is given).
    """
    passing = similar_items_above_threshold(ratings, item_id, min_score, min_strength)
    return rank_and_name(passing, titles, k)


def rank_and_name(passing: DataFrame, titles: DataFrame | None, k: int) -> DataFrame:
    """Top k of ``item_id, score, strength`` rows with titles, in ranking order."""
    order = [F.col("score").desc(), F.col("strength").desc(), F.col("item_id").asc()]
    named = _with_titles(passing, titles)
    return named.orderBy(*order).limit(k).select("item_id", "title", "score", "strength").orderBy(*order)


def _with_titles(items: DataFrame, titles: DataFrame | None) -> DataFrame:
    """Titles joined onto item-level rows before any cut, so the rows are computed only once."""
    if titles is None:
        return items.withColumn("title", F.lit(None).cast("string"))
    return attach_names(items, titles, "item_id", ["title"])


def similar_items_for_every_item(
    similarity: DataFrame, min_score: float = 0.97, min_strength: int = 20, k: int = 10
) -> DataFrame:
    """``item_id, rank, similar_item_id, score, strength``: each item's top-k neighbours.

    Both orientations of every passing pair are ranked, so a pair can appear once from each side. The
    passing pairs are written first: the pairs are summed up once, and not in the tasks that rank them.
    """
    passing = materialize(
        similarity.where((F.col("score") > F.lit(min_score)) & (F.col("strength") > F.lit(min_strength))), "passing-pairs"
    )
    both = passing.select(
        F.col("item_a").alias("item_id"), F.col("item_b").alias("similar_item_id"), "score", "strength"
    ).unionByName(
        passing.select(
            F.col("item_b").alias("item_id"), F.col("item_a").alias("similar_item_id"), "score", "strength"
        )
    )
    ranked = top_k_per_group(
        both,
        ["item_id"],
        [F.col("score").desc(), F.col("strength").desc(), F.col("similar_item_id").asc()],
        k,
    )
    return ranked.select("item_id", F.col("rank").cast("int"), "similar_item_id", "score", "strength")


def most_corated_pairs(similarity: DataFrame, k: int = 100) -> DataFrame:
    """``item_a, item_b, strength, score``: the k pairs with the highest strength."""
    order = [F.col("strength").desc(), F.col("item_a").asc(), F.col("item_b").asc()]
    return similarity.orderBy(*order).limit(k).select("item_a", "item_b", "strength", "score").orderBy(*order)


def _user_items(ratings: DataFrame, user_id: int) -> DataFrame:
    return _slim(ratings).where(F.col("user_id") == F.lit(user_id))


def recommend_items_for_user(
    ratings: DataFrame,
    titles: DataFrame | None,
    user_id: int,
    like: float = 4.0,
    min_score: float = 0.97,
    min_strength: int = 20,
    k: int = 10,
) -> DataFrame:
    """``item_id, title, score, strength, because_item_id``: items the user has not rated that are
    strongly similar to an item the user rated at least ``like``.

    A candidate's score is its best pair score with a liked item; ``because_item_id`` is that liked
    item (the smallest id on ties) and ``strength`` that pair's strength.
    """
    mine = _user_items(ratings, user_id)
    liked = mine.where(F.col("rating") >= F.lit(like)).select("item_id").distinct()
    sims = similarity_to_items(ratings, liked).where(
        (F.col("score") > F.lit(min_score)) & (F.col("strength") > F.lit(min_strength))
    )
    candidates = sims.join(mine.select("item_id").distinct(), "item_id", "left_anti")
    best = candidates.groupBy("item_id").agg(
        F.max(F.struct("score", (-F.col("anchor_id")).alias("neg_anchor"), "strength")).alias("b")
    )
    passing = best.select(
        "item_id", "b.score", "b.strength", (-F.col("b.neg_anchor")).alias("because_item_id")
    )
    order = [F.col("score").desc(), F.col("strength").desc(), F.col("item_id").asc()]
    top = _with_titles(passing, titles).orderBy(*order).limit(k)
    return top.select("item_id", "title", "score", "strength", "because_item_id").orderBy(*order)


def predict_user_ratings(ratings: DataFrame, user_id: int, min_strength: int = 20) -> DataFrame:
    """``item_id, predicted, support``: a similarity-weighted mean of the user's own ratings.

    For each item B the user has not rated, every item A the user rated whose pair with B has
    strength above ``min_strength`` and a positive score contributes ``score * mean rating of A``.
    """
    mine = _user_items(ratings, user_id)
    own_mean = mine.groupBy("item_id").agg(F.avg("rating").alias("r")).withColumnRenamed("item_id", "anchor_id")
    sims = similarity_to_items(ratings, mine.select("item_id")).where(
        (F.col("strength") > F.lit(min_strength)) & (F.col("score") > F.lit(0.0))
    )
    candidates = sims.join(mine.select("item_id").distinct(), "item_id", "left_anti")
    weighted = candidates.join(own_mean, "anchor_id")
    return weighted.groupBy("item_id").agg(
        (F.sum(F.col("score") * F.col("r")) / F.sum("score")).alias("predicted"),
        F.count(F.lit(1)).alias("support"),
    )


def similar_items_batch(
    ratings: DataFrame,
    titles: DataFrame | None,
    item_ids: list[int],
    min_score: float = 0.97,
    min_strength: int = 20,
    k: int = 10,
) -> DataFrame:
    """``query_item_id, rank, item_id, title, score, strength``: top-k similar items for many
    query items in one anchored join, sharing a single pass over the ratings."""
    sims = similarity_to_items(ratings, item_ids).withColumnRenamed("anchor_id", "query_item_id")
    return rank_for_each(sims, titles, min_score, min_strength, k)


def rank_for_each(sims: DataFrame, titles: DataFrame | None, min_score: float, min_strength: int, k: int) -> DataFrame:
    """The top k of ``query_item_id, item_id, score, strength`` for each query item, with titles."""
    passing = sims.where((F.col("score") > F.lit(min_score)) & (F.col("strength") > F.lit(min_strength)))
    order = [F.col("score").desc(), F.col("strength").desc(), F.col("item_id").asc()]
    named = _with_titles(top_k_per_group(passing, ["query_item_id"], order, k), titles)
    return named.select("query_item_id", F.col("rank").cast("int"), "item_id", "title", "score", "strength")


def user_similarity(ratings: DataFrame, block_rows: int = USER_BLOCK_ROWS) -> DataFrame:
    """``user_a, user_b, score, strength`` for every pair of users who rated a common item.

    The scores are those of :func:`item_similarity` with users and items exchanged. A popular item makes far more
    pairs of users than there are ratings, so the pairs are not shuffled: users are hashed into blocks of at most
    about ``block_rows`` ratings, and each task gets the ratings of two blocks and sums up all pairs between them.
    A rating is thus sent once for each block, of which there are no more than memory or an even load needs.
    """
    moments = materialize(rating_moments(ratings).where("user_id IS NOT NULL AND item_id IS NOT NULL"), "user-moments")
    raters = moments.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    rows, pairs = raters.agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.coalesce(F.sum(F.col("n") * F.col("n") / 2), F.lit(0.0))).first()
    blocks = max(1, ceil(rows / block_rows), min(USER_BLOCKS, ceil(sqrt(2 * pairs / USER_PAIRS_OF_TASK))))
    met = moments.select(
        "*", F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    )
    low, high = F.least("block", "other"), F.greatest("block", "other")
    sides = met.select(
        (high * (high + 1) / 2 + low).cast("int").alias("task"), F.signum(F.col("block") - F.col("other")).cast("int").alias("side"),
        F.col("user_id").cast("bigint"), F.col("item_id").cast("bigint"), "c", F.col("s").cast("double"), F.col("q").cast("double"),
    )
    dealt = sides.repartitionById(blocks * (blocks + 1) // 2, "task")
    return dealt.groupBy("task").applyInArrow(score_blocks, "user_a bigint, user_b bigint, score double, strength bigint")


def both_orientations(similarity: DataFrame) -> DataFrame:
    """``query_item_id, item_id, score, strength``: each pair once from either side, for lookups."""
    sides = [
        similarity.select(F.col(a).alias("query_item_id"), F.col(b).alias("item_id"), "score", "strength")
        for a, b in (("item_a", "item_b"), ("item_b", "item_a"))
    ]
    return sides[0].unionByName(sides[1])
