"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import materialize


def bought_together(purchases: DataFrame, min_support_pct: int = 10, min_confidence_pct: int = 50) -> DataFrame:
    """``if_products, then_product, customers, confidence, lift``: who buys these also buys that.

    A customer's products are those of all their purchases; refunds and missing amounts are none.
    ``customers`` have all products of the rule, at least ``min_support_pct`` percent of all customers.
    ``confidence`` is their share among the customers with ``if_products``, and ``lift`` compares that
    share with the product's share among all customers; only rules with a lift above 1 are listed.
    Both limits and the lift are checked in whole numbers, so a rule exactly at a limit counts.
    """
    bought = purchases.where(F.col("amount") >= 0)
    baskets = materialize(bought.groupBy("customer_id").agg(F.collect_set("product_id").alias("items")), "baskets")
    total = baskets.count()
    least = max(-(-min_support_pct * total // 100), 1)
    # Half a customer less keeps the search from rounding the limit up.
    search = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(total, 1), minConfidence=0.0)
    sets = materialize(search.fit(baskets).freqItemsets.select(F.array_sort("items").alias("items"), "freq"), "product-sets")
    whole = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("customers"), F.explode("items").alias("then_product"))
    rules = whole.select(F.array_remove("items", F.col("then_product")).alias("if_products"), "then_product", "customers")
    having = sets.select(F.col("items").alias("if_products"), F.col("freq").alias("having"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("then_product"), F.col("freq").alias("buyers"))
    customers, together = F.col("customers"), F.col("having").cast("decimal(19,0)") * F.col("buyers")
    return (
        rules.join(having, "if_products").join(single, "then_product")
        .where((customers * 100 >= F.col("having") * min_confidence_pct) & (customers.cast("decimal(19,0)") * total > together))
        .select(
            "if_products", "then_product", "customers", (customers / F.col("having")).alias("confidence"),
            (customers.cast("double") * total / together.cast("double")).alias("lift"),
        )
    )
