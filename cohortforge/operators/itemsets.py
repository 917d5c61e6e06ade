"""Frequent itemset mining with support counted by distinct owner.

MLlib's FP-growth counts support by basket. Here an owner with many baskets must count once, while the items
must still co-occur in one basket, so itemsets are grown level-wise as in Apriori (Agrawal and Srikant, 1994).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    posexplode,
    size,
)

from cohortforge.operators.joins import join_lookup
from cohortforge.session import checkpoint, materialize_with_metric


def frequent_itemsets(baskets: DataFrame, min_owners: int) -> DataFrame:
    """Return each ``itemset`` that at least ``min_owners`` owners have in a single basket, with its ``owners`` count.

    ``baskets`` has columns ``owner`` and ``items``, a sorted array without duplicates. It is read twice,
    so it should be materialized. Only frequent itemsets are extended, and only with items that sort later. Each
    level is materialized to avoid recomputing it for the next.
    """
    prefixes = baskets.select("owner", F.slice("items", 1, 0).alias("itemset"), "items")
    levels = []
    while True:
        candidates = prefixes.select(
            "*", posexplode("items").alias("place", "item")
        ).select(
            "owner",
            array_append("itemset", col("item")).alias("itemset"),
            F.slice("items", col("place") + 2, size("items")).alias("items"),
        )
        support = candidates.groupBy("itemset").agg(
            count_distinct("owner").alias("owners")
        )
        frequent, n_frequent = materialize_with_metric(
            support.filter(col("owners") >= min_owners), count("*")
        )
        levels.append(frequent)
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if n_frequent <= len(levels):
            return reduce(DataFrame.union, levels)
        prefixes = checkpoint(
            join_lookup(
                candidates.filter(size("items") > 0), frequent, ["itemset"], "left_semi"
            )
        )
