"""Level-wise (Apriori) mining of frequent pairs and triples.

An itemset can only be frequent if all its subsets are (Agrawal and Srikant, 1994). Baskets are
therefore pruned to their frequent items, identical baskets are merged, and a candidate triple is
only generated if its three pairs are frequent. FP-growth has no limit on itemset size: one long,
heavily duplicated text would make it enumerate every subset of that text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    explode,
    posexplode,
    size,
    sort_array,
)

from pushtide.operators.joins import broadcast_if_small
from pushtide.storage import checkpoint


def find_frequent_itemsets(
    baskets_df: DataFrame, min_count: int, min_percent: int
) -> DataFrame:
    """Return the frequent sets of two or three `items`, with their count `n` and `support`.

    `baskets_df` has a non-empty array of distinct `items` and the basket's frequency `n`.
    """
    baskets_df = checkpoint(baskets_df)
    total = baskets_df.agg(F.sum("n")).first()[0] or 0
    is_frequent = (col("n") >= min_count) & (col("n") * 100 >= total * min_percent)

    def count_frequent(df: DataFrame, *item_cols: str) -> DataFrame:
        return df.groupBy(*item_cols).agg(F.sum("n").alias("n")).filter(is_frequent)

    # The number of frequent items is at most 100 / min_percent times the average basket size.
    singletons_df = count_frequent(
        baskets_df.select(explode("items").alias("a"), "n"), "a"
    )
    frequent_items = singletons_df.agg(collect_list("a")).scalar()
    pruned_df = baskets_df.select(
        sort_array(array_intersect("items", frequent_items)).alias("items"), "n"
    )
    pruned_df = checkpoint(pruned_df.groupBy("items").agg(F.sum("n").alias("n")))

    prefixes_df = _explode_next_item(pruned_df, col("items"), "a")
    pairs_df = checkpoint(
        count_frequent(prefixes_df.withColumn("b", explode("items")), "a", "b")
    )
    pair_lookup_df = broadcast_if_small(
        pairs_df.groupBy("a").agg(collect_list("b").alias("partners"))
    )
    extensions = array_intersect("items", "partners")
    pair_prefixes_df = _explode_next_item(
        prefixes_df.join(pair_lookup_df, "a"), extensions, "b"
    ).drop("partners")
    candidates_df = pair_prefixes_df.join(
        pair_lookup_df.withColumnRenamed("a", "b"), "b"
    )
    triples_df = count_frequent(
        candidates_df.withColumn("c", explode(extensions)), "a", "b", "c"
    )

    itemsets_df = pairs_df.select(array("a", "b").alias("items"), "n").unionByName(
        triples_df.select(array("a", "b", "c").alias("items"), "n")
    )
    return itemsets_df.withColumn("support", col("n") / total)


def _explode_next_item(df: DataFrame, candidates: Column, item_col: str) -> DataFrame:
    """Explode the sorted `candidates` into `item_col`, keeping the later elements in `items`."""
    exploded_df = df.withColumn("items", candidates).select(
        "*", posexplode("items").alias("at", item_col)
    )
    return exploded_df.withColumn(
        "items", F.slice("items", col("at") + 2, size("items"))
    ).drop("at")
