"""Level-wise frequent itemset mining, extending itemsets by one item per pass.

Each pass holds one row per frequent itemset and distinct *tail* of the baskets that contain it. A
tail is the basket's later items that could still extend the itemset. Counting tail items gives the
next level of frequent itemsets, and only those are extended further. Everything runs as joins and
aggregations, which can spill to disk. By contrast, FP-growth in ``pyspark.ml`` keeps an FP-tree in
each task's memory and fails on baskets with a few thousand frequent items.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettally.operators.joins import join_summary, repartition_for_join
from fleettally.session import materialize

# Maximum number of extensions per row, so that a long tail is spread across many tasks.
_STRIDE = 64


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return all sorted itemsets of two or more ``items`` in at least ``min_baskets`` ``baskets``.

    ``basket_items`` must hold distinct ``(basket, item)`` rows. It is read twice, so materialize it
    first. Itemset length is bounded by the number of individually frequent items.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    tails = (
        join_summary(basket_items, frequent_items, ["item"], "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("tail"))
        .groupBy(F.slice("tail", 1, 0).alias("items"), "tail")
        .agg(F.count("*").alias("baskets"))
    )
    levels = []
    while True:
        tails = materialize(_extend_and_merge_tails(tails))
        extensions = materialize(
            tails.withColumn("item", F.explode("tail"))
            .groupBy("items", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets)
        )
        levels.append(extensions)
        if extensions.isEmpty():
            break
        # Apriori pruning: an item that can't extend an itemset can't extend any of its supersets.
        extension_items = extensions.groupBy("items").agg(
            F.collect_list("item").alias("useful")
        )
        pruned_tail = F.array_intersect("tail", "useful")
        tails = join_summary(tails, extension_items, ["items"]).withColumn(
            "tail", pruned_tail
        )
    return reduce(DataFrame.union, levels).select(
        F.array_append("items", F.col("item")).alias("items"), "baskets"
    )


def extend_itemsets(tails: DataFrame) -> DataFrame:
    """Extend ``items`` by each ``tail`` item except the last; later items form the new tail."""
    starts = F.sequence(F.lit(1), F.size("tail") - 1, F.lit(_STRIDE))
    strides = (
        tails.filter(F.size("tail") > 1)
        .withColumn("start", F.explode(starts))
        .select(
            "items", F.slice("tail", "start", F.size("tail")).alias("tail"), "baskets"
        )
    )
    return (
        repartition_for_join(strides, ["items", "tail"])
        .select(
            "*", F.posexplode(F.slice("tail", 1, _STRIDE)).alias("position", "item")
        )
        .filter(F.col("position") + 1 < F.size("tail"))
        .select(
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("tail", F.col("position") + 2, F.size("tail")).alias("tail"),
            "baskets",
        )
    )


def _extend_and_merge_tails(tails: DataFrame) -> DataFrame:
    """Apply ``extend_itemsets`` and sum the basket counts per itemset and tail."""
    return (
        extend_itemsets(tails)
        .groupBy("items", "tail")
        .agg(F.sum("baskets").alias("baskets"))
    )
