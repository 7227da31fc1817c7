"""Find item pairs that co-occur in at least two baskets, with exact counts.

Enumerating all pairs in a basket is quadratic in its size, and nearly all pairs from a very large
basket occur nowhere else. Prefix filtering (Chaudhuri, Ganti and Kaushik, "A Primitive Operator
for Similarity Joins in Data Cleaning", 2006) avoids generating them. Baskets are ordered by size,
and each item's prefix is all of its baskets except the last, largest one. Two items that share two
baskets must share one in their prefixes, and one lookup per pair then checks the excluded basket.

As a result, the largest basket is never self-joined, and items that occur once are never paired.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.operators.joins import join_summary, repartition_for_join
from fleettally.session import materialize

# Baskets are salted into slices of about this many items, each with its own join key.
_SLICE_ITEMS = 64


def count_shared_baskets(
    basket_items: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count the ``shared`` baskets of each pair ``item_a < item_b``, per ``keys``.

    Only pairs sharing at least two baskets are returned. ``count_a`` and ``count_b`` are each
    item's total basket count. ``basket_items`` must hold distinct ``(*keys, basket, item)`` rows.
    It is read several times, so materialize it first.
    """
    basket_sizes = basket_items.groupBy(*keys, "basket").agg(F.count("*").alias("size"))
    with_size = join_summary(basket_items, basket_sizes, [*keys, "basket"])
    sort_key = F.struct("size", "basket")
    item_stats = with_size.groupBy("item", *keys).agg(
        F.max(sort_key).alias("last"), F.count("*").alias("count")
    )
    prefixes = materialize(
        join_summary(with_size, item_stats, ["item", *keys]).filter(
            sort_key < F.col("last")
        )
    )

    # The prefix overlap covers all baskets before the earlier of the two excluded baskets, and no
    # later basket can be shared. That basket itself counts only if it also contains the other item.
    a_ends_first = F.col("last_a") < F.col("last_b")
    candidates = _count_prefix_overlaps(prefixes, keys).withColumns(
        {
            "basket": F.least("last_a", "last_b")["basket"],
            "item": F.when(a_ends_first, F.col("item_b")).otherwise(F.col("item_a")),
        }
    )
    return (
        candidates.join(
            basket_items.withColumn("found", F.lit(1)),
            [*keys, "basket", "item"],
            "left",
        )
        .withColumn("shared", F.col("shared") + F.coalesce("found", F.lit(0)))
        .filter(F.col("shared") >= 2)
        .select(*keys, "item_a", "item_b", "shared", "count_a", "count_b")
    )


def _count_prefix_overlaps(prefixes: DataFrame, keys: Sequence[str]) -> DataFrame:
    num_slices = F.ceil(F.col("size") / _SLICE_ITEMS)
    item_cols = ("item", "last", "count")
    join_keys = [*keys, "basket", "slice"]

    def build_join_side(suffix: str, slice_id: Column) -> DataFrame:
        columns = [F.col(name).alias(f"{name}_{suffix}") for name in item_cols]
        sliced = prefixes.select(*keys, "basket", slice_id.alias("slice"), *columns)
        return repartition_for_join(sliced, join_keys)

    salted = build_join_side("a", F.pmod(F.xxhash64("item"), num_slices))
    replicated = build_join_side("b", F.explode(F.sequence(F.lit(0), num_slices - 1)))
    return (
        salted.join(replicated, join_keys)
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy(*keys, *[f"{name}_{suffix}" for suffix in "ab" for name in item_cols])
        .agg(F.count("*").alias("shared"))
    )
