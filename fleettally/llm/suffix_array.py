"""Distributed suffix array over many sequences, built by prefix doubling with joins and sorts.

Equal suffixes share a rank, so duplicate sequences are sorted as a single row. Ranks are positive
and follow suffix order, but are not consecutive. Rank 0 represents the empty suffix.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleettally.session import materialize

# Adjacent ranks are scanned in blocks of 2 ** _BLOCK_BITS, regardless of their common prefixes.
_BLOCK_BITS = 18


class SuffixArray(NamedTuple):
    """A suffix array and its longest common prefix (LCP) array.

    ``suffixes`` holds the input rows with the ``rank`` of the suffix starting at each position.
    ``lcp`` holds each ``rank`` and its ``lcp``, the length of the prefix it shares with the
    previous rank.
    """

    suffixes: DataFrame
    lcp: DataFrame


def build_suffix_array(
    symbols: DataFrame, sequence_keys: Sequence[str], depth: int
) -> SuffixArray:
    """Sort all suffixes by at least their first ``depth`` symbols.

    ``symbols`` must contain the ``sequence_keys`` columns that identify a sequence, a contiguous
    ``position`` and a positive long ``symbol``. Set ``depth`` to the length of the longest sequence
    for a full sort. Each pass ranks pairs of ranks ``width`` positions apart, doubling the length
    of the sorted prefix.
    """
    sequence_window = Window.partitionBy(*sequence_keys).orderBy("position")
    suffixes = symbols.withColumnRenamed("symbol", "rank")
    levels, width = [], 1
    while width < max(2, depth):
        rank_pairs = materialize(
            suffixes.withColumn(
                "tail", F.lead("rank", width, 0).over(sequence_window)
            ).withColumnRenamed("rank", "head")
        )
        rank_lookup = materialize(
            rank_pairs.select("head", "tail")
            .distinct()
            .orderBy("head", "tail")
            .withColumn("rank", F.monotonically_increasing_id() + 1)
        )
        suffixes = rank_pairs.join(rank_lookup, ["head", "tail"]).drop("head", "tail")
        levels.append((width, rank_lookup))
        width *= 2
    return SuffixArray(materialize(suffixes), _compute_lcp(levels))


def with_lcp_intervals(members: DataFrame, lcp: DataFrame) -> DataFrame:
    """Add ``interval``, the first rank of the LCP interval containing each ``rank`` at ``depth``.

    An interval is a maximal range of suffixes that share their first ``depth`` symbols; a new one
    starts wherever the LCP is shorter. ``members`` must contain all of an interval's ranks or none.
    """
    with_starts = materialize(
        members.join(lcp, "rank")
        .withColumn("begins", F.when(F.col("lcp") < F.col("depth"), F.col("rank")))
        .drop("lcp")
    )
    scanned = _with_preceding_max(with_starts, "begins", ["depth"])
    return scanned.withColumn("interval", F.coalesce("begins", "before")).drop(
        "begins", "before"
    )


def _compute_lcp(levels: list[tuple[int, DataFrame]]) -> DataFrame:
    """Compute the LCP of adjacent ranks, descending into the first differing half at each level."""
    ranks = _with_preceding_max(levels[-1][1].select("rank"), "rank", [])
    pairs = ranks.select(
        "rank",
        F.lit(0).alias("lcp"),
        F.col("before").alias("a"),
        F.col("rank").alias("b"),
    )
    for width, rank_lookup in reversed(levels):
        for side in "ab":
            halves = rank_lookup.toDF(f"{side}_head", f"{side}_tail", side)
            # An exhausted suffix matches nothing. Give each a unique negative key to avoid skew.
            join_key = F.when(F.col(side) > 0, F.col(side)).otherwise(-F.col("rank"))
            pairs = pairs.withColumn(side, join_key).join(halves, side, "left")
        heads_match = F.col("a_head") == F.col("b_head")
        pairs = pairs.select(
            "rank",
            (F.col("lcp") + F.when(heads_match, width).otherwise(0)).alias("lcp"),
            F.when(heads_match, F.col("a_tail")).otherwise(F.col("a_head")).alias("a"),
            F.when(heads_match, F.col("b_tail")).otherwise(F.col("b_head")).alias("b"),
        )
    return pairs.select("rank", "lcp")


def _with_preceding_max(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Add ``before``, the maximum ``value`` over rows with a lower ``rank`` and the same ``keys``.

    Each block is scanned independently. A second scan over one row per block carries the running
    maximum across blocks.
    """

    def preceding_max(order_col: str, *partition_cols: str):
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    blocks = df.withColumn("block", F.shiftright("rank", _BLOCK_BITS))
    prior_block_max = (
        blocks.groupBy(*keys, "block")
        .agg(F.max(value).alias(value))
        .select(*keys, "block", preceding_max("block", *keys).alias("carried"))
    )
    return (
        blocks.join(prior_block_max, [*keys, "block"])
        .withColumn(
            "before", F.coalesce(preceding_max("rank", *keys, "block"), "carried")
        )
        .drop("block", "carried")
    )
