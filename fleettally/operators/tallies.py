"""Finalize several partial aggregates in a single aggregation to avoid a shuffle for each."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame


class PartialAggregate(NamedTuple):
    """Pre-aggregated ``rows`` and the aggregate expressions (``figures``) that finalize them.

    Each expression must ignore rows where its input columns are null, because they are null in
    the rows unioned in from other partial aggregates.
    """

    rows: DataFrame
    figures: Sequence[Column] = ()


def combine_aggregates(key: str, *partials: PartialAggregate) -> DataFrame:
    """Union ``partials`` and aggregate to one row per ``key``, the only column they may share."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (partial.rows for partial in partials),
    )
    return union_df.groupBy(key).agg(
        *[agg_expr for partial in partials for agg_expr in partial.figures]
    )
