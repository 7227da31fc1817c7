"""Build literal pushdown filters for one table's scan from the values in another.

Each filter matches a superset of the required rows, so it reduces I/O without affecting
query results.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.functions.periods import HOUR, hour_end, micros

# Beyond these limits, evaluating the filter costs more than it saves.
MAX_SPANS = 128
MAX_PUSHDOWN_VALUES = 200

_MAX_LISTED_HOURS = 100_000


def in_hours_of(
    column: str, timestamps_df: DataFrame, lead_in: timedelta = timedelta(0)
) -> Column:
    """Build a filter on ``column`` for the hours in ``timestamps_df`` and ``lead_in`` before each.

    ``timestamps_df`` must have a single column. Adjacent hours are merged into one range. If there
    are more than ``MAX_SPANS`` ranges, those separated by the smallest gaps are merged too.
    """
    hour_ends_df = (
        timestamps_df.toDF("time")
        .dropna()
        .select(F.unix_micros(hour_end("time")).alias("end"))
    )
    hour_ends = [
        row.end
        for row in hour_ends_df.distinct().orderBy("end").take(_MAX_LISTED_HOURS + 1)
    ]
    if not 0 < len(hour_ends) <= _MAX_LISTED_HOURS:
        return F.lit(bool(hour_ends))
    span_micros = micros(HOUR + lead_in)
    gaps = [
        (end, next_end - span_micros)
        for end, next_end in pairwise(hour_ends)
        if end < next_end - span_micros
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_SPANS - 1]
    bounds = sorted(
        [
            hour_ends[0] - span_micros,
            hour_ends[-1],
            *(bound for gap in largest_gaps for bound in gap),
        ]
    )
    bound_timestamps = [F.timestamp_micros(F.lit(bound)) for bound in bounds]
    spans = zip(bound_timestamps[::2], bound_timestamps[1::2])
    return _balanced_or(
        [(F.col(column) > start) & (F.col(column) <= end) for start, end in spans]
    )


def in_values_of(column: str, values_df: DataFrame) -> Column:
    """Build an IN filter on ``column`` from its distinct values in ``values_df``.

    The filter is always true if there are too many values or one of them is null.
    """
    values = [
        row[0]
        for row in values_df.select(column).distinct().take(MAX_PUSHDOWN_VALUES + 1)
    ]
    return (
        F.lit(True)
        if len(values) > MAX_PUSHDOWN_VALUES or None in values
        else F.col(column).isin(values)
    )


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """OR the conditions together as a balanced tree to limit the optimizer's recursion depth."""
    middle = len(conditions) // 2
    return (
        _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])
        if middle
        else conditions[0]
    )
