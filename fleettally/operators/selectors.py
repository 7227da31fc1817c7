"""Select raw samples by metric, time range and label matchers."""

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.functions.periods import in_time_range
from fleettally.operators.readings import column_of_label, with_labels


class Selector:
    """A filter for the samples of one metric that satisfy all label ``matchers``."""

    def __init__(self, metric: str, *matchers: Column):
        self.metric = metric
        self.passes = reduce(operator.and_, matchers, F.col("metric") == metric)


def select_series(
    samples: DataFrame,
    selectors: Mapping[str, Selector],
    start: datetime,
    end: datetime,
    labels: Sequence[str],
) -> DataFrame:
    """Return one row per sample in ``(start, end]`` and named selector that matches it.

    All selectors share one scan, with the metric and time range filters pushed down to it.
    ``labels`` become columns. Duplicates and samples with no value or cluster are retained.
    """
    if not selectors:
        raise ValueError("at least one selector is needed")
    metrics = sorted({selector.metric for selector in selectors.values()})
    filtered_samples = samples.filter(
        in_time_range("ts", start, end) & F.col("metric").isin(metrics)
    )
    matched_selectors = F.array(
        *[F.when(selector.passes, name) for name, selector in selectors.items()]
    )
    return (
        with_labels(filtered_samples, labels)
        .select(
            F.explode(matched_selectors).alias("selector"),
            *map(column_of_label, labels),
            "ts",
            "value"
        )
        .filter(F.col("selector").isNotNull())
    )
