"""Track the hours a job has already processed, as sorted, disjoint ``(start, end]`` ranges."""

import operator
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.functions.periods import EPOCH, HOUR, Span, micros, in_time_range


class Ledger:
    """A set of processed whole hours. Adjacent ranges are merged to keep it small."""

    def __init__(self, serialized_spans: Iterable[Sequence[str]] = ()):
        self.spans: list[Span] = [
            tuple(map(datetime.fromisoformat, span)) for span in serialized_spans
        ]

    def missing(self, start: datetime, end: datetime) -> list[Span]:
        """Return the subranges of ``(start, end]`` that aren't in the ledger."""
        if start >= end or (start - EPOCH) % HOUR or (end - EPOCH) % HOUR:
            raise ValueError(f"({start}, {end}] is not a run of whole hours")
        gaps = []
        for processed_start, processed_end in self.spans:
            gaps.append((start, min(processed_start, end)))
            start = max(start, processed_end)
        return [
            (gap_start, gap_end)
            for gap_start, gap_end in [*gaps, (start, end)]
            if gap_start < gap_end
        ]

    def saved_with(self, start: datetime, end: datetime) -> list[list[str]]:
        """Serialize the ledger with ``(start, end]`` added, in the format the constructor reads."""
        merged: list[list[datetime]] = []
        for span_start, span_end in sorted([*self.spans, (start, end)]):
            if merged and span_start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], span_end)
            else:
                merged.append([span_start, span_end])
        return [
            [span_start.isoformat(), span_end.isoformat()]
            for span_start, span_end in merged
        ]


def in_spans(spans: Sequence[Span]) -> Column:
    """Return a predicate that is true when a sample's ``ts`` falls in any of ``spans``."""
    return reduce(operator.or_, (in_time_range("ts", *span) for span in spans))


def get_covering_span(df: DataFrame, ts_col: str, unit: timedelta) -> Span | None:
    """Return the shortest span of whole ``unit`` periods covering all rows, or ``None`` if empty."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(ts_col)), F.unix_micros(F.max(ts_col))
    ).first()
    if min_micros is None:
        return None
    start = (min_micros - 1) // micros(unit)
    end = (max_micros - 1) // micros(unit) + 1
    return EPOCH + unit * start, EPOCH + unit * end


def split_into_spans(samples: DataFrame, unit: timedelta, max_spans: int) -> list[Span]:
    """Return up to ``max_spans`` consecutive spans of whole ``unit`` periods covering all samples."""
    span = get_covering_span(samples, "ts", unit)
    if span is None:
        return []
    start, end = span
    boundaries = {
        start + unit * ((end - start) // unit * i // max_spans)
        for i in range(max_spans + 1)
    }
    return list(pairwise(sorted(boundaries)))
