"""Batched as-of lookups of a metric's value for a cluster at a given time.

A range join between lookups and the samples in their lookback windows would cost
O(lookups * series) for a busy cluster. This module avoids that join:

1. Each sample is the current value of its series for a validity *span*, which ends at the next
   sample or when the lookback expires.
2. Time is recursively halved into aligned *tiles* (dyadic intervals). Each span is split at the
   coarsest tile boundary inside it, leaving a suffix of an even tile and a prefix of the next odd
   tile.
3. All pieces within a tile therefore share one endpoint, so a running total from the opposite end
   gives each lookup the sum of the pieces that cover it.

Each lookup reads at most one tile of each size. Values are only added, never subtracted, so a very
large value, NaN or infinity affects only the timestamps at which it is current.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleettally.functions.periods import STEP, micros, period_end, shift_timestamp
from fleettally.operators.joins import bloom_filter_by_keys
from fleettally.operators.pushdown import in_hours_of, in_values_of
from fleettally.operators.readings import SERIES_KEYS
from fleettally.session import materialize

_LOOKUP_KEYS = ["cluster_id", "metric"]


def sample_as_of(
    readings: DataFrame, lookups: DataFrame, lookback: timedelta = STEP
) -> DataFrame:
    """Add ``series_count``, ``total`` and ``newest_ts`` to each ``(cluster_id, metric, eval_ts)``.

    These aggregate the latest sample in ``(eval_ts - lookback, eval_ts]`` of every matching series.
    Unmatched lookups get 0, null and null respectively.
    """
    if lookback <= timedelta(0):
        raise ValueError("the lookback must be positive")
    top_tile_bits = micros(lookback).bit_length()
    distinct_lookups = (
        lookups.select(*_LOOKUP_KEYS, F.unix_micros("eval_ts").alias("at"))
        .dropna()
        .distinct()
        .withColumn("top_tile", F.shiftright("at", top_tile_bits))
    )
    spans = _build_validity_spans(
        _prefilter_readings(readings, lookups, lookback),
        micros(lookback),
        top_tile_bits,
    )
    pieces = materialize(_split_spans_by_tile(spans))
    results = _sum_covering_pieces(pieces, distinct_lookups).withColumn(
        "eval_ts", F.timestamp_micros("at")
    )
    return lookups.join(results, [*_LOOKUP_KEYS, "eval_ts"], "left").select(
        *lookups.columns,
        F.coalesce("series_count", F.lit(0)).alias("series_count"),
        "total",
        F.timestamp_micros("newest").alias("newest_ts"),
    )


def _prefilter_readings(
    readings: DataFrame, lookups: DataFrame, lookback: timedelta
) -> DataFrame:
    """Filter readings to the two ``lookback``-length periods that each lookup's window overlaps.

    The filter is approximate and may keep extra rows.
    """
    eval_period = period_end("eval_ts", lookback)
    lookup_periods = lookups.withColumn(
        "period",
        F.explode(F.array(eval_period, shift_timestamp(eval_period, lookback, -1))),
    )
    time_filter = in_hours_of("ts", lookups.select("eval_ts"), lead_in=lookback)
    filtered = readings.filter(
        time_filter & in_values_of("metric", lookups.dropna(subset="metric"))
    )
    with_period = filtered.withColumn("period", period_end("ts", lookback))
    return bloom_filter_by_keys(with_period, lookup_periods, [*_LOOKUP_KEYS, "period"])


def _build_validity_spans(
    readings: DataFrame, lookback_micros: int, top_tile_bits: int
) -> DataFrame:
    """Compute each sample's inclusive span ``[first, last]`` in every top-level tile it overlaps."""
    sample_ts = F.col("sampled")
    top_tile = F.col("top_tile")
    overlapping_tiles = F.sequence(
        F.shiftright(sample_ts, top_tile_bits),
        F.shiftright(sample_ts + lookback_micros - 1, top_tile_bits),
    )
    samples = (
        readings.select(
            *_LOOKUP_KEYS, *SERIES_KEYS, "value", F.unix_micros("ts").alias("sampled")
        )
        .withColumn("top_tile", F.explode(overlapping_tiles))
        .groupBy(*SERIES_KEYS, *_LOOKUP_KEYS, "top_tile", "sampled")
        .agg(F.max("value").alias("value"))
    )
    next_ts = F.lead(sample_ts).over(
        Window.partitionBy(*SERIES_KEYS, "top_tile").orderBy(sample_ts)
    )
    return samples.withColumns(
        {
            "first": F.greatest(sample_ts, F.shiftleft(top_tile, top_tile_bits)),
            "last": F.least(
                next_ts,
                sample_ts + lookback_micros,
                F.shiftleft(top_tile + 1, top_tile_bits),
            )
            - 1,
        }
    ).filter(F.col("first") <= F.col("last"))


def _split_spans_by_tile(spans: DataFrame) -> DataFrame:
    """Split spans into pieces, aggregated by log2 tile ``size`` and unaligned endpoint ``at``."""
    highest_differing_bit = (
        F.length(F.bin(F.col("first").bitwiseXOR(F.col("last")))) - 1
    )
    return (
        spans.withColumn("size", highest_differing_bit)
        .withColumn("at", F.explode(F.array_distinct(F.array("first", "last"))))
        .groupBy(*_LOOKUP_KEYS, "top_tile", "size", "at")
        .agg(
            F.count("*").alias("series_count"),
            F.sum("value").alias("total"),
            F.max("sampled").alias("newest"),
        )
    )


def _sum_covering_pieces(pieces: DataFrame, lookups: DataFrame) -> DataFrame:
    tile_sizes = pieces.select(*_LOOKUP_KEYS, "top_tile", "size").distinct()
    probes = lookups.join(tile_sizes, [*_LOOKUP_KEYS, "top_tile"]).withColumn(
        "asked", F.lit(True)
    )
    tile = F.call_function("shiftright", F.col("at"), F.col("size"))
    sort_key = F.when(tile % 2 == 0, F.col("at")).otherwise(-F.col("at"))
    running_window = Window.partitionBy(tile, "size", *_LOOKUP_KEYS).orderBy(sort_key)
    aggregations = {
        "series_count": F.sum("series_count"),
        "total": F.sum("total"),
        "newest": F.max("newest"),
    }
    return (
        pieces.unionByName(probes, allowMissingColumns=True)
        .withColumns(
            {name: agg.over(running_window) for name, agg in aggregations.items()}
        )
        .filter("asked")
        .groupBy(*_LOOKUP_KEYS, "at")
        .agg(*[agg.alias(name) for name, agg in aggregations.items()])
    )
