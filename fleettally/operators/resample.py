"""Resample time series to fixed steps.

A series' *point* at a step is its latest sample within the lookback window. Timestamp ties go to
the greatest value, with NaN ordered highest.

Resampling is a single aggregation per series and *block* of twelve steps, with one slot per step.
At the default step a block is one hour. Duplicates are removed before the shuffle, a skewed
cluster is partitioned by series, and downstream stages process a twelfth of the rows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.functions.periods import (
    STEP,
    hour_end,
    in_period_tail,
    micros,
    period_end,
    shift_timestamp,
)
from fleettally.functions.steps import SLOTS_PER_HOUR, step_bit, step_slot
from fleettally.operators.readings import SERIES_KEYS, with_label_set, with_labels
from fleettally.telemetry import CLUSTER_LABEL

# Tie-break order for samples with the same timestamp, when only the value's sign matters.
_NOT_POSITIVE, _POSITIVE, _NAN = range(3)
_NUM_SIGN_RANKS = 3

_PACKED_SAMPLES_COLUMN = "hour_samples"
PACKED_SAMPLES_SCHEMA = f"hour_end timestamp, {_PACKED_SAMPLES_COLUMN} array<struct<micros: bigint, value: double>>"


def pack_hourly_samples(
    samples: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Collect the distinct sample timestamps and values into one row per ``keys`` and hour.

    ``keys`` must distinguish series, but a series may have several packed rows for an hour.
    """
    sample = F.struct(F.unix_micros("ts").alias("micros"), "value")
    return (
        samples.filter(F.col("value").isNotNull())
        .groupBy(*keys, hour_end("ts").alias("hour_end"))
        .agg(F.collect_set(sample).alias(_PACKED_SAMPLES_COLUMN), *aggregates)
    )


def unpack_hourly_samples(packed_df: DataFrame) -> DataFrame:
    """Explode ``pack_hourly_samples`` output to one row per sample, with ``ts`` and ``value``."""
    samples = packed_df.drop("value").select("*", F.inline(_PACKED_SAMPLES_COLUMN))
    return samples.withColumn("ts", F.timestamp_micros("micros")).drop(
        _PACKED_SAMPLES_COLUMN, "micros"
    )


def build_series_blocks(
    readings: DataFrame,
    passthrough_columns: Sequence[str],
    step: timedelta = STEP,
    lookback: timedelta = STEP,
) -> DataFrame:
    """Return one row per series and block, with ``block_end`` and an array of twelve ``points``.

    A point is a ``(ts, value)`` struct, or null at a step with no sample. ``passthrough_columns``
    are kept and must be constant within a series, like the metric or any label-derived column.
    ``readings`` may also be built from the output of ``pack_hourly_samples``.
    """
    if _PACKED_SAMPLES_COLUMN in readings.columns:
        if step == lookback == STEP:
            return _merge_packs_into_blocks(readings, passthrough_columns)
        readings = unpack_hourly_samples(readings)
    slotted_readings = _explode_to_lookback_steps(readings, step, lookback).withColumns(
        {
            "block_end": period_end("seen_at", step * SLOTS_PER_HOUR),
            "slot": step_slot("seen_at", step),
        }
    )
    point_exprs = [
        f"max(if(slot = {slot}, struct(ts, value), null))"
        for slot in range(SLOTS_PER_HOUR)
    ]
    return (
        slotted_readings.groupBy(*SERIES_KEYS, "block_end")
        .agg(
            F.expr(f"array({', '.join(point_exprs)})").alias("points"),
            *[F.first(column).alias(column) for column in passthrough_columns],
        )
        .drop(*SERIES_KEYS)
    )


def build_labelled_blocks(
    readings: DataFrame, step: timedelta = STEP, lookback: timedelta = STEP
) -> DataFrame:
    """Build series blocks identified by ``metric``, ``labels`` and the ``label_set`` string."""
    return with_label_set(
        build_series_blocks(readings, ["metric", "labels"], step, lookback)
    )


def explode_slots(
    blocks: DataFrame, array_column: str, element_column: str, step: timedelta = STEP
) -> DataFrame:
    """Explode non-null ``array_column`` items into ``element_column``, ``slot`` and ``step_ts``."""
    return (
        blocks.select(
            "*", F.posexplode_outer(array_column).alias("slot", element_column)
        )
        .filter(F.col(element_column).isNotNull())
        .withColumn(
            "step_ts",
            shift_timestamp("block_end", step, F.col("slot") + 1 - SLOTS_PER_HOUR),
        )
    )


def explode_block_points(blocks: DataFrame, step: timedelta = STEP) -> DataFrame:
    """Explode blocks to one row per point, with its ``sample_ts`` and ``value``."""
    return explode_slots(blocks, "points", "point", step).withColumns(
        {"sample_ts": F.col("point.ts"), "value": F.col("point.value")}
    )


def aggregate_series_by_hour(
    readings: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Compute each series' hourly ``total`` and the same bitmasks as ``compute_series_masks``.

    NaN and infinite values propagate to the total.
    """
    value_exprs = [f"points[{slot}].value" for slot in range(SLOTS_PER_HOUR)]
    return build_series_blocks(readings, passthrough_columns).select(
        F.col("block_end").alias("hour_end"),
        *passthrough_columns,
        F.expr(" + ".join(f"coalesce({value}, 0)" for value in value_exprs)).alias(
            "total"
        ),
        _build_bitmask([f"{value} is not null" for value in value_exprs]).alias("seen"),
        _build_bitmask([f"nanvl({value}, 0) > 0" for value in value_exprs]).alias(
            "positive"
        ),
    )


def resample(
    readings: DataFrame, step: timedelta = STEP, lookback: timedelta = STEP
) -> DataFrame:
    """Return one row per series and step that has a sample in ``(step_ts - lookback, step_ts]``."""
    blocks = with_labels(
        build_labelled_blocks(readings, step, lookback), [CLUSTER_LABEL]
    )
    return explode_block_points(blocks, step).select(
        "metric", "label_set", "step_ts", "cluster_id", "sample_ts", "value"
    )


def compute_series_masks(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each series' hourly bitmasks of steps with any point (``seen``) and one above 0.

    The value is tested after alignment: a series that drops from 1 to 0 within a step is not
    ``positive`` at that step. Time and sign are encoded in one integer whose maximum selects the
    point. This allows a hash aggregation, whereas comparing full values would require a sort.
    """
    value = F.col("value")
    sign_rank = (
        F.when(F.isnan(value), _NAN).when(value > 0, _POSITIVE).otherwise(_NOT_POSITIVE)
    )
    offset_micros = F.pmod(F.unix_micros("ts") - 1, F.lit(micros(STEP)))
    slotted_readings = readings.withColumns(
        {
            "hour_end": hour_end("ts"),
            "slot": step_slot("ts"),
            "rank": offset_micros * _NUM_SIGN_RANKS + sign_rank,
        }
    )
    max_rank_exprs = [
        f"max(if(slot = {slot}, rank, null))" for slot in range(SLOTS_PER_HOUR)
    ]
    return slotted_readings.groupBy(*SERIES_KEYS, "hour_end", *keys).agg(
        _build_bitmask([f"{rank} is not null" for rank in max_rank_exprs]).alias(
            "seen"
        ),
        _build_bitmask(
            [f"{rank} % {_NUM_SIGN_RANKS} = {_POSITIVE}" for rank in max_rank_exprs]
        ).alias("positive"),
    )


def compute_presence_masks(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``seen`` bitmask of steps with a point of any value, per hour and ``keys``."""
    return readings.groupBy(hour_end("ts").alias("hour_end"), *keys).agg(
        F.bit_or(step_bit("ts")).alias("seen")
    )


def downsample_steps(readings: DataFrame, interval: timedelta) -> DataFrame:
    """Keep only the last step of each ``interval``, for a coarser step with the same lookback."""
    if interval < STEP or interval % STEP:
        raise ValueError(f"{interval} is not a whole number of {STEP} steps")
    return (
        readings
        if interval == STEP
        else readings.filter(in_period_tail("ts", interval, STEP))
    )


def _merge_packs_into_blocks(
    packed_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Merge packed rows per series and hour, sort descending and take each step's first sample."""
    sorted_samples = F.transform(
        F.sort_array(F.flatten(F.collect_list(_PACKED_SAMPLES_COLUMN)), asc=False),
        lambda sample: F.struct(
            F.timestamp_micros(sample.micros).alias("ts"), sample.value.alias("value")
        ),
    )
    point_exprs = [
        f"get({_PACKED_SAMPLES_COLUMN}, int(array_position(slots, {slot})) - 1)"
        for slot in range(SLOTS_PER_HOUR)
    ]
    return (
        packed_df.groupBy(*SERIES_KEYS, F.col("hour_end").alias("block_end"))
        .agg(
            sorted_samples.alias(_PACKED_SAMPLES_COLUMN),
            F.first(F.struct(*passthrough_columns)).alias("carried"),
        )
        .withColumn(
            "slots",
            F.transform(_PACKED_SAMPLES_COLUMN, lambda sample: step_slot(sample.ts)),
        )
        .select(
            "block_end",
            F.expr(f"array({', '.join(point_exprs)})").alias("points"),
            "carried.*",
        )
    )


def _explode_to_lookback_steps(
    readings: DataFrame, step: timedelta, lookback: timedelta
) -> DataFrame:
    """Emit each reading once per step whose lookback contains it, with ``seen_at`` in that step."""
    if min(step, lookback) <= timedelta(0):
        raise ValueError("step and lookback must be positive")
    if lookback == step:
        return readings.withColumn("seen_at", F.col("ts"))
    max_step_offset = (micros(lookback) - 1) // micros(step)
    return (
        readings.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(max_step_offset)))
        )
        .withColumn(
            "seen_at", shift_timestamp(period_end("ts", step), step, F.col("later"))
        )
        .filter(F.col("seen_at") < shift_timestamp("ts", lookback))
    )


def _build_bitmask(conditions: Sequence[str]) -> Column:
    """Build a bitmask in which bit ``i`` is set if the SQL expression ``conditions[i]`` is true."""
    bit_exprs = [
        f"if({condition}, {1 << slot}, 0)" for slot, condition in enumerate(conditions)
    ]
    return F.expr(" | ".join(bit_exprs))
