"""Cross-series operators: aggregation, range statistics, top-k, difference and many-to-one joins.

Each operator takes readings and compares series at each step. Joins run on hourly blocks, so a
skewed cluster is partitioned by hour and only the result is exploded to one row per step.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettally.functions.labels import label
from fleettally.functions.numbers import finite_or_null, is_above
from fleettally.functions.periods import sliding_window_ends
from fleettally.functions.steps import SLOTS_PER_HOUR, has_step
from fleettally.operators.joins import join_summary
from fleettally.operators.readings import column_of_label, with_label_set, with_labels
from fleettally.operators.resample import (
    explode_block_points,
    build_labelled_blocks,
    compute_presence_masks,
    build_series_blocks,
    aggregate_series_by_hour,
    explode_slots,
)


def aggregate_steps(readings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count, sum and average across series, per metric, ``by`` labels and step.

    ``total`` and ``mean_value`` include only finite values, and are null if there are none.
    """
    group_keys = ["metric", *map(column_of_label, by)]
    cluster_keys = list(dict.fromkeys([*group_keys, "cluster_id"]))

    def aggregate_slot(slot: int) -> Column:
        value = F.col("points")[slot]["value"]
        return F.struct(
            F.count(value).alias("series"),
            F.count_if(is_above(value)).alias("positive"),
            F.count(finite_or_null(value)).alias("finite"),
            F.sum(finite_or_null(value)).alias("total"),
        )

    cluster_stats = (
        build_series_blocks(with_labels(readings, by), cluster_keys)
        .groupBy("block_end", *cluster_keys)
        .agg(F.array(*map(aggregate_slot, range(SLOTS_PER_HOUR))).alias("tallies"))
    )
    return (
        explode_slots(cluster_stats, "tallies", "tally")
        .filter(F.col("tally.series") > 0)
        .groupBy(*group_keys, "step_ts")
        .agg(
            F.sum("tally.series").alias("series_count"),
            F.count("*").alias("cluster_count"),
            F.sum("tally.positive").alias("positive_count"),
            F.sum("tally.total").alias("total"),
            F.try_divide(F.sum("tally.total"), F.sum("tally.finite")).alias(
                "mean_value"
            ),
        )
    )


def compute_range_stats(readings: DataFrame, range_hours: int) -> DataFrame:
    """Compute each series' point count and mean over a ``range_hours`` window that slides hourly.

    Rows are repartitioned by series before the explode, so the per-window copies aren't shuffled.
    """
    return (
        with_label_set(aggregate_series_by_hour(readings, ["metric", "labels"]))
        .withColumn("steps", F.bit_count("seen"))
        .repartition("metric", "label_set")
        .withColumn(
            "range_end", F.explode(sliding_window_ends("hour_end", range_hours))
        )
        .groupBy("metric", "label_set", "range_end")
        .agg(
            F.sum("steps").alias("step_count"),
            (F.sum("total") / F.sum("steps")).alias("mean_value"),
        )
    )


def select_top_per_step(
    blocks: DataFrame, keys: Sequence[str], payload_columns: Sequence[str]
) -> DataFrame:
    """Collect each step's highest-valued point into the array ``best``, per ``keys`` and block.

    Each element holds the top point's ``value``, ``label_set`` and ``payload_columns``, or is null
    at a step with no points. The ``competitors`` array holds each step's point count. This is a
    plain aggregation, so large groups are partially aggregated before the shuffle.
    """

    def select_top_point(slot: int) -> Column:
        value = F.col("points")[slot]["value"]
        candidate = F.struct(
            *_ranking_sort_keys(value), value.alias("value"), *payload_columns
        )
        return F.min(F.when(value.isNotNull(), candidate))

    point_counts = [F.count(F.col("points")[slot]) for slot in range(SLOTS_PER_HOUR)]
    return blocks.groupBy(*keys, "block_end").agg(
        F.array(*map(select_top_point, range(SLOTS_PER_HOUR))).alias("best"),
        F.array(*point_counts).alias("competitors"),
    )


def top_k(readings: DataFrame, by: Sequence[str], k: int = 1) -> DataFrame:
    """Return the ``k`` highest-valued series per metric, ``by`` labels and step.

    NaN ranks below every number and ties go to the smallest label set. ``candidates`` is the
    number of points ranked in the group.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    label_columns = list(map(column_of_label, by))
    group_keys = ["metric", *label_columns, "step_ts"]
    blocks = with_labels(build_labelled_blocks(readings), by)
    if k == 1:
        top_points = explode_slots(
            select_top_per_step(blocks, [*label_columns, "metric"], []),
            "best",
            "winner",
        )
        candidate_count = F.col("competitors")[F.col("slot")].alias("candidates")
        return top_points.select(
            *group_keys, "winner.label_set", "winner.value", candidate_count
        )

    # Counting separately from ranking lets Spark limit each group to k rows before the shuffle.
    sort_keys = _ranking_sort_keys(F.col("value"))
    points = explode_block_points(blocks).withColumn("group", F.struct(*group_keys))
    group_counts = points.groupBy("group").agg(F.count("*").alias("candidates"))
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(*sort_keys)
    )
    top_points = points.withColumn("place", row_number).filter(F.col("place") <= k)
    return top_points.join(group_counts, "group").select(
        *group_keys, "label_set", "value", "candidates"
    )


def unless(
    left: DataFrame, right: DataFrame, right_labels: Sequence[str] | None = None
) -> DataFrame:
    """Anti-join the left points against the right series on label set and step.

    Metric names aren't compared. If ``right_labels`` is given, the right series are first
    projected to those labels.
    """
    labels = F.col("labels")
    if right_labels is not None:
        labels = F.map_from_arrays(
            F.lit(list(right_labels)), F.array(*map(label, right_labels))
        )
    presence_masks = compute_presence_masks(
        right.withColumn("entries", F.map_entries(labels)), ["entries"]
    )
    exclusion_masks = (
        with_label_set(
            presence_masks.withColumn("labels", F.map_from_entries("entries"))
        )
        .groupBy(F.col("hour_end").alias("block_end"), "label_set")
        .agg(F.bit_or("seen").alias("taken"))
    )
    joined_blocks = build_labelled_blocks(left).join(
        exclusion_masks, ["block_end", "label_set"], "left"
    )
    return (
        explode_block_points(joined_blocks)
        .filter(~has_step("taken", "slot"))
        .select("metric", "label_set", "step_ts", "value")
    )


def join_many_to_one(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    copy_labels: Mapping[str, str],
    factor: float = 1.0,
) -> DataFrame:
    """Join each left point to the highest-valued right point with the same step and ``on`` labels.

    The output value is ``left + factor * right``, and unmatched left points are dropped.
    ``copy_labels`` maps labels of the right series to output column names.
    """
    join_key = F.struct(*[label(key).alias(key) for key in on])
    copied_columns = {column: label(key) for key, column in copy_labels.items()}
    right_blocks = build_labelled_blocks(right).withColumns(
        {"match": join_key, **copied_columns}
    )
    top_right_blocks = select_top_per_step(
        right_blocks, ["match"], list(copied_columns)
    )
    left_blocks = build_labelled_blocks(left).withColumn("match", join_key)
    right_point = F.col("best")[F.col("slot")]
    return (
        explode_block_points(
            join_summary(left_blocks, top_right_blocks, ["block_end", "match"])
        )
        .filter(right_point.isNotNull())
        .select(
            "metric",
            "label_set",
            "step_ts",
            *[right_point[column].alias(column) for column in copied_columns],
            (F.col("value") + float(factor) * right_point["value"]).alias("value"),
        )
    )


def _ranking_sort_keys(value: Column) -> list[Column]:
    """Return ascending sort keys: highest value first, NaN last, ties broken by label set."""
    return [
        F.isnan(value).alias("is_nan"),
        (-value).alias("negated"),
        F.col("label_set"),
    ]
