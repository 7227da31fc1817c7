"""Resource usage per customer and per cluster: totals, headroom and spikes.

Window partitions hold one row per step or hour of a cluster, after its series have been summed, so
their size depends on the time range of the data and not on how many samples a cluster sends.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettally.functions.numbers import is_finite
from fleettally.functions.periods import HOUR, micros, week_end
from fleettally.functions.steps import SLOTS_PER_HOUR
from fleettally.operators.resample import build_series_blocks
from fleettally.plans.gauges import null_if_invalid
from fleettally.plans.presence import CLUSTER_HOUR_KEYS
from fleettally.telemetry import CPU_CAPACITY, CPU_USAGE

FOOTPRINT_MEASURES = {
    "core_hours": "clusters_cpu",
    "node_hours": "clusters_nodes",
    "gib_hours": "clusters_ram",
}

# Slightly above 2, so that floating-point error doesn't flag an exact doubling.
SPIKE_RATIO = 2.000001


def customer_footprint(customers: DataFrame, gauges: DataFrame) -> DataFrame:
    """Compute each customer's weekly core-, node- and GiB-hours, and its peak hourly cores.

    A cluster-hour with two customers counts fully for each.
    """
    customer_week_keys = ["week_end", "email_domain"]
    is_hourly_row = F.col("hour_end").isNotNull()
    total_cols = ("cluster_hours", *FOOTPRINT_MEASURES)
    return (
        customers.dropna()
        .join(gauges, list(CLUSTER_HOUR_KEYS), "left")
        .withColumn("week_end", week_end("hour_end"))
        .groupingSets(
            [[*customer_week_keys, "hour_end"], [*customer_week_keys, "cluster_id"]],
            *customer_week_keys,
            *CLUSTER_HOUR_KEYS,
        )
        .agg(
            F.count("*").alias("cluster_hours"),
            *[
                F.sum(null_if_invalid(measure)).alias(name)
                for name, measure in FOOTPRINT_MEASURES.items()
            ],
        )
        .groupBy(*customer_week_keys)
        .agg(
            F.count("cluster_id").alias("cluster_count"),
            *[
                F.sum(F.when(is_hourly_row, F.col(name))).alias(name)
                for name in total_cols
            ],
            F.max(F.when(is_hourly_row, F.col("core_hours"))).alias("peak_cores"),
        )
    )


def capacity_headroom(readings: DataFrame) -> DataFrame:
    """Compute each cluster's mean, exact 95th percentile and peak CPU utilization over all steps."""

    def sum_at_step(alias: str, metric: str, slot: int) -> Column:
        return F.sum(
            F.when(F.col("metric") == metric, F.col("points")[slot]["value"])
        ).alias(alias)

    step_sums = [
        F.struct(
            sum_at_step("used", CPU_USAGE, slot),
            sum_at_step("cores", CPU_CAPACITY, slot),
        )
        for slot in range(SLOTS_PER_HOUR)
    ]
    used, cores = F.col("used"), F.col("cores")
    cpu_readings = readings.filter(F.col("metric").isin(CPU_USAGE, CPU_CAPACITY))
    utilization = (
        build_series_blocks(cpu_readings, ["metric", "cluster_id"])
        .groupBy("cluster_id", "block_end")
        .agg(F.array(*step_sums).alias("steps"))
        .select("cluster_id", F.inline("steps"))
        .filter(is_finite(used) & is_finite(cores) & (used >= 0) & (cores > 0))
        .withColumn("load", used / cores)
    )
    load_window = Window.partitionBy("cluster_id").orderBy("load")
    step_count = F.count("*").over(
        load_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        utilization.withColumn(
            "in_tail",
            100 * F.row_number().over(load_window).cast("long") >= 95 * step_count,
        )
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("step_count"),
            F.avg(cores).alias("mean_capacity"),
            F.avg("load").alias("mean_load"),
            F.min(F.when(F.col("in_tail"), F.col("load"))).alias("p95_load"),
            F.max("load").alias("peak_load"),
        )
    )


def usage_spikes(
    gauges: DataFrame,
    lookback_hours: int = 168,
    min_history: int = 3,
    ratio: float = SPIKE_RATIO,
) -> DataFrame:
    """Find hourly values above ``ratio`` times the cluster's rolling median of the preceding hours."""
    lookback_window = (
        Window.partitionBy("cluster_id", "measure")
        .orderBy(F.unix_micros("hour_end"))
        .rangeBetween(-micros(HOUR * lookback_hours), -1)
    )
    history_size = F.size("history")
    median_low, median_high = (
        F.get("history", F.shiftright(index, 1))
        for index in (history_size - 1, history_size)
    )
    return (
        gauges.filter(F.col("value") >= 0)
        .withColumn("history", F.collect_list("value").over(lookback_window))
        # Prefilter before sorting: any spike is also at least ratio times the history's minimum.
        .filter(
            (history_size >= min_history)
            & (F.col("value") >= ratio * F.array_min("history"))
        )
        .withColumn("history", F.sort_array("history"))
        .select(
            *CLUSTER_HOUR_KEYS,
            "measure",
            "value",
            ((median_low + median_high) / 2).alias("baseline"),
            history_size.cast("long").alias("history_hours"),
        )
        .withColumn("ratio", F.try_divide("value", "baseline"))
        .filter(F.col("ratio") > ratio)
    )
