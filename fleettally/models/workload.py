"""Estimate workload memory for cluster-hours that don't report it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettally.functions.numbers import non_negative_or_null
from fleettally.models.linear import fit_linear, is_held_out, workload_share
from fleettally.plans.presence import CLUSTER_HOUR_KEYS
from fleettally.session import materialize
from fleettally.telemetry import GAUGES

# Cap on log values, so that exponentiating them doesn't overflow a double.
_MAX_LOG_VALUE = 709.0


def estimate_workload_ram(gauges: DataFrame) -> DataFrame:
    """Return each cluster-hour that uses memory, with an ``estimate`` of its workload RAM in GiB.

    The model is a least-squares regression in log space on the hour's other four metrics, trained
    on the clusters that aren't ``held_out``. Workload CPU share is the strongest predictor of
    workload memory share. Without training data, the estimate is the cluster's total memory usage.
    """
    cluster_hours = materialize(
        gauges.withColumns(
            {metric: non_negative_or_null(F.col(metric)) for metric in GAUGES}
        )
        .filter(F.col("clusters_ram") > 0)
        .withColumn("held_out", is_held_out())
    )
    train_df = cluster_hours.filter(
        ~F.col("held_out") & F.col("workload_ram").isNotNull()
    )
    log_estimate = F.log1p("clusters_ram")
    if not train_df.isEmpty():
        log_sizes = map(F.log1p, ("clusters_ram", "clusters_cpu", "clusters_nodes"))
        features = [*log_sizes, workload_share("cpu"), F.log(workload_share("cpu"))]
        log_estimate = fit_linear(
            train_df, features, F.log1p("workload_ram"), "gaussian"
        )
    estimate = F.expm1(
        F.greatest(F.least(log_estimate, F.lit(_MAX_LOG_VALUE)), F.lit(0.0))
    )
    return cluster_hours.select(
        *CLUSTER_HOUR_KEYS,
        "clusters_ram",
        "workload_ram",
        "held_out",
        estimate.alias("estimate")
    )
