"""Predict a cluster's propensity to adopt optional packages from its resource usage alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettally.models.linear import fit_linear, is_held_out, workload_share
from fleettally.plans.gauges import cluster_means
from fleettally.session import materialize
from fleettally.telemetry import GAUGES


def predict_adoption_propensity(cohorts: DataFrame, gauges: DataFrame) -> DataFrame:
    """Return each server cluster with its ``adopted`` label and predicted probability ``score``.

    The model is a logistic regression on cluster size and workload shares, trained on the clusters
    that aren't ``held_out``. Non-adopters with a high score are the most likely to adopt next.
    """
    clusters = materialize(
        cohorts.groupBy("cluster_id")
        .agg(
            F.bool_or("in_server").alias("served"),
            F.bool_or("in_optional").alias("adopted"),
        )
        .filter("served")
        .join(cluster_means(gauges), "cluster_id", "left")
        .withColumn("held_out", is_held_out())
    )
    train_df = clusters.filter(~F.col("held_out"))
    num_examples, num_adopters = train_df.agg(
        F.count("*"), F.count_if("adopted")
    ).first()
    if 0 < num_adopters < num_examples:
        features = [*map(F.log1p, GAUGES), workload_share("cpu"), workload_share("ram")]
        score = 1 / (
            1 + F.exp(-fit_linear(train_df, features, F.col("adopted"), "binomial"))
        )
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed adoption rate.
        score = F.lit((num_adopters + 1) / (num_examples + 2))
    return clusters.select("cluster_id", "adopted", "held_out", score.alias("score"))
