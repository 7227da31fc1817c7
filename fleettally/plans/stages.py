"""Weekly adoption stage of each cluster, used to explain changes in the report's counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.functions.periods import WEEK, shift_timestamp, week_end
from fleettally.plans.presence import build_weekly_cohorts
from fleettally.session import materialize
from fleettally.telemetry import INTERNAL_DOMAINS_PATTERN, SUBSCRIPTION

# In ascending order. A cluster's weekly stage is the highest one it reaches in any hour.
STAGES = ["silent", "unsubscribed", "internal", "external", "server", "optional"]


def compute_stage_transitions(
    readings: DataFrame, excluded_domains: str = INTERNAL_DOMAINS_PATTERN
) -> DataFrame:
    """Compute each cluster's week-over-week ``from_stage`` and ``to_stage`` for every week with data.

    Clusters that are ``silent`` in both weeks are excluded.
    """
    base_ranks = readings.select(
        week_end("ts").alias("week_end"),
        "cluster_id",
        _first_matching_stage_rank(
            {"internal": F.col("metric") == SUBSCRIPTION}, "unsubscribed"
        ),
    )
    cohort_conditions = {"optional": F.col("in_optional"), "server": F.col("in_server")}
    external_ranks = build_weekly_cohorts(readings, excluded_domains).select(
        "week_end",
        "cluster_id",
        _first_matching_stage_rank(cohort_conditions, "external"),
    )
    weekly_ranks = materialize(
        base_ranks.union(external_ranks)
        .groupBy("week_end", "cluster_id")
        .agg(F.max("rank").alias("rank"))
    )

    def get_stage(weeks_ago: int) -> Column:
        rank = F.max(F.when(F.col("later") == weeks_ago, F.col("rank")))
        return F.lit(STAGES)[F.zeroifnull(rank)]

    return (
        weekly_ranks.withColumn("later", F.explode(F.lit([0, 1])))
        .groupBy(
            shift_timestamp("week_end", WEEK, F.col("later")).alias("week_end"),
            "cluster_id",
        )
        .agg(get_stage(1).alias("from_stage"), get_stage(0).alias("to_stage"))
        .join(weekly_ranks.select("week_end").distinct(), "week_end", "left_semi")
    )


def count_stage_transitions(transitions: DataFrame) -> DataFrame:
    """Count clusters per week and stage transition."""
    return transitions.groupBy("week_end", "from_stage", "to_stage").agg(
        F.count("*").alias("cluster_count")
    )


def _first_matching_stage_rank(
    conditions: dict[str, Column], default_stage: str
) -> Column:
    ranks = [
        F.when(condition, STAGES.index(stage))
        for stage, condition in conditions.items()
    ]
    return F.coalesce(*ranks, F.lit(STAGES.index(default_stage))).alias("rank")
