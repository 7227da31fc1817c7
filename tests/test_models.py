"""Tests that the ML models satisfy their invariants and beat simple baselines on held-out clusters."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from fleettally.models.propensity import predict_adoption_propensity
from fleettally.models.segments import segment_clusters
from fleettally.models.workload import estimate_workload_ram
from fleettally.plans.gauges import pivot_gauges
from fleettally.plans.presence import installs, build_weekly_cohorts
from fleettally.queries.inputs import load_readings
from fleettally.queries.weekly_sql import WITH_WEEKLY
from fleettally.session import materialize
from fleettally.telemetry import GAUGES
from tests.builders import END, install_sample, readings, sample, subscription_sample
from tests.compare import assert_rows_equal, rows, fetch_sql_rows


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def gauges(spark, large_dir):
    return materialize(pivot_gauges(load_readings(spark, large_dir)))


def make_gauge_samples(cluster_id, size):
    return [
        sample(gauge.metric, cluster_id, END, size * gauge.unit)
        for gauge in GAUGES.values()
    ]


def validate_and_get_segments(result_df):
    """Assert that the clustering has converged and return the points and their centroids."""
    matrix = np.array([row[1:] for row in rows(result_df)]).reshape(-1, 7)
    points = matrix[:, :3]
    segment_ids = matrix[:, 3]
    centroids = matrix[:, 4:]
    for segment_id in set(segment_ids):
        (centroid,) = np.unique(centroids[segment_ids == segment_id], axis=0)
        assert (
            np.abs(points[segment_ids == segment_id].mean(axis=0) - centroid).max()
            <= 0.05
        )
        assert (
            ((points - centroids) ** 2).sum(1)
            <= ((points - centroid) ** 2).sum(1) + 1e-12
        ).all()
    assert set(segment_ids) == set(range(min(5, len(np.unique(points, axis=0)))))
    return points, centroids


def test_segments_explain_most_variance_regardless_of_partitioning(gauges, large_dir):
    result_df = segment_clusters(gauges)
    points, centroids = validate_and_get_segments(result_df)
    assert ((points - centroids) ** 2).sum() <= 0.1 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert_rows_equal(segment_clusters(gauges.repartition(3)), result_df)

    features = ("cpu", "nodes", "ram")
    log_exprs = ", ".join(
        f"ln(1 + avg(value) FILTER (measure = 'clusters_{feature}'))"
        for feature in features
    )
    sql = f"{WITH_WEEKLY} SELECT cluster_id, {log_exprs} FROM gauges WHERE value >= 0 GROUP BY 1"
    expected_features = fetch_sql_rows(large_dir, sql)
    assert_rows_equal(
        [row[:4] for row in rows(result_df)],
        [row for row in expected_features if None not in row],
    )


@pytest.mark.parametrize(
    "sizes", [[1], [1, 1, 9], [1] * 200 + [1.001, 1.002, 1.003, 1e9]]
)
def test_segments_with_few_distinct_points(spark, sizes):
    samples = [
        row for i, size in enumerate(sizes) for row in make_gauge_samples(f"c{i}", size)
    ]
    validate_and_get_segments(segment_clusters(pivot_gauges(readings(spark, samples))))


@pytest.mark.parametrize("adopters, measured", [("", "abc"), ("a", ""), ("a", "abc")])
def test_propensity_with_minimal_training_data(spark, adopters, measured):
    samples = [subscription_sample(cluster_id, "a.example") for cluster_id in "abc0"]
    samples += [install_sample(cluster_id, "packageserver") for cluster_id in "abc0"]
    samples += [install_sample(cluster_id, "etcd.v1") for cluster_id in adopters]
    samples += [
        row
        for size, cluster_id in enumerate(measured)
        for row in make_gauge_samples(cluster_id, size)
    ]
    readings_df = readings(spark, samples)
    scores = rows(
        predict_adoption_propensity(
            build_weekly_cohorts(readings_df), pivot_gauges(readings_df)
        ),
        "score",
    )
    assert len(scores) == 4 and all(0 <= score <= 1 for (score,) in scores)


@pytest.mark.parametrize("cluster", ["0-held-out", "a-trained-on"])
def test_workload_estimate_from_single_row(spark, cluster):
    result_df = estimate_workload_ram(
        pivot_gauges(readings(spark, make_gauge_samples(cluster, 4)))
    )
    assert_rows_equal(result_df.select("estimate"), [(4.0,)])


def validate_and_get_recommendations(result_df, known_pairs):
    """Validate the rankings and return each cluster's recommendations and popularity baseline."""
    popularity = Counter(package for _, package in known_pairs)
    ranked_packages = sorted(
        popularity, key=lambda package: (-popularity[package], package)
    )
    recs_by_cluster = defaultdict(list)
    for cluster_id, *rec in sorted(rows(result_df)):
        recs_by_cluster[cluster_id].append(rec)
    rankings = {}
    for cluster_id in {cluster_id for cluster_id, _ in known_pairs} | set(
        recs_by_cluster
    ):
        eligible = [
            package
            for package in ranked_packages
            if (cluster_id, package) not in known_pairs
        ]
        ranks, packages, scores = (
            list(rec[i] for rec in recs_by_cluster[cluster_id]) for i in range(3)
        )
        assert ranks == list(range(1, min(5, len(eligible)) + 1))
        assert len(set(packages) & set(eligible)) == len(ranks)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        rankings[cluster_id] = packages, eligible[:5]
    return rankings


def get_train_test_pairs(data_dir):
    sql = f"""{WITH_WEEKLY} SELECT cluster_id, package, cluster_id[1] IN ('0', '1', '2', '3')
        AND count(*) OVER (PARTITION BY cluster_id) >= 3 AND 1 = row_number() OVER (
            PARTITION BY cluster_id ORDER BY min(hour_end) DESC, package DESC)
        FROM installs GROUP BY cluster_id, package"""
    pairs = fetch_sql_rows(data_dir, sql)
    return (
        {pair[:2] for pair in pairs if pair[2] == is_held_out}
        for is_held_out in (False, True)
    )
