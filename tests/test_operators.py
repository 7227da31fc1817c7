"""Tests for the generic operators with edge-case parameters, checked against brute-force results."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from fleettally.functions.labels import label_equals, label_matches
from fleettally.operators import joins
from fleettally.operators.as_of import sample_as_of
from fleettally.operators.graph import connected_components, hops_to_targets
from fleettally.operators.itemsets import frequent_itemsets
from fleettally.operators.overlap import count_shared_baskets
from fleettally.operators.resample import resample, downsample_steps
from fleettally.operators.selectors import Selector, select_series
from fleettally.operators.vectors import (
    aggregate_steps,
    join_many_to_one,
    top_k,
    unless,
)
from tests import odd_tables
from tests.builders import END, ago, aware, make_df, readings, sample
from tests.compare import assert_rows_equal, get_physical_plan

NAN, INF = math.nan, math.inf
MINUTE = timedelta(minutes=1)


def filter_valid_samples(samples):
    """Yield ``(metric, label set, cluster ID), (ts, is NaN, value)`` for each valid sample."""
    for metric, labels, ts, value, *_ in samples:
        non_empty_labels = {
            key: label_value for key, label_value in sorted(labels) if label_value
        }
        if value is not None and "_id" in non_empty_labels:
            label_set = ",".join(
                f"{key}={label_value}" for key, label_value in non_empty_labels.items()
            )
            yield (metric, label_set, non_empty_labels["_id"]), (
                ts,
                math.isnan(value),
                value,
            )


def brute_force_resample(samples, step=5 * MINUTE, lookback=5 * MINUTE):
    candidates = defaultdict(list)
    for series, candidate in filter_valid_samples(samples):
        step_ts = candidate[0] + (datetime(1970, 1, 1) - candidate[0]) % step
        while step_ts - candidate[0] < lookback:
            candidates[series, step_ts].append(candidate)
            step_ts += step
    return [
        (
            metric,
            label_set,
            step_ts,
            cluster_id,
            max(step_samples)[0],
            max(step_samples)[2],
        )
        for (
            (metric, label_set, cluster_id),
            step_ts,
        ), step_samples in candidates.items()
    ]


@pytest.mark.parametrize(
    "step, lookback", [(5, 5), (30, 5), (5, 12), (7, 14), (0.5, 0.25)]
)
def test_resample_with_any_step_and_lookback(spark, step, lookback):
    samples = [
        *odd_tables.metric_samples(),
        sample("old", "c", datetime(1969, 12, 31, 23, 59, 59)),
    ]
    intervals = (step * MINUTE, lookback * MINUTE)
    assert_rows_equal(
        resample(readings(spark, samples), *intervals),
        brute_force_resample(samples, *intervals),
    )


def test_resample_supports_any_number_of_labels(spark):
    samples = [
        sample("m", "c", **{f"key{i}": f"v{i}" * (i % 5) for i in range(num_labels)})
        for num_labels in range(40)
    ]
    assert_rows_equal(resample(readings(spark, samples)), brute_force_resample(samples))


def test_similar_label_sets_do_not_collide(spark):
    similar_labels = [{"a": "1,b=2"}, {"a": "1", "b": "2"}, {"ab": "12"}]
    samples = [sample("m", "c", **labels) for labels in similar_labels]
    assert_rows_equal(
        aggregate_steps(readings(spark, samples), []), [("m", END, 3, 1, 3, 3.0, 1.0)]
    )


def test_invalid_step_sizes_are_rejected(spark):
    with pytest.raises(ValueError, match="positive"):
        resample(readings(spark, []), timedelta(0))
    with pytest.raises(ValueError, match="whole number"):
        downsample_steps(readings(spark, []), 7 * MINUTE)


@pytest.mark.parametrize("k", [1, 3])
def test_top_k_grouped_by_optional_label(spark, k):
    samples = odd_tables.metric_samples()
    groups = defaultdict(list)
    for metric, label_set, step_ts, _, _, value in brute_force_resample(samples):
        tenant = next((t for t in ("t1", "t2") if f"tenant_id={t}" in label_set), None)
        sort_key = (1, 0) if math.isnan(value) else (0, -value)
        groups[metric, tenant, step_ts].append((sort_key, label_set, value))
    expected = [
        (*group, label_set, value, len(points))
        for group, points in groups.items()
        for _, label_set, value in sorted(points)[:k]
    ]
    assert_rows_equal(top_k(readings(spark, samples), ["tenant_id"], k), expected)


def test_aggregate_steps_by_cluster_and_label(spark):
    values = {"a": 2.0, "b": -4.0, "c": NAN}
    samples = [
        sample("m", "c1", END, value, role="r", node=node)
        for node, value in values.items()
    ]
    result_df = aggregate_steps(readings(spark, samples), ["_id", "role"])
    assert result_df.columns[:3] == ["metric", "cluster_id", "role"]
    assert_rows_equal(result_df, [("m", "c1", "r", END, 3, 1, 1, -2.0, -1.0)])


def test_unless_compares_full_label_sets_per_step(spark):
    previous_step = ago(minutes=5)
    samples = [
        sample("l", "c"),
        sample("l", "c", previous_step),
        sample("l", "c", role="r"),
    ]
    left_df = readings(spark, samples)
    right_df = readings(spark, [sample("r", "c", role="r")])
    previous_step_rows = [("l", "_id=c", previous_step, 1.0)]
    assert_rows_equal(
        unless(left_df, right_df), [*previous_step_rows, ("l", "_id=c", END, 1.0)]
    )
    assert_rows_equal(
        unless(left_df, right_df, ["_id"]),
        [*previous_step_rows, ("l", "_id=c,role=r", END, 1.0)],
    )


def test_many_to_one_join_matches_missing_labels_and_scales_right_value(spark):
    left_samples = [
        sample("l", "a", zone="east"),
        sample("l", "b"),
        sample("l", "c", zone="west"),
    ]
    right_samples = [
        sample("r", "x", END, 5.0, zone="east", owner="high"),
        sample("r", "y", END, NAN, zone="east", owner="nan"),
        sample("r", "z", END, 7.0),
    ]
    joined_df = join_many_to_one(
        readings(spark, left_samples),
        readings(spark, right_samples),
        ["zone"],
        {"owner": "boss"},
        factor=2,
    )
    expected = [
        ("l", "_id=a,zone=east", END, "high", 11.0),
        ("l", "_id=b", END, None, 15.0),
    ]
    assert_rows_equal(joined_df, expected)


def test_selectors_match_full_label_values_and_treat_missing_as_empty(spark):
    names = ["ab", "abc", "a\nb", "", None]
    samples_df = make_df(
        spark, "metric_samples", [sample("m", "c", name=name) for name in names]
    )
    selectors = {
        "pattern": Selector("m", label_matches("name", "x|a.?b")),
        "empty": Selector("m", label_equals("name", ""), label_equals("_id", "c")),
        "other": Selector("other"),
    }
    selected_df = select_series(
        samples_df, selectors, aware(ago(hours=1)), aware(END), ["name"]
    )
    assert_rows_equal(
        selected_df.select("selector", "name"),
        [("pattern", "ab"), ("pattern", "a\nb"), ("empty", None), ("empty", None)],
    )


@pytest.mark.parametrize(
    "tick, lookback", [(timedelta(microseconds=1), 16), (timedelta(seconds=7.3), 41)]
)
def test_as_of_lookup_with_dense_samples_in_one_cluster(spark, tick, lookback):
    rng = random.Random(3)
    values = [*[0.1, 0.25, -3.0, 7.0] * 30, 1e300, NAN, INF, None]
    samples = [
        sample("m", "c", END - rng.randrange(900) * tick, rng.choice(values), node=node)
        for node in rng.choices("abcdefghijklmnopqrst", range(1, 21), k=700)
    ]
    lookups = [(i, "c", "m", END - i * tick) for i in range(-60, 920)]

    expected = []
    candidates = list(filter_valid_samples(samples))
    for lookup in lookups:
        samples_in_window = defaultdict(list)
        for series, candidate in candidates:
            if lookup[3] - lookback * tick < candidate[0] <= lookup[3]:
                samples_in_window[series].append(candidate)
        latest = [max(series_samples) for series_samples in samples_in_window.values()]
        total = sum(value for *_, value in latest) if latest else None
        expected.append(
            (*lookup, len(latest), total, max(latest)[0] if latest else None)
        )

    lookups_df = make_df(spark, "point_lookups", lookups)
    assert_rows_equal(
        sample_as_of(readings(spark, samples), lookups_df, lookback * tick), expected
    )


@pytest.mark.parametrize(
    "limit, join", [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_semi_join_broadcasts_only_within_key_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    keys_df = spark.createDataFrame([(3,), (3,), (200,)], "id long")
    filtered_df = joins.semi_join_by_hash(spark.range(100), keys_df, ["id"])
    assert join in get_physical_plan(filtered_df)
    assert_rows_equal(filtered_df, [(3,)])


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(299, leaf) for leaf in range(200, 299)],
        (500, 500),
    ]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(60)]
    roots = {node: node for edge in edges for node in edge}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_hops_to_targets_finds_shortest_paths_in_cyclic_graph(spark):
    edges = [("g", *edge) for edge in [(1, 2), (2, 3), (3, 4), (2, 4), (4, 1), (4, 9)]]
    edges.append(("h", 3, 4))
    edges_df = spark.createDataFrame(edges, "graph string, node int, next_node int")
    targets_df = spark.createDataFrame([("g", 4)], "graph string, node int")
    expected = [("g", 4, 0), ("g", 3, 1), ("g", 2, 1), ("g", 1, 2)]
    assert_rows_equal(hops_to_targets(targets_df, edges_df, ["graph"]), expected)


def test_count_shared_baskets_with_skewed_basket_sizes(spark):
    rng = random.Random(7)
    sizes = [300, 150, 150, 70, *rng.choices(range(1, 9), k=60)]
    baskets = [sorted(rng.sample(range(max(20, 2 * size)), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_rows_equal(
        count_shared_baskets(
            spark.createDataFrame(basket_items, "basket int, item int")
        ),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count > 1
        ],
    )


def test_frequent_itemsets_with_thousands_of_frequent_items_in_one_basket(spark):
    rng = random.Random(9)
    small_baskets = [
        sorted(rng.sample(range(10), rng.randint(1, 8))) for _ in range(30)
    ]
    support_counts = Counter(
        items
        for basket in [*small_baskets, range(10)]
        for size in range(2, 9)
        for items in itertools.combinations(basket, size)
    )
    # Each additional item appears in the large basket and in a unique pair of other baskets.
    item_basket_pairs = zip(range(10, 3000), itertools.combinations(range(100, 200), 2))
    basket_items = [
        (basket_id, item)
        for basket_id, basket in enumerate(small_baskets)
        for item in basket
    ]
    basket_items += [(-1, item) for item in range(3000)]
    basket_items += [
        (basket_id, item)
        for item, basket_pair in item_basket_pairs
        for basket_id in basket_pair
    ]
    assert_rows_equal(
        frequent_itemsets(
            spark.createDataFrame(basket_items, "basket int, item int"), 3
        ),
        [(list(items), count) for items, count in support_counts.items() if count >= 3],
    )
