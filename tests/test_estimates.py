"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import math

import pytest

from fleettally.queries import estimates
from fleettally.queries.hourly_sql import DAY_END
from fleettally.queries.weekly_sql import WITH_WEEKLY
from tests.compare import rows, fetch_sql_rows

LABEL_PAIRS_SQL = """(
    FROM (SELECT metric, label_set, count(*) OVER (PARTITION BY metric) AS metric_rows,
        unnest(map_keys(labels)) AS label_key, unnest(map_values(labels)) AS label_value
        FROM samples)
    WHERE label_value <> '')"""


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request, data_root, odd_dir, empty_dir):
    return {"large": str(data_root / "sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def index_by_key(records, num_key_cols):
    values_by_key = {row[:num_key_cols]: row[num_key_cols:] for row in records}
    assert len(values_by_key) == len(records)
    return values_by_key


def query_exact_values(data_dir, select_sql, num_key_cols):
    return index_by_key(
        fetch_sql_rows(data_dir, f"{WITH_WEEKLY} {select_sql}"), num_key_cols
    )


def test_package_reach(spark, data_dir):
    columns = "package, count(DISTINCT cluster_id), count(DISTINCT email_domain)"
    expected = query_exact_values(
        data_dir,
        f"""SELECT 'day', {DAY_END}, {columns} FROM customer_installs GROUP BY ALL
        UNION ALL SELECT 'week', period, {columns} FROM customer_installs GROUP BY ALL""",
        3,
    )
    result = index_by_key(rows(estimates.approx_package_reach(spark, data_dir)), 3)
    assert result == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in expected.items()
    }


def test_series_cardinality(spark, data_dir):
    columns = "metric, label_key, count(*), count(DISTINCT label_set), count(DISTINCT label_value)"
    expected = query_exact_values(
        data_dir, f"SELECT {columns} FROM {LABEL_PAIRS_SQL} GROUP BY ALL", 2
    )
    result = index_by_key(rows(estimates.approx_series_cardinality(spark, data_dir)), 2)
    assert result == {
        key: pytest.approx(row, rel=0.05, abs=2) for key, row in expected.items()
    }
    assert all(result[key][0] == row[0] for key, row in expected.items())


def test_heavy_hitter_label_values(spark, data_dir):
    columns = "metric, label_key, label_value, count(*), metric_rows"
    expected = query_exact_values(
        data_dir, f"SELECT {columns} FROM {LABEL_PAIRS_SQL} GROUP BY ALL", 3
    )
    result = index_by_key(rows(estimates.approx_heavy_label_values(spark, data_dir)), 3)
    assert {
        key for key, (count, total) in expected.items() if count >= 0.02 * total
    } <= set(result)
    for key, (estimate, metric_rows) in result.items():
        count, total = expected[key]
        assert metric_rows == total and count >= 0.015 * total
        assert abs(estimate - count) <= 0.005 * total


def test_usage_percentiles(spark, data_dir):
    expected = query_exact_values(
        data_dir,
        """SELECT period, cohort, measure, list(value ORDER BY value)
        FROM members JOIN valid_gauges USING (period, hour_end, cluster_id) GROUP BY ALL""",
        3,
    )
    result = index_by_key(rows(estimates.approx_usage_percentiles(spark, data_dir)), 3)
    assert set(result) == set(expected)
    for key, (count, *quantiles) in result.items():
        (values,) = expected[key]
        assert count == len(values)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = min(count, math.ceil((probability + 0.005) * count))
            assert (
                values[min_rank - 1] - 1e-6 <= quantile <= values[max_rank - 1] + 1e-6
            )
