"""Compare each exact query with its reference SQL on realistic, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleettally.queries import get_query_catalog, hourly_sql, reports_sql, streams_sql
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES = get_query_catalog()

# Approximate queries and queries with data-dependent cell names are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_heavy_label_values",
    "approx_package_reach",
    "approx_series_cardinality",
    "approx_usage_percentiles",
    "history_united",
    "server_version_columns",
}
SQL_OVERRIDES = {
    "stream_hourly_cohorts": hourly_sql.HOURLY_COHORTS_SQL,
    "stream_hourly_gauges": hourly_sql.HOURLY_GAUGES_SQL,
    "stream_sample_dedup": streams_sql.DISTINCT_SAMPLES_SQL,
    "stream_weekly_report": reports_sql.EVERY_WEEKLY_REPORT_SQL,
}

# Physical operators that scale poorly or run outside the JVM.
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def get_reference_sql(name):
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    constant_name = f"{name.removeprefix('stream_').upper()}_SQL"
    return SQL_OVERRIDES.get(name) or getattr(sql_module, constant_name)


def validate_plan(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    return df


def check(spark, name, data_dir):
    assert_matches_sql(
        validate_plan(QUERIES[name](spark, data_dir)), data_dir, get_reference_sql(name)
    )


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_items
    ]
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(validate_plan(df))
        )
        patch.setattr(
            df_class, "write", property(lambda df: original_write(validate_plan(df)))
        )
        yield {
            (name, data): pool.submit(check, spark, name, request.getfixturevalue(data))
            for name, data in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(outcomes, name, data):
    outcomes[name, data].result()
