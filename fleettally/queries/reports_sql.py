"""DuckDB SQL equivalents of the adoption report queries."""

from fleettally.queries.history_sql import clean_cell, figure
from fleettally.queries.hourly_sql import (
    DAY_END,
    POINT_GAUGES_SQL,
    POINT_PRESENCE_SQL,
    WITH_HOURLY,
)
from fleettally.queries.responses_sql import WITH_RESPONSES
from fleettally.queries.weekly_sql import (
    PERIOD_KPI_CTES,
    PERIOD_INPUT_CTES,
    WITH_WEEKLY,
    build_fleet_means_sql,
)


def reports(mean_column: str = "mean_value") -> str:
    """Return a SQL subquery that produces one report row per row of ``periods``."""
    return f"""(
    SELECT period, printf('%d/%d/%04d', month(period), day(period), year(period)) AS report_date,
        coalesce(total_customers, 0) AS total_customers,
        coalesce(server_customers, 0) AS server_customers,
        coalesce(unique_operators, 0) AS unique_operators,
        coalesce(server_clusters, 0) AS server_clusters,
        coalesce(optional_clusters, 0) AS optional_clusters,
        means.* EXCLUDE (period), avg_cluster, coalesce(clusters_one, 0) AS clusters_one,
        coalesce(clusters_twotofour, 0) AS clusters_twotofour,
        coalesce(clusters_fivetonine, 0) AS clusters_fivetonine,
        coalesce(cluster_moreten, 0) AS cluster_moreten, latest_version
    FROM periods LEFT JOIN customer_counts USING (period) LEFT JOIN cohort_counts USING (period)
    LEFT JOIN {build_fleet_means_sql(mean_column)} means USING (period)
    LEFT JOIN sizes USING (period) LEFT JOIN latest_share USING (period))"""


def _build_period_ctes(periods_sql: str, lookback_hours: int) -> str:
    return f"""{WITH_HOURLY}, periods AS ({periods_sql}), period_hours AS (
    SELECT period, period - to_hours(back) AS hour_end FROM periods, range({lookback_hours}) AS hours(back)
){PERIOD_INPUT_CTES}{PERIOD_KPI_CTES}"""


WEEKLY_REPORT_SQL = f"""{_build_period_ctes("SELECT TIMESTAMP '2024-01-31' AS period", 168)}
SELECT * EXCLUDE (period) FROM {reports()}
"""

EVERY_WEEKLY_REPORT_SQL = f"""{WITH_WEEKLY}, periods AS (SELECT DISTINCT period FROM p_customers)
SELECT * EXCLUDE (period) FROM {reports()}
"""

_SHORT_REPORT_PERIODS = f"""
    SELECT DISTINCT {DAY_END} AS period FROM points WHERE hour_end > period - INTERVAL 4 HOUR"""

FOUR_HOUR_HALVING_REPORT_SQL = f"""{_build_period_ctes(_SHORT_REPORT_PERIODS, 4)}
SELECT * EXCLUDE (period) FROM {reports("halving_mean")}
"""

REQUESTED_PERIODS = """
    SELECT try_strptime(date_arg, '%m%d%Y') AS period, count(*) AS request_count,
        count(*) FILTER (save_arg IN ('y', 'yes')) > 0 AS saved
    FROM report_requests
    WHERE regexp_full_match(date_arg, '[0-9]{8}') AND year(period) >= 1 GROUP BY ALL"""

WEEKLY_REPORT_BACKFILL_SQL = f"""{_build_period_ctes(REQUESTED_PERIODS, 168)}
SELECT report_date, request_count, saved, r.* EXCLUDE (period, report_date)
FROM {reports()} r JOIN periods USING (period)
"""

# CTEs that compute per-period KPIs from ``picked``, a long-format table of the ten hourly measures.
_MEASURE_INPUT_CTES = f""", named AS (
    SELECT DISTINCT period, hour_end, cluster_id, name, measure FROM picked WHERE name IS NOT NULL
), p_customers AS (
    SELECT DISTINCT period, hour_end, cluster_id, email_domain
    FROM picked WHERE measure = 'email_clusters'
), p_servers AS (SELECT * EXCLUDE (measure) FROM named WHERE measure = 'server_operators'
), p_optional AS (SELECT * EXCLUDE (measure) FROM named WHERE measure = 'csv_operators'
), p_retired AS (SELECT * EXCLUDE (measure) FROM named WHERE measure = 'retired_operators'
), p_gauges AS (
    SELECT period, hour_end, cluster_id, measure, sum(value) AS value FROM picked
    WHERE isfinite(value) AND measure IN (
        'clusters_cpu', 'clusters_nodes', 'clusters_ram', 'workload_cpu', 'workload_ram')
    GROUP BY ALL
){PERIOD_KPI_CTES}"""

WEEKLY_REPORT_FROM_SNAPSHOTS_SQL = f"""
WITH periods AS (SELECT TIMESTAMP '2024-01-31' AS period), picked AS (
    FROM (FROM ({POINT_PRESENCE_SQL}) UNION ALL BY NAME FROM ({POINT_GAUGES_SQL}))
    JOIN periods ON hour_end <= period AND hour_end > period - INTERVAL 168 HOUR
){_MEASURE_INPUT_CTES}
SELECT * EXCLUDE (period) FROM {reports()}
"""

_WITH_RUN_PERIODS = f"""{WITH_RESPONSES}, periods AS (
    SELECT DISTINCT report_end AS period FROM responses
), picked AS (
    SELECT report_end AS period, report_end - to_hours(hour_back) AS hour_end, decoded.*
    FROM picks JOIN decoded USING (response_id) WHERE cluster_id IS NOT NULL
){_MEASURE_INPUT_CTES}"""

WEEKLY_REPORT_FROM_RESPONSES_SQL = f"""{_WITH_RUN_PERIODS}
SELECT period AS report_end, * EXCLUDE (period) FROM {reports()}
"""

_BIAS_SELECT = """
SELECT period AS report_end,
    CASE WHEN measure LIKE 'utilization%' THEN cohort || '_' || measure
        ELSE replace(rtrim(measure, 's'), 'clusters', 'avg') || '_' || cohort || '_clusters'
    END AS figure,
    count(*) AS cluster_count, avg(mean_value) AS arithmetic_value,
    avg(halving_mean) AS halving_value, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM (
    SELECT *, abs(mean_value - halving_mean) AS apart, if(apart < 0.000001, 0, apart) AS gap
    FROM cluster_means
) GROUP BY ALL"""

HALVING_BIAS_AUDIT_SQL = f"""
SELECT 'samples' AS source, * FROM ({_build_period_ctes(REQUESTED_PERIODS, 168)}{_BIAS_SELECT})
UNION ALL SELECT 'responses', * FROM ({_WITH_RUN_PERIODS}{_BIAS_SELECT})
"""

WEEKLY_REPORT_PUBLISH_SQL = f"""
WITH cleaned AS (
    SELECT line_no, {clean_cell("COLUMNS(* EXCLUDE (line_no))")} FROM report_history
)
SELECT row_number() OVER (ORDER BY line_no) AS line_no, report_date,
    {figure("COLUMNS(* EXCLUDE (line_no, report_date))")}
FROM cleaned
UNION ALL BY NAME
SELECT (SELECT count(*) + 1 FROM report_history) AS line_no, report_date,
    COLUMNS(* EXCLUDE (report_date))::DOUBLE
FROM ({WEEKLY_REPORT_SQL})
"""
