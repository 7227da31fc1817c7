"""DuckDB reference SQL for the per-step breakdown queries."""

from fleettally.queries.reports_sql import REQUESTED_PERIODS
from fleettally.queries.series_sql import WITH_POINTS

_WITH_STEPS = f"""{WITH_POINTS}, subscriptions AS (
    FROM points WHERE is_external
), owners AS (
    SELECT cluster_id, step_ts, email_domain FROM subscriptions
    QUALIFY row_number() OVER (
        PARTITION BY cluster_id, step_ts ORDER BY isnan(value), value DESC, label_set) = 1
), installed_servers AS (
    FROM points WHERE is_install AND is_server
), installed_optional AS (
    FROM points WHERE is_install AND is_optional
), live AS (
    SELECT hour_end, step_ts, cluster_id, name, is_server FROM points
    WHERE is_install AND name IS NOT NULL
    EXCEPT SELECT hour_end, step_ts, cluster_id, name, is_server FROM points WHERE is_retirement
), served AS (
    FROM live SEMI JOIN server_points USING (cluster_id, step_ts)
), live_versions AS (
    SELECT hour_end, step_ts, cluster_id, version FROM installed_servers
    EXCEPT SELECT hour_end, step_ts, cluster_id, version FROM points
    WHERE is_retirement AND is_server
), step_means AS (
    SELECT hour_end, step_ts,
        CASE WHEN metric LIKE '%cpu%' THEN 'capacity_cpu' WHEN metric LIKE '%node%' THEN 'nodes'
            ELSE 'ram' END AS gauge,
        has_server, avg(value / if(metric LIKE '%memory%', 1073741824, 1)) AS mean
    FROM (SELECT *, (cluster_id, step_ts) IN (SELECT (cluster_id, step_ts) FROM server_points)
        AS has_server FROM size_points WHERE isfinite(value))
    GROUP BY ALL
)"""

SUBSCRIPTIONS_BY_CUSTOMER_SQL = f"""{_WITH_STEPS}
SELECT hour_end + to_hours(later) AS range_end, range_hours, email_domain,
    count(DISTINCT label_set) AS series_count
FROM subscriptions, (VALUES (1, 0), (3, 0), (3, 1), (3, 2)) AS ranges(range_hours, later)
GROUP BY ALL
"""

ADOPTING_BY_CUSTOMER_SQL = f"""{_WITH_STEPS}
SELECT hour_end + to_hours(later) AS range_end, email_domain,
    count(DISTINCT label_set) AS series_count
FROM subscriptions SEMI JOIN installed_servers USING (cluster_id, step_ts)
SEMI JOIN installed_optional USING (cluster_id, step_ts), range(3) AS hours(later)
GROUP BY ALL
"""

INSTALLS_BY_CUSTOMER_SQL = f"""{_WITH_STEPS}
SELECT hour_end + to_hours(later) AS range_end, email_domain, name,
    count(DISTINCT cluster_id) AS cluster_count
FROM live JOIN owners USING (cluster_id, step_ts)
SEMI JOIN installed_servers USING (cluster_id, step_ts), range(3) AS hours(later)
WHERE NOT is_server GROUP BY ALL
"""

LIVE_NAMES_BY_CLUSTER_SQL = f"""{_WITH_STEPS}
SELECT hour_end, cluster_id, count(DISTINCT name) FILTER (is_server) AS server_names,
    count(DISTINCT name) FILTER (NOT is_server) AS optional_names
FROM served GROUP BY ALL
"""

CLUSTERS_BY_SERVER_VERSION_SQL = f"""{_WITH_STEPS}
SELECT hour_end, version, count(DISTINCT cluster_id) AS cluster_count
FROM live_versions GROUP BY ALL
"""

SERIES_BY_CLUSTER_SQL = f"""{WITH_POINTS}
SELECT hour_end, cluster_id, count(DISTINCT label_set) FILTER (is_server) AS server_series,
    count(DISTINCT label_set) FILTER (is_optional) AS optional_series
FROM points WHERE is_install AND name IS NOT NULL GROUP BY ALL
"""

SERVER_VERSION_STEPS_SQL = f"""{_WITH_STEPS}
SELECT hour_end, cluster_id, version, count(DISTINCT step_ts) AS step_count
FROM installed_servers GROUP BY ALL
"""

STEPWISE_FLEET_MEANS_SQL = f"""{_WITH_STEPS}
SELECT hour_end, gauge, has_server, avg(mean) AS value, count(*) AS step_count
FROM step_means GROUP BY ALL
"""

COARSE_STEPWISE_FLEET_MEANS_SQL = f"""{_WITH_STEPS}
SELECT hour_end, gauge, has_server, avg(mean) AS value, count(*) AS step_count
FROM step_means WHERE minute(step_ts) IN (0, 30) GROUP BY ALL
"""

INSTANT_CUSTOMER_BREAKDOWNS_SQL = f"""{_WITH_STEPS}, counted AS (
    SELECT step_ts, 'subscriptions' AS breakdown, email_domain, NULL::VARCHAR AS name
    FROM subscriptions
    UNION ALL SELECT step_ts, 'adopting', email_domain, NULL
    FROM subscriptions SEMI JOIN server_points USING (cluster_id, step_ts)
    SEMI JOIN installed_optional USING (cluster_id, step_ts)
    UNION ALL SELECT step_ts, 'installs', email_domain, name
    FROM served JOIN owners USING (cluster_id, step_ts) WHERE NOT is_server
)
SELECT step_ts AS instant_ts, breakdown, email_domain, name, count(*) AS total
FROM counted WHERE minute(step_ts) = 0 GROUP BY ALL
"""

INSTANT_FLEET_BREAKDOWNS_SQL = f"""{_WITH_STEPS}, every_step AS (
    SELECT step_ts AS instant_ts, if(is_server, 'server_names', 'optional_names') AS breakdown,
        cluster_id AS subject, count(*)::DOUBLE AS value
    FROM served GROUP BY ALL
    UNION ALL SELECT step_ts, 'server_version', version, count(*) FROM live_versions GROUP BY ALL
    UNION ALL SELECT step_ts, gauge, NULL, mean FROM step_means
    WHERE gauge = 'capacity_cpu' AND has_server
)
FROM every_step WHERE minute(instant_ts) = 0
"""

BREAKDOWN_REPORT_SQL = f"""
SELECT printf('%d/%d/%04d', month(period), day(period), year(period)) AS report_date,
    breakdown, email_domain, name, cluster_id, version, value::DOUBLE AS value
FROM (
    SELECT range_end AS period, 'subscriptions_by_customer' AS breakdown, email_domain,
        series_count AS value FROM ({SUBSCRIPTIONS_BY_CUSTOMER_SQL}) WHERE range_hours = 3
    UNION ALL BY NAME SELECT range_end AS period, 'adopting_by_customer' AS breakdown,
        email_domain, series_count AS value FROM ({ADOPTING_BY_CUSTOMER_SQL})
    UNION ALL BY NAME SELECT range_end AS period, 'installs_by_customer' AS breakdown,
        email_domain, name, cluster_count AS value FROM ({INSTALLS_BY_CUSTOMER_SQL})
    UNION ALL BY NAME SELECT hour_end AS period, 'clusters_by_server_version' AS breakdown,
        version, cluster_count AS value FROM ({CLUSTERS_BY_SERVER_VERSION_SQL})
    UNION ALL BY NAME FROM (
        SELECT hour_end AS period, unnest(['server_names', 'optional_names']) AS breakdown,
            cluster_id, unnest([server_names, optional_names]) AS value
        FROM ({LIVE_NAMES_BY_CLUSTER_SQL})) WHERE value > 0
    UNION ALL BY NAME SELECT hour_end AS period, value,
        gauge || if(has_server, '_with_server', '_without_server') AS breakdown
    FROM ({STEPWISE_FLEET_MEANS_SQL})
) SEMI JOIN ({REQUESTED_PERIODS}) USING (period)
"""
