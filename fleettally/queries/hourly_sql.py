"""DuckDB reference SQL for the hourly queries."""

from fleettally.queries.series_sql import WITH_POINTS, period_end

DAY_END = period_end("hour_end", 86_400)
WEEK_END = period_end("hour_end", 7 * 86_400, origin_seconds=6 * 86_400)

WITH_HOURLY = f"""{WITH_POINTS}, measures(metric, measure, unit) AS (VALUES
    ('cluster:cpu_usage_cores:sum', 'clusters_cpu', 1),
    ('cluster:node_instance_type_count:sum', 'clusters_nodes', 1),
    ('cluster:memory_usage_bytes:sum', 'clusters_ram', 1073741824),
    ('workload:cpu_usage_cores:sum', 'workload_cpu', 1),
    ('workload:memory_usage_bytes:sum', 'workload_ram', 1073741824)
), customers AS (
    SELECT DISTINCT hour_end, cluster_id, email_domain FROM points WHERE is_external
), retirements AS (
    SELECT hour_end, cluster_id, name, version, is_server, count(DISTINCT step_ts) AS step_count
    FROM points WHERE is_retirement GROUP BY ALL
), servers AS (
    SELECT DISTINCT hour_end, cluster_id, name, version, EXISTS (
        FROM retirements r WHERE r.hour_end = p.hour_end AND r.cluster_id = p.cluster_id
            AND r.name = p.name AND r.version IS NOT DISTINCT FROM p.version) AS retired
    FROM points p WHERE is_install AND is_server
), optional AS (
    SELECT DISTINCT hour_end, cluster_id, name, split_part(name, '.', 1) AS package,
        CASE WHEN contains(name, '.') THEN substr(name, strpos(name, '.') + 1) END AS version,
        EXISTS (FROM retirements r WHERE r.hour_end = p.hour_end AND r.cluster_id = p.cluster_id
            AND r.name = p.name) AS retired
    FROM points p WHERE is_install AND is_optional
), cohorts AS (
    SELECT DISTINCT hour_end, cluster_id,
        (hour_end, cluster_id) IN (SELECT (hour_end, cluster_id)
            FROM servers ANTI JOIN retirements USING (hour_end, cluster_id, name)) AS in_server,
        (hour_end, cluster_id) IN (SELECT (hour_end, cluster_id) FROM optional WHERE NOT retired)
            AND (hour_end, cluster_id) IN (SELECT (hour_end, cluster_id) FROM servers)
            AS in_optional
    FROM customers
), step_sums AS (
    -- Adding in a fixed order makes the same points give the very same value.
    SELECT hour_end, step_ts, cluster_id, metric, list_sum(list_sort(list(value))) AS total
    FROM points GROUP BY ALL
), gauges AS (
    SELECT hour_end, cluster_id, measure, list_avg(list_sort(list(total))) / unit AS value,
        count(*) AS step_count
    FROM step_sums JOIN measures USING (metric)
    GROUP BY hour_end, cluster_id, measure, unit HAVING isfinite(avg(total))
), utilization AS (
    SELECT w.hour_end, w.cluster_id, w.measure[10:] AS resource, w.value AS workload_value,
        c.value AS cluster_value, w.value / c.value AS utilization
    FROM gauges w JOIN gauges c USING (hour_end, cluster_id)
    WHERE c.value <> 0 AND (w.measure = 'workload_ram' AND c.measure = 'clusters_ram'
        OR w.measure = 'workload_cpu' AND c.measure = 'clusters_cpu'
            AND w.value >= 0 AND c.value >= 0)
), instant_readings AS (
    SELECT *, hour_end - to_seconds((hour_end = {WEEK_END})::INT) AS instant FROM readings
    WHERE ts <= instant AND ts > instant - INTERVAL 5 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY metric, label_set, hour_end ORDER BY ts DESC, value DESC) = 1
), point_gauges AS (
    SELECT hour_end, cluster_id, measure, sum(value) / unit AS value
    FROM instant_readings JOIN measures USING (metric)
    GROUP BY hour_end, cluster_id, measure, unit HAVING isfinite(sum(instant_readings.value))
)"""

HOURLY_CUSTOMERS_SQL = f"{WITH_HOURLY} FROM customers"
HOURLY_PACKAGE_SERVERS_SQL = f"{WITH_HOURLY} FROM servers"
HOURLY_OPTIONAL_PACKAGES_SQL = f"{WITH_HOURLY} FROM optional"
HOURLY_RETIRED_PACKAGES_SQL = f"{WITH_HOURLY} FROM retirements"
HOURLY_COHORTS_SQL = f"{WITH_HOURLY} FROM cohorts"
HOURLY_GAUGES_SQL = f"{WITH_HOURLY} FROM gauges"
HOURLY_UTILIZATION_SQL = f"{WITH_HOURLY} FROM utilization"
POINT_GAUGES_SQL = f"{WITH_HOURLY} FROM point_gauges"

POINT_PRESENCE_SQL = f"""{WITH_HOURLY}
SELECT hour_end, 'email_clusters' AS measure, cluster_id, email_domain,
    NULL::VARCHAR AS name, NULL::VARCHAR AS version
FROM instant_readings WHERE is_external
UNION SELECT hour_end, 'server_operators', cluster_id, NULL, name, version
FROM instant_readings WHERE is_install AND is_server
UNION SELECT hour_end, 'csv_operators', cluster_id, NULL, name, NULL
FROM instant_readings WHERE is_install AND is_optional
UNION SELECT hour_end, 'retired_operators', cluster_id, NULL, name, NULL
FROM instant_readings WHERE is_retirement
UNION SELECT hour_end, 'server_retired', cluster_id, NULL, name, version
FROM instant_readings WHERE is_retirement AND is_server
"""

POINT_FALLBACK_ERROR_SQL = f"""{WITH_HOURLY}, compared AS (
    SELECT hour_end, measure, g.value AS hourly, p.value AS point,
        CASE WHEN abs(point - hourly) < 0.000001 THEN 0 ELSE abs(point - hourly) END AS miss
    FROM gauges g FULL JOIN point_gauges p USING (hour_end, cluster_id, measure)
)
SELECT {DAY_END} AS day_end, measure, count(miss) AS both_count,
    count(*) FILTER (point IS NULL) AS range_only, count(*) FILTER (hourly IS NULL) AS point_only,
    avg(miss) AS mean_abs_error, max(miss) AS max_abs_error
FROM compared GROUP BY ALL
"""
