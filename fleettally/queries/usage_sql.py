"""DuckDB SQL equivalents of the resource usage queries."""

from fleettally.queries.hourly_sql import WEEK_END, WITH_HOURLY

CUSTOMER_FOOTPRINT_SQL = f"""{WITH_HOURLY}, owned AS (
    SELECT {WEEK_END} AS week_end, email_domain, hour_end, cluster_id,
        sum(value) FILTER (measure = 'clusters_cpu' AND value >= 0) AS cores,
        sum(value) FILTER (measure = 'clusters_nodes') AS nodes,
        sum(value) FILTER (measure = 'clusters_ram') AS gib
    FROM customers LEFT JOIN gauges USING (hour_end, cluster_id)
    WHERE email_domain IS NOT NULL GROUP BY ALL
)
SELECT week_end, email_domain, count(DISTINCT cluster_id) AS cluster_count,
    count(*) AS cluster_hours, sum(cores) AS core_hours, sum(nodes) AS node_hours,
    sum(gib) AS gib_hours, max(hour_cores) AS peak_cores
FROM (SELECT *, sum(cores) OVER (PARTITION BY email_domain, hour_end) AS hour_cores FROM owned)
GROUP BY ALL
"""

CAPACITY_HEADROOM_SQL = f"""{WITH_HOURLY}, loads AS (
    SELECT cluster_id, cores.total AS capacity, used.total / cores.total AS share
    FROM step_sums used JOIN step_sums cores USING (cluster_id, step_ts)
    WHERE used.metric = 'cluster:cpu_usage_cores:sum' AND isfinite(used.total) AND used.total >= 0
        AND cores.metric = 'cluster:capacity_cpu_cores:sum'
        AND isfinite(cores.total) AND cores.total > 0
)
SELECT cluster_id, count(*) AS step_count, avg(capacity) AS mean_capacity, avg(share) AS mean_load,
    list(share ORDER BY share)[(95 * count(*) + 99) // 100] AS p95_load, max(share) AS peak_load
FROM loads GROUP BY ALL
"""

USAGE_SPIKES_SQL = f"""{WITH_HOURLY}
SELECT hour_end, cluster_id, measure, value, median(value) OVER earlier AS baseline,
    count(*) OVER earlier AS history_hours, value / baseline AS ratio
FROM gauges WHERE value >= 0
WINDOW earlier AS (PARTITION BY cluster_id, measure ORDER BY hour_end
    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
QUALIFY history_hours >= 3 AND baseline > 0 AND ratio > 2.000001
"""
