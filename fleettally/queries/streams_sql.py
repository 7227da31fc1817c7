"""DuckDB SQL batch equivalents of the streaming queries' final results.

The streaming gauge, cohort and report queries match existing batch queries and reuse their SQL.
"""

from fleettally.queries.responses_sql import WITH_RESPONSES
from fleettally.queries.series_sql import WITH_POINTS

DISTINCT_SAMPLES_SQL = f"""{WITH_POINTS}
SELECT DISTINCT metric, label_set, ts, value, cluster_id FROM readings
"""

CUSTOMER_INSTALLS_SQL = f"""{WITH_POINTS}
SELECT cluster_id, i.name, s.email_domain, min(i.ts) AS first_ts, max(i.ts) AS last_ts
FROM readings i JOIN readings s USING (cluster_id)
WHERE i.is_install AND i.is_optional AND s.is_external
    AND s.ts <= i.ts AND s.ts > i.ts - INTERVAL 5 MINUTE
GROUP BY ALL
"""

PACKAGE_INVENTORY_SQL = f"""{WITH_POINTS}, timed AS (
    SELECT *, ts = max(ts) OVER (PARTITION BY cluster_id, name) AS is_last FROM readings
    WHERE metric IN ('csv_succeeded', 'csv_abnormal') AND name IS NOT NULL
)
SELECT cluster_id, name, min(ts) AS first_ts, max(ts) AS last_ts,
    CASE WHEN bool_or(is_last AND is_retirement) THEN 'retired'
        WHEN bool_or(is_last AND is_install) THEN 'installed'
        WHEN bool_or(is_last AND metric = 'csv_abnormal') THEN 'faulty'
        ELSE 'inactive' END AS state
FROM timed GROUP BY cluster_id, name
"""

REPORTING_SESSIONS_SQL = f"""{WITH_POINTS}, instants AS (
    SELECT cluster_id, ts, count(*) AS copies,
        ts > lag(ts) OVER (PARTITION BY cluster_id ORDER BY ts) + INTERVAL 15 MINUTE AS opens
    FROM samples WHERE cluster_id IS NOT NULL GROUP BY cluster_id, ts
)
SELECT cluster_id, min(ts) AS session_start, max(ts) AS session_end,
    sum(copies)::BIGINT AS row_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cluster_id ORDER BY ts) AS number
    FROM instants)
GROUP BY cluster_id, number
"""

RESPONSE_COVERAGE_SQL = f"""{WITH_RESPONSES}
SELECT report_end, measure, count(*) FILTER (source = 'range') AS range_slots,
    count(*) FILTER (source = 'point') AS point_slots,
    count(*) FILTER (source = 'missing') AS missing_slots, sum(tries)::BIGINT AS tries,
    coalesce(sum(series_count), 0)::BIGINT AS series_count
FROM slots GROUP BY ALL
"""
