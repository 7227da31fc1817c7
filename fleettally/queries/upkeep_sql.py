"""Single-pass DuckDB SQL equivalents of the ingestion queries' final results."""

from fleettally.queries.hourly_sql import HOURLY_GAUGES_SQL, WEEK_END
from fleettally.queries.series_sql import WITH_POINTS
from fleettally.queries.weekly_sql import WITH_WEEKLY

TELEMETRY_QUALITY_AUDIT_SQL = f"""{WITH_POINTS}, grouped AS (
    SELECT *, (metric, ts, label_set) AS copy_of,
        count(DISTINCT value) OVER (PARTITION BY sender_id, metric, ts, label_set) AS variants
    FROM samples
)
SELECT sender_id, ts::DATE AS sample_date, count(*) AS row_count,
    count(*) FILTER (cluster_id IS NULL) AS no_cluster,
    count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (NOT isfinite(value)) AS nonfinite_values,
    count(*) FILTER (isfinite(value) AND value < 0) AS negative_values,
    count(*) FILTER (received_at > ts + INTERVAL 10 MINUTE) AS late_rows,
    max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds,
    count(*) - count(DISTINCT copy_of) AS repeated_rows,
    count(DISTINCT copy_of) FILTER (variants > 1) AS conflicts
FROM grouped GROUP BY ALL
"""

SAMPLE_INGEST_SQL = f"""{WITH_POINTS}
SELECT metric, ts::DATE AS sample_date, count(*) AS rows_read,
    count(*) FILTER (cluster_id IS NULL) AS rows_no_cluster,
    count(*) FILTER (cluster_id IS NOT NULL AND value IS NULL) AS rows_no_value,
    count(*) FILTER (usable) - count(DISTINCT (label_set, ts)) FILTER (usable) AS rows_repeated,
    count(DISTINCT (label_set, ts)) FILTER (usable) AS rows_stored,
    count(DISTINCT label_set) FILTER (usable) AS series_stored
FROM (SELECT *, cluster_id IS NOT NULL AND value IS NOT NULL AS usable FROM samples) GROUP BY ALL
"""

_ON_TIME_GAUGES_SQL = HOURLY_GAUGES_SQL.replace(
    "FROM metric_samples",
    "FROM metric_samples WHERE epoch_us(received_at) - epoch_us(ts) <= 600000000",
)

LATE_SAMPLE_UPSERT_SQL = f"""
SELECT hour_end, cluster_id, measure, punctual.value AS old_value, whole.value AS new_value,
    CASE WHEN old_value IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'deleted'
        WHEN abs(new_value - old_value) > 0.000001 THEN 'updated' ELSE 'unchanged' END AS action
FROM ({_ON_TIME_GAUGES_SQL}) punctual
FULL JOIN ({HOURLY_GAUGES_SQL}) whole USING (hour_end, cluster_id, measure)
"""

RESUMABLE_HOURLY_ACCUMULATORS_SQL = f"""{WITH_WEEKLY}, totals AS (
    SELECT {WEEK_END} AS week_end, cluster_id, count(DISTINCT hour_end) AS external_hours,
        count(DISTINCT hour_end) FILTER (in_server) AS server_hours,
        count(DISTINCT hour_end) FILTER (in_optional) AS optional_hours,
        count(cpu) AS cpu_hours, coalesce(sum(cpu), 0) AS cpu_sum,
        count(ram) AS ram_hours, coalesce(sum(ram), 0) AS ram_sum
    FROM (SELECT *, if(in_server AND measure = 'clusters_cpu' AND value >= 0, value, NULL) AS cpu,
            if(in_server AND measure = 'clusters_ram', value, NULL) AS ram
        FROM cohorts LEFT JOIN gauges USING (hour_end, cluster_id))
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM versions v
    WHERE v.period = t.week_end AND v.cluster_id = t.cluster_id) AS package_count
FROM totals t
"""

CLUSTER_OWNER_HISTORY_SQL = f"""{WITH_POINTS}, hours AS (
    SELECT cluster_id, hour_end, list_sort(list(DISTINCT email_domain)) AS owners FROM points
    WHERE metric = 'subscription_labels' AND email_domain IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY hour_end)
        - row_number() OVER (PARTITION BY cluster_id, owners ORDER BY hour_end) AS run
    FROM hours
)
SELECT cluster_id, min(hour_end) AS valid_from,
    lead(min(hour_end)) OVER (PARTITION BY cluster_id ORDER BY min(hour_end)) AS valid_to,
    max(hour_end) AS last_seen, owners
FROM numbered GROUP BY cluster_id, owners, run
"""
