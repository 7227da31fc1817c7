"""DuckDB SQL equivalents of the series and step queries, plus the shared base CTEs and helpers."""


def period_end(ts: str, period_seconds: int, origin_seconds: int = 0) -> str:
    """Return a SQL expression for the first period end at or after ``ts``."""
    period_us = period_seconds * 10**6
    origin_us = origin_seconds * 10**6
    remaining_us = (
        f"((({origin_us} - epoch_us({ts})) % {period_us}) + {period_us}) % {period_us}"
    )
    return f"make_timestamp(epoch_us({ts}) + {remaining_us})"


def to_utc(ts: str) -> str:
    """Return a SQL expression that converts ``ts`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({ts}))"


def label_set(condition: str = "true") -> str:
    """Return a SQL expression that serializes non-empty labels ``e`` matching ``condition``."""
    entries = (
        f"list_filter(map_entries(labels), lambda e: e.value <> '' AND {condition})"
    )
    pairs = f"list_transform(list_sort({entries}), lambda e: e.key || '=' || e.value)"
    return f"coalesce(array_to_string({pairs}, ','), '')"


WITH_POINTS = f"""
WITH RECURSIVE samples AS (
    SELECT metric, labels, value, sender_id,
        {to_utc("ts")} AS ts, {to_utc("received_at")} AS received_at, {label_set()} AS label_set,
        nullif(labels['_id'], '') AS cluster_id, nullif(labels['name'], '') AS name,
        nullif(labels['version'], '') AS version, nullif(labels['reason'], '') AS reason,
        nullif(labels['email_domain'], '') AS email_domain
    FROM metric_samples
), readings AS (
    SELECT *, {period_end("ts", 300)} AS step_ts, {period_end("ts", 3600)} AS hour_end,
        metric = 'csv_succeeded' AND value > 0 AND NOT isnan(value) AS is_install,
        metric = 'csv_abnormal' AND coalesce(reason, '') IN ('Replaced', 'BeingReplaced')
            AS is_retirement,
        metric = 'subscription_labels' AND (email_domain IS NULL OR NOT (
            email_domain IN ('vendor.example', 'parent.example')
            OR ends_with(email_domain, '.parent.example'))) AS is_external,
        coalesce(starts_with(name, 'packageserver'), false) AS is_server,
        coalesce(NOT starts_with(name, 'packageserver'), false) AS is_optional
    FROM samples WHERE value IS NOT NULL AND cluster_id IS NOT NULL
), points AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY metric, label_set, step_ts ORDER BY ts DESC, value DESC) = 1
), size_points AS (
    SELECT * FROM points WHERE metric IN ('cluster:capacity_cpu_cores:sum',
        'cluster:node_instance_type_count:sum', 'cluster:memory_usage_bytes:sum')
), server_points AS (
    SELECT * FROM points WHERE metric = 'csv_succeeded' AND is_server
)"""

SELECT_SERIES_SQL = rf"""{WITH_POINTS}
SELECT selector, cluster_id, name, reason, email_domain, ts, value
FROM samples, unnest([
    CASE WHEN metric = 'csv_succeeded' AND name LIKE 'packageserver%' THEN 'servers' END,
    CASE WHEN metric = 'csv_succeeded' AND name NOT LIKE 'packageserver%' THEN 'optional' END,
    CASE WHEN metric = 'csv_abnormal' AND name LIKE 'packageserver%'
        AND reason IN ('Replaced', 'BeingReplaced') THEN 'retired_servers' END,
    CASE WHEN metric = 'csv_abnormal' AND reason = 'Replaced' THEN 'replaced' END,
    CASE WHEN metric = 'subscription_labels' AND NOT regexp_full_match(
        coalesce(email_domain, ''), '(?s)vendor\.example|(.*\.)?parent\.example')
        THEN 'external' END]) AS passed(selector)
WHERE selector IS NOT NULL AND ts > TIMESTAMP '2024-01-24' AND ts <= TIMESTAMP '2024-01-31'
"""

RESAMPLE_STEPS_SQL = f"""{WITH_POINTS}
SELECT metric, label_set, step_ts, cluster_id, ts AS sample_ts, value FROM points
"""

SAMPLE_AS_OF_SQL = f"""{WITH_POINTS}, latest AS (
    SELECT lookup_id, ts, value FROM point_lookups JOIN readings USING (cluster_id, metric)
    WHERE ts <= {to_utc("eval_ts")} AND ts > {to_utc("eval_ts")} - INTERVAL 5 MINUTE
    QUALIFY row_number() OVER (PARTITION BY lookup_id, label_set ORDER BY ts DESC, value DESC) = 1
)
SELECT lookup_id, count(value) AS series_count, sum(value) AS total, max(ts) AS newest_ts
FROM point_lookups LEFT JOIN latest USING (lookup_id) GROUP BY ALL
"""

STEP_AGGREGATES_SQL = f"""{WITH_POINTS}
SELECT metric, nullif(labels['tenant_id'], '') AS tenant_id, step_ts, count(*) AS series_count,
    count(DISTINCT cluster_id) AS cluster_count,
    count(*) FILTER (value > 0 AND NOT isnan(value)) AS positive_count,
    sum(value) FILTER (isfinite(value)) AS total, avg(value) FILTER (isfinite(value)) AS mean_value
FROM points GROUP BY ALL
"""

SERIES_RANGE_STATS_SQL = f"""{WITH_POINTS}
SELECT metric, label_set, hour_end + to_hours(later) AS range_end, count(*) AS step_count,
    avg(value) AS mean_value
FROM points, range(3) AS hours(later) GROUP BY ALL
"""

TOPK_SERIES_SQL = f"""{WITH_POINTS}
SELECT metric, cluster_id, step_ts, label_set, value,
    count(*) OVER (PARTITION BY metric, cluster_id, step_ts) AS candidates
FROM points
QUALIFY row_number() OVER (
    PARTITION BY metric, cluster_id, step_ts ORDER BY isnan(value), value DESC, label_set) = 1
"""

SERIES_UNLESS_SQL = f"""{WITH_POINTS}, origins AS (
    SELECT step_ts,
        {label_set("e.key IN ('_id', 'prometheus', 'receive', 'tenant_id')")} AS label_set
    FROM server_points
)
SELECT metric, label_set, step_ts, value
FROM size_points ANTI JOIN origins USING (step_ts, label_set)
"""

SERIES_JOIN_MANY_TO_ONE_SQL = f"""{WITH_POINTS}, best AS (
    SELECT * FROM server_points
    QUALIFY row_number() OVER (
        PARTITION BY cluster_id, step_ts ORDER BY isnan(value), value DESC, label_set) = 1
)
SELECT size_points.metric, size_points.label_set, step_ts, best.name AS server_name,
    best.version AS server_version, size_points.value + 0.0::DOUBLE * best.value AS value
FROM size_points JOIN best USING (cluster_id, step_ts)
"""
