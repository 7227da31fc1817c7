"""DuckDB SQL equivalents of the queries on saved responses."""

from fleettally.queries.series_sql import to_utc

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

WITH_RESPONSES = f"""
WITH arrays AS (
    SELECT DISTINCT response_id, shard_id, {to_utc("report_end")} AS report_end, hour_back, measure,
        query_kind, attempt, CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS items
    FROM query_responses
), responses AS (
    SELECT * EXCLUDE (items), CASE WHEN len(list_filter(
        items, lambda item: json_type(item) = 'OBJECT')) = len(items) THEN items END AS elements
    FROM arrays
), decoded AS (
    SELECT response_id, element_no::INT AS element_no, measure,
        nullif(element ->> '$.metric._id', '') AS cluster_id,
        nullif(element ->> '$.metric.email_domain', '') AS email_domain,
        nullif(element ->> '$.metric.name', '') AS name,
        nullif(element ->> '$.metric.version', '') AS version,
        make_timestamp(round(try_cast(element ->> '$.value[0]' AS DOUBLE) * 1000)::BIGINT * 1000)
            AS eval_ts,
        CASE WHEN regexp_full_match(element ->> '$.value[1]', '{DECIMAL_PATTERN}|NaN|[+-]Inf')
            THEN try_cast(element ->> '$.value[1]' AS DOUBLE) END AS value
    FROM (SELECT response_id, measure, unnest(elements) AS element,
        generate_subscripts(elements, 1) AS element_no FROM responses)
), picks AS (
    SELECT shard_id, report_end, hour_back, measure, query_kind, response_id,
        len(elements) AS series_count
    FROM responses
    WHERE query_kind IN ('range', 'point') AND (len(elements) > 0
        OR len(elements) = 0 AND measure IN ('server_retired', 'retired_operators'))
    QUALIFY row_number() OVER (PARTITION BY shard_id, report_end, hour_back, measure
        ORDER BY query_kind = 'point', attempt, response_id) = 1
), slots AS (
    SELECT shard_id, report_end, hour_back, measure, coalesce(query_kind, 'missing') AS source,
        response_id, series_count, tries
    FROM (SELECT shard_id, report_end, hour_back, measure, count(*) AS tries
        FROM responses GROUP BY ALL)
    LEFT JOIN picks USING (shard_id, report_end, hour_back, measure)
)"""

RESPONSE_DECODE_SQL = f"{WITH_RESPONSES} FROM decoded"
RESPONSE_FALLBACK_SQL = f"{WITH_RESPONSES} FROM slots"

RESPONSE_MEASURES_SQL = f"""{WITH_RESPONSES}
SELECT report_end, report_end - to_hours(hour_back) AS hour_end, shard_id, measure,
    query_kind AS source, cluster_id, email_domain, name, version, value
FROM picks JOIN decoded USING (response_id, measure) WHERE cluster_id IS NOT NULL
"""
