"""DuckDB reference SQL for the adoption and version queries."""

from fleettally.queries.hourly_sql import DAY_END, WEEK_END, WITH_HOURLY
from fleettally.queries.series_sql import WITH_POINTS
from fleettally.queries.weekly_sql import WITH_WEEKLY

_REACH_AGGREGATES = """count(DISTINCT cluster_id) AS cluster_count,
    count(DISTINCT email_domain) AS customer_count,
    count(DISTINCT (cluster_id, hour_end)) AS cluster_hours"""

# Zero-padded sort key that orders versions numerically, for components of up to 40 digits.
_VERSION_RANK = """coalesce(array_to_string(list_transform(regexp_extract_all(version, '[0-9]+'),
    lambda run: lpad(run, 40, '0')), ''), '') || ' ' || version"""

TOP_PACKAGES_SQL = f"""{WITH_WEEKLY}
SELECT period AS week_end, row_number() OVER (PARTITION BY period
        ORDER BY customer_count DESC, cluster_count DESC, package)::INT AS place,
    package, customer_count, cluster_count, cluster_hours
FROM (SELECT period, package, {_REACH_AGGREGATES} FROM customer_installs GROUP BY ALL) QUALIFY place <= 20
"""

ADOPTION_DASHBOARD_EXTRACT_SQL = f"""{WITH_WEEKLY}
SELECT day_end,
    CASE grouping(package, version) WHEN 0 THEN 'version' WHEN 1 THEN 'package' ELSE 'fleet' END
        AS grain,
    package, version, {_REACH_AGGREGATES}
FROM (SELECT *, {DAY_END} AS day_end FROM customer_installs)
GROUP BY day_end, ROLLUP (package, version)
"""

PACKAGE_CUSTOMER_CHURN_SQL = f"""{WITH_WEEKLY}, uses AS (
    SELECT period, email_domain, package, true AS present FROM customer_packages
    WHERE email_domain IS NOT NULL
), compared AS (
    SELECT period, package, this.present IS NOT NULL AS now, earlier.present IS NOT NULL AS was,
        (period, email_domain) IN (SELECT (period, email_domain)
            FROM p_customers WHERE email_domain IS NOT NULL) AS reports
    FROM uses this
    FULL JOIN (SELECT * REPLACE (period + INTERVAL 7 DAY AS period) FROM uses) earlier
        USING (period, email_domain, package)
)
SELECT period AS week_end, package, count(*) FILTER (now AND NOT was) AS gained,
    count(*) FILTER (now AND was) AS kept, count(*) FILTER (NOT now AND reports) AS dropped,
    count(*) FILTER (NOT now AND NOT reports) AS silent
FROM compared SEMI JOIN customer_counts USING (period) GROUP BY ALL
"""

CLUSTER_RETENTION_SQL = f"""{WITH_HOURLY}, days AS (
    SELECT cluster_id, {DAY_END} AS day_end, bool_or(in_optional) AS in_optional
    FROM cohorts WHERE in_server GROUP BY ALL
), firsts AS (
    SELECT *, count(*) OVER (PARTITION BY first_day_end) AS cohort_clusters
    FROM (SELECT cluster_id, min(day_end) AS first_day_end FROM days GROUP BY ALL)
)
SELECT first_day_end, date_diff('day', first_day_end, day_end)::INT AS days_since, cohort_clusters,
    count(*) AS active_clusters, count(*) FILTER (in_optional) AS optional_clusters,
    count(*) / cohort_clusters AS retention
FROM days JOIN firsts USING (cluster_id) GROUP BY first_day_end, days_since, cohort_clusters
"""

PACKAGE_CO_INSTALLS_SQL = f"""{WITH_WEEKLY}, held AS (
    SELECT *, count(*) OVER (PARTITION BY period, package) AS clusters,
        count(DISTINCT cluster_id) OVER (PARTITION BY period) AS fleet
    FROM versions
)
SELECT period AS week_end, a.package AS package_a, b.package AS package_b,
    count(*) AS pair_clusters, a.clusters AS a_clusters, b.clusters AS b_clusters,
    count(*) * a.fleet / (a.clusters * b.clusters) AS lift
FROM held a JOIN held b USING (period, cluster_id) WHERE a.package < b.package
GROUP BY period, a.package, b.package, a.clusters, b.clusters, a.fleet HAVING count(*) >= 2
"""

PACKAGE_BUNDLES_SQL = f"""{WITH_WEEKLY}, holders AS (
    SELECT package, list(DISTINCT cluster_id) AS clusters,
        (SELECT count(DISTINCT cluster_id) FROM installs) AS fleet
    FROM installs GROUP BY package
), bundles AS (
    SELECT package AS bundle, package AS greatest_package, 1 AS bundle_size, clusters, fleet
    FROM holders
    UNION ALL
    SELECT bundle || '.' || package, package, bundle_size + 1,
        list_intersect(b.clusters, h.clusters) AS common, b.fleet
    FROM bundles b JOIN holders h ON package > greatest_package
    WHERE len(common) >= 3 AND 100 * len(common) >= b.fleet
)
SELECT bundle, bundle_size, len(clusters) AS cluster_count, len(clusters) / fleet AS support
FROM bundles WHERE bundle_size >= 2
"""

CUSTOMER_GROUPS_SQL = f"""{WITH_HOURLY}, owners AS (
    SELECT DISTINCT cluster_id, email_domain FROM customers WHERE email_domain IS NOT NULL
), reachable(email_domain, other) AS (
    SELECT email_domain, email_domain FROM owners
    UNION SELECT r.email_domain, b.email_domain
    FROM reachable r JOIN owners a ON a.email_domain = r.other JOIN owners b USING (cluster_id)
), grouped AS (
    SELECT email_domain, min(other) AS group_domain FROM reachable GROUP BY ALL
)
FROM grouped JOIN (
    SELECT group_domain, count(DISTINCT email_domain) AS group_domains,
        count(DISTINCT cluster_id) AS group_clusters
    FROM grouped JOIN owners USING (email_domain) GROUP BY ALL) USING (group_domain)
"""

_WITH_CHANGES = f"""{WITH_HOURLY}, live AS (
    SELECT *, {_VERSION_RANK} AS rank FROM optional WHERE NOT retired AND version IS NOT NULL
), changes AS (
    SELECT cluster_id, package, hour_end, lag(hour_end) OVER hours AS previous_hour,
        lag(version) OVER hours AS from_version, version AS to_version,
        if(rank > lag(rank) OVER hours, 'upgrade', 'rollback') AS direction
    FROM (SELECT cluster_id, package, hour_end, arg_max(version, rank) AS version,
        max(rank) AS rank FROM live GROUP BY ALL)
    WINDOW hours AS (PARTITION BY cluster_id, package ORDER BY hour_end)
    QUALIFY from_version <> to_version
)"""

PACKAGE_VERSION_CHANGES_SQL = f"{_WITH_CHANGES} FROM changes"

UPGRADE_PATHS_SQL = f"""{_WITH_CHANGES}, releases AS (
    SELECT *, arg_max(version, rank) OVER (PARTITION BY package) AS newest_version
    FROM (SELECT DISTINCT package, version, rank FROM live)
), paths(package, version, hops, next_version, next_rank) AS (
    SELECT package, version, 0, NULL::VARCHAR, NULL::VARCHAR FROM releases
    WHERE version = newest_version
    UNION SELECT c.package, c.from_version, hops + 1, c.to_version, r.rank
    FROM paths p JOIN releases r USING (package, version)
    JOIN changes c ON c.package = p.package AND c.to_version = p.version AND direction = 'upgrade'
)
SELECT package, version, newest_version, hops, next_version
FROM releases LEFT JOIN paths USING (package, version)
QUALIFY row_number() OVER (PARTITION BY package, version ORDER BY hops, next_rank DESC) = 1
"""

NUMERIC_VERSION_LAG_SQL = f"""{WITH_WEEKLY}, held AS (
    SELECT DISTINCT period, cluster_id, package, version, {_VERSION_RANK} AS rank
    FROM installs WHERE version IS NOT NULL
), highest AS (
    SELECT period, cluster_id, package, arg_max(version, rank) AS own, max(rank) AS own_rank,
        max(version) AS greatest_text
    FROM held GROUP BY ALL
)
SELECT period AS week_end, cluster_id, package, own AS version,
    arg_max(other.version, rank) AS newest_version,
    count(*) FILTER (rank > own_rank) AS versions_behind, greatest_text <> own AS text_order_differs
FROM highest JOIN (SELECT DISTINCT * EXCLUDE (cluster_id) FROM held) other USING (period, package)
GROUP BY ALL
"""

INSTALL_FAILURE_RATES_SQL = f"""{WITH_POINTS}, named AS (
    SELECT *, metric = 'csv_abnormal' AND NOT is_retirement AS is_fault FROM points
    WHERE metric IN ('csv_succeeded', 'csv_abnormal') AND name IS NOT NULL
), top_reasons AS (
    SELECT name, reason AS top_reason FROM named WHERE is_fault AND reason IS NOT NULL
    GROUP BY name, reason
    QUALIFY row_number() OVER (
        PARTITION BY name ORDER BY count(DISTINCT cluster_id) DESC, reason) = 1
)
SELECT name, count(DISTINCT cluster_id) AS cluster_count,
    count(DISTINCT cluster_id) FILTER (is_fault) AS faulty_clusters,
    count(DISTINCT (cluster_id, step_ts)) FILTER (is_fault) AS fault_steps,
    faulty_clusters / cluster_count AS failure_rate, top_reason
FROM named LEFT JOIN top_reasons USING (name) GROUP BY name, top_reason
"""

CLUSTER_ADOPTION_FLOW_SQL = f"""{WITH_HOURLY}, staged AS (
    SELECT {WEEK_END} AS week_end, cluster_id,
        CASE WHEN bool_or(in_optional) THEN 'optional' WHEN bool_or(in_server) THEN 'server'
            WHEN count(in_server) > 0 THEN 'external'
            WHEN bool_or(metric = 'subscription_labels') THEN 'internal'
            ELSE 'unsubscribed' END AS stage
    FROM points LEFT JOIN cohorts USING (hour_end, cluster_id) GROUP BY ALL
), earlier AS (
    SELECT week_end + INTERVAL 7 DAY AS week_end, cluster_id, stage FROM staged
)
SELECT week_end, coalesce(earlier.stage, 'silent') AS from_stage,
    coalesce(staged.stage, 'silent') AS to_stage, count(*) AS cluster_count
FROM staged FULL JOIN earlier USING (week_end, cluster_id)
WHERE week_end IN (SELECT week_end FROM staged) GROUP BY ALL
"""
