"""DuckDB SQL equivalents of the report's KPI queries."""

from fleettally.queries.hourly_sql import WEEK_END, WITH_HOURLY

# Join the hourly tables to ``period_hours``, repeating each row for every period its hour is in.
PERIOD_INPUT_CTES = """, p_customers AS (
    SELECT period, customers.* FROM customers JOIN period_hours USING (hour_end)
), p_servers AS (
    SELECT period, hour_end, cluster_id, name FROM servers JOIN period_hours USING (hour_end)
), p_optional AS (
    SELECT period, hour_end, cluster_id, name FROM optional JOIN period_hours USING (hour_end)
), p_retired AS (
    SELECT period, hour_end, cluster_id, name FROM retirements JOIN period_hours USING (hour_end)
), p_gauges AS (
    SELECT period, hour_end, cluster_id, measure, value
    FROM gauges JOIN period_hours USING (hour_end)
)"""

# Compute every KPI group per period from the five ``p_`` input CTEs.
PERIOD_KPI_CTES = """, installs AS (
    SELECT *, split_part(name, '.', 1) AS package,
        CASE WHEN contains(name, '.') THEN substr(name, strpos(name, '.') + 1) END AS version
    FROM p_optional ANTI JOIN p_retired USING (period, hour_end, cluster_id, name)
    SEMI JOIN p_customers USING (period, hour_end, cluster_id)
), customer_installs AS (
    FROM installs JOIN p_customers USING (period, hour_end, cluster_id)
), members AS (
    SELECT period, hour_end, cluster_id, 'server' AS cohort
    FROM p_servers ANTI JOIN p_retired USING (period, hour_end, cluster_id, name)
    SEMI JOIN p_customers USING (period, hour_end, cluster_id)
    UNION SELECT period, hour_end, cluster_id, 'optional'
    FROM installs SEMI JOIN p_servers USING (period, hour_end, cluster_id)
), customer_packages AS (
    SELECT period, email_domain, package, count(DISTINCT cluster_id) AS cluster_count,
        count(DISTINCT (cluster_id, hour_end)) AS cluster_hours,
        count(DISTINCT version) AS version_count,
        min(hour_end) AS first_hour, max(hour_end) AS last_hour
    FROM customer_installs SEMI JOIN p_servers USING (period, hour_end, cluster_id) GROUP BY ALL
), adopters AS (
    FROM p_customers SEMI JOIN p_servers USING (period, hour_end, cluster_id)
    SEMI JOIN p_optional USING (period, hour_end, cluster_id)
), customer_counts AS (
    SELECT period, count(*) AS total_customers,
        (SELECT count(DISTINCT email_domain) FROM adopters a WHERE a.period = d.period)
            AS server_customers,
        (SELECT count(*) FROM customer_packages c WHERE c.period = d.period) AS unique_operators
    FROM (SELECT DISTINCT period, email_domain FROM p_customers) d GROUP BY period
), cohort_counts AS (
    SELECT period, count(DISTINCT cluster_id) FILTER (cohort = 'server') AS server_clusters,
        count(DISTINCT cluster_id) FILTER (cohort = 'optional') AS optional_clusters
    FROM members GROUP BY ALL
), valid_gauges AS (
    FROM p_gauges WHERE value >= 0 OR measure NOT IN ('clusters_cpu', 'workload_cpu')
), hourly_values AS (
    FROM valid_gauges
    UNION ALL SELECT period, hour_end, cluster_id, 'utilization_' || w.measure[10:],
        w.value / c.value
    FROM valid_gauges w JOIN valid_gauges c USING (period, hour_end, cluster_id)
    WHERE w.measure LIKE 'workload%' AND c.measure = 'clusters_' || w.measure[10:] AND c.value <> 0
), cluster_means AS (
    SELECT period, cohort, cluster_id, measure, count(*) AS hour_count, avg(value) AS mean_value,
        list_reduce(list(value ORDER BY hour_end DESC), lambda m, v: (m + v) / 2) AS halving_mean
    FROM members JOIN hourly_values USING (period, hour_end, cluster_id)
    GROUP BY period, cohort, cluster_id, measure
), versions AS (
    SELECT period, cluster_id, package, max(version) AS version FROM installs GROUP BY ALL
), latest_share AS (
    SELECT period, count(*) AS install_count, count(DISTINCT package) AS package_count,
        count(*) FILTER (version = latest) AS latest_count,
        100 * latest_count / install_count AS latest_version
    FROM (SELECT *, max(version) OVER (PARTITION BY period, package) AS latest FROM versions)
    GROUP BY period
), sizes AS (
    SELECT period, avg(n) AS avg_cluster, count(*) FILTER (n = 1) AS clusters_one,
        count(*) FILTER (n BETWEEN 2 AND 5) AS clusters_twotofour,
        count(*) FILTER (n BETWEEN 6 AND 9) AS clusters_fivetonine,
        count(*) FILTER (n >= 10) AS cluster_moreten
    FROM (SELECT period, cluster_id, count(*) AS n FROM versions GROUP BY ALL) GROUP BY ALL
)"""


def build_fleet_means_sql(mean_column: str) -> str:
    """Return SQL for the fourteen resource KPIs per period, from a ``cluster_means`` column."""
    cohorts = ("server", "optional")
    size_measures = {
        "cpu": "clusters_cpu",
        "node": "clusters_nodes",
        "ram": "clusters_ram",
    }
    resources = ("cpu", "ram")
    kpi_specs = [
        *[
            (f"avg_{r}_{c}_clusters", c, measure)
            for c in cohorts
            for r, measure in size_measures.items()
        ],
        *[
            (f"workload_{r}_{c}_clusters", c, f"workload_{r}")
            for c in cohorts
            for r in resources
        ],
        *[
            (f"{c}_utilization_{r}", c, f"utilization_{r}")
            for r in resources
            for c in cohorts
        ],
    ]
    columns = ", ".join(
        f"avg({mean_column}) FILTER (cohort = '{cohort}' AND measure = '{measure}') AS {kpi_name}"
        for kpi_name, cohort, measure in kpi_specs
    )
    return f"(SELECT period, {columns} FROM cluster_means GROUP BY ALL)"


WITH_WEEKLY = f"""{WITH_HOURLY}, period_hours AS (
    SELECT DISTINCT {WEEK_END} AS period, hour_end FROM points
){PERIOD_INPUT_CTES}{PERIOD_KPI_CTES}"""

_SELECT_BY_WEEK = f"{WITH_WEEKLY} SELECT period AS week_end, * EXCLUDE (period) FROM"

CUSTOMER_COUNTS_SQL = f"{_SELECT_BY_WEEK} customer_counts"
CUSTOMER_PACKAGES_SQL = f"{_SELECT_BY_WEEK} customer_packages"
CLUSTER_RESOURCE_MEANS_SQL = f"{_SELECT_BY_WEEK} cluster_means"
CLUSTER_PACKAGE_VERSIONS_SQL = f"{_SELECT_BY_WEEK} versions"
LATEST_VERSION_SHARE_SQL = f"{_SELECT_BY_WEEK} latest_share"
PACKAGES_PER_CLUSTER_SQL = f"{_SELECT_BY_WEEK} sizes"

FLEET_RESOURCE_MEANS_SQL = f"""{_SELECT_BY_WEEK} (
    FROM (SELECT DISTINCT period FROM p_customers)
    LEFT JOIN {build_fleet_means_sql("mean_value")} USING (period))
"""

COHORT_SIZES_SQL = f"""{WITH_HOURLY}
SELECT {WEEK_END} AS week_end, count(DISTINCT cluster_id) AS external_clusters,
    count(DISTINCT cluster_id) FILTER (in_server) AS server_clusters,
    count(DISTINCT cluster_id) FILTER (in_optional) AS optional_clusters,
    count(DISTINCT cluster_id) FILTER (in_server AND in_optional) AS both_clusters
FROM cohorts GROUP BY ALL
"""

SERVER_VERSION_COUNTS_SQL = f"""{WITH_HOURLY}, kept AS (
    SELECT {WEEK_END} AS week_end, cluster_id, max(version) AS version
    FROM servers SEMI JOIN customers USING (hour_end, cluster_id)
    WHERE NOT retired AND version IS NOT NULL GROUP BY ALL
)
SELECT week_end, version, count(*) AS cluster_count FROM kept GROUP BY ALL
"""

VERSION_DISTRIBUTION_SQL = f"""{WITH_WEEKLY}
SELECT period AS week_end, package, version, count(*) AS cluster_count,
    count(*) / sum(count(*)) OVER (PARTITION BY period, package) AS share,
    coalesce(version = max(version) OVER (PARTITION BY period, package), false) AS is_latest
FROM versions GROUP BY period, package, version
"""
