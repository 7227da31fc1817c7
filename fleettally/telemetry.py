"""Fleet telemetry constants: metric names and well-known label values."""

from typing import NamedTuple

# Metric names as reported by the clusters.
SUBSCRIPTION = "subscription_labels"
INSTALL_SUCCEEDED = "csv_succeeded"
INSTALL_ABNORMAL = "csv_abnormal"
CPU_USAGE = "cluster:cpu_usage_cores:sum"
CPU_CAPACITY = "cluster:capacity_cpu_cores:sum"
NODE_COUNT = "cluster:node_instance_type_count:sum"
MEMORY_USAGE = "cluster:memory_usage_bytes:sum"
WORKLOAD_CPU_USAGE = "workload:cpu_usage_cores:sum"
WORKLOAD_MEMORY_USAGE = "workload:memory_usage_bytes:sum"
KNOWN_METRICS = (
    SUBSCRIPTION,
    INSTALL_SUCCEEDED,
    INSTALL_ABNORMAL,
    CPU_USAGE,
    CPU_CAPACITY,
    NODE_COUNT,
    MEMORY_USAGE,
    WORKLOAD_CPU_USAGE,
    WORKLOAD_MEMORY_USAGE,
)

# The label that holds the cluster ID.
CLUSTER_LABEL = "_id"

# Names with this prefix belong to the package server, which installs all other packages.
SERVER_PREFIX = "packageserver"

# Reasons that mark a package name as retired. Any other reason indicates a fault.
RETIRING_REASONS = ("Replaced", "BeingReplaced")

# Regex for the email domains of the vendor's internal clusters. It must match the whole domain.
INTERNAL_DOMAINS_PATTERN = r"vendor\.example|(.*\.|^)parent\.example"

GIB = 2**30


class Gauge(NamedTuple):
    """A numeric metric and the divisor that converts its values to the reported unit."""

    metric: str
    unit: int = 1


# The five hourly resource measures.
GAUGES = {
    "clusters_cpu": Gauge(CPU_USAGE),
    "clusters_nodes": Gauge(NODE_COUNT),
    "clusters_ram": Gauge(MEMORY_USAGE, GIB),
    "workload_cpu": Gauge(WORKLOAD_CPU_USAGE),
    "workload_ram": Gauge(WORKLOAD_MEMORY_USAGE, GIB),
}

# Gauges used to compare clusters with and without a package server.
SIZE_GAUGES = {
    "capacity_cpu": Gauge(CPU_CAPACITY),
    "nodes": Gauge(NODE_COUNT),
    "ram": Gauge(MEMORY_USAGE, GIB),
}
