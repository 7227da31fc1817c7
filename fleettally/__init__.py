"""Package-adoption analytics for a fleet of clusters, computed on Spark from raw telemetry."""

__version__ = "0.1.0"
