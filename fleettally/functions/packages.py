"""Column expressions for parsing ``<package>.<version>`` names and sorting versions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettally.telemetry import SERVER_PREFIX


def is_server_name(name: str = "name") -> Column:
    """Check whether the name refers to the package server. Never returns null."""
    return F.col(name).isNotNull() & F.col(name).startswith(SERVER_PREFIX)


def is_optional_name(name: str = "name") -> Column:
    """Check whether the name is non-null and refers to a non-server package. Never returns null."""
    return F.col(name).isNotNull() & ~F.col(name).startswith(SERVER_PREFIX)


def package_name(name: str = "name") -> Column:
    """Extract the text before the first dot, or the whole name if there is no dot."""
    return F.substring_index(name, ".", 1)


def package_version(name: str = "name") -> Column:
    """Extract the text after the first dot, or null if there is no dot."""
    dot_position = F.instr(name, ".")
    return F.when(dot_position > 0, F.substr(name, dot_position + 1))


def version_sort_key(version: str) -> Column:
    """Build a natural sort key for versions, so that ``v0.10.0`` sorts after ``v0.9.0``.

    Numeric components are compared as integers from left to right. If one sequence is a prefix of
    the other it sorts first, and the version string breaks remaining ties. Each component is
    compared by length and then by digits, which avoids integer overflow. The key's ``version``
    field holds the original string.
    """
    components = F.regexp_extract_all(version, F.lit("0*([0-9]+)"), 1)
    numbers = F.transform(components, lambda digits: F.struct(F.length(digits), digits))
    return F.struct(numbers.alias("numbers"), F.col(version).alias("version"))
