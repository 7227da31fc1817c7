"""Build reports from the telemetry store's saved JSON responses instead of raw samples.

A report run queries each shard for ten measures per hour. It retries the query over the whole hour
(``range``) and finally falls back to a single instant (``point``). All attempts for one shard, run,
hour and measure form a *slot*, and one response is selected for each slot.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettally.functions.labels import blank_to_null
from fleettally.functions.numbers import (
    finite_or_null,
    parse_decimal,
    parse_sample_value,
)
from fleettally.functions.periods import HOUR, shift_timestamp
from fleettally.plans.figures import TimeMean, arithmetic_mean
from fleettally.plans.presence import CLUSTER_HOUR_KEYS
from fleettally.plans.report import PERIOD_COLUMN, build_report_rows
from fleettally.telemetry import GAUGES

BODY_SCHEMA = (
    "array<struct<metric: struct<_id: string, email_domain: string, name: string, "
    "version: string>, value: array<string>>>"
)
SLOT_KEYS = ("shard_id", "report_end", "hour_back", "measure")

# Query kinds in order of preference.
SOURCES = ("range", "point")

# Most hours have no retirements, so an empty response is a valid result for these measures.
_OPTIONAL_MEASURES = ("server_retired", "retired_operators")

MEASURES = (
    "email_clusters",
    "server_operators",
    "csv_operators",
    *_OPTIONAL_MEASURES,
    *GAUGES,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Epoch seconds for the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def with_parsed_elements(responses: DataFrame) -> DataFrame:
    """Add the parsed body as ``elements``; null unless it is one complete JSON array of objects."""
    # Spark's parser ignores text after the first value and reads a single object as an array.
    # Wrapped in an envelope, the body must be a complete array for the trailing checksum to parse.
    # A body can't forge the checksum, which is its own hash, and the key count catches injected
    # fields.
    checksum = F.xxhash64("body")
    envelope = F.concat(
        F.lit('{"body":'), F.col("body"), F.lit(',"seal":'), checksum, F.lit("}")
    )
    parsed = F.from_json(
        envelope, f"body {BODY_SCHEMA}, seal bigint", _STRICT_JSON_OPTIONS
    )
    is_well_formed = (
        (F.col("parsed.seal") == checksum)
        & (F.size(F.json_object_keys(envelope)) == 2)
        & ~F.exists("parsed.body", lambda element: element.isNull())
    )
    return (
        responses.withColumn("parsed", parsed)
        .withColumn("elements", F.when(is_well_formed, F.col("parsed.body")))
        .drop("parsed")
    )


def decode_bodies(responses: DataFrame) -> DataFrame:
    """Explode ``body`` into one typed row per element, numbered by ``element_no``.

    A body without elements yields one row with a null ``element_no``. Its ``defect`` column gives
    the reason, or is null if the body is just an empty array.
    """
    defect = F.when(F.col("body").isNull(), "no_body").when(
        F.col("elements").isNull(), "malformed"
    )
    return _explode_typed_rows(
        with_parsed_elements(responses).withColumn("defect", defect).drop("body")
    )


def _explode_typed_rows(parsed: DataFrame) -> DataFrame:
    seconds = parse_decimal(F.get("element.value", 0))
    millis = F.round(
        F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds) * 1000
    ).cast("long")
    passthrough_cols = parsed.drop("elements").columns
    exploded = parsed.select(
        *passthrough_cols, F.posexplode_outer("elements").alias("position", "element")
    )
    return exploded.select(
        *passthrough_cols,
        (F.col("position") + 1).alias("element_no"),
        blank_to_null(F.col("element.metric._id")).alias("cluster_id"),
        *[
            blank_to_null(F.col(f"element.metric.{key}")).alias(key)
            for key in ("email_domain", "name", "version")
        ],
        F.timestamp_millis(millis).alias("eval_ts"),
        parse_sample_value(F.get("element.value", 1)).alias("value"),
    )


def summarize_attempts(responses: DataFrame) -> DataFrame:
    """Return each response's metadata and ``series_count``, which is null for a malformed body."""
    series_count = F.array_size("elements").cast("long")
    return with_parsed_elements(responses).select(
        *SLOT_KEYS,
        "response_id",
        "query_kind",
        "attempt",
        series_count.alias("series_count"),
    )


def resolve_slots(attempts: DataFrame) -> DataFrame:
    """Select each slot's first usable range response, falling back to its first usable point one.

    The selection applies to the whole hour. If neither exists, ``source`` is ``missing``.
    """
    series_count = F.col("series_count")
    is_usable = (series_count > 0) | (
        (series_count == 0) & F.col("measure").isin(*_OPTIONAL_MEASURES)
    )
    source_rank = F.array_position(F.lit(list(SOURCES)), F.col("query_kind"))
    candidate = F.struct(
        source_rank, "attempt", "response_id", "query_kind", "series_count"
    )
    return (
        attempts.distinct()
        .groupBy(*SLOT_KEYS)
        .agg(
            F.min(F.when(is_usable & (source_rank > 0), candidate)).alias("pick"),
            F.count("*").alias("tries"),
        )
        .select(
            *SLOT_KEYS,
            F.coalesce("pick.query_kind", F.lit("missing")).alias("source"),
            "pick.response_id",
            "pick.series_count",
            "tries",
        )
    )


def compute_slot_coverage(slots: DataFrame) -> DataFrame:
    """Count slots by source, attempts and selected series for each run and measure."""
    return slots.groupBy("report_end", "measure").agg(
        *[
            F.count_if(F.col("source") == source).alias(f"{source}_slots")
            for source in (*SOURCES, "missing")
        ],
        F.sum("tries").alias("tries"),
        F.coalesce(F.sum("series_count"), F.lit(0)).alias("series_count"),
    )


def extract_selected_measures(responses: DataFrame, slots: DataFrame) -> DataFrame:
    """Extract every run's hourly measures from the responses selected in ``slots``.

    Hours without a usable range response are filled from their snapshot, as recorded in ``source``.
    Only well-formed responses are ever selected, so they aren't validated again.
    """
    selected_responses = (
        responses.join(slots.select("response_id").dropna(), "response_id", "left_semi")
        .dropDuplicates(["response_id"])
        .select(
            "report_end",
            shift_timestamp("report_end", HOUR, -F.col("hour_back")).alias("hour_end"),
            "shard_id",
            "measure",
            F.col("query_kind").alias("source"),
            F.from_json("body", BODY_SCHEMA, _STRICT_JSON_OPTIONS).alias("elements"),
        )
    )
    series = _explode_typed_rows(selected_responses).filter(
        F.col("cluster_id").isNotNull()
    )
    return series.drop("element_no", "eval_ts")


def build_reports_from_responses(
    responses: DataFrame, slots: DataFrame, time_mean: TimeMean = arithmetic_mean
) -> DataFrame:
    """Build a report row for every run from the responses selected in ``slots``."""
    runs = slots.select(F.col("report_end").alias(PERIOD_COLUMN))
    reports = build_report_rows(
        build_facts_by_run(extract_selected_measures(responses, slots)), runs, time_mean
    )
    return reports.withColumnRenamed(PERIOD_COLUMN, "report_end")


def build_facts_by_run(series: DataFrame) -> DataFrame:
    """Convert ``extract_selected_measures`` output to hourly facts, using the run as the period.

    The store has already filtered domains and names, so the measure determines whether a name is a
    server, and a retirement applies to both server and optional names. A cluster's gauges are
    summed across its shards.
    """
    measure = F.col("measure")
    value = finite_or_null(F.col("value"))
    server_flags = (
        F.when(measure == "server_operators", F.lit([True]))
        .when(measure == "csv_operators", F.lit([False]))
        .when(measure == "retired_operators", F.lit([True, False]))
    )
    has_name = F.col("is_server").isNotNull()
    mask_conditions = {
        "subscribed": measure == "email_clusters",
        "installed": has_name & (measure != "retired_operators"),
        "retired": measure == "retired_operators",
    }
    return (
        series.withColumn(
            "is_server",
            F.explode_outer(F.when(F.col("name").isNotNull(), server_flags)),
        )
        .groupBy(
            F.col("report_end").alias(PERIOD_COLUMN),
            *CLUSTER_HOUR_KEYS,
            F.when(mask_conditions["subscribed"], F.col("email_domain")).alias(
                "email_domain"
            ),
            F.when(has_name, F.col("name")).alias("name"),
            "is_server",
        )
        .agg(
            *[
                F.max(condition.cast("int")).alias(mask)
                for mask, condition in mask_conditions.items()
            ],
            *[F.sum(F.when(measure == gauge, value)).alias(gauge) for gauge in GAUGES],
        )
    )
