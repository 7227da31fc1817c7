"""Accessors and matchers for the ``labels`` map. Empty and null labels are treated as missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LABEL_ENTRIES_TYPE = "array<struct<key: string, value: string>>"

# Few series have more labels than this.
_TYPICAL_LABEL_COUNT = 10


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def label(key: str) -> Column:
    """Return the value of a label, or null if it is missing."""
    return blank_to_null(F.col("labels")[key])


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` fully matches ``text``.

    Null is treated as an empty string, and ``.`` matches newlines.
    """
    return F.coalesce(text, F.lit("")).rlike(rf"(?s)\A(?:{pattern})\z")


def label_matches(key: str, pattern: str) -> Column:
    """Check whether ``pattern`` fully matches the label value."""
    return is_full_match(F.col("labels")[key], pattern)


def label_not_matches(key: str, pattern: str) -> Column:
    """Check whether ``pattern`` does not fully match the label value."""
    return ~label_matches(key, pattern)


def label_equals(key: str, text: str) -> Column:
    """Check whether the label equals ``text``. A missing label equals the empty string."""
    return F.coalesce(F.col("labels")[key], F.lit("")) == text


def sorted_labels(labels: Column) -> Column:
    """Return the non-empty labels as ``(key, value)`` structs sorted by key."""
    # This runs for every sample, and a lambda would disable codegen for the whole projection.
    # Instead, the few maps with blank values use array_except to remove each key's empty entry
    # and null entry (the nulls come from arrays_zip padding).
    keys = F.map_keys(labels)
    entries = F.map_entries(labels)
    blanks = F.arrays_zip(
        F.concat(keys, keys), F.array_repeat(F.lit(""), F.size(labels))
    )
    all_present = ~F.array_contains(F.map_values(labels), "")
    return F.sort_array(
        F.when(all_present, entries).otherwise(
            F.array_except(entries, blanks.cast(_LABEL_ENTRIES_TYPE))
        )
    )


def label_set(entries: str) -> Column:
    """Serialize a ``sorted_labels`` column as comma-separated ``key=value`` pairs."""
    # Unrolling the first pairs is three times as fast as a lambda, which handles only the overflow.
    unrolled_pairs = [
        f"get({entries}, {position}).key || '=' || get({entries}, {position}).value"
        for position in range(_TYPICAL_LABEL_COUNT)
    ]
    overflow_entries = f"slice({entries}, {_TYPICAL_LABEL_COUNT + 1}, size({entries}))"
    overflow_pairs = (
        f"transform({overflow_entries}, entry -> entry.key || '=' || entry.value)"
    )
    pairs = [
        *unrolled_pairs,
        f"if(size({entries}) > {_TYPICAL_LABEL_COUNT}, {overflow_pairs}, null)",
    ]
    return F.expr(f"concat_ws(',', {', '.join(pairs)})")
