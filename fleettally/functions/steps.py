"""Bitmask operations on sets of time steps.

An hour has twelve steps, so the steps at which a condition was true fit in one integer, with bit 0
for the earliest step. Per-step comparisons become bitwise operations on hourly rows, which makes
every join and shuffle twelve times smaller than with one row per step.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettally.functions.periods import HOUR, STEP, micros

SLOTS_PER_HOUR = HOUR // STEP


def step_slot(ts: Column | str, step: timedelta = STEP) -> Column:
    """Return the index (0 to 11) of the step containing ``ts`` within its twelve-step block."""
    offset = F.pmod(F.unix_micros(ts) - 1, F.lit(micros(step * SLOTS_PER_HOUR)))
    return F.call_function("div", offset, F.lit(micros(step))).cast("int")


def step_bit(ts: Column | str) -> Column:
    """Return a bitmask with only the bit for the step containing ``ts`` set."""
    return F.call_function("shiftleft", F.lit(1), step_slot(ts))


def has_step(mask: Column | str, slot: Column | str) -> Column:
    """Check whether bit ``slot`` is set in ``mask``. A null mask is treated as zero."""
    return F.bit_get(F.coalesce(mask, F.lit(0)), slot) == 1


def intersect_steps(mask: Column, other: Column) -> Column:
    """Return the steps set in both masks."""
    return mask.bitwiseAND(other)


def subtract_steps(mask: Column, other: Column) -> Column:
    """Return the steps set in ``mask`` but not in ``other``."""
    return mask.bitwiseAND(F.bitwise_not(other))


def union_steps_if(condition: Column, mask: Column) -> Column:
    """Aggregate ``mask`` with bitwise OR over the rows that satisfy ``condition``."""
    return F.bit_or(F.when(condition, mask).otherwise(0))
