"""Cancer stages accepted by the warehouse, and their ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, nullif, try_element_at

# The accepted AJCC stages, in ascending order.
STAGES = ("I", "II", "IIA", "IIB", "III", "IIIA", "IIIB", "IV")
EARLY_STAGES = ("I", "II", "IIA", "IIB")
ADVANCED_STAGES = ("III", "IIIA", "IIIB", "IV")


def stage_rank(stage: Column) -> Column:
    """Return the 1-based rank of ``stage`` in ``STAGES``, or null if it is not an accepted stage."""
    return nullif(array_position(lit(list(STAGES)), stage).cast("int"), lit(0))


def stage_of_rank(rank: Column) -> Column:
    """Return the stage with the given ``rank``; the inverse of :func:`stage_rank`."""
    return try_element_at(lit(list(STAGES)), rank)
