"""Approximate patient counts from precomputed sketches.

Distinct counts are not additive, but HyperLogLog sketches can be merged. One sketch per site and stage is enough
to estimate any selection without scanning the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    trim,
    when,
    xxhash64,
)

from cohortforge.plans.explorer.metrics import Selections, explode_by_selection

# 2 ** 14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def build_patient_sketches(extractions: DataFrame) -> DataFrame:
    """Compute the exact ``extractions`` count and a HyperLogLog ``sketch`` of patient IDs per site and stage."""
    return extractions.groupBy(
        lower(trim("primary_site")).alias("site_text"), "ajcc_stage"
    ).agg(
        count("*").alias("extractions"),
        hll_sketch_agg(xxhash64("patient_id"), _REGISTER_BITS).alias("sketch"),
    )


def estimate_patients(sketches: DataFrame, selections: Selections) -> DataFrame:
    """Estimate distinct patients per selection and site, with an ``all_sites`` total row for each selection."""
    return (
        explode_by_selection(sketches, selections)
        .withColumn("all_sites", explode(lit([False, True])))
        .groupBy(
            "selection",
            "all_sites",
            when(~col("all_sites"), col("site_text")).alias("site_text"),
        )
        .agg(
            F.sum("extractions").alias("extractions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
        )
    )
