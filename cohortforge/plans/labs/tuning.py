"""Lookup queries on the lab table, and profiling to choose a physical layout for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from cohortforge.operators.rows import filter_not_null

CLUSTERED_TABLE = "staging.lab_results_clustered"

# Standard error of distinct counts: 0.8%. Error of the top count: at most 0.2% of the rows.
_HLL_LG_CONFIG_K = 14
_MAX_ITEMS_TRACKED = 1000


def count_labs_per_patient(labs: DataFrame, patients: DataFrame) -> DataFrame:
    """Count ``labs`` per patient, restricted to ``patients`` and sorted by descending count."""
    counts = (
        filter_not_null(labs, "patient_id")
        .groupBy("patient_id")
        .agg(count("*").alias("lab_count"))
    )
    matched = counts.join(
        patients.select("patient_id").distinct(), "patient_id", "left_semi"
    )
    return matched.orderBy(desc("lab_count"))


def profile_candidate_keys(labs: DataFrame, demographics: DataFrame) -> DataFrame:
    """Profile the cardinality and skew of the candidate clustering keys.

    A good key has enough distinct values to allow file skipping, but not so many that every load touches every
    file. Lab columns are profiled with sketches in one scan; clinics are counted by joining to ``demographics``.
    """
    column_profiles = array(
        *map(_approx_column_profile, ("test_name", "patient_id", "result_id"))
    )
    lab_profiles = labs.agg(column_profiles.alias("profiles")).select(
        inline("profiles")
    )
    per_patient = (
        labs.groupBy("patient_id").count().join(demographics, "patient_id", "left")
    )
    has_clinic = col("clinic_id").isNotNull()
    clinic_profile = (
        per_patient.groupBy("clinic_id")
        .agg(F.sum("count").alias("rows"))
        .agg(
            lit("clinic_id").alias("candidate"),
            F.sum("rows").alias("total_rows"),
            F.sum(when(~has_clinic, col("rows"))).alias("null_rows"),
            count("clinic_id").alias("distinct_values"),
            F.max(when(has_clinic, col("rows"))).alias("top_rows"),
        )
    )
    profiles = lab_profiles.unionByName(clinic_profile)
    return (
        profiles.withColumn("top_share", try_divide("top_rows", "total_rows"))
        .drop("top_rows")
        .fillna(0)
    )


def _approx_column_profile(column: str) -> Column:
    # Request the top two items, since the most frequent one may be null.
    top_k = F.filter(
        expr(f"approx_top_k({column}, 2, {_MAX_ITEMS_TRACKED})"),
        lambda x: x["item"].isNotNull(),
    )
    return struct(
        lit(column).alias("candidate"),
        count("*").alias("total_rows"),
        count_if(isnull(column)).alias("null_rows"),
        hll_sketch_estimate(hll_sketch_agg(column, _HLL_LG_CONFIG_K)).alias(
            "distinct_values"
        ),
        get(top_k, 0)["count"].alias("top_rows"),
    )
