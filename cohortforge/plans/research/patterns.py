"""Co-occurrence analysis across patients: biomarker rates by site and frequent treatment combinations."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    isnull,
    lit,
    size,
)

from cohortforge.functions.text import to_folded_set
from cohortforge.operators.itemsets import frequent_itemsets
from cohortforge.operators.joins import join_lookup
from cohortforge.operators.rows import filter_not_null
from cohortforge.session import checkpoint, materialize_with_metric


def compute_biomarker_rates(mart: DataFrame) -> DataFrame:
    """Compute each biomarker's patient prevalence per site code, and its ``lift`` over the rate across all sites."""
    site_col = "primary_site_code"
    biomarker_col = "biomarker"
    # As in a cube, null means "all values" in either column, so one aggregation also produces the totals.
    total_marker = array(lit(None).cast("string"))
    counts = (
        filter_not_null(mart, site_col)
        .withColumn(
            biomarker_col,
            explode(
                concat(total_marker, coalesce(to_folded_set("biomarkers"), array()))
            ),
        )
        .withColumn(site_col, explode(concat(total_marker, array(site_col))))
        .groupBy(site_col, biomarker_col)
        .agg(count_distinct("patient_id").alias("patients"))
    )
    counts, total_patients = materialize_with_metric(counts, F.max("patients"))
    site_totals = counts.filter(isnull(biomarker_col)).select(
        site_col, col("patients").alias("site_patients")
    )
    overall_rates = counts.filter(isnull(site_col)).select(
        biomarker_col, (col("patients") / lit(total_patients)).alias("overall")
    )
    rate = col("patients") / col("site_patients")
    return join_lookup(
        join_lookup(counts, site_totals, [site_col], "inner"),
        overall_rates,
        [biomarker_col],
        "inner",
    ).select(
        site_col,
        biomarker_col,
        "patients",
        "site_patients",
        rate.alias("site_rate"),
        (rate / col("overall")).alias("lift"),
    )


def find_frequent_regimens(
    extractions: DataFrame, min_support: float, min_patients: int
) -> DataFrame:
    """Find frequent itemsets of treatments listed in the same note, with support measured over treated patients."""
    treatment_sets = filter_not_null(extractions, "patient_id").select(
        col("patient_id").alias("owner"), to_folded_set("treatments").alias("items")
    )
    baskets = checkpoint(treatment_sets.filter(size("items") > 0).distinct())
    n_treated = baskets.select("owner").distinct().count()
    min_count = max(min_patients, math.ceil(Fraction(str(min_support)) * n_treated))
    return frequent_itemsets(baskets, min_count).select(
        col("itemset").alias("regimen"),
        size("itemset").alias("regimen_size"),
        col("owners").alias("patients"),
        (col("owners") / n_treated).alias("support"),
    )
