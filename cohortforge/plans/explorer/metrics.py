"""Exact explorer metrics. The mart has one row per diagnosis, so a patient may be counted under multiple stages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    grouping_id,
    when,
)

from cohortforge.operators.joins import join_lookup
from cohortforge.operators.latest import top_n_per_key
from cohortforge.operators.rows import literal_rows, filter_not_null
from cohortforge.operators.sequences import number_rows

# Maps each selection name to its stages. None selects every stage in the mart; null stages are always excluded.
Selections = Mapping[str, Sequence[str] | None]


def explode_by_selection(df: DataFrame, selections: Selections) -> DataFrame:
    """Emit each row once per ``selection`` that includes its stage, so one scan covers all selections."""
    stage = col("ajcc_stage")
    matched_names = [
        when(stage.isNotNull() if stages is None else stage.isin(list(stages)), name)
        for name, stages in selections.items()
    ]
    return filter_not_null(
        df.withColumn("selection", explode(array(*matched_names))),
        "selection",
        "ajcc_stage",
    )


def list_stages(mart: DataFrame) -> DataFrame:
    """Return the distinct raw stage values for the stage filter, each with its ``list_position``."""
    stages = filter_not_null(mart, "ajcc_stage").select("ajcc_stage").distinct()
    numbered = number_rows(stages, ["ajcc_stage"], "list_position").rows
    return numbered.withColumn("list_position", col("list_position").cast("int"))


def headline_metrics(mart: DataFrame, selections: Selections) -> DataFrame:
    """Count distinct patients, distinct sites and selected stages for every selection, including empty ones."""
    counts = (
        explode_by_selection(mart, selections)
        .groupBy("selection")
        .agg(
            count_distinct("patient_id").alias("patients"),
            count_distinct("primary_site").alias("primary_sites"),
            count_distinct("ajcc_stage").alias("stages_found"),
        )
    )
    selection_rows = [
        {
            "selection": name,
            "selects_all": stages is None,
            "stages_named": len(set(stages or ())),
        }
        for name, stages in selections.items()
    ]
    stage_count = when(col("selects_all"), col("stages_found")).otherwise(
        col("stages_named")
    )
    report = (
        literal_rows(mart.sparkSession, selection_rows)
        .join(counts, "selection", "left")
        .fillna(0)
    )
    return report.select(
        "selection", "patients", "primary_sites", stage_count.alias("stages_selected")
    )


def patients_by_stage(mart: DataFrame, selections: Selections) -> DataFrame:
    """For each selection and selected stage, count the distinct patients with any diagnosis at that stage."""
    counts = mart.groupBy("ajcc_stage").agg(
        count_distinct("patient_id").alias("patients")
    )
    return explode_by_selection(counts, selections).select(
        "selection", "ajcc_stage", "patients"
    )


def top_treatments(mart: DataFrame, selections: Selections, n: int) -> DataFrame:
    """Return the top ``n`` treatments per selection by mention count. Ties are broken by ascending name, nulls last."""
    mentions = explode_by_selection(mart, selections).select(
        "selection", explode("treatments").alias("treatment")
    )
    totals = mentions.groupBy("selection", "treatment").agg(
        count("*").alias("mentions")
    )
    ranked = top_n_per_key(
        totals,
        ["selection"],
        [desc("mentions"), asc_nulls_last("treatment")],
        n,
        "place",
    )
    return ranked.select("selection", "place", "treatment", "mentions")


def fill_rates(mart: DataFrame) -> DataFrame:
    """Return a single row with the non-null percentages of site and stage across the whole mart."""

    def compute_fill_pct(column: str) -> Column:
        # Use integer arithmetic to guarantee half-up rounding.
        tenths = expr(
            f"(2000 * count({column}) + count(*)) div nullif(2 * count(*), 0)"
        )
        return tenths / 10

    return mart.agg(
        count("*").alias("mart_rows"),
        compute_fill_pct("primary_site").alias("site_fill_pct"),
        compute_fill_pct("ajcc_stage").alias("stage_fill_pct"),
    )


def build_count_cube(mart: DataFrame, demographics: DataFrame) -> DataFrame:
    """Count patients and mart rows for every combination of site code, stage and sex, including all subtotals.

    ``rolled_up`` is the grouping ID bitmask of the aggregated dimensions (site code = 4, stage = 2, sex = 1),
    which distinguishes subtotal rows from actual null values.
    """
    diagnosis_counts = mart.groupBy(
        "patient_id", "primary_site_code", "ajcc_stage"
    ).count()
    dimensions = ["primary_site_code", "ajcc_stage", "sex"]
    return (
        join_lookup(
            diagnosis_counts, demographics.select("patient_id", "sex"), ["patient_id"]
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count_distinct("patient_id").alias("patients"),
            F.sum("count").alias("mart_rows"),
        )
        .select("rolled_up", *dimensions, "patients", "mart_rows")
    )
