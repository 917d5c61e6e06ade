"""Entry points for the cohort explorer queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortforge.functions.stages import ADVANCED_STAGES, EARLY_STAGES
from cohortforge.operators.rows import filter_not_null
from cohortforge.plans.derived import read_mart
from cohortforge.plans.explorer import metrics, sketches
from cohortforge.plans.explorer.metrics import Selections
from cohortforge.sources.inputs import read_table
from cohortforge.sources.warehouse import Warehouse

COUNT_CUBE = "marts.explorer_count_cube"
PATIENT_SKETCHES = "marts.explorer_patient_sketches"

CHART_SELECTIONS: Selections = {"all": None, "advanced": ADVANCED_STAGES}
HEADLINE_SELECTIONS: Selections = {**CHART_SELECTIONS, "none": ()}
ESTIMATE_SELECTIONS: Selections = {**CHART_SELECTIONS, "early": EARLY_STAGES}


def explorer_stage_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stage filter's options in sorted order.

    Invalid spellings are included, since their rows could otherwise never be selected.
    """
    return metrics.list_stages(read_mart(spark, data_dir, coded=False))


def explorer_headline(
    spark: SparkSession, data_dir: str, selections: Selections = HEADLINE_SELECTIONS
) -> DataFrame:
    """Count the patients, primary sites and stages in each stage selection.

    Returns one row per selection, with zero counts for empty selections.
    """
    return metrics.headline_metrics(read_mart(spark, data_dir, coded=False), selections)


def explorer_patients_by_stage(
    spark: SparkSession, data_dir: str, selections: Selections = CHART_SELECTIONS
) -> DataFrame:
    """Count the patients who have ever had each selected stage.

    A restaged patient is counted under each of their stages, so the counts may add up to more than the headline
    patient count.
    """
    return metrics.patients_by_stage(
        read_mart(spark, data_dir, coded=False), selections
    )


def explorer_top_treatments(
    spark: SparkSession,
    data_dir: str,
    selections: Selections = CHART_SELECTIONS,
    top: int = 15,
) -> DataFrame:
    """Rank the most frequent treatments in each stage selection.

    Each element of a mart row's ``treatments`` array counts as one mention, and names are matched exactly.
    """
    return metrics.top_treatments(read_mart(spark, data_dir), selections, top)


def explorer_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the primary site and stage fill rates for the whole mart.

    No stage selection is applied, since it would exclude rows with a null stage. The rates are null for an empty
    mart.
    """
    return metrics.fill_rates(read_mart(spark, data_dir))


def explorer_count_cube(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write exact patient counts for every combination of site code, stage and sex, with subtotals.

    Distinct counts are not additive, so every aggregation level is precomputed in ``marts.explorer_count_cube``.
    """
    cube = metrics.build_count_cube(
        read_mart(spark, data_dir), read_table(spark, data_dir, "demographics")
    )
    return (warehouse or Warehouse.scratch(spark)).replace(COUNT_CUBE, cube)


def approx_cohort_patients(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    selections: Selections = ESTIMATE_SELECTIONS,
    reuse: bool = False,
) -> DataFrame:
    """Write a patient sketch per site and stage, then use the sketches to estimate each selection's patient count.

    If ``reuse`` is set, use the sketches from a previous run without reading the extractions.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not reuse:
        extractions = filter_not_null(
            read_table(spark, data_dir, "note_extractions"), "patient_id"
        )
        warehouse.replace(
            PATIENT_SKETCHES, sketches.build_patient_sketches(extractions)
        )
    return sketches.estimate_patients(warehouse.read(PATIENT_SKETCHES), selections)
