"""Entry points for the research tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortforge.plans.derived import read_mart
from cohortforge.plans.governance.privacy import DEFAULT_SALT
from cohortforge.plans.ingest.pathology import get_dated_reports
from cohortforge.plans.research import (
    cohorts,
    course,
    outcomes,
    patterns,
    release,
    timeline,
)
from cohortforge.sources.inputs import read_table, read_tables, read_texts
from cohortforge.sources.warehouse import Warehouse

SCREENING_TABLE = "study.screening"
MEMBERS_TABLE = "study.members"
ATTRITION_TABLE = "study.attrition"

DEFAULT_CRITERIA = cohorts.StudyCriteria()
FOLLOW_UP_END = date(2025, 12, 31)


def patient_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's stage history as validity periods based on note dates.

    The patient dimension tracks when the warehouse recorded a stage (system time); this tracks when the patient had
    it (valid time). Periods are contiguous, and the last is open-ended.
    """
    return course.compute_stage_periods(
        course.get_highest_stage_per_date(_load_dated_extractions(spark, data_dir))
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stage transitions between consecutive note dates and compute their mean duration.

    Returns one row per stage pair. Self-transitions are included, so the shares for each ``from_stage`` sum to 1.
    """
    return course.compute_stage_transitions(
        course.get_highest_stage_per_date(_load_dated_extractions(spark, data_dir))
    )


def time_to_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each patient first progressed beyond their initial stage, and their prior treatments.

    Patients who never progressed are censored at their last note with a valid stage.
    """
    return course.compute_progression(_load_dated_extractions(spark, data_dir))


def treatment_courses(
    spark: SparkSession, data_dir: str, max_gap_days: int = 120
) -> DataFrame:
    """Derive each patient's treatment courses and lines of therapy; a gap over ``max_gap_days`` starts a new course.

    A course lasts as long as dated notes keep listing the treatment. Courses with the same start date form one line.
    """
    return course.treatment_courses(
        _load_dated_extractions(spark, data_dir), max_gap_days
    )


def labs_with_stage_at_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every lab row to its patient's stage as of the collection date.

    Stages documented later are never used, which prevents look-ahead bias. No lab row is dropped or duplicated.
    """
    labs = read_table(spark, data_dir, "raw_lab_results")
    return timeline.join_stage_as_of_collection(
        labs,
        course.get_highest_stage_per_date(_load_dated_extractions(spark, data_dir)),
    )


def labs_before_each_visit(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Summarize the lab results in a lookback window of ``days`` days up to each visit.

    A visit is a day on which a patient has a note. Visits without labs are included.
    """
    return timeline.count_labs_before_visits(
        *read_tables(spark, data_dir, "raw_clinical_notes", "raw_lab_results"), days
    )


def pathology_site_concordance(
    spark: SparkSession, data_dir: str, max_days: int = 90
) -> DataFrame:
    """Check each pathology specimen against the site in its patient's nearest note by date.

    A mismatch suggests an incorrect extraction or a misfiled report. Notes more than ``max_days`` away are ignored.
    """
    reports = get_dated_reports(read_texts(spark, data_dir, "raw_pathology_json"))
    return timeline.compute_site_concordance(
        reports, _load_dated_extractions(spark, data_dir), max_days
    )


def patient_timeline(
    spark: SparkSession, data_dir: str, max_gap_days: int = 60
) -> DataFrame:
    """Aggregate notes, labs and pathology by patient and day; a gap over ``max_gap_days`` starts a new episode.

    Each row counts distinct notes, results and reports, so duplicate deliveries don't inflate the counts.
    """
    notes, labs = read_tables(spark, data_dir, "raw_clinical_notes", "raw_lab_results")
    reports = get_dated_reports(read_texts(spark, data_dir, "raw_pathology_json"))
    return timeline.build_daily_timeline(notes, labs, reports, max_gap_days)


def registry_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incident cases by year, organ, sex and age band for cancer registry reporting.

    A patient counts once per organ, in the year of the first note for that organ. Uncoded sites are excluded.
    """
    return outcomes.count_incident_cases(
        _load_dated_extractions(spark, data_dir),
        *read_tables(spark, data_dir, "site_codes", "demographics"),
    )


def survival_by_stage(
    spark: SparkSession, data_dir: str, until: date = FOLLOW_UP_END
) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve for each initial stage.

    Patients are followed from their first note with a valid stage to death, or are censored at ``until``.
    """
    return outcomes.compute_survival_curves(_load_follow_up(spark, data_dir, until))


def fit_survival_hazards(
    spark: SparkSession, data_dir: str, until: date = FOLLOW_UP_END
) -> DataFrame:
    """Fit a Cox proportional hazards model of mortality on initial stage, age and sex.

    Returns one hazard ratio per term: advanced stage, age in decades, and male sex, each adjusted for the other two.
    """
    return outcomes.estimate_hazard_ratios(_load_follow_up(spark, data_dir, until))


def select_study_cohort(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    criteria: cohorts.StudyCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Screen every patient for a study, write the members and attrition tables, and return the screening results.

    ``excluded_by`` names the first criterion that a patient fails, as required for a study flow diagram. Missing
    data counts as a failure.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    screened = warehouse.replace(
        SCREENING_TABLE, _load_screened_patients(spark, data_dir, criteria)
    )
    warehouse.replace_all(
        {
            MEMBERS_TABLE: screened.filter("included").select("patient_id"),
            ATTRITION_TABLE: cohorts.compute_attrition(screened),
        }
    )
    return screened


def study_attrition(
    spark: SparkSession,
    data_dir: str,
    criteria: cohorts.StudyCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Count the patients remaining after each study criterion, to preview criteria without writing a cohort."""
    return cohorts.compute_attrition(_load_screened_patients(spark, data_dir, criteria))


def export_study_dataset(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    criteria: cohorts.StudyCriteria = DEFAULT_CRITERIA,
    salt: str = DEFAULT_SALT,
) -> DataFrame:
    """Export a study cohort's notes, diagnoses and labs as one linked table without ids or calendar dates.

    ``release.study_records`` contains patient tokens, masked notes, and day offsets from the patient's first
    diagnosis. Notes that still name a registered person are written to ``quarantine.study_notes`` instead, and
    ``audit.study_release`` records the counts for both tables.
    """
    members = (
        _load_screened_patients(spark, data_dir, criteria)
        .filter("included")
        .select("patient_id")
    )
    sources = read_tables(
        spark,
        data_dir,
        "raw_clinical_notes",
        "note_extractions",
        "raw_lab_results",
        "demographics",
    )
    return release.release_study(
        members, *sources, salt, warehouse or Warehouse.scratch(spark)
    )


def match_control_patients(
    spark: SparkSession,
    data_dir: str,
    case_stage: str = "IV",
    per_case: int = 3,
    max_days_apart: int = 1826,
) -> DataFrame:
    """Match each case to the controls of the same sex and clinic who are nearest in age.

    Cases have ``case_stage`` in at least one note; controls have it in none. Controls are matched with replacement.
    """
    tables = read_tables(spark, data_dir, "note_extractions", "demographics")
    return cohorts.match_controls(*tables, case_stage, per_case, max_days_apart)


def biomarker_rates_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each biomarker finding's prevalence at each site with its prevalence in the whole cohort.

    Rates count patients, not notes. A ``lift`` above 1 means the finding is overrepresented at the site.
    """
    return patterns.compute_biomarker_rates(read_mart(spark, data_dir))


def frequent_regimens(
    spark: SparkSession, data_dir: str, min_support: float = 0.01, min_patients: int = 2
) -> DataFrame:
    """Find frequent treatment combinations of any size.

    A patient counts toward a regimen if a single note lists all of its treatments. ``min_support`` is a fraction of
    the patients with any treatment.
    """
    return patterns.find_frequent_regimens(
        read_table(spark, data_dir, "note_extractions"), min_support, min_patients
    )


def _load_dated_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    return course.get_dated_extractions(
        *read_tables(spark, data_dir, "note_extractions", "raw_clinical_notes")
    )


def _load_follow_up(spark: SparkSession, data_dir: str, until: date) -> DataFrame:
    daily_stages = course.get_highest_stage_per_date(
        _load_dated_extractions(spark, data_dir)
    )
    return outcomes.compute_follow_up(
        daily_stages, read_table(spark, data_dir, "demographics"), until
    )


def _load_screened_patients(
    spark: SparkSession, data_dir: str, criteria: cohorts.StudyCriteria
) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "note_extractions", "raw_lab_results", "demographics"
    )
    return cohorts.screen_patients(*tables, criteria)
