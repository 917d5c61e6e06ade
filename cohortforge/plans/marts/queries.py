"""Entry points for the mart jobs.

Jobs that accept ``seed_file`` load the crosswalk from that CSV file if given, otherwise from the data directory.
With ``strict``, a failed data test raises :class:`~cohortforge.plans.marts.build.DataTestError`.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from cohortforge.operators.rows import filter_not_null
from cohortforge.plans import DEFAULT_RUN_TIME
from cohortforge.plans.derived import read_diagnoses, read_mart, read_staged_labs
from cohortforge.plans.extraction import models, replies
from cohortforge.plans.governance import gates, privacy
from cohortforge.plans.marts import build, facts, patients, publishing
from cohortforge.session import run_concurrently
from cohortforge.sources.inputs import (
    has_external_parquet,
    read_crosswalk,
    read_table,
    read_texts,
)
from cohortforge.sources.warehouse import Warehouse


def build_fct_diagnoses(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    seed_file: str | None = None,
) -> DataFrame:
    """Build the diagnosis fact table: every abstracted note with the topography code of its site.

    Sites are matched to crosswalk labels case-insensitively. An unmatched site gets a null code, and a duplicate
    label produces duplicate rows in ``marts.fct_diagnoses``.
    """
    extractions = read_table(spark, data_dir, "note_extractions")
    crosswalk = read_crosswalk(spark, data_dir, seed_file)
    return build.build_diagnoses(
        extractions, crosswalk, warehouse or Warehouse.scratch(spark)
    )


def snapshot_dim_patient(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge all new extraction runs into the SCD Type 2 patient dimension and return every version.

    A change in site, stage or TNM closes the patient's current version in ``marts.dim_patient`` and inserts a new
    one, so the dimension can be queried as of any run. Unchanged patients get no new version.
    """
    extractions = read_table(spark, data_dir, "note_extractions")
    return patients.snapshot(
        extractions, warehouse or Warehouse.scratch(spark)
    ).versions()


def current_patient_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table of each patient's current site and stage, with the source note.

    There is exactly one row per patient, taken from their highest note id, so joins to it never fan out.
    """
    return patients.get_current_patients(
        read_table(spark, data_dir, "note_extractions")
    ).drop("extracted_at")


def cohort_as_of_each_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per stage as of each run, so that historical counts can be reproduced.

    Returns one row per run and stage, including the number of patients who were new or restaged in that run.
    """
    return patients.compute_cohort_by_run(
        read_table(spark, data_dir, "note_extractions")
    )


def build_fct_encounter(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the encounter fact table: every abstracted note, joined to its patient's current version.

    The patient dimension is updated first, so ``marts.fct_encounter`` never references a closed
    version.
    """
    extractions = read_table(spark, data_dir, "note_extractions")
    return build.build_encounters(extractions, warehouse or Warehouse.scratch(spark))


def build_cohort_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    seed_file: str | None = None,
) -> DataFrame:
    """Build the cohort mart: every current patient with each of their coded diagnoses.

    ``marts.cohort_data_mart`` is the single denormalized table that the explorer reads. The diagnosis fact table
    and the patient dimension are built first.
    """
    extractions = read_table(spark, data_dir, "note_extractions")
    crosswalk = read_crosswalk(spark, data_dir, seed_file)
    return build.build_mart(
        extractions, crosswalk, warehouse or Warehouse.scratch(spark)
    )


def cohort_mart_with_lab_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a variant of the cohort mart that includes each patient's count of staged lab results.

    The count tells researchers who has enough lab work for a study. It is 0 for patients with no results.
    """
    mart = filter_not_null(read_diagnoses(spark, data_dir), "patient_id").select(
        "patient_id", "diagnosis_id", "primary_site_code", "ajcc_stage"
    )
    mart_with_labs = facts.with_lab_counts(mart, read_staged_labs(spark, data_dir))
    return (warehouse or Warehouse.scratch(spark)).replace(
        build.COHORT_MART_WITH_LABS_TABLE, mart_with_labs
    )


def check_cohort_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the five data tests on the diagnosis fact table and the cohort mart, and return each result.

    Diagnosis ids must be non-null and unique, patient ids non-null in both tables, and stages among the accepted
    values. All tests run even if one fails; failures are logged, and with ``strict`` they then fail the job.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    test_results = build.run_data_tests(
        read_diagnoses(spark, data_dir), read_mart(spark, data_dir), warehouse
    )
    if strict:
        test_results.raise_on_failure()
    return test_results.report


def publish_marts_for_sql(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    seed_file: str | None = None,
    sql_schema: str = "marts",
) -> DataFrame:
    """Rebuild the marts, publish them as SQL views, and return a column catalog of the views.

    The views ``fct_diagnoses``, ``fct_encounter``, ``cohort_data_mart``, ``dim_patient_snapshot`` and
    ``dim_patient`` keep their names across rebuilds and never expose a superseded table version.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    extractions = read_table(spark, data_dir, "note_extractions")
    build.rebuild_all(
        extractions, read_crosswalk(spark, data_dir, seed_file), warehouse
    )
    return publishing.build_column_catalog(
        spark, sql_schema, publishing.publish_marts(warehouse, sql_schema)
    )


def run_notes_to_cohort_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
    seed_file: str | None = None,
    strict: bool = False,
    model: models.LanguageModel | None = None,
    salt: str | None = None,
    gated: bool = False,
    sql_schema: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from raw notes to the tested cohort mart, and return the mart.

    The steps are: de-identify the notes if ``salt`` is set; run extraction with ``model``, or from the recorded
    replies if there is none; quarantine invalid extractions if ``gated``; build and test the marts; and publish
    them to ``sql_schema`` if it is set.

    If the data directory has earlier extractions, the patient dimension is backfilled from them first, and
    ``run_time`` defaults to one day after their latest run. A de-identified run skips the backfill and stores
    tokens as patient ids, so it needs a separate warehouse.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    notes, lineage_cols, backfill_tasks = (
        read_texts(spark, data_dir, "raw_clinical_notes"),
        [],
        [],
    )
    if salt is not None:
        masked_notes = privacy.mask_notes(
            notes, read_table(spark, data_dir, "demographics"), salt
        )
        notes = masked_notes.withColumnsRenamed(
            {"patient_token": "patient_id", "masked_text": "note_text"}
        )
        notes, lineage_cols = notes.withColumn(
            "prompt_sha256", sha2(models.prompt_for(), 256)
        ), ["prompt_sha256"]
    elif has_external_parquet(spark, data_dir, "note_extractions"):
        prior_extractions = read_table(spark, data_dir, "note_extractions")
        if last_run := patients.latest_run(prior_extractions):
            backfill_tasks.append(
                partial(patients.snapshot, prior_extractions, warehouse, last_run)
            )
            run_time = run_time or last_run + timedelta(days=1)
    run_time = run_time or DEFAULT_RUN_TIME

    def run_extraction() -> DataFrame:
        if model:
            note_replies = models.with_replies(
                notes, {"reply_text": models.ABSTRACTION_PROMPT}, model, warehouse
            )
        else:
            note_replies = replies.with_recorded_replies(
                notes, read_table(spark, data_dir, "model_replies")
            )
        new_extractions = warehouse.replace(
            replies.EXTRACTIONS,
            replies.to_extractions(note_replies, run_time, lineage_cols),
        )
        return (
            gates.validate_extractions(new_extractions, warehouse).passed
            if gated
            else new_extractions
        )

    extractions, *_ = run_concurrently(spark, run_extraction, *backfill_tasks)
    test_results = build.rebuild_all(
        extractions,
        read_crosswalk(spark, data_dir, seed_file),
        warehouse,
        run_time,
        lineage_cols,
    )
    if strict:
        test_results.raise_on_failure()
    if sql_schema:
        publishing.publish_marts(warehouse, sql_schema)
    return warehouse.read(build.COHORT_MART_TABLE)


def run_model_to_cohort_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
    seed_file: str | None = None,
    strict: bool = False,
    model: models.LanguageModel | None = None,
    salt: str | None = None,
    gated: bool = False,
    sql_schema: str | None = None,
) -> DataFrame:
    """Send every note to a language model, rebuild and test the marts from its replies, and return the mart.

    Wraps :func:`run_notes_to_cohort_mart`, defaulting ``model`` to the one configured in the session settings.
    Notes with a cached reply from that model aren't sent again.
    """
    model = model or models.LanguageModel.from_settings(spark)
    return run_notes_to_cohort_mart(
        spark,
        data_dir,
        warehouse,
        run_time,
        seed_file,
        strict,
        model,
        salt,
        gated,
        sql_schema,
    )


def run_governed_cohort_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    seed_file: str | None = None,
    strict: bool = False,
    model: models.LanguageModel | None = None,
    salt: str = privacy.DEFAULT_SALT,
) -> DataFrame:
    """De-identify the notes, run extraction and validation, and build the marts from the valid rows only.

    The extractor receives only masked text, and ``prompt_sha256`` records a hash of its prompt. All tables are
    written to the warehouse's ``governed`` directory, separate from the tables that contain real patient ids.
    """
    governed_warehouse = Warehouse(
        spark, (warehouse or Warehouse.scratch(spark)).path("governed")
    )
    mart = run_notes_to_cohort_mart(
        spark,
        data_dir,
        governed_warehouse,
        run_time,
        seed_file,
        strict,
        model,
        salt,
        gated=True,
    )
    patient_token = col("patient_id").alias("patient_token")
    return mart.select(
        patient_token,
        "diagnosis_id",
        *facts.CLINICAL_COLUMNS,
        "prompt_sha256",
        "patient_version_from",
    )
