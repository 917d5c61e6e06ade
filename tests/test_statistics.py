"""Estimates stay within their stated error bounds, and iterative algorithms match brute-force results."""

import math
import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from cohortforge.functions.stages import ADVANCED_STAGES
from cohortforge.operators.survival import fit_cox
from cohortforge.plain_sql import load_statement
from cohortforge.plans.explorer.queries import (
    ESTIMATE_SELECTIONS,
    approx_cohort_patients,
)
from cohortforge.plans.labs import queries as labs
from cohortforge.plans.labs.statistics import compute_trends
from cohortforge.plans.research.queries import fit_survival_hazards
from cohortforge.session import changed_settings
from cohortforge.sources.inputs import read_table
from tests import brute_force
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    number,
    run_sql,
    get_sample_dir,
    read_table_rows,
)


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_dir):
    """Return the directory of the edge-case dataset, or of a sample large enough that sketches are approximate."""
    return odd_dir if request.param == "odd" else get_sample_dir(request.param)


def group_values_by_key(folder, key):
    groups = defaultdict(list)
    for lab in read_table_rows(folder, "raw_lab_results"):
        if (value := number(lab["test_value"])) is not None:
            groups[key(lab)].append(value)
    return {
        group_key: sorted(values)
        for group_key, values in groups.items()
        if None not in group_key
    }


def test_approx_patient_counts_are_within_tolerance(spark, folder):
    patient_ids_by_group = defaultdict(list)
    for row in read_table_rows(folder, "note_extractions"):
        site = row["primary_site"] and row["primary_site"].strip(" ").lower()
        for name, stages in ESTIMATE_SELECTIONS.items():
            if None not in (row["patient_id"], row["ajcc_stage"]) and (
                stages is None or row["ajcc_stage"] in stages
            ):
                patient_ids_by_group[name, False, site].append(row["patient_id"])
                patient_ids_by_group[name, True, None].append(row["patient_id"])
    rows = approx_cohort_patients(spark, folder).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(ids)) for key, ids in patient_ids_by_group.items()],
    )
    for row in rows:
        assert row.patients == pytest.approx(
            len(set(patient_ids_by_group[row[:3]])), rel=0.04, abs=1
        )


def test_stored_sketches_are_reused_without_source_data(
    spark, odd_dir, empty_dir, warehouse
):
    initial_df = approx_cohort_patients(spark, odd_dir, warehouse)
    assert_same_rows(
        approx_cohort_patients(spark, empty_dir, warehouse, reuse=True), initial_df
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, folder):
    def truncate_to_quarter(timestamp):
        return timestamp and date(timestamp.year, (timestamp.month - 1) // 3 * 3 + 1, 1)

    groups = group_values_by_key(
        folder, lambda lab: (lab["test_name"], truncate_to_quarter(lab["collected_at"]))
    )
    rows = labs.approx_lab_percentiles(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in rows:
        values, n = groups[row[:2]], row.value_count
        for q, estimate in zip((0.05, 0.5, 0.95), row[3:]):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n) + 1, n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_clustering_key_profiles_are_within_tolerance(spark, folder):
    clinics = {
        row["patient_id"]: row["clinic_id"]
        for row in read_table_rows(folder, "demographics")
    }
    lab_rows = [
        lab | {"clinic_id": clinics.get(lab["patient_id"])}
        for lab in read_table_rows(folder, "raw_lab_results")
    ]
    rows = labs.profile_clustering_keys(spark, folder).collect()
    assert sorted(row.candidate for row in rows) == [
        "clinic_id",
        "patient_id",
        "result_id",
        "test_name",
    ]
    for row in rows:
        counts = Counter(lab[row.candidate] for lab in lab_rows)
        assert (row.total_rows, row.null_rows) == (len(lab_rows), counts.pop(None, 0))
        assert row.distinct_values == pytest.approx(len(counts), rel=0.04, abs=1)
        assert row.top_share == pytest.approx(
            max(counts.values()) / len(lab_rows), abs=0.005
        )


def test_normal_ranges_match_brute_force(spark, folder):
    expected = []
    for (test_name,), values in group_values_by_key(
        folder, lambda lab: (lab["test_name"],)
    ).items():
        inliers = brute_force.remove_outliers(values, 3)
        expected.append(
            (
                test_name,
                len(values),
                len(inliers),
                inliers[0],
                inliers[-1],
                statistics.fmean(inliers),
            )
        )
    assert_same_rows(labs.derive_lab_normal_ranges(spark, folder), expected)


def test_cox_fit_raises_if_not_converged_within_max_steps(spark, monkeypatch):
    monkeypatch.setattr("cohortforge.operators.survival._MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_survival_hazards(spark, get_sample_dir("sf0.01"))


def test_hazard_ratios_maximize_partial_likelihood(spark):
    sample_dir = get_sample_dir("sf0.01")
    followup_rows = run_sql(
        sample_dir,
        "SELECT duration, died, first_stage, (first_date - birth_date) / 3652.5, sex "
        f"FROM ({load_statement('followed_patients')}) WHERE birth_date > '1900-01-01'",
    )
    subjects = [
        (days, died, (stage in ADVANCED_STAGES, age, sex in ("M", "m")))
        for days, died, stage, age, sex in followup_rows
    ]
    rows_by_term = {
        row.term: row for row in fit_survival_hazards(spark, sample_dir).collect()
    }
    assert {row[2:] for row in rows_by_term.values()} == {
        (len(subjects), sum(died for _, died, _ in subjects))
    }
    coefs = np.log(
        [
            rows_by_term[term].hazard_ratio
            for term in ("advanced", "age_decades", "male")
        ]
    )
    for delta in (*np.eye(3) * 1e-5, *np.eye(3) * -1e-5):
        assert brute_force.cox_log_likelihood(
            subjects, coefs + delta
        ) < brute_force.cox_log_likelihood(subjects, coefs)


@pytest.mark.parametrize(
    "term",
    ["1.0", "2 * x", "double(died)"],
    ids=["constant", "collinear", "separating"],
)
def test_cox_fit_returns_no_coefficients_without_unique_finite_maximum(spark, term):
    rng = random.Random(1)
    rows = [(rng.randrange(9), rng.random() < 0.5, rng.random()) for _ in range(30)]
    subjects_df = spark.createDataFrame(
        rows, "duration int, died boolean, x double"
    ).selectExpr("*", f"{term} AS y")
    assert fit_cox(subjects_df, ["x", "y"]).coefficients is None


def test_statistics_handle_empty_tables(spark, empty_dir):
    for job in (
        approx_cohort_patients,
        labs.approx_lab_percentiles,
        labs.derive_lab_normal_ranges,
    ):
        assert job(spark, empty_dir).collect() == []
    assert [
        row[1:] for row in labs.profile_clustering_keys(spark, empty_dir).collect()
    ] == [(0, 0, 0, 0.0)] * 4
    assert [row[1:] for row in fit_survival_hazards(spark, empty_dir).collect()] == [
        (None, 0, 0)
    ] * 3


def test_trend_partitions_scale_with_row_count_regardless_of_shuffle_setting(
    spark, data_dir
):
    labs_df = spark.range(2_000_000).selectExpr(
        "string(id div 100) AS patient_id",
        "'PSA' AS test_name",
        "string(id % 100) AS test_value",
        "timestamp_ntz'2025-01-01' + make_dt_interval(int(id % 100)) AS collected_at",
    )
    labs_df.write.parquet(f"{data_dir}/raw_lab_results.parquet")
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        trends_df = labs.lab_trends(spark, data_dir).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = [
            measurements
            for _, measurements in trends_df.groupBy("task")
            .sum("measurements")
            .collect()
        ]
    assert sum(partition_sizes) == 2_000_000
    assert max(partition_sizes) < 550_000


def test_repartitioning_does_not_change_trends(spark, odd_dir):
    trends_df = compute_trends(
        read_table(spark, odd_dir, "raw_lab_results"), rows_per_task=500
    )
    assert_matches_sql(trends_df, odd_dir, "lab_trends")
    assert "REPARTITION_BY_NUM" in get_executed_plan(trends_df)


def test_skewed_series_is_split_across_partitions_and_deduplicated(spark, data_dir):
    def make_lab(patient_id, hour, value):
        collected_at = datetime(2025, 1, 1) + timedelta(hours=hour)
        return {
            "patient_id": patient_id,
            "test_name": "PSA",
            "test_value": value,
            "collected_at": collected_at,
        }

    long_series = [
        make_lab("K1", hour, str(hour % 997)) for hour in range(15_000)
    ] * 2 + [make_lab("K1", 0, "-0.0")]
    short_series = [
        make_lab(patient_id, 24 * day, f"{day}.")
        for patient_id in ("K2", "K3", None)
        for day in (0, 0, 1, 5)
    ]
    add_rows(
        data_dir,
        "raw_lab_results",
        [*long_series, *short_series, make_lab("K2", 0, "-0"), make_lab("K4", 0, "1")],
    )
    trends_df = compute_trends(
        read_table(spark, data_dir, "raw_lab_results"), rows_per_task=5_000
    )
    assert_same_rows(
        trends_df.select("patient_id", "measurements"),
        [("K1", 15_000), ("K2", 3), ("K3", 3)],
    )
    assert_matches_sql(trends_df, data_dir, "lab_trends")
    assert re.search(
        r"Exchange hashpartitioning\([^)]*collected_at", get_executed_plan(trends_df)
    )
