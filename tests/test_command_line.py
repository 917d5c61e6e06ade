"""Tests for running jobs from the command line."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from cohortforge.command_line import build_parser, main
from cohortforge.jobs import JOBS
from tests.support import assert_matches_sql


def test_every_job_has_help_and_is_listed_in_the_readme(capsys):
    parser = build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out
        assert f"`{name}`" in readme


def test_options_are_parsed_to_job_parameter_types():
    def parse_options(*args):
        return build_parser().parse_args([*args, "--data-dir", "d"])

    assert parse_options("survival_by_stage", "--until", "2025-06-30").until == date(
        2025, 6, 30
    )
    assert parse_options("latest_lab_panel", "--tests", "PSA", "LDH").tests == [
        "PSA",
        "LDH",
    ]
    assert parse_options(
        "explorer_headline", "--selections", '{"late": ["IV"]}'
    ).selections == {"late": ["IV"]}
    assert datetime.now(UTC) - parse_options("load_note_files").run_time.replace(
        tzinfo=UTC
    ) < timedelta(minutes=1)


def test_job_writes_warehouse_tables_and_output(spark, odd_dir, warehouse, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "build_fct_encounter",
                "--data-dir",
                odd_dir,
                "--warehouse",
                warehouse.root,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output_path), odd_dir, "build_fct_encounter")
    assert warehouse.table("marts.fct_encounter").exists()


@pytest.mark.usefixtures("spark")
def test_missing_input_fails_and_logs_table_name(data_dir, caplog):
    assert main(["lab_trends", "--data-dir", data_dir]) == 2
    assert "raw_lab_results" in caplog.text


@pytest.mark.usefixtures("spark")
def test_failed_data_tests_set_exit_code_only_in_strict_mode(odd_dir, capsys):
    assert main(["check_cohort_marts", "--data-dir", odd_dir]) == 0
    assert "accepted_values" in capsys.readouterr().out
    assert main(["check_cohort_marts", "--data-dir", odd_dir, "--strict"]) == 1
