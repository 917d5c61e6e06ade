"""Tests for reading CSV and JSON files from directories and archive tables."""

import csv
import io
import json
import random
from datetime import date, datetime
from pathlib import Path

import pytest

from cohortforge.jobs import JOBS
from cohortforge.plans.ingest import pathology
from cohortforge.plans.ingest.queries import land_pathology_files
from cohortforge.schemas import LAB_CSV_SCHEMA, NOTE_CSV_SCHEMA
from cohortforge.sources.csv_records import bad_records, filter_valid_records
from cohortforge.sources.inputs import list_files, read_csv_records, read_table
from cohortforge.sources.seeds import read_seed
from tests.support import add_files, add_rows, assert_same_rows, read_table_rows

ARRIVED_AT = datetime(2026, 1, 5, 12)

parametrize_storage_formats = pytest.mark.parametrize(
    "store", [add_rows, add_files], ids=["archive", "folder"]
)


def make_file_record(path, text):
    return {"file_path": path, "arrived_at": ARRIVED_AT, "file_text": text}


@parametrize_storage_formats
def test_csv_fields_round_trip(spark, data_dir, store):
    rng = random.Random(1)
    tokens = ["a", " ", ",", '"', "\n", "\r\n", "\\", "#", "é", "😀", "NULL", "'", "\t"]
    files, expected = [], []
    for file_index in range(40):
        rows = [
            ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3)]
            for _ in range(25)
        ]
        buffer = io.StringIO()
        line_terminator = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
            [["x", "y", "z"], *rows]
        )
        files.append(make_file_record(f"{file_index}.csv", buffer.getvalue()))
        expected += [
            [None if field in ("", "NULL") else field for field in row] for row in rows
        ]
    store(data_dir, "note_files", files)
    records_df = read_csv_records(
        spark, data_dir, "note_files", dict.fromkeys("abc", "string")
    )
    assert_same_rows(filter_valid_records(records_df).select(*"abc"), expected)


@parametrize_storage_formats
def test_bad_records_keep_raw_text_and_do_not_affect_valid_records(
    spark, data_dir, store
):
    lines = [
        "N1,P1,2026-01-01,a",
        "N2,P1",
        "",
        "N3,P1,2026-02-30,b",
        "N4,P1,,c,d",
        ",P1,,e",
        "N5,P1,,f",
    ]
    store(
        data_dir,
        "note_files",
        [make_file_record("sub folder/é+%41.csv", "\n".join(["any header", *lines]))],
    )
    records_df = read_csv_records(
        spark, data_dir, "note_files", NOTE_CSV_SCHEMA, required=["note_id"]
    )
    assert_same_rows(
        filter_valid_records(records_df).select("note_id", "note_date"),
        [("N1", date(2026, 1, 1)), ("N5", None)],
    )
    assert filter_valid_records(records_df).count() == 2
    reasons = {
        1: "wrong_field_count",
        3: "bad_note_date",
        4: "wrong_field_count",
        5: "null_note_id",
    }
    expected = [
        ("sub folder/é+%41.csv", ARRIVED_AT, lines[index], reason)
        for index, reason in reasons.items()
    ]
    assert_same_rows(bad_records(records_df), expected)


@pytest.mark.parametrize(
    ("name", "layout"), [("note_files", NOTE_CSV_SCHEMA), ("lab_files", LAB_CSV_SCHEMA)]
)
def test_directory_and_archive_return_same_records(
    spark, odd_dir, data_dir, name, layout
):
    add_files(data_dir, name, read_table_rows(odd_dir, name))
    directory_df, archive_df = (
        read_csv_records(spark, source_dir, name, layout)
        for source_dir in (data_dir, odd_dir)
    )
    assert_same_rows(directory_df.drop("record"), archive_df.drop("record"))
    assert_same_rows(
        list_files(spark, data_dir, name), list_files(spark, odd_dir, name)
    )


@parametrize_storage_formats
def test_landed_json_matches_source_elements(
    spark, odd_dir, data_dir, warehouse, store
):
    files = read_table_rows(odd_dir, "pathology_files")
    edge_cases = [
        "[1,]",
        "[,1]",
        "[1 2]",
        "[1] 2",
        "[1]]",
        "[NaN]",
        "[",
        " [ ] ",
        '[ "1" , 1e-7,\n[] ]',
    ]
    files += [
        make_file_record(f"_pathology {i}.json", text)
        for i, text in enumerate(edge_cases)
    ]
    expected, malformed_files = {}, []
    for path, _, text in map(dict.values, files):
        if "pathology" in path and path.endswith(".json"):
            try:
                parsed = json.loads(text, parse_constant=int)
            except ValueError:
                malformed_files.append((path,))
            else:
                expected |= {
                    (path, i): item
                    for i, item in enumerate(
                        parsed if isinstance(parsed, list) else [parsed]
                    )
                }
    store(data_dir, "pathology_files", files)

    landed_rows = land_pathology_files(spark, data_dir, warehouse, ARRIVED_AT).collect()

    assert len(landed_rows) == len(expected)
    for path, element_no, report_json, key_count, report_id, loaded_at in landed_rows:
        element = expected[path, element_no]
        fields = element if isinstance(element, dict) else {}
        assert json.loads(report_json) == element
        assert key_count == (len(element) if element is fields else None)
        assert report_id == (
            fields["report_id"] if isinstance(fields.get("report_id"), str) else None
        )
        assert loaded_at == ARRIVED_AT
    assert_same_rows(
        warehouse.read(pathology.MALFORMED_FILES_TABLE).select("file_path"),
        malformed_files,
    )


def test_json_file_exceeding_variant_size_limit_loads_all_elements(
    spark, data_dir, warehouse
):
    reports = [{"report_id": f"B{i}", "comment": "x" * 100_000} for i in range(1400)]
    add_files(
        data_dir,
        "pathology_files",
        [make_file_record("pathology.json", json.dumps(reports))],
    )
    landed_df = land_pathology_files(spark, data_dir, warehouse).select(
        "element_no", "report_id", "key_count"
    )
    assert_same_rows(landed_df, [(i, f"B{i}", 2) for i in range(1400)])


@parametrize_storage_formats
def test_empty_and_hidden_files_are_validated_and_loaded(
    spark, data_dir, warehouse, store
):
    malformed_names = [
        "lab_results_2026015_k1.csv",
        "lab_results_20260105_K1.csv",
        "lab_results_20260105_k1.txt",
    ]
    invalid_names = [
        *malformed_names,
        "results_20260105_k1.csv",
        "_bad.csv",
        ".b,a d%41.csv",
    ]
    nonempty_file_names = [
        *invalid_names,
        "lab_results_20260105_k1.csv",
        "_old/lab_results_20260105_k2.csv",
    ]
    files = [
        make_file_record(f"lab_results/{name}", f'header\n"{name}",K1,PSA,1,')
        for name in nonempty_file_names
    ]
    store(
        data_dir, "lab_files", [*files, make_file_record("lab_results/empty.csv", "")]
    )
    rejected_paths = [
        (f"lab_results/{name}",) for name in (*invalid_names, "empty.csv")
    ]

    assert_same_rows(
        JOBS["gate_lab_files_by_name"](spark, data_dir)
        .filter("NOT accepted")
        .select("file_path"),
        rejected_paths,
    )
    for _ in range(2):
        staged_df = JOBS["stream_lab_files_to_staging"](spark, data_dir, warehouse)
        assert_same_rows(staged_df.select("result_id"), zip(nonempty_file_names))
        assert_same_rows(
            warehouse.read("audit.arriving_file_alerts").select("file_path"),
            rejected_paths,
        )


def test_load_report_includes_empty_and_hidden_files_in_directory(spark, data_dir):
    add_files(
        data_dir,
        "note_files",
        [
            make_file_record("empty.csv", ""),
            make_file_record("_late.csv", "header\nN1,K1,,text\nN2"),
        ],
    )
    expected = [("empty.csv", 0, 0, 0, "loaded"), ("_late.csv", 2, 1, 1, "partial")]
    assert_same_rows(JOBS["note_load_report"](spark, data_dir), expected)


def test_read_seed_preserves_values_and_raises_on_malformed_line(spark, tmp_path):
    seed_path = Path(tmp_path, "seed.csv")
    seed_path.write_text('label,code\n Left lung ,Q1\n"a,""b""",\n"",NULL\n')
    seed_df = read_seed(spark, str(seed_path), "label string, code string")
    assert_same_rows(seed_df, [(" Left lung ", "Q1"), ('a,"b"', None), ("", "NULL")])
    seed_path.write_text("label,code\nlung,Q1,extra\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_seed(spark, str(seed_path), "label string, code string").collect()


def test_missing_table_error_includes_table_name(spark, data_dir):
    with pytest.raises(FileNotFoundError, match="raw_lab_results.parquet"):
        read_table(spark, data_dir, "raw_lab_results")
