"""Explicit schemas for the source tables and source files. Schema inference is never used."""

FILE_ARCHIVE_SCHEMA = "file_path string, arrived_at timestamp_ntz, file_text string"

SOURCE_SCHEMAS = {
    "raw_lab_results": (
        "result_id string, patient_id string, test_name string, test_value string, "
        "collected_at timestamp_ntz, _file string, _loaded_at timestamp_ntz"
    ),
    "raw_clinical_notes": (
        "note_id string, patient_id string, note_date date, note_text string, "
        "_loaded_at timestamp_ntz, _run_id string"
    ),
    "raw_pathology_json": "report_json string, _file string, _loaded_at timestamp_ntz",
    "lab_files": FILE_ARCHIVE_SCHEMA,
    "note_files": FILE_ARCHIVE_SCHEMA,
    "pathology_files": FILE_ARCHIVE_SCHEMA,
    "arrival_events": "message_id string, received_at timestamp_ntz, payload string",
    "model_replies": "note_id string, replied_at timestamp_ntz, reply_text string",
    "note_extractions": (
        "note_id string, patient_id string, primary_site string, ajcc_stage string, tnm_stage string, "
        "treatments array<string>, biomarkers array<string>, extracted_at timestamp_ntz"
    ),
    "gold_labels": "note_id string, primary_site string, ajcc_stage string, tnm_stage string",
    "demographics": (
        "patient_id string, patient_key bigint, given_name string, family_name string, birth_date date, "
        "sex string, phone string, postal_code string, clinic_id string, death_date date, "
        "merged_into string, updated_at timestamp_ntz"
    ),
    "site_codes": "site_label string, icdo3_code string",
}

# Maps source tables to the equivalent warehouse tables populated by the library's own jobs.
WAREHOUSE_TABLE_NAMES = {
    "raw_lab_results": "raw.lab_results",
    "raw_clinical_notes": "raw.clinical_notes",
    "raw_pathology_json": "raw.pathology_json",
    "note_extractions": "staging.note_extractions",
    "demographics": "raw.demographics",
    "site_codes": "raw.site_codes",
}

# CSV schemas: field names and types in file order. Column names in the header are ignored.
NOTE_CSV_SCHEMA = {
    "note_id": "string",
    "patient_id": "string",
    "note_date": "date",
    "note_text": "string",
}

_LAB_FIELDS = {
    "result_id": "string",
    "patient_id": "string",
    "test_name": "string",
    "test_value": "string",
}
LAB_CSV_SCHEMA = {**_LAB_FIELDS, "collected_at": "timestamp_ntz"}
LAB_CSV_TEXT_SCHEMA = {**_LAB_FIELDS, "collected_text": "string"}
