"""Edge-case rows for every source table: nulls, duplicates, ties, boundary values and malformed text.

All data, including the names, contact details, LLM responses and corrupted files, is synthetic.
"""

from __future__ import annotations

from datetime import date, datetime

parse_timestamp = datetime.fromisoformat
parse_date = date.fromisoformat

LOADED_AT = parse_timestamp("2025-03-09 02:30:00")
RUN = parse_timestamp("2025-02-02 02:00:00")
LATER_RUN = parse_timestamp("2025-12-30 02:00:00.5")
ARRIVED_AT = parse_timestamp("2026-01-20 10:04:59")

LAB_HEADER = "result_id,patient_id,test_name,test_value,collected_at\n"
NOTE_HEADER = "note_id,patient_id,note_date,note_text\n"

_LAB_VALUES = [
    "4.2",
    " 5.1 ",
    "+.8",
    "7.",
    "-1e3",
    "0",
    "2+",
    "<0.05",
    "1,250",
    "NaN",
    "2d",
    "1e999",
    "\t3",
    "٣",
    "",
    None,
]

_LAB_RESULTS = [
    *(
        (
            f"RV{n}",
            "PA",
            "PSA",
            value,
            parse_timestamp(f"2025-03-{n + 1:02} 02:30"),
            "f",
            LOADED_AT,
        )
        for n, value in enumerate(_LAB_VALUES)
    ),
    # One result_id: loaded twice in its first interval, again on the interval boundary, and corrected after the cutover.
    (
        "RX",
        "PA",
        "Creatinine",
        "1.5",
        parse_timestamp("2025-06-30 20:00"),
        "f",
        parse_timestamp("2025-06-30 23:50:00"),
    ),
    (
        "RX",
        "PA",
        "Creatinine",
        "1.5",
        parse_timestamp("2025-06-30 20:00"),
        "f",
        parse_timestamp("2025-06-30 23:54:59.999999"),
    ),
    (
        "RX",
        "PB",
        "psa",
        "3",
        parse_timestamp("2025-06-30 20:00"),
        "f",
        parse_timestamp("2025-06-30 23:55:00"),
    ),
    (
        "RX",
        None,
        "Creatinine",
        None,
        None,
        None,
        parse_timestamp("2025-07-01 00:00:00"),
    ),
    # Records with the same load timestamp.
    (
        "RY",
        None,
        "LDH",
        "200",
        parse_timestamp("2025-08-01 08:00"),
        "f",
        parse_timestamp("2025-08-02 08:00:00.5"),
    ),
    ("RY", "PB", "LDH", "100", None, "f", parse_timestamp("2025-08-02 08:00:00.5")),
    (
        "RY",
        "PB",
        None,
        "50",
        parse_timestamp("2025-08-01 08:00"),
        "f",
        parse_timestamp("2025-08-02 08:00:00.5"),
    ),
    *[
        (
            None,
            "PB",
            "PSA",
            "2",
            parse_timestamp("2025-08-03 08:00"),
            "f",
            parse_timestamp("2025-08-03 09:00"),
        )
    ]
    * 2,
    (
        "",
        "PB",
        "PSA",
        "4",
        parse_timestamp("2025-08-04 09:00:00.5"),
        "f",
        parse_timestamp("2025-08-04 09:00"),
    ),
    (
        "RZ",
        "PB",
        "PSA",
        "2",
        parse_timestamp("1969-12-31 23:59:59"),
        "f",
        parse_timestamp("2025-08-05 09:00"),
    ),
    (
        "RW",
        "",
        "",
        "1",
        parse_timestamp("2025-12-31 23:59:59"),
        "",
        parse_timestamp("2025-12-31 23:59:59"),
    ),
    (None, None, None, None, None, None, parse_timestamp("2023-01-01 00:00")),
]

_NOTES = [
    (
        "N9",
        "PA",
        parse_date("2025-01-10"),
        "Ann O'Neil-Å (ANN, Annette): LEFT LUNG, Stage: IIIA, pT2a N0 M0.",
        LOADED_AT,
        None,
    ),
    (
        "N9",
        "PA",
        parse_date("2025-01-05"),
        "Addendum: stage II stage IV; backstage 3, stage is. stg  2B",
        LOADED_AT,
        "r",
    ),
    (
        "N10",
        "PA",
        parse_date("2025-05-10"),
        "𝒜stage II 😀 stage iib, lungs and éskin; Watchful Waiting. Good,good",
        LOADED_AT,
        "r",
    ),
    (
        "N11",
        "PA",
        parse_date("2025-05-10"),
        "a@b.example.org.c@d.example (555) 010-2030 2025-01-02 P0000000012",
        LOADED_AT,
        "r",
    ),
    *[
        (
            "N12",
            "PB",
            parse_date("2025-08-04"),
            'A.* {note} \\1 $0 "x"\r\nPAIN2pain 5-fu (oral) İpain',
            LOADED_AT,
            "r",
        )
    ]
    * 2,
    ("N13", "PB", None, "", LOADED_AT, "r"),
    ("N14", None, parse_date("2025-02-01"), None, LOADED_AT, "r"),
    (
        "N15",
        "PC",
        parse_date("2025-02-01"),
        "filler " * 9000 + "colon, stage IV, worse",
        LOADED_AT,
        "r",
    ),
    ("N16", "PD", parse_date("2025-02-01"), "Éva ÉVA éva", LOADED_AT, "r"),
    (
        "N16",
        None,
        parse_date("2025-02-01"),
        "the same note without its patient",
        LOADED_AT,
        "r",
    ),
    (None, "PB", parse_date("2025-08-05"), "stage I", LOADED_AT, "r"),
    (None, None, None, None, LOADED_AT, None),
]

_PATHOLOGY_REPORTS = [
    '{"report_id": "X1", "patient_id": "PA", "specimen": "Left LUNG core", "grade": 2, "collected_at": "2025-01-05"}',
    '{"report_id": "X1", "patient_id": "PA", "specimen": "Left LUNG core", "grade": 2, "collected_at": "2025-01-05"}',
    '{"report_id": 7, "patient_id": "PA", "specimen": ["a"], "grade": 2.5, "collected_at": "2025-01-06"}',
    '{"patient_id": "PA", "grade": {"z": "\\u00e9", "a": [true, null]}, "collected_at": "2025-04-10", "": 1}',
    '{"patient_id": "PA", "specimen": "skin", "collected_at": "2025-08-08"}',
    '{"patient_id": "PA", "specimen": "skin", "collected_at": "2025-08-09"}',
    '{"patient_id": "PZ", "collected_at": "2025-02-30"}',
    '{"patient_id": "PZ", "collected_at": "2025-2-3"}',
    '{"patient_id": 12, "Patient_ID": "PA", "collected_at": 20250105}',
    '{"patient_id": "PA", "collected_at": "2025-01-05"} and a remark',
    '[{"patient_id": "PA", "collected_at": "2025-01-05"}]',
    *("{}", "null", '"text"', "3", "", '{"patient_id": "PA"'),
]

_LLM_RESPONSES = [
    (
        "N9",
        '```json\n{"primary_site": "Colon", "ajcc_stage": 3, "treatments": ["a", null, 1, {"b": "é"}]}\n```',
    ),
    (
        "N10",
        '{"primary_site": "lung", "treatments": "none", "biomarkers": [], "AJCC_STAGE": "I"}',
    ),
    ("N10", None),
    ("N11", 'Here it is: {"primary_site": "lung"}'),
    ("N12", '{"primary_site": "lung"} Hope that helps!'),
    ("N13", '[{"primary_site": "lung"}]'),
    ("N14", "{'primary_site': 'lung'}"),
    ("N15", None),
    (
        "N16",
        ' \n{"treatments": {"a": ["b"]}, "tnm_stage": true, "primary_site": {"z": 1, "a": 2.5}}\t',
    ),
    (None, '{"primary_site": "lung", "tnm_st'),
]

_EXTRACTIONS = [
    (
        "N9",
        "PA",
        "LEFT LUNG",
        "IIA",
        "T2",
        ["Ablation ", "ablation", None, ""],
        ["M+", " m+"],
        RUN,
    ),
    ("N9", "PA", "LEFT LUNG", "II", None, ["5-FU (oral)", "waiting"], None, RUN),
    ("N9", "PA", None, None, None, None, [], LATER_RUN),
    ("N10", "PA", "THYROID", "IV", "", [" Radiotherapy"], [None], LATER_RUN),
    ("N11", "PA", "ŒSOPHAGUS", "III", None, [], [], RUN),
    *[("N12", "PB", "tongue", "IV", None, ["5-fu (oral)"], ["M+"], RUN)] * 2,
    ("N13", "PB", "", "", "", [], [], RUN),
    (
        "N14",
        None,
        "lung",
        "only without a patient",
        None,
        [],
        [],
        parse_timestamp("2025-03-03 03:00"),
    ),
    (None, "PC", "unknown", " IV", None, [], [], RUN),
    (None, "PC", "😀ung", "iv", None, [], [], LATER_RUN),
    (None, None, None, None, None, None, None, RUN),
]

# patient_id, given_name, family_name, birth_date, sex, phone, death_date, merged_into
_PATIENTS = [
    ("PA", " Ann ", "O'Neil-Å", "1946-01-01", "f", "555-010-2030", "2025-12-31", None),
    ("PB", "A.*", "$0", "2007-12-31", "F", "", None, "PC"),
    ("PC", "", None, "2007-12-31", "F", "", "2026-01-01", "gone"),
    ("PD", "éva", "NAME", "1929-12-31", None, None, None, "PD"),
    ("PE", "ANN", "o'neil-å ", "1946-01-01", "M", None, None, "PG"),
    ("PF", "Bo", "Li", "1900-01-01", "m", "555-010-1111", None, "PG"),
    ("PG", "Cy", "Li", "1950-05-05", "", "555-000-0000", None, "PF"),
    ("PH", "Bo", "Li", "1900-01-01", "m", "555-010-1111", None, None),
    ("PI", None, None, "1950-05-05", None, "555-000-0000", None, ""),
    ("PJ", None, None, None, None, None, None, None),
]

_PAYLOADS = [
    *[
        '{"Records": [{"s3": {"object": {"key": "lab_results/odd é+%20.csv"}}}, {"s3": {"object": {"key": 5}}}, 1]}'
    ]
    * 2,
    '{"Records": [{"s3": {"object": {"key": "lab_results_20260120_a.csv"}}}, {"s3": {"object": {"key": ""}}}]}',
    '{"Records": [{"s3": {"object": {"key": "a/lab_results_20260120_a.csv\\n"}}}, {"s3": {"object": {"key": "a/"}}}]}',
    '{"Records": {"s3": {"object": {"key": "not in a list"}}}}',
    '{"Records": [{"s3": {"object": {"key": "cut off"}}}',
    None,
]

_LAB_FILES = {
    "lab_results/odd é+%20.csv": LAB_HEADER
    + 'F1,PA,"a,b","say ""hi""",2026-01-20 09:00:00\n\nF1,NULL,"NULL","",\n',
    "lab_results/x/lab_results_20260120_odd.csv": (
        "other,words\r\nRX,PA,PSA, 1 ,2026-01-20T09:00:00\r\n,,,,\r\nF2,PA,PSA,1,2026-02-30T09:00:00\r\n"
        "F3,PA,PSA,1,2026-01-20T24:00:00\r\nF4,PA,PSA,1\r\nF5,PA,PSA,1,,\r\nF6,PA,PSA,1,2026-01-20"
    ),
    "lab_results/header only.csv": LAB_HEADER,
    "lab_results/lab_results_99999999_empty.csv": "",
    "lab_batch/lab_results_20260120_odd.csv": LAB_HEADER
    + 'F1,PA,"two\nlines",1,\nF7,PA,PSA,1,soon\n#,a\\,c,d,NULL',
    "lab_batch/LAB_RESULTS_20260120_odd.csv": LAB_HEADER + "F9,PA,PSA,1,\n",
    "lab_results_elsewhere/lab_results_20260120_odd.csv": LAB_HEADER + "F8,PA,PSA,1,\n",
}

_NOTE_FILES = {
    "odd/a.csv": NOTE_HEADER
    + 'M1,PA,2026-01-02,"colon,\nstage I"\nM1,PA,2026-01-02,skin stage IV\n,PA,,no id\n',
    "odd/b.csv": NOTE_HEADER
    + "M2,PA,2026-01-02,lung\nM3,PA,2026-13-02,bad date\nM4,PA\n",
    "odd/c.csv": NOTE_HEADER + "M2,NULL,NULL,NULL",
    "odd/all bad.csv": NOTE_HEADER + "M5,PA,2026-01-02,one,too many\n",
    "odd/empty.csv": "",
}

_PATHOLOGY_FILES = {
    "odd/pathology_mixed.json": '[{"report_id": "Y1", "grade": 1.5}, null, "a \\"b\\"", 3, [1, {}], {"report_id": 2}]',
    "odd/pathology_lone.json": ' \n{"report_id": "Y2", "collected_at": "2026-02-31"}',
    "odd/pathology_null.json": "null",
    "odd/pathology_none.json": "[]",
    "odd/pathology_empty.json": "",
    "odd/pathology_two.json": '{"report_id": "Y3"}\n{"report_id": "Y4"}',
    "odd/pathology_cut.json": '[{"report_id": "Y5"}, {"rep',
    "pathology/odd.json": '[{"report_id": "Y6"}]',
    "odd/Pathology.json": '[{"report_id": "Y7"}]',
    "odd/pathology.json.bak": '[{"report_id": "Y8"}]',
}

EDGE_CASE_ROWS = {
    "raw_lab_results": _LAB_RESULTS,
    "raw_clinical_notes": _NOTES,
    "raw_pathology_json": [
        (report, "odd.json", LOADED_AT) for report in _PATHOLOGY_REPORTS
    ],
    "lab_files": [(path, ARRIVED_AT, text) for path, text in _LAB_FILES.items()],
    "note_files": [(path, ARRIVED_AT, text) for path, text in _NOTE_FILES.items()],
    "pathology_files": [
        (path, ARRIVED_AT, text) for path, text in _PATHOLOGY_FILES.items()
    ],
    "arrival_events": [
        ("odd", parse_timestamp("2026-01-20 10:04:58.5"), payload)
        for payload in _PAYLOADS
    ],
    "model_replies": [
        (note_id, LOADED_AT, response) for note_id, response in _LLM_RESPONSES
    ],
    "note_extractions": _EXTRACTIONS,
    "gold_labels": [
        *[("N9", " Left Lung", "iia ", "t2")] * 2,
        ("N9", "colon", "II", None),
        ("N12", "", "IV", " "),
        ("N15", "colon", "IV", None),
        (None, "lung", "I", "T1"),
    ],
    "demographics": [
        (
            patient_id,
            10**15 + n,
            given_name,
            family_name,
            birth_date and parse_date(birth_date),
            sex,
            phone,
            "4",
            "C",
            death_date and parse_date(death_date),
            merged_into,
            LOADED_AT,
        )
        for n, (
            patient_id,
            given_name,
            family_name,
            birth_date,
            sex,
            phone,
            death_date,
            merged_into,
        ) in enumerate(_PATIENTS)
    ],
    "site_codes": [
        ("Left Lung", "Q11.1"),
        ("", "Q"),
        (" ", None),
        (None, "Q99.9"),
        ("a.c", "Q98.0"),
    ],
}
