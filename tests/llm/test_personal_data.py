"""Test PII detection against reference regexes, plus bootstrapping and redaction. All identifiers are synthetic."""

import hashlib
import random
import re

from cohortforge.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from cohortforge.llm.queries import report_personal_data
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_filtered_to,
    create_documents_df,
    write_table,
)
from tests.support import assert_same_rows, get_sample_dir, read_table_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_report(doc_id, text):
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_format_detection_matches_reference_regexes(spark, data_dir):
    rng = random.Random(1)
    fragments = [
        "a",
        "B_",
        "@",
        "x.y",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "😀",
        "\n",
        "0",
        "7",
        "255",
        "256",
        "0000000000001",
    ]
    fragments += ["1.2.3", "4111 1111-1111 1111", "+1 (555) 010", "u@v.w"]
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(get_sample_dir("sf0.001"), "documents")
    ]
    rows += [
        (1000 + i, "".join(rng.choices(fragments, k=30))) for i in range(400)
    ] + EDGE_CASE_DOCUMENTS
    rows += [(None, "a@b.c_d@e.f")] * 2 + [(2000, f"{LONG_TEXT} 10.0.0.1")]
    write_table(data_dir, "documents", rows)
    report = report_personal_data(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in report], [reference_report(*row) for row in rows]
    )
    for row in report:
        format_spans = [
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in REFERENCE_FORMATS
        ]
        assert (
            hashlib.sha256(",".join(format_spans).encode()).hexdigest()
            == row.base_sha256
        )


def test_bootstrapping_discovers_new_identifiers_across_generations(spark):
    short_numbers = [f"555-01{number:02}" for number in range(12)]
    texts = [f"Call me at +1 202 555 01{number:02}" for number in range(90)]
    texts += [f"call me at {number}" for number in short_numbers]
    texts += [f"Pager: {number}" for number in (*short_numbers, "77-1234")]
    texts += [f"Badge E{number}00017" for number in range(9)]
    # The "see the" pattern matches mixed value types, and duplicate texts add no evidence.
    texts += [
        f"see the {value}"
        for number in range(5)
        for value in (f"10.0.0.{number}", f"2031-04-0{number + 1}")
    ]
    texts += ["ticket 10.0.0.1"] * 50 + ["ticket 88-4411", "found 555-0101 elsewhere"]
    docs_df = create_documents_df(spark, enumerate(texts))
    seeds_df = spark.createDataFrame(
        [(f"E{number}00017", "staff") for number in range(8)] + [(None, None)],
        "value string, kind string",
    )

    def find_bootstrapped_identifiers(config):
        rows = find_personal_data(docs_df, seeds_df, config).collect()
        spans = [
            (texts[row.doc_id], span)
            for row in rows
            for span in row.spans
            if not span.by_format
        ]
        assert any(text.endswith("elsewhere") for text, _ in spans)
        return {text[span.start : span.end]: span.kind for text, span in spans}

    first_generation = dict.fromkeys(short_numbers, "likely_phone") | {
        f"E{number}00017": "staff" for number in range(8)
    }
    first_generation["E800017"] = "likely_staff"
    assert (
        find_bootstrapped_identifiers(BootstrapConfig(generations=1))
        == first_generation
    )
    assert find_bootstrapped_identifiers(BootstrapConfig()) == first_generation | {
        "77-1234": "likely_phone"
    }


def test_redaction_replaces_only_detected_spans(spark):
    repetitive_text = " ".join(
        fragment * 60_000 for fragment in ("7", "a", "1 ", "a.", "a@", "+1")
    )
    expected_redactions = {
        "😀 a@b.cc, 10.0.0.1": "😀 [EMAIL], [IP]",
        "me@10.0.0.1.example +1 202.555.0.1 end": "[EMAIL] [PHONE] end",
        "key Zq7Lm2Xv9Tb4Kc8R.": "key [SECRET].",
        f"{LONG_TEXT} 4111111111111111 {LONG_TEXT}": f"{LONG_TEXT} [CARD] {LONG_TEXT}",
        "ü x@y.z\n" * 5000: "ü [EMAIL]\n" * 5000,
        repetitive_text: repetitive_text,
    }
    result_df = redact_personal_data(
        create_documents_df(
            spark, [(1, text) for text in expected_redactions] + EDGE_CASE_DOCUMENTS
        )
    )
    assert_filtered_to(
        result_df,
        [(1, text) for text in expected_redactions.values()] + EDGE_CASE_DOCUMENTS,
    )
