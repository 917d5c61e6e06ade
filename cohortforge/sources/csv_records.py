"""Error-tolerant CSV loading: invalid records are quarantined without affecting other records.

Files have one header line and optional double quotes. Fields are mapped by position, empty and
``NULL`` fields are null, and nothing is trimmed. Both readers return *records*: ``file_path``,
``arrived_at`` and the typed fields of the schema. An invalid record also has a ``reject_reason`` and its text
in ``record``. Both readers support streaming.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    from_csv,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_csv,
    when,
)

from cohortforge.functions.casts import strict_date, strict_timestamp
from cohortforge.operators.rows import compute_once
from cohortforge.sources.files import get_lineage_columns, create_file_reader

# Field names and types, in file order.
CsvSchema = Mapping[str, str]

_CASTS = {"date": strict_date, "timestamp_ntz": strict_timestamp}
_DIALECT = {"quote": '"', "escape": '"'}
_NULL_TOKENS = ("", "NULL")

# One token of a record: unquoted text, a quoted string (possibly multiline), an unmatched quote or a bare CR.
_RECORD_TOKEN_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))'
_FIELD_PATTERN = r'(?:[^",]++|"[^"]*+"|")*+'


def scan_csv(
    spark: SparkSession,
    folder: str,
    schema: CsvSchema,
    required: Sequence[str] = (),
    *,
    stream: bool = False,
    in_order: bool = False,
) -> DataFrame:
    """Recursively read records from the non-hidden CSV files in ``folder``. Files may be of any size."""
    raw_df = (
        create_file_reader(spark, stream, in_order)
        .schema(f"{_to_string_schema(schema)}, _malformed string")
        .options(
            header=True,
            multiLine=True,
            lineSep="\n",
            recursiveFileLookup=True,
            **_DIALECT,
        )
        .options(mode="PERMISSIVE", columnNameOfCorruptRecord="_malformed")
        .csv(folder)
        .select(*get_lineage_columns(spark, folder), *schema, "_malformed")
    )
    # Strip the trailing CR here, because the reader's CRLF detection would also rewrite it in quoted fields.
    stripped_columns = {
        name: regexp_replace(name, r"\r\z", "")
        for name in (list(schema)[-1], "_malformed")
    }
    raw_df = raw_df.withColumns(stripped_columns).filter(
        "_malformed IS DISTINCT FROM ''"
    )
    # The reader detects a wrong field count only if no column is pruned from the scan.
    raw_df = compute_once(
        raw_df, "_fields", when(isnull("_malformed"), struct(*schema))
    )
    return _cast_fields(
        raw_df, coalesce("_malformed", to_csv("_fields", _DIALECT)), schema, required
    )


def split_csv(
    files_df: DataFrame, schema: CsvSchema, required: Sequence[str] = ()
) -> DataFrame:
    """Parse records from the CSV file contents in the ``file_text`` column."""
    # The first match is always the header line, even if it is empty.
    record_texts = regexp_extract_all(
        "file_text", lit(rf"\A{_RECORD_TOKEN_PATTERN}*+|{_RECORD_TOKEN_PATTERN}++"), 0
    )
    raw_df = files_df.select(
        "file_path", "arrived_at", posexplode(record_texts).alias("_line", "_text")
    ).filter("_line > 0")
    text = col("_text")
    field_count_matches = text.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    raw_df = compute_once(
        raw_df,
        "_fields",
        when(field_count_matches, from_csv(text, _to_string_schema(schema), _DIALECT)),
    )
    return _cast_fields(raw_df, text, schema, required)


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter(col("reject_reason").isNull())


def bad_records(records: DataFrame) -> DataFrame:
    """Return rejected records for a quarantine table, with their source file, text and reject reason."""
    rejected_df = records.filter(col("reject_reason").isNotNull())
    return rejected_df.select("file_path", "arrived_at", "record", "reject_reason")


def build_load_report(files_df: DataFrame, records: DataFrame) -> DataFrame:
    """Return parsed, loaded and error counts and a ``status`` for each file, including empty files."""
    flags_df = records.select("file_path", isnotnull("reject_reason").alias("is_bad"))
    with_empty_files_df = flags_df.unionByName(
        files_df.select("file_path"), allowMissingColumns=True
    )
    parsed_count = count("is_bad")
    error_count = count_if("is_bad")
    status = (
        when(error_count == 0, "loaded")
        .when(error_count == parsed_count, "failed")
        .otherwise("partial")
    )
    return with_empty_files_df.groupBy("file_path").agg(
        parsed_count.alias("rows_parsed"),
        (parsed_count - error_count).alias("rows_loaded"),
        error_count.alias("errors_seen"),
        status.alias("status"),
    )


def _to_string_schema(schema: CsvSchema) -> str:
    return ", ".join(f"{name} string" for name in schema)


def _cast_fields(
    raw_df: DataFrame, record_text: Column, schema: CsvSchema, required: Sequence[str]
) -> DataFrame:
    """Cast and validate the ``_fields`` struct, which is null for records with the wrong field count."""
    reason = when(col("_fields").isNull(), "wrong_field_count")
    fields = {}
    for name, data_type in schema.items():
        raw_value = col("_fields")[name]
        fields[name] = text = when(~raw_value.isin(*_NULL_TOKENS), raw_value)
        if name in required:
            reason = reason.when(text.isNull(), f"null_{name}")
        if data_type != "string":
            fields[name] = _CASTS[data_type](text)
            reason = reason.when(text.isNotNull() & isnull(name), f"bad_{name}")
    validated_df = raw_df.withColumns(fields).withColumn("reject_reason", reason)
    rejected_text = when(isnotnull("reject_reason"), record_text)
    return validated_df.select(
        "file_path",
        "arrived_at",
        *schema,
        "reject_reason",
        rejected_text.alias("record"),
    )
