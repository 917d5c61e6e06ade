"""Lab result file ingestion. The streaming and batch loads share one landing table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, to_date

from cohortforge.functions.casts import strict_timestamp
from cohortforge.operators.rows import filter_not_null
from cohortforge.schemas import (
    LAB_CSV_SCHEMA,
    LAB_CSV_TEXT_SCHEMA,
    WAREHOUSE_TABLE_NAMES,
)
from cohortforge.sources.csv_records import bad_records, filter_valid_records
from cohortforge.sources.files import Outputs, load_new_files
from cohortforge.sources.warehouse import Warehouse

STREAM_FOLDER = "lab_results/"
BATCH_FOLDER = "lab_batch/"

LANDING_TABLE = WAREHOUSE_TABLE_NAMES["raw_lab_results"]
QUARANTINE_TABLE = "quarantine.lab_records"
LEDGER_TABLE = "audit.lab_files_loaded"

TEXT_LANDING_TABLE = "raw.lab_results_text"
TEXT_QUARANTINE_TABLE = "quarantine.lab_text_records"
TEXT_LEDGER_TABLE = "audit.lab_text_files_loaded"
CURATED_TABLE = "staging.lab_results_curated"
INVALID_TIMESTAMPS_TABLE = "quarantine.lab_collection_times"


def filter_by_folders(df: DataFrame, *folders: str) -> DataFrame:
    """Keep the rows whose ``file_path`` is under one of ``folders``, including subfolders."""
    return df.filter(
        reduce(or_, (col("file_path").startswith(folder) for folder in folders))
    )


def build_landing_outputs(ingest_path: str) -> Outputs:
    """Build the outputs that route typed lab records to the landing table, with lineage columns, or to quarantine."""
    lineage_columns = [
        col("file_path").alias("_file"),
        col("arrived_at").alias("_loaded_at"),
        lit(ingest_path).alias("_ingest_path"),
    ]
    return {
        LANDING_TABLE: lambda df: filter_valid_records(df).select(
            *LAB_CSV_SCHEMA, *lineage_columns
        ),
        QUARANTINE_TABLE: bad_records,
    }


def land_batch(files: DataFrame, records: DataFrame, warehouse: Warehouse) -> None:
    """Load new files into the landing table through the batch ingest path."""
    load_new_files(
        files, records, build_landing_outputs("batch"), warehouse, LEDGER_TABLE
    )


def summarize_ingest_paths(raw_labs: DataFrame) -> DataFrame:
    """Count files, rows, result ids and ids also delivered by another path, per ingest path and day."""
    group_keys = ["ingest_path", "arrival_date"]
    labs = raw_labs.withColumns(
        {"ingest_path": col("_ingest_path"), "arrival_date": to_date("_loaded_at")}
    )
    volumes = labs.groupBy(*group_keys).agg(
        count_distinct("_file").alias("files"), count("*").alias("landed_rows")
    )
    result_window = Window.partitionBy("result_id")
    id_counts = (
        filter_not_null(labs, "result_id")
        .select(*group_keys, "result_id")
        .distinct()
        .withColumn(
            "shared",
            F.min("ingest_path").over(result_window)
            != F.max("ingest_path").over(result_window),
        )
        .groupBy(*group_keys)
        .agg(count("*").alias("result_ids"), count_if("shared").alias("shared_ids"))
    )
    return volumes.join(id_counts, group_keys, "left").fillna(0)


def land_as_text(files: DataFrame, records: DataFrame, warehouse: Warehouse) -> None:
    """Land records from new files as strings, so that invalid collection timestamps can be repaired later."""
    outputs = {
        TEXT_LANDING_TABLE: lambda df: filter_valid_records(df).select(
            *LAB_CSV_TEXT_SCHEMA, col("file_path").alias("_file")
        ),
        TEXT_QUARANTINE_TABLE: bad_records,
    }
    load_new_files(files, records, outputs, warehouse, TEXT_LEDGER_TABLE)


def curate_labs(warehouse: Warehouse) -> DataFrame:
    """Rebuild the curated table from rows with a valid or null timestamp; return all rows with a ``curated`` flag."""
    collected_at = strict_timestamp(col("collected_text"))
    parsed_labs = warehouse.read(TEXT_LANDING_TABLE).select(
        *LAB_CSV_TEXT_SCHEMA,
        collected_at.alias("collected_at"),
        (col("collected_text").isNull() | collected_at.isNotNull()).alias("curated"),
        "_file",
    )
    warehouse.replace_all(
        {
            CURATED_TABLE: parsed_labs.filter("curated").select(
                *LAB_CSV_SCHEMA, "_file"
            ),
            INVALID_TIMESTAMPS_TABLE: parsed_labs.filter("NOT curated").select(
                *LAB_CSV_TEXT_SCHEMA, "_file"
            ),
        }
    )
    return parsed_labs
