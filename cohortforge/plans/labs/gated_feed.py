"""Lab feed with file name and data quality gates: read only validly named files and stage only valid rows."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, size

from cohortforge.plans.governance.gates import with_lab_rejection_reasons
from cohortforge.plans.ingest import arrivals, labs
from cohortforge.plans.labs import staging
from cohortforge.session import cached, run_concurrently
from cohortforge.sources.files import process_new_files
from cohortforge.sources.warehouse import Warehouse

LEDGER_TABLE = "audit.gated_lab_files"
ALERTS_TABLE = "audit.gated_lab_file_alerts"
RECONCILIATION_TABLE = "audit.gated_lab_account"
FAILED = "quarantine.gated_lab_results"


def validate_and_load_labs(
    files: DataFrame, records: DataFrame, demographics: DataFrame, warehouse: Warehouse
) -> None:
    """Validate new ``files`` and their ``records``, stage the valid rows and write reconciliation counts.

    The reconciliation counts are written last, so they act as the batch's completion marker.
    """
    ledger = warehouse.table(LEDGER_TABLE)
    reconciliation_table = warehouse.table(RECONCILIATION_TABLE)

    def load_batch(new_records: DataFrame, batch_label: str) -> None:
        if reconciliation_table.has(batch_label):
            return
        with cached(new_records):
            outputs = {
                table_name: transform(new_records)
                for table_name, transform in labs.build_landing_outputs("gated").items()
            }
            with cached(
                with_lab_rejection_reasons(outputs[labs.LANDING_TABLE], demographics)
            ) as checked_rows:
                outputs[FAILED] = checked_rows.filter(size("reasons") > 0)
                outputs[ALERTS_TABLE] = arrivals.name_alerts(ledger.read_last_write())
                valid_rows = checked_rows.filter(size("reasons") == 0)
                with cached(
                    staging.get_unstaged_rows(valid_rows, warehouse, "_file")
                ) as rows_to_insert:
                    run_concurrently(
                        warehouse.spark,
                        partial(warehouse.append_all, outputs, batch_label),
                        partial(
                            staging.insert_results,
                            rows_to_insert.drop("_file"),
                            warehouse.table(staging.STAGING_TABLE),
                            batch_label,
                        ),
                    )
                    rows_by_outcome = {
                        "malformed": outputs[labs.QUARANTINE_TABLE],
                        "failed": outputs[FAILED],
                        "passed": valid_rows,
                    }
                    reconciliation_table.append(
                        _count_outcomes_per_file(
                            ledger.read_last_write(),
                            inserted=rows_to_insert,
                            **rows_by_outcome,
                        ),
                        batch_label,
                    )

    process_new_files(
        files,
        records.filter(arrivals.has_valid_file_name("file_path")),
        ledger,
        load_batch,
    )


def _count_outcomes_per_file(
    files: DataFrame, **rows_by_outcome: DataFrame
) -> DataFrame:
    """Count records by outcome for each file, including files with no records."""
    tagged_dfs = [
        df.withColumnRenamed("_file", "file_path").select(
            "file_path", lit(outcome).alias("fate")
        )
        for outcome, df in {"listed": files, **rows_by_outcome}.items()
    ]
    counts = {outcome: count_if(col("fate") == outcome) for outcome in rows_by_outcome}
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("file_path")
        .agg(
            arrivals.has_valid_file_name("file_path").alias("accepted"),
            (counts["malformed"] + counts["failed"] + counts["passed"]).alias(
                "rows_parsed"
            ),
            counts["malformed"].alias("rows_malformed"),
            counts["failed"].alias("rows_quarantined"),
            (counts["passed"] - counts["inserted"]).alias("rows_already_staged"),
            counts["inserted"].alias("rows_inserted"),
        )
    )
