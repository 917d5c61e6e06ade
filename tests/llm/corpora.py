"""Test documents and helpers. All texts, addresses, numbers and keys in this directory are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortforge.llm.corpus import TABLES
from cohortforge.plain_sql import load_statement
from tests.support import ARROW_TYPES, SPARK_TYPES, assert_same_rows

SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aeiouö"]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "row spans matches text_key row_key kept n_words failure_bits size shard virtual_slot start length bytes "
    "score label host verdict component_id odd.name"
).split()


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts of 50 or more words pass all quality rules."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


_RNG = random.Random(0)
_DUPLICATED_TEXT = generate_prose(_RNG, 70)
LONG_TEXT = generate_prose(_RNG, 40_000)

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "😀 e\u0301\u00a0ÄB\u2028c\x85 \x00 𠮷"),
    (9005, _DUPLICATED_TEXT),
    (9005, _DUPLICATED_TEXT),
    (9005, generate_prose(_RNG, 60)),
    (None, generate_prose(_RNG, 80)),
    (None, None),
    (-(2**63), LONG_TEXT),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Create a three-partition DataFrame from (id, text) pairs, with all ``CLASHING_COLUMNS`` added."""
    schema = pa.schema({key: pa.int64(), text: pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [
        lit(name if i % 2 else None).cast("string").alias(name)
        for i, name in enumerate(CLASHING_COLUMNS)
    ]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def assert_filtered_to(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``result`` matches :func:`create_documents_df` for ``expected``, including the extra columns."""
    expected_df = create_documents_df(result.sparkSession, expected)
    assert result.dtypes == expected_df.dtypes
    assert_same_rows(result, expected_df)


def write_table(data_dir: str, name: str, rows: Iterable[tuple]) -> None:
    """Write a corpus table as Parquet, filling missing columns with nulls."""
    arrow_types = {**ARROW_TYPES, "int": pa.int32()}
    schema = pa.schema(
        [
            (column, arrow_types[dtype])
            for column, dtype in map(str.split, TABLES[name].split(", "))
        ]
    )
    Path(data_dir).mkdir(exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, f"{data_dir}/{name}.parquet")


def assert_matches_sql(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that ``result`` has the same schema and rows as the SQL statement ``name`` run on the documents table."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = connection.sql(load_statement(name))
        assert result.dtypes == [
            (column, SPARK_TYPES[str(dtype)])
            for column, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(result, expected.fetchall())
