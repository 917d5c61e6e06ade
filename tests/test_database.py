"""Tests for JDBC reads, using an in-memory Derby database in the Spark session's JVM."""

import uuid

import pytest
from pyspark.sql.functions import spark_partition_id
from cohortforge.session import changed_settings
from cohortforge.sources.database import SETTING_PREFIX, Database
from cohortforge.sources.inputs import read_table
from tests.support import assert_same_rows


def create_database(df, table):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    df.write.jdbc(f"{url};create=true", table)
    return url


def test_partitions_are_balanced_despite_key_gaps(spark):
    keys = [-(2**63), *range(-300, 300), *range(10**12, 10**12 + 200), 2**63 - 1, None]
    url = create_database(
        spark.createDataFrame([(key,) for key in keys], "K bigint"), "t"
    )
    df = Database(spark, url).read("t", "K", connections=4)
    assert_same_rows(df, [(key,) for key in keys])
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4
    assert max(partition_sizes) <= 1.5 * len(keys) / 4


@pytest.mark.parametrize("keys", [[], [None], [5] * 9])
def test_reads_all_rows_when_keys_cannot_be_partitioned(spark, keys):
    url = create_database(
        spark.createDataFrame([(key,) for key in keys], "K bigint"), "t"
    )
    assert_same_rows(Database(spark, url).read("t", "K"), [(key,) for key in keys])


def test_credentials_load_from_settings_and_repr_hides_password(spark):
    with pytest.raises(RuntimeError, match="url"):
        Database.from_settings(spark)
    # Dummy credentials for the test.
    credentials = {"user": "reader", "password": "not-a-real-password"}
    settings = {
        SETTING_PREFIX + name: value
        for name, value in {**credentials, "url": "jdbc:x"}.items()
    }
    with changed_settings(spark, settings):
        source = Database.from_settings(spark)
    assert source.properties == credentials
    assert credentials["password"] not in repr(source)
