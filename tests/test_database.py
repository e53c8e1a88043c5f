"""Tests for the JDBC jobs, run against the database embedded in the Spark JVM."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DecimalType, StringType
from tests.datasets import table
from tests.support import column
from tidelog.jobs.sync import sync
from tidelog.plans import sql_parts as sql
from tidelog.schemas import VISITS
from tidelog.sources.database import Database
from tidelog.sources.database_tables import DatabaseLog, DatabaseSource
from tidelog.sources.database_types import jdbc_to_spark_type
from tidelog.sources.version_log import VersionLog


def count_rows_per_partition(df) -> list[int]:
    return column(
        df.select(spark_partition_id().alias("no")).groupBy("no").count(), "count"
    )


def test_sync_raises_when_database_is_unreachable(spark, given):
    unreachable_db = Database(spark, "jdbc:derby:memory:never_created")
    with pytest.raises(Py4JJavaError):
        sync(
            DatabaseSource(unreachable_db, "visits"),
            VersionLog.open(given / "log", VISITS),
        )
    with pytest.raises(Py4JJavaError):
        sync(
            table(spark, "visits", []),
            DatabaseLog(unreachable_db, VISITS, given / "state"),
        )


def test_reads_connection_options_from_environment(spark, monkeypatch):
    # The password is a dummy value for this test.
    monkeypatch.setenv("SHOP_PASSWORD", "not-a-real-password")
    monkeypatch.setenv("SHOP_FETCHSIZE", "10")
    options = Database.from_environment(spark, "jdbc:none", "SHOP").options
    assert options == {
        "password": "not-a-real-password",
        "fetchsize": "10",
        "batchsize": "5000",
    }


def test_unsupported_jdbc_types_map_to_string():
    jdbc_numeric, jdbc_other = 2, 1111
    assert jdbc_to_spark_type(jdbc_numeric, 12, 3) == DecimalType(12, 3)
    assert (
        jdbc_to_spark_type(jdbc_numeric, 0, 0)
        == jdbc_to_spark_type(jdbc_other, 0, 0)
        == StringType()
    )
