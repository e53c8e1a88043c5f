"""Read the loyalty tables, each stored as `NAME.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidelog import schemas

_TABLE_SCHEMAS = {
    "visits": schemas.SOURCE_VISITS.schema,
    "visit_log": schemas.VISIT_LOG,
    "visit_changes": schemas.FEED_MESSAGES,
    "visit_deletes": schemas.VISIT_DELETES,
    "app_users": schemas.APP_USERS,
    "stores": schemas.STORES,
    "branches": schemas.BRANCHES,
    "cashiers": schemas.CASHIERS,
    "sync_watermarks": schemas.SYNC_WATERMARKS,
    "sync_runs": schemas.SYNC_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, ignoring any extra columns in its files."""
    return spark.read.schema(_TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def discover_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files."""
    return spark.read.parquet(table_path(data_dir, name))
