"""JDBC database access. The caller must supply the vendor's driver JAR."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tidelog.sources.database_types import jdbc_to_spark_type
from tidelog.spec import TableSpec

# Rows per database round trip for reads and inserts.
JDBC_FETCH_SIZE = 5000
JDBC_BATCH_SIZE = 5000


def identifier(name: str) -> str:
    """Quote a table or column name as an ANSI SQL identifier, preserving its case."""
    return '"' + name.replace('"', '""') + '"'


def quote_table_name(name: str) -> str:
    """Quote a table name, which may be schema-qualified."""
    return ".".join(map(identifier, name.split(".")))


class Database:
    """A database client configured by a URL and Spark JDBC options, such as `user` and `password`.

    `max_connections` limits how many tasks read or write a table concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 20,
    ) -> None:
        self.spark = spark
        self.url = url
        self.connections = max_connections
        self.options = {
            "fetchsize": str(JDBC_FETCH_SIZE),
            "batchsize": str(JDBC_BATCH_SIZE),
        }
        self.options.update(options or {})

    @classmethod
    def from_environment(cls, spark: SparkSession, url: str, prefix: str) -> Database:
        """Load JDBC options from `<prefix>_<OPTION>` env vars to keep secrets out of code."""
        options = {
            name.removeprefix(f"{prefix}_").lower(): value
            for name, value in os.environ.items()
            if name.startswith(f"{prefix}_")
        }
        return cls(spark, url, options)

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.load(
            format="jdbc", url=self.url, query=sql, **self.options
        )

    def read(self, table: str, conditions: Sequence[str] | None = None) -> DataFrame:
        """Read a table using one connection per SQL predicate in `conditions`.

        Filters and projections on the result are pushed down to the database.
        """
        predicates = (
            [f"({condition})" for condition in conditions] if conditions else None
        )
        return self.spark.read.jdbc(
            self.url,
            quote_table_name(table),
            predicates=predicates,
            properties=self.options,
        )

    def highest_version(self, table: str, spec: TableSpec) -> int:
        """Return the maximum version in epoch milliseconds, or 0 if there is none.

        The aggregation runs in the database, so only one value is transferred.
        """
        sql = f"SELECT MAX({identifier(spec.version)}) AS highest FROM {quote_table_name(table)}"
        return (
            self.query(sql)
            .toDF(spec.version)
            .select(spec.millis(spec.version))
            .first()[0]
            or 0
        )

    def append(
        self, table: str, rows: DataFrame, chunk_rows: int | None = None
    ) -> None:
        """Insert rows by column name, creating the table if needed. Never updates existing rows."""
        options = {**self.options, "numPartitions": str(self.connections)}
        if chunk_rows:
            options["batchsize"] = str(min(chunk_rows, int(options["batchsize"])))
        rows.write.jdbc(self.url, quote_table_name(table), "append", options)

    def columns(self, table: str) -> StructType | None:
        """Return a table's schema from the database catalog, or None if the table is missing."""
        schema, _, name = table.rpartition(".")
        fields = []
        with self._connection() as connection:
            schema = schema or connection.getSchema()
            result = connection.getMetaData().getColumns(None, schema, name, None)
            while result.next():
                # Require an exact match, since the catalog treats `_` in a name as a wildcard.
                if result.getString("TABLE_NAME") == name:
                    type_args = (
                        result.getInt(key) for key in ("COLUMN_SIZE", "DECIMAL_DIGITS")
                    )
                    data_type = jdbc_to_spark_type(
                        result.getInt("DATA_TYPE"), *type_args
                    )
                    nullable = result.getString("IS_NULLABLE") != "NO"
                    fields.append(
                        StructField(
                            result.getString("COLUMN_NAME"), data_type, nullable
                        )
                    )
        return StructType(fields) if fields else None

    def primary_key(self, table: str) -> tuple[str, ...]:
        """Return the primary key columns in key order, or an empty tuple if there is no key."""
        schema, _, name = table.rpartition(".")
        columns_by_position = {}
        with self._connection() as connection:
            schema = schema or connection.getSchema()
            result = connection.getMetaData().getPrimaryKeys(None, schema, name)
            while result.next():
                columns_by_position[result.getInt("KEY_SEQ")] = result.getString(
                    "COLUMN_NAME"
                )
        return tuple(
            columns_by_position[position] for position in sorted(columns_by_position)
        )

    def add_columns(self, table: str, fields: Sequence[StructField]) -> None:
        """Add nullable columns using Spark's type mapping for the JDBC dialect."""
        dialect = self._java("org.apache.spark.sql.jdbc.JdbcDialects").get(self.url)
        jdbc_utils = self._java(
            "org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils"
        )
        for field in fields:
            data_type = self._java("org.apache.spark.sql.types.DataType").fromJson(
                field.dataType.json()
            )
            sql_type = jdbc_utils.getJdbcType(
                data_type, dialect
            ).databaseTypeDefinition()
            self.execute(
                f"ALTER TABLE {quote_table_name(table)}"
                f" ADD COLUMN {identifier(field.name)} {sql_type}"
            )

    def execute(self, statement: str) -> None:
        """Run a statement that returns no rows."""
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a connection with Spark's connection factory, so it finds the same driver JARs."""
        scala_map = self.spark._jvm.PythonUtils.toScalaMap(self.options)
        options_cls = self._java(
            "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        dialect = self._java("org.apache.spark.sql.jdbc.JdbcDialects").get(self.url)
        connection = dialect.createConnectionFactory(
            options_cls(self.url, "none", scala_map)
        ).apply(-1)
        try:
            yield connection
        finally:
            connection.close()

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)
