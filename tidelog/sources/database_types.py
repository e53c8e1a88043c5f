"""Map JDBC column types to the Spark types used for replication."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)

# Keyed by the standard JDBC type codes (java.sql.Types).
_SPARK_TYPE_BY_JDBC_CODE = {
    -7: BooleanType(),  # BIT
    -6: ShortType(),  # TINYINT, which is unsigned in some databases
    -5: LongType(),  # BIGINT
    -4: BinaryType(),  # LONGVARBINARY
    -3: BinaryType(),  # VARBINARY
    -2: BinaryType(),  # BINARY
    4: IntegerType(),  # INTEGER
    5: ShortType(),  # SMALLINT
    6: DoubleType(),  # FLOAT
    7: FloatType(),  # REAL
    8: DoubleType(),  # DOUBLE
    16: BooleanType(),  # BOOLEAN
    91: DateType(),  # DATE
    93: TimestampType(),  # TIMESTAMP
    2004: BinaryType(),  # BLOB
    2014: TimestampType(),  # TIMESTAMP_WITH_TIMEZONE
}
_DECIMAL_CODES = (2, 3)  # NUMERIC, DECIMAL
_MAX_PRECISION = 38


def jdbc_to_spark_type(type_code: int, precision: int, scale: int) -> DataType:
    """Return the Spark type for a JDBC type code.

    Types that Spark lacks (JSON, UUID, unbounded decimals) fall back losslessly to strings.
    """
    if (
        type_code in _DECIMAL_CODES
        and 0 < precision <= _MAX_PRECISION
        and 0 <= scale <= precision
    ):
        return DecimalType(precision, scale)
    return _SPARK_TYPE_BY_JDBC_CODE.get(type_code, StringType())
