"""Validate and load `visit_imports`, visits from a legacy point-of-sale system staged as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField

from tidelog.folders import create_scratch_folder
from tidelog.jobs.bulk_load import bulk_load
from tidelog.operators.conform import (
    cast_text_columns,
    find_constraint_violations,
    fill_defaults,
)
from tidelog.operators.delta import fill_null_version
from tidelog.plans.sql_parts import COLUMNS
from tidelog.schemas import VISITS
from tidelog.sources.dataset import discover_table, read_table
from tidelog.sources.monthly import MonthlyTable


def _parse_number_sql(field: StructField) -> str:
    pattern = (
        r"[+-]?[0-9]+(\.[0-9]+)?" if field.dataType == DoubleType() else "[+-]?[0-9]+"
    )
    trim_expr = f"trim({field.name}, ' ')"
    cast_expr = f"TRY_CAST({trim_expr} AS {field.dataType.simpleString()})"
    return f"""CASE WHEN regexp_full_match({trim_expr}, '{pattern}') AND isfinite({cast_expr})
        THEN {cast_expr} END"""


_NUMERIC_CASTS = {
    field.name: _parse_number_sql(field)
    for field in VISITS.schema
    if field.dataType != StringType() and field.name != "is_fraud"
}
_UNPARSEABLE_COLUMNS_SQL = ", ".join(
    f"CASE WHEN trim({name}, ' ') <> '' AND {_NUMERIC_CASTS[name]} IS NULL THEN '{name}' END"
    for name in sorted(_NUMERIC_CASTS)
)
_TYPED_IMPORTS = f"""(
    SELECT * REPLACE ({", ".join(f"{cast_expr} AS {name}" for name, cast_expr in _NUMERIC_CASTS.items())}),
           0::SMALLINT AS is_fraud, NULL::VARCHAR AS sync_mechanism,
           concat_ws(',', {_UNPARSEABLE_COLUMNS_SQL}) AS unreadable
    FROM visit_imports)"""
_REQUIRED_COLUMNS = (
    "id",
    "customer_id",
    "branch_id",
    "store_id",
    "cashier_id",
    "is_deleted",
)


def conform_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all staged rows to the target schema, fill defaults and list unparseable columns."""
    typed = cast_text_columns(discover_table(spark, data_dir, "visit_imports"), VISITS)
    conformed = fill_null_version(fill_defaults(typed, VISITS), VISITS)
    return conformed.select("row_no", *VISITS.columns, "unreadable")


CONFORM_IMPORTS_SQL = f"""
    SELECT row_no, {COLUMNS}, unreadable
    FROM (SELECT * REPLACE (coalesce(updated_at, 0) AS updated_at,
                            coalesce(is_deleted, 0::SMALLINT) AS is_deleted)
          FROM {_TYPED_IMPORTS})"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows that would violate the source's NOT NULL or primary key constraints."""
    staged = discover_table(spark, data_dir, "visit_imports")
    return find_constraint_violations(
        staged, read_table(spark, data_dir, "visits"), VISITS
    )


CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT row_no, '{rule}' AS rule, id FROM visit_imports WHERE {predicate}"
    for rule, predicate in {
        **{f"null_{name}": f"{name} IS NULL" for name in _REQUIRED_COLUMNS},
        "repeated_id": "id IN (SELECT id FROM visit_imports GROUP BY id HAVING count(*) > 1)",
        "existing_id": "id IN (SELECT id FROM visits)",
    }.items()
)


def bulk_load_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged rows into a new typed table, quarantine rejects and return the loaded rows."""
    work_dir = create_scratch_folder(spark, "import")
    table = MonthlyTable.open(work_dir / "visits", VISITS)
    staged = discover_table(spark, data_dir, "visit_imports")
    bulk_load(
        staged,
        table,
        work_dir / "rejected",
        taken=read_table(spark, data_dir, "visits"),
    )
    return table.read().select(*VISITS.columns)


BULK_LOAD_IMPORTS_SQL = f"""
    SELECT {COLUMNS} FROM {_TYPED_IMPORTS}
    WHERE unreadable = '' AND {" AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS)}
      AND id NOT IN (SELECT id FROM visits)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1"""
