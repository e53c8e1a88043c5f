"""Conform rows to a table's schema and validate its constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, explode, isnull, lit, struct, trim
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from tidelog.folders import materialize
from tidelog.functions.numbers import read_number
from tidelog.functions.rows import concat_matching_labels, labels, quoted
from tidelog.spec import TableSpec


def conform(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select exactly the table's columns, matched by name and cast to their declared types."""
    complete_df = add_missing_columns(rows, spec)
    actual_schema = complete_df.schema
    casts = {
        field.name: F.col(quoted(field.name)).cast(field.dataType)
        for field in spec.schema
        if actual_schema[field.name].dataType != field.dataType
    }
    return complete_df.withColumns(casts).selectExpr(*map(quoted, spec.columns))


def add_missing_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add any missing table columns, filled with their default value or null."""
    missing_fields = find_new_columns(spec.schema, rows.schema)
    missing_required = [
        col.name
        for col in missing_fields
        if not col.nullable and col.name not in spec.defaults
    ]
    if missing_required:
        raise ValueError(
            f"rows for {spec.name} lack the required {', '.join(missing_required)}"
        )
    return rows.withColumns(
        {
            col.name: lit(spec.defaults.get(col.name)).cast(col.dataType)
            for col in missing_fields
        }
    )


def find_new_columns(
    schema: StructType, existing_schema: StructType
) -> list[StructField]:
    """Return the fields of `schema` whose names are not in `existing_schema`."""
    return [field for field in schema if field.name not in existing_schema.fieldNames()]


def cast_text_columns(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast staged string columns to their declared types without failing on invalid values.

    Blank strings become null. Unparseable values also become null, and the added `unreadable`
    column lists the columns that failed to parse. Other columns are passed through.
    """
    casts = {
        field.name: _read(F.col(field.name), field)
        for field in spec.schema
        if field.name in staged_df.columns
        and not isinstance(field.dataType, StringType)
    }
    non_blank_flags = struct(*((trim(name) != "").alias(name) for name in casts))
    parsed_df = staged_df.withColumns({**casts, "_given": non_blank_flags})
    failed_columns = concat_matching_labels(
        {name: F.col("_given")[name] & isnull(name) for name in casts}
    )
    return add_missing_columns(
        parsed_df.withColumn("unreadable", failed_columns).drop("_given"), spec
    )


def fill_defaults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace nulls in the columns that have a default."""
    return rows.fillna(dict(spec.defaults)) if spec.defaults else rows


def build_not_null_rules(rows: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Map `null_<column>` to its violation condition for each required column in `rows`."""
    return {
        f"null_{name}": isnull(name) for name in spec.required if name in rows.columns
    }


def find_conflicting_keys(
    staged_df: DataFrame, existing_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the staged keys that are duplicated or already exist.

    Each key has `_is_repeated`, `_is_existing` and `_first_row` (its minimum `row_no`). Conflicts
    are usually few, so they can be joined back without shuffling the staged rows.
    """
    key_cols = list(spec.key)
    staged_keys_df = staged_df.select(*key_cols, "row_no").dropna(subset=key_cols)
    all_keys_df = staged_keys_df.unionByName(
        existing_df.select(*key_cols), allowMissingColumns=True
    )
    key_stats_df = all_keys_df.groupBy(*key_cols).agg(
        (count("row_no") > 1).alias("_is_repeated"),
        bool_or(isnull("row_no")).alias("_is_existing"),
        F.min("row_no").alias("_first_row"),
    )
    conflicts_df = key_stats_df.where(
        "_first_row IS NOT NULL AND (_is_repeated OR _is_existing)"
    )
    return materialize(conflicts_df, "contested")


def find_constraint_violations(
    staged_df: DataFrame, existing_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return `row_no`, `rule` and the key for each not-null or uniqueness violation in staging."""
    key_name = "_".join(spec.key)
    rules = {
        **build_not_null_rules(staged_df, spec),
        f"repeated_{key_name}": F.col("_is_repeated"),
        f"existing_{key_name}": F.col("_is_existing"),
    }
    flagged_df = staged_df.join(
        find_conflicting_keys(staged_df, existing_df, spec), list(spec.key), "left"
    )
    return flagged_df.select("row_no", explode(labels(rules)).alias("rule"), *spec.key)


def _read(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return read_number(text, field.dataType)
    return text.try_cast(field.dataType)
