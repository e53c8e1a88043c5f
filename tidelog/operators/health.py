"""Table health checks: freshness, timestamp anomalies, bloat, column profiles and foreign keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StructType

from tidelog.functions.rows import labels, quoted
from tidelog.functions.times import HOUR_MS
from tidelog.operators.delta import marks
from tidelog.session import create_local_dataframe
from tidelog.operators.skew import salted_join
from tidelog.spec import BATCH_ID, MONTH, TableSpec

# This falls in 1973 as epoch milliseconds, and in the year 5138 as epoch seconds.
_EPOCH_SECONDS_THRESHOLD = 100_000_000_000


def check_freshness(
    log_df: DataFrame, spec: TableSpec, by: str, now_ms: int, max_lag_ms: int = HOUR_MS
) -> DataFrame:
    """Return the watermark lag per value of the required column `by`, and overall (`by` null)."""
    watermarks_df = marks(log_df, spec, by)
    overall_df = watermarks_df.agg(coalesce(F.max("mark"), lit(0)).alias("mark"))
    lag = now_ms - col("mark")
    return watermarks_df.unionByName(overall_df, allowMissingColumns=True).select(
        by,
        col("mark").alias("newest_version"),
        lag.alias("lag_ms"),
        (lag > max_lag_ms).alias("stale"),
    )


def find_time_anomalies(
    source_df: DataFrame, spec: TableSpec, now_ms: int
) -> DataFrame:
    """Return each source row once per timestamp `anomaly` that could cause an incorrect sync."""
    version = spec.millis(spec.version)
    created = spec.millis(spec.created)
    anomalies = {
        "future_version": version > now_ms,
        "version_before_creation": version < created,
        "undated": version.isNull() & created.isNull(),
        "no_creation_time": version.isNotNull() & created.isNull(),
        "seconds_not_ms": (created > 0) & (created < _EPOCH_SECONDS_THRESHOLD),
    }
    return source_df.withColumn("anomaly", explode(labels(anomalies)))


def profile_months(log_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the log's current rows and the rows compaction would remove, per creation month."""
    key_months_df = log_df.groupBy(*spec.key, spec.month().alias(MONTH)).agg(
        count("*").alias("_rows"),
        F.max(struct(spec.millis(spec.version).alias("version"), BATCH_ID)).alias(
            "_newest"
        ),
    )
    rank = row_number().over(Window.partitionBy(*spec.key).orderBy(desc("_newest")))
    current_count = count_if(col("_rank") == 1)
    return (
        key_months_df.withColumn("_rank", rank)
        .groupBy(MONTH)
        .agg(
            F.sum("_rows").alias("stored_rows"),
            count("*").alias("distinct_ids"),
            current_count.alias("current_rows"),
            (count("*") - current_count).alias("moved_ids"),
            (F.sum("_rows") - current_count).alias("surplus_rows"),
            F.max("_newest.version").alias("newest_version"),
        )
    )


def profile_columns(
    dfs_by_side: Mapping[str, DataFrame], schema: StructType
) -> DataFrame:
    """Count rows, nulls, defaults ('' or 0) and distinct values per `side` and `column_name`.

    All columns are profiled in one pass. Values are unpivoted into narrow rows, and map-side
    aggregation combines duplicates before the shuffle.
    """
    unpivoted_df = reduce(
        DataFrame.unionByName,
        (
            _unpivot_columns(df, schema, side_index)
            for side_index, df in enumerate(dfs_by_side.values())
        ),
    )
    is_null = expr("text IS NULL AND whole IS NULL AND real IS NULL")
    metrics = {
        "total_rows": F.sum("count"),
        "null_rows": F.sum(when(is_null, col("count"))),
        "default_rows": F.sum(
            when(expr("text = '' OR whole = 0 OR real = 0"), col("count"))
        ),
        "distinct_values": count_if(~is_null),
    }
    stats_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy("side_no", "column_no")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    all_columns_df = create_local_dataframe(
        unpivoted_df.sparkSession,
        [
            (*side, *column)
            for side in enumerate(dfs_by_side)
            for column in enumerate(schema.fieldNames())
        ],
        "side_no int, side string, column_no int, column_name string",
    )
    profile_df = all_columns_df.join(stats_df, ["side_no", "column_no"], "left")
    return profile_df.select("side", "column_name", *metrics).fillna(0)


def _unpivot_columns(df: DataFrame, schema: StructType, side_index: int) -> DataFrame:
    """Unpivot to one row per value, using typed columns to avoid casting numbers to strings."""

    def build_value_expr(value_col: str, data_type: str) -> str:
        cases = " ".join(
            f"WHEN column_no = {index} THEN CAST({quoted(field.name)} AS {data_type})"
            for index, field in enumerate(schema)
            if _value_column_for(field.dataType) == value_col
        )
        return f"CAST({f'CASE {cases} END' if cases else 'NULL'} AS {data_type}) AS {value_col}"

    exploded_df = df.selectExpr(
        "*", f"explode(sequence(0, {len(schema) - 1})) AS column_no"
    )
    exprs = (
        build_value_expr("text", "string"),
        build_value_expr("whole", "bigint"),
        build_value_expr("real", "double"),
    )
    return exploded_df.selectExpr(f"{side_index} AS side_no", "column_no", *exprs)


def _value_column_for(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    return "real" if isinstance(data_type, DoubleType | FloatType) else "text"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from the `<name>_id` column to the `parents` table.

    If `owner` is set, the row and its parent must also have the same `<owner>_id`.
    """

    name: str
    parents: DataFrame
    owner: str | None = None


def find_foreign_key_violations(
    df: DataFrame, key_cols: Sequence[str], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the row key, `problem` and `bad_key` for every foreign key violation.

    Spark broadcasts parent tables whose files are small. Otherwise, skewed join keys are salted
    across several tasks.
    """
    violations, joined_df = [], df
    for fk in foreign_keys:
        fk_col, parent_col = f"{fk.name}_id", f"_{fk.name}"
        checks = {f"unknown_{fk.name}": isnull(parent_col)}
        parent_value = lit(True)
        if fk.owner:
            owner_col = f"{fk.owner}_id"
            parent_value = struct(owner_col)
            checks[f"{fk.name}_of_other_{fk.owner}"] = col(parent_col)[
                owner_col
            ] != col(owner_col)
        parent_df = fk.parents.select(fk_col, parent_value.alias(parent_col))
        joined_df = salted_join(
            joined_df, parent_df, [fk_col], key_cols, "left", measured_on=df
        )
        violations += [
            when(
                condition,
                struct(lit(problem).alias("problem"), col(fk_col).alias("bad_key")),
            )
            for problem, condition in checks.items()
        ]
    return joined_df.select(*key_cols, inline(array(*violations))).where(
        isnotnull("problem")
    )
