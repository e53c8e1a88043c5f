"""Row-level expressions over multiple columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, concat_ws, expr, when


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def build_in_predicate(name: str, values: Iterable[str]) -> str:
    """Build a SQL IN predicate for a string column, or `false` if there are no values."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    literals = ", ".join(f"'{value}'" for value in sorted(escaped))
    return f"{quoted(name)} IN ({literals})" if literals else "false"


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns, for comparing rows without shuffling them in full.

    Spark's hash skips nulls, so each value is prefixed with a null flag. Otherwise, moving a value
    to an adjacent null column would not change the hash.
    """
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return expr(f"xxhash64({hash_args})")


def labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return array_compact(
        array(*(when(cond, label) for label, cond in conditions.items()))
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the matching labels as a sorted, comma-separated string, empty if none match."""
    return concat_ws(
        ",", *(when(conditions[label], label) for label in sorted(conditions))
    )
