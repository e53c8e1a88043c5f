"""Sums of doubles that support exact retraction of any amount.

A floating-point sum does not recover when a huge value, an infinity or a NaN is added and later
subtracted. Each amount is therefore decomposed into a power-of-two `scale` and a decimal
`mantissa`. Mantissas with the same scale sum exactly, and the few per-scale subtotals are combined
only on read.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log2,
    when,
)
from pyspark.sql.types import DecimalType

from tidelog.functions.numbers import is_finite

# One digit below the maximum precision, at which Spark drops fractional digits on addition.
MANTISSA_SUM_TYPE = DecimalType(37, 17)

_SCALE_BITS = 16
_LOWEST, _HIGHEST = -67, 63

# Each non-finite value is counted under its own sentinel scale.
_PLUS_INFINITY, _MINUS_INFINITY, _NAN = 64, 65, 66


def decompose_amount(amount: Column, sign: Column) -> list[Column]:
    """Split an amount into scale and mantissa. `sign` is 1 to add or -1 to retract; null is 0."""
    amount = coalesce(amount.cast("double"), lit(0.0))
    magnitude = coalesce(floor(log2(F.abs(amount)) / _SCALE_BITS), lit(0))
    finite_scale = greatest(least(magnitude, lit(_HIGHEST)), lit(_LOWEST))
    scale = (
        when(is_finite(amount), finite_scale)
        .when(isnan(amount), _NAN)
        .when(amount > 0, _PLUS_INFINITY)
        .otherwise(_MINUS_INFINITY)
    )
    mantissa = when(is_finite(amount), amount / _scale_factor(finite_scale)).otherwise(
        1.0
    )
    signed_mantissa = (sign * mantissa).cast(MANTISSA_SUM_TYPE)
    return [scale.cast("int").alias("scale"), signed_mantissa.alias("mantissa")]


def worth(scale: Column, mantissa: Column) -> Column:
    """Convert a scale and its mantissa sum back to a double. A null sum returns 0."""
    factor = (
        when(scale == _PLUS_INFINITY, float("inf"))
        .when(scale == _MINUS_INFINITY, float("-inf"))
        .when(scale == _NAN, float("nan"))
        .otherwise(_scale_factor(scale))
    )
    return when(mantissa != 0, mantissa.cast("double") * factor).otherwise(0.0)


def _scale_factor(scale: Column) -> Column:
    return F.pow(lit(2.0), scale * _SCALE_BITS)
