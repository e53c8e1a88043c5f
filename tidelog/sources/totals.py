"""Per-group counts and sums, maintained incrementally by adding and retracting rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, when
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidelog.folders import Folder
from tidelog.functions.sums import MANTISSA_SUM_TYPE, decompose_amount, worth
from tidelog.sources.batches import KeyedTable
from tidelog.spec import BATCH_ID

_AGGREGATE_FIELDS = [
    StructField("rows", LongType()),
    StructField("mantissa", MANTISSA_SUM_TYPE),
]


class RunningTotals:
    """A persisted aggregate with a row count (`rows`) and one column's sum (`total`) per group.

    A null group key forms its own group, and a null amount counts as 0. Retracting an amount
    leaves no rounding error, regardless of its magnitude.
    """

    def __init__(
        self, folder: Folder, group_field: StructField, amount_column: str
    ) -> None:
        self.folder = folder
        self.group = group_field.name
        self.amount = amount_column
        schema = StructType(
            [group_field, StructField("scale", IntegerType()), *_AGGREGATE_FIELDS]
        )
        self._table = KeyedTable(folder / "sums", schema, [group_field.name, "scale"])

    def last_batch(self) -> int | None:
        return self._table.last_batch()

    def holds(self, batch_id: int) -> bool:
        return self._table.holds(batch_id)

    def book(self, changes_df: DataFrame, batch_id: int, anew: bool = False) -> None:
        """Add the rows whose `sign` is 1 and retract those whose `sign` is -1.

        Only affected groups are upserted, unless `anew` is set, which first resets all groups to
        zero. Replaying a batch is a no-op.
        """
        if self.holds(batch_id):
            return
        amount_parts = decompose_amount(col(self.amount), col("sign"))
        # Stored rows have a batch ID and incoming changes don't, so a single aggregation both
        # selects each group's latest stored row and adds the changes to it.
        combined_df = changes_df.select(
            self.group, col("sign").alias("rows"), *amount_parts
        ).unionByName(self._table.revisions(before=batch_id), allowMissingColumns=True)

        def build_aggregate(field: StructField) -> Column:
            delta = F.sum(when(isnull(BATCH_ID), col(field.name)))
            previous = coalesce(max_by(field.name, BATCH_ID), lit(0))
            total = (
                coalesce(delta, lit(0))
                if anew
                else delta.cast(field.dataType) + previous
            )
            return total.cast(field.dataType).alias(field.name)

        totals_df = combined_df.groupBy(self.group, "scale").agg(
            *map(build_aggregate, _AGGREGATE_FIELDS)
        )
        self._table.upsert(totals_df.where("rows IS NOT NULL"), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the totals of non-empty groups, either current or prior to batch `before`."""
        sums_by_scale_df = self._table.read(before).where("rows > 0")
        return sums_by_scale_df.groupBy(self.group).agg(
            F.sum("rows").alias("rows"),
            F.sum(worth(col("scale"), col("mantissa"))).alias("total"),
        )
