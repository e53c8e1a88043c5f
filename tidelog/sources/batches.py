"""Parquet tables with idempotent writes, partitioned by batch ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from tidelog.folders import Folder
from tidelog.operators.ranking import max_row_per_group
from tidelog.session import create_local_dataframe
from tidelog.sources.state import JsonStateStore
from tidelog.spec import BATCH_ID

_BATCH_DIR_PREFIX = f"{BATCH_ID}="


class BatchTable:
    """A table with one partition per batch, committed by a rename once fully written."""

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self.folder = folder
        self.schema = schema
        self._written_here: dict[int, Folder] = {}

    def batches(self) -> list[int]:
        names = (
            name for name in self.folder.names() if name.startswith(_BATCH_DIR_PREFIX)
        )
        return sorted(int(name.removeprefix(_BATCH_DIR_PREFIX)) for name in names)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it already exists. Can be passed to `foreachBatch`."""
        if self.holds(batch_id):
            return
        staging_dir = (self.folder / "_drafts").new_child(str(batch_id))
        try:
            df.select(*self.schema.fieldNames()).write.parquet(
                (staging_dir / "rows").path
            )
            self._written_here[batch_id] = (staging_dir / "rows").move_to(
                self._batch(batch_id)
            )
        finally:
            staging_dir.remove()

    def holds(self, batch_id: int) -> bool:
        return self._batch(batch_id).exists()

    def discard_own(self, before: int) -> None:
        """Delete this run's batches with IDs below `before`. Batches from earlier runs are kept."""
        for batch_id in [
            written_id for written_id in self._written_here if written_id < before
        ]:
            self._written_here.pop(batch_id).remove()

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `batch_id` column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        schema = StructType([*self.schema, StructField(BATCH_ID, LongType())])
        if not batch_ids:
            return create_local_dataframe(self.folder.spark, [], schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(self._batch(batch_id).path for batch_id in batch_ids))

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"{_BATCH_DIR_PREFIX}{batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, upserted in batches with increasing IDs.

    Each batch stores only its own rows. After `max_batches` batches, the next one compacts the
    table into a new base snapshot, which caps the number of batches a reader has to merge.
    Intended for aggregates, not for tables that grow in proportion to their input.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        max_batches: int = 32,
    ) -> None:
        self.key, self.max_batches = key, max_batches
        self._batches = BatchTable(folder, schema)
        self._bases = JsonStateStore(folder / "_bases")

    def holds(self, batch_id: int) -> bool:
        return self._batches.holds(batch_id)

    def last_batch(self) -> int | None:
        return max(self._batches.batches(), default=None)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows, which must have unique keys. Idempotent for a given `batch_id`."""
        active_ids = self._in_use(before=batch_id)
        if len(active_ids) < self.max_batches:
            self._batches.write(df, batch_id)
            return
        updates_df = df.select(
            *self._batches.schema.fieldNames(), lit(batch_id).alias(BATCH_ID)
        )
        snapshot_df = self._resolve(
            self._batches.read(active_ids).unionByName(updates_df)
        )
        self._batches.write(snapshot_df, batch_id)
        self._bases.append(batch_id=batch_id)
        # Keep the batches that were just compacted, as a reader may still be using them.
        self._batches.discard_own(before=active_ids[0])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state prior to the in-progress batch `before`."""
        return self._resolve(self.revisions(before))

    def revisions(self, before: int | None = None) -> DataFrame:
        """Return the row versions that `read` deduplicates, including their `batch_id`."""
        return self._batches.read(self._in_use(before))

    def _resolve(self, revisions_df: DataFrame) -> DataFrame:
        return max_row_per_group(revisions_df, self.key, [BATCH_ID]).drop(BATCH_ID)

    def _in_use(self, before: int | None) -> list[int]:
        batch_ids = [
            batch_id
            for batch_id in self._batches.batches()
            if before is None or batch_id < before
        ]
        base_id = (self._bases.last() or {}).get("batch_id")
        return (
            batch_ids[batch_ids.index(base_id) :] if base_id in batch_ids else batch_ids
        )
