"""Job state that persists between runs, stored as small files."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame

from tidelog.folders import Folder

MATCH_ALL_PREDICATE = "true"


class JsonStateStore:
    """Numbered JSON records. The latest is the current state; older ones form an audit trail."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def last(self) -> dict | None:
        record_count = self._length()
        return (
            json.loads(self.folder.read_text(self._name(record_count - 1)))
            if record_count
            else None
        )

    def append(self, **record: object) -> None:
        timestamped_record = {**record, "recorded_at": datetime.now(UTC).isoformat()}
        self.folder.write_text(
            self._name(self._length()), json.dumps(timestamped_record)
        )

    def _length(self) -> int:
        """Count records by binary search, since listing years of half-hourly files is slow."""
        upper_bound = 1
        while not self._is_free(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=self._is_free
        )

    def _is_free(self, index: int) -> bool:
        return not (self.folder / self._name(index)).exists()

    @staticmethod
    def _name(index: int) -> str:
        return f"{index:010d}.json"


class Ledger:
    """Per-table watermarks, stored separately from the sync targets."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @classmethod
    def starting_from(cls, folder: Folder, watermarks_df: DataFrame) -> Ledger:
        """Seed a store from a DataFrame with one (`table_name`, `watermark`) row per table."""
        store = cls(folder)
        for table, watermark in watermarks_df.select(
            "table_name", "watermark"
        ).collect():
            store.override(table, watermark)
        return store

    def mark(self, table: str) -> int:
        """Return the watermark that the table's next sync starts from, or 0 if it has none."""
        record = self._journal(table).last()
        return record["mark"] if record else 0

    def advance(self, table: str, watermark: int) -> None:
        """Advance the watermark after a successful write. A lower value is ignored."""
        if watermark > self.mark(table):
            self._journal(table).append(mark=watermark, set_by="sync")

    def override(self, table: str, watermark: int) -> None:
        """Set the watermark manually, for example to rewind it and reprocess changes."""
        self._journal(table).append(mark=watermark, set_by="operator")

    def _journal(self, table: str) -> JsonStateStore:
        return JsonStateStore(self.folder / f"table={quote(table, safe='')}")


class RowFilterStore:
    """A target's filter on source rows, stored with the target so that every job applies it."""

    def __init__(self, folder: Folder) -> None:
        self._journal = JsonStateStore(folder)
        record = self._journal.last() or {}
        self.condition: str = record.get("condition", MATCH_ALL_PREDICATE)
        self.marks_by: str | None = record.get("marks_by")

    def record(self, condition: str, watermark_group_column: str | None) -> None:
        """Store a SQL predicate and, optionally, a column with a separate watermark per value."""
        self._journal.append(condition=condition, marks_by=watermark_group_column)
        self.condition, self.marks_by = condition, watermark_group_column


class WatermarkHolds:
    """Markers that a target is complete only up to a watermark below its highest version.

    A partially failed append may already have written its latest row, and rebuilding one month
    writes recent rows for that month only. Either would advance the watermark past changes that
    were never copied. Syncs therefore start from the lowest hold until one of them succeeds.
    """

    def __init__(self, folder: Folder) -> None:
        self._active = folder / "active"
        self._released = folder / "released"

    def lowest(self) -> int | None:
        return min(self._marks().values(), default=None)

    def hold(self, watermark: int) -> Folder:
        """Create a hold so that the next sync starts no later than `watermark`."""
        return self._active.new_child(str(watermark))

    def is_active(self, name: str) -> bool:
        return (self._active / name).exists()

    def release(self, name: str) -> None:
        """Release the named hold, unless a sync has already released it."""
        if self.is_active(name):
            (self._active / name).move_to(self._released / name)

    @contextmanager
    def appending_from(self, watermark: int) -> Iterator[None]:
        """Guard an append of all changes from `watermark`; success releases holds at or above it."""
        covered_holds = [
            name for name, value in self._marks().items() if value >= watermark
        ]
        append_hold = self.hold(watermark)
        yield
        for name in covered_holds:
            self.release(name)
        append_hold.remove()

    def _marks(self) -> dict[str, int]:
        return {name: int(name.partition("_")[0]) for name in self._active.names()}
