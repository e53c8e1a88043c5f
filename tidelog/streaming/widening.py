"""Schema evolution for change feeds: add a target column for each new field in the row images."""

import logging
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, from_json, map_filter, map_keys, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField

from tidelog.folders import Folder, materialize, workspace
from tidelog.operators.delta import as_stored
from tidelog.sources.state import JsonStateStore
from tidelog.sources.version_log import VersionLog
from tidelog.spec import BATCH_ID, MONTH
from tidelog.streaming.envelope import DELETE
from tidelog.streaming.feed import ChangeFeed

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class NewField:
    """A field absent from the feed's declared schema, and the lowest offset where it is non-null.

    `column` is the field name, with underscores appended to avoid case-insensitive collisions.
    """

    name: str
    column: str
    first_offset: int


class SchemaEvolvingLog:
    """Appends inserts and updates to a version log, adding columns as new fields appear.

    New columns have string type: strings are stored unchanged and other values as JSON. This
    avoids data loss and keeps the column type independent of which value arrives first. A feed
    with more than `max_fields` new fields is treated as malformed and fails the streaming query.
    """

    def __init__(self, log: VersionLog, max_fields: int = 1000) -> None:
        self.log, self.max_fields = log, max_fields
        self._journal = JsonStateStore(log.folder / "_new_fields")

    def new_fields(self) -> list[NewField]:
        return [
            NewField(*field) for field in (self._journal.last() or {}).get("fields", [])
        ]

    def follow(self, feed: ChangeFeed, progress: Folder) -> StreamingQuery:
        after_image = from_json("payload", "after map<string, string>")["after"]
        declared_cols = feed.spec.columns
        extra_map = map_filter(
            after_image, lambda k, v: ~k.isin(declared_cols) & v.isNotNull()
        )
        changes = feed.changes(self.log.spark).where(col("op") != DELETE)
        events = changes.where(self.log.scope.condition).select(
            "feed_offset",
            struct(*declared_cols).alias("declared"),
            extra_map.alias("extra"),
        )
        return feed.for_each_batch(events, self._append, progress)

    def _append(self, events: DataFrame, _: int) -> None:
        with workspace(self.log.spark, "batch") as work_dir:
            events = materialize(events, "events", within=work_dir)
            extra_cols = (
                col("extra")[f.name].alias(f.column) for f in self._widen(events)
            )
            rows = as_stored(events.select("declared.*", *extra_cols), self.log.spec)
            self.log.append_batch(rows, self.log.position())

    def _widen(self, events: DataFrame) -> list[NewField]:
        offsets = events.select(explode(map_keys("extra")).alias("name"), "feed_offset")
        min_offsets = (
            offsets.groupBy("name").agg(F.min("feed_offset")).limit(self.max_fields + 1)
        )
        known_fields = self.new_fields()
        fields = {field.name: field for field in known_fields}
        for name, offset in sorted(min_offsets.collect()):
            if name not in fields:
                logger.warning(
                    "%s: the feed has the new field %r", self.log.spec.name, name
                )
                fields[name] = NewField(
                    name, self._free_name(name, list(fields.values())), offset
                )
            elif offset < fields[name].first_offset:
                fields[name] = replace(fields[name], first_offset=offset)
        if len(fields) > self.max_fields:
            raise ValueError(f"the feed has more than {self.max_fields} new fields")

        if list(fields.values()) != known_fields:
            self._journal.append(fields=list(map(astuple, fields.values())))
        required_cols = (field.column for field in fields.values())
        missing_cols = [
            name for name in required_cols if name not in self.log.spec.columns
        ]
        if missing_cols:
            self.log.add_columns(
                [StructField(name, StringType()) for name in missing_cols]
            )
        return list(fields.values())

    def _free_name(self, name: str, fields: list[NewField]) -> str:
        reserved_names = [
            "",
            BATCH_ID,
            MONTH,
            *self.log.spec.columns,
            *(f.column for f in fields),
        ]
        while name.lower() in map(str.lower, reserved_names):
            name += "_"
        return name
