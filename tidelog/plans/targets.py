"""Helpers for creating and reading the plans' target tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tidelog.folders import create_scratch_folder
from tidelog.functions.rows import build_in_predicate
from tidelog.schemas import VISITS
from tidelog.sources.dataset import read_table
from tidelog.sources.places import create_rewrite_session, with_row_locations
from tidelog.sources.version_log import VersionLog
from tidelog.spec import BATCH_ID, MONTH


def create_empty_target(spark: SparkSession) -> VersionLog:
    return VersionLog.open(create_scratch_folder(spark, "target") / VISITS.name, VISITS)


def create_target_from_log(spark: SparkSession, data_dir: str) -> VersionLog:
    """Create a scratch copy of `visit_log`, partitioned by month, that a plan can modify."""
    target = create_empty_target(spark)
    target.append(
        with_row_locations(
            read_table(create_rewrite_session(spark), data_dir, "visit_log")
        )
    )
    return target


def build_store_filter(spark: SparkSession, data_dir: str) -> str:
    """Build a SQL predicate matching visits from stores on the sync allowlist."""
    allowed_stores = (
        read_table(spark, data_dir, "stores")
        .where("sync_listed = 1")
        .select("store_id")
    )
    return build_in_predicate(
        "store_id", [store_id for (store_id,) in allowed_stores.collect()]
    )


def read_stored_visits(target: VersionLog) -> DataFrame:
    """Read all stored rows, including the month partition column but not the batch ID."""
    return target.read().select(*VISITS.columns, MONTH)


def count_rows_after_batches(target: VersionLog, batch_ids: list[int]) -> list[int]:
    """Return the target's cumulative row count after each given batch, using a single scan."""
    if not batch_ids:
        return []
    counts = (count_if(col(BATCH_ID) <= batch_id) for batch_id in batch_ids)
    return list(target.read().agg(*counts).first())
