"""Standard data quality checks for a replica of the visits table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, isnull, lit

from tidelog.analytics.reports import SAMPLE_COLUMNS, get_top_phones, get_oldest_visits
from tidelog.folders import Folder, materialize
from tidelog.operators.ranking import POSITION
from tidelog.operators.versions import current_rows
from tidelog.schemas import VISITS
from tidelog.session import run_concurrently


@dataclass(frozen=True)
class VerificationResult:
    stored_rows: int
    total_rows: int
    distinct_ids: int
    repeated_ids: int
    earliest_id: str | None
    top_phone: str | None
    top_points: float | None


def verify(log: DataFrame, reports_dir: Folder) -> VerificationResult:
    """Check that the current state has one row per id, write three reports and return a summary.

    Writes the Parquet tables `earliest_visits`, `top_phones` and `repeated_ids` to the new folder
    `reports_dir`. The current state is resolved with the same logic that readers use, and its row
    count is reconciled against the number of distinct ids in the raw log.
    """
    resolved = current_rows(log, VISITS).select(*SAMPLE_COLUMNS)
    versions_per_id = log.groupBy("id").agg(count("*").alias("versions"))
    current, id_counts = run_concurrently(
        reports_dir.spark,
        [partial(materialize, df, "verify") for df in (resolved, versions_per_id)],
    )
    repeated_ids = id_counts.where("versions > 1")
    counts = id_counts.unionByName(current.select("id"), allowMissingColumns=True).agg(
        coalesce(F.sum("versions"), lit(0)),
        count_if(isnull("versions")),
        count("versions"),
        count_if(col("versions") > 1),
    )

    def write_report(name: str, report: DataFrame) -> DataFrame:
        report.write.parquet((reports_dir / name).path)
        return reports_dir.spark.read.schema(report.schema).parquet(
            (reports_dir / name).path
        )

    def write_and_get_top_row(name: str, report: DataFrame, *columns: str) -> tuple:
        top_row = (
            write_report(name, report)
            .where(col(POSITION) == 1)
            .select(*columns)
            .first()
        )
        return top_row or (None,) * len(columns)

    metrics, earliest_visit, top_phone, _ = run_concurrently(
        reports_dir.spark,
        [
            counts.first,
            lambda: write_and_get_top_row(
                "earliest_visits", get_oldest_visits(current), "id"
            ),
            lambda: write_and_get_top_row(
                "top_phones", get_top_phones(current), "phone_number", "total_points"
            ),
            lambda: write_report(
                "repeated_ids", repeated_ids.orderBy(desc("versions"), "id")
            ),
        ],
    )
    result = VerificationResult(*metrics, *earliest_visit, *top_phone)
    if result.total_rows != result.distinct_ids:
        raise RuntimeError(
            f"{result.total_rows} current rows hold {result.distinct_ids} ids"
        )
    return result
