"""Filter the rows of a monthly table by physical location, without shuffling them.

A job selects rows using a few narrow columns. Their locations are encoded as bitmaps with one bit
per stored row, small enough to broadcast to the tasks that scan the full rows. Locations also show
which rows are already clustered by month and can be written by the task that scans them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    map_from_entries,
    struct,
)

from tidelog.folders import Folder, materialize
from tidelog.operators.joins import BROADCAST_BYTES
from tidelog.session import fork_session_with_size_limit, create_local_dataframe
from tidelog.spec import MONTH

ROW_LOCATION_COLUMNS = (MONTH, "_file", "_row")

# Each file is divided into blocks of rows, each with a bitmap of this many 64-bit words.
_WORDS_PER_BLOCK = 64
_BLOCK_INDEX_SQL = f"_row div {64 * _WORDS_PER_BLOCK}"
_WORD_INDEX_SQL = f"int(_row div 64 % {_WORDS_PER_BLOCK})"
_BIT_MASK_SQL = "shiftleft(1L, int(_row % 64))"

# Estimated size of a block in a broadcast hash table, including its file name.
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + 200

# A run is one month's rows within a file chunk. A long run justifies its own output file.
LONG_RUN_ROWS = 10_000
_ROWS_PER_CHUNK = 100_000
_RUN_ID_SQL = f"xxhash64({MONTH}, _file, _row div {_ROWS_PER_CHUNK})"

# Spark sizes tasks by compressed bytes, but rows take about ten times as much memory in a sort.
_SORT_INPUT_BYTES = 16 * 2**20
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def create_rewrite_session(spark: SparkSession) -> SparkSession:
    """Create a session with scan partitions small enough to sort in memory and write directly."""
    return fork_session_with_size_limit(
        spark, [_MAX_PARTITION_BYTES_KEY], _SORT_INPUT_BYTES
    )


def create_ranking_session(spark: SparkSession) -> SparkSession:
    """Create a session with scan and shuffle partitions sized to sort row locations in memory."""
    return fork_session_with_size_limit(
        spark,
        [_MAX_PARTITION_BYTES_KEY, _ADVISORY_PARTITION_SIZE_KEY],
        _SORT_INPUT_BYTES,
    )


def with_row_locations(df: DataFrame) -> DataFrame:
    """Add the `_file` and `_row` location columns to a DataFrame read directly from Parquet."""
    return df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )


def select_rows_at(
    df: DataFrame, locations_df: DataFrame, work_dir: Folder
) -> DataFrame:
    """Return the rows whose location is in `locations_df`.

    `df` must come from `with_row_locations`. The result is readable only while `work_dir` exists.
    """
    return _join_on_locations(df, locations_df, "left_semi", work_dir)


def exclude_rows_at(
    df: DataFrame, locations_df: DataFrame, work_dir: Folder
) -> DataFrame:
    """Return the rows whose location is not in `locations_df`.

    `df` must come from `with_row_locations`. The result is readable only while `work_dir` exists.
    """
    return _join_on_locations(df, locations_df, "left_anti", work_dir)


def rebalance_by_month(rows: DataFrame) -> DataFrame:
    """Repartition rows to minimize small files in a write partitioned by month.

    Rebalancing coalesces a small month into one file and splits a large one across tasks. Rows
    from `with_row_locations` can be rescanned, so their long runs are detected and skip that
    shuffle. Only one ID per long run is collected to the driver.
    """
    long_run_ids = []
    if set(ROW_LOCATION_COLUMNS) <= set(rows.columns):
        run_counts_df = rows.groupBy(expr(_RUN_ID_SQL).alias("_run")).count()
        long_run_ids = (
            run_counts_df.where(col("count") >= LONG_RUN_ROWS).select("_run").collect()
        )
    if not long_run_ids:
        return rows.hint("rebalance", MONTH)
    long_runs_df = broadcast(
        create_local_dataframe(rows.sparkSession, long_run_ids, "_run bigint")
    )
    join_condition = expr(f"{_RUN_ID_SQL} = _run")
    rebalanced_df = rows.join(long_runs_df, join_condition, "left_anti").hint(
        "rebalance", MONTH
    )
    return rows.join(long_runs_df, join_condition, "left_semi").union(rebalanced_df)


def _join_on_locations(
    df: DataFrame, locations_df: DataFrame, how: str, work_dir: Folder
) -> DataFrame:
    bitmaps_df = materialize(
        _build_location_bitmaps(locations_df), "bitmaps", within=work_dir
    )
    # Bitmaps compress too well for Spark to tell from file size whether they can be broadcast.
    can_broadcast = bitmaps_df.count() * _BLOCK_BYTES <= BROADCAST_BYTES
    join_conditions = [
        df[MONTH] == bitmaps_df["month"],
        df["_file"] == bitmaps_df["file"],
        expr(_BLOCK_INDEX_SQL) == bitmaps_df["block"],
        bitmaps_df["words"][expr(_WORD_INDEX_SQL)].bitwiseAND(expr(_BIT_MASK_SQL)) != 0,
    ]
    return df.join(
        bitmaps_df.hint("broadcast" if can_broadcast else "merge"), join_conditions, how
    )


def _build_location_bitmaps(locations_df: DataFrame) -> DataFrame:
    """Build a `words` bitmap for each `month`, `file` and `block` containing a given location."""
    block_cols = ["month", "file", "block"]
    bits_df = locations_df.selectExpr(
        MONTH, "_file", _BLOCK_INDEX_SQL, _WORD_INDEX_SQL, _BIT_MASK_SQL
    ).toDF(*block_cols, "word", "bit")
    words_df = bits_df.groupBy(*block_cols, "word").agg(bit_or("bit").alias("bits"))
    bits_by_word = map_from_entries(collect_list(struct("word", "bits"))).alias("found")
    dense_words_sql = f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), word -> coalesce(found[word], 0L)) AS words"
    return (
        words_df.groupBy(*block_cols)
        .agg(bits_by_word)
        .selectExpr(*block_cols, dense_words_sql)
    )
