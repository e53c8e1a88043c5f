"""Shared SQL fragments for the plans' DuckDB queries."""

from pyspark.sql.types import DoubleType, StringType, StructField

from tidelog.schemas import SOURCE_VISITS, VISITS
from tidelog.spec import TableSpec

COLUMNS = ", ".join(VISITS.columns)
STORED_COLUMNS = COLUMNS.replace("updated_at", "coalesce(updated_at, 0) AS updated_at")
CHANGE_TIME = "coalesce(updated_at, created_at)"
WATERMARK = "(SELECT coalesce(max(updated_at), 0) FROM visit_log)"
NEXT_BATCH_ID = "(SELECT coalesce(max(batch_id), 0) + 1 FROM visit_log)"


def day_of(millis: str) -> str:
    return f"CAST(epoch_ms(coalesce({millis}, 0)) AS DATE)"


def month_of(millis: str) -> str:
    return f"CAST(year({day_of(millis)}) * 100 + month({day_of(millis)}) AS INTEGER)"


def window_start_of(millis: str, width: int) -> str:
    return f"({millis} - ({millis} % {width} + {width}) % {width})"


def millis_of(timestamp: str) -> str:
    return f"({window_start_of(f'epoch_us({timestamp})', 1000)} // 1000)"


def select_current_rows(log: str) -> str:
    return f"""(SELECT * FROM {log}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, batch_id DESC) = 1)"""


def select_source_batch(condition: str, source: str = "visits") -> str:
    """Build a subquery that formats matching source rows as the next `visit_log` batch."""
    return f"""(SELECT {STORED_COLUMNS}, {NEXT_BATCH_ID} AS batch_id
        FROM (SELECT * FROM {source} WHERE {condition}))"""


def union_log_with(batch: str) -> str:
    return (
        f"(SELECT {COLUMNS}, batch_id FROM visit_log UNION ALL SELECT * FROM {batch})"
    )


def visits_equal(left: str, right: str) -> str:
    predicates = (
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in VISITS.columns
    )
    return f"({' AND '.join(predicates)})"


def select_top_phones(current_visits: str) -> str:
    return f"""
        SELECT CAST(row_number() OVER (
                   ORDER BY sum(points) DESC NULLS LAST, phone_number NULLS LAST
               ) AS INTEGER) AS position,
               phone_number, count(*) AS visits, sum(points) AS total_points
        FROM {current_visits} GROUP BY phone_number QUALIFY position <= 10"""


CREATED_MONTH = month_of("created_at")
CURRENT_ROWS = select_current_rows("visit_log")
DISTINCT_VERSIONS = """(SELECT * FROM visit_log
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY batch_id DESC) = 1)"""
SOURCE = select_source_batch("true")
DELTA = select_source_batch(f"{CHANGE_TIME} >= {WATERMARK}")
FULL_LOAD = select_source_batch(f"{CHANGE_TIME} >= 0")
SYNCED_LOG = union_log_with(DELTA)


def extract_json_integer(document: str, path: str, data_type: str = "BIGINT") -> str:
    return f"""CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string({document}, '{path}') AS {data_type}) END"""


def _extract_image_value(column: StructField) -> str:
    path = f"$.{column.name}"
    json_type = f"json_type(image, '{path}')"
    text = f"json_extract_string(image, '{path}')"
    if column.dataType == StringType():
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END"
    if column.dataType == DoubleType():
        return f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {text}::DOUBLE END"
    return extract_json_integer("image", path, column.dataType.simpleString())


def _has_duplicate_keys(document: str, keys: list[str]) -> str:
    matched_keys = (
        f"[name FOR name IN json_keys({document}) IF list_contains({keys}, name)]"
    )
    return f"len({matched_keys}) > len(list_distinct({matched_keys}))"


def select_parsed_messages(spec: TableSpec) -> str:
    """Build a subquery of all CDC messages with their parse status and row image typed by `spec`."""
    values = ", ".join(
        f"{_extract_image_value(column)} AS {column.name}" for column in spec.schema
    )
    has_type_mismatch = " OR ".join(
        f"({name} IS NULL AND json_type(image, '$.{name}') <> 'NULL')"
        for name in spec.columns
    )
    return f"""(
    WITH documents AS MATERIALIZED (
        SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM visit_changes),
    envelopes AS (
        SELECT *, json_extract_string(document, '$.op') AS op,
               {extract_json_integer("document", "$.ts_ms")} AS ts_ms,
               json_extract(document, if(op = 'd', '$.before', '$.after')) AS image
        FROM documents)
    SELECT *, CASE WHEN payload IS NULL THEN 'tombstone'
                   WHEN json_type(document) IS DISTINCT FROM 'OBJECT'
                        OR {_has_duplicate_keys("document", ["op", "ts_ms", "before", "after"])}
                        OR {_has_duplicate_keys("image", spec.columns)} THEN 'bad_json'
                   WHEN op IS NULL OR op NOT IN ('c', 'u', 'd') OR ts_ms IS NULL THEN 'bad_envelope'
                   WHEN id IS NULL OR {has_type_mismatch} THEN 'bad_image'
                   ELSE 'ok' END AS status
    FROM (SELECT *, {values} FROM envelopes))"""


MESSAGES = select_parsed_messages(SOURCE_VISITS)
CHANGES = f"(SELECT * FROM {MESSAGES} WHERE status = 'ok')"
LATEST_EVENTS = f"""(SELECT * FROM {CHANGES}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, feed_offset DESC) = 1)"""
