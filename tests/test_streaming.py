"""Tests for the CDC feed. All payloads are synthetic, and many are intentionally malformed."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.compare import collect_sorted_rows
from tests.datasets import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_cdc_event,
    message,
    moment,
    table,
    visit,
    write_table,
)
from tests.support import column, inject_crash, create_version_log, get_physical_plan
from tidelog.jobs.maintenance import compact, retain
from tidelog.jobs.sync import set_scope
from tidelog.schemas import FEED_MESSAGES, SOURCE_VISITS, VISITS
from tidelog.session import create_local_dataframe
from tidelog.sources.batches import BatchTable
from tidelog.sources.dataset import read_table
from tidelog.sources.version_log import VersionLog
from tidelog.streaming.envelope import decode, decode_valid_changes
from tidelog.streaming.feed import ChangeFeed, from_kafka, create_replay_feed
from tidelog.streaming.handover import HybridVersionLog
from tidelog.streaming.landing import (
    DecodedFeed,
    MirrorTable,
    stream_to_target,
    land_changes,
    build_landing_schema,
)
from tidelog.streaming.summaries import (
    WindowedChangeTotals,
    StreamingTotals,
    InactivityGaps,
)
from tidelog.streaming.widening import SchemaEvolvingLog

VALID_PAYLOAD = '{"op": "c", "ts_ms": 1, "after": {"id": "a"}}'


def with_field(field: str) -> str:
    return VALID_PAYLOAD.replace('"id": "a"', f'"id": "a", {field}')


PAYLOADS_BY_STATUS = {
    "tombstone": [None],
    "bad_json": [
        *(
            "",
            " ",
            "null",
            "7",
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD.replace('"', "'"),
        ),
        *(
            VALID_PAYLOAD + suffix
            for suffix in (" x", VALID_PAYLOAD, "]", ", 1", ", 1]")
        ),
        with_field('"points": NaN'),
        *map(
            with_field, ('"id": "b"', '"seen": 1, "\\u0073een": 1', '"x": 1, "x": NaN')
        ),
        VALID_PAYLOAD.replace('"op"', '"ts_ms": 2, "op"'),
        with_field('"x": 1, "x": 2') + " x",
    ],
    "bad_envelope": [
        "{}",
        *(
            VALID_PAYLOAD.replace('"c"', op)
            for op in ('"C"', '"c "', '"r"', "null", '["c"]')
        ),
        *(
            VALID_PAYLOAD.replace("1", ts_ms)
            for ts_ms in ('"1"', "1.0", "1e3", "null", "true", "9" * 20)
        ),
    ],
    "bad_image": [
        VALID_PAYLOAD.replace('"c"', '"d"'),
        *map(with_field, ('"x": 1, "x": 2, "seen": 1.0', '"seen": {"x": 1, "x": 2}')),
        *(
            VALID_PAYLOAD.replace('{"id": "a"}', image)
            for image in ("null", "{}", "[]", '"a"', '{"id": 7}')
        ),
        *map(
            with_field,
            ('"seen": 1.0', '"seen": "1"', '"seen": true', '"seen": 2147483648'),
        ),
        *map(
            with_field,
            ('"is_fraud": 32768', f'"created_at": {2**63}', '"points": "NaN"'),
        ),
        *map(with_field, ('"phone_number": 5', '"channel": {}', '"order_id": false')),
    ],
    "ok": [
        VALID_PAYLOAD,
        ' \n{"after":{"\\u0069d":""},"ts_ms":-1,"\\u006fp":"\\u0075"}\t',
        '{"op": "d", "ts_ms": 1, "before": {"id": "a"}, "after": 7}',
        '{"op": "u", "ts_ms": 1, "before": {"id": 7}, "after": {"id": "a"}}',
        *map(
            with_field,
            ('"seen": null', '"points": 1e3', f'"points": {10**50}', '"ID": 7'),
        ),
        with_field('"extra": {"seen": "deep inside"}'),
        *map(with_field, ('"x": 1, "x": 2', '"extra": {"id": 1, "id": 2}')),
        VALID_PAYLOAD.replace('"op"', '"source": {"x": 1, "x": 2}, "source": 3, "op"'),
        VALID_PAYLOAD.replace('"op"', '"before": {"id": 1, "id": 2}, "op"'),
        VALID_PAYLOAD.replace('"op"', '"before": [7], "x": 1, "x": 2, "op"'),
    ],
}


class FakeChangeFeed:
    """A file-backed change feed that tests append to, one micro-batch at a time."""

    def __init__(self, path):
        self.path = path
        options = {"path": str(path), "maxFilesPerTrigger": "1"}
        self.feed = ChangeFeed(SOURCE_VISITS, "parquet", options, state_partitions=2)

    def deliver(self, *messages: dict) -> None:
        write_table(
            self.path / f"{messages[0]['feed_offset']}.parquet",
            "visit_changes",
            messages,
        )


@pytest.fixture
def inbox(tmp_path_factory):
    return FakeChangeFeed(tmp_path_factory.mktemp("inbox"))


def test_decode_assigns_expected_status_to_each_payload(spark):
    expected = {
        payload: status
        for status, payloads in PAYLOADS_BY_STATUS.items()
        for payload in payloads
    }
    messages = table(
        spark, "visit_changes", [message(0, payload) for payload in expected]
    )
    assert (
        dict(decode(messages, SOURCE_VISITS).select("payload", "status").collect())
        == expected
    )


def test_decode_preserves_values(spark):
    image = {
        "id": ' é"\n😀 ',
        "points": 0.1 + 0.2,
        "receipt": 7,
        "created_at": 2**63 - 1,
        "seen": -1,
    }
    messages = table(
        spark, "visit_changes", [message(0, make_cdc_event("c", 1, **image))]
    )
    assert decode(messages, SOURCE_VISITS).select(*image).first().asDict() == image


def test_payload_is_parsed_once(spark, sample_dir):
    changes = decode_valid_changes(
        read_table(spark, sample_dir, "visit_changes"), SOURCE_VISITS
    )
    assert (
        get_physical_plan(changes.where("op = 'd' AND store_id IS NOT NULL")).count(
            "parseJson"
        )
        == 1
    )


def test_kafka_records_are_converted_to_feed_messages(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    positions = {b"first": (0, 3), b"beside": (1, 3), b"later": (0, 4)}
    records = [
        (key, VALID_PAYLOAD.encode(), *position, moment(0))
        for key, position in positions.items()
    ]
    messages = from_kafka(create_local_dataframe(spark, records, schema))
    assert messages.schema == FEED_MESSAGES
    changes = decode_valid_changes(messages, SOURCE_VISITS).where("id = 'a'")
    offsets = dict(changes.select("message_key", "feed_offset").collect())
    assert len(set(offsets.values())) == 3 and offsets["first"] < offsets["later"]


@pytest.mark.parametrize(
    ("messages", "files"), [(3, 1), (4, 1), (10, 2), (10, 4), (30, 1)]
)
def test_replay_delivers_all_messages_in_multiple_bounded_batches(
    spark, given, messages, files
):
    source = spark.range(0, messages, 1, files).select(col("id").alias("feed_offset"))
    source.write.parquet((given / "messages").path)
    limits = {"batch_messages": 6, "task_messages": 3}
    feed = create_replay_feed(spark, SOURCE_VISITS, (given / "messages").path, **limits)
    batches = []

    def record_offsets(batch_df, _):
        batches.append(column(batch_df, "feed_offset"))

    feed.for_each_batch(
        feed.messages(spark), record_offsets, given / "progress"
    ).awaitTermination()
    assert len(batches) >= 3 and max(map(len, batches)) <= 6
    assert sorted(offset for batch in batches for offset in batch) == list(
        range(messages)
    )


def test_invalid_messages_are_quarantined_with_raw_payload(inbox, given):
    inbox.deliver(message(1, VALID_PAYLOAD), message(2, "{cut"))
    decoded = DecodedFeed(given, inbox.feed)
    decoded.follow().awaitTermination()
    assert collect_sorted_rows(decoded.read().select("usable", "payload")) == [
        (False, "{cut"),
        (True, None),
    ]


def test_stale_event_does_not_restore_deleted_row_after_compaction(spark, inbox, given):
    mirror = MirrorTable.open(given / "mirror", VISITS)
    mirror.load_snapshot(
        table(spark, "visits", [visit(visit_id, 1, 99) for visit_id in "abc"])
    )
    for messages in (
        [
            message(1, make_cdc_event("d", 20, id="a")),
            message(2, make_cdc_event("d", 20, id="b")),
        ],
        [
            message(3, make_cdc_event("u", 10, id="a")),
            message(4, make_cdc_event("c", 20, id="b")),
        ],
    ):
        inbox.deliver(*messages)
        mirror.follow(inbox.feed, given / "progress").awaitTermination()
        compact(mirror)
    assert collect_sorted_rows(mirror.current().select("id", "updated_at")) == [
        ("b", 0),
        ("c", 99),
    ]
    assert mirror.read().count() == 3


def test_stream_applies_scope_filter_of_polled_target(inbox, given):
    inbox.deliver(
        message(1, make_cdc_event("c", 1, **visit("a", 1, 1, store_id="listed"))),
        message(2, make_cdc_event("c", 2, **visit("b", 2, 2, store_id="other"))),
    )
    target = VersionLog.open(given / "log", VISITS)
    set_scope(target, "store_id = 'listed'", marks_by="store_id")
    stream_to_target(inbox.feed, target, given / "progress").awaitTermination()
    assert column(target.read(), "id") == ["a"]


def test_batch_replayed_after_restart_is_written_once(inbox, given, monkeypatch):
    for offset in range(3):
        inbox.deliver(message(offset, VALID_PAYLOAD))

    def run_stream() -> BatchTable:
        landing_table = BatchTable(
            given / "landed", build_landing_schema(SOURCE_VISITS)
        )
        land_changes(
            inbox.feed, landing_table.write, given / "progress"
        ).awaitTermination()
        return landing_table

    inject_crash(monkeypatch, BatchTable, "write", call=2, after=True)
    with pytest.raises(StreamingQueryException):
        run_stream()
    for _ in ("restart", "nothing new"):
        assert column(run_stream().read(), "feed_offset") == [0, 1, 2]


def run_with_crash_and_restart(
    make_summary, monkeypatch, after_write: bool = True
) -> list[tuple]:
    """Crash the stream at its first write, restart from saved state and return the sorted rows."""
    inject_crash(monkeypatch, BatchTable, "write", after=after_write)
    with pytest.raises(StreamingQueryException):
        make_summary().follow().awaitTermination()
    make_summary().follow().awaitTermination()
    return collect_sorted_rows(make_summary().read())


@pytest.mark.parametrize("after_the_write", [False, True])
def test_streaming_totals_retract_previous_values(
    inbox, given, monkeypatch, after_the_write
):
    make_totals = partial(StreamingTotals, given, inbox.feed, "phone_number", "points")
    inserts = (
        make_cdc_event("c", 10, id=key, phone_number=key, points=1) for key in "abc"
    )
    inbox.deliver(*map(message, range(3), inserts))
    make_totals().follow().awaitTermination()
    inbox.deliver(
        message(3, make_cdc_event("u", 20, id="a", phone_number="c", points=5)),
        message(4, make_cdc_event("d", 20, id="b")),
        message(5, make_cdc_event("u", 9, id="c", phone_number="stale", points=100)),
    )
    assert run_with_crash_and_restart(make_totals, monkeypatch, after_the_write) == [
        ("c", 2, 6.0)
    ]


def test_streaming_totals_batch_state_updates_across_keys(spark, inbox, given):
    inserts = [
        make_cdc_event("c", 10, id=str(i), phone_number="first", points=1)
        for i in range(900)
    ]
    updates = [
        make_cdc_event("u", 20, id=str(i), phone_number="second", points=2)
        for i in range(600)
    ]
    deletes = [make_cdc_event("d", 20, id=str(i)) for i in range(100)]
    inbox.deliver(
        *map(message, range(1600), [*updates[:300], *inserts, *updates[300:], *deletes])
    )
    feed = create_replay_feed(spark, SOURCE_VISITS, str(inbox.path), state_partitions=2)
    totals = StreamingTotals(given, feed, "phone_number", "points")
    query = totals.follow()
    query.awaitTermination()
    assert collect_sorted_rows(totals.read()) == [
        ("first", 300, 300.0),
        ("second", 500, 1000.0),
    ]
    assert (
        0
        < sum(batch.stateOperators[0].numRowsUpdated for batch in query.recentProgress)
        < 20
    )


def test_streaming_totals_keep_state_after_restart_with_more_expected_keys(
    inbox, given
):
    max_offset = 2**62 + 1
    first_run = [
        message(
            max_offset, make_cdc_event("c", 10, id="a", phone_number="stays", points=1)
        ),
        message(None, make_cdc_event("c", 10, id="A", phone_number="goes", points=2)),
    ]
    second_run = [
        message(
            max_offset - 1,
            make_cdc_event("u", 10, id="a", phone_number="stale", points=4),
        ),
        message(0, make_cdc_event("u", 10, id="A", phone_number="stays", points=8)),
    ]
    for expected_keys, messages in [(1, first_run), (10**9, second_run)]:
        inbox.deliver(*messages)
        feed = replace(inbox.feed, expected_keys=expected_keys)
        totals = StreamingTotals(given, feed, "phone_number", "points")
        totals.follow().awaitTermination()
    assert collect_sorted_rows(totals.read()) == [("stays", 2, 9.0)]


def test_windowed_totals_count_late_changes_and_skip_duplicates(
    spark, inbox, given, monkeypatch
):
    make_totals = partial(
        WindowedChangeTotals, given, inbox.feed, "points", width_ms=100
    )
    event = make_cdc_event("c", 199, id="a", points=1)
    inbox.deliver(
        message(0, event),
        message(1, event),
        message(2, make_cdc_event("d", 10**9, id="z")),
    )
    run_with_crash_and_restart(make_totals, monkeypatch)
    inbox.deliver(
        message(3, event), message(4, make_cdc_event("c", 100, id="b", points=2))
    )
    assert run_with_crash_and_restart(make_totals, monkeypatch) == [
        (100, "c", 2, 3.0),
        (10**9, "d", 1, None),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_message_splits_inactivity_gap(inbox, given, monkeypatch):
    make_gaps = partial(
        InactivityGaps, given, inbox.feed, "store_id", longer_than_ms=100
    )
    event = make_cdc_event("c", 1, id="a", store_id="s")
    inbox.deliver(message(1, event, 0), message(2, event, 300))
    assert run_with_crash_and_restart(make_gaps, monkeypatch) == [("s", 0, 300, 300)]
    inbox.deliver(message(3, event, 100.9))
    assert run_with_crash_and_restart(make_gaps, monkeypatch) == [("s", 100, 300, 200)]


def test_retention_does_not_restore_superseded_mirror_rows(spark, inbox, given):
    mirror = MirrorTable.open(given / "mirror", VISITS)
    rows = [visit(visit_id, MARCH, 1) for visit_id in ("deleted", "moved", "stays")]
    mirror.load_snapshot(table(spark, "visits", rows))
    move_event = make_cdc_event("u", 20, **visit("moved", JANUARY, 2))
    inbox.deliver(
        message(1, make_cdc_event("d", 20, id="deleted")), message(2, move_event)
    )
    mirror.follow(inbox.feed, given / "progress").awaitTermination()
    assert retain(mirror, 202502) == [197001, 202501]
    assert (column(mirror.current(), "id"), mirror.months()) == (["stays"], [202503])
    retain(mirror, 202504)
    assert mirror.read().isEmpty()


@pytest.mark.parametrize("batches", [[[0, 1, 2, 3, 4]], [[4, 3, 1], [2, 0]]])
def test_hybrid_log_applies_deletes_regardless_of_batch_boundaries(
    inbox, given, batches
):
    polled_rows = [
        visit("tied", JANUARY, 5),
        visit("gone", MARCH, 5),
        visit("back", MARCH, 9),
    ]
    events = [
        make_cdc_event("u", 6, **visit("tied", JANUARY, 5, points=1)),
        make_cdc_event("u", 7, **visit("tied", JANUARY, 5, points=2)),
        make_cdc_event("d", 5, id="gone"),
        make_cdc_event("d", 10, id="back"),
        make_cdc_event("c", 11, **visit("back", FEBRUARY, None, points=3)),
    ]
    log = HybridVersionLog.take_over(
        create_version_log(given / "log", polled_rows).folder
    )
    for batch in batches:
        inbox.deliver(*(message(offset, events[offset]) for offset in batch))
    log.follow(inbox.feed, given / "progress").awaitTermination()
    compact(log)
    for df in (HybridVersionLog(log.folder).current(), log.read()):
        assert collect_sorted_rows(df.select("id", "points")) == [
            ("back", 3.0),
            ("tied", 2.0),
        ]
    with pytest.raises(ValueError):
        VersionLog.open(log.folder)


def test_schema_evolution_adds_columns_across_restart(inbox, given):
    create_version_log(given / "log", [visit("old", JANUARY, 1)])
    for offset, extra in [
        (7, {"tip": 2, "unset": None}),
        (3, {"tip": "x", "ID": [1], "a.b": ""}),
    ]:
        inbox.deliver(message(offset, make_cdc_event("c", 1, id=str(offset), **extra)))
        target = SchemaEvolvingLog(VersionLog.open(given / "log"))
        target.follow(inbox.feed, given / "progress").awaitTermination()
    first_offsets = {field.column: field.first_offset for field in target.new_fields()}
    assert first_offsets == {"tip": 3, "ID_": 3, "a.b": 3}
    assert collect_sorted_rows(
        target.log.read().select("id", "tip", "ID_", "`a.b`")
    ) == [
        ("3", "x", "[1]", ""),
        ("7", "2", None, None),
        ("old", None, None, None),
    ]
