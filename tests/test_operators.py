"""Test operators against plain Python references, including code paths for large or skewed data."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import count

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list, desc, expr, lit, spark_partition_id

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.datasets import FEBRUARY, JANUARY, table, visit
from tests.support import column, get_physical_plan
from tidelog.operators import components, skew
from tidelog.operators.conform import conform
from tidelog.operators.delta import select_delta
from tidelog.operators.neighbours import with_neighbours
from tidelog.operators.ranking import add_global_row_number, top_n
from tidelog.operators.versions import current_rows, get_rows_as_of
from tidelog.plans import audits, history, monitoring, reports, syncs
from tidelog.plans import sql_parts as sql
from tidelog.plans.models import customer_identity_groups
from tidelog.schemas import VISITS, WALK_IN_PHONE
from tidelog.session import fork_session, create_local_dataframe

TIMESTAMPS = st.sampled_from([None, 0, 1, JANUARY, FEBRUARY])
LOGS = st.dictionaries(
    st.tuples(
        st.sampled_from("abA"), st.sampled_from([-1, 0, 1, FEBRUARY]), st.integers(1, 3)
    ),
    TIMESTAMPS,
    max_size=12,
)
few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


@few_examples
@for_all(entries=LOGS, moment=st.sampled_from([0, JANUARY, FEBRUARY]))
def test_current_and_as_of_snapshots_ignore_row_order_and_duplicates(
    spark, entries, moment
):
    rows = [
        visit(visit_id, created_at, version, batch_id=batch_id)
        for (visit_id, version, batch_id), created_at in entries.items()
    ]
    versions = {
        (visit_id, version): entries[visit_id, version, batch_id]
        for visit_id, version, batch_id in sorted(entries)
    }
    expected_current, expected_as_of = {}, {}
    for (visit_id, version), created_at in versions.items():
        expected_current[visit_id] = (visit_id, version, created_at)
        if (
            effective_at := version or created_at
        ) is not None and effective_at <= moment:
            expected_as_of[visit_id] = expected_current[visit_id]

    log_df = table(spark, "visit_log", rows + rows[::-2])
    columns = ("id", "updated_at", "created_at")
    assert collect_sorted_rows(current_rows(log_df, VISITS).select(*columns)) == list(
        expected_current.values()
    )
    assert collect_sorted_rows(
        get_rows_as_of(log_df, VISITS, moment).select(*columns)
    ) == list(expected_as_of.values())


@few_examples
@for_all(
    times=st.lists(st.tuples(TIMESTAMPS, TIMESTAMPS), max_size=8),
    mark=st.sampled_from([0, 1, JANUARY]),
)
def test_delta_filters_on_version_with_created_at_fallback(spark, times, mark):
    rows = [visit(str(i), *timestamps) for i, timestamps in enumerate(times)]
    expected = [
        (str(i), version or 0)
        for i, (created_at, version) in enumerate(times)
        if (changed_at := created_at if version is None else version) is not None
        and changed_at >= mark
    ]
    delta_df = select_delta(table(spark, "visits", rows), VISITS, mark)
    assert collect_sorted_rows(delta_df.select("id", "updated_at")) == expected


def test_conform_matches_by_name_and_fills_in_defaults(spark):
    schema = "points int, cashier_id string, store_id string, branch_id string, customer_id string"
    df = create_local_dataframe(spark, [(3, "k", "s", "b", "c")], schema)
    with pytest.raises(ValueError, match="required id"):
        conform(df, VISITS)
    conformed_df = conform(df.withColumn("id", lit(7)), VISITS)
    assert conformed_df.schema.simpleString() == VISITS.schema.simpleString()
    assert conformed_df.select("id", "points", "is_fraud", "seen").collect() == [
        ("7", 3.0, 0, None)
    ]


@pytest.mark.parametrize(
    "flaw", [{"key": ()}, {"key": ("nothing",)}, {"version": "points"}]
)
def test_table_spec_rejects_invalid_key_or_version_columns(flaw):
    with pytest.raises(ValueError):
        replace(VISITS, **flaw)


def test_phone_lookup_filters_by_visit_id(spark, sample_dir):
    first_row = reports.phone_lookup(spark, sample_dir).first()
    assert reports.phone_lookup(spark, sample_dir, visit_id=first_row.id).collect() == [
        first_row
    ]
    assert reports.phone_lookup(spark, sample_dir, "another", first_row.id).isEmpty()


def test_checksums_match_if_and_only_if_rows_match(spark, data_dir):
    months_df = audits.checksum_reconcile(spark, data_dir)
    expected_sql = f"""
        SELECT {sql.month_of("bucket_start")} AS created_month, source_rows, target_rows,
               NOT differs AS matches
        FROM ({audits.CHECKSUM_DRILLDOWN_SQL}) WHERE grain = 'month'"""
    assert_matches_sql(
        months_df.drop("source_checksum", "target_checksum"), expected_sql, data_dir
    )
    for month in months_df.collect():
        assert month.matches == (month.source_checksum == month.target_checksum)
        assert (month.source_checksum is None) == (month.source_rows == 0)
        assert (month.target_checksum is None) == (month.target_rows == 0)


def test_hot_keys_are_detected_only_in_skewed_data(spark):
    df = spark.range(450_000).select(expr("if(id % 3 = 0, -1, id)").alias("key"))
    assert skew.build_hot_key_predicate(df.where("key >= 0"), ["key"]) is None
    keys = column(df.where(skew.build_hot_key_predicate(df, ["key"])).distinct(), "key")
    assert keys[0] == -1 and len(keys) < 200


@pytest.mark.parametrize("size", [400_000, 40_000_000])
def test_hot_key_is_detected_regardless_of_table_size(spark, size):
    df = spark.range(size).select(expr("if(id < 25000, -1, id)").alias("key"))
    assert df.limit(1).where(skew.build_hot_key_predicate(df, ["key"])).count() == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 50)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    session = fork_session(spark, conf)
    skewed_df = session.range(4000).selectExpr(
        "array(-1, -2, NULL, id)[id % 4] AS key", "id"
    )
    lookup_df = session.range(-1, 2000).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    joined_rows = collect_sorted_rows(
        joined_df.withColumn("task", spark_partition_id())
    )
    assert [row[:-1] for row in joined_rows] == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert max(Counter((row[0], row[-1]) for row in joined_rows).values()) <= 500


def test_with_neighbours_splits_hot_key_across_partitions_despite_timestamp_ties(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "7 AS time", "id"
    )
    neighbours_df = with_neighbours(
        skewed_df, ["key"], ["time", "id"], carry=["id"], numbered=True
    )
    result_df = neighbours_df.selectExpr(
        "key", "id", "previous.id", "next.id", "sequence_no", "spark_partition_id()"
    )
    hot_key_rows = [row for row in collect_sorted_rows(result_df) if row[0] == -1]
    ids = [None, *range(0, 90_000, 3), None]
    assert [row[1:5] for row in hot_key_rows] == list(
        zip(ids[1:-1], ids, ids[2:], count(1))
    )
    assert max(Counter(row[5] for row in hot_key_rows).values()) < len(hot_key_rows) / 3


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        pytest.param(history.change_history, history.CHANGE_HISTORY_SQL, id="versions"),
        pytest.param(
            monitoring.feed_gap_audit, monitoring.FEED_GAP_AUDIT_SQL, id="events"
        ),
        pytest.param(audits.double_scans, audits.DOUBLE_SCANS_SQL, id="scans"),
    ],
)
def test_splitting_hot_keys_preserves_results(
    spark, request, monkeypatch, tables, plan, statement
):
    data_dir = request.getfixturevalue(tables)
    monkeypatch.setattr(skew, "CROWDED_ROWS", 0)
    monkeypatch.setattr("tidelog.operators.neighbours.SLICE_ROWS", 3)
    result_df = plan(spark, data_dir)
    assert "_slice" in get_physical_plan(result_df)
    assert_matches_sql(result_df, statement, data_dir)


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        pytest.param(reports.phone_lookup, reports.PHONE_LOOKUP_SQL, id="lookup"),
        pytest.param(
            monitoring.polling_coverage, monitoring.POLLING_COVERAGE_SQL, id="coverage"
        ),
        pytest.param(
            syncs.refresh_phone_totals, syncs.REFRESH_PHONE_TOTALS_SQL, id="totals"
        ),
        pytest.param(
            syncs.exactly_once_merge_sync, syncs.EXACTLY_ONCE_MERGE_SYNC_SQL, id="merge"
        ),
    ],
)
def test_results_are_unchanged_when_keys_exceed_broadcast_threshold(
    spark, awkward_dir, monkeypatch, plan, statement
):
    monkeypatch.setattr("tidelog.operators.joins.BROADCAST_BYTES", 0)
    result_df = plan(
        fork_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), awkward_dir
    )
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, statement, awkward_dir)


def test_top_n_handles_fewer_rows_than_limit(spark):
    session = fork_session(spark, {"spark.sql.adaptive.enabled": "false"})
    assert collect_sorted_rows(top_n(session.range(3), [desc("id")], 10)) == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]


def test_rows_are_numbered_across_partitions(spark):
    session = fork_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    numbered_df = add_global_row_number(session.range(1000), [desc("id")])
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df) == [(i, 1000 - i) for i in range(1000)]


def reference_components(edges) -> set[frozenset]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    all_components = set()
    while neighbours:
        component, stack = set(), [next(iter(neighbours))]
        while stack:
            component.add(node := stack.pop())
            stack.extend(neighbours.pop(node, ()))
        all_components.add(frozenset(component))
    return all_components


def test_connected_components_of_chains_stars_and_random_graphs(spark, monkeypatch):
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(1000)]
    star_edges = [(2999, node) for node in range(2000, 2999)]
    random_edges = [tuple(rng.sample(range(3000, 3400), 2)) for _ in range(200)]
    edges = chain_edges + star_edges + random_edges + random_edges[:5]

    iterations = []
    original_choose_labels = components._choose_labels
    monkeypatch.setattr(
        components,
        "_choose_labels",
        lambda *args: iterations.append(1) or original_choose_labels(*args),
    )
    labelled_df = components.connected_components(
        create_local_dataframe(spark, edges, "a int, b int")
    )
    component_rows = (
        labelled_df.groupBy("component").agg(collect_list("node")).collect()
    )
    assert {frozenset(nodes) for _, nodes in component_rows} == reference_components(
        edges
    )
    assert len(iterations) <= 20


def test_identity_groups_link_customers_transitively_by_shared_phone(spark, data_dir):
    customer_phone_rows = fetch_sql_rows(
        """SELECT customer_id, phone_number, coalesce(points, 0) FROM visits
           UNION ALL SELECT customer_id, phone_number, 0 FROM app_users""",
        data_dir,
    )
    edges, points_by_customer = [], defaultdict(float)
    for customer_id, phone, points in customer_phone_rows:
        node = ("customer", customer_id)
        edges.append(
            (node, node if phone in (None, "", WALK_IN_PHONE) else ("phone", phone))
        )
        points_by_customer[customer_id] += points

    expected = []
    for group in reference_components(edges):
        members = sorted(
            (node_id for node_type, node_id in group if node_type == "customer"),
            key=str.encode,
        )
        group_summary = (
            members[0],
            len(members),
            len(group) - len(members),
            sum(map(points_by_customer.get, members)),
        )
        expected += [(member, *group_summary) for member in members]
    assert_rows_equal(
        collect_sorted_rows(customer_identity_groups(spark, data_dir)), expected
    )
