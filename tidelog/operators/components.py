"""Connected components of a graph given as an edge list."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tidelog.folders import Folder, materialize, create_scratch_folder
from tidelog.operators.skew import salted_join


def connected_components(edges: DataFrame, within: Folder | None = None) -> DataFrame:
    """Assign a `component` label to every non-isolated `node`, given undirected edges (`a`, `b`).

    Labels are opaque: two nodes share one if and only if they are in the same component. In each
    step, every node takes the label of the minimum-rank node among itself and its neighbours, and
    nodes with the same label are contracted into one. With random ranks each step eliminates a
    constant fraction of the nodes, so even a long chain converges in O(log n) steps (Boegeholz,
    Brand and Todor, "In-database connected component analysis", 2020). Neighbours are aggregated
    or salted across tasks, never collected, so nodes of any degree are safe.

    Each step's edges are deleted once the next step's are materialized. The result depends on the
    labels from every step, which remain in the `within` workspace.
    """
    within = within or create_scratch_folder(edges.sparkSession, "components")
    step_dir = within.new_child("step")
    edges = materialize(
        _normalize_edges(edges, col("a"), col("b")), "edges", within=step_dir
    )
    components = edges.select(
        col("a").alias("node"), col("b").alias("component")
    ).limit(0)
    labels_by_step = []
    for step in count():
        if edges.isEmpty():
            break
        labels_by_step.append(
            materialize(_choose_labels(edges, step), "labels", within=within)
        )
        prev_step_dir = step_dir
        step_dir = within.new_child("step")
        edges = materialize(
            _contract_edges(edges, labels_by_step[-1]), "edges", within=step_dir
        )
        prev_step_dir.remove()

    for labels in reversed(labels_by_step):
        label_to_component = components.withColumnRenamed("node", "label")
        components = salted_join(
            labels, label_to_component, ["label"], ["node"], "left"
        ).select("node", coalesce("component", "label").alias("component"))
    return components


def _choose_labels(edges: DataFrame, step: int) -> DataFrame:
    # Each ranking is used for two steps, which is enough to collapse any star. The first ranking
    # is the natural node order, so the most common shape, a star centred on its smallest node,
    # collapses in a single step.
    def rank_node(col_name: str) -> Column:
        hash_rank = xxhash64(lit(step // 2), col_name) if step >= 2 else lit(0)
        return struct(hash_rank.alias("rank"), col(col_name).alias("label"))

    candidates_df = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_node("a"), rank_node("b")).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["label"].alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_df = edges
    for endpoint in ("a", "b"):
        endpoint_labels = labels.toDF(endpoint, f"label_{endpoint}")
        labelled_df = salted_join(
            labelled_df, endpoint_labels, [endpoint], ["a", "b"], measured_on=edges
        )
    return _normalize_edges(labelled_df, col("label_a"), col("label_b"))


def _normalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = least(src, dst).alias("a"), greatest(src, dst).alias("b")
    return edges.where(src != dst).select(*endpoints).distinct()
