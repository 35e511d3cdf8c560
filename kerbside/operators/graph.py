"""Connected components and PageRank for a graph stored as a ``src``, ``dst`` edge list.

Both run in passes of joins and aggregations, and write each pass to shared storage. A node's
neighbours are never collected in one place, so a high-degree node is split across tasks like any
other hot key.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from kerbside.operators.joins import lookup_join
from kerbside.sources.scratch import IterationStore, materialize

_STEPS_PER_PASS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list with its ``component``, labelled by its smallest node.

    Edges point from a node to a smaller parent. In each pass a node keeps only its smallest parent,
    links its other parents to that one, and then relinks to its grandparent. These are the
    small-star and large-star operations of Kiveris et al., "Connected components in MapReduce and
    beyond", 2014. The number of passes is roughly logarithmic in the length of the longest chain.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("least")
    endpoints = greatest("src", "dst").alias("node"), least("src", "dst").alias(
        "parent"
    )
    links = materialize(edges.select(*endpoints).distinct())
    changed = True
    checkpoints = IterationStore(edges.sparkSession)
    while changed:
        small_star = _with_min_parent(links, "node").select(
            when(parent == min_parent, node).otherwise(parent).alias("node"),
            min_parent.alias("parent"),
            (parent != min_parent).alias("moved"),
        )
        large_star = (
            _with_min_parent(small_star, "parent")
            .groupBy(node, least(parent, min_parent).alias("parent"))
            .agg(F.max(col("moved") | (min_parent < parent)).alias("moved"))
        )
        links, metrics = checkpoints.store(large_star, moved=F.max("moved"))
        links = links.drop("moved")
        changed = metrics["moved"]
    members = explode(array(node, parent)).alias("node")
    return links.select(members, parent.alias("component")).distinct()


def pagerank(edges: DataFrame, damping: float, tolerance: float = 1e-13) -> DataFrame:
    """Return the PageRank of each non-null ``node`` as ``share``, its stationary probability.

    With probability ``damping`` the random walk follows an outgoing edge, chosen by ``weight``.
    Otherwise, and always at a dangling node, it teleports to a random node. Each pass runs several
    power iterations, and passes repeat until an iteration's L1 change is below ``tolerance``.
    """
    transitions = materialize(
        _transition_probabilities(
            materialize(edges.select("src", "dst", "weight")), damping
        )
    )
    is_teleport = col("src").isNull()
    prob = col("chance")
    state_cols = ["share", "change"]

    def propagate(state: DataFrame, matrix: DataFrame = transitions) -> DataFrame:
        aggs = [F.sum(prob * col(name)).alias(name) for name in state_cols]
        return (
            lookup_join(matrix, state, ["src"])
            .groupBy(col("dst").alias("src"))
            .agg(*aggs)
        )

    # Subgraphs with no outgoing edges converge only by a factor of ``damping`` per iteration. One
    # extrapolation step that subtracts that fraction of every rank removes this error and preserves
    # the fixed point (Haveliwala et al., "Computing PageRank using power extrapolation", 2003).
    teleports = transitions.filter(is_teleport)
    extrapolation = transitions.union(teleports.select("dst", "dst", lit(-damping)))
    initial = teleports.select("dst", prob, prob - isnull("dst").cast("int")).toDF(
        "src", *state_cols
    )
    state = propagate(initial, extrapolation.withColumn("chance", prob / (1 - damping)))

    metric_exprs = {
        "change": F.sum(F.abs("change")),
        "share": F.sum(when(~is_teleport, col("share"))),
    }
    checkpoints = IterationStore(edges.sparkSession)
    max_steps = math.log(tolerance * (1 - damping) / 4, damping)
    for _ in range(math.ceil(max_steps / _STEPS_PER_PASS)):
        for _ in range(_STEPS_PER_PASS):
            state = propagate(state)
        state, metrics = checkpoints.store(state, **metric_exprs)
        if (metrics["change"] or 0) < tolerance:
            break
    rank = col("share") / lit(metrics["share"])
    return state.filter(~is_teleport).select(
        col("src").alias("node"), rank.alias("share")
    )


def _with_min_parent(links: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the smallest parent of the node in ``endpoint_col``, or null if it has none."""
    min_parents = links.groupBy(col("node").alias(endpoint_col)).agg(
        F.min("parent").alias("least")
    )
    return lookup_join(links, min_parents, [endpoint_col], "left")


def _transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Return transition probabilities as ``chance``, routing teleports through a virtual null node.

    This conserves probability mass, so iterations need no global sum and can be chained.
    The virtual node has a self-loop with probability ``1 - damping`` to prevent oscillation.
    """
    dst_nodes = edges.select(col("dst").alias("src"), lit(0).alias("weight"))
    nodes = (
        edges.drop("dst")
        .unionByName(dst_nodes)
        .groupBy("src")
        .agg(F.sum("weight").alias("out"))
    )
    node_count = nodes.count() or 1
    teleport_node = lit(None)
    prob = try_divide(damping * col("weight"), "out").alias("chance")
    return (
        lookup_join(edges, nodes, ["src"])
        .select("src", "dst", prob)
        .union(
            nodes.select(
                "src", teleport_node, when(col("out") > 0, 1 - damping).otherwise(1.0)
            )
        )
        .union(nodes.select(teleport_node, "src", lit(damping / node_count)))
        .union(nodes.limit(1).select(teleport_node, teleport_node, lit(1 - damping)))
    )
