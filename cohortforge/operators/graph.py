"""Graph algorithms over linked records. The iteration count is logarithmic in the length of the longest path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from cohortforge.operators.joins import join_lookup
from cohortforge.session import scratch_table, materialize_with_metric


def follow_pointers(nodes: DataFrame) -> DataFrame:
    """Resolve the ``pointer`` chain of each unique ``node``; return ``node``, ``end``, ``hops`` and ``status``.

    ``resolved``: the path ends at a node with no pointer. ``dangling``: it ends at a node whose
    pointer references a missing node. ``cycle``: it enters a cycle; ``end`` is the minimum node on the cycle and
    ``hops`` is null. Uses pointer jumping: each iteration doubles the length of every unfinished path.
    """
    edges = nodes.filter(col("pointer").isNotNull())
    targets = nodes.select(
        col("node").alias("pointer"), col("pointer").isNull().alias("is_root")
    )
    target_exists = col("is_root").isNotNull()
    paths = join_lookup(edges, targets, ["pointer"]).select(
        "node",
        when(target_exists, col("pointer")).otherwise(col("node")).alias("end"),
        target_exists.cast("bigint").alias("hops"),
        when(~target_exists, "dangling")
        .when(col("is_root"), "resolved")
        .alias("status"),
        col("pointer").alias("least"),
    )
    while True:
        paths, n_pending = materialize_with_metric(
            _double_walks(paths), count_if(col("status").isNull()), scratch_table
        )
        if not n_pending:
            break
    roots = nodes.filter(col("pointer").isNull()).select(
        "node", "node", lit(0), lit("resolved")
    )
    hops = when(col("status") != "cycle", col("hops").cast("int"))
    return paths.select("node", "end", hops.alias("hops"), "status").union(roots)


def _double_walks(paths: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, extending each unfinished path with the path that starts at its end node.

    ``least`` is the minimum node visited by a path. If two consecutive paths share it, that node has been
    revisited, so together they cover the whole cycle and that node is its minimum.
    """
    next_paths = paths.select(
        col("node").alias("end"),
        struct("end", "hops", "status", "least").alias("onward"),
    )
    is_finished = col("status").isNotNull()
    is_cycle = col("onward.status").isNull() & (col("least") == col("onward.least"))
    return join_lookup(paths, next_paths, ["end"]).select(
        "node",
        when(is_finished, col("end"))
        .when(is_cycle, col("least"))
        .otherwise(col("onward.end"))
        .alias("end"),
        when(is_finished, col("hops"))
        .otherwise(col("hops") + col("onward.hops"))
        .alias("hops"),
        coalesce("status", when(is_cycle, "cycle"), "onward.status").alias("status"),
        least("least", "onward.least").alias("least"),
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node.

    ``links`` holds undirected edges in columns ``a`` and ``b``. The minimum node of a component gets no row
    of its own. Alternates the large-star and small-star steps from Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which never increase the number of edges.
    """
    edges = links.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    while True:
        edges, n_changed = materialize_with_metric(
            _small_star(_large_star(edges)), count_if("moved"), scratch_table
        )
        if not n_changed:
            return edges.select(
                col("high").alias("node"), col("low").alias("component")
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    min_neighbors = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    return (
        join_lookup(edges, min_neighbors.withColumnRenamed("node", "low"), ["low"])
        .groupBy("high", coalesce("least", "low").alias("low"))
        .agg(bool_or(col("least").isNotNull()).alias("moved"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_relinked = col("low") != col("least")
    return join_lookup(edges, min_neighbors, ["high"]).select(
        when(is_relinked, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        (col("moved") | is_relinked).alias("moved"),
    )
