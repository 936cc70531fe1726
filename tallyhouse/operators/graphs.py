"""Resolve chains and connected components of any size in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from tallyhouse.operators.aggregates import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.folders import LoopState, materialize


def resolve_chains(edges_df: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` until reaching a node with no outgoing edge.

    Returns each ``node`` with its terminal node (``end``) and the number of ``steps``; both are
    null if the chain enters a cycle. Pointer jumping doubles the distance covered per iteration.
    Resolved chains are materialized and used only for lookups afterwards. If an iteration resolves
    no chains, all remaining chains lead to cycles.
    """
    state = LoopState()
    chains_df = edges_df.select("node", "target", lit(1).cast("long").alias("steps"))
    active_df = state.advance(chains_df.withColumn("finished", lit(False)))
    resolved_dfs: list[DataFrame] = []
    while True:
        updated_df = state.advance(
            _jump_pointers(active_df, union_all([active_df, *resolved_dfs]))
        )
        status_counts = dict(updated_df.groupBy("finished").count().collect())
        if len(status_counts) < 2:
            break
        active_df = updated_df.filter(~col("finished"))
        resolved_dfs.append(materialize(updated_df.filter("finished")))
    return union_all([updated_df, *resolved_dfs]).select(
        "node",
        when(col("finished"), col("target")).alias("end"),
        when(col("finished"), col("steps")).alias("steps"),
    )


def _jump_pointers(active_df: DataFrame, chains_df: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the chain that starts at its target."""
    successors_df = chains_df.select(
        col("node").alias("target"),
        struct("target", "steps", "finished").alias("onward"),
    )
    matched_df = successors_df.join(
        active_df.select("target").distinct(), "target", "left_semi"
    )
    return lookup(active_df, matched_df, ["target"]).select(
        "node",
        coalesce("onward.target", "target").alias("target"),
        (col("steps") + coalesce("onward.steps", lit(0))).alias("steps"),
        coalesce("onward.finished", lit(True)).alias("finished"),
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected ``component``.

    ``edges_df`` has two node columns and is treated as undirected. The smallest node of each
    component is omitted from the result. Alternates large-star and small-star steps until the graph
    is a star forest, following Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The edge count never grows, and a node's neighbours are never collected in one place.
    """
    src, dst = edges_df.columns
    oriented_df = edges_df.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    state = LoopState()
    edges_df = state.advance(oriented_df.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = state.advance(_small_star(_large_star(edges_df)))
    return edges_df.select(col("high").alias("node"), col("low").alias("component"))


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_df = _find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup(edges_df, min_df, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = lookup(edges_df, _find_min_neighbours(edges_df), ["high"], "inner")
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
