"""Graph algorithms on edge tables with the columns `source` and `target`.

Each iteration is an aggregation and a join, materialized to scratch storage so that lineage stays
short and a lost executor costs at most part of one iteration. Neighbours are never collected into
adjacency lists.
"""

from itertools import islice

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
    zeroifnull,
)

from playtrail.functions.numbers import total
from playtrail.operators.joins import lookup
from playtrail.sources.scratch import alternating_tables, materialize


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a weighted PageRank `score` to `nodes`, which must be unique on `node`.

    Scores start uniform and always sum to 1. Each node distributes a `damping` fraction of its
    score over its outgoing edges in proportion to `weight`. The remainder, including the scores
    of dangling nodes, is distributed uniformly over all nodes.
    """
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    damped_weight = (col("weight") / col("outflow") * damping).alias("share")
    links = lookup(edges, out_weights, ["source"])
    links = materialize(
        links.select(col("source").alias("node"), "target", damped_weight), "links"
    )

    # A node's score is its incoming contributions (`received`) plus a uniform scalar base score.
    incoming = nodes.select("node", lit(0.0).alias("received"))
    base_score = 1 / node_count
    for rank_table in islice(
        alternating_tables(nodes.sparkSession, "rank"), iterations
    ):
        contribution = (zeroifnull("received") + base_score) * col("share")
        by_target = lookup(links, incoming, ["node"]).groupBy(
            col("target").alias("node")
        )
        incoming = by_target.agg(F.sum(contribution).alias("received"))
        observation = Observation()
        incoming = rank_table.fill(
            incoming.observe(observation, total("received").alias("sum"))
        )
        base_score = (1 - observation.get["sum"]) / node_count

    scored = lookup(nodes, incoming, ["node"])
    return scored.withColumn("score", zeroifnull("received") + base_score).drop(
        "received"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component` to `nodes`, labelling each connected component with one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration draws a new
    pseudo-random order, maps every node to the minimum of itself and its neighbours, and relabels
    the edges. This shrinks any graph, including long chains, by an expected constant factor.
    """
    contractions = []
    for iteration, table in enumerate(alternating_tables(nodes.sparkSession, "edges")):
        edges = table.fill(_simplify_edges(edges))
        if edges.isEmpty():
            break
        contractions.append(materialize(_contraction(edges, iteration), "contraction"))
        edges = _apply_contraction(
            _apply_contraction(edges, "source", contractions[-1]),
            "target",
            contractions[-1],
        )

    # Compose the contractions in reverse order, because the later ones are smaller.
    while len(contractions) > 1:
        last = contractions.pop()
        contractions[-1] = _apply_contraction(contractions[-1], "joins", last)
    labelled = nodes.withColumn("component", col("node"))
    return (
        _apply_contraction(labelled, "component", contractions[0])
        if contractions
        else labelled
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = {
        "source": least("source", "target"),
        "target": greatest("source", "target"),
    }
    without_self_loops = edges.filter(col("source") != col("target"))
    return without_self_loops.withColumns(endpoints).select(*endpoints).distinct()


def _contraction(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a representative (`joins`): itself or a neighbour, by lowest hash."""
    source_hash, target_hash = (
        xxhash64(name, lit(seed)) for name in ("source", "target")
    )
    candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        when(source_hash < target_hash, col("source"))
        .otherwise(col("target"))
        .alias("end"),
        least(source_hash, target_hash).alias("turn"),
    )
    return candidates.groupBy("node").agg(min_by("end", "turn").alias("joins"))


def _apply_contraction(df: DataFrame, column: str, contraction: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    joined = lookup(df, contraction.toDF(column, "_joins"), [column])
    return joined.withColumn(column, coalesce("_joins", column)).drop("_joins")
