"""Connected components by repeated contraction.

Each round lets every node move to one node of its neighbourhood, the one with the
smallest random rank, and relabels the edges accordingly. About half of a chain's nodes
disappear per round whatever their ids are, so a chain of N nodes takes about log2(N)
rounds and the edges to process shrink from round to round. The moves of all rounds,
applied one after the other, take a node to the representative of its component.

Moves and edges are written as tables between the rounds. Both sides of each relabelling
join then come straight from a shuffle, where adaptive execution can split a node that
has very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage, drop_scratch


def _relabel(edges: DataFrame, moves: DataFrame, side: str) -> DataFrame:
    other = "_b" if side == "_a" else "_a"
    moved = edges.join(moves, edges[side] == moves["_n"]).select(F.col("_to").alias(side), other)
    return moved.select("_a", "_b")


def components_of_edges(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; component is its smallest node.

    Edges have no direction and may repeat. Edges with a NULL end or between a node and
    itself are ignored, so a node that has no other edge is not in the result.
    """
    edges = edges.select(F.col(a).alias("_a"), F.col(b).alias("_b")).where("_a <> _b")
    edges = cut_lineage(edges.select(F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b")).distinct())
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(rounds))
        ends = edges.unionByName(edges.select(F.col("_b").alias("_a"), F.col("_a").alias("_b")))
        nearest = ends.groupBy("_a").agg(
            F.min_by("_b", F.xxhash64(seed, "_b")).alias("_b"), F.min(F.xxhash64(seed, "_b")).alias("_r")
        )
        stays = F.xxhash64(seed, F.col("_a")) < F.col("_r")
        moves = cut_lineage(nearest.select(F.col("_a").alias("_n"), F.when(stays, F.col("_a")).otherwise(F.col("_b")).alias("_to")))
        rounds.append(moves)
        moved = _relabel(_relabel(edges, moves, "_a"), moves, "_b").where("_a <> _b")
        contracted = cut_lineage(
            moved.select(F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b")).distinct()
        )
        drop_scratch(edges)
        edges = contracted
    if not rounds:
        return edges.select(F.col("_a").alias("node"), F.col("_a").alias("component"))
    # From the last round to the first: where a node's move leads in the end.
    final = rounds[-1]
    for moves in reversed(rounds[:-1]):
        later = final.select(F.col("_n").alias("_m"), F.col("_to").alias("_end"))
        composed = cut_lineage(
            moves.join(later, moves["_to"] == later["_m"], "left").select("_n", F.coalesce("_end", "_to").alias("_to"))
        )
        drop_scratch(final, moves)
        final = composed
    smallest = final.groupBy("_to").agg(F.min("_n").alias("component"))
    smallest = smallest.withColumnRenamed("_to", "_root")
    return final.join(smallest, final["_to"] == smallest["_root"]).select(F.col("_n").alias("node"), "component")


def connected_components(entities: DataFrame, links: DataFrame, entity: str = "id", value: str = "value") -> DataFrame:
    """(entity, component): the smallest entity id of each entity's component.

    ``entities`` lists ids (one column ``entity``); ``links`` has (entity, value) rows
    meaning the entity holds that attribute value. A value shared by many entities costs
    one edge per entity, to the smallest of them, instead of all pairs.
    """
    links = cut_lineage(links.select(F.col(entity).alias("_e"), F.col(value).alias("_v")).dropna().distinct())
    first = cut_lineage(links.groupBy("_v").agg(F.min("_e").alias("_first")).withColumnRenamed("_v", "_w"))
    edges = links.join(first, links["_v"] == first["_w"]).select("_e", "_first")
    found = components_of_edges(edges, "_e", "_first")
    drop_scratch(links, first)
    ids = entities.select(F.col(entity).alias("_e")).distinct()
    return ids.join(found, ids["_e"] == found["node"], "left").select(
        F.col("_e").alias(entity), F.coalesce("component", "_e").alias("component")
    )
