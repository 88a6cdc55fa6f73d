"""Candidate pairs from shared bands, and the links that a comparison confirms.

Items (texts, lines) that share a band form a group. To keep the pairs linear in its
members, each of them first meets only the most typical one: the member that shares many
large groups, as the original of many edited copies does. This joins most of what belongs
together. In small groups, all members of different components can meet then.

Where another group still has several components, an exact search follows. Similar items have
one of their rarest elements in common, so items of different components meet by these, and
no similar pair of them is left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.graph import components_of_edges
from ledgerflow.session import cut_lineage, drop_scratch


def shared_bands(sketches: DataFrame) -> DataFrame:
    """(item, band, count) for the rows of ``sketches`` (item, band), which must not repeat,
    whose band several items share."""
    rows = cut_lineage(sketches.select("item", "band"))
    sizes = rows.groupBy(F.col("band").alias("_b")).count().where("count > 1")
    members = cut_lineage(rows.join(sizes, rows["band"] == sizes["_b"]).select("item", "band", "count"))
    drop_scratch(rows)
    return members


def _meet_most_typical(members: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of each member with the most typical one of its band."""
    fame = members.groupBy(F.col("item").alias("_i")).agg(F.sum(F.log("count")).alias("fame"))
    known = members.join(fame, members["item"] == fame["_i"]).select("item", "band", "fame")
    typical = cut_lineage(known.groupBy(F.col("band").alias("_band")).agg(F.max_by("item", "fame").alias("_other")))
    met = members.join(typical, members["band"] == typical["_band"]).where("item <> _other")
    return met.select(F.least("item", "_other").alias("a"), F.greatest("item", "_other").alias("b")).distinct()


def _meet_across(members: DataFrame, found: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of members of the same band that are in different components."""
    placed = members.join(found, members["item"] == found["node"], "left").select("item", "band", F.coalesce("component", "item").alias("component"))
    placed = cut_lineage(placed)
    others = placed.select(*[F.col(c).alias(f"_{c}") for c in placed.columns])
    met = placed.join(others, (placed["band"] == others["_band"]) & (placed["item"] < others["_item"]) & (placed["component"] != others["_component"]))
    pairs = cut_lineage(met.select(F.col("item").alias("a"), F.col("_item").alias("b")).distinct())
    drop_scratch(placed)
    return pairs


def _open_items(members: DataFrame, found: DataFrame) -> DataFrame:
    """(_item, component) of the items in groups that have several components."""
    placed = members.join(found, members["item"] == found["node"], "left").select("item", "band", F.coalesce("component", "item").alias("component"))
    placed = cut_lineage(placed)
    split = placed.groupBy(F.col("band").alias("_b")).agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low <> _high")
    items = cut_lineage(placed.join(split, placed["band"] == split["_b"], "left_semi").select(F.col("item").alias("_item"), "component").distinct())
    drop_scratch(placed)
    return items


# Each item marks its elements in a map of this many 64-bit words, by hash.
MAP_WORDS = 16


def _maps(owned: DataFrame) -> DataFrame:
    """For each item its map of elements (_map0, ...) and the smallest share of an element."""
    place = F.pmod(F.xxhash64("element"), F.lit(64 * MAP_WORDS))
    bit, word = F.expr("shiftleft(1L, cast(_place % 64 AS INT))"), F.floor(F.col("_place") / 64)
    words = [F.bit_or(F.when(word == w, bit).otherwise(F.lit(0).cast("bigint"))).alias(f"map{w}") for w in range(MAP_WORDS)]
    return owned.withColumn("_place", place).groupBy(F.col("item").alias("_owner")).agg(F.min("share").alias("unit"), *words)


def _apart(side: str, other: str) -> Column:
    """At least this share of one item's elements is missing from the other: each mark that only the
    first has comes from an element that the other lacks."""
    own = [F.bit_count(F.col(f"{side}map{w}").bitwiseAND(F.bitwise_not(f"{other}map{w}"))) for w in range(MAP_WORDS)]
    return sum(own[1:], own[0]) * F.col(f"{side}unit")


def _most(x: Column, y: Column) -> Column:
    """The greatest similarity of two items that lack at least the shares x and y of each other."""
    return (1 - x) * (1 - y) / (1 - x * y)


def _meet_by_rarest(items: DataFrame, elements: DataFrame, least: float) -> DataFrame:
    """Distinct pairs (a, b) of different components, among them all whose similarity is at least ``least``.

    Elements are put in one order for all items, rare ones first. Two items whose first common
    element has the shares x and y of their elements before it lack these shares of each other.
    Maps of their elements show what else they lack. Pairs that can't be similar then never meet,
    so a large group of texts that are close, but not close enough, costs few pairs.
    """
    least -= 1e-6  # for rounding
    owned = cut_lineage(elements.join(items, elements["item"] == items["_item"]).select("item", "component", "element", "share"))
    counts = cut_lineage(owned.groupBy(F.col("element").alias("_e")).agg(F.count(F.lit(1)).alias("count")))
    order = Window.partitionBy("item").orderBy("count", "element").rowsBetween(Window.unboundedPreceding, -1)
    ranked = owned.join(counts, owned["element"] == counts["_e"]).withColumn("before", F.coalesce(F.sum("share").over(order), F.lit(0.0)))
    early = ranked.where((F.col("count") > 1) & (F.col("before") <= 1 - least)).select("item", "component", "element", "before")
    maps = _maps(owned)
    first = cut_lineage(early.join(maps, early["item"] == maps["_owner"]).drop("_owner"))
    # Of two items in different components, one is outside the element's largest component.
    sizes = first.groupBy("element", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = cut_lineage(sizes.groupBy(F.col("element").alias("_e")).agg(F.max_by("component", F.struct("size", "component")).alias("_largest")))
    outside = first.join(largest, first["element"] == largest["_e"]).where("component <> _largest")
    outside = cut_lineage(outside.select(*[F.col(c).alias(f"_{c}") for c in first.columns]))
    similar = (_most(F.col("before"), F.col("_before")) >= least) & (_most(_apart("", "_"), _apart("_", "")) >= least)
    met = first.join(outside, (first["element"] == outside["_element"]) & (F.col("component") != F.col("_component")) & similar)
    pairs = cut_lineage(met.select(F.least("item", "_item").alias("a"), F.greatest("item", "_item").alias("b")).distinct())
    drop_scratch(owned, counts, first, largest, outside)
    return pairs


def linked_components(
    members: DataFrame,
    elements: Callable[[DataFrame], DataFrame],
    confirm: Callable[[DataFrame], DataFrame],
    least: float,
    small: int = 1,
) -> DataFrame:
    """(node, component) for the items that ``confirm`` links, directly or through others.

    ``elements`` returns (item, element, share), the distinct elements of at least the items
    (_item) it is given, and their shares of each, which add up to 1. ``confirm`` takes
    candidate pairs (a, b) and returns those whose Jaccard similarity, plain or of
    probabilities, is at least ``least``. In groups of up to ``small`` items, all pairs that
    are not linked yet are compared; larger ones are searched by their elements.
    """
    links = cut_lineage(confirm(_meet_most_typical(members)))
    found = cut_lineage(components_of_edges(links))
    if small > 1:
        # Groups of two have been compared.
        more = confirm(_meet_across(members.where((F.col("count") > 2) & (F.col("count") <= small)), found))
        links = cut_lineage(links.unionByName(more))
        found = cut_lineage(components_of_edges(links))
    apart = _open_items(members.where(F.col("count") > small), found)
    if apart.isEmpty():
        return found
    more = cut_lineage(confirm(_meet_by_rarest(apart, elements(apart), least)))
    return found if more.isEmpty() else cut_lineage(components_of_edges(links.unionByName(more)))
