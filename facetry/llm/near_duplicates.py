"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in at most d of 64 bits differ in at most d/2 bits of one of their halves. Each half
is therefore stored under every value close to it (a small Hamming ball), on both sides of the match, so that such
halves share a key of 32 bits. Only fingerprints with a common key are compared in full.

Equal fingerprints count once. Links are gathered so that large groups of near copies cost a fixed number of rows per
member and still lose no link:

1. under each key, every member is compared with the smallest and the largest one, and those links are joined into groups;
2. members of different groups under one key are compared with each other;
3. a key with very many members in several groups is not expanded into pairs: its members are linked through the points
   between them.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetry.functions.components import connected_components
from facetry.llm.fingerprints import fingerprint_documents
from facetry.functions.storage import materialise

#: Fingerprints under one key that are still compared pair by pair.
DENSE = 256


def _ball(bits: int, radius: int) -> list[int]:
    """Masks with at most ``radius`` of ``bits`` bits set, as signed 64-bit integers."""
    masks = [sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(bits), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _members(prints: DataFrame, max_distance: int) -> DataFrame:
    """``f, key, least, top``: fingerprints under each key that holds several, with the smallest and the largest of them."""
    radius = -(-max_distance // 4)
    halves = F.explode(F.array(
        F.struct(F.lit(0).alias("half"), F.col("f").bitwiseAND(0xFFFFFFFF).alias("value")),
        F.struct(F.lit(1).alias("half"), F.shiftrightunsigned("f", 32).alias("value"))))
    # Few tasks can hold all fingerprints, but not all the keys that each of them gets.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = prints.repartition(tasks).select("f", halves.alias("h")).select("f", F.col("h.half").alias("half"), "h.value").select(
        "f", "half", "value", F.explode(F.lit(_ball(32, radius))).alias("flip")).select(
        "f", (F.col("value").bitwiseXOR(F.col("flip")) * 2 + F.col("half")).alias("key"))
    key = Window.partitionBy("key")
    return materialise(keyed.withColumns({"least": F.min("f").over(key), "top": F.max("f").over(key)}).where("least < top"), "close-keys")


def _own_key(radius: int) -> Column:
    """Whether ``key`` is the one under which ``a`` and ``b`` are linked; they may share dozens.

    It is that of the lower halves if they share one. Of the values between two halves, it is the one that takes the
    lowest differing bits from ``b``.
    """
    def half(name: str) -> Column:
        return F.when(upper, F.shiftrightunsigned(name, 32)).otherwise(F.col(name).bitwiseAND(0xFFFFFFFF))

    upper = F.col("key").bitwiseAND(1) == 1
    differ = half("a").bitwiseXOR(half("b"))
    rest = differ
    for _ in range(radius):
        rest = rest.bitwiseAND(rest - 1)
    between = half("a").bitwiseXOR(differ.bitwiseXOR(rest))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(0xFFFFFFFF)) > 2 * radius
    return (F.shiftrightunsigned("key", 1) == between) & (~upper | apart)


def _links_between(members: DataFrame, groups: DataFrame, max_distance: int) -> DataFrame:
    """``a, b``: links that join different ``groups`` of fingerprints, enough to connect all that are close."""
    placed = members.join(groups, members.f == groups.node, "left").select(
        "f", "key", F.coalesce("component", "f").alias("component"))
    key = Window.partitionBy("key")
    rest = materialise(placed.withColumns({
        "n": F.count(F.lit(1)).over(key), "low": F.min("component").over(key), "high": F.max("component").over(key)}).where(
        "low < high").drop("low", "high"), "split-keys")
    few = rest.where(F.col("n") <= DENSE)
    pairs = few.select("key", F.col("f").alias("a"), F.col("component").alias("of_a")).join(
        few.select("key", F.col("f").alias("b"), F.col("component").alias("of_b")), "key").where(
        (F.col("of_a") > F.col("of_b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        & _own_key(-(-max_distance // 4))).select("a", "b")
    # Two fingerprints are close exactly if some point is at most half the distance from both. Few fingerprints can be
    # so near to one point, so no point is crowded.
    points = rest.where(F.col("n") > DENSE).select("f").distinct().select(
        "f", F.explode(F.lit(_ball(64, max_distance // 2))).alias("flip")).select(
        F.col("f").alias("a"), F.col("f").bitwiseXOR(F.col("flip")).alias("point"))
    through = points.select("a", F.min("a").over(Window.partitionBy("point")).alias("b")).where("a > b").distinct()
    return pairs.union(through)


def close_groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """``node, component`` for the distinct fingerprints ``f`` that have another at most ``max_distance`` bits away."""
    members = _members(prints, max_distance)
    stars = members.select(F.col("f").alias("a"), F.explode(F.array("least", "top")).alias("b")).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
    groups = connected_components(stars)
    return connected_components(_links_between(members, groups, max_distance).union(groups))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Fingerprints are 64-bit, as a signed long. Documents whose fingerprints differ in at most ``max_distance`` bits
    (an even number) are linked, and ``component_id`` is the smallest ``doc_id`` reachable over links. Texts without
    words, null ones included, have fingerprint 0 and are linked like any other. Repeated rows stay repeated; a null
    ``doc_id`` never names a group. Other columns are ignored; an empty table gives no rows.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even")
    prints = materialise(fingerprint_documents(documents, shingle_words), "fingerprints")
    distinct = prints.groupBy(F.col("fingerprint").alias("f")).agg(F.min("doc_id").alias("first"))
    groups = close_groups(distinct.select("f"), max_distance)
    named = distinct.join(groups, distinct.f == groups.node, "left").select(
        "f", "first", F.coalesce("component", "f").alias("component"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(names, "component").select(F.col("f").alias("fingerprint"), "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
