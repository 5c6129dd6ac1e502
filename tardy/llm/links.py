"""Connected components of linked items, for any number of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.llm.store import stored


def spanning_links(size: int, left: np.ndarray, right: np.ndarray,
                   root: np.ndarray | None = None) -> np.ndarray:
    """Smallest index reachable from each of ``size`` items over the given links.

    ``root`` carries the result of earlier links of the same items.
    """
    root = np.arange(size) if root is None else root
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def components(links: DataFrame) -> DataFrame:
    """Give every item named in ``links`` (``a, b`` long) the smallest id it can reach.

    Each round points all neighbours of an item at the smallest of them, first
    the larger ones, then the smaller ones, until nothing changes.  Minima are
    combined before the shuffle, so an item with very many links is no burden.
    Every round is a checkpoint, which a lost executor doesn't undo.  Returns
    ``id, component``; null ids and links to oneself are left out.
    """
    stars = _smaller_first(links).checkpoint()
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.select("a", "b").union(stars.select("b", "a"))
        stars = _point_at_least(both, F.col("b") > F.col("a")).checkpoint()
        stars = _point_at_least(stars, F.lit(True)).checkpoint()
    return (stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(stars.select("b", "b")).distinct())


def over_components(items: DataFrame, links: DataFrame, *found: Column) -> DataFrame:
    """Add to every item the aggregates ``found`` over all items that ``links`` connect it with.

    ``items`` have an ``id`` (long) that is neither null nor repeated.
    """
    grouped = stored(items.join(components(links), "id", "left").withColumn(
        "component", F.coalesce("component", "id")), "grouped-items")
    # Read back, the aggregates are shuffled anew, so that Spark can split a large group.
    return grouped.join(stored(grouped.groupBy("component").agg(*found), "groups"), "component").drop("component")


def _smaller_first(links: DataFrame) -> DataFrame:
    """Distinct links from the larger ``a`` to the smaller ``b``."""
    return links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _point_at_least(links: DataFrame, moved) -> DataFrame:
    """Link those neighbours ``b`` of each ``a`` that are ``moved``, and ``a``, to the least of all."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    # A key of its own makes Spark shuffle both sides of the join anew, so that it
    # can split an item with very many links.
    neighbours = links.where(moved).withColumn("key", F.bitwise_not("a")).join(
        least.select(F.bitwise_not("a").alias("key"), "least"), "key").select(
        F.col("b").alias("a"), F.col("least").alias("b"))
    return _smaller_first(neighbours.union(least.select("a", F.col("least").alias("b"))))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.col("b").cast("decimal(38,0)"))).first())
