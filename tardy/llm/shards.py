"""Even shards by a minimax contiguous partition of atomic groups."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.llm.store import stored, without

FIRST_DIGITS, MORE_DIGITS, KEY_DIGITS = 4, 2, 16


def assign_shards(rows: DataFrame, group: str, size: str, shards: int,
                  slot_buckets: int = 1024) -> DataFrame:
    """Deal ``rows`` into ``shards`` so that the largest shard is as small as it can be.

    Rows with equal ``group`` values stay together.  Groups are ordered by a hash
    of that value; a binary search finds the smallest capacity for which greedy
    filling in this order needs no more than ``shards`` shards, and the order is
    cut there.  A group larger than an even share of what is left gets a shard
    of its own first, so that it doesn't set the capacity of the others.

    Adds ``shard`` (from 0) and ``slot`` (gapless from 0 within a shard),
    replacing columns of those names.  Null groups form one group, null sizes
    count as 0, repeated rows each get a slot; fewer groups than shards leave
    shards empty, and an empty table gives an empty result.
    """
    rows = without(rows, "shard", "slot", "_key", "_bucket", "_before")
    key = F.lpad(F.lower(F.hex(F.xxhash64(F.col(group)))), KEY_DIGITS, "0")
    keyed = rows.withColumn("_key", key)
    weights = stored(keyed.groupBy("_key").agg(
        F.sum(F.coalesce(F.col(size), F.lit(0)).cast("long")).alias("weight")), "group-sizes")
    alone, cuts = _plan(weights, shards)

    shard = sum(((F.col("_key") >= cut).cast("int") for cut in cuts), F.lit(0))
    for number, key in enumerate(alone, start=shards - len(alone)):
        shard = F.when(F.col("_key") == key, F.lit(number)).otherwise(shard)
    return _number_slots(keyed.withColumn("shard", shard), slot_buckets).drop("_key")


def _number_slots(rows: DataFrame, buckets: int) -> DataFrame:
    """Number the rows of each shard without gathering a shard in one task."""
    names = [c for c in rows.columns if c != "shard"]
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*names), F.lit(buckets)))
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    before = rows.groupBy("shard", "_bucket").count().select(
        "shard", "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_bucket").orderBy(*names)
    # At most shards x buckets rows are broadcast, whatever the size of the input.
    return (rows.withColumn("slot", F.row_number().over(within) - 1)
            .join(F.broadcast(before), ["shard", "_bucket"])
            .withColumn("slot", F.col("slot") + F.col("_before"))
            .select(*names, "shard", "slot"))


def _plan(weights: DataFrame, shards: int) -> tuple[list[str], list[str]]:
    """Keys of the groups that get their own shard, and the keys at which to cut."""
    left, total = shards, weights.agg(F.sum("weight")).first()[0] or 0
    alone: list[str] = []
    for key, weight in weights.orderBy(F.desc("weight"), "_key").limit(shards).collect():
        if weight * left <= total:
            break
        alone.append(key)
        left, total = left - 1, total - weight
    if not total:
        return alone, []
    weights = weights.where(~F.col("_key").isin(alone)) if alone else weights

    spans = _summaries(weights, FIRST_DIGITS)
    while True:
        ends = list(accumulate(weight for _, weight, _ in spans))
        loose = [groups > 1 for _, _, groups in spans]
        floor = _least_capacity(ends, loose, left)
        capacity = _least_capacity(ends, None, left)
        if floor == capacity:
            cuts = _fill(ends, None, capacity, left)
            firsts = [bisect_right(ends, cut) for cut in cuts]
            return alone, [spans[i][0] for i in firsts if i < len(spans)]
        # The true cuts lie between these; only the spans there need a closer look.
        low, high = _fill(ends, None, floor, left), _fill(ends, loose, capacity, left)
        wanted = {i for a, b in zip(low, high)
                  for i in range(bisect_right(ends, a), min(bisect_right(ends, b) + 1, len(ends)))
                  if loose[i]}
        for digits in {len(spans[i][0]) for i in wanted}:
            keys = [spans[i][0] for i in wanted if len(spans[i][0]) == digits]
            spans = spans + _summaries(weights.where(_start(digits).isin(keys)),
                                       digits + MORE_DIGITS)
        kept = [span for i, span in enumerate(spans) if i not in wanted]
        spans = sorted(kept)


def _start(digits: int) -> Column:
    return F.substring("_key", 1, digits)


def _summaries(weights: DataFrame, digits: int) -> list[tuple[str, int, int]]:
    """Total weight and number of groups per leading digits of the key."""
    found = weights.groupBy(_start(digits).alias("start")).agg(F.sum("weight"), F.count("*"))
    return sorted((start, weight, groups) for start, weight, groups in found.collect())


def _fill(ends: list[int], loose: list[bool] | None, capacity: int, shards: int) -> list[int]:
    """Where greedy filling ends each shard.  With ``loose``, a span so marked may
    be cut anywhere, which no real order of its groups can beat."""
    at, cuts = 0, []
    for _ in range(shards):
        i = bisect_right(ends, at + capacity)
        reached = ends[i - 1] if i else 0
        at = at + capacity if loose and i < len(ends) and loose[i] else max(at, reached)
        cuts.append(at)
    return cuts


def _least_capacity(ends: list[int], loose: list[bool] | None, shards: int) -> int:
    """Binary search for the smallest capacity with which ``shards`` shards hold all."""
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, loose, middle, shards)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low
