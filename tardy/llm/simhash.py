"""SimHash fingerprints and near-duplicates found with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tardy.llm.links import over_components, spanning_links
from tardy.llm.store import stored, without

BITS, SEED, PAIRS_AT_ONCE = 64, 42, 2_000_000


def fingerprint(text: str | None, words: int = 3) -> int:
    """Majority of each bit over the hashes of all shingles of ``words`` words.

    Words are runs without ASCII white space, A-Z lower-cased; a text of fewer
    words is one shingle, one without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in found)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    shingles = map(joined.__getitem__, map(slice, starts, ends[words - 1:] or ends[-1:]))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), shingles), "<u8")
    bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype="u4") > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


class BKForest:
    """BK-trees over 64-bit codes, one per ``tree`` value.

    The first code of a tree is its root; each child hangs on an edge that holds its
    Hamming distance to the parent.  All trees grow and are searched level by level.
    """

    def __init__(self, codes: np.ndarray, tree: np.ndarray):
        self.codes = codes
        nodes = np.arange(len(codes))
        _, first, group = np.unique(tree, return_index=True, return_inverse=True)
        self.root = first[group]
        parent, edge = np.full(len(codes), -1), np.zeros(len(codes), "int64")
        at, left = self.root, nodes[self.root != nodes]
        while len(left):
            distance = np.bitwise_count(codes[left] ^ codes[at[left]]).astype("int64")
            _, first, group = np.unique(at[left] * (BITS + 1) + distance, return_index=True, return_inverse=True)
            child = left[first]
            parent[child], edge[child] = at[child], distance[first]
            at = at.copy()
            at[left] = child[group]
            left = left[at[left] != left]
        slot = parent * (BITS + 1) + edge
        self.children = np.argsort(slot, kind="stable")
        self.slots = slot[self.children]

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query (a code's number) and a code of its tree within ``radius``."""
        found, at = [], self.root[queries]
        while len(queries):
            distance = np.bitwise_count(self.codes[queries] ^ self.codes[at]).astype("int64")
            hit = distance <= radius
            found.append((queries[hit], at[hit]))
            # By the triangle inequality only these edges can lead to a match.
            low = at * (BITS + 1) + np.maximum(distance - radius, 0)
            high = at * (BITS + 1) + np.minimum(distance + radius, BITS)
            start, end = np.searchsorted(self.slots, low), np.searchsorted(self.slots, high, "right")
            count = end - start
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            queries, at = np.repeat(queries, count), self.children[np.repeat(start, count) + step]
        return tuple(np.concatenate(side) for side in zip(*found)) if found else (queries, at)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, distance: int = 3, tree_codes: int = 20_000) -> DataFrame:
    """Fingerprint every text and link fingerprints that differ in at most ``distance`` bits.

    Two such fingerprints agree in at least one of ``distance + 1`` bands of bits.
    A band's value names the shard that holds the BK-tree of all fingerprints with
    it, and each fingerprint searches the trees of its own shards, along edges
    within the radius.  A shard of more than ``tree_codes`` fingerprints is split,
    and each part's tree goes to the tasks of all other parts.

    Returns the id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``
    (smallest id reachable), a row per input row.  Null and empty texts share
    fingerprint zero.  Rows with equal or null ids link like others; only a group
    without any id has a null ``component_id``.
    """
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, _code long"

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["id", "code"])

    coded = stored(without(docs.select(id_col, text_col), "_code").mapInArrow(codes, schema), "fingerprints")
    # Fingerprints link by a number of their own, as all rows of one may lack an id.
    distinct = stored(coded.groupBy("_code").agg(F.min(id_col).cast("long").alias("first")).withColumn(
        "id", F.monotonically_increasing_id()), "distinct-fingerprints")
    groups = stored(over_components(distinct, _links(distinct, distance, tree_codes), F.min("first").alias(
        "component_id")).select("_code", "component_id"), "fingerprint-groups")
    return coded.join(groups, "_code").select(
        id_col, F.lpad(F.lower(F.hex("_code")), 16, "0").alias("fingerprint"), "component_id")


def _links(distinct: DataFrame, distance: int, tree_codes: int) -> DataFrame:
    bands = distance + 1
    cuts = [BITS * n // bands for n in range(bands + 1)]
    band = F.array(*[F.struct(F.lit(n).alias("band"), F.shiftrightunsigned("_code", low).bitwiseAND(
        F.lit((1 << high - low) - 1)).alias("value")) for n, (low, high) in enumerate(zip(cuts, cuts[1:]))])
    shards = distinct.select("id", "_code", F.explode(band).alias("shard"))
    large = stored(shards.groupBy("shard").agg(F.ceil(F.count("*") / tree_codes).cast("int").alias("parts"))
                   .where("parts > 1"), "large-shards")
    part = F.pmod(F.xxhash64("_code"), "parts").cast("int")
    meets = F.when(F.col("parts").isNull(), F.array(F.struct(F.lit(0).alias("one"), F.lit(0).alias("other")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda q: F.struct(
            F.least(part, q).alias("one"), F.greatest(part, q).alias("other"))))
    dealt = shards.join(large, "shard", "left").withColumn("meet", F.explode(meets)).select(
        F.xxhash64("shard", "meet").alias("tree"), "id", "_code")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        tree, ids, codes = (np.concatenate([b.column(n).to_numpy() for b in held]) for n in range(3))
        order = np.argsort(ids, kind="stable")  # so that the smallest index is the smallest id
        tree, ids, codes = tree[order], ids[order], codes[order].view("uint64")
        forest, root = BKForest(codes, tree), None
        _, group, sizes = np.unique(tree, return_inverse=True, return_counts=True)
        busy = np.flatnonzero(sizes[group] > 1)
        work = np.cumsum(sizes[group][busy]) // PAIRS_AT_ONCE
        for block in np.split(busy, np.flatnonzero(np.diff(work)) + 1):
            root = spanning_links(len(ids), *forest.search(block, distance), root)
        linked = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

    return dealt.repartition("tree").mapInArrow(search, "a long, b long")
