"""Near-duplicate vectors by a tiled comparison that stops early."""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.llm.links import over_components, spanning_links
from tardy.llm.store import stored, without

ROUNDING = 1e-12
TILE_ROWS = 1024
BLOCK = "kind string, cell int, part int, own int, next int, previous int, ids binary, copies binary, coords binary"


def link_vectors(rows: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label",
                 block_rows: int = 4096, sample_rows: int = 10_000) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Vectors are turned to their principal axes, the widest first; the axes come
    from at most ``sample_rows`` vectors and affect only speed.  Linked vectors lie
    close on the first axis, so a label is cut along it into cells and blocks of about
    ``block_rows`` vectors, and only blocks of the same or the next cell meet.  A pair of
    blocks is compared tile by tile: it adds up the products of the leading axes first,
    bounds the rest by the norms of what is left of each vector, and drops pairs that
    can't reach the threshold.  A vector is sent once for each block that its own meets.

    Adds ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    id reachable) and ``kept`` (true for one row of each group, which has that id),
    replacing columns of those names.  Equal vectors are compared once and counted
    each.  Rows with a null label, or a vector that is null, empty, zero or not
    finite, link with nothing, nor do vectors of different lengths.  Rows with equal
    or null ids link like others; only a group without any id has a null
    ``component_id``.
    """
    rows = without(rows, "n_links", "component_id", "kept", "_kind", "_key", "_row")
    values, no_null = F.col(vector_col), F.lit(False)
    usable = F.col(label_col).isNotNull() & F.forall(values, _finite) & F.exists(
        values, lambda x: F.coalesce(x != 0, no_null))
    kind = F.when(usable, F.concat(F.size(values).cast("string"), F.lit(":"), F.col(label_col).cast("string")))
    rows = stored(rows.withColumns({"_kind": kind, "_row": F.monotonically_increasing_id()}), "numbered-vectors")

    # Copies meet by a hash and the vector itself; Spark may split a frequent one.
    key = F.xxhash64("_kind", vector_col)
    distinct = stored(rows.where("_kind is not null").groupBy("_kind", vector_col).agg(
        F.min(id_col).cast("long").alias("_first"), _row_of_least(id_col).alias("_kept"),
        F.count("*").alias("_copies")).withColumn("_id", F.monotonically_increasing_id()), "vectors")
    found = _compare_all(distinct, vector_col, threshold, block_rows, sample_rows)
    groups = over_components(
        distinct.select(F.col("_id").alias("id"), "_first", "_kept"),
        found.select(F.col("id").alias("a"), F.col("root").alias("b")),
        F.min("_first").alias("_component"), _row_of_least("_first", "_kept").alias("_chosen"))
    result = stored(
        distinct.join(found.groupBy(F.col("id").alias("_id")).agg(F.sum("links").alias("_links")), "_id", "left")
        .join(groups.select(F.col("id").alias("_id"), "_component", "_chosen"), "_id")
        .select("_kind", vector_col, key.alias("_key"), "_component", "_chosen",
                (F.col("_copies") - 1 + F.coalesce("_links", F.lit(0))).alias("_links")), "vector-links")
    same = (F.col("l._key") == F.col("r._key")) & (F.col("l._kind") == F.col("r._kind")) & (
        F.col(f"l.`{vector_col}`") == F.col(f"r.`{vector_col}`"))
    component = F.coalesce("r._component", F.col(f"l.`{id_col}`").cast("long"))
    return (rows.withColumn("_key", F.when(F.col("_kind").isNotNull(), key)).alias("l")
            .join(result.alias("r"), same, "left")
            .select("l.*", F.coalesce("r._links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(F.col("l._row") == F.col("r._chosen"), F.lit(True)).alias("kept"))
            .drop("_kind", "_key", "_row"))


def _row_of_least(id_col: str, row_col: str = "_row") -> Column:
    """A row with the smallest id, or any if none has an id."""
    return F.coalesce(F.min_by(row_col, id_col), F.min(row_col))


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Unit vectors, padded with zeros to ``width``."""
    sizes = np.diff(column.offsets.to_numpy())
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix = np.zeros((len(column), width))
    matrix[np.repeat(np.arange(len(column)), sizes), at] = column.flatten().to_numpy(zero_copy_only=False)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _axes(vectors: DataFrame, vector_col: str, sample_rows: int) -> np.ndarray:
    """Principal axes, widest first, from a sample by hash."""
    some = vectors.select(vector_col).orderBy(F.xxhash64(vector_col)).limit(sample_rows).toArrow()
    column = some.column(0).combine_chunks()
    width = vectors.agg(F.max(F.size(vector_col))).first()[0] or 1
    if not len(some):
        return np.eye(width)
    unit = _matrix(column, width)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def _compare_all(vectors: DataFrame, vector_col: str, threshold: float, block_rows: int,
                 sample_rows: int) -> DataFrame:
    """``id, root, links`` for each pair of blocks: an item, the smallest item that the
    pair's links lead to, and the number of vectors linked."""
    axes, reach = _axes(vectors, vector_col, sample_rows), sqrt(max(0, 2 - 2 * threshold)) + ROUNDING

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _matrix(batch.column(3), len(axes)) @ axes
            cell = pa.array(np.floor(turned[:, 0] / reach).astype("int32"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], cell, pa.array([row.tobytes() for row in turned], pa.binary())],
                names=["kind", "id", "copies", "cell", "coords"])

    turned = stored(vectors.select("_kind", "_id", "_copies", vector_col).mapInArrow(
        turn, "kind string, id long, copies long, cell int, coords binary"), "turned-vectors")

    along = Window.partitionBy("kind").orderBy("cell").rangeBetween
    parts = F.ceil(F.count("*") / block_rows).cast("int")
    cells = stored(turned.groupBy("kind", "cell").agg(parts.alias("own")).select(
        "*", *[F.coalesce(F.sum("own").over(along(n, n)), F.lit(0)).cast("int").alias(name)
               for n, name in ((1, "next"), (-1, "previous"))]), "vector-cells")

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        row = group.iloc[:1][["kind", "cell", "part", "own", "next", "previous"]].copy()
        row["ids"], row["copies"] = (group[c].to_numpy("int64").tobytes() for c in ("id", "copies"))
        row["coords"] = b"".join(group["coords"])
        return row

    blocks = turned.join(cells, ["kind", "cell"]).withColumn(
        "part", F.pmod(F.xxhash64("id"), "own").cast("int")).groupBy(
        "kind", "cell", "part").applyInPandas(gather, BLOCK)
    # One copy of a block for each pair that it is part of; no task gets a whole label.
    numbers = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(
        F.array().cast("array<int>"))
    pair = lambda cell, first, to, second: F.struct(
        cell.alias("cell"), first.alias("first"), to.alias("to"), second.alias("second"))
    cell, part = F.col("cell"), F.col("part")
    pairs = F.concat(
        F.transform(numbers("own"), lambda q: pair(cell, F.least(part, q), cell, F.greatest(part, q))),
        F.transform(numbers("next"), lambda q: pair(cell, part, cell + 1, q)),
        F.transform(numbers("previous"), lambda q: pair(cell - 1, q, cell, part)))
    same = (F.col("pair.cell") == F.col("pair.to")) & (F.col("pair.first") == F.col("pair.second"))
    return stored(blocks.withColumn("pair", F.explode(pairs)).withColumn("same", same).groupBy("kind", "pair").applyInPandas(
        lambda group: compare_blocks(group, threshold, len(axes)), "id long, root long, links long"), "links")


def compare_blocks(group: pd.DataFrame, threshold: float, width: int) -> pd.DataFrame:
    """Links within one block (``same``), or between two, of which one may be empty."""
    same = bool(group["same"].iloc[0])
    if len(group) == 1 and not same:
        return pd.DataFrame({"id": [], "root": [], "links": []}, dtype="int64")
    sides = [np.frombuffer(coords).reshape(-1, width) for coords in group["coords"]]
    ids, copies = (np.frombuffer(b"".join(group[name]), "int64") for name in ("ids", "copies"))
    order = np.argsort(ids, kind="stable")  # so that the smallest index is the smallest id
    place, shift = np.argsort(order), 0 if same else len(sides[0])
    links, root = np.zeros(len(ids)), np.arange(len(ids))
    for a in range(0, len(sides[0]), TILE_ROWS):
        for b in range(a if same else 0, len(sides[-1]), TILE_ROWS):
            i, j = close_pairs(sides[0][a:a + TILE_ROWS], sides[-1][b:b + TILE_ROWS], threshold, same and a == b)
            i, j = i + a, j + b + shift
            links += np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            root = spanning_links(len(ids), place[i], place[j], root)
    found = links > 0
    return pd.DataFrame({"id": ids[found], "root": ids[order][root[place]][found], "links": links[found].astype("int64")})


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float,
                same: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs whose product reaches ``threshold``."""
    width = left.shape[1]
    steps = sorted({min(width, n) for n in (4, 8, 16, 32, 64, 128, 256, 512, width)})
    total, i, j, start = np.zeros((len(left), len(right))), None, None, 0
    for end in steps:
        rest = [np.sqrt((side[:, end:] ** 2).sum(axis=1)) for side in (left, right)]
        if i is None:
            total += left[:, start:end] @ right[:, start:end].T
            open_ = total + np.outer(*rest) >= threshold - ROUNDING
            if same:
                open_ = np.triu(open_, 1)
            if end == width or np.count_nonzero(open_) * 8 < open_.size:
                i, j = np.nonzero(open_)
                total = total[i, j]
        else:
            total = total + np.einsum("ij,ij->i", left[i, start:end], right[j, start:end])
            open_ = total + rest[0][i] * rest[1][j] >= threshold - ROUNDING
            i, j, total = i[open_], j[open_], total[open_]
        if i is not None and not len(i):
            break
        start = end
    reached = total >= threshold
    return i[reached], j[reached]
