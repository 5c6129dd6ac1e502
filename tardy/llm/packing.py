"""Harmonic packing of token sequences."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tardy.llm.store import stored
from tardy.llm.tokens import encoder

PIECES = ("{id} {type}, start long, length long, doc_tokens long, ids binary, "
          "sequence_id long, offset long, worker long")


def cut_lengths(tokens: int, capacity: int, slack: int) -> Iterator[tuple[int, int]]:
    """Cut a document into (length, class) pieces.

    Class j takes pieces that fit j times into a sequence.  What is left after
    whole sequences goes whole into its class if that wastes at most ``slack``
    tokens; else exactly the next smaller share of a sequence is cut off.
    """
    for _ in range(tokens // capacity):
        yield capacity, 1
    left = tokens % capacity
    while left:
        count = capacity // left
        length = left if capacity // count - left <= slack else capacity // (count + 1)
        yield length, capacity // length
        left -= length


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 2048, slack: int = 8, workers_per_pool: int = 16) -> DataFrame:
    """Pack the token ids of all documents into sequences of ``capacity`` tokens.

    Every task fills the bins of each class by itself: class j holds pieces of
    more than 1/(j+1) and at most 1/j of a sequence, and j of them make one.
    Only bins still open at a task's end are pooled; the pieces of
    ``workers_per_pool`` tasks are laid end to end and cut at sequence borders,
    so that one sequence per pool is short.

    Returns one row per piece: the document's id, ``start`` and ``length`` in
    tokens, ``doc_tokens``, ``ids`` (little-endian 32-bit integers),
    ``sequence_id`` and ``offset`` (gapless from 0).  Each document ends with the
    end-of-text id, which is all that a null or empty text has.  Rows with equal
    or null ids are packed like any other; other columns are left behind.
    """
    id_type = to_arrow_type(docs.schema[id_col].dataType)
    schema = PIECES.format(id=f"`{id_col}`", type=docs.schema[id_col].dataType.simpleString())

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, encode, done, bins = TaskContext.get().partitionId(), encoder(tokenizer), 0, {}
        for batch in batches:
            for at in range(0, len(batch), 1000):  # bounds what is held as Python objects
                some, rows = batch.slice(at, 1000), []
                for doc, ids in zip(some.column(0).to_pylist(), encode(some.column(1).to_pylist())):
                    tokens, start = len(ids) // 4, 0
                    for length, count in cut_lengths(tokens, capacity, slack):
                        held = bins.setdefault(count, [])
                        held.append((doc, start, length, tokens, ids[4 * start:4 * (start + length)]))
                        start += length
                        if len(held) == count:
                            offset = 0
                            for piece in bins.pop(count):
                                rows.append((*piece, 2 * (worker << 32 | done), offset, worker))
                                offset += piece[2]
                            done += 1
                yield _batch(rows, id_type)
        yield _batch([(*piece, None, None, worker) for held in bins.values() for piece in held], id_type)

    pieces = stored(docs.select(id_col, text_col).mapInArrow(fill, schema), "packed-pieces")
    pooled = _lay_end_to_end(pieces.where("sequence_id is null"), capacity, workers_per_pool)
    return pieces.where("sequence_id is not null").drop("worker").unionByName(pooled)


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 8
    types = [id_type, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      names=[str(i) for i in range(8)])


def _lay_end_to_end(pieces: DataFrame, capacity: int, workers_per_pool: int) -> DataFrame:
    """Cut the joined pieces of each pool at multiples of ``capacity``."""
    names = [c for c in pieces.columns if c != "worker"]
    pool = F.floor(F.col("worker") / workers_per_pool)
    earlier = Window.partitionBy("pool").orderBy(
        "worker", F.desc("length"), names[0], "start").rowsBetween(Window.unboundedPreceding, -1)
    laid = pieces.withColumn("pool", pool).withColumn(
        "at", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    parts = laid.withColumn("sequence", F.explode(F.sequence(
        F.floor(F.col("at") / capacity), F.floor((F.col("at") + F.col("length") - 1) / capacity))))
    skipped = F.greatest(F.lit(0), F.col("sequence") * capacity - F.col("at"))
    end = F.least(F.col("length"), (F.col("sequence") + 1) * capacity - F.col("at"))
    return parts.withColumns({"skipped": skipped, "end": end}).withColumns({
        "ids": F.expr("substring(ids, cast(4 * skipped + 1 as int), cast(4 * (end - skipped) as int))"),
        "start": F.col("start") + F.col("skipped"),
        "length": F.col("end") - F.col("skipped"),
        "sequence_id": F.shiftleft("pool", 33) + 2 * F.col("sequence") + 1,
        "offset": F.col("at") + F.col("skipped") - F.col("sequence") * capacity,
    }).select(names)
