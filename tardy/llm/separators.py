"""Document lengths in flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.llm.store import stored

READ_BYTES = 8 << 20


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "uint16",
                 block_bytes: int = 64 << 20, most_tasks: int = 20_000) -> DataFrame:
    """Length of every document in the token files of ``folder``.

    Files are plain arrays of ``dtype`` token ids in which ``separator`` ends a
    document.  Blocks are searched for it independently of each other; a prefix scan
    over one summary per block then tells each where its first document began and
    how many came before.

    Blocks are dealt over ``most_tasks`` tasks at most.

    Returns ``file, document`` (from 0 in each file), ``start, tokens`` (without the
    separator) and ``ended``, false for tokens that no separator follows.  Documents
    without tokens count, empty files have none; a file that isn't a whole number of
    ids is an error.
    """
    width = np.dtype(dtype).itemsize
    block_bytes -= block_bytes % width
    # Only names and sizes are selected, so Spark doesn't open the files.
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select(
        F.col("path").alias("file"), "length")
    blocks = files.select("file", F.explode(F.expr(f"sequence(0L, length - 1, {block_bytes}L)")).alias("at"), F.least(
        F.lit(block_bytes), F.col("length") - F.col("at")).alias("bytes"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, at, size in zip(*(c.to_pylist() for c in batch.columns)):
                if size % width:
                    raise ValueError(f"{name} doesn't hold whole {dtype} ids")
                store, path = FileSystem.from_uri(name)
                ends = []
                with store.open_input_file(path) as file:
                    for start in range(at, at + size, READ_BYTES):
                        data = file.read_at(min(READ_BYTES, at + size - start), start)
                        ends.append(np.flatnonzero(np.frombuffer(data, dtype) == separator) + start // width)
                ends = np.concatenate(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([at // width]), pa.array([(at + size) // width]),
                     pa.ListArray.from_arrays([0, len(ends)], pa.array(ends, pa.int64()))], names=list("abcd"))

    # A fixed number of tasks: Spark would join blocks by the size of their names.
    tasks = min(most_tasks, max(1, blocks.count()))
    found = stored(blocks.repartition(tasks, "file", "at").mapInArrow(
        search, "file string, at long, until long, ends array<long>"), "separators")
    earlier = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    last = Window.partitionBy("file")
    stitched = stored(found.select("file", "at", "until", F.size("ends").alias("n"), F.array_max("ends").alias("end")).select(
        "file", "at", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.max("end").over(earlier), F.lit(-1)) + 1).alias("begun"),
        F.when(F.col("until") == F.max("until").over(last), F.col("until")).alias("file_end")), "stitched-blocks")

    ends = F.when(F.col("file_end") > F.coalesce(F.array_max("ends") + 1, "begun"),
                  F.array_append("ends", F.col("file_end"))).otherwise(F.col("ends"))
    begins = F.concat(F.array("begun"), F.transform("ends", lambda e: e + 1))
    documents = F.posexplode(F.arrays_zip(ends.alias("end"), F.slice(begins, 1, F.size(ends)).alias("start")))
    return found.join(stitched, ["file", "at"]).select("file", "before", "file_end", documents.alias("n", "document")).select(
        "file", (F.col("before") + F.col("n")).alias("document"), F.col("document.start").alias("start"),
        (F.col("document.end") - F.col("document.start")).alias("tokens"),
        (F.col("file_end").isNull() | (F.col("document.end") < F.col("file_end"))).alias("ended"))
