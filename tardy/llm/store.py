"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tardy.session import checkpoint_root, fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    Later reads neither repeat the work nor depend on the executors that did it.
    """
    folder = shared_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shared_dir(spark, name: str) -> str:
    """A new folder that the driver and every executor can reach, as a URI or path."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    local = fresh_dir(spark, name)
    if "://" in root or root.startswith("file:"):
        return root.rstrip("/") + "/runs/" + local.rsplit("/", 1)[1]
    return local


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns whose names clash, in any case, with the ones an operator adds."""
    taken = {name.lower() for name in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])
