"""Outputs that a new run replaces at once, and a failed run leaves as they were.

An output folder holds two slots.  A run writes the one that isn't in use and then
creates an empty marker file with the next number, which names the slot that counts.
Creating a file either happens or doesn't, so readers see the old output or the new
one, never a mixture, and of two runs at once only one can succeed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tardy.session import fresh_dir

MARKERS = "committed"


def _path(spark: SparkSession, *parts: str):
    """A Hadoop path and its file system, whichever store it is in."""
    path = spark._jvm.org.apache.hadoop.fs.Path("/".join(part.rstrip("/") for part in parts))
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def mark(spark: SparkSession, root: str, name: str) -> None:
    """Note that a step is done; it is an error if that was noted before."""
    path, store = _path(spark, root, MARKERS, name)
    if not store.createNewFile(path):
        raise RuntimeError(f"another run has written {root}")


def is_marked(spark: SparkSession, root: str, name: str) -> bool:
    path, store = _path(spark, root, MARKERS, name)
    return store.exists(path)


def current_version(spark: SparkSession, root: str) -> int:
    """Number of the output that counts, 0 if there is none yet."""
    path, store = _path(spark, root, MARKERS)
    names = [file.getPath().getName() for file in store.listStatus(path)] if store.exists(path) else []
    return max((int(name) for name in names if name.isdigit()), default=0)


def slot(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/slot-{version % 2}"


def current_output(spark: SparkSession, root: str) -> str | None:
    """Folder of the output that counts; it stays whole until the run after the next one starts."""
    version = current_version(spark, root)
    return slot(root, version) if version else None


@contextmanager
def new_output(spark: SparkSession, name: str, root: str | None = None) -> Iterator[str]:
    """A folder to write, which replaces the output in ``root`` when the block ends without an error.

    What is written has to overwrite what the folder holds.  Without ``root`` the folder is a
    new one in the shared work folder, named after ``name``.
    """
    if root is None:
        yield fresh_dir(spark, name)
        return
    version = current_version(spark, root) + 1
    yield slot(root, version)
    mark(spark, root, str(version))
