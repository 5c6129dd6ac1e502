"""Top-k per window.

``row_number`` over a (window[, slot]) partition with a ``rank <= k`` filter
lets Spark insert a group limit before the shuffle, so each task forwards at
most k rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition_cols: list[str], order_cols: list, k: int) -> DataFrame:
    """Keep the first ``k`` rows of each partition, with their 1-based ``rank``."""
    spec = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn("rank", F.row_number().over(spec)).where(F.col("rank") <= k)


def top_reasons(counts: DataFrame, k: int = 3, keep_unslotted: bool = False) -> DataFrame:
    """The k reasons with the most incidents per window and slot; ties go to
    the reason first in code-point order.  Lists are not padded.

    With ``keep_unslotted`` the null-slot group is ranked too, which keeps a
    row for windows whose incidents all fall outside both slots.
    """
    rows = counts if keep_unslotted else counts.where(F.col("slot").isNotNull())
    return rank_within(rows, ["window", "slot"], [F.desc("n"), F.asc("reason")], k)


def top_companies(scores: DataFrame, k: int = 5) -> DataFrame:
    """The k companies with the highest summed score per window; ties go to
    the company first in code-point order."""
    return rank_within(scores, ["window"], [F.desc("score"), F.asc("company")], k)
