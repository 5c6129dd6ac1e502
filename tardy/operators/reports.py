"""Report assembly: one row per window with a nested value and its text line.

Line formats:

* area delay:      ``label;area;mean;area;mean...`` (areas in code-point order,
  the empty area left out; a window with no named area gives the label alone)
* reason ranking:  ``label;05:00-11:59;[a, b, c];12:00-19:00;[d, e]``
* company ranking: ``label;company;score;...`` in rank order
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.functions.formatting import shortest_decimal_col
from tardy.functions.windows import Windowing
from tardy.operators.ranking import top_companies, top_reasons

AM_HEADER = "05:00-11:59"
PM_HEADER = "12:00-19:00"


def format_area_report(stats: DataFrame, windowing: Windowing) -> DataFrame:
    """``window_label, means map<string,double>, line`` from area statistics."""
    named = F.col("area") != ""
    rows = stats.withColumn("mean_text", F.when(named, shortest_decimal_col("mean_minutes")))
    # collect_list skips the nulls of the empty area, but its window keeps a row.
    per_window = rows.groupBy("window").agg(F.array_sort(F.collect_list(
        F.when(named, F.struct("area", "mean_minutes", "mean_text")))).alias("e"))
    means = F.map_from_entries(F.transform("e", lambda x: F.struct(x["area"], x["mean_minutes"])))
    text = F.array_join(F.transform("e", lambda x: F.concat(F.lit(";"), x["area"], F.lit(";"),
                                                             x["mean_text"])), "")
    label = windowing.label(F.col("window.start"))
    return per_window.select("window", label.alias("window_label"), means.alias("means"),
                             F.concat(label, text).alias("line"))


def format_reason_report(counts: DataFrame, windowing: Windowing, k: int = 3,
                         list_sep: str = ", ") -> DataFrame:
    """``window_label, am, pm, line`` from counts per window, slot and reason."""
    ranked = top_reasons(counts, k, keep_unslotted=True)

    def slot_list(slot: str):
        picked = F.collect_list(F.when(F.col("slot") == slot, F.struct("rank", "reason")))
        return F.transform(F.array_sort(picked), lambda x: x["reason"])

    per_window = ranked.groupBy("window").agg(slot_list("am").alias("am"),
                                              slot_list("pm").alias("pm"))
    label = windowing.label(F.col("window.start"))
    line = F.concat(label, F.lit(f";{AM_HEADER};["), F.array_join("am", list_sep),
                    F.lit(f"];{PM_HEADER};["), F.array_join("pm", list_sep), F.lit("]"))
    return per_window.select("window", label.alias("window_label"), "am", "pm", line.alias("line"))


def format_company_report(scores: DataFrame, windowing: Windowing, k: int = 5) -> DataFrame:
    """``window_label, ranking array<struct<company,score>>, line`` from
    summed scores per window and company."""
    ranked = top_companies(scores, k).select(
        "window", "rank", "company", F.col("score").cast("double").alias("score"))
    ranked = ranked.withColumn("score_text", shortest_decimal_col("score"))
    per_window = ranked.groupBy("window").agg(F.array_sort(F.collect_list(
        F.struct("rank", "company", "score", "score_text"))).alias("e"))
    ranking = F.transform("e", lambda x: F.struct(x["company"].alias("company"),
                                                   x["score"].alias("score")))
    text = F.array_join(F.transform("e", lambda x: F.concat(F.lit(";"), x["company"], F.lit(";"),
                                                             x["score_text"])), "")
    label = windowing.label(F.col("window.start"))
    return per_window.select("window", label.alias("window_label"), ranking.alias("ranking"),
                             F.concat(label, text).alias("line"))
