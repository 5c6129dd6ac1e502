"""Yearly records of bus companies and schools, with every incident counted once.

An incident that the feed repeats or revises counts in its latest revision only.  Sums are
made per spelling or reason before rows meet by company or school, so a company that files
much of the feed is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.functions.scoring import score_col
from tardy.operators.decode import latest_revisions

SCHOOL_YEAR = 0
SCHOOLS_SERVED = 6


def company_key_col(company: Column | str) -> Column:
    """What all spellings of a company share: its letters and digits, in upper case."""
    return F.upper(F.regexp_replace(company, r"[^\p{L}\p{Nd}]", ""))


def _most_frequent(value: str, n: str) -> Column:
    """The value with the greatest count; of equals, the first in code-point order."""
    return F.min_by(value, F.struct(-F.col(n), value))


def company_scorecard(lines: DataFrame) -> DataFrame:
    """Incidents, mean delay and summed score per school year and company.

    ``company`` is its most frequent spelling over all years.  Incidents without a readable
    delay count, but have no part in the mean (null without any other) or the score (0.0).
    """
    rows = latest_revisions(lines, more={"school_year": SCHOOL_YEAR}).where("company is not null")
    score = F.when(F.col("delay_minutes").isNotNull(), score_col("reason", "delay_minutes"))
    spellings = rows.groupBy(company_key_col("company").alias("key"), "company", "school_year").agg(
        F.count("*").alias("n"), F.count("delay_minutes").alias("readable"),
        F.sum("delay_minutes").alias("minutes"), F.sum(score).alias("score"))
    counted = spellings.withColumn("of_spelling", F.sum("n").over(Window.partitionBy("key", "company")))
    named = counted.withColumn("name", _most_frequent("company", "of_spelling").over(Window.partitionBy("key")))
    return named.groupBy("school_year", "key", F.col("name").alias("company")).agg(
        F.sum("n").alias("incidents"), (F.sum("minutes") / F.sum("readable")).alias("mean_minutes"),
        F.coalesce(F.sum("score").cast("double"), F.lit(0.0)).alias("score")).drop("key")


def school_delays(lines: DataFrame) -> DataFrame:
    """Incidents, mean delay and most frequent reason per school year and school.

    An incident counts once for every school that its bus serves.
    """
    rows = latest_revisions(lines, more={"school_year": SCHOOL_YEAR, "schools": SCHOOLS_SERVED})
    schools = F.array_distinct(F.split("schools", ",", -1))
    reasons = rows.select("school_year", F.explode(schools).alias("school"), "reason", "delay_minutes").where(
        "school != ''").groupBy("school_year", "school", "reason").agg(
        F.count("*").alias("n"), F.count("delay_minutes").alias("readable"), F.sum("delay_minutes").alias("minutes"))
    return reasons.groupBy("school_year", "school").agg(
        F.sum("n").alias("incidents"), (F.sum("minutes") / F.sum("readable")).alias("mean_minutes"),
        _most_frequent("reason", "n").alias("main_reason"))
