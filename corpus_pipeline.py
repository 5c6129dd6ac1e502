"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each reads what its predecessor wrote and, but
for the last, returns the documents that stay, with all their columns.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm import queries
from tardy.llm.language import UNKNOWN, LanguageModel, identify, learn
from tardy.llm.simhash import near_duplicates
from tardy.llm.store import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str,
                         languages: Collection[str] | None = None) -> DataFrame:
    """Find each document's language, and drop those without letters, which have none.

    Documents whose ``lang`` is null get the language found; labels that are there stay.
    ``languages`` keeps only texts found to be in one of these.  Short texts stay even if two
    languages fit them about equally.  Without any label, all texts with letters count as
    one unnamed language, and null labels stay null.
    """
    model = learn(docs)
    named = bool(model.languages)
    if not named:
        model = LanguageModel({"": {}})
    # In a field of their own, the documents' columns can't clash with what is found.
    found = identify(docs.select(F.struct("*").alias("doc"), "text"), model).where(F.col("lang_pred") != UNKNOWN)
    if languages is not None:
        found = found.where(F.col("lang_pred").isin(*languages))
    lang = F.coalesce("doc.lang", F.when(F.lit(named), F.col("lang_pred"))).cast(docs.schema["lang"].dataType)
    return found.select(*[lang.alias(c) if c == "lang" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop all near-duplicates but one with the smallest id, or any if none has an id."""
    rows = numbered(docs)
    ids = rows.select("row", "doc.doc_id")
    groups = near_duplicates(rows.select("row", "doc.text"), "row").join(ids, "row").groupBy("component_id")
    kept = groups.agg(F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("row"))
    return without_rows(rows, ids.join(kept, "row", "left_anti"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = numbered(docs)
    found = queries.benchmark_hits(rows.select(F.col("row").alias("doc_id"), "doc.text"),
                                   queries.table(spark, folder, "benchmark"))
    return without_rows(rows, found.where("n_hit > 0").select(F.col("doc_id").alias("row")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences."""
    return queries.packed_documents(docs)


def numbered(docs: DataFrame) -> DataFrame:
    """Each document as ``doc``, with a ``row`` number that tells it from others of the same or no id.

    Stored, as the numbers could differ each time they are made.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")),
                  "numbered-documents")


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose ``row`` isn't in ``dropped``, which Spark broadcasts if it is small."""
    return rows.join(stored(dropped, "dropped-documents"), "row", "left_anti").select("doc.*")


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the ``documents`` of a data folder that pass every stage."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
