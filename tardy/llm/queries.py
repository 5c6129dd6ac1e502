"""The operators with production parameters over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.collocations import mine_phrases
from tardy.llm.credentials import FORMS, find_secrets
from tardy.llm.language import identify, learn
from tardy.llm.packing import pack
from tardy.llm.phrases import build_index, find_items
from tardy.llm.repeats import with_runs
from tardy.llm.scoring import score_texts
from tardy.llm.shards import assign_shards
from tardy.llm.simhash import near_duplicates
from tardy.llm.urls import judge_urls
from tardy.llm.vectors import link_vectors
from tardy.llm.warc import read_records, write_archives

TOKENIZER = "word_bpe_49k.json"
SHARDS = 24
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def id_remainder(divisor: int) -> Column:
    """Remainder of the checksum of a document's id, which sets texts apart for tests."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def packed_documents(docs: DataFrame) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = pack(docs, tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    return packed_documents(table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content"))
    return assign_shards(docs, "content", "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the block and allow rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of equal label, with the group that each belongs to."""
    return link_vectors(table(spark, folder, "embeddings")).select(
        "vec_id", "n_links", "component_id", "kept")


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a fifth of them is held out."""
    learn_from = id_remainder(5) != 1
    return score_texts(table(spark, folder, "documents"), learn_from).withColumn(
        "held_out", ~F.col("learned")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, equal payloads stored once."""
    return read_records(write_archives(table(spark, folder, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document inside passages of ten words of ``benchmark``."""
    return find_items(build_index(docs), benchmark).withColumnRenamed("id", "doc_id")


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labels."""
    docs = table(spark, folder, "documents")
    model = learn(docs.where(id_remainder(4) != 2))
    return identify(docs.select("doc_id", "text", (id_remainder(4) == 2).alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def mine_document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stick together most."""
    return mine_phrases(table(spark, folder, "documents"))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words in each document, with checksums of all runs and of what is left."""
    runs = with_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *[
        run[name].cast("string") for name in ("start", "length", "period")]), F.lit("\n")))
    found = runs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    return found.select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each known form, and where all of them are."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[of_kind(kind) for kind in FORMS],
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")).cast("binary"), 256).alias(
                            "base_sha256"), listed(F.col("secrets")).alias("spans"))
