"""Phrases that occur often for how often their parts do, counted in quotient filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.llm.store import stored

#: Punctuation and line breaks end a piece of text; no phrase reaches past them.
_ENDS = bytes.maketrans(b".,;:!?\n\v\f\r", b"." * 10)
UNKNOWN = "und"
LONGEST = 4
SEGMENT_BYTES = 8 << 20
#: Words that one filter takes before it is written, and words per shard of the merged filter.
FILTER_WORDS = SHARD_WORDS = 4 << 20
ID_SHARDS = 256
#: Frequent word pairs are remembered in so many bits, whatever their number.
PAIR_BITS = 27
FILTER = "shard int, size int, quotient_bits int, slots binary, remainders binary, lows binary, counts binary"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, A-Z lower-cased, with a full stop wherever a piece ends."""
    return (text or "").encode().lower().translate(_ENDS).replace(b".", b" . ").split()


def mine_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 30,
                 top: int = 2000, covered: int = 80) -> DataFrame:
    """Each language's ``top`` phrases of two to four words by how well the words stick together.

    A phrase that occurs ``a`` times is cut in two where that gives the lowest score
    2,000,000 * a / (l + r), with ``l`` and ``r`` the occurrences of both parts.  Phrases that
    occur fewer than ``least`` times are left out, as are those that lie in a longer one with
    at least ``covered`` percent of their occurrences.  Returns ``lang, rank, phrase, a, l,
    r, n, score``, with ``n`` the words of the language.

    Every phrase is counted in all texts.  Null texts have no words, and a null
    language counts as ``und``.  An empty table gives no rows.
    """
    segments = _segments(docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)), text_col))
    totals = segments.groupBy("lang").agg(F.sum("total").alias("n"))
    vocabulary = _vocabulary(segments, least)
    largest, total = vocabulary.agg(F.max("id")).first()[0] or 1, totals.agg(F.sum("n")).first()[0] or 0
    bits, shard_bits = largest.bit_length(), (total // SHARD_WORDS).bit_length()
    coded = _with_ids(segments, vocabulary)

    pairs = count_phrases(coded, (2,), bits, shard_bits, least)
    longer = count_phrases(coded, range(3, LONGEST + 1), bits, shard_bits, least, _pair_flags(pairs, bits))
    phrases = stored(_named(pairs.union(longer), vocabulary, bits), "phrases")
    singles = vocabulary.select("lang", F.array("word").alias("words"), F.col("n").alias("a"))
    scored = _score(phrases, phrases.unionByName(singles)).join(_covered(phrases, covered), ["lang", "words"], "left_anti")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("phrase", F.array_join("words", " "))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                         "n", "score"))


def _segments(docs: DataFrame) -> DataFrame:
    """Texts of one language as numbers: distinct words, how often each occurs, and the text's codes.

    Code 0 parts pieces and texts; word k of the list has code k + 1.
    """
    def segment(number: int, lang: str, texts: list[list[bytes]]) -> pa.RecordBatch:
        found = np.empty(1 + sum(len(t) + 1 for t in texts), dtype=object)
        found[0], at = b".", 1
        for text in texts:
            found[at:at + len(text)] = text
            found[at + len(text)] = b"."
            at += len(text) + 1
        codes, words = pd.factorize(found)
        counts = np.bincount(codes, minlength=len(words))[1:]
        row = [[number], [lang], [counts.sum()], [words[1:].tolist()], [counts], [codes.astype("int32").tobytes()]]
        types = [pa.int64(), pa.string(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.binary()]
        batch = [pa.array(*column) for column in zip(row, types)]
        batch[3] = batch[3].cast(pa.list_(pa.string()))
        return pa.RecordBatch.from_arrays(batch, names=["segment", "lang", "total", "words", "counts", "codes"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, texts, size = TaskContext.get().partitionId() << 32, {}, 0
        for batch in batches:
            for lang, text in zip(*batch.columns):
                text = text.as_py()
                texts.setdefault(lang.as_py(), []).append(words_of(text))
                size += len(text or "")
                if size >= SEGMENT_BYTES:
                    for number, one in enumerate(texts.items(), number + 1):
                        yield segment(number, *one)
                    texts, size = {}, 0
        for number, one in enumerate(texts.items(), number + 1):
            yield segment(number, *one)

    return stored(docs.mapInArrow(
        read, "segment long, lang string, total long, words array<string>, counts array<long>, codes binary"), "word-codes")


def _vocabulary(segments: DataFrame, least: int) -> DataFrame:
    """``lang, word, n, id`` of words that a frequent phrase can hold; ids are small and start from 1."""
    words = segments.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy(
        "lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n")).where(F.col("n") >= least)
    shard = F.pmod(F.xxhash64("lang", "word"), F.lit(ID_SHARDS))
    place = F.row_number().over(Window.partitionBy("shard").orderBy("lang", "word"))
    return stored(words.withColumn("shard", shard).select(
        "lang", "word", "n", ((place - 1) * ID_SHARDS + F.col("shard") + 1).alias("id")), "vocabulary")


def _with_ids(segments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each segment's text as ids of the vocabulary; 0 stands for ends and for other words."""
    known = segments.select("segment", "lang", F.posexplode("words").alias("code", "word")).join(
        vocabulary, ["lang", "word"]).groupBy("segment").agg(  # no more rows than the segment has words
        F.collect_list("code").alias("at"), F.collect_list("id").alias("ids"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, at, ids in zip(*batch.columns):
                codes = np.frombuffer(codes.as_py(), "int32")
                table = np.zeros(codes.max() + 1, "uint32")
                table[at.values.to_numpy() + 1] = ids.values.to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([table[codes].tobytes()], pa.binary())], names=["ids"])

    return stored(segments.select("segment", "codes").join(known, "segment").select("codes", "at", "ids").mapInArrow(
        look_up, "ids binary"), "word-ids")


def count_phrases(coded: DataFrame, lengths: tuple[int, ...] | range, bits: int, shard_bits: int, least: int,
                  pair_flags: np.ndarray | None = None) -> DataFrame:
    """``high, low, n`` of the phrases that occur at least ``least`` times.

    ``high`` packs a phrase's first two word ids and ``low`` the others, ``bits`` bits each.
    Tasks count in filters of their own, whose parts meet by shard and are merged there.
    """
    shard_bits = min(shard_bits, 2 * bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = [], 0
        for batch in batches:
            for ids in batch.column(0):
                texts.append(np.frombuffer(ids.as_py(), "uint32"))
                size += len(texts[-1])
                if size >= FILTER_WORDS:
                    yield from write_filter(*_packed(np.concatenate(texts), lengths, bits, pair_flags), bits, shard_bits)
                    texts, size = [], 0
        if texts:
            yield from write_filter(*_packed(np.concatenate(texts), lengths, bits, pair_flags), bits, shard_bits)

    def merge(parts: pa.Table) -> pa.Table:
        mixed, low, counts = merge_filters([read_filter(row, bits, shard_bits) for row in parts.to_pylist()])
        often = counts >= least
        high = restore(mixed[often], low[often], bits)
        return pa.table({"high": high.astype("int64"), "low": low[often].astype("int64"), "n": counts[often].astype("int64")})

    return stored(coded.mapInArrow(count, FILTER).groupBy("shard").applyInArrow(
        merge, "high long, low long, n long"), "phrase-counts")


def _packed(ids: np.ndarray, lengths, bits: int, pair_flags: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """All phrases of the given lengths whose words have ids and whose word pairs are flagged."""
    ids, high, low = np.append(ids, np.zeros(LONGEST, "uint32")).astype("uint64"), [], []
    pairs, width = ids[:-1] << np.uint64(bits) | ids[1:], np.uint64(bits)
    linked = (ids[:-1] > 0) & (ids[1:] > 0)
    if pair_flags is not None:
        linked[linked] = pair_flags[_flag(permute(pairs[linked], np.uint64(0), bits), bits)]
    for length in lengths:
        whole = linked[:len(ids) - LONGEST].copy()
        for n in range(1, length - 1):
            whole &= linked[n:n + len(whole)]
        at = np.flatnonzero(whole)
        high.append(pairs[at])
        low.append(np.zeros(len(at), "uint64") if length == 2 else ids[at + 2] << width if length == 3 else pairs[at + 2])
    return np.concatenate(high), np.concatenate(low)


def _steps(bits: int) -> tuple[np.uint64, np.uint64, int]:
    return np.uint64((1 << 2 * bits) - 1), np.uint64(bits), 0x9E3779B97F4A7C15


def permute(high: np.ndarray, low: np.ndarray, bits: int) -> np.ndarray:
    """Spread ``high`` evenly over its 2 * ``bits`` bits; with ``low`` it can be restored."""
    mask, half, odd = _steps(bits)
    mixed = high ^ (_spread(low) & mask)
    for _ in range(2):
        mixed = mixed * np.uint64(odd) & mask
        mixed ^= mixed >> half
    return mixed


def restore(mixed: np.ndarray, low: np.ndarray, bits: int) -> np.ndarray:
    """The ``high`` that :func:`permute` has mixed."""
    mask, half, odd = _steps(bits)
    for _ in range(2):
        mixed = mixed ^ mixed >> half
        mixed = mixed * np.uint64(pow(odd, -1, 1 << 64)) & mask
    return mixed ^ (_spread(low) & mask)


def _spread(low: np.ndarray) -> np.ndarray:
    spread = np.atleast_1d(low) * np.uint64(0xD6E8FEB86659FD93)
    return (spread ^ spread >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(1)


def merge_filters(filters: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up the counts of equal phrases, given as sorted arrays ``mixed, low, counts``."""
    mixed, low, counts = (np.concatenate(column) for column in zip(*filters))
    order = np.lexsort((low, mixed)) if low.any() else np.argsort(mixed, kind="stable")
    mixed, low = mixed[order], low[order]
    first = np.flatnonzero(np.append(True, (mixed[1:] != mixed[:-1]) | (low[1:] != low[:-1]))[:len(mixed)])
    return mixed[first], low[first], np.add.reduceat(counts[order], first) if len(first) else counts


def write_filter(high: np.ndarray, low: np.ndarray, bits: int, shard_bits: int) -> Iterator[pa.RecordBatch]:
    """A quotient filter of phrases, in one row for each shard.

    The mixed phrases are sorted.  The first bits name the shard, the next, the quotient, are
    kept as the number of phrases in each slot, and the remainder is kept in full.
    """
    mixed, low, counts = merge_filters([(permute(high, low, bits), low, np.ones(len(high), "uint64"))])
    own_bits = 2 * bits - shard_bits
    shards = (mixed >> np.uint64(own_bits)).astype("int64")
    edges = np.flatnonzero(np.diff(shards, prepend=-1, append=1 << 62))
    for start, end in zip(edges, edges[1:]):
        quotient_bits = min(own_bits, (int(end - start)).bit_length())
        own = mixed[start:end] & np.uint64((1 << own_bits) - 1)
        rest_bits = np.uint64(own_bits - quotient_bits)
        slots = np.bincount((own >> rest_bits).astype("int64"), minlength=1 << quotient_bits).astype("uint64")
        row = [shards[start], end - start, quotient_bits, _squeeze(slots), _squeeze(own & ((np.uint64(1) << rest_bits) - np.uint64(1))),
               _squeeze(low[start:end]), _squeeze(counts[start:end])]
        yield pa.RecordBatch.from_arrays(
            [pa.array([value], kind) for value, kind in zip(row, [pa.int32()] * 3 + [pa.binary()] * 4)],
            names=["shard", "size", "quotient_bits", "slots", "remainders", "lows", "counts"])


def read_filter(row: dict, bits: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``mixed, low, counts`` of what :func:`write_filter` wrote for a shard."""
    own_bits, size = 2 * bits - shard_bits, row["size"]
    quotients = np.repeat(np.arange(1 << row["quotient_bits"], dtype="uint64"),
                          _widen(row["slots"], 1 << row["quotient_bits"]).astype("int64"))
    mixed = np.uint64(row["shard"] << own_bits) | quotients << np.uint64(own_bits - row["quotient_bits"]) | _widen(
        row["remainders"], size)
    return mixed, _widen(row["lows"], size), _widen(row["counts"], size)


def _squeeze(values: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest needs."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return np.ascontiguousarray(values, "<u8").view("u1").reshape(-1, 8)[:, :width].tobytes()


def _widen(data: bytes, size: int) -> np.ndarray:
    wide = np.zeros((size, 8), "u1")
    wide[:, :len(data) // size] = np.frombuffer(data, "u1").reshape(size, -1)
    return wide.view("<u8")[:, 0]


def _flag(mixed: np.ndarray, bits: int) -> np.ndarray:
    return mixed >> np.uint64(max(0, 2 * bits - PAIR_BITS))


def _pair_flags(pairs: DataFrame, bits: int) -> np.ndarray:
    """A flag for every frequent word pair.  Other pairs can share one, which costs only time."""
    size, block = min(PAIR_BITS, 2 * bits), min(16, 2 * bits)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high = batch.column(0).to_numpy().astype("uint64")
            at = _flag(permute(high, np.zeros(len(high), "uint64"), bits), bits).astype("int64")
            yield pa.RecordBatch.from_arrays([pa.array(at >> block), pa.array(at & ((1 << block) - 1))], names=["block", "at"])

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        flags = np.zeros(1 << block, bool)
        flags[group["at"]] = True
        return pd.DataFrame({"block": group["block"].iloc[:1], "flags": [np.packbits(flags).tobytes()]})

    flags = np.zeros((1 << size - block, 1 << block), bool)
    for row in pairs.select("high").mapInArrow(places, "block long, at long").distinct().groupBy("block").applyInPandas(
            pack, "block long, flags binary").toLocalIterator():  # 16 MiB at most
        flags[row.block] = np.unpackbits(np.frombuffer(row.flags, "u1"), count=1 << block)
    return flags.reshape(-1)


def _named(counts: DataFrame, vocabulary: DataFrame, bits: int) -> DataFrame:
    """``lang, words, a`` of packed phrases."""
    last = F.lit((1 << bits) - 1)
    ids = [part for name in ("high", "low") for part in (F.shiftright(name, bits), F.col(name).bitwiseAND(last))]
    phrases = counts.select(F.col("n").alias("a"), *[part.alias(f"id{k}") for k, part in enumerate(ids)])
    for k in range(LONGEST):
        own = vocabulary.select(F.col("id").alias(f"id{k}"), F.col("word").alias(f"word{k}"), F.col("lang").alias(f"lang{k}"))
        phrases = phrases.join(own, f"id{k}", "left" if k > 1 else "inner")
    return phrases.select(F.col("lang0").alias("lang"), F.array_compact(F.array(*[f"word{k}" for k in range(LONGEST)])).alias("words"), "a")


def _score(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Add ``l, r, score`` of each phrase's lowest cut, the first of equals."""
    size = F.size("words")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("words").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return cuts.groupBy("lang", "words", "a").agg(lowest.alias("cut")).select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def _covered(phrases: DataFrame, percent: int) -> DataFrame:
    """``lang, words`` of phrases that mostly occur within a longer one."""
    size, wide = F.size("words"), "decimal(20,0)"
    inside: Column = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: F.slice("words", start, n))))
    longer = phrases.where(size > 2).select("lang", F.explode(inside).alias("words"), F.col("a").alias("longer")).groupBy(
        "lang", "words").agg(F.max("longer").alias("longer"))
    return phrases.join(longer, ["lang", "words"]).where(
        F.col("longer").cast(wide) * 100 >= F.col("a").cast(wide) * percent).select("lang", "words")
