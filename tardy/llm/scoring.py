"""Text scores from an interpolated n-gram model of the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh64_intdigest

from tardy.llm.store import stored

END, BEGIN = b"\n", np.uint64(0x9E3779B97F4A7C14)  # no word is a line break
BLOCK_TOKENS, PART_GRAMS, TUNE_ONE_IN, RATIO_STEP = 1_000_000, 2_000_000, 10, 50
BLOCKS = "block long, tune boolean, ids array<{type}>, learn array<boolean>, starts binary, words binary, codes binary"


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = 2) -> DataFrame:
    """Log10 probability of every whole text under a model learned where ``learn`` holds.

    The model mixes maximum-likelihood estimates of n-grams up to ``order`` with a
    smoothed word frequency.  The weight of each order depends on how frequent the
    context is; expectation-maximisation learns it on a tenth of the learning texts,
    whose counts are left out meanwhile.

    Counts are never all in one place.  Blocks of documents ask for the totals of
    their own distinct n-grams, which are added up by ranges of a 64-bit hash.

    Words are runs without ASCII white space, A-Z lower-cased; each text has an end
    token.  Null and empty texts have only that.  Returns the id, ``learned``,
    ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` (smoothed word frequencies alone) and ``score``; one row per input
    row, also for equal and null ids.  Without learning texts both scores are uniform.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    learn = F.coalesce(learn, F.lit(False))
    tune = learn & (F.pmod(F.xxhash64(F.col(id_col), F.lit("tune")), F.lit(TUNE_ONE_IN)) == 0)
    blocks = stored(docs.select(F.col(id_col), F.col(text_col), learn.alias("learn"), tune.alias("tune")).mapInArrow(
        _blocks_of(to_arrow_type(docs.schema[id_col].dataType)), BLOCKS.format(type=kind)), "token-blocks")

    sizes = blocks.agg(F.sum(F.octet_length("codes") / 4)).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = ceil(log2(max(2, least, sizes * order / PART_GRAMS)))
    asked = blocks.drop("ids").mapInArrow(lambda batches: _ask(batches, order, bits),
                                         "block long, part int, tune boolean, grams binary, counts binary")
    totals = stored(asked.groupBy("part").applyInPandas(
        _add_up, "block long, part int, tune boolean, totals binary, tuned binary, words long, tokens long, tune_tokens long"),
        "gram-totals")
    words, tokens, tune_tokens = (x or 0 for x in totals.agg(
        F.sum("words"), F.sum("tokens"), F.sum("tune_tokens")).first())

    weights: dict[int, np.ndarray] = {}
    for n in range(2, order + 1):
        model = Model(order, words, tokens - tune_tokens, dict(weights), without_tuning=True)
        seen = _with_totals(blocks.where("tune"), totals.where("tune"), lambda block, found: model.ratios(block, found, n),
                            "bucket int, ratio int, n long").groupBy("bucket", "ratio").agg(F.sum("n")).collect()
        weights[n] = learn_weights(np.array(seen, dtype="float64").reshape(-1, 3))
    model = Model(order, words, tokens, weights)
    return _with_totals(blocks, totals.drop("tuned"), lambda block, found: model.scores(block, found, id_col),
                        f"`{id_col}` {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, "
                        "base_score double, score double")


def _blocks_of(id_type: pa.DataType):
    def block(number: int, tune: bool, held: list[tuple]) -> pa.RecordBatch:
        ids, learn, texts = zip(*held)
        tokens = np.empty(sum(map(len, texts)), dtype=object)
        tokens[:] = list(chain.from_iterable(texts))
        codes, words = pd.factorize(tokens)
        hashes = np.fromiter(map(xxh64_intdigest, words), "uint64", len(words))
        row = [number, tune, ids, learn, np.cumsum([0, *map(len, texts)][:-1], dtype="int32").tobytes(),
               hashes.tobytes(), packed(codes.astype("int32"))]
        types = [pa.int64(), pa.bool_(), pa.list_(id_type), pa.list_(pa.bool_()), *[pa.binary()] * 3]
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names=list("abcdefg"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, {False: [], True: []}, {False: 0, True: 0}
        for batch in batches:
            for doc, text, learn, tune in zip(*batch.columns):
                tokens, tune = [*(text.as_py() or "").encode().lower().split(), END], tune.as_py()
                held[tune].append((doc.as_py(), learn.as_py(), tokens))
                size[tune] += len(tokens)
                if size[tune] >= BLOCK_TOKENS:
                    yield block(number, tune, held[tune])
                    number, held[tune], size[tune] = number + 1, [], 0
        for tune, rest in held.items():
            if rest:
                yield block(number + tune, tune, rest)

    return blocks


def packed(values: np.ndarray) -> bytes:
    """Integers byte by byte, the lowest of all first, so that small ones compress well."""
    return np.ascontiguousarray(values).view("u1").reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, dtype: str) -> np.ndarray:
    planes = np.frombuffer(data, "u1").reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


class Grams:
    """The distinct n-grams of a block, and which of them ends at each token."""

    def __init__(self, starts: bytes, words: bytes, codes: bytes, order: int):
        self.starts = np.frombuffer(starts, "int32")
        # Words have odd keys, longer n-grams and the begin of a text even ones.
        word = (np.frombuffer(words, "uint64") | np.uint64(1))[unpacked(codes, "int32")]
        keys, self.size = [word], len(word)
        for _ in range(order - 1):
            context = np.roll(keys[-1], 1)
            context[self.starts] = BEGIN
            keys.append(_mix(context, word))
        self.keys, place = np.unique(np.concatenate([[BEGIN], *keys]), return_inverse=True)
        self.begin, self.ends = place[0], place[1:].reshape(order, -1)

    def context(self, n: int) -> np.ndarray:
        """Numbers of the n-grams that stand before each token."""
        found = np.roll(self.ends[n - 1], 1)
        found[self.starts] = self.begin
        return found

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0xBF58476D1CE4E5B9) + b
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(29))) & ~np.uint64(1)


def _ask(batches: Iterator[pa.RecordBatch], order: int, bits: int) -> Iterator[pa.RecordBatch]:
    """A block's distinct n-grams with their counts in learning texts, by range of the hash."""
    for batch in batches:
        for block, tune, learn, *rest in zip(*(c.to_pylist() for c in batch.columns)):
            grams = Grams(*rest, order)
            sizes = np.diff(grams.starts, append=grams.size)
            counted = np.repeat(np.array(learn), sizes)
            counts = np.bincount(grams.ends[:, counted].ravel(), minlength=len(grams.keys))
            counts[grams.begin] = sum(learn)
            part = (grams.keys >> np.uint64(64 - bits)).astype("int32")
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            rows = [(block, int(part[a]), tune, packed(np.diff(grams.keys[a:b], prepend=np.uint64(0))),
                     packed(counts[a:b].astype("int32")))
                    for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.binary()))], names=list("abcde"))


def _add_up(group: pd.DataFrame) -> pd.DataFrame:
    """Answer each block with the totals of the n-grams that it asked for."""
    grams = [np.cumsum(unpacked(x, "uint64"), dtype="uint64") for x in group["grams"]]
    counts = np.concatenate([unpacked(x, "int32") for x in group["counts"]])
    tune = np.repeat(group["tune"].to_numpy(bool), [len(x) for x in grams])
    keys, place = np.unique(np.concatenate(grams), return_inverse=True)
    total, tuned = np.bincount(place, counts), np.bincount(place, counts * tune)
    cuts = np.cumsum([len(x) for x in grams])[:-1]
    answer = lambda x: [packed(part.astype("int64")) for part in np.split(x[place], cuts)]
    word, rest = (keys & np.uint64(1)).astype(bool), [0] * (len(group) - 1)
    return pd.DataFrame({"block": group["block"], "part": group["part"], "tune": group["tune"], "totals": answer(total), "tuned": answer(tuned),
                         "words": [int((total[word] > 0).sum()), *rest], "tokens": [int(total[word].sum()), *rest],
                         "tune_tokens": [int(tuned[word].sum()), *rest]})


def _with_totals(blocks: DataFrame, totals: DataFrame, use, schema: str) -> DataFrame:
    """Apply ``use`` to each block and the totals of its n-grams."""
    def join(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(block):
            return pd.DataFrame()
        answers = answers.sort_values("part")
        return use(block.iloc[0], {c: np.concatenate([unpacked(x, "int64") for x in answers[c]])
                                   for c in ("totals", "tuned") if c in answers})

    answers = totals.drop("tune", "words", "tokens", "tune_tokens").groupBy("block")
    return blocks.groupBy("block").cogroup(answers).applyInPandas(join, schema)


def learn_weights(seen: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weight of the higher order per bucket of context frequency (powers of two).

    ``seen`` has rows of bucket, log ratio of the two estimates, and tokens.  Buckets
    not seen take the weight of the nearest one that was.
    """
    weights = np.full(64, np.nan)
    for bucket in np.unique(seen[:, 0]):
        _, ratio, n = seen[seen[:, 0] == bucket].T
        ratio = np.where(ratio == NEVER, 0, np.exp(ratio / RATIO_STEP))
        weight = 0.5
        for _ in range(rounds):
            weight = (n * weight * ratio / (weight * ratio + 1 - weight)).sum() / n.sum()
            weight = min(weight, 1 - 1e-6)
        weights[int(bucket)] = weight
    known = np.flatnonzero(~np.isnan(weights))
    if not len(known):
        return np.zeros(64)
    return weights[known[np.abs(np.arange(64)[:, None] - known).argmin(axis=1)]]


NEVER = -1_000_000


class Model:
    """Counts of a corpus and the weights that mix its estimates."""

    def __init__(self, order: int, words: int, tokens: int, weights: dict[int, np.ndarray],
                 without_tuning: bool = False):
        self.order, self.words, self.tokens = order, words, tokens
        self.weights, self.without_tuning = weights, without_tuning

    def _estimates(self, block: pd.Series, found: dict[str, np.ndarray]) -> tuple:
        """The block's n-grams, their counts, the smoothed word frequency and the mixed estimate."""
        grams = Grams(block.starts, block.words, block.codes, self.order)
        counts = found["totals"] - found["tuned"] if self.without_tuning else found["totals"]
        base = (counts[grams.ends[0]] + 0.5) / (self.tokens + 0.5 * (self.words + 1))
        mixed = base
        for n, weights in sorted(self.weights.items()):
            likely, bucket = self._likelihood(grams, counts, n)
            weight = np.where(bucket < 0, 0, weights[bucket])
            mixed = weight * likely + (1 - weight) * mixed
        return grams, counts, base, mixed

    def _likelihood(self, grams: Grams, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Maximum-likelihood estimate of each token's n-gram; bucket of its context, -1 if never seen."""
        context = counts[grams.context(n - 1)]
        return (counts[grams.ends[n - 1]] / np.maximum(context, 1),
                np.where(context > 0, np.log2(np.maximum(context, 1)).astype("int64"), -1))

    def ratios(self, block: pd.Series, found: dict[str, np.ndarray], n: int) -> pd.DataFrame:
        """How order ``n`` compares with what is mixed so far, counted per bucket."""
        grams, counts, _, mixed = self._estimates(block, found)
        likely, bucket = self._likelihood(grams, counts, n)
        with np.errstate(divide="ignore"):
            ratio = np.where(likely > 0, np.round(np.log(likely / mixed) * RATIO_STEP), NEVER)
        seen = pd.DataFrame({"bucket": bucket, "ratio": ratio.astype("int64")})[bucket >= 0]
        return seen.groupby(["bucket", "ratio"]).size().reset_index(name="n")

    def scores(self, block: pd.Series, found: dict[str, np.ndarray], id_col: str) -> pd.DataFrame:
        grams, counts, base, mixed = self._estimates(block, found)
        return pd.DataFrame({
            id_col: pd.Series(list(block.ids), dtype=object), "learned": block.learn,
            "n_tokens": np.diff(grams.starts, append=grams.size),
            "n_known": grams.per_text((counts[grams.ends[0]] > 0).astype("int64")), "train_tokens": self.tokens,
            "base_score": grams.per_text(np.log10(base)), "score": grams.per_text(np.log10(mixed))})
