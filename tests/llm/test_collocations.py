"""Mined phrases against counts by plain loops, over small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tardy.llm import collocations
from tardy.llm.collocations import merge_filters, mine_phrases, permute, read_filter, restore, write_filter

DRAW = random.Random(11)
SIGNS = [" ", " ", " ", "  ", "\t", ", ", ".", " ; ", "\n", "\r\n"]


def text(words):
    return "".join(DRAW.choice(["alpha", "Beta", "çok", "x-y", "'", "delta", "beta gamma delta"]) + DRAW.choice(SIGNS)
                   for _ in range(words))


ROWS = [(DRAW.choice(["en", "de", None]), text(DRAW.randint(0, 60))) for _ in range(200)] + [
    ("en", None), ("en", ""), ("fr", " ., "), ("en", text(3000)), (None, "Ünder a b"), *[("es", "uno dos tres cuatro")] * 30]


def expected(rows, least, top, covered):
    counts, totals = {}, Counter()
    for lang, whole in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), whole or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in often.items()):
                continue
            score, k = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, n, p.decode(), -a, l, r, totals[lang], -s)
                for n, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [5, 2000])
def test_phrases_equal_those_counted_by_loops(spark, monkeypatch, top):
    monkeypatch.setattr(collocations, "SEGMENT_BYTES", 3000)
    monkeypatch.setattr(collocations, "SHARD_WORDS", 500)
    docs = spark.createDataFrame([(*row, 1, "w") for row in ROWS], "lang string, text string, n long, words string").repartition(3)
    got = mine_phrases(docs, least=5, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(ROWS, 5, top, 80)


def test_without_texts_or_frequent_words_there_are_no_phrases(spark):
    docs = spark.createDataFrame(ROWS[:3], "lang string, text string")
    assert mine_phrases(docs.where("false")).isEmpty() and mine_phrases(docs, least=10**6).isEmpty()


@pytest.mark.parametrize("bits", [1, 9, 17, 31])
def test_filters_lose_nothing(bits):
    draw, shard_bits = np.random.default_rng(bits), min(3, bits)
    high, low = (draw.integers(0, 1 << 2 * bits, 5000, dtype="uint64") for _ in range(2))
    high, low = np.append(high, high[:700]), np.append(low, low[:700])
    assert (restore(permute(high, low, bits), low, bits) == high).all()
    halves = [{}, {}]
    for half, some in zip(halves, (slice(0, 3000), slice(3000, None))):
        for batch in write_filter(high[some], low[some], bits, shard_bits):
            row, = batch.to_pylist()
            half[row["shard"]] = read_filter(row, bits, shard_bits)
    found = Counter()
    for shard in halves[0].keys() | halves[1].keys():
        mixed, rest, counts = merge_filters([half[shard] for half in halves if shard in half])
        found.update(dict(zip(zip(restore(mixed, rest, bits).tolist(), rest.tolist()), counts.tolist())))
    assert found == Counter(zip(high.tolist(), low.tolist()))
