"""Runs of repeated words against plain loops, over small made-up texts."""

import random
import time

import pytest

from tardy.llm.repeats import find_runs, squares_to_runs, with_runs

DRAW = random.Random(5)


def expected(words, shortest):
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(shortest, 2 * period):
                    runs.setdefault((start, end - start), period)  # the smallest period comes first
                start = end - period + 1
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda r: (r[0], r[2]))


def periodic(size, letters):
    words = DRAW.choices("abcdefgh"[:letters], k=size)
    for _ in range(DRAW.randint(0, 3)):
        at, period = DRAW.randrange(size), DRAW.randint(1, 9)
        for n in range(at + period, min(size, at + period * DRAW.randint(2, 6))):
            words[n] = words[n - period]
    return words


@pytest.mark.parametrize("letters", [1, 2, 3, 8])
def test_all_runs_are_found(letters):
    for _ in range(150):
        words = periodic(DRAW.randint(1, 90), letters)
        assert sorted(squares_to_runs(words)) == sorted(expected(words, 2))
        for shortest in (4, 7, 12):
            assert find_runs([w.encode() for w in words], shortest) == expected(words, shortest)


def test_fibonacci_words_and_long_repetitions():
    a, b = "a", "ab"
    while len(b) < 400:
        a, b = b, b + a
    assert sorted(squares_to_runs(list(b))) == sorted(expected(b, 2))
    began = time.monotonic()
    assert find_runs([b"x"] * 50_000) == [(0, 50_000, 1)]
    assert find_runs([b"%d" % (n % 10_007) for n in range(50_000)]) == [(0, 50_000, 10_007)]
    assert time.monotonic() - began < 20


def test_texts_keep_their_columns_and_lose_repetitions(spark):
    line = "one two three four"
    rows = [(1, None, 9), (2, "", 9), (3, " \t\r\n", 9), (None, f"a {line} {line}\n{line}  {line} b", 9), (4, "x " * 12, 9),
            (4, "x " * 12, 9), (5, "x " * 11, 9), (6, "no\u00a0break\x1fhere", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = with_runs(docs)
    assert got.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    assert with_runs(docs.where("false")).isEmpty()
    found = {(r.doc_id, r.text): (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()}
    assert found == {
        (1, None): (0, [], ""), (2, ""): (0, [], ""), (3, " \t\r\n"): (0, [], ""), (4, "x " * 12): (12, [(0, 12, 1)], "x"),
        (None, rows[3][1]): (18, [(1, 16, 4)], f"a {line} b"), (5, "x " * 11): (11, [], ("x " * 11).strip()),
        (6, rows[7][1]): (1, [], rows[7][1])}
