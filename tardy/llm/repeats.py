"""Stretches of a text that repeat themselves, found with a suffix automaton."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.store import without

RUNS = "array<struct<start:long,length:long,period:long>>"


def with_runs(docs: DataFrame, text_col: str = "text", shortest: int = 12) -> DataFrame:
    """Find every run of words and the text without its repetitions.

    A run is a stretch of at least ``shortest`` words, and two periods, in which words
    one period apart are equal and which no neighbouring word extends; its period is the
    smallest that fits.  Words are parted by ASCII white space and numbered from 0.

    Adds ``n_words``, ``runs`` (by start, then period) and ``collapsed``, the words outside runs and in
    the first period of all runs that hold them, parted by single blanks, and replaces
    columns of those names.  Null and blank texts have no words and no runs.
    """
    docs = without(docs, "n_words", "runs", "collapsed")
    fields = docs.schema.names

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        for batch in batches:
            sizes, runs, texts = [], [], []
            for text in batch.column(fields.index(text_col)).to_pylist():
                words = (text or "").encode().split()
                found = find_runs(words, shortest)
                sizes.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(b" ".join(collapse(words, found)))
            added = [pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*fields, "n_words", "runs", "collapsed"])

    schema = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(RUNS).alias("runs"),
                         F.lit("").alias("collapsed")).schema
    return docs.mapInArrow(find, schema)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """Leave out the words that any run repeats."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[n] for n in np.flatnonzero(kept)] if runs else words


def find_runs(words: list[bytes], shortest: int = 12) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs, by start, then period."""
    if len(words) < shortest:
        return []
    found = []
    for start, end in repetitive_parts(np.fromiter(map(hash, words), "int64", len(words)), (shortest + 1) // 2):
        if end - start >= shortest:
            found += [(start + at, length, period) for at, length, period in squares_to_runs(words[start:end])
                      if length >= shortest]
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_parts(codes: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Parts of a text outside which there is no run of ``2 * width`` words.

    All words of such a run lie in passages of ``width`` words that occur twice in it, at
    most half of its length apart.  Words that no such passage covers part the text, and
    shorter parts rule out more passages.  Passages are known by a hash of their words'
    ``codes``; two with one hash can only make a part longer.
    """
    windows = np.zeros(max(0, len(codes) - width + 1), "int64")
    for n in range(width):
        windows = windows * 0x2545F4914F6CDD1D + codes[n:n + len(windows)]
        windows ^= windows >> 29
    sorted_windows = np.sort(windows)
    if not (sorted_windows[1:] == sorted_windows[:-1]).any():
        return []
    order = np.argsort(windows, kind="stable")
    gap = np.where(np.diff(windows[order]) == 0, np.diff(order), len(codes))
    nearest = np.full(len(windows), len(codes))
    nearest[order[1:]] = gap
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gap)
    parts, reach = [(0, len(codes))], np.full(len(windows), len(codes) // 2)
    while True:
        edges = np.zeros(len(codes) + 1, "int64")
        at = np.flatnonzero(nearest <= reach)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + width, -1)
        inside = np.diff((np.cumsum(edges) > 0).astype("int8"), prepend=0)
        now = list(zip(np.flatnonzero(inside == 1).tolist(), np.flatnonzero(inside == -1).tolist()))
        if now == parts or not now:
            return now
        parts, reach = now, np.zeros(len(windows), "int64")
        for start, end in parts:
            reach[start:end] = (end - start) // 2


def squares_to_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs of at least two periods.

    A suffix automaton grows by one word at a time.  Its states form a tree by suffix links,
    cut into paths whose states last occurred at the same place; each path is a splay tree,
    as in a link-cut tree.  The access from a new state to the root passes pieces of such
    paths and gives them the new place.  A piece whose longest text is no shorter than the
    way back to its last place completes a square, of that period.  Squares of one period
    that end at successive words are one run.
    """
    size = 2 * len(words) + 2
    # By state: transitions, suffix link and longest text; splay children, parent and, at the root of a path, last place.
    moves, link, longest = [{}], [-1] * size, [0] * size
    left, right, up, last = [-1] * size, [-1] * size, [-1] * size, [-1] * size

    def splay(x: int) -> None:
        """Make ``x`` the root of its path's tree."""
        while True:
            p = up[x]
            if p < 0 or left[p] != x and right[p] != x:
                return
            g = up[p]
            deep = g >= 0 and (left[g] == p or right[g] == p)
            if deep and (left[g] == p) == (left[p] == x):
                rotate(p, g)
                rotate(x, p)
            else:
                rotate(x, p)
                if deep:
                    rotate(x, g)

    def rotate(x: int, p: int) -> None:
        g = up[p]
        if left[p] == x:
            moved = left[p] = right[x]
            right[x] = p
        else:
            moved = right[p] = left[x]
            left[x] = p
        if moved >= 0:
            up[moved] = p
        if g >= 0:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
        up[p], up[x], last[x] = x, g, last[p]

    newest, runs, running = 0, [], {}
    for place, word in enumerate(words):
        state, at = len(moves), newest
        moves.append({})
        longest[state] = longest[newest] + 1
        while at >= 0 and word not in moves[at]:
            moves[at][word] = state
            at = link[at]
        if at < 0:
            target = 0
        else:
            target = moves[at][word]
            if longest[target] != longest[at] + 1:
                # The copy stands right above the state it is split from, on the same path.
                copy, old = len(moves), target
                moves.append(moves[old].copy())
                longest[copy], link[copy], link[old] = longest[at] + 1, link[old], copy
                splay(old)
                above = left[old]
                left[copy], left[old], up[copy] = above, copy, old
                if above >= 0:
                    up[above] = copy
                while at >= 0 and moves[at].get(word) == old:
                    moves[at][word] = copy
                    at = link[at]
                target = copy
        link[state], newest = target, state

        below, x, going = state, target, {}
        up[state] = target
        while x >= 0:
            splay(x)
            period = place - last[x]
            if period <= longest[x]:
                going[period] = running.get(period, place - 2 * period + 1)
            rest = right[x]
            if rest >= 0:
                last[rest] = last[x]
            right[x], below, x = below, x, up[x]
        last[below] = place
        runs += [(start, place - start, period) for period, start in running.items() if period not in going]
        running = going
    return runs + [(start, len(words) - start, period) for period, start in running.items()]
