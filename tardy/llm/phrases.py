"""Benchmark passages in a corpus, found with a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tardy.llm.store import stored

#: ASCII characters other than letters and digits part words.
_PARTS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
SEGMENT_BYTES = 6 << 20
#: Bytes of memory for each byte of the passages' texts.
HELD = 24
#: So many passages are looked up one by one.
FEW = 1000


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode().lower().translate(_PARTS).split()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positional inverted index of whole texts, in segments of neighbouring documents.

    A segment has its documents' ids and first positions, its terms, the number of
    postings of each and all postings, in order, as 32-bit integers.  Null texts
    have no words; equal or null ids are entries like others.
    """
    id_type = to_arrow_type(docs.schema[id_col].dataType)
    kind = docs.schema[id_col].dataType.simpleString()

    def segment(number: int, ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        starts = np.cumsum([0, *map(len, texts)], dtype="int32")
        found = np.empty(starts[-1], dtype=object)
        found[:] = list(chain.from_iterable(texts))
        codes, terms = pd.factorize(found)
        row = [[number], [ids], [starts.tobytes()], [b" ".join(terms)],
               [np.bincount(codes, minlength=len(terms)).astype("int32").tobytes()],
               [np.argsort(codes, kind="stable").astype("int32").tobytes()]]
        types = [pa.int64(), pa.list_(id_type), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, types)], names=list("abcdef"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc, text in zip(*batch.columns):
                ids.append(doc.as_py())
                texts.append(words_of(text.as_py()))
                size += len(text.as_py() or "")
                if size >= SEGMENT_BYTES:
                    yield segment(number, ids, texts)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield segment(number, ids, texts)

    return stored(docs.select(id_col, text_col).mapInArrow(
        index, f"segment long, ids array<{kind}>, starts binary, terms binary, counts binary, postings binary"), "postings")


class Segment:
    """The postings of one segment, by term."""

    def __init__(self, terms: bytes, counts: bytes, postings: bytes):
        self.terms = terms.split()
        self.counts, self.postings = np.frombuffer(counts, "int32"), np.frombuffer(postings, "int32")
        self.ends = np.cumsum(self.counts)

    def neighbours(self) -> np.ndarray:
        """Sorted numbers of all pairs of terms that stand side by side."""
        text = np.empty(len(self.postings), "int64")
        text[self.postings] = np.repeat(np.arange(len(self.terms)), self.counts)
        return np.unique(np.append(text[:-1] * len(self.terms) + text[1:], -1))

    def find(self, codes: list[int], slack: int = 0) -> np.ndarray:
        """Where the terms, given by their place in the segment's list, stand one after the other, each at most ``slack`` words off.

        The postings of the rarest term, moved back by its place, are the first
        candidates; those of the next rarest thin them out.
        """
        order, at = sorted(range(len(codes)), key=lambda n: self.counts[codes[n]]), None
        for n in order:
            code = codes[n]
            own = self.postings[self.ends[code] - self.counts[code]:self.ends[code]] - n
            if at is None:
                at = own
            else:
                near = np.searchsorted(own, at - slack)
                at = at[(near < len(own)) & (own[np.minimum(near, len(own) - 1)] <= at + slack)]
            if not len(at):
                break
        return at


class Passages:
    """The distinct passages of many items, found by the rarest of their terms.

    Kept in flat arrays of about ``HELD`` times the size of the items' texts.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        codes, self.terms = pd.factorize(np.array([w for _, words in items for w in words] + [None], dtype=object)[:-1])
        sizes = np.array([len(words) for _, words in items], "int64")
        self.names, number = np.unique([name for name, _ in items], return_inverse=True)
        windows = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        item = np.repeat(np.arange(len(items)), windows)
        start = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        # Passages shorter than the window are filled up with -1.
        place = start[:, None] + np.arange(window)
        at = np.minimum((np.cumsum(sizes) - sizes)[item][:, None] + place, max(0, len(codes) - 1))
        rows = np.where(place < sizes[item][:, None], codes[at] if len(codes) else -1, -1).astype("int32")
        order = np.lexsort(rows.T)
        new = np.append(True, (rows[order][1:] != rows[order][:-1]).any(axis=1))[:len(order)]
        self.rows, self.owners = rows[order][new], number[item[order]].astype("int32")
        self.owned = np.append(np.flatnonzero(new), len(order))
        often = np.append(np.bincount(codes, minlength=len(self.terms)), len(codes) + 1)
        rarest = np.take_along_axis(self.rows, often[self.rows].argmin(axis=1)[:, None], 1)[:, 0] if len(self.rows) else []
        self.by_term = np.argsort(rarest, kind="stable")
        self.first = np.searchsorted(np.asarray(rarest)[self.by_term], np.arange(len(self.terms) + 1))
        self.codes: dict[bytes, int] | None = None
        self.few = FEW

    def within(self, segment: Segment, close: bool = True) -> Iterator[tuple[list[int], set[str]]]:
        """Passages that a segment may hold, as places in its list of terms, with their items.

        It has all of their words and, if they have to be ``close``, each next to the one after it.
        """
        terms = segment.terms
        if self.codes is None:
            self.codes = {term: code for code, term in enumerate(self.terms)}
        known = np.fromiter((self.codes.get(term, -1) for term in terms), "int64", len(terms))
        places = np.full(len(self.terms) + 1, -1)
        places[known[known >= 0]] = np.flatnonzero(known >= 0)
        places[-1] = len(terms)  # for the filling
        held = np.flatnonzero(places[:-1] >= 0)
        sizes = self.first[held + 1] - self.first[held]
        some = self.by_term[np.repeat(self.first[held] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        found = places[self.rows[some]]
        whole = (found >= 0).all(axis=1)
        some, found = some[whole], found[whole]
        if close and len(some) > self.few:
            pairs = segment.neighbours()
            for left, right in zip(range(found.shape[1]), range(1, found.shape[1])):
                pair = found[:, left] * len(terms) + found[:, right]
                near = (found[:, right] == len(terms)) | (pairs[np.searchsorted(pairs[:-1], pair)] == pair)
                some, found = some[near], found[near]
        for n, row in zip(some, found.tolist()):
            yield [place for place in row if place < len(terms)], set(self.names[self.owners[self.owned[n]:self.owned[n + 1]]].tolist())


def find_items(index: DataFrame, items: DataFrame, window: int = 10, slack: int = 0, item_col: str = "item_id",
               text_col: str = "text", shared_bytes: int = 512 << 20) -> DataFrame:
    """Passages of ``items`` in every document of ``index``.

    ``window`` consecutive words of an item, or all of a shorter one, are a passage.
    With ``slack``, words may stand that far from their place.  The passages that are
    sent to the tasks take about ``shared_bytes`` of memory; more items take several
    passes.  A segment looks up only passages whose rarest word it holds.  Returns the document's ``id``, ``n_words``, ``n_hit`` (words inside
    passages) and ``items`` (ids of the items found, sorted as strings).  Items
    without words or without an id are ignored, equal ones are found alike.
    """
    items = items.where(F.col(item_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    passes = max(1, ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * HELD / shared_bytes))
    found = None
    for n in range(passes):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n).collect()
        one = _search(index, [(row.item, words_of(row.text)) for row in some], window, slack)
        found = one if found is None else found.unionByName(one)
    if passes > 1:
        found = found.groupBy("segment", "place").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return found.select("id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.array_sort("items").alias("items"))


def _search(index: DataFrame, items: list[tuple[str, list[bytes]]], window: int, slack: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(Passages(items, window))
    id_type = to_arrow_type(index.schema["ids"].dataType.elementType)
    kind = index.schema["ids"].dataType.elementType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, ids, starts, *rest in zip(*batch.columns):
                segment, starts = Segment(*(x.as_py() for x in rest)), np.frombuffer(starts.as_py(), "int32")
                hits = [set() for _ in ids]
                seen = [set() for _ in ids]
                for terms, owners in shared.value.within(segment, close=not slack):
                    at = segment.find(terms, slack)
                    if len(at):
                        doc = np.searchsorted(starts, at, "right") - 1
                        inside = (at >= 0) & (at + len(terms) <= starts[np.minimum(doc + 1, len(ids))])
                        for d, first in zip(doc[inside].tolist(), (at - starts[doc])[inside].tolist()):
                            hits[d].update(range(first, first + len(terms)))
                            seen[d] |= owners
                columns = [([number.as_py()] * len(ids), pa.int64()), (range(len(ids)), pa.int64()),
                           (ids.as_py(), id_type), (np.diff(starts), pa.int64()),
                           (list(map(list, hits)), pa.list_(pa.int32())), (list(map(list, seen)), pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=list("abcdef"))

    return index.select("segment", "ids", "starts", "terms", "counts", "postings").mapInArrow(
        search, f"segment long, place long, id {kind}, n_words long, hits array<int>, items array<string>")
