"""Passwords, keys and tokens in texts: known forms, and strings that look drawn at random."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.store import without

#: Pattern of each known form, and which group has to have how many characters.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}
KINDS = [*FORMS, "random"]
#: An assignment has one of these in it; access keys, hex and random strings lie in long words.
_NAMES = ("password", "passwd", "secret", "token", "api")
_LONG = re.compile(r"\S{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}")

_DIGITS, _LETTERS = b"0123456789", b"abcdefghijklmnopqrstuvwxyz"
#: Symbols of each encoding in order, the narrowest first.  Only base64 tells capitals from small letters.
ENCODINGS = {"decimal": _DIGITS, "hex": _DIGITS + b"abcdef", "base32": _LETTERS + b"234567", "base36": _DIGITS + _LETTERS,
             "base64": _LETTERS.upper() + _LETTERS + _DIGITS + b"+/"}
#: Strings are judged among ordinary text of the greatest of these lengths that they reach.
LENGTHS = (16, 24, 40)
FURTHEST = 400
SPANS = "array<struct<kind:string,start:long,end:long>>"


def _table(encoding: str) -> bytes:
    """Place of each byte among the encoding's symbols, or 255."""
    places = bytearray(b"\xff" * 256)
    for n, symbol in enumerate(ENCODINGS[encoding]):
        for one in {symbol} if encoding == "base64" else {symbol, ord(chr(symbol).upper())}:
            places[one] = n
    if encoding == "base64":
        places[ord("-")], places[ord("_")] = 62, 63
    return bytes(places)


TABLES = {encoding: _table(encoding) for encoding in ENCODINGS}
#: Bytes that are no symbols of an encoding, and those that are.
FOREIGN = {encoding: bytes(n for n in range(256) if table[n] == 255) for encoding, table in TABLES.items()}
OWN = {encoding: bytes(n for n in range(256) if table[n] != 255) for encoding, table in TABLES.items()}


def find_secrets(docs: DataFrame, text_col: str = "text", false_share: float = 0.01) -> DataFrame:
    """Add ``secrets``, the spans of credentials in each text, by start, then kind.

    Assignments, access keys and long hex strings are known by their form.  Other strings of 16
    and more characters go through a battery of randomness tests and count as ``random`` if
    ordinary text of that length and encoding hardly ever looks as random: so seldom that no
    more than ``false_share`` of the strings found are expected to be ordinary.

    Spans are in code points, their end is exclusive.  Random strings that overlap a known
    form aren't listed again.  Null and empty texts have no spans; a column named
    ``secrets`` is replaced.
    """
    docs = without(docs, "secrets")
    limits, fields = _limits(docs.select(text_col), false_share), docs.schema.names

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = []
            for text in batch.column(fields.index(text_col)).to_pylist():
                found = known_forms(text or "")
                found += [("random", start, end) for start, end, key, distance in candidates(text or "", found)
                          if distance <= limits.get(key, -1)]
                found.sort(key=lambda span: (span[1], KINDS.index(span[0])))
                spans.append([dict(zip(("kind", "start", "end"), span)) for span in found])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], names=[*fields, "secrets"])

    return docs.mapInArrow(find, docs.select("*", F.lit(None).cast(SPANS).alias("secrets")).schema)


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of credentials that have a known form."""
    found, lower = [], text.lower()
    if any(name in lower for name in _NAMES):
        found = _matches("assign", text, 0, len(text))
    for word in _LONG.finditer(text):
        for kind in ("access", "hex"):
            found += _matches(kind, text, *word.span())
    return found


def _matches(kind: str, text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    pattern, group, least = FORMS[kind]
    return [(kind, *m.span()) for m in pattern.finditer(text, start, end) if len(m[group]) >= least]


def candidates(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, tuple[str, int], int]]:
    """``start, end``, encoding with length class, and distance from random of strings outside known forms."""
    for word in _LONG.finditer(text):
        for m in _CANDIDATE.finditer(text, *word.span()):
            start, end = m.span()
            if not any(start < other_end and other < end for _, other, other_end in known):
                data = m[0].encode()
                encoding = infer_encoding(data)
                values = np.frombuffer(data.translate(TABLES[encoding]), "u1")
                key = encoding, max(n for n in LENGTHS if n <= len(data))
                yield start, end, key, int(randomness(values[None], len(ENCODINGS[encoding]))[0])


def infer_encoding(data: bytes) -> str:
    """The narrowest encoding whose symbols, in one case but for base64, make up the string."""
    one_case = data == data.lower() or data == data.upper()
    return next(name for name in ENCODINGS if (one_case or name == "base64") and not data.translate(None, OWN[name]))


def randomness(values: np.ndarray, symbols: int) -> np.ndarray:
    """Distance of each row from evenly drawn symbols, in tenths of squared standard deviations.

    Adds up three tests: chi-squared of how evenly the symbols occur, the number of runs in
    the upper and lower half of the alphabet, and the correlation of neighbours.
    """
    rows, size = values.shape
    cells = np.bincount((np.arange(rows)[:, None] * symbols + values).ravel(), minlength=rows * symbols)
    chi = (cells.reshape(rows, symbols).astype("float32") ** 2).sum(axis=1) * (symbols / size) - size
    even = (chi - (symbols - 1)) / np.sqrt(2 * (symbols - 1) * (size - 1) / size)
    upper = values >= symbols // 2
    runs = ((upper[:, 1:] != upper[:, :-1]).sum(axis=1) - (size - 1) / 2) / np.sqrt((size - 1) / 4)
    centred = values.astype("float32") - np.float32((symbols - 1) / 2)
    serial = np.einsum("ij,ij->i", centred[:, 1:], centred[:, :-1]) / ((symbols ** 2 - 1) / 12 * np.sqrt(size - 1))
    return np.minimum(10 * (even ** 2 + runs ** 2 + serial ** 2), FURTHEST).astype("int64")


def _limits(texts: DataFrame, false_share: float) -> dict[tuple[str, int], int]:
    """Greatest distance from random, by encoding and length class, at which strings are reported."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary = {(encoding, length): np.zeros(FURTHEST + 1, "int64") for encoding in ENCODINGS for length in LENGTHS}
        for batch in batches:
            rows = []
            for at in range(0, len(batch), 100):
                some = [text or "" for text in batch.column(0).slice(at, 100).to_pylist()]
                _add_ordinary(ordinary, " ".join(some).encode())
                for text in some:
                    rows += [(*key, distance, text[start:end], 1)
                             for start, end, key, distance in candidates(text, known_forms(text))]
            yield _measured(rows)
        yield _measured([(*key, int(n), None, int(counts[n])) for key, counts in ordinary.items() for n in np.flatnonzero(counts)])

    # Each string counts once, however often it is repeated.
    strings = texts.mapInArrow(measure, "encoding string, length int, distance int, found string, n long").groupBy(
        "encoding", "length", "distance", "found").agg(F.sum("n").alias("n"))
    counts = strings.groupBy("encoding", "length", "distance").agg(
        F.count("found").alias("found"), F.sum(F.when(F.col("found").isNull(), F.col("n")).otherwise(0)).alias("ordinary"))
    found, ordinary = {}, {}
    for row in counts.collect():  # one for each distance of a class at most
        for table, n in ((found, row.found), (ordinary, row.ordinary)):
            table.setdefault((row.encoding, row.length), np.zeros(FURTHEST + 1))[row.distance] = n
    return {key: accepted(found[key], ordinary[key], false_share) for key in found}


def accepted(found: np.ndarray, ordinary: np.ndarray, false_share: float) -> int:
    """Last distance at which the expected false share is low enough, or -1.

    By the rule of Benjamini and Hochberg, with the share of ordinary text at that
    distance or closer to random as each string's p-value.
    """
    chance = (1 + np.cumsum(ordinary)) / (1 + ordinary.sum())
    within = np.flatnonzero((np.cumsum(found) > 0) & (chance * found.sum() <= false_share * np.cumsum(found)))
    return int(within[-1]) if len(within) else -1


def _measured(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int64()]
    columns = list(zip(*rows)) or [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["encoding", "length", "distance", "found", "n"])


def _add_ordinary(counts: dict[tuple[str, int], np.ndarray], text: bytes) -> None:
    """Cut a text, without blanks and other signs, into strings and count them by distance from random."""
    for encoding, table in TABLES.items():
        values = np.frombuffer(text.translate(table, FOREIGN[encoding]), "u1")
        for length in LENGTHS:
            rows = values[:len(values) // length * length].reshape(-1, length)
            counts[encoding, length] += np.bincount(randomness(rows, len(ENCODINGS[encoding])), minlength=FURTHEST + 1)
