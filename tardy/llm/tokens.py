"""Token ids of whole texts by a public tokenizer file, with a memory of words."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_OF_TEXT = 1
CHARACTERS_AT_ONCE = 4_000_000  # bounds what is held besides the texts
#: Only in lower case do these letters and a mark make one character (such as U+1E96).
_JOINED_IN_LOWER_CASE = re.compile("[HJTWY][\u0300-\u036f\u1ab0-\u1aff\u1dc0-\u1dff\u20d0-\u20ff\ufe20-\ufe2f]").search


def _needs_case(text: str) -> bool:
    """Whether lower-casing A-Z first would change the ids: special tokens heed case, too."""
    return "<|" in text or not text.isascii() and _JOINED_IN_LOWER_CASE(text) is not None


class WordEncoder:
    """Encodes text with a tokenizer that drops white space and ignores case.

    Such a tokenizer encodes each run between spaces by itself, and so do most signs
    at a run's end.  Both are encoded once and looked up afterwards.  It knows about
    ``memory`` runs; beyond that it forgets those that it hasn't met for longest.
    """

    def __init__(self, path: str, memory: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.memory = Tokenizer.from_file(path), memory
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.closes: dict[str, bool] = {"": False}

    def _encode(self, text: str) -> bytes:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(found, dtype="<u4").tobytes()

    def _sets_apart(self, char: str) -> bool:
        """Whether signs after this character are encoded by themselves."""
        if char not in self.closes:
            text = self.tokenizer.normalizer.normalize_str(char + ",")
            self.closes[char] = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[-1][0] == ","
        return self.closes[char]

    def _encode_letters(self, runs: list[str]) -> None:
        """Encode letters a to z, which need no clean-up, by the model alone."""
        tokenize, ids, cuts = self.model.tokenize, [], [0]
        for run in runs:
            ids += [token.id for token in tokenize(run)]
            cuts.append(len(ids))
        self._keep(runs, ids, cuts)

    def _encode_others(self, runs: list[str]) -> None:
        """Encode runs of any characters in one text; an id belongs to the run where it starts."""
        found = self.tokenizer.encode_batch([" ".join(runs)], add_special_tokens=False)[0]
        borders = np.cumsum([0, *[len(run) + 1 for run in runs]])
        self._keep(runs, found.ids, np.searchsorted([start for start, _ in found.offsets], borders).tolist())

    def _keep(self, runs: list[str], ids: list[int], cuts: list[int]) -> None:
        raw = np.array(ids, dtype="<u4").tobytes()
        self.known.update((run, raw[4 * start:4 * end]) for run, (start, end) in zip(runs, pairwise(cuts), strict=True))

    def _learn(self, runs: Iterable[str]) -> None:
        """Get to know new runs, without the signs at their end where the tokenizer sets those apart."""
        known, older = self.known, self.older
        if older:
            kept = [run for run in runs if run in older]
            known.update(zip(kept, map(older.__getitem__, kept)))
            runs = [run for run in runs if run not in older]
        letters, others, ended = [], [], []
        for run in runs:
            if run.isalpha():
                (letters if run.isascii() else others).append(run)
            elif (stem := run.rstrip(punctuation)) != run and self._sets_apart(stem[-1:]):
                ended.append((run, stem, run[len(stem):]))
            else:
                others.append(run)
        self._encode_letters(letters)
        if others:
            self._encode_others(others)
        if ended:
            self._learn({part for _, *parts in ended for part in parts if part not in known})
            known.update([(run, known[stem] + known[signs]) for run, stem, signs in ended])

    def _look_up(self, runs: list[str]) -> list[bytes]:
        """Ids of each run."""
        if len(self.known) > self.memory // 2:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, runs))
        new = [n for n, ids in enumerate(found) if ids is None]
        self._learn([runs[n] for n in new])
        for n in new:
            found[n] = self.known[runs[n]]
        return found

    def _encode_some(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, put together from those of its runs."""
        whole = {n: self._encode(text) for n, text in enumerate(texts) if _needs_case(text)}
        lower = pc.ascii_lower(pa.array(["" if n in whole else text for n, text in enumerate(texts)], pa.large_string()))
        split = pc.split_pattern(pc.replace_substring(lower, "\n", " "), " ")
        runs = split.flatten().dictionary_encode()
        ids, which = self._look_up(runs.dictionary.to_numpy(zero_copy_only=False).tolist()), runs.indices.to_numpy()
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, taken = np.cumsum(lengths) - lengths, lengths[which]
        ends = np.concatenate([[0], np.cumsum(taken)])
        places = np.arange(ends[-1]) + np.repeat(starts[which] - ends[:-1], taken)
        raw = np.frombuffer(b"".join(ids), "<u4")[places].tobytes()
        borders = (4 * ends[split.offsets.to_numpy()]).tolist()
        for n, (start, end) in enumerate(pairwise(borders)):
            yield whole[n] if n in whole else raw[start:end]

    def __call__(self, texts: list[str | None], end: int = END_OF_TEXT) -> Iterator[bytes]:
        """Ids of each text (null: none) and the ``end`` id, as little-endian 32-bit integers."""
        last, some, held = np.array([end], dtype="<u4").tobytes(), [], 0
        for text in texts:
            some.append(text or "")
            held += len(some[-1])
            if held >= CHARACTERS_AT_ONCE:
                yield from (ids + last for ids in self._encode_some(some))
                some, held = [], 0
        if some:
            yield from (ids + last for ids in self._encode_some(some))


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder per file and Python worker."""
    return WordEncoder(path)
