"""Credentials in texts.  All keys, passwords and tokens here are made up for the tests."""

import random
import re

import pytest

from tardy.llm.credentials import ENCODINGS, find_secrets, infer_encoding, known_forms

DRAW = random.Random(23)
SYLLABLES = ["ing", "tion", "er", "an", "the", "ou", "st", "re", "on", "he", "le", "ent"]


def word():
    return "".join(DRAW.choices(SYLLABLES, k=DRAW.choice([1, 1, 2, 2, 3, 9])))


def drawn(encoding, size):
    return "".join(DRAW.choices(ENCODINGS[encoding].decode(), k=size))


#: Known forms, and strings that are almost of one.
ODD = ["password: hunter2-x", "PassWD='abc' secret=\"abcdef\"", "token = ab token=abcdefg", "secret:token: abcdefgh",
       "apikey=12345", "Api_Key:123456", "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7 + "Q", "xAKIAAKIA" + "Z" * 16, "é " + "0a" * 12,
       "0a" * 11 + "b", "0A" * 12, "toKen=abcdefgh", "secret\n=abcdefg", "", None, " ", "x" * 3000]


def restated(text):
    """Known forms by trying every pattern from left to right."""
    name = "(?:" + "|".join(["password", "passwd", "secret", "token", "api_?key"]) + ")"
    patterns = [("assign", "(?ai:" + name + ")[\"']?[ ]*[:=][ ]*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6),
                ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    found, text = [], text or ""
    for order, (kind, pattern, group, least) in enumerate(patterns):
        at = 0
        while match := re.compile(pattern).search(text, at):
            at = match.end()
            if len(match[group]) >= least:
                found.append((match.start(), order, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_known_forms_equal_those_found_from_left_to_right():
    texts = ODD + [DRAW.choice([" ", ",", "="]).join(DRAW.choices([w for w in ODD if w], k=5)) for _ in range(300)]
    assert sum(map(len, map(restated, texts))) > 500
    for text in texts:
        assert sorted(known_forms(text or ""), key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0]))) == restated(text)


@pytest.mark.parametrize("text, encoding", [("0123", "decimal"), ("01AF", "hex"), ("01aF", "base64"), ("abcz27", "base32"),
                                            ("ABCZ189", "base36"), ("a-b", "base64")])
def test_the_narrowest_encoding_is_taken(text, encoding):
    assert infer_encoding(text.encode()) == encoding


def test_random_strings_are_told_from_long_words(spark):
    keys = {n: drawn(DRAW.choice(["base64", "base36"]), DRAW.randint(32, 60)) for n in range(0, 400, 4)}
    texts = {n: [" ".join(word() for _ in range(200)), " ".join(word() for _ in range(200))] for n in range(400)}
    rows = [(n, f" ({keys[n]}) ".join(t) if n in keys else " ".join(t), "x") for n, t in texts.items()]
    rows += [(1000 + n, text, "x") for n, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = find_secrets(docs)
    assert got.columns == ["doc_id", "text", "secrets"]
    assert find_secrets(docs.where("false")).isEmpty()
    hits, wrong = 0, 0
    for row in got.collect():
        spans = [tuple(s) for s in row.secrets]
        assert [s for s in spans if s[0] != "random"] == restated(row.text)
        found = [row.text[start:end] for kind, start, end in spans if kind == "random"]
        parts = re.findall(r"[\w/+-]{16,}", keys.get(row.doc_id, ""), re.ASCII)
        hits += any(part in found for part in parts)
        wrong += sum(f not in parts for f in found)
    assert hits >= 90 and wrong <= 2
