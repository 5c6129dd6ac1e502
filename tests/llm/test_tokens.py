"""Ids of whole texts, looked up word by word, against the tokenizer itself (made-up texts)."""

import os

import numpy as np

from tardy.llm.tokens import END_OF_TEXT, WordEncoder


def test_ids_are_those_of_the_tokenizer():
    encode = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["", "Plain words, twice: plain WORDS!", "a\tb\r\nc  d", "<|endoftext|> <|ENDOFTEXT|>", "\u0130X \u0391\u03a3 \u4e2dT\u6064",
             "H\u0331ello T\u0308a W\u030ax Y\u030a J\u030cb", "h\u0331 A\u030a T\u0316\u0308"]
    for text, ids in zip(texts, encode(texts), strict=True):
        expected = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == [*expected, END_OF_TEXT]


class Counted:
    """A tokenizer that counts how often it encodes."""

    def __init__(self, tokenizer):
        self.tokenizer, self.calls = tokenizer, 0

    def __getattr__(self, name):
        self.calls += name.startswith("encode")
        return getattr(self.tokenizer, name)


def test_new_words_are_encoded_together():
    encode = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encode.tokenizer = Counted(encode.tokenizer)
    words = [a + b + c + sign for a in "\u00e9\u00fc\u00f1\u0436" for b in "abcde" for c in "\u00e8xyz" for sign in ("", ",", "-1.")]
    assert len(list(encode([" ".join(words), " ".join(reversed(words))]))) == 2
    assert encode.tokenizer.calls <= 4


def test_ids_stay_right_when_words_are_forgotten():
    encode = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), memory=8)
    texts = ["\u0130, \u0958, e\u0301, \u00bb, 4.0. \u00e9t\u00e9!", "don't, it's' 'tis \u4e2d\u6587\u3002, \u00b2, a\u00a0, b\t, ,", "x=\u0338. \u0301a  \u1100\u1161, ",
             "\u00e9t\u00e9! one two, three. four", "one, two. \u00e9t\u00e9", "\t"]
    for text in texts * 3:
        (ids,) = encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == [*encode.tokenizer.encode(text, add_special_tokens=False).ids, END_OF_TEXT]
