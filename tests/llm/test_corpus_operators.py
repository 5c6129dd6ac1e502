"""Corpus operators against plain restatements, over small made-up rows."""

import base64
import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tardy.llm import phrases
from tardy.llm.language import LanguageModel, identify, learn
from tardy.llm.links import components
from tardy.llm.packing import pack
from tardy.llm.phrases import build_index, find_items
from tardy.llm.scoring import score_texts
from tardy.llm.separators import count_tokens
from tardy.llm.shards import assign_shards
from tardy.llm.simhash import near_duplicates
from tardy.llm.tokens import WordEncoder
from tardy.llm.urls import judge_urls
from tardy.llm.vectors import link_vectors
from tardy.llm.warc import read_records, write_archives

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DRAW = random.Random(7)
VOCABULARY = ["".join(DRAW.choices("aeinorst", k=DRAW.randint(2, 7))) for _ in range(300)]


def text(words):
    return " ".join(DRAW.choices(VOCABULARY, k=words))


#: Ordinary, null, empty, blank, very long, repeated and nearly repeated texts, equal and null ids.
LONG = text(9000)
TEXTS = [(n, text(DRAW.randint(1, 400))) for n in range(60)] + [
    (100, None), (101, ""), (102, " \n\t"), (103, LONG), (104, LONG), (105, LONG + " more"), (106, "Ça va, don't"),
    (107, "a <|endoftext|> B"), (108, "x" * 5000), (109, "one"), (110, "one two"), (110, "one two"), (None, "three")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def smallest(ids, linked):
    """Smallest id reachable from each, by repeated passes over all pairs."""
    found = list(ids)
    for _ in ids:
        for i in range(len(ids)):
            for j in range(len(ids)):
                if linked(i, j):
                    found[i] = found[j] = min(found[i], found[j])
    return found


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(30)] + [(100, n) for n in range(101, 160)] + [(7, 7), (None, 3), (200, 150)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 0 for n in range(31)} | {n: 100 for n in [*range(100, 160), 200]}


def test_packed_pieces_give_every_document_back(docs, nothing):
    rows = pack(docs, TOKENIZER, capacity=256, workers_per_pool=2).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, ids))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    encode = WordEncoder(TOKENIZER).tokenizer.encode
    for doc, value in TEXTS[:-4]:
        got = [i for _, ids in sorted(texts[doc]) for i in ids]
        assert got == [*encode(value or "", add_special_tokens=False).ids, 1]
    total = sum(r.length for r in rows)
    assert 256 * len(sequences) - total < 0.03 * total + 2 * 256
    assert pack(nothing, TOKENIZER).count() == 0


def test_vectors_of_equal_label_link_by_cosine(spark):
    base = np.random.default_rng(1).normal(size=(40, 12))
    vectors = [(v + np.random.default_rng(n).normal(size=12) * 0.25).tolist() for n, v in enumerate(np.repeat(base, 4, axis=0))]
    rows = [(n, v, n % 3) for n, v in enumerate(vectors)] + [(500 + n, vectors[0], 0) for n in range(30)]
    odd = [(900, None, 0), (901, [0.0] * 12, 0), (902, [float("nan")] * 12, 0), (903, [None, *[1.0] * 11], 0), (904, vectors[0], None),
           (905, [], 0), (906, [1.0], 0), (907, [float("inf")] * 12, 0)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    component = smallest([r[0] for r in rows], lambda i, j: near[i, j])
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("KEPT", F.lit(1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(frame, block_rows=16).collect()}
    assert near.any()
    assert got == {r[0]: (int(n), c, c == r[0]) for r, n, c in zip(rows, near.sum(axis=1), component)} | {
        r[0]: (0, r[0], True) for r in odd}
    assert link_vectors(frame.where("false")).count() == 0


@pytest.mark.parametrize("block_rows", [4096, 100])
def test_scaled_copies_count_once_each(spark, block_rows):
    base = [[1.0, 2.0, -3.0], [1.0, -2.0, 3.0]]
    rows = [(n, [x * (1 + n) for x in base[n % 2]], "a") for n in range(2000)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"), block_rows=block_rows)
    assert {tuple(r) for r in got.select(F.expr("vec_id % 2"), "n_links", "component_id").distinct().collect()} == {
        (0, 999, 0), (1, 999, 1)}


def test_vectors_without_an_id_join_no_groups_and_leave_one_row_each(spark):
    x, y, z, u = np.eye(4).tolist()
    near = lambda v, w: (np.array(v) + 0.3 * np.array(w)).tolist()
    rows = [(5, x), (None, near(x, y)), (4, x), (7, y), (None, near(y, z)), (None, z), (None, z), (None, near(z, u)), (9, u), (9, u), (None, None)]
    got = link_vectors(spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in got), key=str) == sorted([
        (5, 2, 4, False), (None, 2, 4, False), (4, 2, 4, True), (7, 1, 7, True), (None, 1, 7, False), (None, 2, None, True),
        (None, 2, None, False), (None, 2, None, False), (9, 1, 9, True), (9, 1, 9, False), (None, 0, None, True)], key=str)


def plain_fingerprint(value):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_equal_those_of_all_pairs(spark, docs, nothing):
    words = text(300).split()
    near = [(1000 + n, " ".join([*words[:n], "changed", *words[n + 1:]])) for n in range(0, 120, 2)]
    rows = [r for r in TEXTS if r[0] is not None] + near
    codes = [plain_fingerprint(t) for _, t in rows]
    component = smallest([r[0] for r in rows], lambda i, j: (codes[i] ^ codes[j]).bit_count() <= 3)
    frame = docs.union(spark.createDataFrame(near, "doc_id long, text string"))
    got = near_duplicates(frame, tree_codes=10).where("doc_id is not null")
    assert sorted(map(tuple, got.collect())) == sorted((r[0], f"{c:016x}", g) for r, c, g in zip(rows, codes, component))
    assert len(set(component)) < len(set(codes))
    assert near_duplicates(nothing).count() == 0


def test_scores_of_held_out_texts_beat_word_frequencies(spark, nothing):
    chain = {w: DRAW.choices(VOCABULARY, k=3) for w in VOCABULARY}

    def walk():
        words = [DRAW.choice(VOCABULARY)]
        while len(words) < 120:
            words.append(DRAW.choice(chain[words[-1]]))
        return " ".join(words)

    rows = [(n, walk()) for n in range(200)] + [(900, None), (900, ""), (None, "New words")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for order in (2, 3):
        got = score_texts(frame, F.col("doc_id") % 5 != 1, order=order).collect()
        counts = Counter(w for n, t in rows if n is not None and n % 5 != 1 for w in [*(t or "").split(), "\n"])
        total, known = sum(counts.values()), len(counts)
        texts = dict(rows[:200])
        for r in (r for r in got if r.doc_id in texts):
            words = [*texts[r.doc_id].split(), "\n"]
            base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (known + 1))) for w in words)
            assert r.base_score == pytest.approx(base) and r.train_tokens == total and r.n_tokens == len(words)
        held = [r for r in got if not r.learned and r.doc_id is not None]
        assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)
        assert len(got) == len(rows)
    assert score_texts(nothing, F.lit(True)).count() == 0


def test_archives_give_every_page_back(spark):
    rows = [(3, "http://a/é\n", "same"), (1, None, "same"), (2, "u", "same"), (4, "u", None), (5, "u", ""), (6, "u", "é\r\n\r\n" * 50_000),
            (None, "u", "same"), (7, "u", "x"), (7, "u", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = write_archives(pages)
    got = read_records(index).collect()
    assert len(got) == len(rows)
    for r in got:
        payload = next((h or "").encode() for p, _, h in rows if p == r.page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.refers_to == {3: 1, 2: 1, None: 1, 5: 4}.get(r.page_id)
        assert r.payload == (payload if r.record_type == "response" else None)
    assert [r.page_id for r in read_records(index.where("page_id = 6")).collect()] == [6]
    few = read_records(index, most_tasks=1)
    assert few.rdd.getNumPartitions() == 1 and few.count() == len(rows)
    assert {r.record_type for r in read_records(write_archives(pages, revisit_bytes=5)).collect()} == {"response"}
    assert read_records(write_archives(pages.where("false"))).count() == 0


@pytest.mark.parametrize("few", [0, 1000])
def test_passages_equal_those_of_a_plain_search(spark, docs, nothing, monkeypatch, few):
    monkeypatch.setattr(phrases, "FEW", few)
    words = LONG.split()
    items = [("a", " ".join(words[100:125])), ("b", " ".join(words[5000:5004])), ("c", None), ("d", "?!"), ("e", TEXTS[3][1]), (None, "one")]
    frame = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = []
    for doc, value in TEXTS:
        found, hit, seen = split(value), set(), set()
        for item, passage in items:
            own = split(passage) if item else []
            for i in range(max(1, len(own) - 9) if own else 0):
                window = own[i:i + 10]
                for at in range(len(found) - len(window) + 1):
                    if found[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        seen.add(item)
        expected.append((doc, len(found), len(hit), sorted(seen)))
    index = build_index(docs)
    for shared_bytes in (1 << 20, 5000):
        got = [tuple(r) for r in find_items(index, frame, shared_bytes=shared_bytes).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)
    moved = spark.createDataFrame([("a", " ".join([*words[100:104], "extra", *words[104:109]]))], "item_id string, text string")
    assert find_items(index, moved).where("n_hit > 0").count() == 0
    near = spark.createDataFrame([("a", f"{words[100]} {words[102]} {words[101]}")], "item_id string, text string")
    assert find_items(index, near, slack=1).where("id = 103").first().n_hit > 0
    assert find_items(build_index(nothing), frame).count() == 0


def test_language_of_known_and_unseen_words(spark):
    words = {"xx": "aba abo oba obo bao", "yy": "kiti tiki kit tik iki"}
    rows = [(n, " ".join(DRAW.choices(words[x].split(), k=20)), x) for n in range(40) for x in words]
    model = learn(spark.createDataFrame(rows + [(99, None, "xx"), (98, "aba", None)], "doc_id long, text string, lang string"))
    asked = ["aba oba", "TIKI!", "abaobao boab", "tikitik", None, "", "123 ?", "aba " * 60_000]
    frame = spark.createDataFrame([(n, t, "?") for n, t in enumerate(asked)], "n int, text string, Score string")
    got = identify(frame, model).orderBy("n").collect()
    assert [r.lang_pred for r in got] == ["xx", "yy", "xx", "yy", "und", "und", "und", "xx"]
    assert all(0 <= r.score <= 1 for r in got)
    assert LanguageModel({}).predict("aba") == ("und", 0.0)


def test_language_scores_equal_plain_sums(spark):
    """Every word's log frequency, or that of its longest known n-grams, by plain loops."""
    texts = {"xx": [text(40) for _ in range(5)], "yy": [text(40).replace("a", "u") for _ in range(5)]}
    rows = [(n, t, lang) for lang in texts for n, t in enumerate(texts[lang])]
    model = learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tables = []
    for n in range(5, 0, -1):
        pieces = lambda w, n=n: [w] if n == 5 else list(w) if n == 1 else [f" {w} "[i:i + n] for i in range(len(w) + 3 - n)]
        tables.append((pieces, [Counter(p for t in texts[lang] for w in t.split() for p in pieces(w)) for lang in texts]))
    for sample in [text(3), "unseen wordz", "aeo", "zzz qqq", text(30) + " ust"]:
        total = [0.0, 0.0]
        for word in sample.split():
            for pieces, counts in tables:
                known = [p for p in pieces(word) if any(c[p] for c in counts)]
                if known:
                    for n, own in enumerate(counts):
                        size = sum(own.values()) + 0.5 * len(set(counts[0]) | set(counts[1])) + 0.5
                        total[n] += sum(math.log((own[p] + 0.5) / size) for p in known) / len(known)
                    break
        lang, score = model.predict(sample)
        assert score == pytest.approx(1 / (1 + math.exp(-abs(total[0] - total[1]))))
        assert total[0] == total[1] or lang == ["xx", "yy"][total[1] > total[0]]


@pytest.mark.parametrize("signs", ["½", "² ①", "Ⅷ 12", "_", "", None])
def test_number_signs_are_no_letters(signs):
    assert LanguageModel({"xx": {"a": 1}}).predict(signs) == ("und", 0.0)


def test_language_model_keeps_rare_words(spark):
    words = ["".join(letters) for letters in itertools.islice(itertools.product("abcdefgh", repeat=5), 25_000)]
    rows = [(None, " ".join(words[n::50]), "xx") for n in range(50)]
    model = learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert set(words) == set(model.tables[0].place)


@pytest.mark.parametrize("block_bytes", [10, 64, 1 << 20])
def test_documents_are_stitched_across_blocks(spark, tmp_path, block_bytes):
    files = {"a": [[5] * 40, [], [7], [1, 2, 3], [4] * 9], "b": [[], [3]], "c": [[8] * 70]}
    for name, documents in files.items():
        ids = [i for d in documents for i in [*d, 9]]
        np.array(ids[:-1] if name == "c" else ids, "<u2").tofile(tmp_path / name)
    (tmp_path / "empty").touch()
    got = count_tokens(spark, str(tmp_path), separator=9, block_bytes=block_bytes).collect()
    assert {(r.file[-1], r.document, r.tokens, r.ended) for r in got} == {
        (name, n, len(d), name != "c") for name, documents in files.items() for n, d in enumerate(documents)}


def test_shards_are_as_even_as_any_cut_can_make_them(spark):
    rows = [(n, f"g{DRAW.randint(0, 80)}", DRAW.randint(0, 30)) for n in range(400)] + [(900, None, 5), (901, "g1", None), (901, "g1", None)]
    hot = [(1000 + n, "hot", 30) for n in range(200)]
    for given, alone in ((rows, 0), (rows + hot, 1)):
        frame = spark.createDataFrame(given, "id long, text string, size int").withColumn("SHARD", F.lit("x"))
        got = assign_shards(frame, "text", "size", 6, slot_buckets=7).collect()
        assert len(got) == len(given)
        shards, groups, order = defaultdict(int), defaultdict(set), {}
        slots = defaultdict(list)
        for r in got:
            shards[r.shard] += r.size or 0
            groups[r.text].add(r.shard)
            slots[r.shard].append(r.slot)
        assert all(len(found) == 1 for found in groups.values())
        assert all(sorted(found) == list(range(len(found))) for found in slots.values())
        # The best capacity by trying each in the order of the groups' hashes.
        keyed = frame.where("text is null or text != 'hot'").groupBy(F.xxhash64("text").alias("k")).agg(
            F.coalesce(F.sum("size"), F.lit(0)).alias("w")).collect()
        order = [r.w for r in sorted(keyed, key=lambda r: r.k % (1 << 64))]

        def fits(capacity, count=6 - alone):
            held = 0
            for w in order:
                if w > capacity:
                    return False
                if held + w > capacity:
                    count, held = count - 1, 0
                held += w
            return count > 0

        largest = max(v for s, v in shards.items() if s < 6 - alone)
        assert fits(largest) and not fits(largest - 1)
    assert assign_shards(frame.where("false"), "text", "size", 6).count() == 0


def test_longest_rule_judges_each_url(spark):
    rules = [("net", "/", "block"), ("Example.net", "/en/", "allow"), ("example.net", "/en/private", "block"), ("example.net", "/e", "block"),
             ("a.b.example.net", "", "allow"), (None, "/", "block"), ("net", "/", "allow")]
    urls = [None, "", "no scheme", "http://net/", "http://net", "https://WWW.example.NET/en/x?q", "http://example.net/en/private/1", "x://exam.net/en/",
            "http://example.net/e#f", "http://a.b.example.net?x", "http://notexample.net/en/", "http://example.com/://net/", "http://internet/"]
    expected = []
    for url in urls:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h.count("."), h.lower() + p, v) for h, p, v in rules if h and (
            host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
        expected.append((url, host, path, *(max(fits)[2:] if fits else (None, "allow"))))
    pages = spark.createDataFrame([(u, "x") for u in urls * 3], "url string, VERDICT string")
    frame = spark.createDataFrame(rules, "host string, path string, verdict string")
    for rules_per_block in (50_000, 1):
        got = judge_urls(pages, frame, rules_per_block=rules_per_block).select("url", "host", "path", "rule", "verdict").collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected * 3, key=str)
    assert judge_urls(pages.where("false"), frame).count() == 0
    assert judge_urls(pages, frame.where("false")).where("verdict = 'allow' and rule is null").count() == len(urls) * 3
