"""Pipeline stages over small made-up documents, some with null or repeated ids."""

import random

import pytest

import corpus_pipeline
from tardy.llm.simhash import fingerprint, near_duplicates

DRAW = random.Random(3)


def text(words=200):
    return " ".join("".join(DRAW.choices("aeinorst", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    return [text() for _ in range(8)]


def frame(spark, rows):
    return spark.createDataFrame([(n, t, "xx") for n, t in rows], "doc_id long, text string, lang string").repartition(3)


def kept(docs):
    assert docs.columns == ["doc_id", "text", "lang"]
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


@pytest.mark.parametrize("languages", [["xx", "yy", "zz"], [None] * 3])
def test_all_texts_with_letters_have_a_language(spark, languages):
    rows = [(n, "same words", x) for n, x in enumerate(languages)] + [
        (None, "new", None), *[(n, t, languages[0]) for n, t in ((4, "12 ?"), (5, ""), (6, None))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = kept(corpus_pipeline.keep_known_languages(spark, docs, ""))
    assert got == sorted([(0, "same words"), (1, "same words"), (2, "same words"), (None, "new")], key=str)


def test_found_languages_fill_gaps_and_choose_documents(spark, texts):
    other = [t.translate(str.maketrans("aeinorst", "ubcdfghk")) for t in texts]
    rows = [(n, t, lang, 1.5, "kept", "x") for lang, some in (("xx", texts), ("yy", other)) for n, t in enumerate(some)]
    rows += [(90, texts[0], None, 2.5, "kept", None), (91, other[0], None, None, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string, _text string")
    got = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert got.schema.names == docs.schema.names
    full = {90: "xx", 91: "yy"}
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(*r[:2], r[2] or full[r[0]], *r[3:]) for r in rows], key=str)
    chosen = corpus_pipeline.keep_known_languages(spark, docs, "", languages=["yy"])
    assert {r.lang for r in chosen.collect()} == {"yy"} and chosen.count() == 9


def test_a_whole_run_packs_what_every_stage_keeps(spark, texts, tmp_path):
    a, b, c, d, *_ = texts
    passage = " ".join(d.split()[20:40])
    rows = [(1, a), (2, a), (3, b), (4, "12 ?"), (5, None), (6, f"{c} {passage}")]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {1, 3}
    for doc_id in (1, 3):
        own = [p for p in pieces if p.doc_id == doc_id]
        assert sum(p.length for p in own) == own[0].doc_tokens


def test_one_row_of_each_group_stays_whatever_its_id(spark, texts):
    a, b, c, d, e, *_ = texts
    rows = [(None, a), (None, a), (5, b), (5, b), (5, b), (7, c), (7, d), (3, d), (None, d), (9, e), (8, e)]
    got = kept(corpus_pipeline.keep_one_of_each_group(spark, frame(spark, rows), ""))
    assert got == sorted([(None, a), (5, b), (7, c), (3, d), (8, e)], key=str)


def test_only_rows_with_a_benchmark_passage_go(spark, texts, tmp_path):
    a, b, c, d, *_ = texts
    passage = " ".join(d.split()[20:40])
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, a), (None, f"{a} {passage}"), (5, b), (5, f"{passage} {b}"), (6, c), (6, c), (7, d), (7, d)]
    got = kept(corpus_pipeline.drop_benchmark_passages(spark, frame(spark, rows), str(tmp_path)))
    assert got == sorted([(None, a), (5, b), (6, c), (6, c)], key=str)


def test_texts_without_an_id_link_others(spark):
    """The middle text is within 3 bits of both others, which are further apart."""
    words = text(300).split()
    near = [" ".join([*words[:n], "changed", *words[n + 1:]]) for n in range(300)]
    codes = [fingerprint(t) for t in near]
    apart = lambda i, j: (codes[i] ^ codes[j]).bit_count()
    i, j, k = next((i, j, k) for j in range(300) for i in range(300) if 0 < apart(i, j) <= 3
                   for k in range(300) if 0 < apart(j, k) <= 3 < apart(i, k))
    got = near_duplicates(frame(spark, [(1, near[i]), (None, near[j]), (2, near[k])])).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(1, 1), (None, 1), (2, 1)}
