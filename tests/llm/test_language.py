"""Language identification: subwords against plain Python, held-out accuracy, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from touchline.llm import language

#: Made up for the test: three languages with syllables of their own.
SYLLABLES = {"aa": "ka to mi re lu", "bb": "schö wur gen dar ßel", "cc": "жи во ра ним па"}


def _text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = [(k, _text(rng, lang, rng.choice((1, 5, 60))), lang)
            for k in range(600) for lang in [rng.choices(list(SYLLABLES), (80, 15, 5))[0]]]
    return spark.createDataFrame([*rows, (600, None, "aa"), (601, "", "bb"), (602, "kato", None)],
                                 "doc_id long, text string, lang string")


def test_subwords_are_the_byte_runs_within_words():
    texts = ["ab  cdé", "", None, "x", "1 a2"]
    got: dict[int, int] = {}
    for owner, bucket in language.subwords(pa.array(texts)):
        assert ((bucket >= 0) & (bucket < language.BUCKETS)).all()
        for k in owner:
            got[int(k)] = got.get(int(k), 0) + 1
    want = {}
    for k, text in enumerate(texts):
        words = "".join(c if c.isalpha() else " " for c in text or "").split()
        padded = [b" " + w.encode() + b" " for w in words]
        n = sum(max(len(w) - size + 1, 0) for w in padded for size in language.SIZES)
        want |= {k: n} if n else {}
    assert got == want


def test_held_out_languages_are_found_in_long_and_short_texts(labelled):
    model = language.fit_languages(labelled.where("doc_id % 3 <> 1"))
    assert model.languages == sorted(SYLLABLES)
    rows = [r for r in language.with_language(labelled, model).collect() if r.text and r.lang]
    held = [r for r in rows if r.doc_id % 3 == 1]
    assert np.mean([r.language == r.lang for r in held]) >= 0.98
    assert all(0 <= r.language_score <= 1 for r in rows)


def test_foreign_texts_are_rejected_more_often(labelled, spark):
    model = language.fit_languages(labelled)
    mixed = [(k, " ".join(_text(random.Random(k), lang, 1) for lang in ("aa", "bb"))) for k in range(40)]
    foreign = language.with_language(spark.createDataFrame(mixed, "doc_id long, text string"), model).collect()
    known = language.with_language(labelled.where("length(text) > 20"), model).collect()
    assert (np.mean([r.language_score for r in foreign]) < np.mean([r.language_score for r in known]) - 0.02)
    assert all(r.language_accepted == (r.language_score >= model.cutoff) for r in known)


def test_odd_rows_have_a_defined_language(labelled, spark):
    model = language.fit_languages(labelled)
    odd = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (2, " \n 12 !?", "x"), (3, "KATOMI " * 200_000, "x"),
                                 (3, "KATOMI", "x"), (3, "KATOMI", "x")], "doc_id long, text string, language string")
    # Made up for the test: a text with bytes that are no UTF-8.
    odd = odd.unionAll(spark.sql("select 4L, cast(X'6b61746fff206b61746f' as string), 'x'"))
    got = language.with_language(odd, model)
    assert got.columns == ["doc_id", "text", "language", "language_score", "language_accepted"]
    rows = got.collect()
    assert len(rows) == 7
    for r in rows:
        assert (r.language, r.language_score > 0) == (("und", False) if r.doc_id in (None, 1, 2) else ("aa", True))
    assert language.with_language(odd.limit(0), model).isEmpty()


def test_without_labels_every_text_is_undetermined(labelled):
    model = language.fit_languages(labelled.limit(0))
    assert {r.language for r in language.with_language(labelled, model).collect()} == {"und"}
    one = language.fit_languages(labelled.where("lang = 'cc'"))
    assert {r.language for r in language.with_language(labelled.where("text > ''"), one).collect()} == {"cc"}
