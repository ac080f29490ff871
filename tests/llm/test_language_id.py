import random

import numpy as np
import pytest

from playstar.llm.language_id import (
    UNKNOWN, fit_language_model, identify_languages, subword_counts, subword_ids)

WORDS = {
    "en": "the of and to in that with was for this which their would there have from been they".split(),
    "fr": "le la les des une dans pour avec être était qui que sur où français très même leur".split(),
    "de": "der die das und nicht eine für über mit auf ist werden können größe straße schön zu".split(),
}


def made_up_texts(count, seed):
    """Invented sentences of common words."""
    rng = random.Random(seed)
    for i in range(count):
        lang = rng.choice([*WORDS])
        yield i, " ".join(rng.choices(WORDS[lang], k=rng.randint(4, 80))).capitalize() + ".", lang


@pytest.fixture(scope="module")
def model(spark):
    frame = spark.createDataFrame([*made_up_texts(600, 1), (-1, None, "en"), (-2, "the", None)],
                                  "doc_id long, text string, lang string")
    return fit_language_model(frame)


def predicted(spark, model, rows, schema="doc_id long, text string, lang string"):
    return {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, schema), model).collect()}


def test_held_out_accuracy(spark, model):
    rows = list(made_up_texts(500, 2))
    got = predicted(spark, model, rows)
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows]) > 0.98
    assert np.mean([got[i].accepted for i, *_ in rows]) > 0.98


def test_unknown_scripts_are_rejected_and_odd_texts_are_defined(spark, model):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 -- 34 ½", None), (4, "Это совсем другой язык", "ru"),
            (5, "これは別の言語です", None), (6, "THE WHICH OF AND THAT " * 20000, None)]
    got = predicted(spark, model, rows)
    assert [got[i].lang_pred for i in (1, 2, 3)] == [UNKNOWN] * 3
    assert not any(got[i].accepted for i in range(1, 6))
    assert got[6].lang_pred == "en" and got[6].accepted
    assert all(0 <= r.score <= 1 for r in got.values())


def test_columns_of_the_same_name_and_repeated_rows(spark, model):
    rows = [(1, "there was the", 5, "x")] * 2
    got = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, score int, lang_pred string"),
                             model)
    assert got.columns == ["doc_id", "text", "lang_pred", "score", "accepted"]
    assert [r.lang_pred for r in got.collect()] == ["en", "en"]


def test_no_labels(spark):
    frame = spark.createDataFrame([(1, "the", None)], "doc_id long, text string, lang string")
    got = identify_languages(frame, fit_language_model(frame)).first()
    assert (got.lang_pred, got.score, got.accepted) == (UNKNOWN, 0, False)
    assert identify_languages(frame.limit(0), fit_language_model(frame.limit(0))).collect() == []


def test_blocks_of_a_long_text_add_up():
    text = "the cat sat " * 100_000
    assert subword_counts(text).sum() == pytest.approx(len(subword_ids(text)), rel=1e-4)
