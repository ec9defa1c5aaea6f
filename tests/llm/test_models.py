"""Language and quality models, by accuracy on documents held out of training."""

import random

from skewlens.llm import language, quality_model
from tests.llm.samples import documents, empty, rows, texts, words

ALPHABETS = {"aa": "aeioulmn", "bb": "zxkvwqae", "cc": "ñóéáüiost"}


def prose(name, seed):
    rng = random.Random(seed)
    return " ".join(words(rng, rng.randint(8, 80), ALPHABETS[name]))


def test_language_of_held_out_texts(spark):
    made = [(i, prose(name, i), name) for i, name in enumerate(list(ALPHABETS) * 60)]
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "123 !?", "bb"), (1003, "é", None), (1004, prose("aa", 1) * 300, None), (None, prose("bb", 2), None)]
    docs = spark.createDataFrame(made + odd, "doc_id long, text string, lang string").selectExpr("*", "'x' AS label", "0 AS score")
    model = language.train(docs.where("doc_id < 90 OR doc_id >= 1000"))
    assert model.languages == ["aa", "bb"] + ["cc"]
    found = {r["doc_id"]: r for r in rows(language.identify(docs, model))}
    right = sum(found[i]["lang_pred"] == name for i, _, name in made[90:])
    assert right >= 0.98 * len(made[90:]) and all(0 <= r["score"] <= 1 for r in found.values())
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002, 1004, None)] == ["und", "und", "und", "aa", "bb"]


def test_language_without_training_rows(spark):
    model = language.train(empty(spark))
    assert {r["lang_pred"] for r in rows(language.identify(documents(spark), model))} == {"und"}
    assert language.identify(empty(spark), model).count() == 0


def test_quality_of_held_out_texts(spark):
    made = [(i, t.replace(" ", "!! ") if i % 4 == 0 else t) for i, t in enumerate(t for t in texts(400, seed=6) if len(t.split()) > 15)]
    docs = documents(spark, made + [(5000, None), (5001, ""), (None, "!!")])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(150)] + [(None, 1), (7, None)], "doc_id long, quality int")
    model = quality_model.fit(docs, labels)
    found = {r["doc_id"]: r["score"] for r in rows(quality_model.score(docs, model))}
    held = [i for i, _ in made if i >= 150]
    assert sum((found[i] >= 0.5) == (i % 4 > 0) for i in held) >= 0.97 * len(held)
    assert all(0 <= s <= 1 for s in found.values()) and len(found) == len(made) + 3


def test_quality_without_two_classes(spark):
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert quality_model.fit(documents(spark), labels) is None
    assert {r["score"] for r in rows(quality_model.score(documents(spark), None))} == {0.5}
    assert quality_model.score(empty(spark), None).count() == 0
