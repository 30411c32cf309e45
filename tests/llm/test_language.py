import random

from epiframe.llm.language import identify_language, train_language_model
from tests.llm.made_up import ODD_TEXTS, documents

SYLLABLES = {"aa": ["the", "ing", "and", "ion"], "bb": ["eau", "ére", "que", "oui"], "cc": ["ung", "sch", "ich", "ü"]}


def labelled(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(150):
        lang = rng.choice(list(SYLLABLES))
        text = " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 60)))
        rows.append((i, text, lang))
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(spark):
    _, train = labelled(spark, 1)
    model = train_language_model(train.unionByName(spark.createDataFrame(
        [(900, None, "aa"), (901, "the and", None)], "doc_id long, text string, lang string")))
    rows, test = labelled(spark, 2)
    found = {r["doc_id"]: r for r in identify_language(test, model).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in rows) >= 0.98 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_odd_texts(spark):
    model = train_language_model(labelled(spark, 1)[1])
    texts = [*ODD_TEXTS, "123 456 !!", "🙂 🎉🎉", "𐐀𐐁", "THE AND ING"]
    found = [r for r in identify_language(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert len(found) == len(texts)
    assert [r["lang_pred"] == "und" for r in found] == [not any(c.isalpha() for c in t or "") for t in texts]
    assert found[-1]["lang_pred"] == "aa"
    assert identify_language(documents(spark, ["a"]).limit(0), model).count() == 0


def test_no_labels_gives_undetermined(spark):
    model = train_language_model(labelled(spark, 1)[1].limit(0))
    assert [r["lang_pred"] for r in identify_language(documents(spark, ["the and"]), model).collect()] == ["und"]
