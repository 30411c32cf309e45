import random

import corpus_pipeline
from epiframe.llm.contamination import benchmark_passages
from tests.llm.made_up import words


def test_every_stage_takes_effect(spark, tmp_path):
    clean = [" ".join(words(i, 120)) for i in range(30)]
    item = words(99, 40)
    near = clean[1].split()
    near[60] = "changed"
    texts = clean + [None, "123 456", clean[0].replace(" ", "\n", 1), " ".join(near), " ".join(item[5:30] + words(77, 60))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = [docs]
    for _, stage in corpus_pipeline.STAGES:
        left.append(stage(spark, left[-1], str(tmp_path)))
    ids = [{r["doc_id"] for r in df.select("doc_id").collect()} for df in left]
    assert [sorted(a - b) for a, b in zip(ids, ids[1:])] == [[30, 31], [32], [33], [34], []]
    assert all(df.columns == docs.columns for df in left[:-1])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(30))
    assert benchmark_passages(left[-2], spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).filter(
        "size(hits) > 0").count() == 0


def test_languages_never_learned_are_dropped(spark):
    known = {"en": "the house and the garden are near the river where they work every day with their friends".split(),
             "de": "das haus und der garten sind am fluss wo sie jeden tag mit ihren freunden arbeiten und lachen".split()}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(known[lang], k=40)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    others = ["Все люди рождаются свободными и равными в своем достоинстве и правах", "すべての人間は生まれながらにして自由であり",
              "wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw",
              " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(30))]
    rows += [(200 + i, text, None) for i, text in enumerate(others)]
    rows += [(None, rows[0][1], "en"), (3, rows[3][1], "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()]
    assert sorted(kept) == list(range(120))
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:3]:
        assert stage(spark, empty, "").count() == 0
