import random

import numpy as np

from epiframe.llm.periodic_runs import find_runs, periodic_runs
from tests.llm.made_up import ODD_TEXTS, documents


def all_runs(words):
    """Runs by definition: for every period, all longest stretches that have no smaller period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            if len(stretch) >= max(6, 4 * period) and not any(
                    all(a == b for a, b in zip(stretch, stretch[d:])) for d in range(1, period)):
                found.append((start, len(stretch), period))
            start = end + 1
    return sorted(found)


def without_repeats(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repeating(rng):
    """A text made up of random words with repeated stretches, some of them repeated as a whole."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        unit = [rng.choice("abc") if rng.random() < 0.5 else f"w{rng.randrange(50)}" for _ in range(rng.randrange(1, 45))]
        times = rng.choice([1, 2, 3, 4, 5, 9])
        words += (unit * times)[:len(unit) * times - rng.randrange(len(unit))]
    return words * rng.choice([1, 1, 1, 4, 5])


def test_equals_the_definition(spark):
    rng = random.Random(5)
    texts = [repeating(rng) for _ in range(120)]
    docs = documents(spark, [" ".join(t) for t in texts]).repartition(3)
    for r in periodic_runs(docs).collect():
        words = texts[r["doc_id"]]
        expected = all_runs(words)
        assert [tuple(x) for x in r["runs"]] == expected
        assert r["n_words"] == len(words) and r["collapsed"] == without_repeats(words, expected)


def test_few_distinct_words():
    rng = np.random.default_rng(2)
    for n in rng.integers(1, 250, 150):
        words = rng.integers(0, 2, n)
        runs = find_runs(np.append(words, -1), np.array([0]))
        assert [(a, b - a, p) for a, b, p in runs] == all_runs(words.tolist())


def test_odd_texts(spark):
    docs = documents(spark, [*ODD_TEXTS, "a a\ta\na  a a ", "A a A a a A a"])
    found = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert len(found) == docs.count()
    assert found[0]["n_words"] == 0 and found[0]["collapsed"] == ""
    assert found[10]["collapsed"] == "ab" and tuple(found[10]["runs"][0]) == (0, 20_000, 1)
    assert found[11]["collapsed"] == "a" and found[12]["runs"] == []
    assert periodic_runs(docs.limit(0)).count() == 0


def test_rows_without_or_with_equal_ids_count_each(spark):
    docs = spark.createDataFrame([(1, "x " * 6), (1, "x " * 6), (None, "y")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["collapsed"]) for r in periodic_runs(docs).collect()) == [(0, "y"), (1, "x"), (1, "x")]
