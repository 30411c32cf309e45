import random
import re

import pytest

from epiframe.llm.set_join import similarity_components
from tests.llm.made_up import ODD_TEXTS, documents, words


def brute_force(texts, size, percent):
    sets = []
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall("[^ \t-\r]+", lowered)
        n = min(size, len(found))
        sets.append({tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if n else set())
    component = list(range(len(texts)))

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                high, low = max(root(i), root(j)), min(root(i), root(j))
                component[high] = low
    return [(i, len(s), root(i)) for i, s in enumerate(sets)]


def edited(base, edits, seed):
    rng, out = random.Random(seed), list(base)
    for _ in range(min(edits, len(base) - 1)):
        at = rng.randrange(len(out))
        rng.choice([lambda: out.__setitem__(at, "new"), lambda: out.insert(at, "in"), lambda: out.pop(at)])()
    return " ".join(out)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_matches_brute_force(spark, size, percent):
    texts = list(ODD_TEXTS)
    for seed, n in enumerate([4, 7, 12, 25, 40, 90, 200, 400, 900]):
        base = words(seed, n)
        texts += [edited(base, e, seed * 100 + e) for e in (0, 0, 1, 1, 2, 3, 5, 8, 13, 20)]
    texts += ["a b c d e f", "A b C d e F", "f e d c b a"]
    found = similarity_components(documents(spark, texts), size, percent)
    assert sorted(map(tuple, found.collect())) == brute_force(texts, size, percent)


def test_empty_table(spark):
    assert similarity_components(documents(spark, ["a"]).limit(0)).count() == 0
    assert [tuple(r) for r in similarity_components(documents(spark, [None])).collect()] == [(0, 0, 0)]
