import re

import pytest

from epiframe.llm import contamination
from tests.llm.made_up import ODD_TEXTS, documents, words

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(text, items, window):
    found = list(WORD.finditer(lowered(text)))
    doc = [m[0] for m in found]
    hit, in_items = set(), set()
    for item_id, item in items:
        item_words = WORD.findall(lowered(item))
        size = min(window, len(item_words))
        passages = {tuple(item_words[i:i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i:i + size]) in passages:
                hit |= set(range(i, i + size))
                in_items.add(str(item_id))
    spans = []
    for i in sorted(hit):
        if spans and spans[-1][1] == i:
            spans[-1][1] = i + 1
        else:
            spans.append([i, i + 1])
    return len(doc), [(a, b, found[a].start(), found[b - 1].end()) for a, b in spans], sorted(in_items)


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 300])
def test_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    a, b = words(1, 40), words(2, 30)
    items = [(1, " ".join(a)), (2, " ".join(b)), (3, "Short É item"), (4, None), (5, "..."), (6, " ".join(a)), (12, "same same same")]
    texts = [
        *ODD_TEXTS, " ".join(a), " ".join(words(3, 50) + a[3:16] + words(4, 9)), " ".join(a[:12]),
        "🙂 ü " + ", ".join(w.upper() for w in a[5:25]) + " -- " + "\n".join(b[2:29]), "a short--é ITEM! short é item",
        "a short É item", "same " * 9, " ".join(a[:20] + a[:20] + b[10:23])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.benchmark_passages(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r["n_words"], [tuple(h) for h in r["hits"]], r["item_ids"]) for r in found] == [
        brute_force(t, items, 13) for t in texts]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination.benchmark_passages(documents(spark, ["a"]).limit(0), benchmark).count() == 0
    found = contamination.benchmark_passages(documents(spark, ["a b"]), benchmark.limit(0)).first()
    assert (found["n_words"], found["hits"], found["item_ids"]) == (2, [], [])
