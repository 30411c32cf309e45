import re
from collections import defaultdict
from hashlib import sha256

from epiframe.llm.exact_duplicates import exact_duplicates
from tests.llm.made_up import ODD_TEXTS, documents, words


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return {(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g}


def test_groups_equal_texts(spark):
    base = " ".join(words(1, 400))
    texts = [*ODD_TEXTS, base, base.replace(" ", " \n\t", 3), base + " end", "pre " + base, base, base[:-1] + "!", *ODD_TEXTS]
    docs = documents(spark, texts, first_id=5)
    found = [tuple(r) for r in exact_duplicates(docs).collect()]
    assert len(found) == len(texts)
    assert set(found) == expected(enumerate(texts, start=5))


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a  b"), (None, "a b"), (None, "alone")], "doc_id long, text string")
    found = sorted(exact_duplicates(docs).collect(), key=str)
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 1, 4, True), (1, 1, 4, True), (2, 1, 4, False), (None, 1, 4, False), (None, None, 1, True)], key=str)


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_digests_keep_one_row_per_row(spark):
    long = "x" * 300
    docs = spark.createDataFrame([(1, "a  b"), (1, "a b"), (None, "c"), (2, long + "1"), (2, long + "2"), (3, long + "1"), (4, None)],
                                 "doc_id long, text string")
    found = [(r["doc_id"], r["text_sha256"]) for r in exact_duplicates(docs, digests=True).collect()]
    assert sorted(found, key=str) == sorted(
        [(i, sha256(re.sub(" +", " ", t or "").encode()).hexdigest()) for i, t in docs.collect()], key=str)
