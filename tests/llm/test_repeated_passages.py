import numpy as np

from epiframe.llm.repeated_passages import _shared_ranges, compact_windows, repeated_passages
from tests.llm.made_up import ODD_TEXTS, documents, words


def test_compact_windows_cover_every_passage_once():
    order = np.random.default_rng(1).integers(0, 2**63, 300).astype(np.uint64)
    order[50:90] = order[50]
    begins, ends, width = np.array([0, 120, 125]), np.array([120, 125, 300]), 12
    windows = list(zip(*compact_windows(order, begins, ends, width)))
    for begin, end in zip(begins, ends):
        for start in range(begin, end - width + 1):
            for stop in (start + width, min(end, start + 2 * width)):
                inside = [c for a, c, b in windows if a <= start <= c < stop <= b]
                # Shingles equal in the bits that rank them are ordered by place.
                assert len(inside) == 1 and order[inside[0]] >> np.uint64(9) == order[start:stop].min() >> np.uint64(9)


def test_finds_planted_passages(spark):
    passage, longer = words(1, 51), words(2, 200)
    changed = [w if i % 90 != 45 else "changed" for i, w in enumerate(longer)]
    line = words(3, 20)
    texts = list(ODD_TEXTS[:9])
    first = len(texts)
    for i in range(12):
        texts.append(" ".join(words(100 + i, 80) + line + passage + words(200 + i, 70)))
    texts += [" ".join(words(300, 90) + longer), "ü 🙂 " + " ".join(changed + words(301, 40))]
    texts += [" ".join(words(400 + i, 100) + line + words(500 + i, 100)) for i in range(20)]
    found = repeated_passages(documents(spark, texts)).collect()
    spans = {}
    for r in found:
        spans.setdefault(r["doc_id"], []).append(r)
    assert set(spans) == set(range(first, first + 14))
    for i in range(first, first + 12):
        assert all(r["first_word"] <= 100 and r["end_word"] >= 151 and r["end_word"] - r["first_word"] <= 90 for r in spans[i])
    last = spans[first + 13][0]
    assert texts[first + 13][last["start"]:last["end"]].split() == texts[first + 13].split()[last["first_word"]:last["end_word"]]
    assert last["end_word"] - last["first_word"] >= 195 and last["other_id"] == first + 12


def test_finds_what_only_documents_between_the_ends_share(spark):
    texts, sharing = [], set()
    for k in range(60):
        line, more = words(1000 + k, 40), words(2000 + k, 11)
        for i in range(6):
            if i in (2, 3):
                sharing.add(len(texts))
            own = more if i in (2, 3) else words(3000 + 6 * k + i, 11)
            texts.append(" ".join(words(4000 + 6 * k + i, 60) + line + own + words(5000 + 6 * k + i, 60)))
    found = repeated_passages(documents(spark, texts)).collect()
    assert {r["doc_id"] for r in found} == sharing
    assert all(r["other_id"] == r["doc_id"] + (1 if r["doc_id"] % 6 == 2 else -1) for r in found)


def test_lines_far_apart_are_no_passage(spark):
    one, two = words(1, 25), words(2, 25)
    together = [" ".join(words(10 + i, 60) + one + two + words(50 + i, 60)) for i in range(3)]
    apart = [" ".join(words(100 + i, 60) + one + words(200 + i, 90) + two + words(300 + i, 60)) for i in range(3)]
    for pair in zip(together, apart):
        assert repeated_passages(documents(spark, list(pair))).count() == 0


def test_shared_ranges_equal_a_comparison_of_all_passages():
    rng, width, least = np.random.default_rng(3), 12, 10
    for _ in range(150):
        other = rng.integers(0, 60, 70).astype(np.uint64)
        own = np.concatenate([rng.integers(0, 60, 20).astype(np.uint64), other[10:24], other[40:47], other[:6], other[50:66][::-1]])
        own[rng.integers(0, len(own), 3)] = 99

        def common(a, b):
            return sum(min(np.count_nonzero(a == x), np.count_nonzero(b == x)) for x in np.unique(a))

        covered = [i for i in range(len(own) - width + 1)
                   if any(common(own[i:i + width], other[j:j + width]) >= least for j in range(len(other) - width + 1))]
        ranges = []
        for i in covered:
            if ranges and i - last <= width + 4:
                ranges[-1] = (ranges[-1][0], i + width + 4)
            else:
                ranges.append((i, i + width + 4))
            last = i
        assert _shared_ranges(own, other, width, least) == ranges


def test_texts_compared_together_share_what_each_pair_shares():
    rng, width, least = np.random.default_rng(4), 12, 10

    def common(a, b):
        return sum(min(np.count_nonzero(a == x), np.count_nonzero(b == x)) for x in np.unique(a))

    def text(row):
        parts = [rng.integers(0, 5, 6), np.full(rng.integers(4, 16), 5), np.tile(np.arange(6, 9), rng.integers(1, 6)), np.arange(10, 24)]
        chosen = [parts[k] for k in rng.permutation(4)[:rng.integers(0, 5)]]
        return np.concatenate([np.zeros(0, dtype=np.int64), *chosen]).astype(np.int64) + 30 * row

    for _ in range(20):
        pairs = [(text(row), text(row)) for row in range(12)]
        joined = []
        for side in zip(*pairs):
            # Four shingles lie across each border between two texts.
            padded = [np.append(t, np.full(4, 30 * row + 5)) for row, t in enumerate(side)]
            begins = np.cumsum([0, *map(len, padded)])[:-1]
            joined.append((np.concatenate(padded), (begins, begins + [len(t) for t in side])))
        (own, own_texts), (other, other_texts) = joined
        expected = []
        for begin, (one, two) in zip(own_texts[0].tolist(), pairs):
            last = None
            for i in range(len(one) - width + 1):
                if any(common(one[i:i + width], two[j:j + width]) >= least for j in range(len(two) - width + 1)):
                    if last is not None and i - last <= width + 4:
                        expected[-1] = (expected[-1][0], begin + i + width + 4)
                    else:
                        expected.append((begin + i, begin + i + width + 4))
                    last = i
        assert _shared_ranges(own, other, width, least, own_texts, other_texts) == expected


def test_odd_tables(spark):
    text = " ".join(words(1, 60))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (3, None)], "doc_id long, text string")
    assert {r["doc_id"] for r in repeated_passages(docs).collect()} == {1, 2}
    assert repeated_passages(docs.limit(0)).count() == 0
