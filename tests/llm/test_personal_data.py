"""All names, addresses and numbers here are made up."""

import random
import re

from epiframe.llm.personal_data import find_personal_data
from tests.llm.made_up import ODD_TEXTS, documents

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def check_digit_fits(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v // 10 + v % 10 for v in doubled) % 10 == 0


def fixed_formats(text):
    """Spans by the plain definition: leftmost matches that don't overlap, without those that fail their check."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in match.group().split(".")),
                    "card": 12 <= len(digits) <= 19 and check_digit_fits(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((match.start(), rank, match.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def spans(row, base=True):
    return [(s["kind"], s["start"], s["end"]) for s in row["found"] if s["base"] == base]


def test_fixed_formats_equal_the_definition(spark):
    rng = random.Random(1)
    parts = ["a", "b.c", "@", "%", "x@y.zz", "_", ".", " ", "-", "  ", "+", "(", ")", "1", "25", "255", "256", "007", "1.2.3.4", "4111 1111 1111 1111",
             "4929348385146306", "+1 (243) 555-5526", "\x01", "\x02", "ü", "🙂", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(1500)]
    texts += [t for t in ODD_TEXTS if t] + ["1" * 50_000, "a@b.c%" * 10_000, "1 " * 30_000, "+1 " * 20_000, "1.2.3.4 " * 10_000]
    found = {r["doc_id"]: spans(r) for r in find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert found[i] == fixed_formats(text), text[:200]


def test_votes_lead_to_further_spans(spark):
    rng = random.Random(2)

    def number():
        return f"({rng.randrange(200, 999)}) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"

    people = [f"filler text {i} please call {number()} or write to someone{i}@gmail.com and ask for Maria Weber there" for i in range(80)]
    manuals = [f"filler text {i} see table {rng.randrange(100, 199)}-{rng.randrange(100, 199)}-{rng.randrange(1000, 9999)} of the chapter" for i in range(80)]
    rows = {r["doc_id"]: r for r in find_personal_data(documents(spark, people + manuals)).collect()}
    for i, text in enumerate(people):
        found = {kind: text[start:end] for kind, start, end in spans(rows[i], base=False)}
        assert found["name"] == "Maria Weber" and text.split("call ")[1].startswith(found["local_phone"])
    assert not any(rows[i]["found"] for i in range(80, 160))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a@b.cc"), (1, "a@b.cc"), (None, "a@b.cc"), (2, None)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, len(r["found"])) for r in find_personal_data(docs).collect()) == [(0, 1), (1, 1), (1, 1), (2, 0)]
    assert find_personal_data(docs.limit(0)).count() == 0
    assert find_personal_data(documents(spark, [None, ""])).filter("size(found) = 0").count() == 2
