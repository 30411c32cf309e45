"""Proposals for damaged country names.  All names are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from epiframe.operators.names import name_fix_candidates, names_to_compare, piece_index, pieces


def python_pieces(name):
    padded = f"  {name} "
    return {padded[i:i + 3] for i in range(len(padded) - 2)}


def made_up_names(n):
    """Known names with a common beginning, and one damaged spelling of each."""
    rng = random.Random(4)
    known = sorted({"KA" + "".join(rng.choice("BDEGILMNORSTUVZ") for _ in range(rng.randint(6, 12))) for _ in range(n)})
    return known, ["".join("?" if i == 4 else c for i, c in enumerate(k)) for k in known]


def test_the_most_similar_names_are_found(spark):
    known, damaged = made_up_names(120)
    damaged = {*damaged, "?????", "KA?", "K?", "??SUL", "KA?SUL"}
    known += ["KA", "AB", "AB AB"]
    raw = spark.createDataFrame([(n,) for n in [*known, *damaged, None]], "COUNTRY_NAME string")
    found = {(r["raw_name"], r["candidate"], r["similarity"]) for r in
             name_fix_candidates(raw, spark.createDataFrame([("X?", "KA")], "raw_name string, fixed_name string")).collect()}
    expected = set()
    for d in damaged:
        share = {k: len(python_pieces(k) & python_pieces(d)) / len(python_pieces(k)) for k in known}
        most = max(share.values())
        expected |= {(d, k, s) for k, s in share.items() if s == most} if most else {(d, None, 0.0)}
    assert found == expected


def test_names_with_common_pieces_are_not_all_compared(spark):
    known, damaged = made_up_names(400)
    index = piece_index(spark.createDataFrame([(k,) for k in known], "name string"))
    sought = spark.createDataFrame([(d,) for d in set(damaged)], "raw_name string").withColumn("pieces", pieces(F.col("raw_name")))
    assert names_to_compare(sought, index).count() < len(known) * len(damaged) / 10
