"""Age-band coverage, checked against a plain-Python count of covered years."""

from __future__ import annotations

import re
from collections import Counter

from epiframe.operators.quality import AGE_TOP, age_band_coverage
from epiframe.schema import MEASURES, WIDE_COLUMNS


def python_bounds(label):
    """The years a label covers, by the rule stated in the operator's docstring."""
    if label is None:
        return None
    if re.fullmatch(r"[0-9]{1,3}-[0-9]{1,3}", label):
        lo, hi = (int(x) for x in label.split("-"))
    elif re.fullmatch(r"[0-9]{1,3}\+", label):
        lo = int(label[:-1])
        hi = max(lo, AGE_TOP)
    elif re.fullmatch(r"[0-9]{1,3}", label):
        lo = hi = int(label)
    else:
        return None
    return range(lo, min(hi, AGE_TOP) + 1) or None


def wide_rows(spark, rows):
    """Wide rows from (country, week, age label, sex) tuples; other columns fixed."""
    full = []
    for name, week, label, sex in rows:
        attrs = {"WHO_REGION": "EUR", "COUNTRY_NAME": name, "COUNTRY_CODE": "X", "ISO_START_DATE": None,
                 "ISO_YEAR": 2021, "ISO_WEEK": week, "AGEGROUP": label, "AGEGROUP_NUM": 1, "SEX": sex}
        full.append(tuple(attrs.get(c) for c in WIDE_COLUMNS[:9]) + tuple(1 for _ in MEASURES))
    schema = ("WHO_REGION string, COUNTRY_NAME string, COUNTRY_CODE string, ISO_START_DATE date, ISO_YEAR int, "
              "ISO_WEEK int, AGEGROUP string, AGEGROUP_NUM int, SEX string, "
              + ", ".join(f"{m} int" for m in MEASURES))
    return spark.createDataFrame(full, schema)


def test_coverage_matches_brute_force(spark):
    # Made-up rows: odd labels (reversed range, open band past the top, four digits, text, a repeated label),
    # a NULL country name, a week of sex rows only (no age rows, so no output row), and a complete week.
    rows = [
        ("A", 1, "0-4", "All"), ("A", 1, "5-9", "All"), ("A", 1, "0-9", "All"), ("A", 1, "5-9", "All"),
        ("A", 1, "Unknown", "All"), ("A", 1, "All", "All"),
        ("A", 2, "19-10", "All"), ("A", 2, "120+", "All"), ("A", 2, "1000", "All"), ("A", 2, "87", "All"),
        (None, 3, "0-79", "All"), (None, 3, "80+", "All"), (None, 3, "14-May", "All"),
        ("B", 1, "All", "Male"), ("B", 1, "0-100", "Female"),
        ("C", 4, "0-49", "All"), ("C", 4, "50-100", "All"),
        # Several edges on one year: one range under two spellings, a band ending where another starts.
        ("D", 5, "5-9", "All"), ("D", 5, "05-09", "All"), ("D", 5, "9-9", "All"), ("D", 5, "10-12", "All"),
        ("D", 5, "0-4", "All"), ("D", 5, "3", "All"),
        # No label covers year 100.
        ("E", 6, "0-99", "All"), ("E", 6, "101+", "All"),
    ]
    got = {(r["COUNTRY_NAME"], r["ISO_WEEK"]): r for r in age_band_coverage(wide_rows(spark, rows)).collect()}

    expected = {}
    for name, week, label, sex in rows:
        if sex != "All" or label == "All":
            continue
        expected.setdefault((name, week), []).append(label)
    assert set(got) == set(expected)
    for key, labels in expected.items():
        covering = Counter()
        unparsed = 0
        for label in set(labels):
            years = python_bounds(label)
            if years is None:
                unparsed += labels.count(label)
            else:
                covering.update(years)
        r = got[key]
        assert r["age_rows"] == len(labels)
        assert r["age_labels"] == len(set(labels))
        assert r["unparsed_rows"] == unparsed
        assert r["years_covered"] == len(covering)
        assert r["overlapping_years"] == sum(1 for k in covering.values() if k > 1)
        assert r["complete"] == (len(covering) == AGE_TOP + 1)
    assert got[("A", 1)]["overlapping_years"] == 10
    assert got[(None, 3)]["complete"] and got[("C", 4)]["complete"]
    assert got[("D", 5)]["years_covered"] == 13 and got[("D", 5)]["overlapping_years"] == 6
    assert got[("A", 2)]["years_covered"] == 1
    assert got[("E", 6)]["years_covered"] == 100 and not got[("E", 6)]["complete"]
