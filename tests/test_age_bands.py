"""Common age bands against all possible covers, and standardised rates against plain sums; all rows are made up."""

from __future__ import annotations

import random
from datetime import date

import pytest

from epiframe.operators.age_bands import COMMON_BANDS, NO_LIMIT, age_standardised_fatality, harmonised_age_bands
from epiframe.plans import queries
from tests.conftest import data_dir
from tests.fixtures import RAW_SCHEMA, row


def ages(label):
    if label.endswith("+"):
        return int(label[:-1]), NO_LIMIT
    first, _, last = label.partition("-")
    return int(first), int(last or first)


def covers(labels, first, last):
    """Every set of labels that holds the ages from first to last once each, youngest label first."""
    if first == last + 1:
        yield []
    for label in labels:
        a, b = ages(label)
        if a == first and b <= last:
            for rest in covers(labels, b + 1, last):
                yield [label, *rest]


def best(labels, band):
    """Fewest labels; of equally many, the youngest differing label is widest."""
    found = sorted(covers(labels, *COMMON_BANDS[band]), key=lambda c: (len(c), [-ages(x)[1] for x in c]))
    return found[0] if found else None


def test_equals_the_best_of_all_covers(spark):
    rng, rows, expected = random.Random(3), [], {}
    for week in range(150):
        day = date.fromordinal(date(2021, 1, 4).toordinal() + 7 * week)
        borders = [0, 2, 5, 10, 15, 20, 25, 30, 40, 50, 55, 60, 70, 75, 80, 90]
        labels = {f"{a}-{b - 1}" for a in borders for b in borders if a < b and rng.random() < (0.7 if b - a < 15 else 0.15)} | {
            label for label in ("80+", "90+", "5", "0-4", "5-19", "70-74", "75-79") if rng.random() < 0.4}
        figures = {label: rng.choice([None, 0, rng.randrange(1000)]) for label in sorted(labels)}
        for label, cases in figures.items():
            rows += [row(date=str(day), age=label, cases=None if cases is None else str(cases), deaths="1")] * rng.choice([1, 1, 2])
            figures[label] = [None if cases is None else cases, sum(r[3] == str(day) and r[6] == label for r in rows)]
        for band in COMMON_BANDS:
            if chosen := best(labels, band):
                cases = [figures[x][0] * figures[x][1] for x in chosen if figures[x][0] is not None]
                expected[day, band] = (len(chosen), sum(cases) if cases else None, sum(figures[x][1] for x in chosen))
    rows += [row(age=x) for x in ("Unknown", "9-5", "5-", "All", "-4", " 80+")] + [row(age="0-4", sex="Male"), row(age="0-4", code=None)]
    found = {(r["ISO_START_DATE"], r["age_band"]): (r["labels_used"], r["cases"], r["deaths"])
             for r in harmonised_age_bands(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert found == expected and len({n for n, *_ in expected.values()}) > 3


def test_standardised_rates(spark):
    bands = list(COMMON_BANDS)
    cases, deaths = {"QA": [10, 20, 30, 40, 100], "QB": [100, 200, 300, 400, 1000], "QC": [50, 50, 0, 50, 50]}, [1, 2, 3, 8, 50]
    rows = [(code, date(2021, 1, 4), band, 1, n, d) for code, counts in cases.items() for band, n, d in zip(bands, counts, deaths)]
    rows += [("QA", date(2021, 1, 11), "0-4", 1, None, 5), ("QD", date(2021, 1, 4), "0-4", 1, 10, 1)]
    df = spark.createDataFrame(rows, "COUNTRY_CODE string, ISO_START_DATE date, age_band string, labels_used int, cases long, deaths long")
    found = {r["COUNTRY_CODE"]: tuple(r)[1:] for r in age_standardised_fatality(df).collect()}
    totals = [sum(c[i] for c in cases.values()) + (10 if i == 0 else 0) for i in range(5)]
    for code in ("QA", "QB"):
        rate = sum(t / sum(totals) * d / n * 100 for t, d, n in zip(totals, deaths, cases[code]))
        assert found[code][:2] == (sum(cases[code]), sum(deaths)) and found[code][3] == pytest.approx(rate)
    assert found["QC"][3] is None and found["QD"] == (10, 1, 10.0, None)
    assert age_standardised_fatality(df.limit(0)).count() == 0


def test_given_tables(spark):
    rows = queries.harmonised_age_bands(spark, data_dir("odd")).collect()
    assert {r["age_band"] for r in rows} == set(COMMON_BANDS) and len({(r["COUNTRY_CODE"], r["ISO_START_DATE"], r["age_band"]) for r in rows}) == len(rows)
    assert queries.age_standardised_fatality(spark, data_dir("odd")).count() == len({r["COUNTRY_CODE"] for r in rows if r["cases"] is not None})
