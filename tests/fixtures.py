"""Small hand-built extracts.  All names, codes and counts are made up for the tests."""

from __future__ import annotations

from epiframe.schema import MEASURES, RAW_COLUMNS


def row(region="NWR", name="Alpha", code="QAAAB", date="2021-01-04", year="2021", week="1", age="All", age_num="0",
        sex="All", cases="10", deaths="1", **measures):
    values = {"WHO_REGION": region, "COUNTRY_NAME": name, "COUNTRY_CODE": code, "ISO_START_DATE": date,
              "ISO_YEAR": year, "ISO_WEEK": week, "AGEGROUP": age, "AGEGROUP_NUM": age_num, "SEX": sex,
              "DAILY_CASES": cases, "DAILY_CASES_DEATHS": deaths}
    for m in MEASURES[2:]:
        values[m] = measures.get(m)
    return tuple(values[c] for c in RAW_COLUMNS)


RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS)
