"""Reference SQL (DuckDB dialect) for the named jobs, used by the tests as an independent oracle.

Each constant is one complete query over three views named ``weekly_reports``,
``name_fixes`` and ``age_label_fixes``.  The shared prefix rebuilds the raw,
cleaned and wide rows in plain SQL; it is written from the job definitions, not
from the Spark code, so the two implementations check each other.  Surrogate keys
are numbered in attribute order (NULLs first), as the Spark load numbers them.
"""

from __future__ import annotations

from epiframe.schema import MEASURES, RAW_COLUMNS

WS = r"[ \t\n\x0B\f\r]"


def _rt(x: str) -> str:
    return f"regexp_replace({x}, '{WS}+$', '')"


def _lenient(x: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, '^{WS}*([+-]?[0-9]+){WS}*$', 1) AS INTEGER)"


def _strict_int(x: str) -> str:
    return f"CAST(regexp_replace(regexp_replace({x}, '^{WS}+', ''), '{WS}+$', '') AS INTEGER)"


def _ratio(n: str, d: str, scale: int, digits: int) -> str:
    """Exact ``n * scale / d`` rounded half away from zero, as a double."""
    a = f"(abs(CAST({n} AS HUGEINT)) * {2 * scale * 10 ** digits} + abs(CAST({d} AS HUGEINT)))"
    b = f"(2 * abs(CAST({d} AS HUGEINT)))"
    return (
        f"(CASE WHEN ({n}) IS NULL OR ({d}) IS NULL OR ({d}) = 0 THEN NULL "
        f"ELSE CAST({a} // {b} AS DOUBLE) * sign({n}) * sign({d}) / {float(10 ** digits)} + 0.0 END)"
    )


def _rate(n: str, d: str) -> str:
    return _ratio(n, d, 100, 2)


def _pct(n: str, d: str) -> str:
    return _ratio(n, d, 100, 1)


def _growth(x: str, p: str) -> str:
    return _ratio(f"({x}) - ({p})", p, 100, 1)


_RAW_SELECT = ", ".join(f"CASE WHEN regexp_matches({c}, '^{WS}*$') THEN NULL ELSE {c} END AS {c}" for c in RAW_COLUMNS)
_OTHER = ", ".join(["ISO_START_DATE", "ISO_YEAR", "ISO_WEEK", "AGEGROUP_NUM", *MEASURES])
_CLEAN_COLUMNS = ", ".join(RAW_COLUMNS)
_WIDE_MEASURES = ", ".join(f"{_lenient('k.' + m)} AS {m}" for m in MEASURES)


def _cleaning(source: str, target: str, extra: str = "") -> str:
    """CTEs that clean the rows of ``source``; ``extra`` columns, each with a comma behind it, pass through."""
    kept = "".join(f"t.{c.strip()}, " for c in extra.split(",") if c.strip())
    return f"""{target}_trimmed AS (
  SELECT {extra} upper({_rt('WHO_REGION')}) AS WHO_REGION, {_rt('COUNTRY_NAME')} AS COUNTRY_NAME,
         upper({_rt('COUNTRY_CODE')}) AS COUNTRY_CODE,
         CASE WHEN upper({_rt('AGEGROUP')}) = 'ALL' THEN 'All' ELSE {_rt('AGEGROUP')} END AS AGEGROUP,
         upper(substr({_rt('SEX')}, 1, 1)) || lower(substr({_rt('SEX')}, 2)) AS SEX,
         {_OTHER}
  FROM {source}),
{target} AS (
  SELECT {kept} t.WHO_REGION, upper(coalesce(nf.v, t.COUNTRY_NAME)) AS COUNTRY_NAME, t.COUNTRY_CODE,
         t.ISO_START_DATE, t.ISO_YEAR, t.ISO_WEEK, coalesce(af.v, t.AGEGROUP) AS AGEGROUP, t.AGEGROUP_NUM, t.SEX,
         {", ".join("t." + m for m in MEASURES)}
  FROM {target}_trimmed t LEFT JOIN nf ON upper(t.COUNTRY_NAME) = nf.k LEFT JOIN af ON upper(t.AGEGROUP) = af.k)"""


# raw: the extract with blanks as NULL.  clean: the repaired rows.  dim_*: the four
# dimensions.  wide: every keyed cleaned row under each matching dimension row.
BASE = f"""
raw AS (SELECT {_RAW_SELECT} FROM weekly_reports),
nf AS (SELECT upper({_rt('raw_name')}) AS k, min(fixed_name) AS v FROM name_fixes
       WHERE raw_name IS NOT NULL GROUP BY 1),
af AS (SELECT upper({_rt('raw_label')}) AS k, min(as_written) AS v FROM age_label_fixes
       WHERE raw_label IS NOT NULL GROUP BY 1),
{_cleaning('raw', 'clean')},
dim_country AS (
  SELECT CAST(row_number() OVER (ORDER BY COUNTRY_CODE NULLS FIRST, COUNTRY_NAME NULLS FIRST,
                                 WHO_REGION NULLS FIRST) AS INTEGER) AS country_key,
         COUNTRY_CODE, COUNTRY_NAME, WHO_REGION
  FROM (SELECT DISTINCT COUNTRY_CODE, COUNTRY_NAME, WHO_REGION FROM clean WHERE COUNTRY_CODE IS NOT NULL)),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY ISO_START_DATE NULLS FIRST, ISO_YEAR NULLS FIRST,
                                 ISO_WEEK NULLS FIRST) AS INTEGER) AS date_key,
         ISO_START_DATE, ISO_YEAR, ISO_WEEK
  FROM (SELECT DISTINCT CAST(ISO_START_DATE AS DATE) AS ISO_START_DATE, {_strict_int('ISO_YEAR')} AS ISO_YEAR,
               {_strict_int('ISO_WEEK')} AS ISO_WEEK FROM clean WHERE ISO_START_DATE IS NOT NULL)),
dim_age AS (
  SELECT CAST(row_number() OVER (ORDER BY AGEGROUP NULLS FIRST, AGEGROUP_NUM NULLS FIRST) AS INTEGER) AS age_key,
         AGEGROUP, AGEGROUP_NUM
  FROM (SELECT DISTINCT AGEGROUP, {_strict_int('AGEGROUP_NUM')} AS AGEGROUP_NUM FROM clean WHERE AGEGROUP IS NOT NULL)),
dim_sex AS (
  SELECT CAST(row_number() OVER (ORDER BY SEX NULLS FIRST) AS INTEGER) AS sex_key, SEX
  FROM (SELECT DISTINCT SEX FROM clean WHERE SEX IS NOT NULL)),
keyed AS (
  SELECT *, CAST(ISO_START_DATE AS DATE) AS d FROM clean
  WHERE COUNTRY_CODE IS NOT NULL AND ISO_START_DATE IS NOT NULL AND AGEGROUP IS NOT NULL AND SEX IS NOT NULL),
wide AS (
  SELECT dc.WHO_REGION, dc.COUNTRY_NAME, dc.COUNTRY_CODE, dd.ISO_START_DATE, dd.ISO_YEAR, dd.ISO_WEEK,
         da.AGEGROUP, da.AGEGROUP_NUM, ds.SEX, {_WIDE_MEASURES}
  FROM keyed k
  JOIN dim_country dc ON k.COUNTRY_CODE = dc.COUNTRY_CODE
  JOIN dim_date dd ON k.d = dd.ISO_START_DATE
  JOIN dim_age da ON k.AGEGROUP = da.AGEGROUP
  JOIN dim_sex ds ON k.SEX = ds.SEX),
topline AS (SELECT * FROM wide WHERE SEX = 'All' AND AGEGROUP = 'All'),
weekly AS (
  SELECT COUNTRY_NAME, WHO_REGION, ISO_YEAR, ISO_WEEK, ISO_START_DATE,
         CAST(sum(DAILY_CASES) AS BIGINT) AS weekly_cases, CAST(sum(DAILY_CASES_DEATHS) AS BIGINT) AS weekly_deaths
  FROM topline GROUP BY COUNTRY_NAME, WHO_REGION, ISO_YEAR, ISO_WEEK, ISO_START_DATE, DAILY_CASES)
"""

_SERIES = ("PARTITION BY COUNTRY_NAME ORDER BY ISO_START_DATE NULLS FIRST, WHO_REGION NULLS FIRST, "
           "weekly_cases NULLS FIRST, weekly_deaths NULLS FIRST, ISO_YEAR NULLS FIRST, ISO_WEEK NULLS FIRST")


def _with(body: str) -> str:
    return f"WITH {BASE} {body}"


EXTRACT_INGEST = _with(f"SELECT {_CLEAN_COLUMNS} FROM raw")
CLEAN_SNAPSHOT = _with(f"SELECT {_CLEAN_COLUMNS} FROM clean")

_ALIASED = ", ".join(
    ("CASE WHEN nf.v IS NULL THEN r.COUNTRY_NAME ELSE nf.v END AS COUNTRY_NAME" if c == "COUNTRY_NAME" else f"r.{c}")
    for c in RAW_COLUMNS
)
CLEAN_COUNTRY_ALIASES = _with(f"SELECT {_ALIASED} FROM raw r LEFT JOIN nf ON upper({_rt('r.COUNTRY_NAME')}) = nf.k")
CLEAN_UPPERCASE = (
    "SELECT " + ", ".join(("upper(COUNTRY_NAME) AS COUNTRY_NAME" if c == "COUNTRY_NAME" else c) for c in RAW_COLUMNS)
    + f" FROM ({CLEAN_COUNTRY_ALIASES})"
)


def _age_fix(column: str) -> str:
    cols = ", ".join(("coalesce(m.v, r.AGEGROUP) AS AGEGROUP" if c == "AGEGROUP" else f"r.{c}") for c in RAW_COLUMNS)
    return _with(
        f", m AS (SELECT upper({_rt('raw_label')}) AS k, min({column}) AS v FROM age_label_fixes "
        f"WHERE raw_label IS NOT NULL GROUP BY 1) "
        f"SELECT {cols} FROM raw r LEFT JOIN m ON upper({_rt('r.AGEGROUP')}) = m.k"
    )


CLEAN_AGE_LABELS = _age_fix("as_written")
CLEAN_AGE_LABELS_CORRECTED = _age_fix("corrected")

PROFILE_SORTED_ROWS = _with(f"SELECT {_CLEAN_COLUMNS} FROM raw")
PROFILE_DISTINCT_NAMES = _with("SELECT DISTINCT COUNTRY_NAME FROM raw")
PROFILE_BAD_CHARACTERS = _with("SELECT DISTINCT COUNTRY_NAME FROM raw WHERE regexp_matches(COUNTRY_NAME, '[^A-Za-z -]')")
PROFILE_NULL_COUNT = _with(
    f"SELECT {_CLEAN_COLUMNS}, CAST("
    + " + ".join(f"(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)" for c in
                 ["WHO_REGION", "COUNTRY_NAME", "COUNTRY_CODE", "SEX", "AGEGROUP", "DAILY_CASES", "DETAILED_CASES"])
    + " AS INTEGER) AS NullCount FROM raw"
)
PROFILE_VALUE_FREQUENCY = _with("SELECT AGEGROUP, CAST(count(AGEGROUP) AS BIGINT) AS FREQUENCY FROM raw GROUP BY AGEGROUP")
PROFILE_CORRUPT_LABELS = _with(
    f"SELECT DISTINCT AGEGROUP FROM raw WHERE regexp_matches(AGEGROUP, '[A-Za-z]') AND upper({_rt('AGEGROUP')}) <> 'ALL'"
)
PROFILE_LABEL_CODE_FREQUENCY = _with(
    "SELECT AGEGROUP, AGEGROUP_NUM, CAST(count(AGEGROUP) AS BIGINT) AS FREQUENCY FROM raw GROUP BY AGEGROUP, AGEGROUP_NUM"
)
CLEANING_VERIFICATION = _with(
    "SELECT 'bad_characters' AS \"check\", CAST(count(DISTINCT COUNTRY_NAME) AS BIGINT) AS remaining FROM clean "
    "WHERE regexp_matches(COUNTRY_NAME, '[^A-Za-z -]') "
    "UNION ALL SELECT 'corrupt_labels', CAST(count(DISTINCT AGEGROUP) AS BIGINT) FROM clean "
    "WHERE regexp_matches(AGEGROUP, '[A-Za-z]') AND AGEGROUP <> 'All' "
    "UNION ALL SELECT 'codes_with_several_names', CAST(count(*) AS BIGINT) FROM ("
    "SELECT COUNTRY_CODE FROM clean WHERE COUNTRY_CODE IS NOT NULL AND COUNTRY_NAME IS NOT NULL "
    "GROUP BY COUNTRY_CODE HAVING count(DISTINCT COUNTRY_NAME) > 1)"
)

DIM_COUNTRY = _with("SELECT * FROM dim_country")
DIM_DATE = _with("SELECT * FROM dim_date")
DIM_AGE = _with("SELECT * FROM dim_age")
DIM_SEX = _with("SELECT * FROM dim_sex")

NATURAL_KEY_AMBIGUITY = _with(
    ", amb AS ("
    "SELECT 'country' AS dimension, COUNTRY_CODE AS natural_key, count(*) AS dim_rows FROM dim_country GROUP BY 2 HAVING count(*) > 1 "
    "UNION ALL SELECT 'date', strftime(ISO_START_DATE, '%Y-%m-%d'), count(*) FROM dim_date GROUP BY 2 HAVING count(*) > 1 "
    "UNION ALL SELECT 'age', AGEGROUP, count(*) FROM dim_age GROUP BY 2 HAVING count(*) > 1 "
    "UNION ALL SELECT 'sex', SEX, count(*) FROM dim_sex GROUP BY 2 HAVING count(*) > 1), "
    "carried AS ("
    "SELECT 'country' AS dimension, COUNTRY_CODE AS natural_key FROM clean "
    "UNION ALL SELECT 'date', strftime(TRY_CAST(ISO_START_DATE AS DATE), '%Y-%m-%d') FROM clean "
    "UNION ALL SELECT 'age', AGEGROUP FROM clean UNION ALL SELECT 'sex', SEX FROM clean) "
    "SELECT a.dimension, a.natural_key, CAST(a.dim_rows AS BIGINT) AS dim_rows, "
    "CAST((SELECT count(*) FROM carried c WHERE c.dimension = a.dimension AND c.natural_key = a.natural_key) AS BIGINT) "
    "AS cleaned_rows FROM amb a"
)

ANALYSIS_BASE = _with("SELECT * FROM wide")
CHECK_ROW_COUNTS = _with(
    "SELECT CAST((SELECT count(*) FROM wide) AS BIGINT) AS fact_rows, CAST((SELECT count(*) FROM raw) AS BIGINT) AS raw_rows"
)
CHECK_ORPHAN_KEYS = _with(
    "SELECT * FROM (VALUES ('country', CAST(0 AS BIGINT)), ('date', CAST(0 AS BIGINT)), ('age', CAST(0 AS BIGINT)), "
    "('sex', CAST(0 AS BIGINT))) AS t(dimension, orphan_rows)"
)
STAR_SCHEMA_BUILD = _with(
    "SELECT 'dim_country' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_country "
    "UNION ALL SELECT 'dim_date', count(*) FROM dim_date UNION ALL SELECT 'dim_age', count(*) FROM dim_age "
    "UNION ALL SELECT 'dim_sex', count(*) FROM dim_sex UNION ALL SELECT 'fact', count(*) FROM wide"
)


def _summary(source: str) -> str:
    return _with(
        "SELECT WHO_REGION, COUNTRY_NAME, COUNTRY_CODE, CAST(sum(DAILY_CASES) AS BIGINT) AS total_cases, "
        "CAST(sum(DAILY_CASES_DEATHS) AS BIGINT) AS total_deaths, "
        f"{_rate('sum(DAILY_CASES_DEATHS)', 'sum(DAILY_CASES)')} AS case_fatality_rate_pct "
        f"FROM {source} GROUP BY WHO_REGION, COUNTRY_NAME, COUNTRY_CODE"
    )


COUNTRY_SUMMARY = _summary("wide")
COUNTRY_SUMMARY_TOPLINE = _summary("topline")
WEEKLY_TREND = _with("SELECT * FROM weekly")
WEEKLY_TREND_STRICT = _with(
    "SELECT COUNTRY_NAME, WHO_REGION, ISO_YEAR, ISO_WEEK, ISO_START_DATE, CAST(sum(DAILY_CASES) AS BIGINT) AS weekly_cases, "
    "CAST(sum(DAILY_CASES_DEATHS) AS BIGINT) AS weekly_deaths FROM topline "
    "GROUP BY COUNTRY_NAME, WHO_REGION, ISO_YEAR, ISO_WEEK, ISO_START_DATE"
)
CFR_BY_AGE = _with(
    "SELECT AGEGROUP, AGEGROUP_NUM, CAST(sum(DETAILED_CASES_CONFIRMED) AS BIGINT) AS total_confirmed_cases, "
    "CAST(sum(DETAILED_CASES_DEATHS_CONFIRMED) AS BIGINT) AS total_confirmed_deaths, "
    f"{_rate('sum(DETAILED_CASES_DEATHS_CONFIRMED)', 'sum(DETAILED_CASES_CONFIRMED)')} AS cfr_pct "
    "FROM wide WHERE SEX = 'All' AND AGEGROUP <> 'All' GROUP BY AGEGROUP, AGEGROUP_NUM"
)
HEALTH_WORKER_IMPACT = _with(
    "SELECT COUNTRY_NAME, WHO_REGION, CAST(sum(DETAILED_CASES_CONFIRMED) AS BIGINT) AS total_cases, "
    "CAST(sum(DETAILED_CASES_HW) AS BIGINT) AS hw_cases, CAST(sum(DETAILED_CASES_DEATHS_CONFIRMED) AS BIGINT) AS total_deaths, "
    "CAST(sum(DETAILED_CASES_DEATHS_HW) AS BIGINT) AS hw_deaths, "
    f"{_rate('sum(DETAILED_CASES_HW)', 'sum(DETAILED_CASES_CONFIRMED)')} AS hw_share_of_cases_pct, "
    f"{_rate('sum(DETAILED_CASES_DEATHS_HW)', 'sum(DETAILED_CASES_DEATHS_CONFIRMED)')} AS hw_share_of_deaths_pct "
    "FROM topline GROUP BY COUNTRY_NAME, WHO_REGION"
)
HOSPITALIZATION_BY_AGE = _with(
    "SELECT AGEGROUP, AGEGROUP_NUM, CAST(sum(DETAILED_CASES_CONFIRMED) AS BIGINT) AS total_confirmed_cases, "
    "CAST(sum(DETAILED_CASES_HOSPITALISED) AS BIGINT) AS total_hospitalised, "
    f"{_rate('sum(DETAILED_CASES_HOSPITALISED)', 'sum(DETAILED_CASES_CONFIRMED)')} AS hospitalization_rate_pct "
    "FROM wide WHERE SEX = 'All' AND AGEGROUP <> 'All' GROUP BY AGEGROUP, AGEGROUP_NUM"
)
POSITIVITY_RATE = _with(
    "SELECT COUNTRY_NAME, WHO_REGION, ISO_YEAR, ISO_WEEK, ISO_START_DATE, "
    "CAST(sum(DETAILED_CASES_CONFIRMED) AS BIGINT) AS confirmed_cases, CAST(sum(PERSONS_TESTED_PCR) AS BIGINT) AS pcr_tests, "
    f"{_rate('sum(DETAILED_CASES_CONFIRMED)', 'sum(PERSONS_TESTED_PCR)')} AS positivity_rate_pct "
    "FROM topline GROUP BY COUNTRY_NAME, WHO_REGION, ISO_YEAR, ISO_WEEK, ISO_START_DATE"
)
REGIONAL_SUMMARY = _with(
    "SELECT WHO_REGION, CAST(count(DISTINCT COUNTRY_NAME) AS BIGINT) AS countries_reporting, "
    "CAST(sum(DAILY_CASES) AS BIGINT) AS total_cases, CAST(sum(DAILY_CASES_DEATHS) AS BIGINT) AS total_deaths, "
    f"{_rate('sum(DAILY_CASES_DEATHS)', 'sum(DAILY_CASES)')} AS cfr_pct FROM topline GROUP BY WHO_REGION"
)
REGIONAL_WEEKLY_TREND = _with(
    "SELECT WHO_REGION, ISO_YEAR, ISO_WEEK, ISO_START_DATE, CAST(count(DISTINCT COUNTRY_NAME) AS BIGINT) "
    "AS countries_reporting, CAST(sum(DAILY_CASES) AS BIGINT) AS weekly_cases, "
    "CAST(sum(DAILY_CASES_DEATHS) AS BIGINT) AS weekly_deaths, "
    f"{_rate('sum(DAILY_CASES_DEATHS)', 'sum(DAILY_CASES)')} AS cfr_pct "
    "FROM topline GROUP BY WHO_REGION, ISO_YEAR, ISO_WEEK, ISO_START_DATE"
)
SEX_COMPARISON = _with(
    "SELECT SEX, CAST(sum(DETAILED_CASES_CONFIRMED) AS BIGINT) AS total_cases, "
    "CAST(sum(DETAILED_CASES_DEATHS_CONFIRMED) AS BIGINT) AS total_deaths, "
    f"{_rate('sum(DETAILED_CASES_DEATHS_CONFIRMED)', 'sum(DETAILED_CASES_CONFIRMED)')} AS cfr_pct "
    "FROM wide WHERE SEX <> 'All' AND AGEGROUP = 'All' GROUP BY SEX"
)
TOP_DEATHS = _with(
    "SELECT COUNTRY_NAME, WHO_REGION, CAST(sum(DAILY_CASES_DEATHS) AS BIGINT) AS total_deaths FROM topline "
    "GROUP BY COUNTRY_NAME, WHO_REGION "
    "ORDER BY total_deaths DESC NULLS LAST, COUNTRY_NAME ASC NULLS FIRST, WHO_REGION ASC NULLS FIRST LIMIT 10"
)
HOSPITALISED_ROWS = _with(
    "SELECT COUNTRY_NAME, DETAILED_CASES_CONFIRMED, DETAILED_CASES_DEATHS, DETAILED_CASES_HOSPITALISED, "
    "DETAILED_CASES_DISCHARGED FROM wide WHERE DETAILED_CASES_HOSPITALISED <> 0"
)

ROLLING_AVERAGE = _with(
    "SELECT COUNTRY_NAME, WHO_REGION, ISO_YEAR, ISO_WEEK, weekly_cases, "
    "CAST(CASE WHEN n = 0 THEN NULL ELSE sign(s) * (abs(s) // n) END AS BIGINT) AS rolling_4wk_avg_cases FROM ("
    f"SELECT *, sum(weekly_cases) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS s, "
    f"count(weekly_cases) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS n FROM weekly WINDOW w AS ({_SERIES}))"
)
ROLLING_AVERAGE_FRACTIONAL = _with(
    "SELECT COUNTRY_NAME, WHO_REGION, ISO_YEAR, ISO_WEEK, weekly_cases, "
    f"{_ratio('s', 'n', 1, 1)} AS rolling_4wk_avg_cases FROM ("
    f"SELECT *, sum(weekly_cases) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS s, "
    f"count(weekly_cases) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS n FROM weekly WINDOW w AS ({_SERIES}))"
)
WOW_GROWTH = _with(
    "SELECT COUNTRY_NAME, ISO_YEAR, ISO_WEEK, ISO_START_DATE, weekly_cases, prior_week_cases, "
    f"{_growth('weekly_cases', 'prior_week_cases')} AS wow_growth_pct FROM ("
    f"SELECT *, lag(weekly_cases) OVER ({_SERIES}) AS prior_week_cases FROM weekly)"
)
PEAK_WEEK = _with(
    "SELECT w.COUNTRY_NAME, ISO_YEAR, ISO_WEEK, ISO_START_DATE, weekly_cases, weekly_deaths, CAST(1 AS INTEGER) AS case_rank "
    "FROM weekly w JOIN (SELECT COUNTRY_NAME, max(weekly_cases) AS m FROM weekly GROUP BY COUNTRY_NAME) p "
    "ON w.COUNTRY_NAME IS NOT DISTINCT FROM p.COUNTRY_NAME WHERE p.m IS NULL OR w.weekly_cases = p.m"
)
CUMULATIVE_TOTALS = _with(
    "SELECT COUNTRY_NAME, ISO_YEAR, ISO_WEEK, ISO_START_DATE, weekly_cases, weekly_deaths, "
    f"CAST(sum(weekly_cases) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_cases, "
    f"CAST(sum(weekly_deaths) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_deaths "
    f"FROM weekly WINDOW w AS ({_SERIES})"
)
YOY_COMPARISON = _with(
    ", yearly AS (SELECT COUNTRY_NAME, WHO_REGION, ISO_YEAR, CAST(sum(DAILY_CASES) AS BIGINT) AS total_cases, "
    "CAST(sum(DAILY_CASES_DEATHS) AS BIGINT) AS total_deaths FROM topline GROUP BY COUNTRY_NAME, WHO_REGION, ISO_YEAR) "
    "SELECT *, " + _growth("total_cases", "prior_year_cases") + " AS yoy_growth_pct FROM ("
    "SELECT *, lag(total_cases) OVER (PARTITION BY COUNTRY_NAME ORDER BY ISO_YEAR NULLS FIRST, WHO_REGION NULLS FIRST) "
    "AS prior_year_cases FROM yearly)"
)
_BREAKDOWN_ROWS = "count(*) FILTER (WHERE AGEGROUP <> 'All' OR SEX <> 'All')"
REPORTING_COMPLETENESS = _with(
    "SELECT COUNTRY_NAME, WHO_REGION, CAST(count(*) AS BIGINT) AS total_rows, "
    "CAST(count(*) FILTER (WHERE AGEGROUP <> 'All' OR SEX <> 'All') AS BIGINT) AS rows_with_some_breakdown, "
    f"{_pct(_BREAKDOWN_ROWS, 'count(*)')} AS pct_with_some_breakdown "
    "FROM wide GROUP BY COUNTRY_NAME, WHO_REGION"
)
def _gap(part_filter: str) -> str:
    return _with(
        ", tops AS (SELECT COUNTRY_NAME, WHO_REGION, ISO_YEAR, ISO_WEEK, ISO_START_DATE, "
        "CAST(sum(DAILY_CASES) AS BIGINT) AS topline_cases, CAST(sum(DAILY_CASES_DEATHS) AS BIGINT) AS topline_deaths "
        "FROM topline GROUP BY COUNTRY_NAME, WHO_REGION, ISO_YEAR, ISO_WEEK, ISO_START_DATE), "
        "parts AS (SELECT COUNTRY_NAME, ISO_YEAR, ISO_WEEK, ISO_START_DATE, CAST(sum(DAILY_CASES) AS BIGINT) AS c, "
        f"CAST(sum(DAILY_CASES_DEATHS) AS BIGINT) AS d FROM wide WHERE {part_filter} "
        "GROUP BY COUNTRY_NAME, ISO_YEAR, ISO_WEEK, ISO_START_DATE), "
        "j AS (SELECT t.*, CAST(coalesce(p.c, 0) AS BIGINT) AS disaggregated_cases, "
        "CAST(coalesce(p.d, 0) AS BIGINT) AS disaggregated_deaths FROM tops t LEFT JOIN parts p "
        "ON t.COUNTRY_NAME = p.COUNTRY_NAME AND t.ISO_YEAR = p.ISO_YEAR AND t.ISO_WEEK = p.ISO_WEEK "
        "AND t.ISO_START_DATE = p.ISO_START_DATE) "
        "SELECT COUNTRY_NAME, WHO_REGION, ISO_YEAR, ISO_WEEK, ISO_START_DATE, topline_cases, disaggregated_cases, "
        "topline_cases - disaggregated_cases AS case_reporting_gap, topline_deaths, disaggregated_deaths, "
        "topline_deaths - disaggregated_deaths AS death_reporting_gap, "
        f"{_pct('topline_cases - disaggregated_cases', 'topline_cases')} AS case_gap_pct FROM j"
    )


REPORTING_GAP = _gap("SEX = 'All' AND AGEGROUP <> 'All'")
SEX_REPORTING_GAP = _gap("SEX <> 'All' AND AGEGROUP = 'All'")

# Years of age each age label covers (0-100, open bands and older ages ending at 100), per country-week.
_WEEK = "COUNTRY_NAME, WHO_REGION, ISO_YEAR, ISO_WEEK, ISO_START_DATE"
_SAME_WEEK = " AND ".join(f"l.{c} IS NOT DISTINCT FROM y.{c}" for c in _WEEK.split(", "))
AGE_BAND_COVERAGE = _with(
    f", labels AS (SELECT {_WEEK}, AGEGROUP, count(*) AS n FROM wide WHERE SEX = 'All' AND AGEGROUP <> 'All' "
    f"GROUP BY {_WEEK}, AGEGROUP), "
    f"parsed AS (SELECT {_WEEK}, AGEGROUP, n, "
    "CASE WHEN regexp_full_match(AGEGROUP, '[0-9]{1,3}-[0-9]{1,3}') "
    "THEN CAST(split_part(AGEGROUP, '-', 1) AS INTEGER) END AS span_lo, "
    "CASE WHEN regexp_full_match(AGEGROUP, '[0-9]{1,3}-[0-9]{1,3}') "
    "THEN CAST(split_part(AGEGROUP, '-', 2) AS INTEGER) END AS span_hi, "
    "CASE WHEN regexp_full_match(AGEGROUP, '[0-9]{1,3}[+]') "
    "THEN CAST(rtrim(AGEGROUP, '+') AS INTEGER) END AS open_lo, "
    "CASE WHEN regexp_full_match(AGEGROUP, '[0-9]{1,3}') THEN CAST(AGEGROUP AS INTEGER) END AS one "
    "FROM labels), "
    f"bounds AS (SELECT {_WEEK}, AGEGROUP, n, coalesce(span_lo, open_lo, one) AS lo, "
    "coalesce(span_hi, CASE WHEN open_lo IS NOT NULL THEN greatest(open_lo, 100) END, one) AS hi FROM parsed), "
    f"per_label AS (SELECT {_WEEK}, CAST(sum(n) AS BIGINT) AS age_rows, CAST(count(*) AS BIGINT) AS age_labels, "
    "CAST(coalesce(sum(n) FILTER (WHERE lo IS NULL OR lo > hi OR lo > 100), 0) AS BIGINT) AS unparsed_rows "
    f"FROM bounds GROUP BY {_WEEK}), "
    f"covered AS (SELECT {_WEEK}, y, count(*) AS k FROM (SELECT {_WEEK}, "
    "unnest(generate_series(lo, least(hi, 100))) AS y FROM bounds WHERE lo <= hi AND lo <= 100) "
    f"GROUP BY {_WEEK}, y), "
    f"per_year AS (SELECT {_WEEK}, count(*) AS years, count(*) FILTER (WHERE k > 1) AS overlaps FROM covered "
    f"GROUP BY {_WEEK}) "
    "SELECT " + ", ".join(f"l.{c}" for c in _WEEK.split(", ")) + ", l.age_rows, l.age_labels, l.unparsed_rows, "
    "CAST(coalesce(y.years, 0) AS BIGINT) AS years_covered, "
    "CAST(coalesce(y.overlaps, 0) AS BIGINT) AS overlapping_years, coalesce(y.years, 0) = 101 AS complete "
    f"FROM per_label l LEFT JOIN per_year y ON {_SAME_WEEK}"
)

_AUDIT_FLAGS = (
    "CAST(CASE WHEN DAILY_CASES_DEATHS > DAILY_CASES THEN 1 ELSE 0 END AS INTEGER) AS flag_deaths_exceed_cases, "
    "CAST(CASE WHEN DETAILED_CASES IS NOT NULL AND CAST(DETAILED_CASES AS BIGINT) <> "
    "coalesce(CAST(DETAILED_CASES_CONFIRMED AS BIGINT), 0) + coalesce(CAST(DETAILED_CASES_PROBABLE AS BIGINT), 0) "
    "THEN 1 ELSE 0 END AS INTEGER) AS flag_confirmed_probable_mismatch, "
    "CAST(CASE WHEN COUNTRY_CODE IS NULL OR ISO_START_DATE IS NULL OR SEX IS NULL OR AGEGROUP IS NULL "
    "THEN 1 ELSE 0 END AS INTEGER) AS flag_missing_core_fields, "
)
_PRESENT = ("((CASE WHEN DETAILED_CASES_HOSPITALISED IS NULL THEN 0 ELSE 1 END) + (CASE WHEN DETAILED_CASES_HW IS NULL "
            "THEN 0 ELSE 1 END) + (CASE WHEN PERSONS_TESTED_PCR IS NULL THEN 0 ELSE 1 END) + (CASE WHEN "
            "DETAILED_CASES_DISCHARGED IS NULL THEN 0 ELSE 1 END) + (CASE WHEN DETAILED_CASES_DEATHS_HW IS NULL THEN 0 "
            "ELSE 1 END))")
_AUDIT_SELECT = (
    "SELECT COUNTRY_NAME, ISO_YEAR, ISO_WEEK, SEX, AGEGROUP, DAILY_CASES, DAILY_CASES_DEATHS, DETAILED_CASES_CONFIRMED, "
    "DETAILED_CASES_PROBABLE, DETAILED_CASES, " + _AUDIT_FLAGS + _pct(_PRESENT, "5") + " AS row_completeness_score_pct"
)
QUALITY_AUDIT = _with(_AUDIT_SELECT + " FROM wide")
PRELOAD_QUALITY_AUDIT = _with(
    ", typed AS (SELECT COUNTRY_NAME, COUNTRY_CODE, ISO_START_DATE, SEX, AGEGROUP, "
    f"{_strict_int('ISO_YEAR')} AS ISO_YEAR, {_strict_int('ISO_WEEK')} AS ISO_WEEK, "
    + ", ".join(f"{_lenient(m)} AS {m}" for m in MEASURES) + " FROM clean) " + _AUDIT_SELECT + " FROM typed"
)
QUALITY_FLAG_COUNTS = _with(
    f", audit AS ({_AUDIT_SELECT} FROM wide) "
    "SELECT COUNTRY_NAME, CAST(count(*) AS BIGINT) AS audited_rows, "
    "CAST(sum(flag_deaths_exceed_cases) AS BIGINT) AS deaths_exceed_cases, "
    "CAST(sum(flag_confirmed_probable_mismatch) AS BIGINT) AS confirmed_probable_mismatch, "
    "CAST(sum(flag_missing_core_fields) AS BIGINT) AS missing_core_fields, "
    "CAST(count(*) FILTER (WHERE row_completeness_score_pct = 100.0) AS BIGINT) AS complete_rows "
    "FROM audit GROUP BY COUNTRY_NAME"
)
COUNTRY_SCORECARD = _with(
    f", audit AS (SELECT *, {_AUDIT_FLAGS} {_PRESENT} AS present FROM wide), "
    "per AS (SELECT COUNTRY_NAME, WHO_REGION, "
    "CAST(sum(DAILY_CASES) FILTER (WHERE SEX = 'All' AND AGEGROUP = 'All') AS BIGINT) AS total_cases, "
    "CAST(sum(DAILY_CASES_DEATHS) FILTER (WHERE SEX = 'All' AND AGEGROUP = 'All') AS BIGINT) AS total_deaths, "
    "CAST(sum(DETAILED_CASES_CONFIRMED) FILTER (WHERE SEX = 'All' AND AGEGROUP = 'All') AS BIGINT) AS conf, "
    "CAST(sum(DETAILED_CASES_HW) FILTER (WHERE SEX = 'All' AND AGEGROUP = 'All') AS BIGINT) AS hw, "
    "count(*) AS n, count(*) FILTER (WHERE AGEGROUP <> 'All' OR SEX <> 'All') AS b, "
    "count(*) FILTER (WHERE flag_deaths_exceed_cases + flag_confirmed_probable_mismatch + flag_missing_core_fields > 0) "
    "AS flagged, sum(present) AS present FROM audit GROUP BY COUNTRY_NAME, WHO_REGION) "
    f"SELECT COUNTRY_NAME, WHO_REGION, total_cases, total_deaths, {_rate('total_deaths', 'total_cases')} AS case_fatality_rate_pct, "
    f"{_rate('hw', 'conf')} AS hw_share_of_cases_pct, {_pct('b', 'n')} AS pct_with_some_breakdown, "
    f"CAST(flagged AS BIGINT) AS flagged_rows, {_ratio('present * 20', 'n', 1, 1)} AS mean_completeness_pct FROM per"
)
MISSING_REPORT_WEEKS = _with(
    ", rep AS (SELECT DISTINCT COUNTRY_NAME, ISO_START_DATE FROM weekly WHERE COUNTRY_NAME IS NOT NULL), "
    "b AS (SELECT COUNTRY_NAME, min(ISO_START_DATE) AS lo, max(ISO_START_DATE) AS hi FROM rep GROUP BY COUNTRY_NAME), "
    "grid AS (SELECT COUNTRY_NAME, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS ISO_START_DATE FROM b) "
    "SELECT g.COUNTRY_NAME, g.ISO_START_DATE, CAST(floor((g.ISO_START_DATE - "
    "(SELECT max(r.ISO_START_DATE) FROM rep r WHERE r.COUNTRY_NAME = g.COUNTRY_NAME AND r.ISO_START_DATE < g.ISO_START_DATE)"
    ") / 7) AS INTEGER) AS weeks_since_last_report FROM grid g "
    "WHERE NOT EXISTS (SELECT 1 FROM rep r WHERE r.COUNTRY_NAME = g.COUNTRY_NAME AND r.ISO_START_DATE = g.ISO_START_DATE)"
)
CUMULATIVE_TOTAL_RECONCILIATION = _with(
    ", fin AS (SELECT COUNTRY_NAME, CAST(sum(weekly_cases) AS BIGINT) AS final_cumulative_cases FROM weekly GROUP BY COUNTRY_NAME), "
    "tot AS (SELECT COUNTRY_NAME, CAST(sum(DAILY_CASES) AS BIGINT) AS topline_total_cases FROM topline GROUP BY COUNTRY_NAME) "
    "SELECT f.COUNTRY_NAME, final_cumulative_cases, topline_total_cases, "
    "final_cumulative_cases IS NOT DISTINCT FROM topline_total_cases AS matches "
    "FROM fin f LEFT JOIN tot t ON f.COUNTRY_NAME IS NOT DISTINCT FROM t.COUNTRY_NAME"
)
NATURAL_KEY_DUPLICATES = _with(
    f", v AS (SELECT {_CLEAN_COLUMNS}, count(*) AS copies FROM clean WHERE COUNTRY_CODE IS NOT NULL AND "
    f"ISO_START_DATE IS NOT NULL AND AGEGROUP IS NOT NULL AND SEX IS NOT NULL GROUP BY ALL) "
    "SELECT COUNTRY_CODE, ISO_START_DATE, AGEGROUP, SEX, CAST(sum(copies) AS BIGINT) AS row_count, "
    "CAST(count(*) AS BIGINT) AS distinct_versions FROM v GROUP BY COUNTRY_CODE, ISO_START_DATE, AGEGROUP, SEX "
    "HAVING sum(copies) > 1"
)
MEASURE_CAST_FAILURES = _with(
    " SELECT COUNTRY_CODE, ISO_START_DATE, AGEGROUP, SEX, measure, raw_value FROM ("
    + " UNION ALL ".join(
        f"SELECT COUNTRY_CODE, ISO_START_DATE, AGEGROUP, SEX, '{m}' AS measure, {m} AS raw_value FROM clean" for m in MEASURES
    )
    + f") WHERE raw_value IS NOT NULL AND {_lenient('raw_value')} IS NULL"
)

# Reported totals straight from cleaned rows: code, day, region, cases and deaths.
_IS_TOTAL = "AGEGROUP = 'All' AND SEX = 'All' AND COUNTRY_CODE IS NOT NULL AND ISO_START_DATE IS NOT NULL"
_TOTALS = (f", tot AS (SELECT COUNTRY_CODE, CAST(ISO_START_DATE AS DATE) AS d, WHO_REGION, {_lenient('DAILY_CASES')} AS c, "
           f"{_lenient('DAILY_CASES_DEATHS')} AS x FROM clean WHERE {_IS_TOTAL}) ")
OUTBREAK_EPISODES = _with(
    _TOTALS + ", w AS (SELECT COUNTRY_CODE, d, max(c) AS c FROM tot GROUP BY ALL), "
    "b AS (SELECT w.COUNTRY_CODE, w.d, w.c, count(p.c) AS n, avg(p.c) + 3 * stddev_samp(p.c) AS t FROM w LEFT JOIN w p "
    "ON p.COUNTRY_CODE = w.COUNTRY_CODE AND w.d - p.d BETWEEN 21 AND 63 GROUP BY ALL), "
    "a AS (SELECT COUNTRY_CODE, d FROM b WHERE n >= 4 AND c > t), "
    "s AS (SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM a e WHERE e.COUNTRY_CODE = a.COUNTRY_CODE AND a.d - e.d BETWEEN 1 AND 14)), "
    "g AS (SELECT a.COUNTRY_CODE, a.d, max(s.d) AS f FROM a JOIN s ON s.COUNTRY_CODE = a.COUNTRY_CODE AND s.d <= a.d GROUP BY ALL), "
    "e AS (SELECT COUNTRY_CODE, f, max(d) AS l, count(*) AS n FROM g GROUP BY ALL) "
    "SELECT e.COUNTRY_CODE, f AS first_week, l AS last_week, n AS alert_weeks, CAST(sum(w.c) AS BIGINT) AS episode_cases, "
    "first(w.d ORDER BY w.c DESC NULLS LAST, w.d) AS peak_week, max(w.c) AS peak_cases "
    "FROM e JOIN w ON w.COUNTRY_CODE = e.COUNTRY_CODE AND w.d BETWEEN f AND l GROUP BY ALL"
)
SITUATION_REPORT = _with(
    _TOTALS + ", w AS (SELECT COUNTRY_CODE, d, max(c) AS c, max(x) AS x FROM tot GROUP BY ALL), "
    "r AS (SELECT COUNTRY_CODE, first(WHO_REGION ORDER BY n DESC, WHO_REGION) AS region FROM (SELECT COUNTRY_CODE, WHO_REGION, "
    "count(*) AS n FROM tot WHERE WHO_REGION IS NOT NULL GROUP BY ALL) GROUP BY ALL), "
    "p AS (SELECT w.*, region FROM w LEFT JOIN r USING (COUNTRY_CODE)), "
    "l AS (SELECT 'global' AS level, 'All' AS area, * FROM p UNION ALL SELECT 'region', region, * FROM p UNION ALL SELECT 'country', COUNTRY_CODE, * FROM p), "
    "q AS (SELECT t.d AS report_week, level, area, count(DISTINCT COUNTRY_CODE) FILTER (t.d - l.d < 28) AS countries_reporting, "
    + ", ".join(f"CAST(sum({v}) FILTER (t.d - l.d {when}) AS BIGINT) AS {name}" for name, v, when in [
        ("new_cases", "c", "< 28"), ("new_deaths", "x", "< 28"), ("previous_cases", "c", ">= 28"), ("previous_deaths", "x", ">= 28")])
    + " FROM (SELECT DISTINCT d FROM w) t JOIN l ON t.d - l.d BETWEEN 0 AND 55 GROUP BY ALL) "
    f"SELECT *, {_growth('new_cases', 'previous_cases')} AS case_change_pct FROM q WHERE countries_reporting > 0"
)
REGIONAL_ROLLUP = _with(
    " SELECT CASE GROUPING(COUNTRY_NAME, ISO_YEAR) + 4 * GROUPING(WHO_REGION) WHEN 0 THEN 'country_year' WHEN 1 THEN 'country' "
    "WHEN 2 THEN 'region_year' WHEN 3 THEN 'region' ELSE 'all' END AS level, WHO_REGION, COUNTRY_NAME, ISO_YEAR, "
    "CAST(sum(DAILY_CASES) AS BIGINT) AS total_cases, CAST(sum(DAILY_CASES_DEATHS) AS BIGINT) AS total_deaths, "
    f"{_rate('sum(DAILY_CASES_DEATHS)', 'sum(DAILY_CASES)')} AS cfr_pct FROM topline GROUP BY GROUPING SETS ("
    "(WHO_REGION, COUNTRY_NAME, ISO_YEAR), (WHO_REGION, COUNTRY_NAME), (WHO_REGION, ISO_YEAR), (WHO_REGION), ())"
)
NAME_FIX_CANDIDATES = _with(
    f", n AS (SELECT DISTINCT upper({_rt('COUNTRY_NAME')}) AS n FROM raw WHERE COUNTRY_NAME IS NOT NULL), "
    f"f AS (SELECT DISTINCT upper({_rt('raw_name')}) AS r, upper({_rt('fixed_name')}) AS n FROM name_fixes), "
    "k AS (SELECT n FROM f UNION SELECT n FROM n WHERE regexp_full_match(n, '[A-Z -]*')), "
    "g AS (SELECT n, list_distinct([('  ' || n || ' ')[i:i + 2] for i in range(1, length(n) + 2)]) AS p FROM (SELECT n FROM n UNION SELECT n FROM k)), "
    "s AS (SELECT d.n AS r, k.n AS c, len(list_intersect(d.p, k.p)) / len(k.p) AS s FROM g d JOIN g k "
    "ON d.n NOT IN (SELECT n FROM k) AND k.n IN (SELECT n FROM k)) "
    "SELECT DISTINCT r AS raw_name, CASE WHEN s > 0 THEN c END AS candidate, s AS similarity, "
    "s > 0 AND EXISTS (SELECT 1 FROM f WHERE f.r = s.r AND f.n = s.c) AS listed "
    "FROM s WHERE s = (SELECT max(t.s) FROM s t WHERE t.r = s.r)"
)

_DELIVERIES = (f", log AS (SELECT submission_id, received_at, {_RAW_SELECT} FROM weekly_submissions), "
               + _cleaning("log", "delivered", "submission_id, received_at,"))
_KEYS = "COUNTRY_CODE, ISO_START_DATE, AGEGROUP, SEX"
_HAS_KEY = " AND ".join(f"{k} IS NOT NULL" for k in _KEYS.split(", "))
_LATEST = (f", latest AS (SELECT * FROM delivered WHERE {_HAS_KEY} "
           f"QUALIFY row_number() OVER (PARTITION BY {_KEYS} ORDER BY received_at DESC, submission_id DESC) = 1) ")
RESUBMISSION_LATEST = _with(_DELIVERIES + _LATEST + f"SELECT submission_id, received_at, {_CLEAN_COLUMNS} FROM latest")
SUBMISSION_MERGE = _with(
    _DELIVERIES + _LATEST + f"SELECT {_CLEAN_COLUMNS} FROM latest UNION ALL SELECT {_CLEAN_COLUMNS} FROM clean c WHERE NOT EXISTS "
    f"(SELECT 1 FROM latest l WHERE {' AND '.join(f'l.{k} = c.{k}' for k in _KEYS.split(', '))})"
)
FIGURES_AS_OF = _with(
    _DELIVERIES + ", days AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(received_at)) + INTERVAL 1 MONTH, "
    "date_trunc('month', max(received_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS report_day FROM log) "
    "SELECT report_day, COUNTRY_CODE, CAST(ISO_START_DATE AS DATE) AS ISO_START_DATE, received_at, "
    f"{_lenient('DAILY_CASES')} AS cases, {_lenient('DAILY_CASES_DEATHS')} AS deaths FROM days JOIN delivered ON received_at < report_day "
    f"WHERE {_IS_TOTAL} QUALIFY row_number() OVER (PARTITION BY report_day, COUNTRY_CODE, CAST(ISO_START_DATE AS DATE) "
    "ORDER BY received_at DESC, submission_id DESC) = 1"
)
