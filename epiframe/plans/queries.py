"""Every named job as a function of ``(spark, data_dir)``.

``data_dir`` holds the extract (``weekly_reports.parquet``) and its two lookup
tables (``name_fixes.parquet``, ``age_label_fixes.parquet``).  Profiles and
cleaning steps run lazily on the extract.  Star and analysis jobs read the
star that :class:`~epiframe.plans.pipeline.Pipeline` stores once per session
and input, so a batch of analyses pays for the load only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import clean as cleaning
from epiframe.operators import age_bands, metrics, names, profile, quality, series, situation, star, submissions
from epiframe.plans.pipeline import pipeline_for
from epiframe.session import work_dir


def _p(spark: SparkSession, data_dir: str):
    return pipeline_for(spark, data_dir)


# Ingest and cleaning -------------------------------------------------------

def extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the extract as the raw table (all 23 columns as nullable strings) and return it."""
    return _p(spark, data_dir).ingest()


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned rows at a new location and return them; the raw table is untouched."""
    return _p(spark, data_dir).clean_snapshot()


def clean_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return cleaning.country_aliases(p.ingest(), p.name_fixes())


def clean_uppercase(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.uppercase_names(clean_country_aliases(spark, data_dir))


def clean_age_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return cleaning.age_labels(p.ingest(), p.age_fixes(), "as_written")


def clean_age_labels_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return cleaning.age_labels(p.ingest(), p.age_fixes(), "corrected")


def measure_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of measure values that load as NULL; stored beside the star."""
    p = _p(spark, data_dir)
    return p.store.store("measure_cast_failures", quality.measure_cast_failures(p.clean_snapshot()))


def natural_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.natural_key_duplicates(_p(spark, data_dir).clean_snapshot())


# Profiles ------------------------------------------------------------------

def profile_sorted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sorted_rows(_p(spark, data_dir).ingest())


def profile_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_names(_p(spark, data_dir).ingest())


def profile_bad_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.bad_characters(_p(spark, data_dir).ingest())


def profile_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_count(_p(spark, data_dir).ingest())


def profile_value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_frequency(_p(spark, data_dir).ingest())


def profile_corrupt_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.corrupt_labels(_p(spark, data_dir).ingest())


def profile_label_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.label_code_frequency(_p(spark, data_dir).ingest())


def cleaning_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cleaning_verification(_p(spark, data_dir).clean_snapshot())


# Star ----------------------------------------------------------------------

def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).dimensions().country


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).dimensions().date


def dim_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).dimensions().age


def dim_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).dimensions().sex


def natural_key_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return star.natural_key_ambiguity(p.clean_snapshot(), p.dimensions())


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).star().fact


def fact_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact load that refuses ambiguous natural keys; raises before writing anything."""
    p = _p(spark, data_dir)
    fact = star.fact_load(p.clean_snapshot(), p.dimensions(), strict=True)
    return p.store.store("fact_strict", fact)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).star_counts()


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).load_checks()[0]


def check_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).load_checks()[1]


def analysis_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).wide()


# Analyses ------------------------------------------------------------------

def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.country_summary(_p(spark, data_dir).wide())


def country_summary_topline(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.country_summary_topline(_p(spark, data_dir).wide())


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weekly_trend(_p(spark, data_dir).wide())


def weekly_trend_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weekly_trend(_p(spark, data_dir).wide(), strict=True)


def cfr_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cfr_by_age(_p(spark, data_dir).wide())


def health_worker_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.health_worker_impact(_p(spark, data_dir).wide())


def hospitalization_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hospitalization_by_age(_p(spark, data_dir).wide())


def positivity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.positivity_rate(_p(spark, data_dir).wide())


def regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.regional_summary(_p(spark, data_dir).wide())


def regional_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.regional_summary(_p(spark, data_dir).wide(), approximate=True)


def regional_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and week: countries reporting, cases, deaths and fatality rate from the reported totals."""
    return metrics.regional_weekly_trend(_p(spark, data_dir).wide())


def sex_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.sex_comparison(_p(spark, data_dir).wide())


def top_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_deaths(_p(spark, data_dir).wide())


def hospitalised_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hospitalised_rows(_p(spark, data_dir).wide())


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_average(weekly_trend(spark, data_dir))


def rolling_average_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_average(weekly_trend(spark, data_dir), fractional=True)


def wow_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.wow_growth(weekly_trend(spark, data_dir))


def peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.peak_week(weekly_trend(spark, data_dir))


def yoy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.yoy_comparison(_p(spark, data_dir).wide())


def cumulative_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.cumulative_totals(weekly_trend(spark, data_dir))


def missing_report_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.missing_report_weeks(weekly_trend(spark, data_dir))


def cumulative_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.cumulative_total_reconciliation(weekly_trend(spark, data_dir), _p(spark, data_dir).wide())


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_audit(_p(spark, data_dir).wide())


def preload_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preload_quality_audit(_p(spark, data_dir).clean_snapshot())


def quality_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_flag_counts(quality_audit(spark, data_dir))


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reporting_completeness(_p(spark, data_dir).wide())


def reporting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reporting_gap(_p(spark, data_dir).wide())


def sex_reporting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country-week, the reported total minus its male and female rows, with the case gap in percent."""
    return quality.reporting_gap(_p(spark, data_dir).wide(), breakdown="sex")


def age_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country-week, which years of age the age rows cover, where labels overlap, and whether coverage is complete."""
    return quality.age_band_coverage(_p(spark, data_dir).wide())


def country_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.country_scorecard(_p(spark, data_dir).wide())


def outbreak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-weeks with clearly more cases than the country's own recent level."""
    return series.outbreak_alerts(_p(spark, data_dir).clean_snapshot())


def outbreak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert weeks of one country joined into outbreaks, with their length, size and peak."""
    return series.outbreak_episodes(outbreak_alerts(spark, data_dir))


def situation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every week, the last 28 days against the 28 days before: worldwide, per region and per country."""
    return situation.situation_report(_p(spark, data_dir).clean_snapshot())


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported totals at every level from country and year up to all countries."""
    return situation.regional_rollup(_p(spark, data_dir).wide())


def weekly_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, typical and high weekly case counts per region and year, from stored weekly summaries."""
    p = _p(spark, data_dir)
    summaries = p.store.store("weekly_case_summaries", lambda: situation.weekly_case_summaries(p.wide()))
    return situation.case_quantiles(summaries, "WHO_REGION", "ISO_YEAR")


def name_fix_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest right name for each damaged or long-form country name."""
    p = _p(spark, data_dir)
    return names.name_fix_candidates(p.ingest(), p.name_fixes())


def harmonised_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases and deaths per country in common age bands."""
    p = _p(spark, data_dir)
    corrected = cleaning.clean(p.ingest(), p.name_fixes(), p.age_fixes(), "corrected")
    return age_bands.harmonised_age_bands(corrected)


def age_standardised_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatality rates per country as reported, and as if all countries had the same age mix."""
    p = _p(spark, data_dir)
    bands = p.store.store("harmonised_age_bands", lambda: harmonised_age_bands(spark, data_dir))
    return age_bands.age_standardised_fatality(bands)


# Dated deliveries ----------------------------------------------------------

def cleaned_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery log (``weekly_submissions.parquet``) with its rows cleaned like the extract's."""
    p = _p(spark, data_dir)
    return submissions.cleaned_deliveries(spark.read.parquet(f"{data_dir}/weekly_submissions.parquet"), p.name_fixes(), p.age_fixes())


def resubmission_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per natural key, the row delivered last, so that a load counts each figure once."""
    return submissions.latest_versions(cleaned_submissions(spark, data_dir))


def reporting_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country-week, how late its total came and how far it was revised."""
    return submissions.reporting_revisions(cleaned_submissions(spark, data_dir))


def figures_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each country-week at the start of each month."""
    return submissions.figures_as_of(cleaned_submissions(spark, data_dir))


def expected_late_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cases each country-week will probably show once late reports are in."""
    return submissions.expected_late_cases(figures_as_of(spark, data_dir))


# Whole pipeline ------------------------------------------------------------

def analysis_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).publish_analyses()


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).export_reports()


def surveillance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage in order into the session's work folder for ``data_dir``."""
    p = _p(spark, data_dir)
    return p.refresh(work_dir(spark, data_dir, "refresh-exports"))
