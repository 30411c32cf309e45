"""The surveillance pipeline: ingest, clean, build and store the star, check it, publish and export analyses.

Every stage writes its output under one root folder (by default in the
cluster's shared checkpoint folder) before the next stage reads it back, so a
stage never re-derives its inputs and lineage stays short.  Stages are marked
complete with a fingerprint of the input files; a restarted or repeated run
reuses completed stages and replaces the rest, so the stored tables always
equal those of one clean run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import clean as cleaning
from epiframe.operators import metrics, quality, series, star
from epiframe.schema import WIDE_COLUMNS
from epiframe.session import code_version, work_dir
from epiframe.sources.extract import file_identity, read_extract, read_lookup
from epiframe.sources.tables import StageStore, write_table

EXTRACT = "weekly_reports"
NAME_FIXES = "name_fixes"
AGE_FIXES = "age_label_fixes"

DIMENSION_TABLES = ["dim_country", "dim_date", "dim_age", "dim_sex"]

# Report pages and the analyses behind each, in page order.
REPORT_PAGES: dict[str, list[str]] = {
    "overview": ["country_summary", "regional_summary"],
    "trends": ["weekly_trend", "rolling_average", "wow_growth", "peak_week", "cumulative_totals"],
    "demographics": ["cfr_by_age", "hospitalization_by_age", "sex_comparison"],
    "operations": ["health_worker_impact", "positivity_rate", "top_deaths"],
    "quality": ["quality_audit", "reporting_completeness", "reporting_gap"],
}


# Independent small jobs submitted at once, so their scheduling overheads overlap.
CONCURRENT_JOBS = 4


def run_concurrently(tasks: dict[str, Callable[[], object]], workers: int = CONCURRENT_JOBS) -> dict[str, object]:
    """Run independent Spark jobs from several driver threads; results keep the order of ``tasks``."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the input files' paths, sizes and modification times (contents are not read).

    Single files are looked up one by one.  The files of a folder may be many, so they are hashed on the
    executors and combined with a sum that doesn't depend on their order.
    """
    found, folders = [code_version()], []
    for path in paths:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        status = place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place)
        if status.isFile():
            found.append(f"{path}:{status.getLen()}:{status.getModificationTime()}")
        else:
            folders.append(path)
    if folders:
        digest = file_identity(spark, folders).agg(
            F.count("*").alias("n"),
            F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"),
        ).first()
        found.append(f"{folders}:{digest['n']}:{digest['h']}")
    return hashlib.sha256("|".join(found).encode()).hexdigest()


@dataclass
class Star:
    dims: star.Dimensions
    fact: DataFrame
    wide: DataFrame
    sizes: dict[str, int]


@dataclass
class Pipeline:
    """One extract (``data_dir`` holding the extract and its two lookup tables) and its stored outputs.

    The extract is ``weekly_reports.parquet`` unless ``extract`` names another path, read as
    ``extract_format`` (``parquet`` or ``csv``) with ``extract_options`` for Spark's reader.
    """

    spark: SparkSession
    data_dir: str
    root: str | None = None
    age_variant: str = "as_written"
    extract: str | None = None
    extract_format: str = "parquet"
    extract_options: dict[str, str] = field(default_factory=dict)
    _dims: star.Dimensions | None = field(default=None, repr=False)
    _star: Star | None = field(default=None, repr=False)
    _store: StageStore | None = field(default=None, repr=False)

    def _path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.parquet"

    def _root(self) -> str:
        """Where the tables are; other extracts and repairs of one data folder have places of their own."""
        own = self.data_dir if self.extract is None else f"{self.data_dir.rstrip('/')}|{self.extract}"
        purpose = "star" if self.age_variant == "as_written" else f"star-{self.age_variant}"
        return self.root or work_dir(self.spark, own, purpose)

    @property
    def extract_path(self) -> str:
        return self.extract or self._path(EXTRACT)

    def notice_changes(self) -> None:
        """Take the inputs as they are now; tables stored from other files are no longer used."""
        inputs = [self.extract_path, self._path(NAME_FIXES), self._path(AGE_FIXES)]
        store = StageStore(self.spark, self._root(), input_fingerprint(self.spark, inputs))
        if self._store is None or store.fingerprint != self._store.fingerprint:
            self._store, self._dims, self._star = store, None, None

    @property
    def store(self) -> StageStore:
        if self._store is None:
            self.notice_changes()
        return self._store

    # Lazy inputs ---------------------------------------------------------
    def raw(self) -> DataFrame:
        """Raw rows read straight from the extract (not stored)."""
        return read_extract(self.spark, self.extract_path, fmt=self.extract_format, **self.extract_options)

    def name_fixes(self) -> DataFrame:
        return read_lookup(self.spark, self._path(NAME_FIXES))

    def age_fixes(self) -> DataFrame:
        return read_lookup(self.spark, self._path(AGE_FIXES))

    def cleaned(self, raw: DataFrame | None = None) -> DataFrame:
        """Cleaned rows computed from ``raw`` (the extract by default), not stored."""
        return cleaning.clean(raw if raw is not None else self.raw(), self.name_fixes(), self.age_fixes(),
                              self.age_variant)

    # Stored stages -------------------------------------------------------
    def ingest(self) -> DataFrame:
        """Store the raw table.

        A file that Spark reads in fewer tasks than there are cores is spread over all of them, and so are the
        tables made from it.  An extract of many files keeps its partitions and is not shuffled.
        """
        def spread() -> DataFrame:
            raw, cores = self.raw(), self.spark.sparkContext.defaultParallelism
            return raw.repartition(cores) if raw.rdd.getNumPartitions() < cores else raw

        return self.store.store("raw", spread)

    def clean_snapshot(self) -> DataFrame:
        """Store the cleaned table, derived from the stored raw table (which stays unchanged)."""
        return self.store.store("cleaned", self.cleaned(self.ingest()))

    def dimensions(self) -> star.Dimensions:
        """Build (or reuse) the stored dimensions."""
        if self._dims is None:
            cleaned = self.clean_snapshot()
            builders = [star.dim_country, star.dim_date, star.dim_age, star.dim_sex]
            stored = run_concurrently({
                name: (lambda name=name, build=build: self.store.store(name, lambda: build(cleaned)))
                for name, build in zip(DIMENSION_TABLES, builders)
            })
            tables = list(stored.values())
            sizes = {name: df.count() for name, df in zip(["country", "date", "age", "sex"], tables)}
            self._dims = star.Dimensions(*tables, sizes=sizes)
        return self._dims

    def star(self) -> Star:
        """Build (or reuse) the stored dimensions, fact and wide rows, read back from storage."""
        if self._star is None:
            cleaned, dims = self.clean_snapshot(), self.dimensions()
            fact = self.store.store("fact", star.fact_load(cleaned, dims))
            # The wide rows feed every analysis; storing them once (partitioned by SEX, which
            # every slice filters on) spares each analysis the four dimension joins.
            wide = self.store.store("wide", star.analysis_base(fact, dims), partition_by=["SEX"])
            self._star = Star(dims, fact, wide.select(*WIDE_COLUMNS), dims.sizes)
        return self._star

    def wide(self) -> DataFrame:
        return self.star().wide

    def star_counts(self) -> DataFrame:
        s = self.star()
        rows = [(f"dim_{name}", n) for name, n in s.sizes.items()] + [("fact", s.fact.count())]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    def load_checks(self) -> tuple[DataFrame, DataFrame]:
        """Store and return the row-count check and the orphan-key check."""
        s = self.star()
        counts = self.store.store("check_row_counts", star.check_row_counts(s.fact, self.store.load("raw")))
        orphans = self.store.store("check_orphan_keys", star.check_orphan_keys(s.fact, s.dims))
        return counts, orphans

    # Analyses ------------------------------------------------------------
    def analyses(self) -> dict[str, Callable[[], DataFrame]]:
        """The seventeen published analyses.  The series analyses read ``weekly_trend`` by its published name."""
        wide = self.wide

        def published() -> DataFrame:
            return self.spark.table("weekly_trend")

        return {
            "country_summary": lambda: metrics.country_summary(wide()),
            "weekly_trend": lambda: metrics.weekly_trend(wide()),
            "rolling_average": lambda: series.rolling_average(published()),
            "wow_growth": lambda: series.wow_growth(published()),
            "peak_week": lambda: series.peak_week(published()),
            "cfr_by_age": lambda: metrics.cfr_by_age(wide()),
            "health_worker_impact": lambda: metrics.health_worker_impact(wide()),
            "hospitalization_by_age": lambda: metrics.hospitalization_by_age(wide()),
            "positivity_rate": lambda: metrics.positivity_rate(wide()),
            "regional_summary": lambda: metrics.regional_summary(wide()),
            "sex_comparison": lambda: metrics.sex_comparison(wide()),
            "top_deaths": lambda: metrics.top_deaths(wide()),
            "quality_audit": lambda: quality.quality_audit(wide()),
            "yoy_comparison": lambda: series.yoy_comparison(wide()),
            "cumulative_totals": lambda: series.cumulative_totals(published()),
            "reporting_completeness": lambda: quality.reporting_completeness(wide()),
            "reporting_gap": lambda: quality.reporting_gap(wide()),
        }

    def publish_analyses(self) -> DataFrame:
        """Publish every analysis under its name, and report row counts.

        Each is stored and published as a view of the stored table, except the row audit: it is as long as
        the wide rows and takes one projection, so it stays a view over them.  ``weekly_trend`` is published
        first, since four analyses read it by name; the others run concurrently.
        """
        builds = self.analyses()

        def publish(name: str) -> int:
            analysis = builds[name]()
            if name != "quality_audit":
                analysis = self.store.store(f"analyses/{name}", analysis)
            analysis.createOrReplaceTempView(name)
            return self.spark.table(name).count()

        counts = {"weekly_trend": publish("weekly_trend")}
        counts.update(run_concurrently({n: (lambda n=n: publish(n)) for n in builds if n != "weekly_trend"}))
        rows = [(name, counts[name]) for name in builds]
        return self.spark.createDataFrame(rows, "analysis string, row_count bigint")

    def export_reports(self, export_dir: str | None = None) -> DataFrame:
        """Write each report page's datasets to ``export_dir/page/dataset`` and count them as read back.

        Reads the published analyses, so :meth:`publish_analyses` runs first.
        """
        self.publish_analyses()
        target = (export_dir or self.store.folder("exports")).rstrip("/")

        def export(page: str, dataset: str) -> int:
            path = f"{target}/{page}/{dataset}"
            write_table(self.spark.table(dataset), path)
            return self.spark.read.parquet(path).count()

        pairs = [(page, dataset) for page, datasets in REPORT_PAGES.items() for dataset in datasets]
        counts = run_concurrently({f"{p}/{d}": (lambda p=p, d=d: export(p, d)) for p, d in pairs})
        rows = [(p, d, counts[f"{p}/{d}"]) for p, d in pairs]
        return self.spark.createDataFrame(rows, "page string, dataset string, row_count bigint")

    def refresh(self, export_dir: str | None = None) -> DataFrame:
        """Run every stage in order; each starts only after the previous one has written its output."""
        self.notice_changes()
        self.ingest()
        self.clean_snapshot()
        self.star()
        self.load_checks()
        return self.export_reports(export_dir)


_PIPELINES: WeakKeyDictionary[SparkSession, dict[tuple[str, str], Pipeline]] = WeakKeyDictionary()


def pipeline_for(spark: SparkSession, data_dir: str, age_variant: str = "as_written") -> Pipeline:
    """The session's pipeline for ``data_dir``, so several analyses share one stored star while the inputs stay as they are."""
    pipelines = _PIPELINES.setdefault(spark, {})
    pipeline = pipelines.setdefault((data_dir.rstrip("/"), age_variant), Pipeline(spark, data_dir, age_variant=age_variant))
    pipeline.notice_changes()
    return pipeline
