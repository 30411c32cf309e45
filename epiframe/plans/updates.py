"""The published analyses brought up to date with new deliveries."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.plans.pipeline import Pipeline, pipeline_for, run_concurrently
from epiframe.session import work_dir
from epiframe.sources.tables import StageStore
from epiframe.streaming.merging import SubmissionMerge


@dataclass
class UpdatedPipeline(Pipeline):
    """The pipeline over the cleaned rows as the deliveries left them, with tables of its own."""

    def notice_changes(self) -> None:
        self._merged, fingerprint = SubmissionMerge(pipeline_for(self.spark, self.data_dir)).update()
        self._dims = self._star = None
        self._store = StageStore(self.spark, self.root or work_dir(self.spark, self.data_dir, "updated-star"),
                                 hashlib.sha256(fingerprint.encode()).hexdigest())

    def clean_snapshot(self) -> DataFrame:
        if self._store is None:
            self.notice_changes()
        return self._merged


def row_digest(columns: list[str]) -> list[Column]:
    """96 bits that tell rows apart.  Hashes pass over NULLs, so where these are is hashed too."""
    values = [*(F.col(c) for c in columns), F.array(*(F.col(c).isNull() for c in columns))]
    return [F.xxhash64(*values).alias("_digest"), F.hash(*values).alias("_digest_2")]


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row that compares two tables as multisets: ``rows_before``, ``rows_after``, ``rows_removed``, ``rows_added``.

    Only digests of the rows are moved, as the row audit is several times as long as the extract.
    """
    both = before.withColumn("_change", F.lit(-1)).union(after.withColumn("_change", F.lit(1)))
    copies = both.select(*row_digest(before.columns), "_change").groupBy("_digest", "_digest_2").agg(
        F.count_if(F.col("_change") < 0).alias("_before"), F.count_if(F.col("_change") > 0).alias("_after"))
    more = F.col("_after") - F.col("_before")
    sums = {"rows_before": F.col("_before"), "rows_after": F.col("_after"), "rows_removed": F.greatest(-more, F.lit(0)),
            "rows_added": F.greatest(more, F.lit(0))}
    return copies.agg(*(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name) for name, value in sums.items()))


def analysis_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every analysis with the deliveries taken in, and report how many of its rows that changed."""
    pipeline = pipeline_for(spark, data_dir)
    pipeline.publish_analyses()
    before = {name: spark.table(name) for name in pipeline.analyses()}
    UpdatedPipeline(spark, data_dir).publish_analyses()
    counts = run_concurrently({name: (lambda name=name: tuple(changed_rows(before[name], spark.table(name)).first())) for name in before})
    return spark.createDataFrame([(name, *found) for name, found in counts.items()],
                                 "analysis string, rows_before long, rows_after long, rows_removed long, rows_added long")
