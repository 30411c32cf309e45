"""The cleaned table kept current: dated deliveries arrive as a stream and replace what they revise."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators.submissions import cleaned_deliveries, latest_versions, with_latest_versions
from epiframe.plans.pipeline import Pipeline, pipeline_for
from epiframe.session import work_dir
from epiframe.sources.tables import StageStore
from epiframe.streaming.arrivals import ArrivalTable, table_files


class SubmissionMerge:
    """The cleaned rows of ``pipeline`` with the deliveries that have arrived as ``weekly_submissions*.parquet``.

    Deliveries are appended to a table as they arrive.  Beside it stands the latest version of each natural
    key, which each run updates from the new deliveries alone.  The latest version doesn't depend on the order or
    the number of times in which versions are seen, so a run that stops anywhere can simply be repeated.
    """

    def __init__(self, pipeline: Pipeline, root: str | None = None):
        self.pipeline = pipeline
        self.root = root or work_dir(pipeline.spark, pipeline.data_dir, "merge")

    def update(self) -> tuple[DataFrame, str]:
        """Take in new deliveries.  Returns the merged table, stored, and a fingerprint of what it was made from."""
        spark, p = self.pipeline.spark, self.pipeline
        names, ages = p.name_fixes(), p.age_fixes()
        arrived, run = ArrivalTable(
            spark, self.root, *table_files(spark, p.data_dir.rstrip("/"), "weekly_submissions"),
            prepare=lambda log: cleaned_deliveries(log, names, ages)).update()
        files = sorted(arrived.inputFiles())
        seen = hashlib.sha256(json.dumps(files).encode()).hexdigest()
        versions = StageStore(spark, run, seen)

        def latest() -> DataFrame:
            before = versions.latest("latest_versions")
            if before is None:
                return latest_versions(arrived)
            new = sorted(set(files) - set(json.loads(before[1])))
            return latest_versions(before[0].unionByName(spark.read.schema(arrived.schema).parquet(*new)))

        delivered = versions.store("latest_versions", latest, note=json.dumps(files))
        fingerprint = f"{p.store.fingerprint}-{seen}"
        merged = StageStore(spark, self.root, fingerprint).store(
            "merged", lambda: with_latest_versions(p.clean_snapshot(), delivered))
        return merged, fingerprint


def submission_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows, with those that later deliveries revised replaced and new ones added."""
    return SubmissionMerge(pipeline_for(spark, data_dir)).update()[0]
