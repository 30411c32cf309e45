"""Files read as a stream into a table, each row once, whatever happens in between."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epiframe.sources.tables import StageStore


class ArrivalTable:
    """The rows of the Parquet files that match ``files`` in ``folder``, appended below ``root`` as the files arrive.

    ``prepare`` converts the stream's rows one by one.  The checkpoint of the query and the commit log of
    the file sink make the append exactly-once: a stopped stream resumes behind the last committed batch.

    A stream knows its files by name and would miss a change under an old name.  So the files' sizes and
    modification times are kept too, and when a file that has arrived is changed or gone, the table begins
    anew in another folder and again holds exactly the rows of the files that there are.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str, files: str, prepare: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folder = folder
        self.files = files
        self.prepare = prepare

    def _run(self) -> str:
        """The folder that the files are appended to, a new one if an earlier file has changed."""
        now = self.spark.read.format("binaryFile").option("pathGlobFilter", self.files).load(self.folder).select(
            "path", "length", "modificationTime")
        store = StageStore(self.spark, self.root, uuid.uuid4().hex)
        last = store.latest("arrived_files")
        if last is not None and last[0].join(now, now.columns, "left_anti").isEmpty():
            run = last[1]
        else:
            run = f"run-{uuid.uuid4().hex}"
        store.store("arrived_files", now, note=run)
        return f"{self.root}/{run}"

    def update(self) -> tuple[DataFrame, str]:
        """Take in all files that have arrived.  Returns the table as committed, and the folder of this run of files."""
        run = self._run()
        schema = self.spark.read.option("pathGlobFilter", self.files).parquet(self.folder).schema
        arriving = self.prepare(self.spark.readStream.schema(schema).option("pathGlobFilter", self.files).parquet(self.folder))
        query = (
            arriving.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{run}/progress")
            .trigger(availableNow=True)
            .start(f"{run}/rows")
        )
        query.awaitTermination()
        return self.spark.read.schema(arriving.schema).parquet(f"{run}/rows"), run


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and name pattern of the files of table ``name``: ``name*.parquet``, or its part files if it is a folder."""
    pattern = f"{name}*.parquet"
    if any(f"{name}.parquet/" in f for f in spark.read.parquet(f"{data_dir}/{pattern}").inputFiles()):
        return f"{data_dir}/{name}.parquet", "*.parquet"
    return data_dir, pattern
