"""Stored tables and published views.

A stored table has two folders.  It is written to the one that isn't in use, and
then a marker names that folder together with a fingerprint of the inputs.  So a
run that stops half-way leaves the table as it was, a repeated run reuses what
is complete, and however often the inputs change, at most two copies exist.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        # With a file open per value, tasks needn't sort their rows first.
        df.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", "8")
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` queryable as ``name`` in SQL for the rest of the session."""
    df.createOrReplaceTempView(name)
    return df


class StageStore:
    """Tables under ``root``, each made from the inputs that ``fingerprint`` stands for.

    A DataFrame that was read from a table stays valid until the table has been replaced twice.
    """

    def __init__(self, spark: SparkSession, root: str, fingerprint: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fingerprint = fingerprint

    def _marker(self, name: str) -> Row | None:
        """Where the table is, what it was made from, and the schema it was written with."""
        try:
            return self.spark.read.schema("copy string, fingerprint string, schema string, note string").json(
                f"{self.root}/complete/{name}").first()
        except AnalysisException:
            return None

    def _read(self, name: str, marker: Row) -> DataFrame:
        """The table as it was written: an empty one has its columns, and partition columns keep their types."""
        schema = StructType.fromJson(json.loads(marker["schema"]))
        return self.spark.read.schema(schema).parquet(f"{self.root}/tables/{name}/{marker['copy']}").select(*schema.names)

    def is_complete(self, name: str) -> bool:
        marker = self._marker(name)
        return marker is not None and marker["fingerprint"] == self.fingerprint

    def store(self, name: str, df: DataFrame | Callable[[], DataFrame], partition_by: list[str] | None = None,
              note: str | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` unless it is complete, and read it back.

        ``df`` may be a function building the DataFrame, so that work done while building it (such as a
        checkpoint) is skipped when the table is complete.  ``note`` is kept with the table.
        """
        marker = self._marker(name)
        if marker is None or marker["fingerprint"] != self.fingerprint:
            if callable(df):
                df = df()
            copy = "b" if marker is not None and marker["copy"] == "a" else "a"
            write_table(df, f"{self.root}/tables/{name}/{copy}", partition_by)
            marker = Row(copy=copy, fingerprint=self.fingerprint, schema=df.schema.json(), note=note)
            self.spark.createDataFrame([marker], "copy string, fingerprint string, schema string, note string").coalesce(1).write.mode(
                "overwrite").json(f"{self.root}/complete/{name}")
        return self._read(name, marker)

    def load(self, name: str) -> DataFrame:
        marker = self._marker(name)
        if marker is None or marker["fingerprint"] != self.fingerprint:
            raise FileNotFoundError(f"table '{name}' is not complete under {self.root}")
        return self._read(name, marker)

    def latest(self, name: str) -> tuple[DataFrame, str | None] | None:
        """The table as last completed, from whatever inputs, and its note."""
        marker = self._marker(name)
        return None if marker is None else (self._read(name, marker), marker["note"])

    def folder(self, name: str) -> str:
        """A folder of this pipeline's own for outputs written outside the stored tables."""
        return f"{self.root}/{name}"
