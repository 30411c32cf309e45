"""Intermediate tables and input shapes shared by the corpus operators."""

from __future__ import annotations

import ctypes
import functools
import pathlib
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import epiframe
from epiframe.session import shared_dir


# Each writing task holds one row group in memory.
ROW_GROUP_BYTES = 32 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    The table replaces the lineage before it, so a lost executor costs a reread instead of a
    recomputation, and the planner sees its real size.  Every call writes a folder of its own.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.options(**{"compression": "zstd", "parquet.block.size": ROW_GROUP_BYTES}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def identified_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns an operator reads, as ``doc_id`` and ``text``; all other columns are left out."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def id_repeats(docs: DataFrame) -> bool:
    """Whether several rows share a ``doc_id``; no other column is read."""
    return not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()


@functools.cache
def _ship_library(application: str) -> None:
    """Send this package to the Python workers, which may run on machines that don't have it installed."""
    package = pathlib.Path(epiframe.__file__).parent
    archive = pathlib.Path(tempfile.mkdtemp()) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in package.rglob("*.py"):
            out.write(source, source.relative_to(package.parent))
    SparkContext.getOrCreate().addPyFile(str(archive))


def _release_memory() -> None:
    """Give back what a task has freed: Python workers stay for later tasks, and the allocators keep it otherwise."""
    pa.default_memory_pool().release_unused()
    library = ctypes.CDLL(None)
    if hasattr(library, "malloc_trim"):
        library.malloc_trim(0)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``DataFrame.mapInArrow`` with this package importable in the workers, which keep no memory between tasks."""
    _ship_library(df.sparkSession.sparkContext.applicationId)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _release_memory()

    return df.mapInArrow(run, schema)
