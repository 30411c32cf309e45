"""The weekly extract as a raw table of nullable strings.

The extract has no fixed column order and may carry extra columns, so the
required columns are found by name.  Every value is kept byte for byte except
that an empty or all-white-space value becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from epiframe.functions.conversion import blank_to_null
from epiframe.schema import RAW_COLUMNS


class MissingColumnsError(ValueError):
    """The extract lacks one or more required columns."""


# Values keep their bytes: a quote is written twice, a backslash means itself, quoted values may hold line
# breaks, and nothing is trimmed or typed.  All files must have the same header, which is checked.
CSV_OPTIONS = {"header": "true", "inferSchema": "false", "multiLine": "true", "quote": '"', "escape": '"', "enforceSchema": "false",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])


def require_columns(df: DataFrame, required: list[str] = RAW_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"extract lacks required columns: {', '.join(missing)}")


def to_raw(df: DataFrame) -> DataFrame:
    """Select the 23 required columns in order, as strings, blanks turned into NULL."""
    require_columns(df)
    return df.select(*[blank_to_null(F.col(c).cast("string")).alias(c) for c in RAW_COLUMNS])


def one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Whether no value in the CSV files at ``path`` holds a line break, so that a file can be read in parts.

    A record that goes on in the next line leaves a quote open, so its first line has an odd number of them.  Files
    with carriage returns count as having line breaks, since these can be part of a value.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return spark.read.text(path, lineSep="\n").where((quotes % 2 == 1) | F.contains(line, F.lit("\r"))).isEmpty()


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read the extract at ``path`` (Parquet, or CSV with a header row) as raw rows.

    ``options`` go to Spark's reader, for instance ``encoding`` or ``sep`` for CSV.  Large CSV files are read by
    many tasks.  Where values hold line breaks, or with options of its own, each file is read by one task.
    """
    if fmt == "csv":
        by_line = {"multiLine": "false", "lineSep": "\n"} if not options and one_record_per_line(spark, path) else {}
        options = {**CSV_OPTIONS, **by_line, **options}
    return to_raw(spark.read.options(**options).format(fmt).load(path))


def file_identity(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of all files at ``paths``; contents are not read."""
    return spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """A small lookup table (name or age-label repairs)."""
    return spark.read.parquet(path)
