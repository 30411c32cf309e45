"""Session-level helpers: where jobs keep intermediate tables, and guarded broadcasts."""

from __future__ import annotations

import functools
import hashlib
import pathlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is ever broadcast to every task.  The widest
# lookup (country code, name, region) stays within a few tens of megabytes at this
# bound; every dimension of the star is far below it (countries, weeks, age labels,
# sexes), and beyond it joins fall back to shuffle joins.
BROADCAST_MAX_ROWS = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables are written under it so that every executor (and a
    restarted job) sees them.  The setting must be present: a machine-local
    fallback would break on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            # The context appends a random child folder; the parent is the shared one.
            path = sc_dir.rsplit("/", 1)[0]
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


@functools.cache
def code_version() -> str:
    """Digest of the source of the surveillance jobs, so stored tables never outlive the code that made them."""
    h = hashlib.sha1()
    package = pathlib.Path(__file__).parent
    for folder in (".", "functions", "operators", "plans", "sources"):
        for path in sorted((package / folder).glob("*.py")):
            h.update(path.relative_to(package).as_posix().encode())
            h.update(path.read_bytes())
    return h.hexdigest()[:12]


def work_dir(spark: SparkSession, data_dir: str, purpose: str = "star") -> str:
    """A stable folder for the intermediate tables derived from ``data_dir``.

    The same input always maps to the same folder, so a restarted job finds the tables that an
    earlier attempt completed, and changed inputs replace them.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/epiframe/{purpose}-{digest}"


def bounded_rows(df: DataFrame, max_rows: int) -> int | None:
    """Row count of ``df`` if it is at most ``max_rows``, else None.

    Only ``max_rows + 1`` rows are ever counted, so the check is cheap even when
    the table turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def lookup_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its size is proven small, else left to the planner.

    Beyond the bound the join falls back to a shuffle join (sort-merge, with AQE
    free to re-plan it), so correctness never depends on the broadcast.
    """
    return F.broadcast(df) if bounded_rows(df, max_rows) is not None else df


def key_side(keys: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Like :func:`lookup_side`, for narrow keys that whole rows are looked up in.

    Beyond the bound each task of the shuffle join holds its share of the keys, so the rows needn't be sorted.
    """
    return F.broadcast(keys) if bounded_rows(keys, max_rows) is not None else keys.hint("shuffle_hash")
