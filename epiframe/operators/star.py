"""The star schema: four dimensions with surrogate keys and one fact table.

Dimensions are distinct attribute tuples of the cleaned rows.  Each is looked
up by a single natural key, so a key that carries several tuples (one country
code under two names, one repaired age label under two codes) matches several
dimension rows and loads its fact rows several times; ``natural_key_ambiguity``
lists such keys and ``fact_load(..., strict=True)`` refuses to load them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.conversion import lenient_int, strict_date, strict_int
from epiframe.schema import FACT_COLUMNS, MEASURES, NATURAL_KEYS, WIDE_COLUMNS
from epiframe.session import BROADCAST_MAX_ROWS, key_side, lookup_side


class AmbiguousNaturalKeyError(ValueError):
    """A natural key matches more than one dimension row."""


def number_rows(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Prefix ``df`` with ``key``: distinct integers 1..n following the sort order of ``order``.

    The rows are range-partitioned and sorted, then checkpointed so that the
    partitioning is fixed.  Each row's key is its position inside its partition
    plus the sizes of all earlier partitions, so no step gathers the rows into
    one task; only the per-partition sizes (one row per partition) are summed
    in order.
    """
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).checkpoint()
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    position = F.col("_mid") - F.col("_part").cast("long") * F.lit(1 << 33)
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + position + 1).cast("int").alias(key), *df.columns
    )


def dim_country(clean: DataFrame) -> DataFrame:
    cols = ["COUNTRY_CODE", "COUNTRY_NAME", "WHO_REGION"]
    tuples = clean.where(F.col("COUNTRY_CODE").isNotNull()).select(*cols).distinct()
    return number_rows(tuples, "country_key", cols)


def typed_week(df: DataFrame) -> DataFrame:
    """Week attributes with strict casts: a value that does not convert stops the job."""
    return df.withColumns(
        {
            "ISO_START_DATE": strict_date(F.col("ISO_START_DATE"), "ISO_START_DATE"),
            "ISO_YEAR": strict_int(F.col("ISO_YEAR"), "ISO_YEAR"),
            "ISO_WEEK": strict_int(F.col("ISO_WEEK"), "ISO_WEEK"),
        }
    )


def dim_date(clean: DataFrame) -> DataFrame:
    cols = ["ISO_START_DATE", "ISO_YEAR", "ISO_WEEK"]
    rows = clean.where(F.col("ISO_START_DATE").isNotNull()).select(*cols).distinct()
    # Few spellings are left to convert; two of them can be one week.
    return number_rows(typed_week(rows).distinct(), "date_key", cols)


def dim_age(clean: DataFrame) -> DataFrame:
    cols = ["AGEGROUP", "AGEGROUP_NUM"]
    rows = clean.where(F.col("AGEGROUP").isNotNull()).select(*cols).distinct().select(
        "AGEGROUP", strict_int(F.col("AGEGROUP_NUM"), "AGEGROUP_NUM").alias("AGEGROUP_NUM")
    )
    return number_rows(rows.distinct(), "age_key", cols)


def dim_sex(clean: DataFrame) -> DataFrame:
    rows = clean.where(F.col("SEX").isNotNull()).select("SEX").distinct()
    return number_rows(rows, "sex_key", ["SEX"])


@dataclass(frozen=True)
class Dimensions:
    country: DataFrame
    date: DataFrame
    age: DataFrame
    sex: DataFrame
    # Row counts, when known (stored dimensions are counted once); used to size broadcasts.
    sizes: dict[str, int] | None = None

    def lookup(self, name: str, table: DataFrame) -> DataFrame:
        """``table`` (this dimension or a projection of it) marked for broadcast when proven small, else hashed, so no fact row is sorted."""
        if self.sizes is not None and name in self.sizes:
            return F.broadcast(table) if self.sizes[name] <= BROADCAST_MAX_ROWS else table.hint("shuffle_hash")
        return key_side(table)

    def lookups(self) -> list[tuple[str, DataFrame, str, str]]:
        """(dimension name, table, natural-key column, surrogate-key column) for each dimension."""
        return [
            ("country", self.country, "COUNTRY_CODE", "country_key"),
            ("date", self.date, "ISO_START_DATE", "date_key"),
            ("age", self.age, "AGEGROUP", "age_key"),
            ("sex", self.sex, "SEX", "sex_key"),
        ]


def build_dimensions(clean: DataFrame) -> Dimensions:
    return Dimensions(dim_country(clean), dim_date(clean), dim_age(clean), dim_sex(clean))


def _keyed_rows(clean: DataFrame) -> DataFrame:
    """Cleaned rows with all four natural keys, the date typed for the lookup."""
    present = clean.where(F.col("COUNTRY_CODE").isNotNull() & F.col("ISO_START_DATE").isNotNull()
                          & F.col("AGEGROUP").isNotNull() & F.col("SEX").isNotNull())
    return present.withColumn("ISO_START_DATE", strict_date(F.col("ISO_START_DATE"), "ISO_START_DATE"))


def natural_key_ambiguity(clean: DataFrame, dims: Dimensions) -> DataFrame:
    """Natural-key values that match two or more rows of their dimension.

    The ambiguous values are few and are found on the small dimensions; the
    cleaned rows are then scanned once, keeping only rows that carry one.
    """
    ambiguous = None
    for name, table, natural, _ in dims.lookups():
        found = (
            table.groupBy(natural)
            .agg(F.count("*").alias("dim_rows"))
            .where(F.col("dim_rows") > 1)
            .select(F.lit(name).alias("dimension"), F.col(natural).cast("string").alias("natural_key"), "dim_rows")
        )
        ambiguous = found if ambiguous is None else ambiguous.unionByName(found)
    dates = F.try_to_date(F.col("ISO_START_DATE"), "yyyy-MM-dd").cast("string")
    carried = clean.select(
        F.explode(
            F.array(
                F.struct(F.lit("country").alias("dimension"), F.col("COUNTRY_CODE").alias("natural_key")),
                F.struct(F.lit("date").alias("dimension"), dates.alias("natural_key")),
                F.struct(F.lit("age").alias("dimension"), F.col("AGEGROUP").alias("natural_key")),
                F.struct(F.lit("sex").alias("dimension"), F.col("SEX").alias("natural_key")),
            )
        ).alias("k")
    ).select("k.dimension", "k.natural_key")
    counts = (
        carried.join(lookup_side(ambiguous.select("dimension", "natural_key")), ["dimension", "natural_key"])
        .groupBy("dimension", "natural_key")
        .agg(F.count("*").alias("cleaned_rows"))
    )
    return ambiguous.join(counts, ["dimension", "natural_key"], "left").select(
        "dimension", "natural_key", "dim_rows", F.coalesce("cleaned_rows", F.lit(0)).alias("cleaned_rows")
    )


def fact_load(clean: DataFrame, dims: Dimensions, strict: bool = False) -> DataFrame:
    """Fact rows: four surrogate keys looked up by natural key, 14 measures cast leniently.

    Rows with a NULL natural key are dropped.  An ambiguous key loads the row
    once per matching dimension row unless ``strict`` is set, in which case
    any ambiguity raises :class:`AmbiguousNaturalKeyError` before anything is
    loaded.  Dimensions are broadcast (their size is checked), so the cleaned
    rows are never shuffled.
    """
    if strict:
        first = natural_key_ambiguity(clean, dims).orderBy("dimension", "natural_key").limit(1).collect()
        if first:
            r = first[0]
            raise AmbiguousNaturalKeyError(
                f"{r['dimension']} key '{r['natural_key']}' matches {r['dim_rows']} dimension rows"
            )
    rows = _keyed_rows(clean).select(*NATURAL_KEYS, *[lenient_int(F.col(m)).alias(m) for m in MEASURES])
    for name, table, natural, surrogate in dims.lookups():
        rows = rows.join(dims.lookup(name, table.select(natural, surrogate)), natural, "inner")
    return rows.select(F.monotonically_increasing_id().alias("case_key"), *FACT_COLUMNS[1:])


def analysis_base(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """The wide rows: each fact row with its dimension attributes, keys dropped."""
    wide = fact
    for name, table, _, surrogate in dims.lookups():
        wide = wide.join(dims.lookup(name, table), surrogate, "inner")
    return wide.select(*WIDE_COLUMNS)


def check_row_counts(fact: DataFrame, raw: DataFrame) -> DataFrame:
    """Loaded fact rows beside raw rows, in one aggregate over both tables."""
    both = fact.select(F.lit(True).alias("_fact")).unionByName(raw.select(F.lit(False).alias("_fact")))
    return both.agg(
        F.count_if(F.col("_fact")).alias("fact_rows"),
        F.count_if(~F.col("_fact")).alias("raw_rows"),
    )


def check_orphan_keys(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Fact rows whose foreign key (NULL included) finds no row in its dimension.

    One scan of the fact: each dimension's key set is left-joined (broadcast)
    and the misses counted per dimension.
    """
    probe = fact.select("country_key", "date_key", "age_key", "sex_key")
    counts = []
    for name, table, _, surrogate in dims.lookups():
        hit = f"_hit_{name}"
        keys = table.select(surrogate).distinct().withColumn(hit, F.lit(True))
        probe = probe.join(dims.lookup(name, keys), surrogate, "left")
        counts.append(F.count_if(F.col(hit).isNull()).alias(name))
    totals = probe.agg(*counts)
    return totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(n).alias("orphan_rows")) for n in
                      ["country", "date", "age", "sex"]])
        ).alias("o")
    ).select("o.dimension", "o.orphan_rows")
