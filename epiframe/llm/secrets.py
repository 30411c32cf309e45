"""Credentials in documents, told apart by how many owners hold the same value.

Candidates are found with regular expressions.  A value that many owners have copied is an example
from a manual or a template; one that a single owner holds and that looks random may be live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.storage import stored

# Kind, its pattern, the group that holds the value, and the fewest characters that the value has.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
KINDS = [kind for kind, *_ in PATTERNS]
LIVE = "live"
# Words that stand where a credential belongs.
PLACEHOLDER = r"(?i)example|sample|changeme|placeholder|dummy|your[_-]|xxxx|123456|abcdef"
LEAST_DISTINCT_CHARACTERS = 8


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """One entry per match: lengths of the text before it and of itself, and the value's length, hash and looks."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.when(F.size(found) > 0, F.split(text, pattern, -1)).otherwise(F.array().cast("array<string>"))

    def entry(match: Column, place: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        random = (F.size(F.array_distinct(F.split(value, ""))) >= LEAST_DISTINCT_CHARACTERS) & ~value.rlike(PLACEHOLDER)
        return F.struct(
            F.lit(kind).alias("kind"), place.alias("place"), F.length(F.get(between, place)).alias("gap"),
            F.length(match).alias("length"), F.length(value).alias("value_length"), (F.length(value) >= least).alias("valid"),
            F.sha2(value, 256).alias("value_hash"), random.alias("random"))

    return F.transform(found, entry)


def owners_of_values(candidates: DataFrame) -> DataFrame:
    """How many repositories and owners hold each value (``value_hash``, ``repository``, ``owner``).

    Repeats are removed before counting, so a value with any number of copies is counted piecewise.
    """
    held = candidates.select("value_hash", "owner", "repository").distinct()
    by_owner = held.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("value_hash").agg(F.sum("repositories").alias("n_repositories"), F.count("*").alias("n_owners"))


def find_secrets(docs: DataFrame, repository: Column, owner: Column, id_col: str = "doc_id", text_col: str = "text",
                 copied_by: int = 3) -> DataFrame:
    """Candidate credentials of every whole text, with the owners of each value.

    ``found`` lists one entry per candidate in order of position: ``kind``, ``start`` and ``end``
    (characters, end exclusive), ``value_start``, ``value_hash``, ``n_repositories``, ``n_owners``
    and ``ownership``: ``copied`` when ``copied_by`` or more owners hold the value, ``live`` when a
    single owner holds it and it looks random, else ``unclear``.  Values themselves are not kept.

    Null repositories and owners count as one more of each.  A null or empty text has no entries,
    and every row of ``docs`` gives one row (``doc_id``, ``found``), repeated rows too.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    scanned = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.concat(*(_matches(text, *p) for p in PATTERNS)).alias("matches")), "secret-candidates")

    before = Window.partitionBy("row", "kind").orderBy("place")
    placed = (scanned.filter("size(matches) > 0").select("row", "owner", "repository", F.inline("matches"))
              .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before)).filter("valid")
              .withColumn("start", F.col("end") - F.col("length")))
    placed = stored(placed, "placed-secrets")
    ownership = (F.when(F.col("n_owners") >= copied_by, "copied")
                 .when((F.col("n_owners") == 1) & F.col("random"), LIVE).otherwise("unclear"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    entry = F.struct("start", rank.alias("rank"), "end", "kind", (F.col("end") - F.col("value_length")).alias("value_start"),
                     "value_hash", "n_repositories", "n_owners", ownership.alias("ownership"))
    found = (placed.join(owners_of_values(placed), "value_hash").groupBy("row")
             .agg(F.array_sort(F.collect_list(entry)).alias("found")))
    return scanned.select("row", "doc_id").join(found, "row", "left").select(
        "doc_id", F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def with_live_values(found: Column) -> Column:
    """The spans of all candidates and, as kind ``live``, those of the values that may be live, in order of position."""
    def span(start: Column, rank: Column, end: Column, kind: Column) -> Column:
        return F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"), kind.alias("kind"))

    base = F.transform(found, lambda x: span(x["start"], x["rank"].cast("long"), x["end"], x["kind"]))
    live = F.transform(F.filter(found, lambda x: x["ownership"] == LIVE),
                       lambda x: span(x["value_start"], F.lit(len(KINDS) + 1).cast("long"), x["end"], F.lit(LIVE)))
    return F.array_sort(F.array_distinct(F.concat(base, live)))
