"""Prepare a training corpus: from raw documents to token ids, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.contamination import benchmark_passages
from epiframe.llm.exact_duplicates import exact_duplicates
from epiframe.llm.language import UNDETERMINED, identify_language, train_language_model
from epiframe.llm.queries import contaminated, sentencepiece_model, table
from epiframe.llm.sentencepiece_codec import encode_texts
from epiframe.llm.set_join import similarity_components
from epiframe.llm.storage import id_repeats, stored
from epiframe.session import lookup_side

# Least probability of the language that a document is kept with, and how familiar its n-grams must be there.  In
# the languages learned, even short texts reach 0.68; other languages and random letters stay near 0.65 or below.
SURE_LANGUAGE, FAMILIAR = 0.5, 0.65


def without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` without the ids of ``rejected``."""
    return docs.join(lookup_side(stored(rejected.select("doc_id"), name)), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language: null texts, texts without letters, uncertain ones, and those in languages never learned.

    Later stages refer to documents by id, so rows without one are dropped too, and of rows that share an id one stays.
    """
    docs = docs.filter("doc_id is not null")
    if id_repeats(docs):
        docs = docs.dropDuplicates(["doc_id"])
    found = identify_language(docs, train_language_model(docs))
    unsure = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < SURE_LANGUAGE) | (F.col("familiarity") < FAMILIAR)
    return without(docs, found.filter(unsure), "unknown-languages")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of all documents with equal texts."""
    return without(docs, exact_duplicates(docs).filter("not kept"), "exact-copies")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group linked by at least 80 per cent equal 5-word shingles."""
    groups = similarity_components(docs, size=5, percent=80)
    return without(docs, groups.filter("doc_id <> component_id"), "near-copies")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return without(docs, found.filter(contaminated()), "contaminated")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return encode_texts(docs, sentencepiece_model())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_duplicates),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each is stored before the next one reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
