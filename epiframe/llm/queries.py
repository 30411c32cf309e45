"""The corpus operators with production settings, each over the whole tables of a data folder."""

from __future__ import annotations

import os
import pathlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm import language
from epiframe.llm.contamination import benchmark_passages
from epiframe.llm.exact_duplicates import exact_duplicates
from epiframe.llm.licences import find_licences, known_licences
from epiframe.llm.periodic_runs import periodic_runs
from epiframe.llm.personal_data import FORMATS, find_personal_data
from epiframe.llm.repeated_passages import repeated_passages
from epiframe.llm.secrets import KINDS, LIVE, find_secrets, joined_spans, with_live_values
from epiframe.llm.sentencepiece_codec import encode_texts, encode_to_bytes, token_format
from epiframe.llm.set_join import similarity_components
from epiframe.llm.storage import stored
from epiframe.llm.training_shards import write_shards
from epiframe.llm.whitening import whiten
from epiframe.session import shared_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sentencepiece_model() -> bytes:
    """The model file in the folder that TOKENIZER_DIR names; the driver reads it and tasks get its bytes."""
    return pathlib.Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def sha256_of_list(items) -> F.Column:
    """Lower-case hex SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.array_join(items, ","), 256)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to the text."""
    return encode_texts(table(spark, data_dir, "documents"), sentencepiece_model())


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the document that stands for its exact copies, and a digest of its text."""
    return exact_duplicates(table(spark, data_dir, "documents"), digests=True)


def held_out(doc_id: F.Column) -> F.Column:
    """A third of the ids, which the classifier never learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by a classifier that learns from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~held_out(F.col("doc_id"))))
    return language.identify_language(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 90 per cent equal 3-word shingles."""
    return similarity_components(table(spark, data_dir, "documents"), size=3, percent=90)


def hit_words() -> F.Column:
    """How many words the ranges in ``hits`` hold."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end_word"] - x["first_word"])


def contaminated() -> F.Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat 13-word passages of the benchmark, and of how many items."""
    found = benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=13)
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        sha256_of_list(F.col("item_ids")).alias("items_sha256"),
        contaminated().alias("contaminated"),
        F.transform("hits", lambda x: F.struct(x["start"], x["end"])).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its candidate credentials and how many of them may be live.

    The source stands for the repository, and the part before a slash for its owner.
    """
    docs = table(spark, data_dir, "documents")
    found = find_secrets(docs, repository=F.col("source"), owner=F.substring_index("source", "/", 1))

    def count(field: str, value: str) -> F.Column:
        return F.size(F.filter("found", lambda x: x[field] == value)).cast("long")

    return found.select(
        "doc_id", *(count("kind", kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined_spans(F.col("found")), 256).alias("base_sha256"),
        joined_spans(with_live_values(F.col("found"))).alias("spans"),
        count("ownership", LIVE).alias("n_live"), count("ownership", "copied").alias("n_copied"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the known licences that it is and those that a line of it names."""
    return find_licences(table(spark, data_dir, "documents"), known_licences(spark))


def documents_with_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand, nearly alike, in more than one document."""
    return repeated_passages(table(spark, data_dir, "documents"))


def shuffled_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents in training order, and tell where each sequence is."""
    model = sentencepiece_model()
    form = token_format(model)
    tokens = stored(encode_to_bytes(table(spark, data_dir, "documents"), model), "token-bytes")
    return write_shards(tokens, f"{shared_dir(spark)}/corpus/shards-{uuid.uuid4().hex}", padding=form.pack([form.padding]))


def documents_without_runs(docs: DataFrame) -> DataFrame:
    """Per document, its periodic runs, the longest of them, and digests of all runs and of the text without their repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("minus_start"), (-r["period"]).alias("minus_period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.minus_start")).alias("start"), "longest.length",
        (-F.col("longest.minus_period")).alias("period"),
        F.expr("1000 * longest.length div -longest.minus_period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four axes of greatest variance among the distinct ones."""
    return whiten(table(spark, data_dir, "embeddings"), components=4).withColumnRenamed("id", "vec_id")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the personal data of each fixed format, and all spans with those that the classifier adds."""
    found = find_personal_data(table(spark, data_dir, "documents"))
    base = F.filter("found", lambda s: s["base"])
    return found.select(
        "doc_id", *(F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in FORMATS),
        F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("found")).alias("spans"))
