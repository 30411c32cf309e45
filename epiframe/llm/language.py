"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.storage import identified_text, map_batches
from epiframe.llm.word_hashes import slices

UNDETERMINED = "und"
FEATURES = 1 << 16
SMOOTHING = 0.5
# One row of the model takes FEATURES floats, so this many languages take 256 MB.
MOST_LANGUAGES = 1000
SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their log priors, the log probability of every feature in each (features x languages), and its usual mean."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray
    usual: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """For each code point of the basic plane, itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(1 << 16)], dtype=np.uint32)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 1-, 2- and 3-grams (3 x n) of the lower-cased letters of ``texts``, and the n texts' first positions.

    Anything but letters counts as a space, and n-grams that begin with two spaces are left out.
    """
    padded = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    above = np.flatnonzero(points >= 1 << 16)
    kinds, which = np.unique(points[above], return_inverse=True)
    points = _letters()[np.minimum(points, 0xFFFF)]
    points[above] = np.array([c if chr(c).isalpha() else 32 for c in kinds.tolist()], dtype=np.uint32)[which]
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in padded])
    at = np.flatnonzero((points[:-1] != 32) | (points[1:] != 32))
    points = np.append(points, np.uint32(32)).astype(np.uint64)
    one, two, three = points[at], points[at + 1], points[at + 2]
    grams = np.stack([one, one + (two << np.uint64(21)), one + (two << np.uint64(21)) + (three << np.uint64(42))])
    grams *= np.uint64(0x9E3779B97F4A7C15)
    return (grams >> np.uint64(48)).astype(np.int64), np.searchsorted(rows[at], np.arange(len(texts)))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for first, part in slices(batch.column("text"), SLICE_BYTES):
            by_language: dict[str, list[str]] = {}
            for language, text in zip(languages[first:], part.to_pylist()):
                by_language.setdefault(language, []).append(text)
            for language, texts in by_language.items():
                found = np.bincount(ngrams(texts)[0].ravel(), minlength=FEATURES)
                counts[language] = counts.get(language, 0) + found
    for language, found in counts.items():
        features = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(features)), pa.array(features), pa.array(found[features])],
            ["lang", "feature", "n"])


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                         max_rows: int = 5_000_000) -> LanguageModel:
    """Fit the classifier on the rows of ``labelled`` that have a text and a language.

    Beyond ``max_rows`` rows it learns from an even share of them, chosen by a hash of the id.
    """
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                           F.col(lang_col).cast("string").alias("lang")).dropna(subset=["text", "lang"])
    sizes = rows.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages: the labels don't look like languages")
    total = sum(r["count"] for r in sizes)
    if total > max_rows:
        rows = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    counted = (map_batches(rows.select("text", "lang"), _count_features, "lang string, feature long, n long")
               .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(r["lang"] for r in sizes)
    counts = np.full((FEATURES, len(languages)), SMOOTHING)
    column = {language: i for i, language in enumerate(languages)}
    counts[counted["feature"].to_numpy(dtype=np.int64), counted["lang"].map(column).to_numpy(dtype=np.int64)] += counted["n"]
    shares = {r["lang"]: r["count"] / total for r in sizes}
    weights, seen = np.log(counts / counts.sum(axis=0)), counts - SMOOTHING
    return LanguageModel(languages, np.log([shares[x] for x in languages]), weights.astype(np.float32),
                         (seen * weights).sum(axis=0) / np.maximum(seen.sum(axis=0), 1))


def classify(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The most probable language of each text, its probability, and how familiar its n-grams are in it."""
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
    grams, begins = ngrams(texts)
    summed = np.zeros((len(texts), len(model.languages)))
    counts = np.diff(np.append(begins, grams.shape[1]))
    full = counts > 0
    if full.any():
        weights = model.weights[grams[0]]
        weights += model.weights[grams[1]]
        weights += model.weights[grams[2]]
        summed[full] = np.add.reduceat(weights, begins[full], axis=0, dtype=np.float64)
    logs = summed + model.priors
    best = logs.argmax(axis=1)
    odds = np.exp(logs - logs.max(axis=1, keepdims=True))
    picked = [model.languages[i] if has else UNDETERMINED for i, has in zip(best, full)]
    mean = summed[np.arange(len(texts)), best] / np.maximum(counts * len(grams), 1)
    familiarity = np.divide(model.usual[best], mean, out=np.zeros(len(texts)), where=full)
    return picked, np.where(full, 1 / odds.sum(axis=1), 0.0), familiarity


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred``, ``score`` (its probability, 0 to 1), ``familiarity``.

    The probability compares the learned languages only, so it is high for any longer text.  Familiarity tells texts
    in other languages: it is about 1 when n-grams are as common as usual in the language, and falls as they get rarer.

    A null text or one without letters gives ``und`` with 0 for both; of equally probable
    languages the first by name is taken.  Every row of ``docs`` gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text"), SLICE_BYTES):
                languages, scores, familiarity = classify(shared.value, [t or "" for t in part.to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(part)), pa.array(languages, pa.string()), pa.array(scores), pa.array(familiarity)],
                    ["doc_id", "lang_pred", "score", "familiarity"])

    return map_batches(identified_text(docs, id_col, text_col), run, "doc_id long, lang_pred string, score double, familiarity double")
