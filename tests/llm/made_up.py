"""Documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int, vocabulary: int = 3000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    """A documents table with these texts; other columns are null, and two names clash with inner ones."""
    rows = [(first_id + i, t, None, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS row", "1 AS length", "2 AS signature", "3 AS hits")


ODD_TEXTS = [None, "", " ", "\t\n ", "a", "A", "É ß", "a\x1fb \x0b c", "🙂 emoji 🙂 tail", "x" * 50_000, "ab " * 20_000]
