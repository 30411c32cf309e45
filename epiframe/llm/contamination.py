"""Benchmark passages in documents, found with one Aho-Corasick automaton over words.

Every word of the benchmark gets a character of its own, so a run of words is a short string, a
document is a string with one character per word, and the automaton scans it once.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.storage import identified_text, map_batches, stored
from epiframe.llm.word_hashes import hashed_words, slices, text_bytes

# Bytes of benchmark text in one automaton; a larger benchmark is searched in several passes.
BLOCK_BYTES = 16_000_000

# Words are runs of ASCII letters and digits and of anything beyond ASCII.
SEPARATORS = np.ones(256, dtype=bool)
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    SEPARATORS[ord(_first):ord(_last) + 1] = False
SEPARATORS[128:] = False


class PassageFinder:
    """The automaton over all ``window``-word passages of the items; a shorter item is one passage."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts = pa.array([text for _, text in items], pa.string())
        hashes, rows, _, _ = hashed_words(*text_bytes(texts), SEPARATORS)
        self.vocabulary = np.unique(hashes)
        passages: dict[str, set[str]] = defaultdict(set)
        for (item, _), begin, end in zip(items, rows[:-1], rows[1:]):
            line = self.as_line(hashes[begin:end])
            for i in range(max(1, len(line) - window + 1) if line else 0):
                passages[line[i:i + window]].add(item)
        self.automaton = ahocorasick.Automaton()
        for passage, found_in in passages.items():
            self.automaton.add_word(passage, (len(passage), frozenset(found_in)))
        self.automaton.make_automaton()

    def as_line(self, words: np.ndarray) -> str:
        """One character per word: its place in the vocabulary, or NUL for a word that no item has."""
        if not len(self.vocabulary):
            return "\0" * len(words)
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        code = np.where(self.vocabulary[place] == words, place + 1, 0)
        code[code >= 0xD800] += 0x800  # characters can't be surrogates
        return code.astype("<u4").tobytes().decode("utf-32-le")

    def search(self, line: str) -> tuple[list[list[int]], set[str]]:
        """Merged ranges [first, end) of hit words, and the items with a passage in ``line``."""
        ranges: list[list[int]] = []
        items: set[str] = set()
        if not len(self.automaton):
            return ranges, items
        for last, (length, found_in) in self.automaton.iter(line):
            first = last - length + 1
            while ranges and ranges[-1][0] >= first:
                ranges.pop()
            if ranges and ranges[-1][1] >= first:
                ranges[-1][1] = last + 1
            else:
                ranges.append([first, last + 1])
            items |= found_in
        return ranges, items


@functools.lru_cache(maxsize=1)
def _finder(items: tuple[tuple[str, str], ...], window: int) -> PassageFinder:
    """One automaton for all tasks of a Python worker."""
    return PassageFinder(list(items), window)


RESULT = ("doc_id long, n_words long, hits array<struct<first_word:long,end_word:long,start:long,end:long>>, "
          "item_ids array<string>")
HITS = pa.list_(pa.struct([(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]))


def _search(items: tuple[tuple[str, str], ...], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(items, window)
        for batch in batches:
            for first, part in slices(batch.column("text")):
                data, offsets = text_bytes(part)
                hashes, rows, starts, ends = hashed_words(data, offsets, SEPARATORS)
                line, hits, found = finder.as_line(hashes), [], []
                for i in range(len(part)):
                    ranges, in_items = finder.search(line[rows[i]:rows[i + 1]])
                    spans = []
                    for a, b in ranges:
                        start, end = starts[rows[i] + a], ends[rows[i] + b - 1]
                        # Bytes that continue a character don't count in its position.
                        before = int(np.count_nonzero(data[offsets[i]:start] & 0xC0 != 0x80))
                        within = int(np.count_nonzero(data[start:end] & 0xC0 != 0x80))
                        spans.append({"first_word": a, "end_word": b, "start": before, "end": before + within})
                    hits.append(spans)
                    found.append(sorted(in_items))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(part)), pa.array(np.diff(rows).astype(np.int64)),
                     pa.array(hits, HITS), pa.array(found, pa.list_(pa.string()))],
                    ["doc_id", "n_words", "hits", "item_ids"])
    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item.

    Case of A-Z and everything between words are ignored.  An item with fewer words is searched as
    a whole; one without words, a null text, and a document without words match nothing.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``hits`` (merged ranges of hit
    words with their character offsets in the text, ends exclusive) and ``item_ids`` (as strings).
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item"),
                             F.coalesce(F.col(item_text_col).cast("string"), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    texts = identified_text(docs, id_col, text_col)
    if blocks == 1:
        return _passages_of(texts, items, window)
    # Each pass finds other items; a document's ranges are merged at the end.
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    passes = [_passages_of(texts.select(F.col("row").alias("doc_id"), "text"), items.filter(block == i), window)
              for i in range(blocks)]
    found = stored(functools.reduce(DataFrame.union, passes), "passages").groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    merged = F.expr("""aggregate(hits, cast(array() as array<struct<first_word:long,end_word:long,start:long,end:long>>),
        (done, x) -> if(size(done) > 0 and done[size(done) - 1].end_word >= x.first_word,
            concat(slice(done, 1, size(done) - 1), array(named_struct(
                'first_word', done[size(done) - 1].first_word, 'end_word', greatest(done[size(done) - 1].end_word, x.end_word),
                'start', done[size(done) - 1].start, 'end', greatest(done[size(done) - 1].end, x.end)))),
            concat(done, array(x))))""")
    return (texts.select("row", F.col("doc_id").alias("id")).join(found.withColumnRenamed("doc_id", "row"), "row")
            .select(F.col("id").alias("doc_id"), "n_words", merged.alias("hits"), "item_ids"))


def _passages_of(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    collected = tuple(sorted((r["item"] or "", r["text"]) for r in items.collect()))
    return map_batches(texts, _search(collected, window), RESULT)
