"""Runs of words that repeat with a fixed period, found with minimizers at several scales.

A run of period q is a stretch in which words q apart are equal.  Within a run, whatever is chosen
from the words alone is chosen again q words later.  So at each scale the least hashes of word
sequences are picked as minimizers, two neighbouring equal ones give a distance, and the stretch
around them is extended for as long as words at that distance are equal.  Scales double, and
each finds the periods between half its width and its width.  Periods too short for that are
found by comparing all words with those a few places on.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from epiframe.llm.storage import identified_text, map_batches
from epiframe.llm.word_hashes import U64, mix, slices

# Periods found by direct comparison; a power of two.
DIRECT_PERIODS = 8
# A run repeats at least this often, and has at least this many words.
REPEATS, LEAST_WORDS = 4, 6


def stretches(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each stretch of consecutive numbers in sorted ``places``."""
    breaks = np.flatnonzero(np.diff(places) > 1)
    return places[np.concatenate([[0], breaks + 1])], places[np.append(breaks, len(places) - 1)]


def has_shorter_period(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a stretch of two periods or more that starts at ``start`` also repeats with a shorter period."""
    once = words[start:start + period]
    shorter = (period // p for p in range(2, period + 1) if period % p == 0)
    return any(np.array_equal(once, words[start + d:start + d + period]) for d in shorter)


def short_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, DIRECT_PERIODS + 1):
        equal = np.flatnonzero(words[:-period] == words[period:])
        if len(equal):
            firsts, lasts = stretches(equal)
            long = lasts + 1 + period - firsts >= max(LEAST_WORDS, REPEATS * period)
            yield from ((a, b + 1 + period, period) for a, b in zip(firsts[long].tolist(), lasts[long].tolist()))


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbouring values; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the least hash of some ``width`` neighbouring ones, all of them where several are equal."""
    outside = np.zeros(width - 1, dtype=U64)
    least = np.concatenate([outside, sliding(hashes, width, np.minimum), outside])
    return np.flatnonzero(sliding(least, width, np.maximum) == hashes)


def equal_distance(words: np.ndarray, place: int, period: int, step: int) -> int:
    """How far from ``place`` on, in steps of 1 or -1, words equal those ``period`` places further."""
    done, size = 0, 64
    while True:
        if step > 0:
            own = words[place + done:place + done + size]
            other = words[place + done + period:place + done + period + size]
            equal = own[:len(other)] == other
        else:
            begin, end = max(0, place - done - size + 1), max(0, place - done + 1)
            equal = (words[begin:end] == words[begin + period:end + period])[::-1]
        if not equal.all():
            return done + int(equal.argmin())
        done += len(equal)
        if len(equal) < size:
            return done
        size *= 2


def long_periods(words: np.ndarray, hashes: np.ndarray, width: int) -> set[tuple[int, int, int]]:
    """Stretches whose period is above half of ``width``, up to ``width``; ``hashes`` are those of ``width`` words each."""
    places = minimizers(hashes, width // 2)
    places = places[np.argsort(hashes[places], kind="stable")]
    distance = np.diff(places)
    pairs = np.flatnonzero((hashes[places[1:]] == hashes[places[:-1]]) & (distance > width // 2) & (distance <= width))
    places, distance = places[pairs], distance[pairs]
    order = np.lexsort([places, distance])
    found: set[tuple[int, int, int]] = set()
    period, end = 0, 0
    for place, apart in zip(places[order].tolist(), distance[order].tolist()):
        if apart == period and place < end:
            continue
        start = place + 1 - equal_distance(words, place, apart, -1)
        period, end = apart, place + equal_distance(words, place, apart, 1)
        if end + period - start >= REPEATS * period:
            found.add((start, end + period, period))
    return found


def find_runs(words: np.ndarray, begins: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as (start, end, period), sorted by start and period.

    ``words`` holds numbers that stand for words, text after text; text i starts at ``begins[i]``
    and ends with a number that occurs nowhere else, so no run crosses its border.
    """
    if not len(words):
        return []
    found = [run for run in short_periods(words) if not has_shorter_period(words, run[0], run[2])]
    sizes = np.diff(np.append(begins, len(words)))
    hashes, width = mix(words.astype(U64), seed=30), 1
    while True:
        further = np.concatenate([hashes[width:], np.zeros(min(width, len(hashes)), dtype=U64)])
        hashes, width = mix(hashes * U64(0xD6E8FEB86659FD93) + further, seed=31), 2 * width
        if width <= DIRECT_PERIODS:
            continue
        # Texts too short for this scale are left out.  A hash that reaches beyond a text covers its last number.
        long = sizes > REPEATS * (width // 2 + 1)
        if not long.any():
            return sorted(found)
        if not long.all():
            kept = np.repeat(long, sizes)
            words, hashes = words[kept], hashes[kept]
            begins, sizes = begins[long], sizes[long]
        now = np.cumsum(sizes) - sizes
        for start, end, period in long_periods(words, hashes, width):
            if not has_shorter_period(words, start, period):
                text = np.searchsorted(now, start, side="right") - 1
                moved = int(begins[text] - now[text])
                found.append((start + moved, end + moved, period))


def _collapsed(column: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Number of words, runs, and text without repeats of each row."""
    lists = pc.ascii_split_whitespace(column.cast(pa.string()).fill_null(""))
    flat, offsets = lists.flatten(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    filled = np.concatenate([[0], np.cumsum(pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0)])
    flat, offsets = flat.filter(pc.not_equal(flat, "")), filled[offsets]
    counts = np.diff(offsets)
    ids = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
    ids = np.insert(ids, offsets[1:], -1 - np.arange(len(counts)))
    begins = offsets[:-1] + np.arange(len(counts))
    runs = np.array(find_runs(ids, begins), dtype=np.int64).reshape(-1, 3)
    row = np.searchsorted(begins, runs[:, 0], side="right") - 1
    # Behind its first period, everything in a run is a repeat.
    change = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    keep = np.delete(np.cumsum(change[:-1]) == 0, offsets[1:] + np.arange(len(counts)))
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), flat.filter(pa.array(keep))), " ")
    fields = [runs[:, 0] - begins[row], runs[:, 1] - runs[:, 0], runs[:, 2]]
    entries = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
    each = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(counts) + 1)).astype(np.int32)), entries)
    return counts, each, texts


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, part in slices(batch.column("text")):
            counts, runs, texts = _collapsed(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(part)), pa.array(counts), runs, texts],
                ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stretches of every whole text that repeat a sequence of words four times or more, and the text without the repeats.

    A run has a smallest period, at least six words and four periods, and can't be made longer on
    either side.  Words are separated by ASCII white space and equal only when identical.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (``start`` and ``length``
    in words, and ``period``; sorted by start and period), and ``collapsed``: the words outside runs and
    the first period of each run, joined by single spaces.  Null and empty texts have no words.
    """
    return map_batches(identified_text(docs, id_col, text_col), _search,
                       "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
