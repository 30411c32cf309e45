"""Passages that stand nearly alike in several documents, found with compact windows.

Under a random order of the 5-word shingles, every passage is represented by its least shingle.
The Cartesian tree of the order splits a text into compact windows: ranges in which all passages
that include the centre have it as their least shingle.  Intersecting the windows of two orders
groups the passages of a text by a pair of shingles, and texts that share a pair are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.storage import id_repeats, identified_text, map_batches, stored
from epiframe.llm.word_hashes import U64, hashed_words, mix, shingles, slices, text_bytes, texts_of

SHINGLE = 5
ORDERS_PER_KEY = 2
KEYS = 3


def compact_windows(order: np.ndarray, begins: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Left border, centre and right border (exclusive) of all windows of ``width`` or more, for each range of ``order``.

    The trees of all ranges are walked down together, one level at a time.
    """
    bits = max(1, len(order).bit_length())
    low = U64((1 << bits) - 1)
    # The position makes ranks unique.  Scrambled, it also keeps trees over repeated shingles shallow.
    places = np.arange(len(order), dtype=U64) * U64(0x9E3779B97F4A7C15 | 1) & low
    where = np.empty(1 << bits, dtype=np.int64)
    where[places.astype(np.int64)] = np.arange(len(order))
    least = [(order & ~low) | places]
    longest = int((ends - begins).max(initial=0))
    while 2 << (len(least) - 1) <= longest:
        step = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-step], least[-1][step:]))
    found = []
    while True:
        wide = ends - begins >= width
        begins, ends = begins[wide], ends[wide]
        if not len(begins):
            break
        level = np.frexp((ends - begins).astype(np.float64))[1] - 1
        top = np.empty(len(begins), dtype=U64)
        for k in np.unique(level):
            at = level == k
            top[at] = np.minimum(least[k][begins[at]], least[k][ends[at] - (1 << int(k))])
        centre = where[(top & low).astype(np.int64)]
        found.append((begins, centre, ends))
        begins, ends = np.concatenate([begins, centre + 1]), np.concatenate([centre, ends])
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    return tuple(np.concatenate(part) for part in zip(*found))


def passage_keys(elements: np.ndarray, begins: np.ndarray, ends: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For all passages of ``width`` shingles: where each group of them starts, and the key that the group has."""
    for key in range(KEYS):
        parts = []
        for i in range(ORDERS_PER_KEY):
            left, centre, right = compact_windows(mix(elements, seed=20 + key * ORDERS_PER_KEY + i), begins, ends, width)
            first = np.maximum(left, centre - width + 1)
            order = np.argsort(first)
            parts.append((first[order], elements[centre[order]]))
        starts = np.unique(np.concatenate([first for first, _ in parts]))
        signature = np.full(len(starts), key, dtype=U64)
        for first, least in parts:
            signature = mix(signature ^ least[np.searchsorted(first, starts, side="right") - 1])
        yield starts, signature


def _shingled(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """Shingles of all rows in a row, where each row's begin and end, and the words behind them."""
    data, offsets = text_bytes(column)
    hashes, rows, starts, ends = hashed_words(data, offsets)
    counts = np.maximum(np.diff(rows) - SHINGLE + 1, 0)
    begins = rows[:-1]
    if len(hashes) < SHINGLE:
        return np.zeros(0, dtype=U64), begins, begins, (data, offsets, rows, starts, ends)
    return shingles(hashes, SHINGLE), begins, begins + counts, (data, offsets, rows, starts, ends)


def _keys(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text"), 1 << 21):
                elements, begins, ends, _ = _shingled(part)
                ids = batch.column("doc_id").slice(first, len(part))
                for starts, signature in passage_keys(elements, begins, ends, width):
                    rows = np.searchsorted(begins, starts, side="right") - 1
                    last = np.minimum(np.append(starts[1:] - 1, len(elements)), ends[rows] - width)
                    places = [pa.array((at - begins[rows]).astype(np.int32)) for at in (starts, last)]
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(signature.view(np.int64)), *places],
                                                     ["doc_id", "key", "first", "last"])
    return run


def _stretches(batch: pa.RecordBatch, column: str, i: int, size: int) -> list[tuple[int, int]]:
    """Where stretches of passages start and end (exclusive) in row ``i``, which has ``size`` passages."""
    places = batch.column(column)[i].values
    if places is None:
        return []
    first, last = (places.field(name).to_numpy() for name in ("first", "last"))
    return [(a, b) for a, b in zip(first.tolist(), np.minimum(last + 1, size).tolist()) if a < b]


def _inside(stretches: list[tuple[int, int]], size: int, more: int = 0) -> np.ndarray:
    """Which of ``size`` places are in one of the stretches, each made longer by ``more``."""
    change = np.zeros(size + 1, dtype=np.int64)
    for a, b in stretches:
        change[a] += 1
        change[b + more] -= 1
    return np.cumsum(change)[:-1] > 0


def _shingles_of_passages(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, hashes in texts_of(batch.column("text")):
                elements = shingles(hashes, SHINGLE)
                inside = _inside(_stretches(batch, "passages", i, len(elements) - width + 1), len(elements), width - 1)
                values = pa.array(np.unique(elements[inside]).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.repeat(batch.column("doc_id")[i], len(values)), values], ["doc_id", "shingle"])
    return run


def _rarest(ranks: np.ndarray, starts: np.ndarray, width: int, count: int) -> Iterator[np.ndarray]:
    """The ``count`` lowest ranks of the passages at ``starts``, some thousand passages at a time."""
    for at in range(0, len(starts), 1 << 12):
        passages = np.lib.stride_tricks.sliding_window_view(ranks, width)[starts[at:at + (1 << 12)]]
        yield np.partition(passages, count - 1, axis=1)[:, :count]


RARE = "doc_id long, first int, rare array<struct<shingle: long, holders: long>>"


def _rare_shingles(width: int, least: int):
    """The shingles by which alike passages meet: of two that share ``least``, each has one of them among its rarest.

    One row without a place is for all ``passages`` of a document; one for each ``open`` passage follows.
    ``known`` has the shingles that several documents hold.  With too many others, a passage is like no other.
    """
    count = width - least + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, hashes in texts_of(batch.column("text")):
                elements = shingles(hashes, SHINGLE).view(np.int64)
                size = max(0, len(elements) - width + 1)
                known = batch.column("known")[i].values
                values, holders = (known.field(name).to_numpy() for name in ("shingle", "holders"))
                order = np.lexsort((values, holders))
                values, holders = values[order], holders[order]
                by_value = np.argsort(values)
                at = by_value[np.minimum(np.searchsorted(values, elements, sorter=by_value), len(values) - 1)]
                ranks = np.where(values[at] == elements, at + 1, 0).astype(np.int32)
                alone = np.concatenate([[0], np.cumsum(ranks == 0)])
                possible = alone[width:] - alone[:-width] < count
                places, still_open = (np.flatnonzero(possible & _inside(_stretches(batch, column, i, size), size))
                                      for column in ("passages", "open"))
                used = np.zeros(len(values) + 1, dtype=bool)
                for lowest in _rarest(ranks, places, width, count):
                    used[lowest] = True
                found = np.flatnonzero(used[1:]) + 1
                lowest = np.concatenate([np.zeros((0, count), dtype=np.int64), *_rarest(ranks, still_open, width, count)])
                chosen = np.concatenate([found, lowest[lowest > 0]]).astype(np.int64) - 1
                ends = np.cumsum(np.concatenate([[0, len(found)], np.count_nonzero(lowest, axis=1)]))
                rare = pa.StructArray.from_arrays([pa.array(values[chosen]), pa.array(holders[chosen])], ["shingle", "holders"])
                first = pa.array([None, *still_open.tolist()], pa.int32())
                yield pa.RecordBatch.from_arrays([pa.repeat(batch.column("doc_id")[i], len(first)), first,
                                                  pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), rare)], ["doc_id", "first", "rare"])
    return run


# Passages compared at once, and places of one lot of them that are looked at together.
LOT = 1 << 13
PLACES = 1 << 18


def _in_lots(test: Callable[[np.ndarray], np.ndarray], starts: np.ndarray) -> np.ndarray:
    """Those of ``starts`` that pass ``test``, which gets a limited number at a time."""
    return np.concatenate([starts[:0], *(lot[test(lot)] for lot in (starts[i:i + LOT] for i in range(0, len(starts), LOT)))])


def _aligned(places: np.ndarray, width: int, least: int) -> np.ndarray:
    """Which passages have ``least`` shingles that the other text has at the same distances; -1 in ``places`` is nowhere."""
    at = np.flatnonzero(places >= 0)
    shifts = places[at] - at
    order = np.argsort(shifts, kind="stable")
    at, shifts = at[order], shifts[order]
    first, last = at[:len(at) - least + 1], at[least - 1:]
    near = (shifts[:len(first)] == shifts[least - 1:]) & (last - first < width)
    size = len(places) - width + 1
    change = (np.bincount(np.maximum(last[near] - width + 1, 0), minlength=len(places) + 1)
              - np.bincount(first[near] + 1, minlength=len(places) + 1))
    return np.cumsum(change)[:size] > 0


def _close_together(places: np.ndarray, width: int, least: np.ndarray) -> np.ndarray:
    """Whether a row has ``least`` different places, or more, that lie within ``width``; -1 counts as none."""
    places = np.sort(places, axis=1)
    again = (places[:, 1:] == places[:, :-1]) & (places[:, 1:] >= 0)
    if again.any():
        places[:, 1:][again] = -1
        places.sort(axis=1)
    last = np.arange(places.shape[1]) + least[:, None] - 1
    possible = (places >= 0) & (last < places.shape[1])
    ends = np.take_along_axis(places, np.clip(last, 0, places.shape[1] - 1), axis=1)
    return (least <= 0) | (possible & (ends - places < width)).any(axis=1)


def _in_common(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many numbers each row of ``one`` shares with that of ``two``; each counts as often as both have it."""
    def told_apart(rows: np.ndarray) -> np.ndarray:
        rows = np.sort(rows, axis=1)
        at = np.broadcast_to(np.arange(rows.shape[1]), rows.shape)
        new = np.ones(rows.shape, dtype=bool)
        new[:, 1:] = rows[:, 1:] != rows[:, :-1]
        return rows * rows.shape[1] + at - np.maximum.accumulate(np.where(new, at, 0), axis=1)

    both = np.sort(np.concatenate([told_apart(one), told_apart(two)], axis=1), axis=1)
    return np.count_nonzero(both[:, 1:] == both[:, :-1], axis=1)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def _has_passage(starts: np.ndarray, own: np.ndarray, other: np.ndarray, order: np.ndarray, groups: np.ndarray,
                 counts: np.ndarray, last: np.ndarray, width: int, least: int) -> np.ndarray:
    """Whether one passage of the other text shares ``least`` shingles with the passage at each of ``starts``.

    For each shingle of ``own``, ``order`` has its places in ``other`` from ``groups`` on, as many as ``counts`` says.
    ``last`` is where the last passage of the other text starts.
    """
    own_passages, passages = (np.lib.stride_tricks.sliding_window_view(n, width) for n in (own, other))
    groups, counts = (np.lib.stride_tricks.sliding_window_view(n, width)[starts] for n in (groups, counts))
    sizes = np.cumsum(counts.sum(axis=1))
    alike, stride, done = np.zeros(len(starts), dtype=bool), len(other) + width, 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(sizes, (sizes[done - 1] if done else 0) + PLACES, side="right")))
        n = counts[done:upto].ravel()
        places = order[np.repeat(groups[done:upto].ravel() - np.cumsum(n) + n, n) + np.arange(n.sum())]
        rows = np.repeat(np.arange(done, upto), counts[done:upto].sum(axis=1))
        places = _distinct(rows * stride + places)
        # The best passage can be moved until it starts at a shared shingle, or ends with the text.
        rows, begins = np.divmod(places, stride)
        begins = _distinct(rows * stride + np.minimum(begins, last[rows]))
        within = np.searchsorted(places, begins + width) - np.searchsorted(places, begins)
        rows, begins = np.divmod(begins[within >= least], stride)
        # Mostly the passage with most places decides; all others follow where it doesn't.
        best = np.lexsort((-within[within >= least], rows))
        best = best[np.diff(rows[best], prepend=-1) > 0]
        for chosen in (best, *(np.arange(i, min(i + LOT, len(rows))) for i in range(0, len(rows), LOT))):
            chosen = chosen[~alike[rows[chosen]]]
            if not len(chosen):
                continue
            common = _in_common(own_passages[starts[rows[chosen]]], passages[begins[chosen]])
            alike[rows[chosen[common >= least]]] = True
        done = upto
    return alike


def _before(own: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Where each shingle stood before as often as the other text has it: a passage that starts later can count it too."""
    values, order = np.divmod(np.sort(own * len(own) + np.arange(len(own))), len(own))
    sizes = np.bincount(own, minlength=len(held))
    earlier = np.arange(len(own)) - held[values]
    places = np.empty(len(own), dtype=np.int64)
    places[order] = np.where(earlier >= (np.cumsum(sizes) - sizes)[values], order[np.maximum(earlier, 0)], -1)
    return places


def _text_numbers(size: int, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text at each of ``size`` places, and whether the place is inside it, not across its end."""
    texts = np.repeat(np.arange(len(begins)), np.diff(np.minimum(np.append(begins, size), size)))
    return texts, np.arange(size) < ends[texts]


def _numbered(one: np.ndarray, one_begins: np.ndarray, two: np.ndarray, two_begins: np.ndarray) -> list[np.ndarray]:
    """Small numbers for the shingles of both, equal where texts in the same row have the same shingle."""
    values = np.concatenate([v ^ mix(_text_numbers(len(v), begins, begins)[0].astype(U64))
                             for v, begins in ((one, one_begins), (two, two_begins))])
    order = np.argsort(values)
    ranked = values[order]
    numbers = np.empty(len(values), dtype=np.int64)
    numbers[order[:1]] = 0
    numbers[order[1:]] = np.cumsum(ranked[1:] != ranked[:-1])
    return np.split(numbers, [len(one)])


def _shared_ranges(own: np.ndarray, other: np.ndarray, width: int, least: int, own_texts: tuple[np.ndarray, np.ndarray] | None = None,
                   other_texts: tuple[np.ndarray, np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Ranges of words covered by passages of ``own`` that share at least ``least`` shingles with one passage of ``other``.

    Shingles are small numbers.  With the begins and ends of several texts, each text of ``own`` is compared with that
    of ``other`` in the same row.
    """
    if min(len(own), len(other)) < width:
        return []
    words = width + SHINGLE - 1
    own_begins, own_ends = own_texts or (np.array([0]), np.array([len(own)]))
    begins, ends = other_texts or (np.array([0]), np.array([len(other)]))
    texts, inside = _text_numbers(len(own), own_begins, own_ends)
    _, other_inside = _text_numbers(len(other), begins, ends)
    own, other = own.astype(np.int64), other.astype(np.int64)
    at = np.flatnonzero(other_inside)
    held = np.bincount(other[at], minlength=max(own.max(), other.max()) + 1)
    firsts = np.full(len(held), -1)
    firsts[other[at[::-1]]] = at[::-1]
    places, counts = np.where(inside, firsts[own], -1), np.where(inside, held[own], 0)

    size = len(own) - width + 1
    last = (ends - width)[texts]
    shared, repeated = (np.concatenate([[0], np.cumsum(v)]) for v in (counts > 0, counts > 1))
    possible = shared[width:] - shared[:-width] >= least
    possible &= (np.arange(size) + width <= own_ends[texts[:size]]) & (last >= begins[texts])[:size]
    if not possible.any():
        return []
    repeated = repeated[width:] - repeated[:-width]
    alike = possible & _aligned(places, width, least)
    possible &= ~alike
    passages, others, where, once = (np.lib.stride_tricks.sliding_window_view(v, width)
                                     for v in (own, other, places, np.where(counts > 1, -1, places)))

    # In a text that repeats itself, a passage mostly goes on like the middle place of one of its shingles.
    stride = len(other) + width
    order = np.sort(other[at] * stride + at) % stride
    groups = np.where(counts > 0, (np.cumsum(held) - held)[own], 0)
    middles = np.where(counts > 0, order[groups + counts // 2], -width)
    for k in (0, width // 2):
        def goes_on(starts: np.ndarray) -> np.ndarray:
            return np.count_nonzero(passages[starts] == others[middles[starts + k] - k], axis=1) >= least

        starts = np.flatnonzero(possible & (repeated > 0))
        first = middles[starts + k] - k
        starts = _in_lots(goes_on, starts[(first >= begins[texts[starts]]) & (first <= last[starts])])
        alike[starts], possible[starts] = True, False

    def is_close(starts: np.ndarray) -> np.ndarray:
        return _close_together(where[starts], width, np.full(len(starts), least))

    enough = _before(own, held)

    def may_be_alike(starts: np.ndarray) -> np.ndarray:
        shared = np.count_nonzero(np.lib.stride_tricks.sliding_window_view(enough, width)[starts] < starts[:, None], axis=1)
        return (shared >= least) & _close_together(once[starts], width, least - repeated[starts])

    def has_passage(starts: np.ndarray) -> np.ndarray:
        return _has_passage(starts, own, other, order, groups, counts, last[starts], width, least)

    # Passages that start at most ``words`` apart join into one range, so nothing between two of them has to be compared.
    spread = np.arange(size) + texts[:size] * words
    for step in (words // 2, 1):
        found, starts = np.flatnonzero(alike), np.flatnonzero(possible)
        borders = np.concatenate([[-2 * words], spread[found], [spread[-1] + 2 * words]])
        after = np.searchsorted(found, starts)
        starts = starts[borders[after + 1] - borders[after] > words][::step]
        possible[starts] = False
        alike[_in_lots(is_close, starts)] = True
        starts = _in_lots(may_be_alike, starts[~alike[starts] & (repeated[starts] > 0)])
        alike[_in_lots(has_passage, starts)] = True

    found = np.flatnonzero(alike)
    border = np.diff(spread[found]) > words
    return list(zip(found[np.append(True, border)[:len(found)]].tolist(), (found[np.append(border, True)[:len(found)]] + words).tolist()))


FOUND = "doc_id long, other_id long, first_word long, end_word long, start long, end long"


def _compare(width: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, longer in slices(batch.column("text_a"), 1 << 19):
                for more, part in slices(batch.column("text_b").slice(begin, len(longer)), 1 << 19):
                    first = begin + more
                    pair = [_shingled(longer.slice(more, len(part))), _shingled(part)]
                    ids = [batch.column(c).slice(first, len(part)).to_numpy() for c in ("a", "b")]
                    numbers = _numbered(*pair[0][:2], *pair[1][:2])
                    for own, other in ((0, 1), (1, 0)):
                        data, offsets, rows, starts, stops = pair[own][3]
                        ranges = _shared_ranges(numbers[own], numbers[other], width, least, pair[own][1:3], pair[other][1:3])
                        a, b = np.array(ranges, dtype=np.int64).reshape(-1, 2).T
                        at = np.searchsorted(rows, a, side="right") - 1
                        # Bytes that continue a character don't count in its position.
                        characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
                        before = characters[offsets[at]]
                        columns = (ids[own][at], ids[other][at], a - rows[at], b - rows[at],
                                   characters[starts[a]] - before, characters[stops[b - 1]] - before)
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                         [c.split()[0] for c in FOUND.split(", ")])
    return run


def _pairs(met: DataFrame) -> DataFrame:
    """Each two documents that meet, once."""
    return met.filter("doc_id <> other").select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def _compared(pairs: DataFrame, texts: DataFrame, width: int, least: int) -> DataFrame:
    both = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return stored(map_batches(both.select("a", "text_a", "b", "text_b"), _compare(width, least), FOUND), "passages-found")


def _not_in(found: DataFrame, passages: DataFrame, words: int) -> DataFrame:
    """The stretches of ``passages`` that no range of ``found`` covers."""
    ranges = found.select(F.col("doc_id").alias("id"), "first_word", "end_word").distinct()
    covers = (F.col("doc_id") == F.col("id")) & (F.col("first_word") <= F.col("first")) & (F.col("last") + words <= F.col("end_word"))
    return passages.join(ranges, covers, "left_anti")


def _found_between(held: DataFrame, found: DataFrame, pairs: DataFrame, texts: DataFrame, words: int, least: int) -> DataFrame:
    """What the holders between the first and the last of a key share only with each other, added to ``found``.

    Passages that neither end has are compared with all others of their key that have one of their rarest shingles.
    In a large family nearly every passage is like one of a few others, so those come first; only passages that are
    still open then go on to four times as many, until no candidate is left.
    """
    width = words - SHINGLE + 1
    between = held.filter("doc_id > low and doc_id < high").select("doc_id", "key", "first", "last")
    still_open = stored(_not_in(found, between, words), "passages-open")
    places = F.collect_set(F.struct("first", "last"))
    passages = between.join(still_open.select("key").distinct(), "key", "left_semi").groupBy("doc_id").agg(places.alias("passages"))
    passages = stored(passages.join(still_open.groupBy("doc_id").agg(places.alias("open")), "doc_id", "left"), "passages-between")
    texts = stored(texts.join(passages.select("doc_id"), "doc_id", "left_semi"), "passage-texts")
    both = texts.join(passages, "doc_id")
    held = stored(map_batches(both, _shingles_of_passages(width), "doc_id long, shingle long"), "passage-shingles")
    known = held.join(held.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1"), "shingle")
    known = known.groupBy("doc_id").agg(F.collect_list(F.struct("shingle", "holders")).alias("known"))
    rare = stored(map_batches(both.join(known, "doc_id"), _rare_shingles(width, least), RARE), "rare-shingles")
    # A document has about the same place among the holders of every shingle, so a family shares its first candidates.
    others = rare.filter("first is null").select(F.col("doc_id").alias("other"), F.inline("rare")).selectExpr(
        "other", "shingle", "shiftright(pmod(xxhash64(other), 1 << 20) * holders, 20) as place")
    rest, low, high = rare.filter("first is not null").withColumn("last", F.col("first")), 0, 2
    while not rest.isEmpty():
        near = others.filter(F.col("place").between(low, high - 1))
        met = rest.select("doc_id", F.explode("rare.shingle").alias("shingle")).distinct().join(near, "shingle")
        new = stored(_pairs(met).join(pairs, ["a", "b"], "left_anti"), "passage-pairs")
        more = _compared(new, texts, width, least)
        found = found.union(more)
        rest = stored(_not_in(more, rest, words).filter(F.exists("rare", lambda r: r["holders"] > high)), "passages-open")
        low, high = high, 4 * high
    return found


def repeated_passages(docs: DataFrame, words: int = 50, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Passages of ``words`` or more words that another document repeats to at least ``percent`` per cent.

    The likeness is the Jaccard similarity of the 5-word shingles of two equally long passages, upper-case
    A-Z read as lower case.
    Of the documents that share a key, each is compared with the first and the last, so most passages
    cost each of their documents two comparisons.  What is like neither is compared with all others that
    it can be like.  A passage repeated exactly always shares its keys; one that is only just similar
    enough is found in about 95 of 100 cases.

    Returns one row per passage: ``doc_id``, ``other_id`` (the smallest id that it was found in),
    ``first_word``, ``end_word``, ``start``, ``end`` (characters; ends exclusive).  Documents without
    repeated passages, null and short texts, and rows with a null id have no row.
    """
    width = words - SHINGLE + 1
    least = -(-2 * width * percent // (100 + percent))
    texts = identified_text(docs, id_col, text_col).filter("doc_id is not null and text is not null")
    keys = stored(map_batches(texts, _keys(width), "doc_id long, key long, first int, last int"), "passage-keys")
    ends = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    held = stored(keys.join(ends, "key"), "shared-keys")
    pairs = stored(_pairs(held.select("doc_id", F.explode(F.array("low", "high")).alias("other"))), "passage-pairs")
    texts = texts.dropDuplicates(["doc_id"]) if id_repeats(texts) else texts
    found = _found_between(held, _compared(pairs, texts, width, least), pairs, texts, words, least)
    return found.groupBy("doc_id", "first_word", "end_word", "start", "end").agg(F.min("other_id").alias("other_id")).select(
        "doc_id", "other_id", "first_word", "end_word", "start", "end")
