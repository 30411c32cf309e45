"""Similarity join of documents on the Jaccard similarity of their word-shingle sets, by partition signatures.

Two sets that are similar enough differ in at most k elements, where k follows from their sizes.
The feature domain is cut into groups of parts so that at least one group holds at most one of the
k differences; within that group, all parts but one are then equal.  A set's signatures are the
hashes of every choice of all parts but one in every group, so similar sets always share one.
Sets are compared within bands of nearly equal size: a set signs for its own band and the next.

Each set also has a sketch of parities.  Every element in which two sets differ flips one bit, so
sets whose sketches differ in more bits than the similarity allows elements can't be similar.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.graph import components
from epiframe.llm.storage import identified_text, map_batches, stored
from epiframe.llm.word_hashes import U64, mix, shingles, texts_of
from epiframe.session import lookup_side


# With this many groups of parts, a pair at the similarity bound has about 20 equal parts.  Parts without any element,
# which unrelated sets share too, then needn't sign: the chance that a pair has no other equal part is below 1e-10.
MANY_GROUPS = 30
# Members of a family that are compared in one go.
BLOCK = 1000


@functools.lru_cache(maxsize=4096)
def size_band(size: int, percent: int) -> tuple[int, int]:
    """Number and largest size of the band of sizes that holds ``size``."""
    number, low = 0, 1
    while (high := low * 100 // percent) < size:
        number, low = number + 1, high + 1
    return number, high


@functools.lru_cache(maxsize=4096)
def band_parts(number: int, high: int, percent: int) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Parts in each group, the borders of all parts in the hash domain, and a salt for each signature.

    None for a band in which only equal sets are similar enough.
    """
    differences = 2 * high * (100 - percent) // (100 + percent)
    if not differences:
        return None
    groups = differences // 2 + 1
    # More parts make a signature cover more of a set.  Small sets need that, and have few groups to pay for.
    parts = 4 if differences == 1 else 3 if groups < MANY_GROUPS else 2
    n = groups * parts
    borders = np.array([(i * 2**64 + n - 1) // n for i in range(n)], dtype=U64)
    return parts, borders, mix(np.arange(n, dtype=U64) + U64(number << 32), seed=3)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set given as sorted distinct 64-bit hashes."""
    if not len(elements):
        return elements
    number, high = size_band(len(elements), percent)
    sums = np.concatenate([np.zeros(1, dtype=U64), np.cumsum(mix(elements, seed=2), dtype=U64)])
    found = []
    for band, top in ((number, high), (number + 1, (high + 1) * 100 // percent)):
        if (cut := band_parts(band, top, percent)) is None:
            continue
        parts, borders, salts = cut
        at = np.append(np.searchsorted(elements, borders), len(elements))
        part, filled = np.diff(sums[at]).reshape(-1, parts), np.diff(at).reshape(-1, parts)
        signs = mix((part.sum(axis=1, dtype=U64)[:, None] - part).ravel() ^ salts)
        covered = (filled.sum(axis=1)[:, None] - filled).ravel()
        found.append(signs[covered > 0] if parts == 2 else signs)
    return np.concatenate(found) if found else elements[:0]


def sketch(elements: np.ndarray) -> bytes:
    """The parity of the number of elements that hash to each place; there are at least as many places as elements."""
    places = max(64, 1 << (len(elements) - 1).bit_length())
    at = mix(elements, seed=6) & U64(places - 1)
    return np.packbits(np.bincount(at.astype(np.int64), minlength=places) & 1).tobytes()


def folded(sketches: list[bytes], size: int) -> np.ndarray:
    """The sketches as they would be with places for ``size`` bytes, one row each."""
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, dtype=U64).reshape(-1, size // 8), axis=0) for s in sketches])


def may_link(differing: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with ``sizes`` elements together can be similar when their sketches differ in so many bits."""
    return differing * (100 + percent) <= (100 - percent) * sizes


def _ragged(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, dtype=U64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _profiles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, sketches = [], [], []
            for _, words in texts_of(batch.column("text")):
                elements = np.unique(shingles(words, size))
                counts.append(len(elements))
                keys.append((mix(elements, seed=4).sum(dtype=U64), mix(elements, seed=5).sum(dtype=U64)))
                sketches.append(sketch(elements))
            keys = np.array(keys, dtype=U64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                 pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "key_a", "key_b", "sketch"])
    return run


def _signed(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [signatures(np.unique(shingles(words, size)), percent) for _, words in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _ragged(signed)], ["doc_id", "signatures"])
    return run


def _element_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(shingles(words, size)) for _, words in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _ragged(sets)], ["doc_id", "elements"])
    return run


def _alike_sketches(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(*(batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b")))
            both = (folded([a, b], min(len(a), len(b))) for a, b in pairs)
            differing = np.array([np.bitwise_count(a ^ b).sum() for a, b in both], dtype=np.int64)
            near = may_link(differing, batch.column("sizes").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))
    return run


def _near(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sketches allow the similarity."""
    sketches = profiles.select("doc_id", "n_shingles", "sketch")
    a, b = sketches.toDF("a", "size_a", "sketch_a"), sketches.toDF("b", "size_b", "sketch_b")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "sketch_a", "sketch_b")
    return map_batches(both, _alike_sketches(percent), "a long, b long")


def _similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose element sets reach the similarity; only their texts are read."""
    pairs = stored(pairs, "near-sets")
    ids = lookup_side(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = stored(map_batches(texts.join(ids, "doc_id", "left_semi"), _element_sets(size), "doc_id long, elements array<long>"),
                  "element-sets")
    a, b = sets.toDF("a", "in_a"), sets.toDF("b", "in_b")
    both = F.size(F.array_intersect("in_a", "in_b"))
    either = F.size("in_a") + F.size("in_b") - both
    return stored(pairs.join(a, "a").join(b, "b").filter(100 * both >= percent * either).select("a", "b"), "similar-sets")


def _near_pairs(percent: int):
    """Pairs of different components whose sizes and sketches allow the similarity, among the rows of each group.

    The rows of a group come in order of size, so those that are large enough for a set follow it.
    """
    def within(group: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, component, own, sizes = (group.column(c).to_numpy() for c in ("doc_id", "component", "own", "n_shingles"))
        one_block = group.column("i")[0] == group.column("j")[0]
        if (component == component[0]).all():
            return
        sketches = group.column("sketch").to_pylist()
        lengths = np.array([len(s) for s in sketches])
        upto = np.searchsorted(sizes, sizes * 100 // percent, side="right")
        for length in np.unique(lengths):
            begin, end = np.searchsorted(lengths, length), np.searchsorted(lengths, length, side="right")
            rows = folded(sketches[begin:upto[end - 1]], int(length))
            for k in range(begin, end):
                others = slice(k + 1, upto[k])
                rest = np.flatnonzero((component[others] != component[k]) & (one_block | (own[others] != own[k]))) + k + 1
                differing = np.bitwise_count(rows[rest - begin] ^ rows[k - begin]).sum(axis=1, dtype=np.int64)
                near = rest[may_link(differing, sizes[rest] + sizes[k], percent)]
                if len(near):
                    yield np.minimum(ids[near], ids[k]), np.maximum(ids[near], ids[k])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_group: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            rows = pa.Table.from_batches([*open_group, *([batch] if batch else [])]) if open_group or batch else None
            if rows is None or not len(rows):
                continue
            keys = np.stack([rows.column(c).to_numpy() for c in ("centre", "i", "j")])
            borders = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(rows)]
            # The last group may go on in the next batch.
            complete = borders if batch is None else borders[:-1]
            found = [pair for a, b in itertools.pairwise(complete) for pair in within(rows.slice(a, b - a))]
            open_group = rows.slice(complete[-1]).to_batches()
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ends)) for ends in zip(*found)], ["a", "b"])
    return run


def similarity_components(docs: DataFrame, size: int = 3, percent: int = 90, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group documents that are linked by similar sets of ``size``-word shingles.

    Two documents link when the intersection of their sets is at least ``percent`` per cent of the
    union.  Words are runs without white space, A-Z in lower case.  A text with fewer words than
    ``size`` has one shingle, all of it; a null or empty text has none and links with nothing.

    Equal sets are joined first and take part once.  Of the others, all sets with a common signature
    make a family with the one of them that shares the most signatures.  Each set is first compared
    with the head of the family in which it shares most.  Where a family still holds different
    components after that, its members are compared with each other, block by block.
    Sketches rule out most pairs and the sets themselves decide the rest, so no link between components
    is lost.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reached, its own included).  An empty table gives an empty result.
    """
    texts = identified_text(docs, id_col, text_col)
    profiles = stored(
        map_batches(texts, _profiles(size), "doc_id long, n_shingles long, key_a long, key_b long, sketch binary"),
        "set-profiles")
    keys = ["key_a", "key_b"]
    equal = stored(
        profiles.filter("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1").drop("n"), "equal-sets")
    named = stored(profiles.drop("sketch").join(equal, keys, "left")
                   .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "set-names")
    copies = lookup_side(named.filter("doc_id <> first_id").select("doc_id"))

    members = stored(
        map_batches(texts, _signed(size, percent), "doc_id long, signatures array<long>").join(copies, "doc_id", "left_anti")
        .select("doc_id", F.explode("signatures").alias("signature"))
        .withColumn("n", F.count("*").over(Window.partitionBy("signature"))).filter("n > 1"), "shared-signatures")
    weights = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    centres = members.join(weights, "doc_id").groupBy("signature").agg(
        F.max(F.struct("weight", (-F.col("doc_id")).alias("minus_id"))).alias("top"))
    families = stored(members.join(centres, "signature").groupBy((-F.col("top.minus_id")).alias("centre"), "doc_id")
                      .agg(F.count("*").alias("shared")), "set-families")
    closest = families.filter("centre <> doc_id").groupBy("doc_id").agg(
        F.max_by("centre", F.struct("shared", "centre")).alias("centre"))
    spokes = closest.select(F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b")).distinct()
    links = _similar(_near(spokes, profiles, percent), texts, size, percent)
    found = components(links)
    families = stored(families.join(found.toDF("doc_id", "component"), "doc_id", "left")
                      .withColumn("component", F.coalesce("component", "doc_id")), "family-components")
    blocks = families.groupBy("centre").agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    groups = (families.join(blocks.select("centre", "blocks"), "centre").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .join(profiles.select("doc_id", "n_shingles", "sketch"), "doc_id")
              .select("centre", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "doc_id",
                      "component", "n_shingles", "sketch"))
    blocks = groups.repartition("centre", "i", "j").sortWithinPartitions("centre", "i", "j", "n_shingles")
    near = map_batches(blocks, _near_pairs(percent), "a long, b long")
    more = _similar(near.distinct(), texts, size, percent)
    found = components(links.union(more))
    return (named.join(found.toDF("first_id", "component"), "first_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")))
