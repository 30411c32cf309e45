"""Token sequences written in training order, as binary files that are read sequentially.

All documents of an input partition are packed into sequences of equal length.  A keyed permutation
gives every sequence its place in the global order without sorting by a random key, so the order
can be computed again at any time.  Each file holds a range of places at a fixed stride.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.storage import map_batches, stored
from epiframe.llm.word_hashes import U64, mix

ROUNDS = 4
SEQUENCES_AT_ONCE = 1024
# Tasks that write shards, at most; beyond that each writes several shards in a row.
MOST_WRITERS = 50_000
# Spark's own shuffle compression finds little in token ids.
SHUFFLE_CODEC, SHUFFLE_LEVEL = "zstd", 6
SPLIT_SETTING = "spark.sql.files.minPartitionNum"


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Where a keyed permutation of 0 .. size - 1 takes each ``index``.

    A Feistel network permutes the next power of four; results outside the range go through it
    again until they fall inside.
    """
    half = U64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (U64(1) << half) - U64(1)
    result, outside = index.astype(U64), np.ones(len(index), dtype=bool)
    while outside.any():
        left, right = result[outside] >> half, result[outside] & mask
        for i in range(ROUNDS):
            left, right = right, left ^ (mix(right, seed=seed * ROUNDS + i) & mask)
        result[outside] = (left << half) | right
        outside = result >= U64(size)
    return result.astype(np.int64)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of ``path`` and the path within it."""
    return fs.FileSystem.from_uri("file://" + path.removeprefix("file:") if path.startswith("file:/") and path[6:7] != "/" else path)


def shard_name(path: str, shard: int) -> str:
    return f"{path}/shard-{shard:08d}.bin"


@contextmanager
def fixed_splits(spark: SparkSession):
    """Cut files the same way in every job, however many executors there are at the time."""
    before = spark.conf.get(SPLIT_SETTING, None)
    spark.conf.set(SPLIT_SETTING, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SPLIT_SETTING)


def _pack(firsts: dict[int, tuple[int, int]], total: int, stride: int, padding: bytes, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, expected = firsts.get(TaskContext.get().partitionId(), (0, 0))
        done, data, ids, ends = 0, b"", [], []
        codec = pa.Codec(SHUFFLE_CODEC, SHUFFLE_LEVEL)

        def cut(upto: int) -> Iterator[pa.RecordBatch]:
            """The first ``upto`` sequences of ``data``, each with the documents that it holds a part of."""
            bounds = np.array(ends)
            for start in range(0, upto, SEQUENCES_AT_ONCE):
                number = np.arange(start, min(upto, start + SEQUENCES_AT_ONCE))
                low = np.searchsorted(bounds, number * stride, side="right")
                high = np.searchsorted(bounds, (number + 1) * stride, side="left") + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(permuted(first + done + number, total, seed)),
                     pa.array([codec.compress(data[i * stride:(i + 1) * stride], asbytes=True) for i in number.tolist()], pa.binary()),
                     pa.array([ids[a:b] for a, b in zip(low, high)], pa.list_(pa.int64()))],
                    ["slot", "tokens", "doc_ids"])

        for batch in batches:
            tokens = batch.column("tokens").to_pylist()
            ends += [len(data) + e for e in accumulate(map(len, tokens))]
            ids += batch.column("doc_id").to_pylist()
            data = b"".join([data, *tokens])
            full = len(data) // stride
            yield from cut(full)
            kept = int(np.searchsorted(np.array(ends), full * stride, side="right"))
            done, data, ids, ends = done + full, data[full * stride:], ids[kept:], [e - full * stride for e in ends[kept:]]
        if data:
            data += padding * ((stride - len(data)) // len(padding))
            yield from cut(1)
            done += 1
        if done != expected:
            raise RuntimeError("the input was cut into other partitions than when it was counted; store it first")
    return run


def _write(path: str, stride: int, per_shard: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = file_system(path)
        shard, out, attempt = None, None, uuid.uuid4().hex
        codec = pa.Codec(SHUFFLE_CODEC, SHUFFLE_LEVEL)

        def close() -> None:
            # A shard appears under its name only when it is whole; a repeated task replaces it by the same bytes.
            if out:
                out.close()
                store.move(f"{shard_name(folder, shard)}.{attempt}", shard_name(folder, shard))

        for batch in batches:
            slots = batch.column("slot").to_numpy()
            for slot, tokens in zip(slots.tolist(), batch.column("tokens")):
                if slot // per_shard != shard:
                    close()
                    shard = slot // per_shard
                    out = store.open_output_stream(f"{shard_name(folder, shard)}.{attempt}")
                out.write(codec.decompress(tokens.as_buffer(), stride))
            yield pa.RecordBatch.from_arrays(
                [batch.column("slot"), pa.array(slots // per_shard), pa.array(slots % per_shard * stride), batch.column("doc_ids")],
                ["slot", "shard", "offset", "doc_ids"])
        close()
    return run


def write_shards(tokens: DataFrame, path: str, stride: int = 2048, per_shard: int = 8192, seed: int = 1,
                 padding: bytes = b"\0") -> DataFrame:
    """Write ``tokens`` (``doc_id``, ``tokens`` as little-endian bytes) to new files below ``path`` in random order.

    Sequence ``slot`` has ``stride`` bytes, at ``slot % per_shard * stride`` of file ``slot // per_shard``,
    so reading can resume at any sequence.  Documents follow each other without a gap; ``padding``, one
    token, fills the last sequence of each input partition.  ``tokens`` must come from stored tables
    without a shuffle, since it is read twice.  Null tokens count as none; an empty table gives no files.

    Returns one row per sequence: ``slot``, ``shard``, ``offset``, ``doc_ids`` (documents with a part in it).
    """
    spark = tokens.sparkSession
    tokens = tokens.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("tokens", F.lit(b"")).alias("tokens"))
    with fixed_splits(spark):
        sizes = dict(tokens.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("tokens"))).collect())
        counts = {part: -(-size // stride) for part, size in sorted(sizes.items())}
        firsts = dict(zip(counts, zip(accumulate(counts.values(), initial=0), counts.values())))
        total = sum(counts.values())
        store, folder = file_system(path)
        store.create_dir(folder)
        packed = map_batches(tokens, _pack(firsts, total, stride, padding, seed), "slot long, tokens binary, doc_ids array<long>")
        shards = max(1, -(-total // per_shard))
        each = -(-shards // MOST_WRITERS)
        writer = F.expr(f"cast(slot div {per_shard * each} as int)")
        in_order = packed.repartitionById(-(-shards // each), writer).sortWithinPartitions("slot")
        return stored(map_batches(in_order, _write(path, stride, per_shard),
                                  "slot long, shard long, offset long, doc_ids array<long>"), "sequence-places")


def read_sequences(path: str, first: int, count: int, stride: int = 2048, per_shard: int = 8192) -> Iterator[bytes]:
    """``count`` sequences from place ``first`` on, read sequentially."""
    store, folder = file_system(path)
    for shard in range(first // per_shard, (first + count - 1) // per_shard + 1):
        begin, end = max(first, shard * per_shard), min(first + count, (shard + 1) * per_shard)
        with store.open_input_file(shard_name(folder, shard)) as file:
            file.seek((begin - shard * per_shard) * stride)
            for _ in range(begin, end):
                yield file.read(stride)
