"""Encoding and decoding with a SentencePiece model, on the ``tokenizers`` library.

The model file is parsed and its normaliser, space marker, pieces with their scores, and byte
fallback are rebuilt as a ``tokenizers`` pipeline.  No piece continues across a space marker, so a
text's encoding is the encodings of its marker-led units in a row; each distinct unit of a batch is
encoded once.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, models, normalizers

from epiframe.llm.storage import identified_text, map_batches
from epiframe.llm.word_hashes import slices, text_bytes

MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
# Text whose distinct units are encoded once, and how many of them are encoded together.
SLICE_BYTES = 1 << 21
UNITS_AT_ONCE, TEXTS_AT_ONCE = 100, 500
SLICES_AT_ONCE = 1 << 15


def _merges(pieces, ids: dict[str, int]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score of the result first."""
    found = []
    for piece in pieces:
        if piece.type == NORMAL:
            whole = piece.piece
            halves = ((whole[:i], whole[i:]) for i in range(1, len(whole)))
            found += [(-piece.score, ids[whole], ids[a], ids[b], a, b) for a, b in halves if a in ids and b in ids]
    return [(a, b) for *_, a, b in sorted(found)]


class Codec:
    """A SentencePiece model rebuilt from the bytes of its file.

    Unigram and BPE models are supported, the two kinds with scores.
    """

    def __init__(self, model: bytes, threads: int = 1):
        self.library, self.threads = SentencePieceProcessor(model_proto=model), threads
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        pieces, trainer, rules = proto.pieces, proto.trainer_spec, proto.normalizer_spec
        if any(re.search(f"[^{MARKER}]{MARKER}", p.piece) for p in pieces if p.type in (NORMAL, USER_DEFINED)):
            raise ValueError("a piece continues across a space, so texts can't be encoded unit by unit")
        if any(p.type == USER_DEFINED for p in pieces):
            raise ValueError("user-defined pieces are not supported")
        self.unknown, self.byte_ids = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN), None
        if trainer.model_type == UNIGRAM:
            # This backend would find the names of special pieces in a text; a space in a name prevents that.
            backend = models.Unigram([(p.piece if p.type == NORMAL else f" {p.piece}", p.score) for p in pieces],
                                     self.unknown, False)
            if trainer.byte_fallback:
                self.byte_ids = [i for _, i in sorted((p.piece, i) for i, p in enumerate(pieces) if p.type == BYTE)]
        elif trainer.model_type == BPE:
            ids = {p.piece: i for i, p in enumerate(pieces)}
            backend = models.BPE(ids, _merges(pieces, ids), unk_token=pieces[self.unknown].piece, fuse_unk=True,
                                 byte_fallback=trainer.byte_fallback)
        else:
            raise ValueError("only unigram and BPE models are supported")
        self.backend = Tokenizer(backend)
        steps = []
        if rules.precompiled_charsmap:
            steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
        if rules.remove_extra_whitespaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
        self.normalizer = normalizers.Sequence(steps) if steps else None
        self.prefix, self.byte_fallback = rules.add_dummy_prefix, trainer.byte_fallback
        surfaces = [self._surface(p) for p in pieces]
        self.piece_bytes = np.frombuffer(b"".join(surfaces), dtype=np.uint8)
        self.piece_lengths = np.array([len(s) for s in surfaces])
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths

    @staticmethod
    def _surface(piece) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[3:-1], 16)])
        if piece.type == CONTROL:
            return b""
        return " ⁇ ".encode() if piece.type == UNKNOWN else piece.piece.replace(MARKER, " ").encode()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the n + 1 positions at which each text's ids begin."""
        texts = texts.cast(pa.string()).fill_null("")
        if self.normalizer:
            texts = pa.array([self.normalizer.normalize_str(t) for t in texts.to_pylist()], pa.string())
        texts = pc.replace_substring(texts, MARKER, " ")
        if self.prefix:
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        data, offsets = text_bytes(texts)
        begins = data == ord(" ")
        begins[1:] &= ~begins[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        borders = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        units = pa.StringArray.from_buffers(len(starts), borders, pa.py_buffer(data)).dictionary_encode()

        known, lengths = self._encode_units(units.dictionary)
        order = units.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[order])])
        return _gather(known, (np.cumsum(lengths) - lengths)[order], lengths[order]), ends[np.searchsorted(starts, offsets)]

    def _encode_units(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct units in a row, and how many each has.

        Many units are encoded as one text, and their bytes tell where each one's ids end.  Only units of spaces,
        which would run into the next one, and those of models without byte fallback stand alone.
        """
        data, offsets = text_bytes(units)
        alone = pc.ends_with(units, " ").to_numpy(zero_copy_only=False)
        borders = np.ones(len(offsets), dtype=bool)
        if self.byte_fallback:
            borders[1:-1] = alone[1:] | alone[:-1] | (np.arange(1, len(units)) % UNITS_AT_ONCE == 0)
        cuts = pa.py_buffer(offsets[borders].astype(np.int32))
        texts = pa.StringArray.from_buffers(int(borders.sum()) - 1, cuts, pa.py_buffer(data))
        # Python numbers take many times the room of an array, so few are held at once.
        parts = [self._encode_texts(texts.slice(i, TEXTS_AT_ONCE)) for i in range(0, len(texts), TEXTS_AT_ONCE)]
        ids, counts = (np.concatenate([np.zeros(0, dtype=np.int32), *arrays]) for arrays in zip(*parts)) if parts else (np.zeros(0, np.int32),) * 2
        if not self.byte_fallback:
            return ids, counts
        return ids, np.diff(np.searchsorted(np.cumsum(self.piece_lengths[ids]), offsets[1:]) + 1, prepend=0)

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts in a row, and how many each has.  The sentencepiece library has to find the same."""
        marked = pc.replace_substring(texts, " ", MARKER).to_pylist()
        encoded = [e.ids for e in self.backend.encode_batch_fast(marked, add_special_tokens=False)]
        if self.byte_ids:
            encoded = [self._with_bytes(text) if self.unknown in ids else ids for text, ids in zip(marked, encoded)]
        # The library adds the prefix itself, though not to an empty text, which a last space then is.
        plain = [t.removeprefix(" ") for t in texts.to_pylist()] if self.prefix else texts.to_pylist()
        expected = self.library.encode(plain, num_threads=self.threads)
        if [ids or [self.library.piece_to_id(MARKER)] for ids in expected] != encoded:
            raise ValueError("the rebuilt tokenizer and the sentencepiece library disagree on a text")
        return (np.fromiter(itertools.chain.from_iterable(encoded), dtype=np.int32),
                np.fromiter(map(len, encoded), dtype=np.int32, count=len(encoded)))

    def _with_bytes(self, unit: str) -> list[int]:
        """The ids of ``unit`` with unknown characters as their bytes."""
        found = self.backend.encode(unit, add_special_tokens=False)
        return list(itertools.chain.from_iterable(
            [self.byte_ids[b] for b in unit[a:z].encode()] if i == self.unknown else [i]
            for i, (a, z) in zip(found.ids, found.offsets)))

    def decode(self, ids: np.ndarray, begins: np.ndarray) -> list[bytes]:
        """The UTF-8 texts of token ids given as ``encode`` returns them."""
        lengths = self.piece_lengths[ids]
        data = _gather(self.piece_bytes, self.piece_starts[ids], lengths).tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[begins].tolist()
        texts = (data[a:b] for a, b in itertools.pairwise(ends))
        return [t.removeprefix(b" ") for t in texts] if self.prefix else list(texts)


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + length]`` in a row, collected block by block to bound the memory for positions."""
    ends = np.cumsum(lengths)
    found = np.empty(ends[-1] if len(ends) else 0, dtype=values.dtype)
    for i in range(0, len(starts), SLICES_AT_ONCE):
        part = slice(i, i + SLICES_AT_ONCE)
        begin, end = ends[i] - lengths[i], ends[part][-1]
        found[begin:end] = values[np.repeat(starts[part] - (ends[part] - lengths[part]), lengths[part]) + np.arange(begin, end)]
    return found


@functools.lru_cache(maxsize=2)
def _codec(model: bytes, threads: int) -> Codec:
    os.environ |= {"RAYON_NUM_THREADS": str(threads), "TOKENIZERS_PARALLELISM": "true"}
    return Codec(model, threads)


def _threads(spark: SparkSession) -> int:
    """Threads of a task: the cores that Spark gives it."""
    return int(spark.sparkContext.getConf().get("spark.task.cpus", "1"))


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes, threads: int) -> Iterator[tuple]:
    """Ids and texts of slices of the batches, and their token ids and begins as ``Codec.encode`` returns them."""
    codec = _codec(model, threads)
    for batch in batches:
        for first, part in slices(batch.column("text"), SLICE_BYTES):
            yield batch.column("doc_id").slice(first, len(part)), part, *codec.encode(part)


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text by the SentencePiece model with these file contents.

    Every distinct unit is encoded by the sentencepiece library too, and a difference stops the job.
    ``round_trip`` tells whether decoding the ids gives the text again; a normaliser
    that changes texts makes it false for those.

    Returns one row per row of ``docs``: ``doc_id``, ``token_ids``, ``n_tokens``, ``round_trip``.  A
    null text counts as empty and has no tokens.
    """
    threads = _threads(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts, ids, begins in _encoded(batches, model, threads):
            decoded = _codec(model, threads).decode(ids, begins)
            same = [a == b for a, b in zip(decoded, texts.cast(pa.binary()).fill_null(b"").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids)),
                 pa.array(np.diff(begins)), pa.array(same, pa.bool_())],
                ["doc_id", "token_ids", "n_tokens", "round_trip"])

    return map_batches(identified_text(docs, id_col, text_col), run,
                       "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean")


@dataclass(frozen=True)
class TokenFormat:
    """How token ids are stored as bytes: their little-endian type, the token that ends a text, and the one that pads."""

    dtype: np.dtype
    end: int
    padding: int

    def pack(self, ids) -> bytes:
        return np.asarray(ids).astype(self.dtype).tobytes()


def token_format(model: bytes) -> TokenFormat:
    """The narrowest format for the ids of a model.  A model without a padding token pads with the unknown token."""
    library = SentencePieceProcessor(model_proto=model)
    if library.eos_id() < 0:
        raise ValueError("the model has no token that ends a text")
    return TokenFormat(np.dtype("<u2" if library.get_piece_size() <= 1 << 16 else "<u4"), library.eos_id(),
                       library.pad_id() if library.pad_id() >= 0 else library.unk_id())


def encode_to_bytes(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of ``encode_texts`` and the end token, as bytes in the model's ``token_format``.

    Returns one row per row of ``docs``: ``doc_id``, ``tokens``.
    """
    threads, form = _threads(docs.sparkSession), token_format(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, _, ids, begins in _encoded(batches, model, threads):
            # Before the place where the next text begins, each text gets its end token.
            data = form.pack(np.insert(ids, begins[1:], form.end))
            ends = (begins + np.arange(len(begins))) * form.dtype.itemsize
            tokens = pa.Array.from_buffers(pa.binary(), len(doc_ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([doc_ids, tokens], ["doc_id", "tokens"])

    return map_batches(identified_text(docs, id_col, text_col), run, "doc_id long, tokens binary")


def decode_texts(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """The texts behind token ids: ``doc_id``, ``text``.

    Null ids give a null text, no ids an empty one, and broken UTF-8 becomes U+FFFD.
    """
    threads = _threads(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model, threads)
        for batch in batches:
            column = batch.column("token_ids")
            begins = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())]).astype(np.int64)
            texts = [t.decode("utf-8", "replace") for t in codec.decode(column.flatten().to_numpy(zero_copy_only=False), begins)]
            texts = pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], ["doc_id", "text"])

    ids = encoded.select(F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).cast("array<int>").alias("token_ids"))
    return map_batches(ids, run, "doc_id long, text string")
