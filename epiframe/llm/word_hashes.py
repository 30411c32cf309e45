"""Hashes of the words of a batch of texts, computed with numpy on the UTF-8 bytes.

The bytes of a word are summed with position weights modulo 2**64.  Upper-case ASCII letters
hash as their lower-case forms; all other bytes count as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
# Bytes hashed at once; a longer word makes its own block longer.
BLOCK_BYTES = 1 << 19

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every bit of ``x`` over the whole 64-bit result (the splitmix64 finaliser)."""
    x = x + U64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_MULTIPLIER = 0xD6E8FEB86659FD93
_LETTERS = mix(np.arange(256, dtype=U64), seed=7)
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]


class _Powers:
    """Powers of the multiplier and of its inverse, extended when a longer block needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            size = len(self.up)
            up, down = pow(_MULTIPLIER, size, 2**64), pow(_MULTIPLIER, -size, 2**64)
            self.up = np.concatenate([self.up, self.up * U64(up)])
            self.down = np.concatenate([self.down, self.down * U64(down)])
        return self.up, self.down


_POWERS = _Powers()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows; nulls are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None or len(offsets) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end (exclusive); no word crosses a row's border."""
    word = np.append(~separators[data], False)
    before = np.empty(len(word), dtype=bool)
    before[0], before[1:] = False, word[:-1]
    border = np.zeros(len(word), dtype=bool)
    border[offsets] = True
    return np.flatnonzero(word & (~before | border)), np.flatnonzero(before & (~word | border))


def hashed_words(data: np.ndarray, offsets: np.ndarray,
                 separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all rows in order, the n + 1 positions at which each row's words begin, and the byte spans."""
    starts, ends = word_spans(data, offsets, separators)
    hashes = np.empty(len(starts), dtype=U64)
    done = 0
    while done < len(starts):
        base = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        block = data[base:ends[upto - 1]]
        up, down = _POWERS.upto(len(block))
        weighted = _LETTERS[block] * up[:len(block)]
        weighted[separators[block]] = 0
        at = starts[done:upto] - base
        hashes[done:upto] = np.add.reduceat(weighted, at) * down[at]
        done = upto
    return mix(hashes), np.searchsorted(starts, offsets), starts, ends


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; a shorter text is one run, an empty one has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, dtype=U64)
    for k in range(size):
        total = total * U64(_MULTIPLIER) + words[k:k + n]
    return mix(total, seed=1)


def slices(column: pa.Array, most_bytes: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a string column of about ``most_bytes`` each (one row at least), with their first row."""
    sizes = np.diff(text_bytes(column)[1])
    start, total = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if i > start and total + n > most_bytes:
            yield start, column.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(column):
        yield start, column.slice(start)


def texts_of(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and word hashes of each text of a column, in order."""
    for first, part in slices(column):
        hashes, rows, _, _ = hashed_words(*text_bytes(part))
        for i in range(len(part)):
            yield first + i, hashes[rows[i]:rows[i + 1]]
