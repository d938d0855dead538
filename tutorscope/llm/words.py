"""Vectorised tokenisation: hash every word of a batch of texts with NumPy.

A word is a run of bytes other than the ASCII white space characters; A-Z count
as lower case. Words are compared by 64-bit hashes, so a table of n different
words has about n * n / 2**65 expected collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 1 << 19
_BYTES = np.arange(256)
IS_WORD = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Order-sensitive hash of two adjacent parts."""
    return mix(left * np.uint64(0xA24BAED4963EE407) + right)


@lru_cache(2)
def _powers(step: int, n: int) -> np.ndarray:
    out = np.full(n, step, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset at which each begins (one more at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def word_edges(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a text's edge also ends a word."""
    inside = IS_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = at[1:] > at[:-1]
    begins[at[:-1][filled]] = inside[at[:-1][filled]]
    ends[at[1:][filled] - 1] = inside[at[1:][filled] - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hash of the bytes of each span; spans are in order and do not overlap. Without ``fold``, A-Z differ from a-z."""
    codes = _CODES[_LOWER] if fold else _CODES
    out = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        low = starts[k]
        upto = max(k + 1, int(np.searchsorted(ends, low + WINDOW, "right")))
        n = int(ends[upto - 1] - low)
        size = WINDOW if n <= WINDOW else n
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data[low : low + n]] * _powers(int(_STEP), size)[:n], out=sums[1:])
        first, last = starts[k:upto] - low, ends[k:upto] - low
        out[k:upto] = (sums[last] - sums[first]) * _powers(int(_STEP_INVERSE), size)[first]
        k = upto
    return mix(out)


def word_hashes(texts: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word (one more at the end)."""
    data, at = text_bytes(texts)
    starts, ends = word_edges(data, at)
    return hash_spans(data, starts, ends, fold), np.searchsorted(starts, at)


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words in each text."""
    data, at = text_bytes(texts)
    return np.diff(np.searchsorted(word_edges(data, at)[0], at))


def slices(table: pa.Table | pa.RecordBatch, column: str = "text", most: int = 1 << 22) -> Iterator[pa.Table]:
    """Cut a table into runs of rows whose texts hold at most ``most`` bytes, a longer text being alone."""
    sizes = pc.fill_null(pc.binary_length(table.column(column)), 0).to_numpy(zero_copy_only=False)
    total, begin = 0, 0
    for k, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield table.slice(begin, k - begin)
            total, begin = 0, k
        total += size
    if begin < len(sizes):
        yield table.slice(begin)
    pa.default_memory_pool().release_unused()  # else the worker keeps it through later jobs


def owner(first: np.ndarray) -> np.ndarray:
    """Index of the text that each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word runs and the text each is from; a shorter text gives its whole sequence."""
    counts, of = np.diff(first), owner(first)
    after = np.repeat(first[1:], counts)  # end of the word's text
    at = np.arange(len(hashes))
    run, keys, texts = hashes, [], []
    for length in range(1, width + 1):
        if length > 1:
            run = join_hashes(run[:-1], hashes[length - 1 :])
        whole = at[: len(run)] + length <= after[: len(run)]
        if length < width:
            whole &= (counts[of] == length)[: len(run)]
        keys.append(run[whole])
        texts.append(of[: len(run)][whole])
        if not len(run):
            break
    return np.concatenate(keys), np.concatenate(texts)
