"""Words of Arrow text columns and hashes of runs of words, in numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. All of these are single bytes in UTF-8,
so words are found without decoding. A hash is a polynomial over the bytes of
a word (or over the words of a run) modulo 2^64: prefix sums give the hash of
any stretch in constant time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 3  # odd, so that it has an inverse modulo 2^64
_SLICE_BYTES = (1 << 20) - 2  # text hashed at a time, which bounds the scratch arrays and tables


_kept: dict = {}


def worker_cache(key, make):
    """An object that a Python worker keeps between tasks. Only the latest key's
    is kept, so that operators don't add up in a worker that serves several."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLD_CASE = np.arange(256, dtype=np.uint8)
_FOLD_CASE[ord("A"):ord("Z") + 1] += 32
_FOLDED_CODES = _BYTE_CODES[_FOLD_CASE]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse; kept and grown on demand."""
    if "up" not in _powers or len(_powers["up"]) <= n:
        size = max(1 << 12, 1 << int(n + 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _prefix_sums(codes: np.ndarray) -> np.ndarray:
    up, _ = _power_table(len(codes))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return sums


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column end to end, and len + 1 offsets; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(offsets: np.ndarray, most_bytes: int = _SLICE_BYTES):
    """Cut texts into groups of about `most_bytes` at most, a text at least: pairs (first, end)."""
    at = 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield at, end
        at = end


def bounded_batches(batches, column: str = "text", most_bytes: int = 4 * _SLICE_BYTES):
    """Cut record batches so that each has little text or one row, which bounds a worker's memory."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        for at, end in text_slices(np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), most_bytes):
            yield batch.slice(at, end - at)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts begin and end in their bytes; texts begin and end at `bounds`."""
    space = _IS_SPACE[data]
    # before[i], after[i]: a space or the edge of a text lies there next to byte i.
    before, after = np.ones(len(data) + 1, dtype=bool), np.ones(len(data) + 1, dtype=bool)
    before[1:], after[:-1] = space, space
    before[bounds] = after[bounds] = True
    return np.flatnonzero(before[:-1] & ~space), np.flatnonzero(after[1:] & ~space) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of stretches of bytes."""
    sums = _prefix_sums((_FOLDED_CODES if fold_case else _BYTE_CODES)[data])
    return mix((sums[ends] - sums[starts]) * _power_table(len(data))[1][starts])


@dataclass
class Words:
    """Words of several texts in order: `hashes` of all, and `first[i]`, the
    number of words before text i (one more entry closes the last text)."""

    hashes: np.ndarray
    first: np.ndarray


def hash_words(column: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> Words:
    """Hash every word of every text; `fold_case` reads A-Z as a-z."""
    data, offsets = text_bytes(column)
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for at, end in text_slices(offsets):
        part, bounds = data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        starts, ends = word_spans(part, bounds)
        hashes.append(hash_spans(part, starts, ends, fold_case))
        counts.append(np.diff(np.searchsorted(starts, bounds)))
    return Words(np.concatenate(hashes), np.cumsum(np.concatenate(counts)))


def run_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `length` consecutive words of one text, and the
    index in `words.hashes` at which each run starts."""
    n = len(words.hashes)
    if n < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    room = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)  # words left in the text
    starts = np.flatnonzero(room >= length)
    sums = _prefix_sums(words.hashes)
    _, down = _power_table(n)
    return mix((sums[starts + length] - sums[starts]) * down[starts] + np.uint64(length)), starts
