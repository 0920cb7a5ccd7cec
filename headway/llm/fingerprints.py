"""Fingerprints of texts from prefix polynomial hashes.

The prefix array of a text holds the hash of each of its beginnings modulo a
prime. Two entries give the hash of any span, so spans compare in constant
time and binary search finds how far two texts agree from given places on. A
fingerprint keeps, for each of 64 classes of window hashes, the smallest
hash over all windows of the text: texts with windows in common agree in
about that share of classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.words import bounded_batches, mix

_PRIME = np.uint64((1 << 31) - 1)
_BASES = (1_000_003, 48_271_213)  # two hashes of 31 bits each
_DOWN = tuple(pow(base, -1, int(_PRIME)) for base in _BASES)
_CLASSES, _DIGITS = 64, 8
_EMPTY = "-" * _DIGITS

_tables: dict[int, np.ndarray] = {}


def _reduce(x: np.ndarray) -> np.ndarray:
    """x modulo 2^31 - 1, for x below 2^63: the prime lets shifts replace division."""
    for _ in range(2):
        high = x >> np.uint64(31)
        x = x & _PRIME
        x += high
    return np.minimum(x, x - _PRIME)  # below the prime the difference wraps around and is the larger


def _powers(base: int, n: int) -> np.ndarray:
    table = _tables.get(base, np.array([1], dtype=np.uint64))
    while len(table) <= n:
        step = np.uint64(pow(base, len(table), int(_PRIME)))
        table = np.concatenate([table, _reduce(table * step)])
    _tables[base] = table
    return table


def _least_by_class(hashes: np.ndarray) -> np.ndarray:
    """The smallest upper half of the hashes in each class; 2^32 for a class without any."""
    least = np.full(_CLASSES, 1 << 32, dtype=np.uint64)
    np.minimum.at(least, (hashes & np.uint64(_CLASSES - 1)).astype(np.intp), hashes >> np.uint64(32))
    return least


class PrefixHashes:
    """Hashes of all spans of a text, by code point."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self._sums = []
        small = self.length * int(codes.max(initial=1)) < 1 << 32  # then a sum of products stays below 2^63
        for base in _BASES:
            sums = np.zeros(len(codes) + 1, dtype=np.uint64)
            products = codes * _powers(base, len(codes))[:len(codes)]
            np.cumsum(products if small else _reduce(products), out=sums[1:])
            self._sums.append(_reduce(sums))

    def spans(self, start: int, end: int, length: int) -> np.ndarray:
        """Hashes of the spans of `length` code points that begin at start ... end - 1."""
        halves = []
        for base, sums in zip(_DOWN, self._sums):
            part = sums[start + length:end + length] + _PRIME
            part -= sums[start:end]
            part *= _powers(base, self.length)[start:end]
            halves.append(_reduce(part))
        return (halves[0] << np.uint64(31)) | halves[1]

    def span(self, start: int, length: int) -> int:
        """The hash of `length` code points from `start` on."""
        return int(self.spans(start, start + 1, length)[0])

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points agree from the two places on, by binary search."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self, window: int) -> str:
        if not self.length:
            return _EMPTY * _CLASSES
        window = min(window, self.length)
        hashes = mix(self.spans(0, self.length - window + 1, window))
        # Small hashes alone nearly always fill every class, and then hold its smallest one.
        limit = min((1 << 64) - 1, 24 * _CLASSES * (1 << 64) // len(hashes))
        least = _least_by_class(hashes[hashes < np.uint64(limit)])
        if (least >> np.uint64(32)).any():
            least = _least_by_class(hashes)
        return "".join(_EMPTY if x >> 32 else f"{x:08x}" for x in least.tolist())


def add_fingerprints(rows: DataFrame, texts: dict[str, str], common_start: tuple[str, str, str] | None = None,
                     window: int = 24) -> DataFrame:
    """Add a fingerprint column for each text column: `texts` maps the one to the other.

    `common_start` = (text column, text column, name) also adds the number of
    code points with which both texts begin. Null reads as empty; an empty
    text's fingerprint equals only those of empty texts. Text columns are
    dropped, other columns stay.
    """
    keep = [f for f in rows.schema.fields if f.name not in texts]
    added = [T.StructField(name, T.StringType()) for name in texts.values()]
    if common_start:
        added.append(T.StructField(common_start[2], T.LongType()))

    def hashed(batches):
        for batch in bounded_batches(batches, next(iter(texts))):
            out = {name: [] for name in texts.values()}
            agree = []
            known: dict[str, tuple[PrefixHashes, str]] = {}  # neighbouring rows often share a text
            for values in zip(*(batch[c].to_pylist() for c in texts)):
                now = {}
                for column, text in zip(texts, values):
                    text = text or ""
                    if text not in now:
                        hashes = known[text] if text in known else None
                        now[text] = hashes or ((h := PrefixHashes(text)), h.fingerprint(window))
                    out[texts[column]].append(now[text][1])
                if common_start:
                    one, two = (now[values[list(texts).index(c)] or ""][0] for c in common_start[:2])
                    agree.append(one.common_extension(0, two, 0))
                known = now
            columns = [batch[f.name] for f in keep] + [pa.array(v, pa.string()) for v in out.values()]
            names = [f.name for f in keep] + list(out)
            if common_start:
                columns.append(pa.array(agree, pa.int64()))
                names.append(common_start[2])
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(hashed, T.StructType(keep + added))


def likeness(one: Column, other: Column) -> Column:
    """About which share of their windows two texts have in common, from their fingerprints: 0 to 1."""
    values = lambda text: F.regexp_extract_all(F.coalesce(text, F.lit(_EMPTY * _CLASSES)), F.lit(f".{{{_DIGITS}}}"), F.lit(0))
    # Of each class: 0 if its values differ, 1 if they are the same, 2 if neither text has one.
    found = F.zip_with(values(one), values(other), lambda a, b: F.when(a != b, 0).when(a != _EMPTY, 1).otherwise(2))
    count = lambda classes, kind: _CLASSES - F.size(F.array_remove(classes, kind))
    # same / filled estimates common windows over all windows of either text; this is their share in one text.
    share = lambda same, empty: 2.0 * same / (same + _CLASSES - empty)
    # Within an array of one element, the classes are compared once and counted twice.
    return F.when(one == other, 1.0).otherwise(F.transform(F.array(found), lambda x: share(count(x, 1), count(x, 2)))[0])
