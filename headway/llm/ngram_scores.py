"""Score documents with an n-gram language model counted on their own corpus.

Scores follow stupid backoff: the share of a context's occurrences that the
word follows, or, where that n-gram is unseen, a fixed factor times the score
with a shorter context. Counts leave out the scored document itself, so a
text is judged by what all the others hold, and unusual text scores low.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from headway.llm.corpus_counts import with_corpus_counts
from headway.llm.words import Words, hash_words, run_hashes

_SCHEMA = "doc_id bigint, n_words bigint, log10_score double, mean_log10 double, seen_share double"
_ALL_WORDS = np.uint64(0)  # the empty n-gram, which occurs once per word


def _documents(words: Words) -> np.ndarray:
    """The index of the document that each word is in."""
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def _elsewhere(words: Words, starts: list[np.ndarray], at: np.ndarray, totals: np.ndarray) -> list[np.ndarray]:
    """Occurrences in other documents of the n-grams that start at each word, by n-gram length.

    `starts` has, by length, the words at which the counted n-grams start.
    """
    doc, found, done = _documents(words), [], 0
    for first in starts:
        own = at[done:done + len(first)]
        _, pair, often = np.unique(doc[first] * len(totals) + own, return_inverse=True, return_counts=True)
        others = np.zeros(len(doc), dtype=np.int64)
        others[first] = totals[own] - often[pair]
        found.append(others)
        done += len(first)
    return found


def score_documents(docs: DataFrame, order: int = 3, backoff: float = 0.4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each document by the n-grams (up to `order` words) of all others.

    Words are lower-cased (A-Z). Returns one row per input row: doc_id,
    n_words, log10_score (sum over its words), mean_log10 (that per word) and
    seen_share (words whose longest n-gram occurs in another document). A
    word that no other document has scores as half an occurrence. Without
    words the sum is 0 and the mean and share are null.

    Words and pairs are counted first. A longer n-gram can occur in another
    document only if all its pairs do, so only such n-grams are counted next.
    """
    short = range(1, min(order, 2) + 1)

    def features(texts: pa.ChunkedArray):
        words = hash_words(texts, fold_case=True)
        hashes = np.concatenate([run_hashes(words, n)[0] for n in short] + [[_ALL_WORDS]]).astype(np.uint64)
        weights = np.ones(len(hashes))
        weights[-1] = len(words.hashes)
        return hashes, weights

    def short_counts(words: Words, at: np.ndarray, totals: np.ndarray) -> list[np.ndarray]:
        return _elsewhere(words, [run_hashes(words, n)[1] for n in short], at, totals)

    def long_grams(words: Words, pairs: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Hashes and starts, by length, of the n-grams whose pairs all occur in other documents."""
        kept = []
        for n in range(3, order + 1):
            hashes, starts = run_hashes(words, n)
            possible = np.all([pairs[starts + i] > 0 for i in range(n - 1)], axis=0)
            kept.append((hashes[possible], starts[possible]))
        return kept

    def later(table: pa.Table, at: np.ndarray, totals: np.ndarray) -> np.ndarray:
        words = hash_words(table["text"], fold_case=True)
        return np.concatenate([hashes for hashes, _ in long_grams(words, short_counts(words, at, totals)[1])])

    def score(table: pa.Table, at, totals, long_at=None, long_totals=None) -> pa.Table:
        words = hash_words(table["text"], fold_case=True)
        n_words, doc = np.diff(words.first), _documents(words)
        elsewhere = short_counts(words, at, totals)
        if order > 2:
            starts = [first for _, first in long_grams(words, elsewhere[1])]
            elsewhere += _elsewhere(words, starts, long_at, long_totals)
        all_others = totals[at[-1]] - n_words[doc] if len(doc) else np.zeros(0)
        value = np.maximum(elsewhere[0], 0.5) / np.maximum(all_others, 1)
        seen = elsewhere[0] > 0
        position = np.arange(len(doc)) - words.first[doc]
        for n in range(2, order + 1):
            ends = np.flatnonzero(position >= n - 1)
            gram, context = elsewhere[n - 1][ends - n + 1], elsewhere[n - 2][ends - n + 1]
            value[ends] = np.where(gram > 0, gram / np.maximum(context, 1), backoff * value[ends])
            seen[ends] = gram > 0
        sums = np.bincount(doc, np.log10(np.minimum(value, 1.0)), len(n_words))
        empty = n_words == 0
        per_word = np.maximum(n_words, 1)
        return pa.table({
            "doc_id": table["doc_id"].cast(pa.int64()), "n_words": pa.array(n_words),
            "log10_score": pa.array(sums), "mean_log10": pa.array(sums / per_word, mask=empty),
            "seen_share": pa.array(np.bincount(doc, seen, len(n_words)) / per_word, mask=empty)})

    return with_corpus_counts(docs, features, score, _SCHEMA, later if order > 2 else None, id_col, text_col)
