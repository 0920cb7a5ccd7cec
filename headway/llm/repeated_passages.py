"""Remove passages that occur more than once in a corpus.

Every window of `window` consecutive words gets a rolling hash; the corpus
counts of these hashes say which windows start in more than one place, and
overlapping repeated windows merge into the longest intervals to remove.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from headway.llm.corpus_counts import with_corpus_counts
from headway.llm.words import hash_words, run_hashes

_SCHEMA = ("doc_id bigint, n_words bigint, n_removed bigint, kept_text string, "
           "removed array<struct<start: bigint, end: bigint>>")


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Cut every word that lies in a window of words found elsewhere too.

    All places of a repeated window are cut, in the same document or another;
    windows are judged on the input. Returns one row per input row: doc_id,
    n_words, n_removed, kept_text (words left, joined by one space) and
    removed, the cut intervals as word positions with exclusive ends. A null
    or empty text has no words; a text shorter than the window keeps all.
    Repeated rows count as documents of their own.
    """
    def windows(texts: pa.ChunkedArray):
        return run_hashes(hash_words(texts), window)[0], None

    def cut(table, at, totals) -> pa.Table:
        words = hash_words(table["text"])
        _, starts = run_hashes(words, window)
        repeated = starts[(totals >= 2)[at]]
        # Cover the words of each repeated window: +1 where one starts, -1 behind it.
        n = len(words.hashes)
        steps = np.bincount(repeated, minlength=n + 1) - np.bincount(repeated + window, minlength=n + 1)
        gone = np.cumsum(steps)[:n] > 0
        removed, kept = [], []
        for i, text in enumerate(table["text"]):
            own = gone[words.first[i]:words.first[i + 1]]
            all_words = (text.as_py() or "").encode().split()  # bytes split at ASCII white space alone
            kept.append(b" ".join(compress(all_words, ~own) if own.any() else all_words))
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
            removed.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])])
        totals_before = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({
            "doc_id": table["doc_id"].cast(pa.int64()), "n_words": pa.array(np.diff(words.first)),
            "n_removed": pa.array(np.diff(totals_before[words.first])),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    return with_corpus_counts(docs, windows, cut, _SCHEMA, id_col=id_col, text_col=text_col)
