"""Joins with a side that is usually, but not provably, small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.session import ensure_checkpoint_dir

BROADCAST_ROWS = 200_000


def join_measured(rows: DataFrame, side: DataFrame, on: str | list[str] | Column, how: str = "inner",
                  most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join with `side` after counting it: broadcast up to `most_rows` rows, shuffled beyond.

    `side` is computed once and kept in the checkpoint folder. Its rows should be narrow.
    """
    ensure_checkpoint_dir(side.sparkSession)
    side = side.checkpoint()
    return rows.join(F.broadcast(side) if side.count() <= most_rows else side, on, how)
