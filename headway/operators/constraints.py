"""Key uniqueness, required columns and cast checks, run before a table is written.

Parquet tables enforce neither primary keys nor NOT NULL, so each write is
preceded by one aggregation per table: group by the key (a null key is a
value), count rows per key, then count keys held by more than one row and
nulls per required column. Partial aggregation makes a hot key cheap.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "table_name string, check_name string, violations bigint"


@dataclass(frozen=True)
class Constraints:
    """What must hold for a table before it is written."""

    key: list[str]
    required: list[str]
    # Columns whose cast from text failed, flagged by boolean `_bad_<column>` columns.
    casts: list[str] = field(default_factory=list)


def check_table(name: str, df: DataFrame, rules: Constraints) -> DataFrame:
    """One row per check: 'primary_key', 'not_null:<column>' and, for loads,
    'cast:<column>', with the number of violations (0 included)."""
    required = list(dict.fromkeys(rules.key + rules.required))
    per_key = df.groupBy(*rules.key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(required)],
        *[F.count_if(F.col(f"_bad_{c}")).alias(f"_cast_{i}") for i, c in enumerate(rules.casts)],
    )
    totals = per_key.agg(
        F.count_if(F.col("_rows") > 1).alias("primary_key"),
        *[F.sum(f"_null_{i}").alias(f"not_null:{c}") for i, c in enumerate(required)],
        *[F.sum(f"_cast_{i}").alias(f"cast:{c}") for i, c in enumerate(rules.casts)],
    )
    checks = ["primary_key"] + [f"not_null:{c}" for c in required] + [f"cast:{c}" for c in rules.casts]
    pairs = F.array(*[F.struct(F.lit(c).alias("check_name"),
                               F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias("violations"))
                      for c in checks])
    return (totals.select(F.explode(pairs).alias("c"))
            .select(F.lit(name).alias("table_name"), "c.check_name", "c.violations"))


def check_tables(tables: dict[str, tuple[DataFrame, Constraints]]) -> DataFrame:
    """check_table for several tables, as one report."""
    reports = [check_table(name, df, rules) for name, (df, rules) in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), reports)


def violations(report: DataFrame) -> dict[str, int]:
    """Total violations per table of a (small) report."""
    rows = report.groupBy("table_name").agg(F.sum("violations").alias("v")).collect()
    return {r["table_name"]: int(r["v"] or 0) for r in rows}
