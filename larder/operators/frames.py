"""Small DataFrame operators shared by the feeds and reports."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``."""
    return df.dropna(subset=columns)


def filter_rules(df: DataFrame, predicates: list[Column]) -> DataFrame:
    """Keep rows where every predicate is true (a NULL result drops the row)."""
    return df.where(reduce(lambda a, b: a & b, predicates, F.lit(True)))


def on_date(df: DataFrame, column: str, day: dt.date) -> DataFrame:
    """Rows of one business day; on a partition column this prunes the scan."""
    return df.where(F.col(column) == F.lit(day))


def since_mark(df: DataFrame, mark, column: str = "LoadTimestamp") -> DataFrame:
    """Rows loaded strictly after a high-water mark (none when the mark is unknown)."""
    return df.where(F.col(column) > F.lit(mark)) if mark is not None else df.where(F.lit(False))


def union_padded(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column missing from one input is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_strict(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name over inputs with the same columns."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def keep_greatest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULL lowest).

    A ``max_by`` aggregate, so rows are combined map-side and a key with many
    rows (or many copies of one row) never lands whole in one task.  Rows
    tied on the whole ``order`` tuple must be interchangeable.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order])).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def keep_least(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (NULL lowest), as a ``min_by`` aggregate."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*others), F.struct(*[F.col(c) for c in order])).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
