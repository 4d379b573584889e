"""Lookups of facts against dimensions.

Joins are written without broadcast hints.  Spark broadcasts a side on its
own only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and, with adaptive execution, when
the measured size after a shuffle is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``; a larger dimension falls
back to a shuffled join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import utc_date

#: Columns of a dimension that keeps what was known earlier: the days from and until which a row was the current one.
KNOWN_FROM, KNOWN_UNTIL = "known_from", "known_until"


def with_dimension(facts: DataFrame, dim: DataFrame, key: str | list[str], prefix: str, columns: list[str] | None = None,
                   loaded: str = "LoadTimestamp") -> DataFrame:
    """Left-join ``columns`` of ``dim`` (all by default) on ``key``; they get ``prefix``.

    Adds ``<prefix>known``: true when a dimension row matched.  The key must
    be unique in ``dim`` (one current version per key).  If ``dim`` has the
    columns ``known_from`` and ``known_until``, each fact meets the row that was
    known on the UTC day it was loaded, and the key must be unique on each day.
    """
    keys = [key] if isinstance(key, str) else list(key)
    timed = KNOWN_FROM in dim.columns
    span = [KNOWN_FROM, KNOWN_UNTIL] if timed else []
    renamed = dim.select(
        *[F.col(k).alias(f"{prefix}{k}") for k in keys + span],
        *[F.col(c).alias(f"{prefix}{c}") for c in columns or dim.columns if c not in keys + span],
        F.lit(True).alias(f"{prefix}known"),
    )
    cond = reduce(lambda a, b: a & b, (facts[k] == renamed[f"{prefix}{k}"] for k in keys))
    if timed:
        day, until = utc_date(facts[loaded]), renamed[f"{prefix}{KNOWN_UNTIL}"]
        cond = cond & (day >= renamed[f"{prefix}{KNOWN_FROM}"]) & (until.isNull() | (day < until))
    joined = facts.join(renamed, cond, "left")
    return joined.withColumn(f"{prefix}known", F.coalesce(F.col(f"{prefix}known"), F.lit(False))).drop(
        *[f"{prefix}{k}" for k in keys + span]
    )


def with_changed_keys(facts: DataFrame, before: dict[str, DataFrame], after: dict[str, DataFrame], key: str = "ProductID") -> DataFrame:
    """The facts whose key has another row in any dimension ``after`` than ``before``."""
    changed = [after[name].select(*rows.columns).exceptAll(rows).select(key).union(rows.exceptAll(after[name].select(*rows.columns)).select(key))
               for name, rows in before.items() if after[name] is not rows]
    keys = reduce(DataFrame.union, changed, facts.select(key).where(F.lit(False))).distinct()
    return facts.join(keys, key, "left_semi").select(*facts.columns)
