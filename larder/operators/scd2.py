"""Type-2 slowly changing dimensions built from a change feed.

A change feed holds keyed rows with a sequence column (the version's start)
and a delete marker.  ``scd2_history`` turns it into version history with
half-open ``[__START_AT, __END_AT)`` intervals; a NULL end means the version
is current.

Rules:

1. Rows with a NULL key part or sequence are ignored.
2. Per (key, sequence) one row survives: the greatest tie-breaker tuple
   (for staged master data: latest ``ingested_at``, then greatest
   ``source_file`` and ``sheet_name``), then the greatest payload hash.
3. Ordered by sequence, a row whose delete status and payload equal the
   previous row's (NULLs equal) adds nothing and is dropped, so re-uploads of
   unchanged data create no versions.
4. Every remaining row opens a version that ends where the next remaining row
   starts.  Delete rows are removed last, so a delete closes a version and
   opens none; a later insert reopens the key after a gap.

Each key's changes are handled in periods of ``PERIOD``, and only the last state
and the first start of a period pass on to its neighbours.  So a key with a
large share of all changes is spread over as many tasks as it has periods.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import utc_date
from larder.operators.frames import keep_greatest
from larder.operators.lookups import KNOWN_FROM, KNOWN_UNTIL

START = "__START_AT"
END = "__END_AT"
#: Changes of one key within one such period are sorted together.
PERIOD = "month"


def scd2_history(
    changes: DataFrame,
    keys: list[str],
    sequence_by: str,
    is_delete: Column,
    payload: list[str],
    tie_breakers: list[str],
) -> DataFrame:
    """Version history of ``changes``: ``keys + payload + [__START_AT, __END_AT]``."""
    not_null = reduce(lambda a, k: a & F.col(k).isNotNull(), keys, F.col(sequence_by).isNotNull())
    rows = changes.where(not_null).select(
        *keys,
        sequence_by,
        *payload,
        *[c for c in tie_breakers if c not in keys and c not in payload and c != sequence_by],
        is_delete.alias("_is_delete"),
        F.xxhash64(is_delete, *[F.col(p) for p in payload]).alias("_payload_hash"),
    )
    part = [*keys, "_period"]
    within, across = Window.partitionBy(*part).orderBy(sequence_by), Window.partitionBy(*keys).orderBy("_period")
    state = F.struct("_is_delete", *payload)
    # 2. one winner per (key, sequence), combined map-side.
    winners = keep_greatest(rows, [*keys, sequence_by], [*tie_breakers, "_payload_hash"]).select(
        *keys, sequence_by, *payload, "_is_delete", F.date_trunc(PERIOD, sequence_by).alias("_period"))
    # 3. drop rows equal to the previous one, which may stand in an earlier period.
    before = winners.groupBy(*part).agg(F.max_by(state, sequence_by).alias("_last")).select(
        *part, F.lag("_last").over(across).alias("_before"))
    changed = winners.join(before, part).withColumn("_previous", F.coalesce(F.lag(state).over(within), "_before")).where(
        ~F.col("_previous").eqNullSafe(state)).drop("_previous", "_before")
    # 4. each remaining row opens a version; deletes only close one.
    after = changed.groupBy(*part).agg(F.min(sequence_by).alias("_first")).select(
        *part, F.lead("_first").over(across).alias("_after"))
    versions = changed.join(after, part).withColumn(END, F.coalesce(F.lead(sequence_by).over(within), "_after"))
    return versions.where(~F.col("_is_delete")).select(*keys, *payload, F.col(sequence_by).alias(START), END)


def known_versions(
    changes: DataFrame,
    keys: list[str],
    sequence_by: str,
    is_delete: Column,
    payload: list[str],
    tie_breakers: list[str],
    known_at: str = "ingested_at",
) -> DataFrame:
    """The open version of each key as it was known on each day: ``keys + payload + [known_from, known_until]``.

    On any day the open version is the change with the greatest sequence among
    those that had come in by its end, with the tie rule of :func:`scd2_history`;
    a delete leaves none.  Changes are reduced to one a key and day first, so a
    key has at most as many rows as there are days.
    """
    rows = changes.where(reduce(lambda a, k: a & F.col(k).isNotNull(), keys, F.col(sequence_by).isNotNull()))
    change = F.struct(sequence_by, *tie_breakers, F.xxhash64(is_delete, *payload).alias("_payload_hash"),
                      *(F.col(p).alias(f"_{p}") for p in payload), is_delete.alias("_is_delete"))
    daily = rows.groupBy(*keys, utc_date(F.col(known_at)).alias(KNOWN_FROM)).agg(F.max(change).alias("_last"))
    by_day = Window.partitionBy(*keys).orderBy(KNOWN_FROM)
    best = daily.withColumn("_best", F.max("_last").over(by_day)).withColumn("_before", F.lag("_best").over(by_day)).where(
        ~F.col("_best").eqNullSafe(F.col("_before")))
    return best.withColumn(KNOWN_UNTIL, F.lead(KNOWN_FROM).over(by_day)).where(~F.col("_best._is_delete")).select(
        *keys, *(F.col(f"_best._{p}").alias(p) for p in payload), KNOWN_FROM, KNOWN_UNTIL)


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.where(F.col(END).isNull())


def versions_as_of(history: DataFrame, instant: Column) -> DataFrame:
    """Versions valid at ``instant``: ``__START_AT <= instant < __END_AT`` (open end allowed)."""
    return history.where((F.col(START) <= instant) & (F.col(END).isNull() | (F.col(END) > instant)))


def with_version_at(rows: DataFrame, history: DataFrame, keys: list[str], at: Column, values: dict[str, str]) -> DataFrame:
    """``rows`` with values of the version in force at ``at`` under new names; NULL where none is.

    Versions are laid out by the quarters that they cover, so a row meets those
    of its own quarter only, however long the history of its key is.  After the
    last quarter in which any version starts or ends nothing changes: later rows
    count to that quarter, and open versions reach up to it.  So all rows are
    shuffled only once.
    """
    quarter = lambda c: F.year(c) * 4 + F.quarter(c)
    last = history.agg(F.max(F.greatest(quarter(F.col(START)), quarter(F.col(END))))).scalar()
    versions = history.select(*keys, START, END, F.struct(*(F.col(c).alias(new) for c, new in values.items())).alias("version"), last.alias("last")).select(
        *keys, START, END, "version", F.explode(F.sequence(quarter(F.col(START)), F.coalesce(quarter(F.col(END)), "last"))).alias("quarter")).alias("versions")
    timed = rows.select(F.struct("*").alias("row"), at.alias("at"), F.when(quarter(at) > last, last).otherwise(quarter(at)).alias("quarter")).alias("timed")
    of_key = reduce(lambda a, b: a & b, (F.col(f"timed.row.{k}") == F.col(f"versions.{k}") for k in keys))
    in_force = (F.col(f"versions.{START}") <= F.col("timed.at")) & (F.col(f"versions.{END}").isNull() | (F.col("timed.at") < F.col(f"versions.{END}")))
    found = timed.join(versions, of_key & (F.col("timed.quarter") == F.col("versions.quarter")) & in_force, "left")
    return found.select("timed.row.*", "version").select(*rows.columns, "version.*")
