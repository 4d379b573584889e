"""Data-quality operators: rule tagging, expectation counts and feed monitoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import local_time
from larder.operators.frames import union_strict


def rule(condition: Column, invalidation_type: str, reason: Column | str, level: str = "row") -> Column:
    """One quarantine rule as a struct that is NULL when the rule does not fire.

    A NULL condition does not fire.  ``level`` tells whether the rule judges
    the whole record ('row') or one of its lines ('line').
    """
    reason_col = F.lit(reason) if isinstance(reason, str) else reason
    return F.when(
        F.coalesce(condition, F.lit(False)),
        F.struct(
            reason_col.alias("Reason"),
            F.lit(invalidation_type).alias("InvalidationType"),
            F.lit(level).alias("level"),
        ),
    )


def tag_violations(df: DataFrame, rules: list[Column]) -> DataFrame:
    """One output row per rule that fires on an input row, in a single pass.

    Adds ``Reason``, ``InvalidationType`` and ``_rule_level``; rows where no
    rule fires disappear.  Rules are independent, so one input row can give
    several output rows.
    """
    fired = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return (
        df.withColumn("_fired", fired)
        .where(F.size("_fired") > 0)
        .withColumn("_rule", F.explode("_fired"))
        .drop("_fired")
        .withColumn("Reason", F.col("_rule.Reason"))
        .withColumn("InvalidationType", F.col("_rule.InvalidationType"))
        .withColumn("_rule_level", F.col("_rule.level"))
        .drop("_rule")
    )


def fired_count(rules: list[Column]) -> Column:
    """How many of ``rules`` fire on a row."""
    return F.size(F.filter(F.array(*rules), lambda r: r.isNotNull()))


def metrics_from_indicators(counted: DataFrame, category: str, generated_at: Column | None = None) -> DataFrame:
    """Feed metrics from rows of (category, ``_v`` valid count, ``_i`` invalid count)."""
    grouped = counted.groupBy(category).agg(F.sum("_v").alias("ValidRecords"), F.sum("_i").alias("InvalidRecords"))
    return metrics_from_counts(grouped.where((F.col("ValidRecords") + F.col("InvalidRecords")) > 0), category,
                               generated_at)


def expectation_counts(df: DataFrame, expectations: dict[str, Column]) -> DataFrame:
    """Pass and fail counts of named predicates; a NULL result is a failure.

    Evaluated in one aggregation over ``df``; the rows themselves are not
    filtered.  Output: ``expectation, passed, failed``.
    """
    names = list(expectations)
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.coalesce(expectations[n], F.lit(False))).alias(f"_p{i}") for i, n in enumerate(names)],
    )
    pairs = F.array(
        *[F.struct(F.lit(n).alias("expectation"), F.col(f"_p{i}").alias("passed")) for i, n in enumerate(names)]
    )
    return agg.select(F.col("_n"), F.inline(pairs)).select(
        "expectation",
        F.col("passed").cast("long").alias("passed"),
        (F.col("_n") - F.col("passed")).cast("long").alias("failed"),
    )


def affected_files(column: str = "SourceFileName") -> Column:
    """Number of distinct source files behind a group of rejects."""
    return F.count_distinct(column)


def invalid_summary(quarantine: DataFrame, category: str, first_seen: bool = True) -> DataFrame:
    """Reject counts per (date category, type, reason).

    ``InvalidCount`` rows, ``FirstSeen``/``LastSeen`` load times and
    ``AffectedFiles``, the number of distinct source files.  The distinct count
    is exact here (two-level aggregation, map-side combined); the
    incremental runners keep the same figure as mergeable state.
    """
    aggs = [F.count(F.lit(1)).alias("InvalidCount")]
    if first_seen:
        aggs.append(F.min("LoadTimestamp").alias("FirstSeen"))
    aggs += [
        F.max("LoadTimestamp").alias("LastSeen"),
        affected_files().alias("AffectedFiles"),
    ]
    return quarantine.groupBy(category, "InvalidationType", "Reason").agg(*aggs).select(
        category,
        "InvalidationType",
        "Reason",
        F.col("InvalidCount").cast("long"),
        *(["FirstSeen"] if first_seen else []),
        "LastSeen",
        F.col("AffectedFiles").cast("long"),
    )


def success_rate(valid: Column, total: Column) -> Column:
    """``round(valid / total * 100, 2)``, 0.0 when the total is 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(F.round(valid / total * 100.0, 2))


def london_now() -> Column:
    """The current instant as London wall-clock time."""
    return local_time(F.current_timestamp(), "Europe/London")


def feed_metrics(valid_categories: DataFrame, invalid_categories: DataFrame, category: str,
                 generated_at: Column | None = None) -> DataFrame:
    """Valid, invalid and total rows and success rate per date category.

    Both inputs hold one column ``category`` per valid (silver) or invalid
    (quarantine) row.  They are unioned as 0/1 indicators and summed, so the
    aggregation combines map-side.
    """
    counted = union_strict(
        valid_categories.select(category, F.lit(1).alias("_v"), F.lit(0).alias("_i")),
        invalid_categories.select(category, F.lit(0).alias("_v"), F.lit(1).alias("_i")),
    )
    return metrics_from_counts(
        counted.groupBy(category).agg(F.sum("_v").alias("ValidRecords"), F.sum("_i").alias("InvalidRecords")),
        category,
        generated_at,
    )


def metrics_from_counts(counts: DataFrame, category: str, generated_at: Column | None = None) -> DataFrame:
    valid = F.col("ValidRecords").cast("long")
    invalid = F.col("InvalidRecords").cast("long")
    return counts.select(
        category,
        valid.alias("ValidRecords"),
        invalid.alias("InvalidRecords"),
        (valid + invalid).alias("TotalRecords"),
        success_rate(valid, valid + invalid).alias("SuccessRate"),
        (generated_at if generated_at is not None else london_now()).alias("MetricsGeneratedAt"),
    )


def unknown_if_empty(c: Column) -> Column:
    """Map an empty or NULL category to 'UNKNOWN'."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit("UNKNOWN")).otherwise(c)


def scorecard(metrics_by_feed: dict[str, DataFrame], target: float = 95.0) -> DataFrame:
    """Feed metrics of several feeds in one table, flagging rates below ``target``."""
    parts = []
    for feed, df in metrics_by_feed.items():
        category = df.columns[0]
        parts.append(df.select(
            F.lit(feed).alias("feed"), F.col(category).alias("date_category"), "ValidRecords", "InvalidRecords",
            "TotalRecords", "SuccessRate", (F.col("SuccessRate") < F.lit(target)).alias("below_target"),
        ))
    return union_strict(*parts)


def reconciliation(outcomes: dict[str, DataFrame]) -> DataFrame:
    """Where each feed's records ended up, per folder date: in silver, in quarantine, in both or in neither.

    ``outcomes`` holds per feed one row (ProcessingDate, accepted, quarantined) for every landed record.
    """
    accepted, quarantined = F.col("accepted"), F.col("quarantined")
    return union_strict(*(rows.groupBy(F.lit(feed).alias("feed"), "ProcessingDate").agg(
        F.count("*").alias("records"),
        F.count_if(accepted & ~quarantined).alias("accepted_only"), F.count_if(~accepted & quarantined).alias("quarantined_only"),
        F.count_if(accepted & quarantined).alias("both"), F.count_if(~accepted & ~quarantined).alias("neither"),
    ) for feed, rows in outcomes.items()))
