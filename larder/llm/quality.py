"""Quality rules: text measures and a threshold table, compiled into one projection.

Everything is a built-in Spark expression over the row's own text, so a scan
measures and judges documents without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
#: Frequent short words of running English, French, German and Spanish text.
STOP_WORDS = """
the of and to in that is was for it with as be on by are this
de la le les des et un une du en que qui dans pour est au sur
der die das und in den von zu mit sich des auf ist im dem nicht ein eine
de la que el en y a los se del las un por con no una su para es al lo
""".split()


class Rule(NamedTuple):
    """A document fails when the measure lies outside [least, most]."""

    name: str
    measure: str
    least: float | None
    most: float | None


#: Measures are SQL over the columns that :func:`with_measures` makes.
RULES = (
    Rule("too_short", "n_words", 50, None),
    Rule("repeats_itself", "n_repeat_words / n_words", None, 0.5),
    Rule("word_length", "word_chars / n_words", 2, 12),
    Rule("symbols", "n_symbols / n_words", None, 0.1),
    Rule("exclamations", "n_exclamations / n_words", None, 0.2),
    Rule("stop_words", "n_stop_words", 2, None),
    Rule("repeated_lines", "n_dup_lines / n_lines", None, 0.5),
)
BASE_RULES = ("too_short", "repeats_itself")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, pattern: str) -> Column:
    return (F.size(F.split(text, pattern)) - 1).cast("long")


def _repeat_words(words: Column) -> Column:
    """Words that lie in a 3-word window found at least twice."""
    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = lambda s: F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
        starts = _let(ordered, lambda s: F.sort_array(F.transform(repeated(s), lambda x: x["i"])))
        return _let(starts, lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with counts of words, characters, symbols and lines (long); a null text counts as ''."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, "[\\x20\\x09-\\x0D]+"), "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    measured = _let(F.struct(words.alias("words"), lines.alias("lines")), lambda t: F.struct(
        F.size(t["words"]).cast("long").alias("n_words"),
        F.length(F.concat_ws("", t["words"])).cast("long").alias("word_chars"),
        F.size(t["lines"]).cast("long").alias("n_lines"),
        (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("long").alias("n_dup_lines"),
        _let(t["words"], _repeat_words).alias("n_repeat_words"),
        F.size(F.array_intersect(F.transform(t["words"], F.lower), F.array(*map(F.lit, dict.fromkeys(STOP_WORDS))))).cast("long").alias("n_stop_words"),
    ))
    name = "_measured"
    while name in docs.columns:
        name = f"_{name}"
    out = docs.withColumn(name, measured)
    counts = {c: F.col(name)[c] for c in ("n_words", "word_chars", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")}
    counts |= {"n_symbols": _count(body, SYMBOLS), "n_exclamations": _count(body, "!")}
    return out.withColumns(counts).drop(name)


def broken_rules(rules=RULES) -> Column:
    """Names of the rules that a measured document breaks; a measure that can't be taken breaks none."""
    checks = []
    for rule in rules:
        value = F.expr(f"try_divide({', '.join(rule.measure.split(' / '))})" if " / " in rule.measure else rule.measure)
        outside = [value < rule.least] if rule.least is not None else []
        outside += [value > rule.most] if rule.most is not None else []
        for broken in outside:
            checks.append(F.when(broken, F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def judged(docs: DataFrame, rules=RULES, text: str = "text", into: str = "broken_rules") -> DataFrame:
    """Documents with their measures and the rules they break; columns of those names are replaced."""
    return with_measures(docs, text).withColumn(into, broken_rules(rules))
