"""Heuristic quality rules, run as a short-circuit cascade that rejects the most text per unit of work first.

A document is kept if no rule rejects it, so the order of the rules never changes the outcome, only the work:
once a rule rejects a document, the later ones are not evaluated for it. The order comes from a sample, on which each
rule's running time and share of rejected rows are measured. Everything runs in built-in expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Length in words of the windows in which repetition is looked for.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for rows that fail the rule; null counts as passing."""

    name: str
    rejects: Column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The text's words: runs of characters other than ASCII white space. Null has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _covered(positions: Column) -> Column:
    """Number of words inside the windows that start at the given ascending positions."""
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        positions,
        start,
        lambda acc, p: F.struct((acc.n + F.least(F.lit(WINDOW), p - acc.last)).alias("n"), p.alias("last")),
        lambda acc: acc.n,
    )


def _repeated_starts(sorted_windows: Column) -> Column:
    """Ascending positions of the windows equal to a neighbour in hash order."""
    repeated = F.filter(
        sorted_windows,
        lambda w, k: (w.hash == F.get(sorted_windows, k - 1).hash) | (w.hash == F.get(sorted_windows, k + 1).hash),
    )
    return F.sort_array(F.transform(repeated, lambda w: w.at))


def repeated_words(word_array: Column) -> Column:
    """Number of words that lie in an eight-word window found more than once in the text, its first place included."""

    def window_hashes(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1)),
            lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]),
        )

    def count(windows: Column) -> Column:
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(by_hash, lambda s: _covered(_repeated_starts(s)))
        )

    hashes = F.transform(word_array, lambda w: F.xxhash64(w))
    return F.when(F.size(word_array) <= WINDOW, 0).otherwise(let(hashes, lambda h: let(window_hashes(h), count)))


def measures(text: Column) -> dict[str, Column]:
    """Expressions over a text column, by name. They cost nothing until a query uses them."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    word_stats = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    line_stats = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return {
        "words": word_stats,
        "lines": line_stats,
        "n_words": F.size(words(text)).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_capitals": F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long"),
        "n_chars": F.length(text).cast("long"),
    }


def base_rules(m: dict[str, Column], min_words: int = 20, max_repeat_percent: int = 30) -> list[Rule]:
    """Texts that are too short, or mostly made of repeated phrases."""
    return [
        Rule("too_few_words", m["n_words"] < min_words),
        Rule("repeated_phrases", let(m["words"], lambda w: 100 * w.n_repeat_words > max_repeat_percent * w.n_words)),
    ]


def default_rules(m: dict[str, Column]) -> list[Rule]:
    """The base rules, and rules against symbol noise, shouting and copied lines.

    The limits are wide: prose, tables and code with some symbols or a few repeated lines pass.
    """
    return [
        *base_rules(m),
        Rule("symbol_noise", m["n_symbols"] * 10 > m["n_chars"]),
        Rule("shouting", m["n_capitals"] * 2 > m["n_chars"]),
        Rule("copied_lines", let(m["lines"], lambda x: (x.n_lines >= 10) & (x.n_dup_lines * 10 > x.n_lines * 7))),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = 1000) -> list[Rule]:
    """The rules by rejected share per second, measured one by one on about ``sample_rows`` random rows of ``docs``.

    Without rows the given order stays. The sample only steers the order, so its choice can't change a verdict.
    """
    rows = docs.count()
    if rows == 0:
        return rules
    sample = stored(docs.sample(min(1.0, sample_rows / rows), seed=0))

    def measure(rejects: Column) -> tuple[float, float]:
        query = sample.agg(F.avg(F.coalesce(rejects, F.lit(False)).cast("int")))
        query.collect()  # the first run compiles the expression
        start = time.perf_counter()
        share = query.collect()[0][0] or 0.0
        return time.perf_counter() - start, share

    overhead, _ = measure(F.lit(False))
    rates = {}
    for rule in rules:
        seconds, share = measure(rule.rejects)
        rates[rule.name] = share / max(seconds - overhead, 0.001)
    return sorted(rules, key=lambda rule: -rates[rule.name])


def apply_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``failed_rule``, the first rule in the given order that rejects the row, or null if all let it pass.

    An input column of that name is replaced. Repeated rows are judged alike; an empty table stays empty.
    """
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, rule.name).otherwise(verdict)
    return docs.withColumn("failed_rule", verdict)
