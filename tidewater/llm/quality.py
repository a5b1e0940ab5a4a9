"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once for each document; the ledger stores what was measured
and one bit for each rule failed. A policy is a named set of rules, so changing a
policy or asking what a rule contributes needs the bits alone and never the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import tables

#: Each rule's failure condition over the measurements. A rule's bit is its place here; add new ones at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"],
    "odd_word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 12 * m["n_words"]),
    "shouting": lambda m: 2 * m["n_capitals"] > m["word_chars"],
}

#: Versioned policies: the rules whose failure rejects a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "web-1": tuple(RULES),
}

WINDOW_WORDS = 3


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where it stands inside a lambda or a filter."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _removed(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def _repeat_words(words: Column) -> Column:
    """How many words stand in windows that occur more than once."""
    last = F.size(words) - WINDOW_WORDS
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))))

    def inside(s: Column) -> Column:
        same = F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(same, lambda x: F.sequence(x["i"], x["i"] + WINDOW_WORDS - 1)))))

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_with(placed, inside))

    return _with(hashes, count)


def _measures(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return _with(tables.words(text), lambda words: _with(lines, lambda rows: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _removed(text, "[#*$%&|<>]").alias("n_symbols"),
        _removed(text, "[A-Z]").alias("n_capitals"),
        F.size(rows).cast("long").alias("n_lines"),
        (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
        _repeat_words(words).cast("long").alias("n_repeat_words"),
    )))


def ledger(docs: DataFrame) -> DataFrame:
    """The documents with column ``ledger``: all measurements and ``failures``, a bit for each failed rule.

    A null text measures as an empty one.
    """

    def entry(m: Column) -> Column:
        bits = F.lit(0).cast("long")
        for i, fails in enumerate(RULES.values()):
            bits = bits.bitwiseOR(F.when(fails(m), 1 << i).otherwise(0).cast("long"))
        names = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")
        return F.struct(*(m[x].alias(x) for x in names), bits.alias("failures"))

    return docs.withColumn("ledger", _with(_measures(F.coalesce(F.col("text"), F.lit(""))), entry))


def passes(failures: str | Column, policy: str) -> Column:
    """Whether a document fails none of the policy's rules."""
    failures = F.col(failures) if isinstance(failures, str) else failures
    return failures.bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy contributes, from the failure bits alone.

    Returns rule, n_failed (documents that fail it) and n_only (those that no other
    rule of the policy rejects, which would come back without it).
    """
    counts = entries.groupBy(F.col("ledger.failures").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in POLICIES[policy]))
    failed = F.col("bits").bitwiseAND(F.col("bit")) != 0
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return counts.select("bits", "count", F.inline(rules)).groupBy("rule").agg(
        total(failed).alias("n_failed"), total(F.col("bits") == F.col("bit")).alias("n_only")
    )


def accepted(docs: DataFrame, policy: str = "web-1") -> DataFrame:
    """The documents that pass a policy, all columns unchanged, also one named ``ledger``."""
    whole = docs.select("text", F.struct("*").alias("_document"))
    return ledger(whole).where(passes("ledger.failures", policy)).select("_document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict for the whole ``documents`` table.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and the failure bits.
    """
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    kept = passes("ledger.failures", "base") & passes("ledger.failures", "web-1")
    return ledger(docs).select(
        "doc_id", *(f"ledger.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~passes("ledger.failures", "base")).alias("base_failed"), kept.alias("kept"), "ledger.failures",
    )
