"""Quality rules as a ledger: every rule is evaluated once, policies and ablations only read its bits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE, _SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"

# What a text is measured by; all are counts.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# Name and failing condition.  A rule's place is its bit in the ledger, so new rules go to the end.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("short_words", "word_chars < 3 * n_words"),
    ("long_words", "word_chars > 10 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """Which rules a version of the filter heeds, and how many of them a document may fail."""

    version: str
    rules: tuple[str, ...]
    allowed: int = 0


BASE = Policy("base", ("few_words", "repeated_words"))
STRICT = Policy("strict", tuple(name for name, _ in RULES))


def _repeated(texts: list[list[bytes]]) -> np.ndarray:
    """For each text, how many of its words lie in a run of three that the text holds more than once."""
    sizes, ids, known = np.array([len(t) for t in texts]), [], 0
    for words in texts:
        # Numbers are new for each text, so runs of different texts never agree.
        own = {w: known + i for i, w in enumerate(dict.fromkeys(words))}
        ids.append(np.fromiter(map(own.__getitem__, words), np.int64, len(words)))
        known += len(own)
    words = np.concatenate(ids)
    inside = np.zeros(len(words), np.int64)
    if len(words) > 2:
        pairs = np.unique(words[:-1] * known + words[1:], return_inverse=True)[1]
        _, runs, counts = np.unique(pairs[:-1] * known + words[2:], return_inverse=True, return_counts=True)
        again = counts[runs] > 1
        for place in range(3):
            inside[place:len(words) - 2 + place] |= again
    ends = np.cumsum(sizes)
    total = np.concatenate([[0], np.cumsum(inside)])
    return total[ends] - total[ends - sizes]


def _measure_all(texts: pd.Series, chars: int = 4_000_000) -> pd.DataFrame:
    """One row of ``MEASURES`` for each text; words are counted over texts of ``chars`` characters together."""
    rows, repeated, waiting, read = [], [], [], 0
    for text in texts:
        text = text or ""
        lines = [line for line in text.split("\n") if line.strip(_SPACE)]
        waiting.append(text.encode("utf-8", "replace").split())
        rows.append((len(waiting[-1]), len(text) - sum(map(text.count, _SPACE)), sum(map(text.count, _SYMBOLS)),
                     len(lines), len(lines) - len(set(lines))))
        read += len(text)
        if read >= chars:
            repeated.append(_repeated(waiting))
            waiting, read = [], 0
    if waiting:
        repeated.append(_repeated(waiting))
    found = pd.DataFrame(rows, columns=MEASURES[:-1])
    found[MEASURES[-1]] = np.concatenate(repeated) if repeated else np.empty(0, np.int64)
    return found


def _measure(texts: pd.Series) -> pd.DataFrame:
    return _measure_all(texts)


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                   rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Measure every whole text and note the rules that it fails.

    Returns one row per document: the id, the counts named in ``MEASURES`` and
    ``failures``, in which bit i is set if rule i fails.  Words stand between
    ASCII white space; lines without words don't count.

    A null text counts as empty, which has too few words.  Rows that repeat an id are measured
    each.  Other columns are not read.  An empty table gives an empty ledger.
    """
    if len(rules) > 63:
        raise ValueError("a ledger has room for 63 rules")
    measure = F.pandas_udf(_measure, ", ".join(f"{m} long" for m in MEASURES))
    measured = docs.select(F.col(id_col), measure(F.col(text_col)).alias("_measured")).select(id_col, "_measured.*")
    failures = F.lit(0).cast("long")
    for bit, (_, fails) in enumerate(rules):
        failures = failures.bitwiseOR(F.when(F.expr(fails), F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return measured.withColumn("failures", failures)


def mask(names: Sequence[str], rules: Sequence[tuple[str, str]] = RULES) -> int:
    """The bits of the named rules."""
    bits = {name: 1 << bit for bit, (name, _) in enumerate(rules)}
    if unknown := set(names) - set(bits):
        raise ValueError(f"no such rules: {', '.join(sorted(unknown))}")
    return sum(bits[name] for name in set(names))


def passes(policy: Policy, rules: Sequence[tuple[str, str]] = RULES, failures: str | Column = "failures") -> Column:
    """Whether a ledger row passes a policy; the texts are not read again."""
    column = F.col(failures) if isinstance(failures, str) else failures
    return F.bit_count(column.bitwiseAND(F.lit(mask(policy.rules, rules)).cast("long"))) <= policy.allowed


def ablations(ledger: DataFrame, policies: Sequence[Policy], *, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """What each rule adds to each policy.

    Returns version, rule, ``failed`` (documents that fail the rule), ``removed``
    (those that the policy removes) and ``removed_without`` (those that it would
    remove without the rule).  The ledger is first counted by its bits, so the
    rest works on at most one row for each combination of failures.  An empty ledger
    gives an empty result.
    """
    counted = ledger.groupBy("failures").agg(F.count("*").alias("docs"))
    trials = F.array(*[
        F.struct(F.lit(p.version).alias("version"), F.lit(name).alias("rule"),
                 (F.col("failures").bitwiseAND(F.lit(mask([name], rules)).cast("long")) != 0).alias("failed"),
                 (~passes(p, rules)).alias("removed"),
                 (~passes(Policy(p.version, tuple(r for r in p.rules if r != name), p.allowed), rules)).alias("without"))
        for p in policies for name in p.rules])

    def total(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col("docs")).otherwise(0))

    return (counted.select("docs", F.inline(trials)).groupBy("version", "rule")
            .agg(total("failed").alias("failed"), total("removed").alias("removed"), total("without").alias("removed_without")))
