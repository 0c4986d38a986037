"""Quality rules against a count made word by word."""

from collections import Counter

import pandas as pd
import pytest

from tillsight.llm import rules
from tillsight.llm.queries import ruled_documents

# Texts made up for the test: ordinary, repetitive, full of symbols, odd white space, one line many times.
TEXTS = [
    None, "", " \n\t ", "one", "a b a b", " ".join(f"word{i}" for i in range(60)),
    "buy now and save " * 20, " ".join(f"word{i}### " for i in range(60)),
    "\n".join(["the very same line of words here"] * 9 + [f"other{i} line{i} number{i}" for i in range(60)]),
    "é ü ñ x\x1cy\x0bz\r\n" * 30, "a " * 80, "\n".join(f"l{i}" for i in range(55)) + "\n\n  \n",
    " ".join("x" * 30 + str(i) for i in range(70)), "a b c d a b c " + " ".join(f"term{i}" for i in range(50)),
]


def by_hand(text):
    space = " \t\n\v\f\r"
    text, words = text or "", [""]
    for c in text:
        words = [*words, ""] if c in space else [*words[:-1], words[-1] + c]
    words = [w for w in words if w]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if any(c not in space for c in line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(4, "a b a b", "x"), (None, "one", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, failures string")


def test_ledger_equals_count_by_hand(docs):
    texts = {i: t for i, t in enumerate(TEXTS)} | {None: "one"}
    found = rules.quality_ledger(docs).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in docs.collect())
    for row in found:
        counts = by_hand(texts[row.doc_id])
        assert tuple(row[m] for m in rules.MEASURES) == counts, row
        values = dict(zip(rules.MEASURES, counts))
        assert row.failures == sum(eval(fails, {}, values) << bit for bit, (_, fails) in enumerate(rules.RULES))


def test_small_portions_measure_alike():
    whole, parts = rules._measure_all(pd.Series(TEXTS)), rules._measure_all(pd.Series(TEXTS), chars=1)
    assert whole.equals(parts)


def test_policies_and_ablations(docs):
    ledger = rules.quality_ledger(docs)
    bits = [r.failures for r in ledger.collect()]
    lenient = rules.Policy("lenient", rules.STRICT.rules, allowed=1)
    policies = [rules.BASE, rules.STRICT, lenient]
    found = {(r.version, r.rule): (r.failed, r.removed, r.removed_without) for r in rules.ablations(ledger, policies).collect()}

    def removed(names, allowed):
        return sum(bin(b & rules.mask(names)).count("1") > allowed for b in bits)

    assert found == {(p.version, name): (removed([name], 0), removed(p.rules, p.allowed),
                                         removed([r for r in p.rules if r != name], p.allowed))
                     for p in policies for name in p.rules}
    assert ledger.where(~rules.passes(lenient)).count() == removed(lenient.rules, 1)
    with pytest.raises(ValueError):
        rules.mask(["no such rule"])


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert rules.quality_ledger(none).count() == 0
    assert rules.ablations(rules.quality_ledger(none), [rules.STRICT]).count() == 0


def test_job_applies_the_strict_policy(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for row in ruled_documents(spark, str(tmp_path)).collect():
        few, repeated = row.n_words < 50, 100 * row.n_repeat_words > 50 * row.n_words
        assert row.base_failed == (few or repeated)
        assert not (row.kept and row.base_failed)
