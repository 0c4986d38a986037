"""Phrases against counts made one by one."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tillsight.llm import phrases


def by_hand(rows, longest, least, absorbed, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = {g: a for g, a in counts.items() if len(g[1]) > 1 and a >= least}
    out = []
    for lang in totals:
        own = {words: a for (its, words), a in found.items() if its == lang}
        left = []
        for words, a in own.items():
            if any(len(w) > len(words) and 100 * b >= absorbed * a
                   and any(w[i:i + len(words)] == words for i in range(len(w))) for w, b in own.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k,
                                  counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
            left.append((-score, -a, " ".join(words).encode(), l, r))
        out += [(lang, rank, text.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, text, l, r) in enumerate(sorted(left)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with few words, so that many phrases recur, and odd ones."""
    draw = random.Random(5)
    words = ["a", "B", "the", "new", "York", "Äpfel", "äpfel", "x y", "\x1c", "z"]
    made = [(draw.choice(["en", "de", None, "und"]),
             "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", " ", ", ", ".", "\r\n"]) for _ in range(draw.randrange(40))))
            for _ in range(120)]
    return made + [("en", None), ("fr", ""), ("fr", " . "), *[("en", "New York City hall")] * 9]


@pytest.mark.parametrize("sizes", [{}, {"block_words": 50, "slice_grams": 40}])
def test_equals_count_by_hand(spark, rows, sizes):
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, f int")
    found = phrases.collocations(docs, least=5, top=30, **sizes)
    expected = by_hand(rows, 4, 5, 80, 30)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 60


def test_summary_keeps_every_frequent_key():
    draw = np.random.default_rng(3)
    for capacity in (5, 40, 400):
        summary, true = phrases.Summary(capacity, least=30), Counter()
        for _ in range(50):
            keys, counts = np.unique((draw.pareto(0.6, 200) * 3).clip(0, 1e6).astype(np.uint32), return_counts=True)
            summary.merge([keys], [counts])
            true.update(dict(zip(keys.tolist(), counts.tolist())))
        assert {k for k, n in true.items() if n >= 30} <= set(summary.frequent().tolist())
        if capacity > sum(true.values()) / 30:
            assert len(summary.keys) <= capacity


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
