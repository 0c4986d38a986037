"""Language-model and quality scores, top-k search, url rules, mixing and licence scans on small tables."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillsight.llm import language_model, licenses, mixing, notices, quality, topk, urls

WORDS = "the of and on a tree river house stone walks sees finds small old green".split()


def made_up_sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def model_score(text, counts, order, strength, tokens, distinct):
    """log10 probability of one text, by the recursive definition."""
    words = (text or "").lower().split() + [""]

    def p(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (tokens + 0.1 * (distinct + 1))
        return (counts[gram] + strength * p(gram[1:])) / (counts[gram[:-1]] + strength)

    return sum(math.log10(p(tuple(words[max(0, i - order + 1):i + 1]))) for i in range(len(words)))


def test_language_model_equals_its_definition(spark):
    rng = random.Random(1)
    texts = [None, "", "The THE the", "unknownword here"] + [made_up_sentence(rng, rng.choice([1, 5, 60])) for _ in range(80)]
    rows = [(i, t, i % 5 == 3, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean, block string").repartition(3)
    for order in (1, 2, 3):
        counts = Counter()
        for _, text, held, _ in rows:
            words = [*(text or "").lower().split(), ""]
            for n in range(1, order + 1):
                counts.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1) if not held)
        single = {g: c for g, c in counts.items() if len(g) == 1}
        tokens, distinct = sum(single.values()), len(single)
        found = language_model.score_texts(docs, F.col("held"), order=order, strength=4.0, block_tokens=300, shard_grams=200)
        found = {r.doc_id: r for r in found.collect()}
        assert len(found) == len(rows)
        for i, text, held, _ in rows:
            words = [*(text or "").lower().split(), ""]
            r = found[i]
            assert (r.held_out, r.n_tokens, r.train_tokens) == (held, len(words), tokens)
            assert r.n_known == sum(counts[(w,)] > 0 for w in words)
            assert math.isclose(r.base_score, model_score(text, counts, 1, 0, tokens, distinct), rel_tol=1e-9)
            assert math.isclose(r.score, model_score(text, counts, order, 4.0, tokens, distinct), rel_tol=1e-9)
    assert language_model.score_texts(docs.limit(0), F.col("held")).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [[int(x) if rng.random() < 0.6 else 0 for x in rng.integers(-4, 5, 8)] for _ in range(90)]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(200, None, 1), (201, [], 1), (202, [3], 1), (None, [1] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, weights array<long>, rank int")
    queries = table.where("vec_id % 10 = 0")
    usable = [(i, v) for i, v, _ in rows if i is not None and v is not None]
    expected = []
    for q, weights in usable:
        if q % 10 == 0:
            best = sorted((-sum(a * b for a, b in zip(weights, v)), i) for i, v in usable if i != q)[:7]
            expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    for sizes in ({}, {"candidate_rows": 11, "query_rows": 2}):
        assert sorted(map(tuple, topk.top_k(queries, table, k=7, **sizes).collect())) == sorted(expected)
    assert topk.top_k(queries, table.limit(0)).count() == 0
    few = topk.top_k(table.where("vec_id = 1"), table.where("vec_id in (1, 2, 3)"))
    assert few.count() == 2


def test_top_k_with_repeated_ids(spark):
    table = spark.createDataFrame([(1, [2]), (1, [3]), (1, [3]), (2, [1])], "vec_id long, weights array<long>")
    found = Counter((r.query_id, r.vec_id, r.score) for r in topk.top_k(table, table, candidate_rows=2).collect())
    assert found == {(1, 1, 6): 4, (1, 1, 9): 2, (1, 2, 2): 1, (1, 2, 3): 2, (2, 1, 2): 1, (2, 1, 3): 2}


def test_weights_of_odd_vectors(spark):
    rows = [([0.5, -0.0001],), ([float("nan")],), ([None, 1.0],), (None,), ([float("inf")],)]
    found = spark.createDataFrame(rows, "v array<float>").select(topk.integer_weights(F.col("v"))).collect()
    assert [r[0] for r in found] == [[512, -1], None, None, None, None]


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
             ("a.com", "/fr/x", "block"), ("a.com", "/fr/x", "allow"), (None, "/", "block")]
    cases = {
        "http://www.Example.ORG/es/1?x=/en/": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://notexample.org/en/12": ("notexample.org", "/en/12", "org/", "allow"),
        "https://org": ("org", "", None, "allow"), "https://b.a.com/fr/xy": ("b.a.com", "/fr/xy", "a.com/fr/x", "block"),
        "https://b.com/fr/xy": ("b.com", "/fr/xy", "com/fr/", "allow"), "https://b.com/FR/": ("b.com", "/FR/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://?a=http://example.org/es/": ("", "", None, "allow"), "http://a..org./es/\n": ("a..org.", "/es/\n", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*cases, *cases])], "page_id long, url string, rule string")
    found = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == 2 * len(cases)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url], r
    assert urls.judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_url_rules_equal_a_search_of_all_rules(spark):
    rng = random.Random(4)
    host = lambda: ".".join(rng.choice(["a", "b", "ab"]) for _ in range(rng.randrange(1, 4)))
    path = lambda: "/" + "".join(rng.choice("ab/") for _ in range(rng.randrange(6)))
    rules = {(host(), path()): rng.choice(["allow", "block"]) for _ in range(60)}
    pages = [(i, f"http://{host()}{path()}{rng.choice(['', '?a', '#b'])}", 0, 0) for i in range(400)]
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, _url int, best int").repartition(3),
                            spark.createDataFrame([(*r, v) for r, v in rules.items()], "host string, path string, verdict string"))
    assert found.columns == ["page_id", "url", "_url", "best", "host", "path", "rule", "verdict"]
    found = {r.page_id: r for r in found.collect()}
    for i, url, *_ in pages:
        at, rest = re.fullmatch("http://([^/]*)([^?#]*).*", url).groups()
        fitting = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items() if f".{at}".endswith(f".{h}") and rest.startswith(p)]
        assert (found[i].rule, found[i].verdict) == max(fitting, default=(0, 0, None, "allow"))[2:], url


def test_copies_follow_each_documents_draw(spark):
    rows = [(i, "word " * (1 + i % 5), "ab"[i % 3 > 0]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"a": 3.0, "b": 1.0}
    draws = {r.doc_id: (r.key % 2**64 >> 11) / 2**53 for r in
             docs.select("doc_id", F.xxhash64(F.lit(5), "doc_id", "text").alias("key")).collect()}
    size = {s: sum(len(t) for _, t, source in rows if source == s) for s in "ab"}
    expected = Counter()
    for i, _, source in rows:
        rate = 1.5 * weights[source] / 4 * sum(size.values()) / size[source]
        copies, chance = 0, math.exp(-rate)
        below = chance
        while below <= draws[i]:
            copies += 1
            chance *= rate / copies
            below += chance
        expected[i] = copies
    mixed = mixing.mix_sources(docs, spark.createDataFrame([*weights.items()], "source string, weight double"), epochs=1.5, seed=5)
    assert Counter(r.doc_id for r in mixed.collect()) == +expected


def test_mixing_reaches_the_weights(spark):
    rows = [(i, "word " * (1 + i % 7), ["big", "big", "big", "small", None][i % 5], 0) for i in range(6000)]
    rows += [(None, None, "empty", 0), (7001, "", "empty", 0), (7002, "abc", "unweighted", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copy int")
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, epochs=2.0)
    assert mixed.columns == docs.columns
    size = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    total = sum(size.values())
    assert abs(total / (2 * docs.agg(F.sum(F.length("text"))).first()[0]) - 1) < 0.05
    assert set(size) == {"big", "small", None}
    assert all(abs(size[s] / total - w) < 0.03 for s, w in (("big", 0.25), ("small", 0.5), (None, 0.25)))
    again = mixing.mix_sources(docs.repartition(5), weights, epochs=2.0)
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in again.collect())
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_poisson_steps(spark):
    for rate in (0.3, 4.0, 900.0):
        steps = spark.range(1).select(mixing.poisson_steps(F.lit(rate))).first()[0]
        exact = np.cumsum([math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1)) for k in range(len(steps))])
        assert np.allclose(steps, exact, atol=1e-9) and abs(steps[-1] - 1) < 1e-9


def plain_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def test_licenses_are_found_wherever_they_stand(spark):
    rng = random.Random(4)
    rows, expected = [(900, None), (901, ""), (902, "licensed under"), (903, "All rights, reserved!")], {(903, "All-rights-reserved", 0)}
    texts = [(name, text) for name, texts in notices.LICENSE_TEXTS.items() for text in texts]
    for i, (name, text) in enumerate(texts):
        for start in (0, 1, 5, 6, 7, 203):
            rows.append((1000 * i + 1000 + start, f"{made_up_sentence(rng, start)} {text.upper()}; {made_up_sentence(rng, 40)}"))
            expected.add((1000 * i + 1000 + start, name, start))
    for n in range(50):
        rows.append((500 + n, made_up_sentence(rng, 300)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, hit string")
    found = {(r.doc_id, r.license, r.first_word) for r in licenses.scan_licenses(docs).collect()}
    assert expected <= found and not any(500 <= f[0] < 900 for f in found)
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_usual_wordings_of_licenses(spark):
    cases = {
        "Licensed under the MIT License": {("MIT", 1)}, "Distributed under the MIT license.": {("MIT", 1)},
        "under the terms of the GNU Lesser General Public License, version 2.1": {("LGPL-2.1", 2)},
        "This work is under a Creative Commons Attribution 4.0 International License": {("CC-BY-4.0", 5)},
        "Released under the ISC License": {("ISC", 1)}, "Released into the public domain under CC0 1.0": {("Public-domain", 0), ("CC0-1.0", 6)},
        "licensed under the GNU General Public License, version 3": {("GPL-3.0", 1)}, "under CC BY-SA 4.0": {("CC-BY-SA-4.0", 1)},
        "// SPDX-License-Identifier: Apache-2.0": {("Apache-2.0", 0)}, "All rights reserved. All rights reserved.": {
            ("All-rights-reserved", 0), ("All-rights-reserved", 3)},
        "the driving license of the boost": set(), "under the GNU General Public License": {("GPL", 0)},
    }
    docs = spark.createDataFrame(list(enumerate([*cases, *cases])), "doc_id long, text string")
    docs = docs.withColumn("doc_id", F.col("doc_id") % len(cases))
    found = Counter((r.doc_id, r.license, r.first_word) for r in licenses.scan_licenses(docs).collect())
    assert found == {(n, *hit): 2 for n, hits in enumerate(cases.values()) for hit in hits}


def test_licenses_equal_a_search_of_all_places(spark):
    """Damaged wordings made up for the test: found where, and only where, enough of their shingles stand together."""
    rng = random.Random(6)
    listed = {f"L{n}": [" ".join(f"w{rng.randrange(60)}" for _ in range(rng.choice([3, 5, 9, 30, 70])))] for n in range(12)}
    rows = []
    for n in range(300):
        words = plain_words(rng.choice(list(listed.values()))[0])
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = "changed"
        rows.append((n, f"{made_up_sentence(rng, rng.randrange(90))} {' '.join(words)} {made_up_sentence(rng, rng.randrange(90))}"))
    runs = lambda words, n: {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}
    expected = {}
    for doc, text in rows:
        for name, (wording,) in listed.items():
            own = plain_words(wording)
            wanted = runs(own, min(5, len(own)))
            share = len(wanted & runs(plain_words(text), min(5, len(own)))) / len(wanted)
            if share >= (1 if len(own) <= 12 else 0.8):
                expected[doc, name] = share
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices=listed).collect()
    # A window can hold a little less of a damaged wording than the whole text does.
    assert all(0.8 <= r.containment <= expected[r.doc_id, r.license] + 1e-9 for r in found)
    assert len({(r.doc_id, r.license) for r in found}) >= 0.98 * len(expected) > 100


def test_quality_on_rows_held_out(spark):
    rng = random.Random(8)
    junk = (lambda s: s.upper().replace(" ", "!! "), lambda s: " ".join(w for w in s.split()[:5] for _ in range(12)),
            lambda s: s.replace(" ", " | "))
    rows = [(i, made_up_sentence(rng, rng.choice([20, 80, 200])), i % 3 > 0) for i in range(900)]
    rows = [(i, t if good else junk[i % 9 // 3](t), int(good)) for i, t, good in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(table.drop("quality"), table.where("doc_id < 600").select("doc_id", "quality"))
    assert 0 < len(model.rules) < 100
    held = quality.score_quality(table.where("doc_id >= 600").withColumn("score", F.lit("old")), model)
    assert held.where((F.col("score") >= 0.5).cast("int") == F.col("quality")).count() >= 0.97 * 300
    odd = quality.score_quality(spark.createDataFrame([(None,), ("",), ("\n" * 1000,)], "text string"), model)
    assert all(0 <= r.score <= 1 for r in odd.collect())
    unlabelled = quality.fit_quality(table.drop("quality"), table.select("doc_id", "quality").limit(0))
    assert quality.score_quality(table, unlabelled).where("score = 0.5").count() == 900


def test_quality_scores_equal_their_rules(spark):
    rules = ((("digits", "<=", 0.1), ("word_length", ">", 3.5)), (("distinct_lines", "<=", 0.6),), (("capitals", ">", 0.3),))
    model = quality.RuleModel(rules, (1.5, -2.0, -0.7), 0.25)
    texts = [None, "", "THE TREE", "12 345 6", "green river stones", "a\na\na", "House\nhouse 7"]
    found = quality.score_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    for i, score in found.select("doc_id", "score").collect():
        text = texts[i] or ""
        n, lines = max(len(text), 1), text.split("\n")
        digits, capitals = sum(c.isdigit() for c in text) / n, sum(c.isupper() for c in text) / n
        total = 0.25 + 1.5 * (digits <= 0.1 and n / max(len(text.split()), 1) > 3.5)
        total += -2.0 * (len(set(lines)) / len(lines) <= 0.6) - 0.7 * (capitals > 0.3)
        assert math.isclose(score, 1 / (1 + math.exp(-total)), rel_tol=1e-12)
