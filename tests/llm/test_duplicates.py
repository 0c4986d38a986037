"""Near-duplicate documents and vectors against all pairs compared one by one."""

import random

import numpy as np
import pandas as pd

from tillsight.llm.embeddings import near_duplicate_vectors
from tillsight.llm.minhash import confirmed_links, near_duplicates


def components(n, links):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    """Invented texts: groups of edited copies, chains of edits, exact copies, and short and empty ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "one two three four five"]
    for _ in range(6):
        base = [word() for _ in range(rng.choice([40, 120, 300]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.5 else base
    texts += [texts[10]] * 5 + [" ".join(word() for _ in range(100)) for _ in range(20)]
    rng.shuffle(texts)
    return texts


def expected_groups(texts, percent):
    sets = [shingle_set(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return sets, components(len(sets), links)


def test_documents_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    sets, groups = expected_groups(texts, 85)
    for block_bytes in (8_000_000, 6_000):  # the small blocks split every group
        found = {r.doc_id: r for r in near_duplicates(docs, percent=85, block_bytes=block_bytes).collect()}
        assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
        assert [found[i].component_id for i in range(len(texts))] == groups
        assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_texts_of_one_template_equal_brute_force():
    """Made-up sets that share most shingles: many pairs lie just under the threshold, some just over it."""
    rng = np.random.default_rng(9)
    template, others = np.arange(170, dtype=np.uint64), np.arange(1000, 100_000, dtype=np.uint64)
    sets = [np.sort(np.concatenate([template, rng.choice(others[:200] if i % 3 else others, rng.integers(8, 30), replace=False)]))
            for i in range(400)]
    for blocks in (1, 2):
        nodes = pd.DataFrame({"set": sets, "label": None, "bands": [np.array([1, i % 7]) for i in range(400)],
                              "across": blocks > 1, "block": np.arange(400) % blocks})
        near = lambda a, b: 100 * len(np.intersect1d(a, b, assume_unique=True)) >= 85 * len(np.union1d(a, b))
        links = [(a, b) for a in range(400) for b in range(a) if (blocks == 1 or (a - b) % 2) and near(sets[a], sets[b])]
        found = confirmed_links(nodes, 85)
        assert set(map(frozenset, found)) <= set(map(frozenset, links))
        assert components(400, found) == components(400, links) and 1 < len(set(components(400, links))) < 400


def test_documents_with_repeated_and_null_ids(spark):
    text, other = "a b c d e f g h", "q r s t u v w x"
    rows = [(None, text), (4, text), (4, text), (4, other), (9, other), (None, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [
        ("4", "4"), ("4", "4"), ("4", "4"), ("9", "4"), ("None", "4"), ("None", "None")]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((12, 16))
    vectors = [(base[i % 12] + rng.standard_normal(16) * rng.choice([0, 0.01, 0.06])) * rng.choice([1, 5]) for i in range(84)]
    rows = [(i, [float(x) for x in v], [1, 1, 2, None][i % 4] if i % 9 else 1, 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 1, 0), (901, [0.0] * 16, 1, 0), (902, [float("nan")] * 16, 1, 0), (903, [None] * 16, 1, 0), (904, [], 1, 0),
             (905, [1.0, 2.0], 1, 0), (906, rows[0][1], 1, 0), (907, rows[0][1], 1, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node int")
    usable = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    cosine = lambda a, b: np.dot(a, b) / np.sqrt(np.dot(a, a) * np.dot(b, b)) if len(a) == len(b) else 0
    links = [(a, b) for a in range(len(usable)) for b in range(a)
             if usable[a][2] == usable[b][2] and cosine(usable[a][1], usable[b][1]) >= 0.98]
    counts = np.bincount(np.array(links).ravel(), minlength=len(usable))
    groups = components(len(usable), links)
    for block_rows in (2_000, 7):
        found = {r.vec_id: r for r in near_duplicate_vectors(table, tables=24, block_rows=block_rows).collect()}
        assert len(found) == len(rows)
        for i, r in enumerate(usable):
            assert (found[r[0]].n_links, found[r[0]].component_id) == (counts[i], usable[groups[i]][0])
        assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903, 904, 905))
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_share_of_links_found_at_the_threshold(spark):
    """Pairs of a cosine just over the threshold, the hardest to find."""
    rng = np.random.default_rng(6)
    rows = []
    for pair in range(300):
        a = rng.standard_normal(64)
        a /= np.linalg.norm(a)
        b = rng.standard_normal(64)
        b -= a * (a @ b)
        b /= np.linalg.norm(b)
        rows += [(2 * pair, a.tolist(), 1), (2 * pair + 1, (0.981 * a + np.sqrt(1 - 0.981**2) * b).tolist(), 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("n_links = 1").count() >= 0.95 * len(rows)
