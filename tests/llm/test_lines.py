"""Removed lines against all pairs of lines compared one by one."""

import random

from tillsight.llm.lines import deduplicate_lines, repeated_lines


def made_up_documents():
    """Invented documents with equal, edited, short and empty lines."""
    rng = random.Random(9)
    word = lambda: rng.choice("the of and to in is on at by".split()) if rng.random() < 0.4 else f"w{rng.randrange(3000)}"
    pool = [[word() for _ in range(rng.choice([1, 2, 4, 5, 6, 12, 40]))] for _ in range(60)]
    texts = []
    for _ in range(70):
        lines = []
        for _ in range(rng.randrange(1, 8)):
            line = list(rng.choice(pool)) if rng.random() < 0.6 else [word() for _ in range(rng.choice([3, 9, 30]))]
            for _ in range(rng.choice([0, 0, 1, 2])):
                line[rng.randrange(len(line))] = word()
            lines.append(" ".join(line).upper() if rng.random() < 0.1 else " ".join(line))
        texts.append("\n".join([*lines, ""] if rng.random() < 0.3 else lines))
    return [*texts, None, "", "\n \n", texts[3], "ÉTÉ a b c d\nÉTÉ a b c d"]


def test_equals_brute_force(spark):
    texts = made_up_documents()
    seen, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in [] if text is None else text.split("\n"):
            words = set(line.encode().lower().split())
            repeat = words and any(100 * len(words & s) >= 80 * len(words | s) for s in seen)
            seen += [words] if words else []
            kept += [] if repeat else [line]
        expected[i] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame([(i, t, "x", -1) for i, t in enumerate(texts)], "doc_id long, text string, line string, lines_removed int")
    found = deduplicate_lines(docs.repartition(3))
    assert found.columns == ["doc_id", "text", "line", "lines_removed"]
    rows = {r.doc_id: r for r in found.collect()}
    assert {i: r.text for i, r in rows.items()} == expected
    assert sum(r.lines_removed for r in rows.values()) == repeated_lines(docs).count() > 50


def test_repeated_ids_nulls_and_empty_tables(spark):
    rows = [(None, "a b\nc d"), (1, "a b"), (1, "a b"), (1, "c d\ne f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), r.text) for r in deduplicate_lines(docs).collect())
    assert found == [("1", ""), ("1", ""), ("1", "e f"), ("None", "a b\nc d")]
    assert deduplicate_lines(docs.limit(0)).count() == 0
