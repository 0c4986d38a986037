"""Stages of the corpus pipeline on small invented documents."""

import corpus_pipeline


def test_near_duplicates_go_where_ids_are_null_or_repeat(spark):
    text, other = "a b c d e f g h", "q r s t u v w x"
    rows = [(3, text, 0), (7, text, 1), (7, other, 2), (None, text, 3), (None, None, 4), (8, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long").coalesce(1)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.row for r in left.collect()) == [0, 2, 4, 5]


def test_copies_without_words_left_go(spark):
    text = "one line with words\n\n\r\n \nanother line with words"
    docs = spark.createDataFrame([(1, text, 0), (2, text, 0), (3, None, 0), (4, "", 0)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left == {1: text, 3: None, 4: ""}
