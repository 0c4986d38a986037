"""Encoding equals the tiktoken library's, decoding restores every byte."""

import os
import random
import time

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tillsight.llm import bpe
from tillsight.llm.queries import ranks


@pytest.fixture(scope="module")
def both():
    vocabulary = ranks(os.environ["TOKENIZER_DIR"])
    return bpe.BytePairEncoder(vocabulary, limit=50), tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})


ODD = ["", " ", "  a", "a  b", "a \n b", "\n\n x", "don't we'll I'M", "Grüße, ça va? 你好 мир 🙂🙂", "x" * 3000, " " * 500,
       "ab" * 700 + "\t" + "1234567 89", "   a", "tail \n", "<|endoftext|>", "a\x1cb \x1c c", "\r\n\r\n a"]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(both, text):
    own, theirs = both
    assert own.encode([text])[0].tolist() == theirs.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\ta's.1eé中"), st.characters(exclude_categories=["Cs"])), max_size=80))
def test_any_text(both, text):
    own, theirs = both
    assert own.encode([text])[0].tolist() == theirs.encode_ordinary(text)


def test_round_trip_of_a_table(spark):
    rows = [(i, t, i) for i, t in enumerate([*ODD, None, ODD[7], ODD[7]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens long")
    vocabulary = ranks()
    encoded = bpe.encode(docs, vocabulary)
    assert sorted(encoded.columns) == ["doc_id", "tokens"]
    out = {r.doc_id: r for r in bpe.decode(encoded, vocabulary).collect()}
    assert len(out) == len(rows)
    for i, text, _ in rows:
        assert bytes(out[i].decoded).decode() == (text or "")
    assert bpe.encode(docs.limit(0), vocabulary).count() == 0


def test_long_matches(both):
    """Unbroken runs of letters, made up for the test; each is one match of the split pattern."""
    own, theirs = both
    draw = random.Random(4)
    for letters, length in (("abcdefghinorst", 80_000), ("ab", 5_000), ("é中x", 4_000), ("a", 65_537)):
        text = "".join(draw.choice(letters) for _ in range(length))
        start = time.perf_counter()
        assert own.encode([text])[0].tolist() == theirs.encode_ordinary(text)
        assert time.perf_counter() - start < 20


def test_decoding_in_the_same_pass(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, None])], "doc_id long, text string, decoded string")
    for r in bpe.encode(docs, ranks(), bytes_col="decoded").collect():
        assert bytes(r.decoded).decode() == ([*ODD, None][r.doc_id] or "")
