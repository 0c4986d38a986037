"""Byte-level BPE encoding and decoding with a ranked vocabulary."""

from __future__ import annotations

import base64
import sys
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How a text is cut before merging, as the rank files' vocabularies were made.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NO_PAIR = np.int64(1) << np.int64(62)


class BytePairEncoder:
    """Encodes texts to token ids, remembering stretches of text between spaces in up to ``limit`` bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, limit: int = 32_000_000):
        self._made_of = ranks, pattern, limit
        self.__setstate__(self._made_of)

    def __getstate__(self):
        return self._made_of

    def __setstate__(self, made_of):
        self._made_of = self.ranks, pattern, self.limit = made_of
        self._split = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}
        self._known_size = 0
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        # Which two tokens make a third, as sorted keys; the vocabulary's ids stay below 2**31.
        joined = {(self.ranks[t[:i]] << 31) + self.ranks[t[i:]]: rank for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self._joined = joined
        self._pairs = np.array(sorted(joined), np.int64)
        self._results = np.array([joined[p] for p in self._pairs.tolist()], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or -1."""
        pairs = (left << 31) + right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._results[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids, as 32-bit integers, of matches of the split pattern, all merged side by side.

        Each piece has a segment tree whose leaves stand for its byte
        positions: the leaf of a live token's first byte holds the rank of the
        pair that it forms with the next token, and the root the lowest rank,
        leftmost first.  A merge changes three leaves: its own, its left
        neighbour's and the one that it swallows.
        """
        lengths = np.array([len(p) for p in pieces])
        size = 1 << max(1, int(lengths.max() - 1).bit_length())
        rows, width = np.arange(len(pieces)), np.arange(size)
        token = np.zeros((len(pieces), size + 1), np.int64)
        inside = width < lengths[:, None]
        token[:, :size][inside] = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, size + 3), (len(pieces), 1))
        before = np.tile(np.arange(-1, size + 1), (len(pieces), 1))
        tree = np.full((len(pieces), 2 * size), _NO_PAIR)
        rank = self._rank(token[:, :size], token[:, 1:])
        tree[:, size:] = np.where((rank >= 0) & (width < lengths[:, None] - 1), rank * size + width, _NO_PAIR)
        level = size
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        def put(row: np.ndarray, leaf: np.ndarray, value) -> None:
            at = leaf + size
            tree[row, at] = value
            while at[0] > 1:
                at = at >> 1
                tree[row, at] = np.minimum(tree[row, 2 * at], tree[row, 2 * at + 1])

        while True:
            row = rows[tree[:, 1] != _NO_PAIR]
            if not len(row):
                break
            made, i = np.divmod(tree[row, 1], size)
            gone = after[row, i]
            end = after[row, gone]
            token[row, i], after[row, i], before[row, end], inside[row, gone] = made, end, i, False
            put(row, gone, _NO_PAIR)
            rank = self._rank(made, token[row, np.minimum(end, size)])
            put(row, i, np.where((rank >= 0) & (end < lengths[row]), rank * size + i, _NO_PAIR))
            some = before[row, i] >= 0
            if some.any():
                row, i, made = row[some], i[some], made[some]
                left = before[row, i]
                rank = self._rank(token[row, left], made)
                put(row, left, np.where(rank >= 0, rank * size + left, _NO_PAIR))
        tokens = token[:, :size][inside].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(inside.sum(axis=1))).tolist()
        return [tokens[a:b] for a, b in zip([0, *ends], ends)]

    def merge_one(self, piece: bytes) -> bytes:
        """The same for a single long match, on plain lists, which a few changes at a time suit better."""
        size = 1 << (len(piece) - 1).bit_length()
        token, joined, none = self._bytes[np.frombuffer(piece, np.uint8)].tolist(), self._joined.get, 1 << 62
        after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        tree = [none] * (2 * size)
        for i in range(len(piece) - 1):
            rank = joined((token[i] << 31) + token[i + 1])
            if rank is not None:
                tree[size + i] = rank * size + i
        for at in range(size - 1, 0, -1):
            tree[at] = min(tree[2 * at], tree[2 * at + 1])

        def put(at: int, value: int) -> None:
            at += size
            tree[at] = value
            while at > 1:
                value = min(value, tree[at ^ 1])
                at >>= 1
                if tree[at] == value:
                    break
                tree[at] = value

        def pair(i: int) -> int:
            end = after[i]
            rank = joined((token[i] << 31) + token[end]) if end < len(piece) else None
            return none if rank is None else rank * size + i

        while tree[1] != none:
            made, i = divmod(tree[1], size)
            gone = after[i]
            token[i], after[i] = made, after[gone]
            if after[i] < len(piece):
                before[after[i]] = i
            token[gone] = -1
            put(gone, none)
            put(i, pair(i))
            if before[i] >= 0:
                put(before[i], pair(before[i]))
        return np.array([t for t in token if t >= 0], np.int32).tobytes()

    def _learn(self, stretches: list[str]) -> None:
        """Add stretches to the known ones; pieces of similar length are merged together."""
        parts = list(map(self._split, stretches))
        found, todo = {}, []
        for piece in set(chain.from_iterable(parts)):
            rank = self.ranks.get(piece.encode("utf-8"))
            if rank is None:
                todo.append(piece)
            else:
                found[piece] = rank.to_bytes(4, sys.byteorder)
        names = dict(zip((p.encode("utf-8") for p in todo), todo))
        todo = sorted(names, key=len)
        while todo:
            # Trees of about a million leaves in all.
            size = 1 << max(1, (len(todo[0]) - 1).bit_length())
            fit = bisect_right(todo, size, key=len)
            group, todo = todo[:min(fit, max(1, 1_000_000 // size))], todo[min(fit, max(1, 1_000_000 // size)):]
            few = len(group) < 8 and size > 256
            found.update(zip(map(names.get, group), map(self.merge_one, group) if few else self.merge(group)))
        for stretch, own in zip(stretches, parts):
            ids = self._known[stretch] = b"".join(map(found.get, own))
            # An entry of the dictionary and its two objects take about 200 bytes more.
            self._known_size += 200 + len(stretch) + len(ids)

    def encode(self, texts: list[str | None], chars: int = 1_000_000) -> list[np.ndarray]:
        """Token ids of whole texts, taken together up to ``chars`` characters; null counts as empty."""
        out, start = [], 0
        while start < len(texts):
            cut, total = [], 0
            while start < len(texts) and (not cut or total < chars):
                cut.append(self._stretches(texts[start] or ""))
                total += len(texts[start] or "")
                start += 1
            if self._known_size > self.limit:
                self._known, self._known_size = {}, 0
            self._learn([*set(chain.from_iterable(cut)).difference(self._known)])
            ids = self._known.__getitem__
            out += [np.frombuffer(b"".join(map(ids, c)), np.int32) for c in cut]
        return out

    def _stretches(self, text: str) -> list[str]:
        line = text.replace("\n", "x")
        if "\n " in text or " \n" in text or " ".join(line.split()) != line:
            return self._split(text)
        # Where all white space is single spaces and line ends apart from them, every space starts a new match.
        first, *rest = text.split(" ")
        return [first, *[" " + w for w in rest]]


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", tokens_col: str = "tokens",
           pattern: str = SPLIT_PATTERN, bytes_col: str | None = None) -> DataFrame:
    """Replace every whole text by the array of its token ids.

    With ``bytes_col``, the ids are decoded in the same pass and the bytes that they stand for added
    under that name; :func:`decode` does this for stored tokens.

    Special tokens are ordinary text.  Null and empty texts give an empty
    array.  All other columns are kept; those named ``tokens_col`` or ``bytes_col`` are replaced.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(BytePairEncoder(ranks, pattern))
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c == text_col or c not in (tokens_col, bytes_col)])
    schema = T.StructType([T.StructField(tokens_col, T.ArrayType(T.IntegerType())) if f.name == text_col else f
                           for f in kept.schema.fields])
    if bytes_col:
        schema = schema.add(bytes_col, T.BinaryType())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        token = {rank: name for name, rank in encoder.value.ranks.items()}.__getitem__ if bytes_col else None
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.iloc[start:start + 1000].copy()
                ids = encoder.value.encode(batch[text_col].tolist())
                batch[text_col] = pd.Series(ids, batch.index, dtype=object)
                if bytes_col:
                    batch[bytes_col] = pd.Series([b"".join(map(token, i.tolist())) for i in ids], batch.index, dtype=object)
                yield batch.rename(columns={text_col: tokens_col})

    return kept.mapInPandas(run, schema)


def decode(tokens: DataFrame, ranks: dict[bytes, int], tokens_col: str = "tokens",
           bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that every array of token ids stands for.

    Null arrays give null; an id outside the vocabulary stops the job.  Bytes
    are returned because a cut array may end inside a character.
    """
    vocabulary = tokens.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.pandas_udf("binary")
    def join(ids: pd.Series) -> pd.Series:
        token = vocabulary.value.__getitem__
        return ids.map(lambda a: None if a is None else b"".join(map(token, a.tolist())))

    return tokens.withColumn(bytes_col, join(tokens_col))
