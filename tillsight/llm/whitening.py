"""Whitening of embeddings: projections on the leading components, each scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import Workspace

_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """What a fit knows of its ``n`` distinct vectors.

    ``sums`` has the sum of each dimension, ``components`` one unit eigenvector
    of the covariance a row, by falling eigenvalue (``variances``); ``total`` is the
    covariance's trace.  ``identity_error`` is the largest entry, signs aside, of the whitened vectors'
    covariance minus the identity, as measured on them.
    """

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums], float)


def tridiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder's reduction of a symmetric matrix: the diagonal, the one beside it, and the mirrors' normals."""
    a, normals = matrix.copy(), []
    for k in range(len(a) - 2):
        normal = a[k + 1:, k].copy()
        length = np.linalg.norm(normal)
        normal[0] += np.copysign(length, normal[0])
        normal /= np.linalg.norm(normal) or 1.0
        rest = a[k + 1:, k + 1:]
        image = rest @ normal
        image -= (normal @ image) * normal
        rest -= 2 * (np.outer(normal, image) + np.outer(image, normal))
        a[k + 1, k] -= 2 * normal[0] * (normal @ a[k + 1:, k])
        normals.append(normal)
    return np.diag(a).copy(), np.diag(a, -1).copy(), normals


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a symmetric tridiagonal matrix, found by bisection.

    The signs of a Sturm sequence tell how many eigenvalues lie below a value.
    """
    size = len(diagonal)
    squares = np.concatenate([[0.0], beside ** 2])
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    tiny = max(_EPS * max(np.abs(low[0]), np.abs(high[0])), np.finfo(float).tiny) * _EPS
    below = size - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        pivot, negative = np.ones(count), np.zeros(count, int)
        for d, square in zip(diagonal, squares):
            pivot = d - middle - square / pivot
            pivot[np.abs(pivot) < tiny] = -tiny
            negative += pivot < 0
        above = negative > below
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, one a row, of a symmetric tridiagonal matrix by inverse iteration.

    Vectors of nearly equal eigenvalues are kept at right angles in every step.
    """
    size, draw = len(diagonal), np.random.default_rng(0)
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    norm, found = np.abs(matrix).sum(axis=1).max(), []
    for i, value in enumerate(values):
        cluster = np.array([v for v, near in zip(found, values) if near - value <= 1e-3 * norm]).reshape(-1, size)
        # Steps to the side keep the matrices of equal eigenvalues regular and apart.
        shifted = matrix - (value + (i + 1) * _EPS * norm) * np.eye(size)
        vector = draw.standard_normal(size)
        for _ in range(5):
            for _ in range(2):
                vector -= cluster.T @ (cluster @ vector)
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
        for _ in range(2):
            vector -= cluster.T @ (cluster @ vector)
        found.append(vector / np.linalg.norm(vector))
    return np.array(found).reshape(-1, size)


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading eigenvalues of a covariance and their unit eigenvectors; those without variance are left out."""
    diagonal, beside, normals = tridiagonalize(covariance)
    values = leading_eigenvalues(diagonal, beside, min(count, len(diagonal)))
    values = values[values > 8 * len(diagonal) * _EPS * np.abs(values).max(initial=0.0)]
    vectors = eigenvectors(diagonal, beside, values)
    for k in reversed(range(len(normals))):
        part = vectors[:, k + 1:]
        part -= 2 * np.outer(part @ normals[k], normals[k])
    return values, vectors


def covariance(vectors: DataFrame, mean: np.ndarray, n: int, vector_col: str) -> np.ndarray:
    """Covariance with divisor ``n``; vectors are centred before they are multiplied.

    Every task adds up one matrix, and Spark adds the tasks' matrices cell by cell.
    """
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if len(batch):
                centred = np.stack(batch[vector_col].to_numpy()) - mean
                total += centred.T @ centred
        yield pd.DataFrame({"row": range(len(mean)), "cells": list(total)})

    cells = (vectors.select(vector_col).mapInPandas(multiply, "row int, cells array<double>")
             .select("row", F.posexplode("cells").alias("col", "cell")).groupBy("row", "col").agg(F.sum("cell")).collect())
    out = np.zeros((len(mean), len(mean)))
    for row, col, cell in cells:
        out[row, col] = cell / n
    return (out + out.T) / 2


def is_finite(vector: Column) -> Column:
    """Whether a vector and all its entries are there and finite."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", *, components: int = 16) -> Whitening:
    """Learn the leading components from the distinct vectors, so that copies don't weigh more.

    Vectors that are null or hold null or non-finite entries are left out, and so are
    those whose length isn't the most common one (the greater of equally common ones).
    Whole numbers are summed exactly.  There are fewer components where the vectors vary in fewer
    directions, and none for an empty table.
    """
    with Workspace(vectors.sparkSession) as space:
        sound = vectors.where(is_finite(F.col(vector_col))).select(F.col(vector_col).alias("vector"))
        distinct = space.keep(sound.distinct())
        sizes = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
        if not sizes or not sizes["size"]:
            return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
        same, n = distinct.where(F.size("vector") == sizes["size"]), sizes["count"]
        totals = same.select(F.posexplode("vector").alias("at", "entry")).groupBy("at").agg(F.sum("entry").alias("total"))
        sums = [r["total"] for r in totals.orderBy("at").collect()]
        mean = np.array([s / n for s in sums])
        matrix = covariance(same, mean, n, "vector")
        values, vectors_of = principal_components(matrix, components)
        model = Whitening(n, sums, vectors_of, values, float(np.trace(matrix)), 0.0)
        if not len(values):
            return model
        white = covariance(whiten(same, model, "vector"), np.zeros(len(values)), n, "whitened")
        return Whitening(n, sums, vectors_of, values, model.total, float(np.abs(white - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding", whitened_col: str = "whitened") -> DataFrame:
    """Add the array of every vector's whitened components.

    Rows that the fit would leave out are dropped; repeated rows stay.  A column
    named ``whitened_col`` is replaced.  A model without components gives empty arrays.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(
        (model.mean, (model.components / np.sqrt(model.variances)[:, None]).T))

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        mean, scaled = shared.value
        return pd.Series(list((np.stack(column.to_numpy()) - mean) @ scaled) if len(column) else [], dtype=object)

    sound = vectors.where(is_finite(F.col(vector_col)) & (F.size(vector_col) == len(model.sums)))
    return sound.withColumn(whitened_col, project(F.col(vector_col)))
