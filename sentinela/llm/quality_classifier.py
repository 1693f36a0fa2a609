"""Scoring document quality with a regularised quadratic discriminant.

Each class of labelled documents is a Gaussian over transformed text statistics.  Class covariances are shrunk towards
a multiple of the identity and factored once; a score is the difference of the two log densities, as a probability.
The sums behind means and covariances are aggregated by Spark over all labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sentinela.llm import words as W
from sentinela.storage import write_version

#: Characters counted for each text, as a share of its bytes.
COUNTED = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "symbol": "#*$%&<>@", "bar": "|", "shout": "!?", "stop": ".,;:"}
N_FEATURES = 6 + len(COUNTED)


def features(text: pa.Array) -> np.ndarray:
    """One row of statistics for each text, roots of shares and logarithms of counts; a text without words is all zeros."""
    tables = []
    for chars in COUNTED.values():
        table = np.zeros(256, bool)
        table[[ord(c) for c in chars]] = True
        tables.append(table)
    out = [np.zeros((0, N_FEATURES))]
    for data, at in W.slices(text):
        w = W.split(data, at, W.NOT_SPACE)
        doc, h, n = w.text_of_word(), W.hashes(data, w), np.maximum(w.per_text, 1)
        size = w.end - w.start
        same = doc[1:] == doc[:-1]
        after = np.zeros(len(h), bool)
        after[1:] = same & (h[1:] == h[:-1])
        order = np.lexsort((h, doc))  # words of a text stay together, so equal ones stand side by side
        new = np.ones(len(h), bool)
        new[1:] = ~same | (h[order][1:] != h[order][:-1])
        letters = np.maximum(W.sums(size, w.first), 1)
        spread = W.sums(size**2, w.first) / n - (W.sums(size, w.first) / n) ** 2
        lines = W.sums(data == 0x0A, at)
        rows = [
            np.log1p(w.per_text), np.log1p(letters / n), np.log1p(np.maximum(spread, 0)), np.sqrt(lines / n),
            np.sqrt(W.sums(after, w.first) / n), np.sqrt(W.sums(new, w.first) / n),
            *(np.sqrt(W.sums(t[data], at) / letters) for t in tables),
        ]
        out.append(np.where(w.per_text[:, None] > 0, np.stack(rows, 1), 0.0))
    return np.concatenate(out)


@dataclass
class Discriminant:
    """Two Gaussians; ``factors`` are the inverses of the Cholesky factors of their covariances."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> Discriminant:
        """From the count, sum and sum of outer products of each class."""
        means = sums / counts[:, None]
        covariances = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        d = means.shape[1]
        level = np.trace(covariances, axis1=1, axis2=2) / d + 1e-9
        covariances = (1 - shrinkage) * covariances + shrinkage * level[:, None, None] * np.eye(d)
        lower = np.linalg.cholesky(covariances)
        log_root = np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1)
        return cls(means, np.linalg.inv(lower), np.log(counts / counts.sum()) - log_root)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        log = [c - 0.5 * (((rows - m) @ f.T) ** 2).sum(1) for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def score_quality(
    docs: DataFrame, labels: DataFrame, learn_from: Column, shrinkage: float = 0.02, id_col: str = "doc_id",
    text_col: str = "text", label_col: str = "quality",
) -> DataFrame:
    """Return ``id_col`` and ``score`` (0 to 1, higher: label 1 likelier) for every document.

    The model is fitted on all labelled documents for which ``learn_from`` (over ``id_col``) holds.  Null and empty
    texts have a score like any other.  Labels that are null, or neither 0 nor 1, teach nothing; without documents of both
    labels every score is one half.
    """

    @arrow_udf(returnType="array<double>")
    def measured(text: pa.Array) -> pa.Array:
        rows = features(text)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * N_FEATURES, pa.array(rows.ravel()))

    rows = write_version(docs.select(F.col(id_col).alias("id"), measured(text_col).alias("x")), "text_statistics")
    known = labels.where(learn_from & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    x = [F.col("x")[i] for i in range(N_FEATURES)]
    pairs = [(i, j) for i in range(N_FEATURES) for j in range(i + 1)]
    found = rows.join(known, "id").groupBy("label").agg(
        F.count("*"), *map(F.sum, x), *(F.sum(x[i] * x[j]) for i, j in pairs)
    ).orderBy("label").collect()
    if len(found) < 2:
        return rows.select(F.col("id").alias(id_col), F.lit(0.5).alias("score"))
    sums = np.array([r[1:] for r in found], float)
    products = np.zeros((2, N_FEATURES, N_FEATURES))
    for k, (i, j) in enumerate(pairs):
        products[:, i, j] = products[:, j, i] = sums[:, 1 + N_FEATURES + k]
    model = Discriminant.fit(sums[:, 0], sums[:, 1 : 1 + N_FEATURES], products, shrinkage)

    @arrow_udf(returnType="double")
    def scored(x: pa.Array) -> pa.Array:
        return pa.array(model.score(x.flatten().to_numpy().reshape(-1, N_FEATURES)))

    return rows.select(F.col("id").alias(id_col), scored("x").alias("score"))
