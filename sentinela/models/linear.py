"""Windowed forecasters fitted with Spark MLlib, and their saved bundles.

The model maps a window of feature rows (flattened) to one or more future
values, with one regularized linear regression per horizon step.  Fitting is
MLlib's distributed least squares (a tree aggregation of the normal equations),
so the data never leaves the executors; the driver only receives coefficients.
Scoring multiplies batches of windows by the coefficients.

The learner is linear; a recurrent learner can replace it behind the same
sample building, scaling, splits, bundle layout and scoring interface.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sentinela.operators.forecast import error_metrics
from sentinela.storage import new_version_path


@dataclass
class WindowModel:
    """Fitted coefficients per horizon step plus what scoring needs to reproduce
    the training inputs."""

    name: str
    lookback: int
    horizon: int
    features: list[str]
    intercepts: list[float]
    coefficients: list[list[float]]
    params: dict = field(default_factory=dict)

    def predict_column(self, x: Column) -> Column:
        """array<double> of the ``horizon`` predictions for a flat input array ``x`` without nulls."""
        weights, intercepts = np.array(self.coefficients).T, np.array(self.intercepts)

        @arrow_udf(returnType="array<double>")
        def predict(x: pa.Array) -> pa.Array:
            predictions = _matrix(x) @ weights + intercepts if len(x) else np.zeros((0, len(intercepts)))
            ends = np.arange(len(x) + 1, dtype=np.int32) * len(intercepts)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(predictions.ravel()))

        return predict(x)


def _matrix(rows: pa.Array) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def flat(x: Column) -> Column:
    """Flatten an array of feature rows into one input array."""
    return F.flatten(x)


def fit_window_model(
    train: DataFrame,
    x: Column,
    y: Column,
    horizon: int,
    name: str,
    lookback: int,
    features: Sequence[str],
    reg_param: float = 1e-3,
    elastic_net: float = 0.0,
    max_iter: int = 100,
) -> WindowModel:
    """One regularized least-squares fit per horizon step on (x, y[step])."""
    data = train.select(array_to_vector(x).alias("features"), y.alias("_y")).persist(StorageLevel.MEMORY_AND_DISK)
    intercepts, coefs = [], []
    # The normal-equation solver makes one pass over the data (also with an L1
    # part, which it solves locally on the aggregated Gram matrix).
    solver = "normal"
    for h in range(horizon):
        lr = LinearRegression(
            featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=elastic_net,
            solver=solver, maxIter=max_iter, standardization=False,
        )
        m = lr.fit(data.select("features", F.col("_y")[h].alias("label")))
        intercepts.append(float(m.intercept))
        coefs.append([float(v) for v in m.coefficients.toArray()])
    data.unpersist()
    return WindowModel(name, lookback, horizon, list(features), intercepts, coefs,
                       {"reg_param": reg_param, "elastic_net": elastic_net})


def _solve(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-10) -> np.ndarray:
    """Solve ``a x = b`` for symmetric, non-negative ``a`` by conjugate gradients, for all columns at once.

    It needs no threaded linear algebra, which can stall in a process that also runs a Spark session.
    """
    x, r = np.zeros_like(b), b.copy()
    p, rr = r.copy(), (r * r).sum(0)
    goal = tolerance**2 * rr
    for _ in range(2 * len(a)):
        if (rr <= goal).all():
            break
        ap = np.einsum("ij,jh->ih", a, p)
        step = rr / np.maximum((p * ap).sum(0), 1e-300)
        x += step * p
        r -= step * ap
        rr, before = (r * r).sum(0), rr
        p = r + rr / np.maximum(before, 1e-300) * p
    return x


@dataclass
class Moments:
    """Number of rows, their mean, and sums of products of their distances from it: all columns with those of ``part``."""

    n: int
    mean: np.ndarray
    products: np.ndarray
    part: slice = slice(None)

    def add(self, other: Moments) -> None:
        apart, n = other.mean - self.mean, self.n + other.n
        self.products = self.products + other.products + np.outer(apart[self.part], apart) * (self.n * other.n / n)
        self.mean, self.n = self.mean + apart * (other.n / n), n


#: Columns whose products are summed together across tasks.
PART = 64


def moments(rows: DataFrame) -> Moments | None:
    """Moments of all columns of ``x`` and ``y``, two arrays of fixed length; None without rows.

    Each task reads its rows once.  Tasks then add up a part of the columns each, and the driver receives one matrix.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                z = np.hstack([_matrix(batch["x"]), _matrix(batch["y"])])
                mean = z.mean(0)
                z -= mean
                own = Moments(len(z), mean, z.T @ z)
                if total:
                    total.add(own)
                else:
                    total = own
        if total:
            for k in range(0, len(total.mean), PART):
                yield record(k, Moments(total.n, total.mean, total.products[k : k + PART]))

    def record(k: int, m: Moments) -> pa.RecordBatch:
        return pa.record_batch([pa.array([k]), pa.array([m.n]), pa.array([m.mean.tobytes()]), pa.array([m.products.tobytes()])], ["part", "n", "mean", "products"])

    def read(k: int, n: int, mean: bytes, products: bytes) -> Moments:
        mean = np.frombuffer(mean)
        return Moments(n, mean, np.frombuffer(products).reshape(-1, len(mean)), slice(k, k + PART))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, Moments] = {}
        for batch in batches:
            for values in zip(*(c.to_pylist() for c in batch.columns)):
                if values[0] in totals:
                    totals[values[0]].add(read(*values))
                else:
                    totals[values[0]] = read(*values)
        for k, m in totals.items():
            yield record(k, m)

    kind = "part long, n long, mean binary, products binary"
    parts = rows.select("x", "y").mapInArrow(gather, kind).repartition("part").mapInArrow(add, kind).toArrow().sort_by("part")
    found = [read(*values) for values in zip(*(c.to_pylist() for c in parts.columns))]
    return Moments(found[0].n, found[0].mean, np.concatenate([m.products for m in found])) if found else None


def fit_multi_output(
    train: DataFrame,
    x: Column,
    y: Column,
    horizon: int,
    name: str,
    lookback: int,
    features: Sequence[str],
    reg_param: float = 1e-2,
) -> WindowModel:
    """Ridge regression of all ``horizon`` targets at once.

    The moments of [x, y] are summed by the executors in one pass over the
    samples; the driver receives a (d+h)² matrix, bounded by the feature count,
    and solves (Σxx + λI) β = Σxy.  One pass serves every horizon step.
    """
    m = moments(train.select(x.alias("x"), y.alias("y")))
    if m is None:
        raise ValueError("no samples to train on")
    d = len(m.mean) - horizon
    if m.n < 2:
        return WindowModel(name, lookback, horizon, list(features), [float(v) for v in m.mean[d:]],
                           [[0.0] * d for _ in range(horizon)], {"reg_param": reg_param, "solver": "moments"})
    cov = m.products / m.n
    beta = _solve(cov[:d, :d] + reg_param * np.eye(d), cov[:d, d:])
    # Not a matrix product, for the reason that _solve gives.
    intercepts = m.mean[d:] - np.einsum("i,ih->h", m.mean[:d], beta)
    return WindowModel(name, lookback, horizon, list(features), [float(b) for b in intercepts],
                       [[float(v) for v in beta[:, h]] for h in range(horizon)],
                       {"reg_param": reg_param, "solver": "moments"})


def save_bundle(spark: SparkSession, model: WindowModel, scalers: DataFrame | None, extra: dict | None = None,
                root: str | None = None) -> str:
    """Write the bundle: coefficients per step, scaler statistics and metadata,
    as Parquet tables under one new folder; returns its path."""
    path = root or new_version_path(spark, f"models/{model.name}")
    rows = [(h + 1, model.intercepts[h], model.coefficients[h]) for h in range(model.horizon)]
    spark.createDataFrame(rows, "step int, intercept double, coefficients array<double>").write.parquet(
        f"{path}/coefficients"
    )
    if scalers is not None:
        scalers.write.parquet(f"{path}/scalers")
    meta = {"name": model.name, "lookback": model.lookback, "horizon": model.horizon,
            "features": model.features, "params": model.params, **(extra or {})}
    spark.createDataFrame([(json.dumps(meta, default=str),)], "metadata string").write.parquet(f"{path}/metadata")
    return path


def bundle_metadata(spark: SparkSession, path: str) -> dict:
    """What was saved beside the coefficients; dates are ISO text."""
    return json.loads(spark.read.parquet(f"{path}/metadata").first()[0])


def load_bundle(spark: SparkSession, path: str) -> WindowModel:
    meta = bundle_metadata(spark, path)
    rows = sorted(spark.read.parquet(f"{path}/coefficients").collect(), key=lambda r: r.step)
    return WindowModel(meta["name"], meta["lookback"], meta["horizon"], meta["features"],
                       [r.intercept for r in rows], [list(r.coefficients) for r in rows], meta.get("params", {}))


def score_pairs(scored: DataFrame, keys: Sequence[str], y: str, p: str, horizon: int) -> DataFrame:
    """Explode predicted and actual arrays into (keys, step, y, p) pairs."""
    return scored.select(
        *keys, F.posexplode(F.arrays_zip(F.col(y).alias("y"), F.col(p).alias("p"))).alias("_i", "_yp")
    ).select(*keys, (F.col("_i") + 1).alias("step"), F.col("_yp.y").alias("y"), F.col("_yp.p").alias("p"))


def metrics(pairs: DataFrame, group: Sequence[str]) -> DataFrame:
    return error_metrics(pairs, group)


def trial_table(n_trials: int, seed: int = 42) -> list[dict]:
    """Seeded random trials for boosted trees: lookback 6–24 step 2, depth of a tree 2–5, share of the rows each tree
    sees 0.5–1 and learning rate 0.03–0.5 (log scale)."""
    rnd = random.Random(seed)
    trials = []
    for t in range(n_trials):
        trials.append({
            "trial": t,
            "lookback": rnd.randrange(6, 25, 2),
            "max_depth": rnd.randint(2, 5),
            "row_share": rnd.uniform(0.5, 1.0),
            "learning_rate": math.exp(rnd.uniform(math.log(0.03), math.log(0.5))),
        })
    return trials
