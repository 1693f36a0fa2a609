"""Model fits recover known linear relations and reproduce NumPy least squares."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from sentinela.models.boosted import bin_edges, boosted_tree_errors
from sentinela.models.linear import WindowModel, fit_multi_output, fit_window_model, moments


def synthetic(spark, n=400, d=5, h=3, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    w = rng.normal(size=(d, h))
    y = x @ w + np.array([1.0, -2.0, 0.5])[:h]
    rows = [([float(v) for v in x[i]], [float(v) for v in y[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "x array<double>, y array<double>"), x, y, w


def test_multi_output_matches_numpy_least_squares(spark):
    df, x, y, w = synthetic(spark)
    m = fit_multi_output(df, F.col("x"), F.col("y"), 3, "t", 1, ["a"], reg_param=0.0)
    xa = np.hstack([x, np.ones((len(x), 1))])
    sol = np.linalg.lstsq(xa, y, rcond=None)[0]
    assert np.allclose(np.array(m.coefficients).T, sol[:-1], atol=1e-6)
    assert np.allclose(m.intercepts, sol[-1], atol=1e-6)


def test_moments_are_read_once_and_keep_their_precision(spark):
    """Columns far from zero, over more tasks than rows of some, against NumPy; the samples are neither kept nor read again."""
    rng = np.random.default_rng(3)
    z = rng.normal(size=(500, 70)) + np.where(np.arange(70) % 2, 1e6, 0)
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(r[:67].tolist(), r[67:].tolist()) for r in z], "x array<double>, y array<double>").repartition(7)
    m = moments(rows.mapInArrow(counted, rows.schema))
    assert (m.n, reads.value) == (500, 500)
    assert np.allclose(m.mean, z.mean(0)) and np.allclose(m.products / 500, np.cov(z.T, bias=True), atol=1e-6)
    fit_multi_output(rows.mapInArrow(counted, rows.schema), F.col("x"), F.col("y"), 3, "t", 1, ["a"])
    assert reads.value == 1000


def test_predictions_of_wide_windows_are_one_product(spark):
    """A thousand inputs and twelve steps: the plan holds no literal for each coefficient."""
    rng = np.random.default_rng(4)
    w, x = rng.normal(size=(12, 1000)), rng.normal(size=(30, 1000))
    model = WindowModel("t", 1, 12, ["a"], [float(k) for k in range(12)], w.tolist())
    got = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(x)], "k int, x array<double>").select("k", model.predict_column(F.col("x")).alias("p"))
    assert len(got._jdf.queryExecution().optimizedPlan().toString()) < 10_000
    assert np.allclose([r.p for r in got.orderBy("k").collect()], x @ w.T + np.arange(12))


def test_step_models_and_scoring_expression(spark):
    df, x, y, w = synthetic(spark, h=2)
    m = fit_window_model(df, F.col("x"), F.col("y"), 2, "t", 1, ["a"], reg_param=0.0)
    assert np.allclose(np.array(m.coefficients).T, w, atol=1e-6)
    pred = df.select(m.predict_column(F.col("x")).alias("p"), "y").collect()
    assert max(abs(a - b) for r in pred for a, b in zip(r.p, r.y)) < 1e-6


def test_bundle_round_trip(spark):
    from sentinela.models.linear import load_bundle, save_bundle

    df, x, y, w = synthetic(spark, h=2)
    m = fit_multi_output(df, F.col("x"), F.col("y"), 2, "roundtrip", 4, ["a", "b"], reg_param=0.1)
    scalers = spark.createDataFrame([("a", 0.0, 1.0)], "feature string, mean double, sd double")
    path = save_bundle(spark, m, scalers, {"note": "test"})
    back = load_bundle(spark, path)
    assert (back.name, back.lookback, back.horizon, back.features) == ("roundtrip", 4, 2, ["a", "b"])
    assert np.allclose(back.intercepts, m.intercepts) and np.allclose(back.coefficients, m.coefficients)
    assert spark.read.parquet(f"{path}/scalers").count() == 1


def test_boosted_trees_of_all_trials_are_those_of_mllib(spark):
    """Series of two measures with few values, so that bins are the values themselves; one is too short for the longer window."""
    rng = np.random.default_rng(5)
    weeks, windows = [], {6: [], 3: []}
    for city, rows in [(1, 300), (2, 21), (3, 400), (None, 90)]:
        a, b = rng.integers(0, 6, rows), rng.integers(0, 9, rows)
        y = np.concatenate([np.zeros(6), [3.0 * a[k - 1] * (b[k - 2] > 4) + b[k - 6] for k in range(6, rows)]]) + rng.normal(size=rows)
        for k in range(rows):
            split = None if k < 6 else "train" if k < 0.8 * rows else "validation"
            weeks.append((city, k + 1, rows, split, float(y[k]), float(a[k]), float(b[k])))
            for lookback, found in windows.items():
                if k >= 6 and rows > lookback + 16:
                    found.append((split, np.stack([a, b], 1)[k - lookback : k].ravel().astype(float).tolist(), float(y[k])))
    table = spark.createDataFrame(weeks, "city_id long, position int, rows long, split string, y double, a double, b double").repartition(5)
    trials = [{"trial": k, "lookback": n, "max_depth": d, "row_share": 1.0, "learning_rate": r} for k, (n, d, r) in enumerate([(6, 3, 0.1), (3, 2, 0.4)])]
    edges = table.agg(*bin_edges(["a", "b"])).first().asDict()
    got = boosted_tree_errors(table, ["city_id"], edges, 6, trials, 4, 1, len(weeks))
    for t, mae in zip(trials, got):
        samples = spark.createDataFrame(windows[t["lookback"]], "split string, x array<double>, label double").select("split", array_to_vector("x").alias("features"), "label")
        trees = GBTRegressor(maxIter=4, maxDepth=t["max_depth"], stepSize=t["learning_rate"]).fit(samples.filter("split = 'train'"))
        expected = trees.transform(samples.filter("split = 'validation'")).agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
        assert mae == pytest.approx(expected, rel=1e-5)
