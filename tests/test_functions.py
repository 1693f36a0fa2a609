"""Edge cases of the column functions and operators, on small hand-made rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sentinela.functions import numbers, text, weeks
from sentinela.operators import forecast, merge, rollup, samples, scaling, series
from sentinela.sources import case_reports as cr

D = dt.date


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_week_labels(spark):
    df = spark.createDataFrame([(D(2024, 3, 17),), (D(2024, 3, 18),)], "d date")
    rows = df.select(weeks.monday_start("d"), weeks.sunday_end("d"), weeks.sunday_start("d")).collect()
    assert tuple(rows[0]) == (D(2024, 3, 11), D(2024, 3, 17), D(2024, 3, 17))
    assert tuple(rows[1]) == (D(2024, 3, 18), D(2024, 3, 24), D(2024, 3, 17))


@pytest.mark.parametrize(
    "year,week,iso_rule,epi",
    [(2020, 1, D(2019, 12, 29), D(2019, 12, 29)), (2020, 53, D(2020, 12, 27), D(2020, 12, 27)),
     (2026, 1, D(2025, 12, 28), D(2026, 1, 4)), (2021, 53, None, None), (2020, 0, None, None),
     (0, 1, None, None), (20251, 1, None, None)],
)
def test_epi_week_dates(spark, year, week, iso_rule, epi):
    df = spark.createDataFrame([(year, week)], "y int, w int")
    r = df.select(weeks.iso_rule_sunday("y", "w"), weeks.epi_week_start("y", "w")).first()
    assert (r[0], r[1]) == (iso_rule, epi)


def test_slug_and_display_name(spark):
    assert one(spark, text.api_slug(F.col("v")), "São João") == "sao_joao"
    assert one(spark, text.display_name(F.col("v")), "olhos-d'água") == "Olhos-D'Água"
    # Decomposed accents, doubled and no-break spaces, underscores.
    messy = "  São Brás__da  Ventania "
    assert one(spark, text.canon_key(F.col("v")), messy) == "sao bras da ventania"
    assert one(spark, text.display_name(F.col("v")), messy) == "São Brás Da Ventania"
    assert one(spark, text.api_slug(F.col("v")), None) == ""


def test_lenient_numbers(spark):
    vals = ["12,5", ",5", "-", "inf", "NaN", "7"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(numbers.lenient_double("v", True)).collect()]
    assert got == [12.5, 0.5, None, None, None, 7.0]


def test_pad_code_never_cuts(spark):
    assert one(spark, numbers.pad_code(F.col("v")), "123") == "0000123"
    assert one(spark, numbers.pad_code(F.col("v")), "12345678") == "12345678"
    assert one(spark, cr.delivered_code(F.col("v")), " 310100.0 ") == "0310100"


@pytest.mark.parametrize("prev,last,pct,label", [(0, 0, 0.0, "estável"), (0, 3, 100.0, "alta"),
                                                 (100, 105, 5.0, "estável"), (100, 94, -6.0, "queda")])
def test_change_and_trend(spark, prev, last, pct, label):
    df = spark.createDataFrame([(prev, last)], "p long, l long")
    r = df.select(numbers.change_pct("p", "l").alias("c")).select("c", numbers.trend_label("c")).first()
    assert math.isclose(r[0], pct) and r[1] == label


def test_sparse_and_dense_rollup(spark):
    df = spark.createDataFrame(
        [("a", D(2024, 1, 1), 2, 20.0), ("a", D(2024, 1, 3), 1, None), ("a", D(2024, 1, 15), 4, 10.0)],
        "city string, date date, cases long, temp double",
    )
    sparse = rollup.weekly_rollup(df, ["city"], sums=["cases"], means=["temp"])
    assert sorted(tuple(r) for r in sparse.collect()) == [("a", D(2024, 1, 1), 3, 20.0), ("a", D(2024, 1, 15), 4, 10.0)]
    dense = rollup.dense_weekly(sparse, ["city"], zero_fill=["cases"]).orderBy("date").collect()
    assert [(r.date, r.cases, r.temp) for r in dense] == [
        (D(2024, 1, 1), 3, 20.0), (D(2024, 1, 8), 0, None), (D(2024, 1, 15), 4, 10.0)]


def test_merge_policies(spark):
    stored = spark.createDataFrame([(1, 5), (2, 5)], "k int, v long")
    batch = spark.createDataFrame([(1, 7), (2, None), (3, 1)], "k int, v long")
    over = dict(merge.overwrite_upsert(stored, batch, ["k"], ["v"]).collect())
    keep = dict(merge.coalesce_upsert(stored, batch, ["k"], ["v"]).collect())
    first = dict(merge.insert_if_absent(stored, batch, ["k"]).collect())
    assert over == {1: 7, 2: None, 3: 1}
    assert keep == {1: 7, 2: 5, 3: 1}
    assert first == {1: 5, 2: 5, 3: 1}
    # Idempotent: applying the same batch twice changes nothing more.
    twice = merge.overwrite_upsert(merge.overwrite_upsert(stored, batch, ["k"], ["v"]), batch, ["k"], ["v"])
    assert dict(twice.collect()) == over
    empty = spark.createDataFrame([], "k int, v long")
    assert dict(merge.overwrite_upsert(stored, empty, ["k"], ["v"]).collect()) == {1: 5, 2: 5}


def test_moving_mean_and_display_mean(spark):
    df = spark.createDataFrame([(1, D(2024, 1, d), v) for d, v in [(1, 2), (8, None), (15, 4)]], "c int, date date, x long")
    w = series.by_date(["c"])
    got = [r[0] for r in df.select(*series.mean_columns("x", [2], w)).orderBy("x_mm2").collect()]
    assert sorted(got) == [2.0, 2.0, 4.0]
    two = spark.createDataFrame([(1, D(2024, 1, 1), 2.0), (1, D(2024, 1, 8), 3.0)], "c int, date date, v double")
    ma = two.select(numbers.round_half_up(F.avg("v").over(w.rowsBetween(-3, 0))).alias("m")).collect()
    assert sorted(r.m for r in ma) == [2, 3]


def test_gap_fill(spark):
    vals = [None, 3.0, None, 5.0]
    df = spark.createDataFrame([(1, D(2024, 1, 1 + 7 * i), v) for i, v in enumerate(vals)] +
                               [(2, D(2024, 1, 1), None)], "c int, date date, t double")
    out = series.fill_gaps(df, ["c"], ["t"]).orderBy("c", "date").collect()
    assert [r.t for r in out] == [3.0, 3.0, 3.0, 5.0, 0.0]


def test_multi_step_sample_counts(spark):
    rows = [(c, D(2020, 1, 6) + dt.timedelta(weeks=i), float(i)) for c in (1, 2) for i in range(40)]
    df = spark.createDataFrame(rows, "c int, date date, v double")
    s = samples.multi_step(df, ["c"], ["v"], "v", 24, 12)
    counts = {r.c: r["count"] for r in s.groupBy("c").count().collect()}
    assert counts == {1: 5, 2: 5}
    first = s.filter("c = 1").orderBy("start_date").first()
    assert [row[0] for row in first.x] == [float(i) for i in range(24)]
    assert first.y == [float(i) for i in range(24, 36)]
    assert first.start_date == D(2020, 1, 6) + dt.timedelta(weeks=24)


def test_standard_scaling_population_and_constant(spark):
    df = spark.createDataFrame([(1, 1.0, 4.0), (1, 3.0, 4.0)], "c int, x double, k double")
    stats = scaling.fit_standard(df, ["c"], ["x", "k"])
    out = scaling.apply_standard(df, stats, ["c"], ["x", "k"]).orderBy("x").collect()
    assert [r.x_z for r in out] == [-1.0, 1.0] and [r.k_z for r in out] == [0.0, 0.0]


def test_error_metrics(spark):
    pairs = spark.createDataFrame([("g", 0.0, 0.0), ("g", 10.0, 30.0)], "g string, y double, p double")
    r = forecast.error_metrics(pairs, ["g"]).first()
    assert (r.mae, r.mse, r.smape) == (10.0, 200.0, 50.0)


def test_naive_forecast_horizon_guard(spark):
    s = spark.createDataFrame([(1, D(2024, 1, 1), 5)], "c int, date date, value long")
    assert forecast.naive_forecast(s, ["c"], 0).count() == 0
    rows = forecast.naive_forecast(s, ["c"], 2).orderBy("step").collect()
    assert [(r.step, r.date, r.yhat) for r in rows] == [(1, D(2024, 1, 8), 5.0), (2, D(2024, 1, 15), 5.0)]


def test_minmax_inverse_round_trip(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 7.0), (3, 5.0)], "k int, v double")
    lo, hi = scaling.fit_minmax(df, "v")
    back = scaling.invert_minmax(scaling.apply_minmax(df, "v", lo, hi), out="back").collect()
    assert all(math.isclose(r.back, r.v) for r in back) and (lo, hi) == (3.0, 7.0)
    flat = spark.createDataFrame([(1, 4.0), (2, 4.0)], "k int, v double")
    assert {r.scaled for r in scaling.apply_minmax(flat, "v", 4.0, 4.0).collect()} == {0.0}
