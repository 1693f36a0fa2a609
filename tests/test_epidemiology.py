"""Surveillance analyses on small made-up rows, with results worked out by hand or by comparing everything."""

import datetime as dt
import math

import numpy as np
import pytest

from sentinela.operators.neighbours import nearest
from sentinela.operators.spelling import similar
from sentinela.plans import dashboard, epidemiology, features
from sentinela.sources.tables import FORECASTS, SCHEMAS

MONDAY = dt.date(2024, 1, 1)


def folder_of(spark, path, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def km(a, b):
    (la, lo), (lb, lp) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_equals_comparing_all(spark):
    """Points on the whole globe, some at the poles, at the date line, at one place or without a coordinate."""
    rng = np.random.default_rng(4)
    points = [(i, math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(150)]
    points += [(200, 90.0, 0.0), (201, 89.9, 180.0), (202, 0.0, 180.0), (203, 0.0, -179.99), (204, 10.0, 10.0), (205, 10.0, 10.0), (206, 10.0, 10.0)]
    points += [(300 + i, -20 + i * i / 1000, -43.0) for i in range(40)]
    odd = [(400, None, 1.0), (401, 1.0, None)]
    table = spark.createDataFrame(points + odd, "id long, lat double, lon double")
    donors = [p for p in points if p[0] % 3]
    got = {r.id: (r.donor_id, r.distance_km) for r in nearest(table, table.filter("id % 3 <> 0"), "id").collect()}
    assert got.keys() == {p[0] for p in points}
    for i, lat, lon in points:
        best = min((round(km((lat, lon), d[1:]), 6), d[0]) for d in donors if d[0] != i)
        assert (round(got[i][1], 6), got[i][0]) == best
    several = {(r.id, r["rank"]): round(r.distance_km, 6) for r in nearest(table, table, "id", count=5).collect()}
    for i, lat, lon in points:
        assert [several[i, k] for k in range(1, 6)] == sorted(round(km((lat, lon), d[1:]), 6) for d in points if d[0] != i)[:5]


def test_nearest_without_donors(spark):
    table = spark.createDataFrame([(1, 0.0, 0.0)], "id long, lat double, lon double")
    assert nearest(table, table, "id").count() == 0


def test_channel_of_week_53_and_missing_years(spark, tmp_path):
    """ISO weeks 53 exist in 2015 and 2020 only; week 1 of 2024 has four earlier counts, one from the total column."""
    week = lambda year, n: dt.date.fromisocalendar(year, n, 1)
    rows = [(1, week(2015, 53), 5, None), (1, week(2020, 53), 9, None), (1, week(2018, 1), 100, None)]
    rows += [(1, week(y, 1), c, t) for y, c, t in ((2019, 1, None), (2020, None, 2), (2021, 4, 9), (2022, None, None), (2023, 8, None), (2024, 6, 1))]
    got = {r.date: r for r in epidemiology.endemic_channel(spark, folder_of(spark, tmp_path, weekly_cases=rows)).collect()}
    assert len(got) == 8
    last = got[week(2024, 1)]
    assert (last.cases, last.n_baseline, last.q1, last.median, last.q3, last.zone) == (6, 4, 1.75, 3.0, 5.0, "epidemic")
    assert got[week(2020, 53)][3:] == (1, None, None, None, None)


def test_correlation_by_calendar_week(spark, tmp_path):
    """City 1 lacks weeks, so rows and weeks differ; the rain of city 2 never changes."""
    rng = np.random.default_rng(8)
    weeks = [k for k in range(40) if k % 7]
    day = lambda k: MONDAY + dt.timedelta(7 * k)
    cases = {k: int(rng.integers(0, 50)) for k in weeks}
    temp = {k: float(rng.normal(25, 3)) for k in range(-5, 38)}
    folder = folder_of(
        spark, tmp_path, weekly_cases=[(c, day(k), v, None) for c in (1, 2) for k, v in cases.items()],
        weekly_weather=[(1, day(k), v, None, None) for k, v in temp.items()] + [(2, day(k), None, 3.0, None) for k in range(20)],
    )
    got = {(r.city_id, r.measure, r.lag): (r.n, r.r) for r in epidemiology.climate_lag_correlation(spark, folder).collect()}
    for lag in range(13):
        pairs = [(cases[k], temp[k - lag]) for k in weeks if k - lag in temp]
        n, r = got.pop((1, "temp", lag))
        assert n == len(pairs) and r == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1])
    assert {k[:2] for k in got} == {(2, "prec")} and all(r is None for _, r in got.values())


def record(i, city, onset, cases, days_late, disease="dengue"):
    seen = dt.datetime.combine(onset, dt.time(12)) + dt.timedelta(days_late)
    return (i, None, city, disease, onset, None, None, cases, None, seen)


CITIES = [(1, "Vila Nova", "0000011", "MG", None, None), (2, "Água Boa", "0000022", "MG", None, None), (3, "Porto", "0000033", "SP", None, None)]


def test_nowcast_from_delays(spark, tmp_path):
    """Of 10 earlier cases 6 came within a week and 4 after 30 days; the last week counts only what had come by then."""
    learnt, last = dt.date(2024, 6, 3), dt.date(2025, 2, 17)
    reports = [record(1, "11", learnt, 6, 3), record(2, "22", learnt, 4, 30), record(3, "11", last, 3, 2), record(4, "11", last, 9, 40),
               record(5, "22", dt.date(2024, 12, 2), 5, 1), record(6, "22", dt.date(2023, 6, 5), 100, 200)]
    folder = folder_of(spark, tmp_path, case_reports=reports, municipalities=CITIES)
    got = sorted(tuple(r) for r in epidemiology.recent_weeks_nowcast(spark, folder).collect())
    assert got == [(1, last, 3, 0.6, pytest.approx(5.0)), (2, dt.date(2024, 12, 2), 5, 1.0, 5.0)]


def test_bulletin_adds_up(spark, tmp_path):
    """2024 reaches week 10 only, so later weeks of 2023 are not compared."""
    reports = [
        record(1, "11", dt.date(2023, 3, 1), 4, 1), record(2, "11", dt.date(2023, 11, 1), 50, 1), record(3, "22", dt.date(2024, 3, 5), 3, 1),
        record(4, "33", dt.date(2024, 1, 9), 3, 1, "zika"), record(5, "11", dt.date(2024, 1, 10), 2, 1), record(6, "11", dt.date(2024, 1, 11), 0, 1, "zika"),
    ]
    rows = epidemiology.epidemiological_bulletin(spark, folder_of(spark, tmp_path, case_reports=reports, municipalities=CITIES)).collect()
    got = {tuple(r[:4]): tuple(r[4:]) for r in rows}
    assert got[2024, "country", "", "all"] == (8, 3, 2, 4, 100.0)
    assert got[2024, "state", "MG", "dengue"] == (5, 2, 10, 4, 25.0)
    assert got[2024, "city", "1", "zika"] == (0, 1, 2, 0, None)
    for year, disease in {(k[0], k[3]) for k in got}:
        total = lambda level: sum(v[0] for k, v in got.items() if k[0] == year and k[1] == level and k[3] == disease)
        assert total("city") == total("state") == total("country")


def test_similar_names_equal_comparing_all(spark):
    """Made-up misspellings of short and long names, against a plain edit distance."""
    known = ["", "a", "ab", "porto", "porto rini", "nova guaxa", "nova guaxe", "aaaa", "sao bras da ventania alta"]
    names = ["b", "prto", "portoo", "orpto", "porto riini", "nova guax", "vona guaxa", "aa", "aaaaaaa", "sao bras ventania alta", "sao brs da ventania lata"]

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]

    got = similar(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(k,) for k in known], "known string"))
    assert sorted(tuple(r) for r in got.collect()) == sorted((n, k, edits(n, k)) for n in names for k in known if edits(n, k) <= 2)


def test_ledger_keeps_stored_rows_and_records_errors(spark, tmp_path):
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(7 * k) for k in range(4)]
    folder = folder_of(spark, tmp_path, weekly_cases=[(1, d, 5 + k, None) for k, d in enumerate(weeks)] + [(2, weeks[0], 1, None)])
    first = {r.city_id: r for r in dashboard.forecast_ledger_metrics(spark, folder).collect()}
    assert first[1].metrics == pytest.approx({"mae": 2.0, "rmse": math.sqrt(14 / 3), "smape": 100 * (1 / 5.5 + 2 / 6 + 3 / 6.5) / 3})
    assert first[2].metrics is None and first[2].yhat == [1.0] * 12
    stored = str(tmp_path / "ledger")
    spark.createDataFrame([(1, dashboard.LEDGER_RUN_AT, first[1].model_name, 1, None, [7.0], None, None, None)], FORECASTS).write.parquet(stored)
    again = {r.city_id: r.yhat[0] for r in dashboard.forecast_ledger_metrics(spark, folder, stored).collect()}
    assert again == {1: 7.0, 2: 1.0}


def test_station_weeks_leave_known_climate(spark, tmp_path):
    """The middle week has no reading: its stored rain stays, and the week that was never stored is added empty."""
    head = "Data Medicao;TEMPERATURA MEDIA, DIARIA (AUT)(°C);PRECIPITACAO TOTAL, DIARIO (AUT)(mm);"
    lines = [head, "2024-01-01;20,0;;", "2024-01-22;30,0;2,0;"]
    sunday = lambda k: dt.date(2024, 1, 7) + dt.timedelta(7 * k)
    folder = folder_of(
        spark, tmp_path, municipalities=CITIES, station_lines=[("METEO_MG_X1_VILA_NOVA_2024.csv", i, x) for i, x in enumerate(lines, 1)],
        weekly_climate=[(1, sunday(0), 8.0, *[None] * 9), (1, sunday(1), 4.0, *[None] * 9), (2, sunday(0), None, 1.0, *[None] * 8)],
    )
    got = features.station_weekly_climate_upsert(spark, folder).orderBy("city_id", "date").select("city_id", "date", "precipitation", "temp_mean", "pressure")
    assert [tuple(r) for r in got.collect()] == [
        (1, sunday(0), 8.0, 20.0, None), (1, sunday(1), 4.0, None, None), (1, sunday(2), None, None, None), (1, sunday(3), 2.0, 30.0, None),
        (2, sunday(0), None, None, 1.0),
    ]
