"""Feature and model jobs over made-up series that a linear model can follow."""

import datetime as dt
import math

import pytest

from sentinela.plans import daily_weather, dashboard, features, models
from sentinela.sources.stations import HEADER_NEEDLES
from sentinela.sources.tables import SCHEMAS

MONDAY = dt.date(2022, 1, 3)
CITIES = [(1, "Vila Nova", "0000011", "MG", None, None), (2, "Água Boa", "0000022", "MG", None, None), (3, "Porto", "0000033", "SP", None, None)]


def write(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def weekly(spark, tmp_path_factory):
    """Three cities with 180 weeks of smooth seasonal counts, and weather with gaps."""
    week = lambda k: MONDAY + dt.timedelta(7 * k)
    cases = [(c, week(k), round(100 * c + 80 * c * math.sin(k / 8)), None) for c in (1, 2, 3) for k in range(180)]
    weather = [(c, week(k), 25 + 5 * math.sin(k / 8 + 1), None if k % 9 == c else 3.0 * c, 70.0 + k % 5) for c in (1, 2, 3) for k in range(180)]
    return write(spark, tmp_path_factory.mktemp("weekly"), weekly_cases=cases, weekly_weather=weather)


def test_univariate_model_follows_the_season(spark, weekly):
    got = {r.split: r for r in models.univariate_model_training(spark, weekly).collect()}
    assert got["test"].n == 3 * 52 and got["test"].mae < 15 and got["test"].rmse >= got["test"].mae


def test_saved_model_scores_every_city(spark, weekly):
    errors = models.multi_horizon_model_training(spark, weekly).collect()
    assert {(r.split, r.step) for r in errors} == {(s, k) for s in ("train", "validation") for k in range(1, 13)}
    rows = models.latest_window_scoring(spark, weekly, bundle=errors[0].bundle).collect()
    last = MONDAY + dt.timedelta(7 * 179)
    assert {(r.city_id, r.step, r.date) for r in rows} == {(c, k, last + dt.timedelta(7 * k)) for c in (1, 2, 3) for k in range(1, 13)}
    assert all(0 <= r.yhat < 1000 for r in rows)


def test_retrained_model_beats_repeating_the_last_week(spark, weekly):
    naive = {r.city_id: r.mae for r in dashboard.naive_backtest(spark, weekly).collect()}
    got = {r.city_id: r.mae for r in models.model_backtest(spark, weekly).collect()}
    assert got.keys() == naive.keys() and all(got[c] < naive[c] for c in got)


def test_search_keeps_the_best_trial(spark, weekly):
    trials = models.hyperparameter_search(spark, weekly, n_trials=3, n_trees=2).collect()
    best = [t for t in trials if t.is_best]
    assert len(trials) == 3 and len(best) == 1 and best[0].val_mae == min(t.val_mae for t in trials if t.val_mae is not None)


def test_search_reads_the_samples_once_for_all_trials(spark, weekly):
    """More trials of the same greatest depth take no more passes, and a rerun finds the same errors."""

    def search(n_trials):
        spark.sparkContext.setJobGroup(group := f"search {n_trials}", "")
        errors = [t.val_mae for t in models.hyperparameter_search(spark, weekly, n_trials=n_trials, n_trees=1).orderBy("trial").collect()]
        return errors, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    (few, jobs), (many, more_jobs) = search(3), search(12)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert many[:3] == pytest.approx(few) and more_jobs < jobs + 5


@pytest.fixture(scope="module")
def stations(spark, tmp_path_factory):
    """Two cities with a reading of every measure each Wednesday for 60 weeks, and a case in every second week."""
    head = ";".join(["Data Medicao", *(needle for name, needle in HEADER_NEEDLES if name != "date")])
    day = lambda k: MONDAY + dt.timedelta(7 * k + 2)
    lines, reports = [], []
    for c, (_, name, code, *_rest) in enumerate(CITIES[:2], 1):
        file = f"METEO_MG_X{c}_{'VILA_NOVA' if c == 1 else 'AGUA_BOA'}_2022.csv"
        lines += [(file, 1, head)] + [(file, k + 2, ";".join([str(day(k)), *(f"{c + m + k % 7},5" for m in range(10))])) for k in range(60)]
        reports += [(100 * c + k, name, code, "zika" if k % 4 else "dengue", day(k), None, None, k + 1, None, dt.datetime(2023, 6, 1)) for k in range(0, 60, 2)]
    return write(spark, tmp_path_factory.mktemp("stations"), station_lines=lines, case_reports=reports, municipalities=CITIES)


def test_climate_features_and_samples(spark, stations):
    table = features.climate_feature_table(spark, stations).filter("city_id = 2").orderBy("date").collect()
    assert len(table) == 58  # the first two weeks lack a lag
    first = table[0]
    assert (first.date, first.precipitation, first.total_cases, first.dengue, first.zika) == (MONDAY + dt.timedelta(20), 4.5, 3, 0, 3)
    assert (first.total_cases_lag1, first.total_cases_lag2) == (0, 1)
    got = features.point_horizon_samples(spark, stations).filter("city_id = 2").orderBy("target_date").collect()
    assert len(got) == 50 and (got[0].target_date, got[0].y) == (table[8].date, table[8].total_cases)
    assert got[0].x == [[float(r[c]) for c in features.CLIMATE_FEATURES] for r in table[:8]]


def test_climate_model_is_scored_on_rows_it_has_not_seen(spark, stations):
    rows = {r.split: r for r in models.climate_model_training(spark, stations).collect()}
    assert sum(r.n for r in rows.values()) == 100 and "test" in rows and all(math.isfinite(r.mae) for r in rows.values())


def test_samples_hold_what_was_known(spark, tmp_path):
    """Made-up records with revisions, one of which moves to another week and city, against building each state anew."""
    day = lambda k, hour=12: dt.datetime(2023, 1, 2, hour) + dt.timedelta(k)
    report = lambda i, city, onset, cases, came: (i, None, city, "dengue", day(onset).date() if onset is not None else None, None, None, cases, None, came)
    rows = [report(k, "11", 7 * k, k + 1, day(7 * k + 3 * k % 40)) for k in range(45)]
    rows += [report(3, "11", 21, 50, day(60)), report(3, "11", 28, 60, day(91, 0)), report(4, "22", 28, 7, day(70)), report(5, "11", None, 9, day(100))]
    rows += [report(6, "11", 42, 1, day(75)), report(6, "11", 42, 1, day(75)), *(report(90 + k, "22", 7 * k, 2, day(7 * k)) for k in (0, 40))]
    got = {(r.city_id, r.date): (r.known, r.target) for r in features.samples_as_known(spark, write(spark, tmp_path, case_reports=rows, municipalities=CITIES)).collect()}

    def weeks(before):
        latest, total = {}, {}
        for r in sorted((r for r in rows if before is None or r[9] < before), key=lambda r: (r[9], r[7])):
            latest[r[0]] = r
        for r in latest.values():
            if r[4]:
                key = (int(r[2]) // 11, r[4] - dt.timedelta(r[4].weekday()))
                total[key] = total.get(key, 0) + r[7]
        return total

    final, expected = weeks(None), {}
    for city in (1, 2):
        own = [w for c, w in final if c == city]
        monday = min(own) + dt.timedelta(168)
        while monday + dt.timedelta(77) <= max(own):
            known = weeks(dt.datetime.combine(monday, dt.time()))
            count = lambda table, days: table.get((city, monday + dt.timedelta(days)), 0)
            expected[city, monday] = ([count(known, -7 * k) for k in range(24, 0, -1)], [count(final, 7 * k) for k in range(12)])
            monday += dt.timedelta(7)
    assert got == expected and len(got) > 10


def test_daily_weather_names_its_sources(spark, tmp_path):
    import json

    noon = dt.datetime(2024, 1, 1, 12)
    poll = lambda i, city, at, temp: (i, city, noon, json.dumps({"dt": at, "main": {"temp": temp, "humidity": 50}}))
    at = int(dt.datetime(2024, 1, 1, 9, tzinfo=dt.timezone.utc).timestamp())
    folder = write(
        spark, tmp_path, municipalities=CITIES,
        station_lines=[("METEO_MG_X1_VILA_NOVA_2024.csv", i, x) for i, x in enumerate(["Data Medicao;TEMPERATURA MEDIA, DIARIA (AUT)(°C);", "2024-01-01;20,0;"], 1)],
        csv_files=[(1, "vila_nova.csv", noon, "data,temp,chuva\n2024-01-01,9,1\n2024-01-01,,2\n"), (2, "vila_nova.csv", noon - dt.timedelta(1), "data,chuva\n2024-01-01,7\n")],
        weather_payloads=[(1, 1, noon, None, None, json.dumps({"daily": {"time": ["2024-01-01", "2024-01-02"], "relative_humidity_2m_mean": [60, None]}}))],
        weather_observations=[poll(1, "Vila Nova,BR", at, 1), poll(2, "agua boa,BR", at, 30), poll(3, "Água Boa", at, 99), poll(4, "Água Boa", at + 60, 32), poll(5, "Nowhere", at, 1)],
    )
    day = dt.date(2024, 1, 1)
    assert sorted(tuple(r) for r in daily_weather.raw_weather_load(spark, folder).collect()) == [
        (1, day, 20.0, 2.0, 60.0, "station", "csv", "archive"), (2, day, 31.0, None, 50.0, "current", None, "current"),
    ]
