"""Ingestion jobs on small made-up tables, with results worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sentinela.plans import dashboard, features, ingest, inputs
from sentinela.sources.tables import CLIMATE, RAW_CASES, SCHEMAS

MONDAY = dt.date(2024, 1, 1)
NOON = dt.datetime(2024, 2, 1, 12)


def day(n):
    return MONDAY + dt.timedelta(n)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of made-up tables: two cities, one station, a few feed weeks and archive responses."""
    archive = lambda **daily: json.dumps({"daily": daily})
    station = [
        "Data Medicao;TEMPERATURA MEDIA, DIARIA (AUT)(°C);PRECIPITACAO TOTAL, DIARIO (AUT)(mm);",
        "2024-01-01;20,0;1,5;", "2024-01-03;22,0;2,5;", "2024-01-15;30,0;;",
    ]
    rows = {
        "municipalities": [(1, "Vila Nova", "0000011", "MG", None, None), (2, "Água Boa", "0000022", "MG", None, None)],
        "data_sources": [(7, "case_feed", None)],
        "disease_feed": [
            ("0000011", "dengue", 2024, day(-1), 202401, 5, None, NOON),
            ("0000011", "dengue", 2024, day(-1), 202401, 9, None, NOON + dt.timedelta(1)),
            ("0000011", "zika", 2024, day(-1), 202401, 2, None, NOON),
            ("0000022", "dengue", 2024, day(-1), 202401, 4, None, NOON),
            ("9999999", "dengue", 2024, day(-1), 202401, 8, None, NOON),
        ],
        "station_lines": [("METEO_MG_X1_VILA_NOVA_2024.csv", i, line) for i, line in enumerate(station, 1)],
        "weather_payloads": [
            (1, 2, NOON, None, None, archive(time=["2024-01-01", "2024-01-02", "bad"], temperature_2m_mean=[20, 30, 99],
                                             precipitation_sum=[1, 2, 99], relative_humidity_2m_mean=[None, None, 99])),
            (2, 2, NOON + dt.timedelta(1), None, None, archive(time=["2024-01-02"], temperature_2m_mean=[40])),
        ],
        "weekly_weather": [(1, MONDAY, 10.0, 5.0, 60.0), (2, MONDAY, 10.0, 5.0, 61.0)],
        "weekly_cases": [(1, MONDAY, 3, None), (1, day(7), None, 4), (2, MONDAY, None, None)],
        "case_reports": [
            (1, "Vila Nova", None, "Dengue", day(2), None, None, 2, None, NOON),
            (2, None, "22", "zika", day(2), None, None, 3, None, NOON),
            (2, None, "22", "zika", day(2), None, None, 5, None, dt.datetime(2025, 6, 1)),
            (3, "Nowhere", None, "zika", day(2), None, None, 5, None, NOON),
            (4, "Vila Nova", "11.0", None, day(10), None, None, None, None, dt.datetime(2025, 6, 1)),
        ],
    }
    folder = tmp_path_factory.mktemp("tables")
    for name, content in rows.items():
        spark.createDataFrame(content, SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_station_weeks_fill_stored_weather_without_erasing_it(spark, tables):
    assert rows_of(ingest.backfill_weekly_weather(spark, tables), "city_id", "date") == [
        (1, MONDAY, 21.0, 4.0, 60.0), (1, day(14), 30.0, None, None), (2, MONDAY, 10.0, 5.0, 61.0)
    ]


def test_archive_weeks_take_the_latest_value_of_each_measure(spark, tables):
    assert rows_of(ingest.archive_weather_to_weekly(spark, tables), "city_id") == [
        (1, MONDAY, 10.0, 5.0, 60.0), (2, MONDAY, 30.0, 3.0, 61.0)
    ]


def test_feed_weeks_enter_once_and_stored_weeks_stay(spark, tables, tmp_path):
    first = ingest.feed_extract_to_raw_cases(spark, tables)
    assert [r[:8] for r in rows_of(first, "city_id")] == [(1, day(-1), 5, 2, 0, 0, 7, 7), (2, day(-1), 4, 0, 0, 0, 4, 7)]
    stored = str(tmp_path / "raw_cases")
    spark.createDataFrame([(1, day(-1), 1, 1, 1, 1, 4, 7, NOON)], RAW_CASES).write.parquet(stored)
    again = ingest.feed_extract_to_raw_cases(spark, tables, target=stored)
    assert [r[:3] for r in rows_of(again, "city_id")] == [(1, day(-1), 1), (2, day(-1), 4)]


def test_station_days_enter_once_and_stored_days_stay(spark, tables, tmp_path):
    stored = str(tmp_path / "climate")
    spark.createDataFrame([("X1", MONDAY, 9.0, *[None] * 7)], CLIMATE).write.parquet(stored)
    got = ingest.station_weather_import(spark, tables, target=stored).select("source", "date", "precipitation", "temperature_mean")
    assert rows_of(got, "date") == [("X1", MONDAY, 9.0, None), ("X1", day(2), 2.5, 22.0), ("X1", day(14), None, 30.0)]


def test_climate_weeks_are_dense(spark, tables):
    got = features.station_weekly_climate(spark, tables).select("city_id", "date", "precipitation", "temp_mean", "n_days")
    assert rows_of(got, "date") == [(1, day(6), 4.0, 21.0, 2), (1, day(13), 0.0, None, 0), (1, day(20), 0.0, 30.0, 1)]


def test_station_files_are_found(spark, tables):
    assert inputs.input_file_discovery(spark, tables).select("file_name").collect()[0][0] == "METEO_MG_X1_VILA_NOVA_2024.csv"


def test_records_are_loaded_by_code_or_name(spark, tables):
    got = ingest.load_case_reports(spark, tables).select("report_id", "city_id", "disease", "cases")
    assert rows_of(got, "report_id") == [(1, 1, "dengue", 2), (2, 2, "zika", 5), (4, 1, "other", 0)]


def test_totals_then_and_now(spark, tables):
    assert rows_of(ingest.weekly_cases_as_of(spark, tables), "city_id", "date") == [
        (1, MONDAY, 2, 2, 0), (1, day(7), 0, 0, 0), (2, MONDAY, 3, 5, 2)
    ]


def test_exported_series_are_read_back(spark, tables):
    exported = dashboard.weekly_export_rows(spark, tables).select("city_id", "date", F.coalesce("cases", F.lit(0)))
    assert rows_of(ingest.load_case_files(spark, tables), "city_id", "date") == rows_of(exported, "city_id", "date")


def test_case_files_in_several_header_styles(spark, tables, tmp_path):
    # Made-up files: a total and day-first dates; only disease counts; a total that is zero throughout; no count at all.
    files = {
        "a.csv": "Município;Semana;Casos\nVILA_NOVA;15/01/2024;3\nagua boa;22/01/2024;x\nVila Nova;02/01/2024;1\nVila Nova;never;1\n",
        "b.csv": "date,city,dengue_cases,zika_cases\n01/08/2024,Vila Nova,2,3\n2024-01-15 (Mon),Vila Nova,,1\n",
        "c.csv": '﻿city,cases,data,dengue_cases\n"Vila Nova",0,2024-02-05,6\nNowhere,0,2024-02-05,7\n',
        "d.csv": "city,date\nVila Nova,2024-01-01\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    assert rows_of(ingest.load_case_files(spark, tables, str(tmp_path)), "date", "city_id", "cases") == [
        (1, dt.date(2024, 1, 2), 1), (1, dt.date(2024, 1, 8), 5), (1, dt.date(2024, 1, 15), 1), (1, dt.date(2024, 1, 15), 3),
        (2, dt.date(2024, 1, 22), 0), (1, dt.date(2024, 2, 5), 6),
    ]
