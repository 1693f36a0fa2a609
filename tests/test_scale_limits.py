"""Results that must not depend on how long, wide or unusual the input is."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sentinela.functions.text import strip_marks
from sentinela.operators.ranking import global_row_number
from sentinela.operators.rollup import dense_weekly
from sentinela.operators.samples import multi_step
from sentinela.operators.series import fill_gaps
from sentinela.sources import stations


def test_row_numbers_are_unique_over_many_partitions(spark):
    n = 200_000
    df = spark.range(n).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), F.lit(200)).alias("wide"))
    ranked = global_row_number(df, ["key"]).repartition(7)
    low, high, distinct = ranked.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert (low, high, distinct) == (1, n, n)
    rows = ranked.where("position % 1000 = 1").orderBy("position").collect()
    assert [r.key for r in rows] == sorted(r.key for r in rows)


def test_accents_are_removed_in_all_of_unicode(spark):
    df = spark.createDataFrame([("Ångström ắn",)], "name string")
    assert df.select(strip_marks("name")).first()[0] == "Angstrom an"


def test_station_header_with_forty_fields(spark):
    header = ["Data Medicao", *(f"EXTRA {i}" for i in range(36)), '"TEMPERATURA MEDIA, DIARIA (AUT)(°C)"', "PRECIPITACAO TOTAL", "Z"]
    day = ["2024-01-02", *("9" for _ in range(36)), "21,5", "3,0", ""]
    lines = [(n, ";".join(x)) for n, x in enumerate((header, day), 1)]
    df = spark.createDataFrame([("METEO_MG_X1_NOVA_GUAXA_2024.csv", n, t) for n, t in lines], "file_name string, line_no long, line string")
    row = stations.daily_readings(df).first()
    assert (row.date, row.temp_mean, row.precipitation, row.wind_speed) == (dt.date(2024, 1, 2), 21.5, 3.0, None)


def test_fields_keep_separators_inside_quotes(spark):
    df = spark.createDataFrame([('a,"b,c",,"d ""e"""', ","), ("a;b;;", ";")], "line string, sep string")
    got = [r[0] for r in df.select(stations.split_fields(F.col("line"), F.col("sep"))).collect()]
    assert got == [["a", "b,c", "", 'd "e"'], ["a", "b", "", ""]]


def test_gaps_take_the_nearest_earlier_then_later_value(spark):
    values = [None, None, 3.0, None, 5.0, None]
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(7 * i), v) for i, v in enumerate(values)]
    random.Random(1).shuffle(rows)
    df = fill_gaps(spark.createDataFrame(rows, "c int, date date, v double"), ["c"], ["v"])
    assert [r.v for r in df.orderBy("date").collect()] == [3.0, 3.0, 3.0, 3.0, 5.0, 5.0]


def test_dense_weeks_keep_nulls_of_known_weeks(spark):
    week = lambda i: dt.date(2024, 1, 7) + dt.timedelta(7 * i)
    df = spark.createDataFrame([(1, week(0), None, 2.0), (1, week(3), 4, None), (2, week(1), 1, 1.0)], "c int, date date, n long, v double")
    got = dense_weekly(df, ["c"], zero_fill=["n"]).orderBy("c", "date").collect()
    assert [tuple(r) for r in got] == [
        (1, week(0), 0, 2.0), (1, week(1), 0, None), (1, week(2), 0, None), (1, week(3), 4, None), (2, week(1), 1, 1.0)
    ]


def test_last_target_date_of_samples_on_sparse_weeks(spark):
    dates = [dt.date(2024, 1, 1) + dt.timedelta(7 * i) for i in (0, 1, 4, 9)]
    df = spark.createDataFrame([(1, d, float(i)) for i, d in enumerate(dates)], "c int, date date, v double")
    rows = multi_step(df, ["c"], ["v"], "v", 1, 2, last_date="last").orderBy("start_date").collect()
    assert [(r.start_date, r.last, r.y) for r in rows] == [(dates[1], dates[2], [1.0, 2.0]), (dates[2], dates[3], [2.0, 3.0])]
