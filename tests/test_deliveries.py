"""Delivered CSV files: header styles, odd lines, and the order in which files take effect.

Plain versions in Python read the same files; the small ones here are made up for the tests.
"""

import csv
import datetime as dt
import io
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentinela.operators.merge import coalesce_upsert, overwrite_upsert
from sentinela.plans import deliveries
from sentinela.sources import delivered
from sentinela.sources.tables import SCHEMAS, read_table

NOON = dt.datetime(2024, 6, 1, 12)
FILES = [
    "Municipio;Data;Casos\nVila Nova;2024-01-01;3,9\n\nvila_nova;2024-01-03;x\nÁgua  Boa;2024-01-02;4\nVila Nova;;5\nNowhere;2024-01-01;5\n",
    "﻿NOTIFICAÇÕES, Município ,SEMANA,cases\r\n5,\"Vila Nova\",15/01/2024,1\r\n6,Agua Boa,22/01/2024,1\r\n7,Vila Nova,02/01/2024,1\r\n",
    "city,date,total_cases,dengue_cases,zika_cases\nVila Nova,01/08/2024,0,2,3.5\nVila Nova,01/08/2024,0,,1\nVila Nova,2024-02-30,0,1,1\n",
    "city,date,dengue_cases\nVila Nova,2024-01-02,8\n", "date,cases\n2024-01-01,5\n", "city,date\nVila Nova,2024-01-01\n", "", "  \n", "cidade;semana;casos",
    "Data da Leitura;Ponto de Orvalho (°C);Temperatura Máxima (°C);Temperatura Média (°C);Precipitação (mm);Umidade (%)\n"
    "2024-01-01;1,0;30,0;20,5;1,0;70\n2024-01-02;1;31;21,5;NA;\n2024-01-09;;;-;;\n",
    "data,Cidade,tmed,CHUVA\n2024-01-01,,1.5,2\n2024-01-02,,,3\n", "data,Cidade,tmed,ur\n2024-01-01,,1.5,2\n2024-01-02,Vila Nova,7,3\n",
]
NAMES = {9: "agua_boa.csv", 10: "Vila-Nova.csv", 11: "agua_boa.csv"}


def plain(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).lower().strip()


def plain_rows(text, kind):
    """Lines of a file as dictionaries with line_no, or the reason why it cannot be read."""
    lines = [x.removesuffix("\r") for x in text.removeprefix("﻿").split("\n")]
    separator = ";" if lines[0].count(";") > lines[0].count(",") else ","
    read = lambda line: next(csv.reader(io.StringIO(line), delimiter=separator))
    header = [plain(x) for x in read(lines[0])] if lines[0] else []
    at = lambda test: next((i for i, n in enumerate(header) if test(n)), None)
    first = lambda *tests: next((i for i in map(at, tests) if i is not None), None)
    has = lambda *parts: lambda n: any(p in n for p in parts)
    if kind == "cases":
        place = {
            "city": at(lambda n: n in ("municipio", "municipality", "cidade", "city")), "date": at(lambda n: n in ("date", "data", "semana")),
            "cases": at(lambda n: n in ("casos", "total_cases", "cases", "notificacoes")), **{d: at(lambda n, d=d: n == d) for d in delivered.DISEASES},
        }
        usable = None not in (place["city"], place["date"]) and any(place[c] is not None for c in ("cases", *delivered.DISEASES))
    else:
        air = lambda n: has("temp", "tmed")(n) and "orvalho" not in n
        place = {
            "city": at(lambda n: n in ("municipio", "cidade", "city")), "date": first(lambda n: n in ("date", "data"), has("date", "data")),
            "temp": first(lambda n: n in ("temp", "temperatura", "tmed"), lambda n: air(n) and "media" in n, air),
            "prec": first(lambda n: n in ("prec", "chuva", "prcp"), has("precipitacao", "chuva", "prcp", "(mm)")),
            "umid": first(lambda n: n in ("umid", "umidade", "ur"), has("umid", "%)")),
        }
        usable = place["date"] is not None and any(place[m] is not None for m in delivered.MEASURES)
    if not usable:
        return None
    rows = []
    for no, line in enumerate(lines[1:], 2):
        if line.strip():
            fields = read(line)
            rows.append({"no": no, **{c: fields[i].strip() if i is not None and i < len(fields) else None for c, i in place.items()}})

    def day(text, slashed):
        for pattern, style in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d\d/\d\d/\d{4}", slashed)):
            if re.fullmatch(pattern, text or ""):
                try:
                    return dt.datetime.strptime(text, style).date()
                except ValueError:
                    return None

    def number(text):
        text = (text or "").replace(",", "." if separator == ";" else ",")
        return float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text) else None

    failed = sum(day(r["date"], "%m/%d/%Y") is None for r in rows)
    for r in rows:
        r["date"] = day(r["date"], "%d/%m/%Y" if 2 * failed > len(rows) else "%m/%d/%Y")
        for c in place:
            if c not in ("city", "date"):
                r[c] = number(r[c])
    if kind == "cases":
        with_diseases = any(place[d] is not None for d in delivered.DISEASES) and not sum(r["cases"] or 0 for r in rows)
        for r in rows:
            r["cases"] = int(sum(r[d] or 0 for d in delivered.DISEASES) if with_diseases else r["cases"] or 0)
    return rows


def city_ids(municipalities, key):
    names = Counter(key(r.name) for r in municipalities)
    return {key(r.name): r.city_id for r in municipalities if names[key(r.name)] == 1}


def expected(files, municipalities, kind):
    name_key = lambda t: " ".join(plain(t.replace("_", " ")).split())
    file_key = lambda t: " ".join(re.sub("[^a-z0-9]+", " ", re.sub("['’]", "", plain(t.replace("’", "'")))).split())
    key = name_key if kind == "cases" else file_key
    ids, out = city_ids(municipalities, key), []
    for f in files:
        rows = plain_rows(f.content, kind) or []
        of_file = kind == "weather" and not any(r["city"] for r in rows)
        for r in rows:
            city = ids.get(key(re.sub(r"\.[^.]*$", "", f.file_name) if of_file else r["city"] or ""))
            if city is not None and r["date"]:
                out.append((f.file_id, r["no"], city, r["date"], *([r["cases"]] if kind == "cases" else [r[m] for m in delivered.MEASURES])))
    return sorted(out, key=lambda r: r[:2])


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """A folder with the files above, the later ones uploaded first, two of them at one time."""
    folder = tmp_path_factory.mktemp("deliveries")
    monday = dt.date(2024, 1, 1)
    rows = {
        "csv_files": [(i, NAMES.get(i, f"casos_{i}.csv"), NOON - dt.timedelta(max(i, 1)), t) for i, t in enumerate(FILES)],
        "municipalities": [(1, "Vila Nova", "0000011", "MG", None, None), (2, "Água Boa", "0000022", "MG", None, None),
                           (3, "Nowhere", "3", "MG", None, None), (4, "Nowhere", "4", "MG", None, None)],
        "weekly_cases": [(1, monday, 90, None), (2, monday - dt.timedelta(7), None, 3)],
        "weekly_weather": [(1, monday, 9.0, 9.0, 9.0), (2, monday, None, 9.0, 9.0), (2, monday - dt.timedelta(7), None, 1.0, None)],
    }
    for name, content in rows.items():
        spark.createDataFrame(content, SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("kind,job", [("cases", deliveries.load_csv_cases), ("weather", deliveries.load_csv_weather)])
@pytest.mark.parametrize("which", ["made_up", "sf_small", "odd_dir"])
def test_lines_of_delivered_files(spark, request, which, kind, job):
    data_dir = request.getfixturevalue(which)
    tables = [read_table(spark, data_dir, t).collect() for t in ("csv_files", "municipalities")]
    got = [tuple(r) for r in job(spark, data_dir).orderBy("file_id", "line_no").collect()]
    assert got == expected(*tables, kind)
    assert got


def test_reasons_of_rejected_files(spark, made_up):
    files = read_table(spark, made_up, "csv_files")
    reasons = {r.file_id: r.reason for r in delivered.case_layouts(files).collect()}
    assert [reasons[i] for i in range(12)] == [None] * 4 + ["no_city", "no_count", "empty", "empty", None, "no_city", "no_count", "no_count"]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merged_cases_by_hand(spark, made_up):
    """File 2 came last of those with the week of January 8, file 0 of those with that of January 1 for Água Boa."""
    got = {(r.city_id, r.date.isoformat()): (r.cases, r.total_cases) for r in deliveries.csv_cases_backfill(spark, made_up).collect()}
    assert got == {
        (1, "2024-01-01"): (7, 7), (1, "2024-01-08"): (6, 6), (1, "2024-01-15"): (5, 5), (2, "2024-01-22"): (6, 6),
        (2, "2024-01-01"): (4, 4), (2, "2023-12-25"): (None, 3),
    }


@pytest.mark.parametrize("kind", ["cases", "weather"])
@pytest.mark.parametrize("which", ["made_up"])
def test_files_together_or_one_by_one_or_twice(spark, request, which, kind):
    data_dir = request.getfixturevalue(which)
    files, munis = (read_table(spark, data_dir, t) for t in ("csv_files", "municipalities"))
    if kind == "cases":
        job, place, weeks, upsert, values = deliveries.csv_cases_backfill, deliveries.placed_cases, deliveries.delivered_case_weeks, overwrite_upsert, ["cases", "total_cases"]
    else:
        job, place, weeks, upsert, values = deliveries.csv_weather_backfill, deliveries.placed_weather, deliveries.delivered_weather_weeks, coalesce_upsert, delivered.MEASURES
    together = rows_of(job(spark, data_dir))
    table = read_table(spark, data_dir, f"weekly_{kind}").collect()
    for f in files.orderBy("uploaded_at", "file_id").collect() + files.orderBy("uploaded_at", "file_id").collect()[-1:]:
        one = files.filter(F.col("file_id") == f.file_id)
        stored = spark.createDataFrame(table, SCHEMAS[f"weekly_{kind}"])
        table = upsert(stored, weeks(one, place(one, munis)), deliveries.KEY, values).collect()
    assert sorted(map(tuple, table), key=str) == together
