"""Station files, payloads and names checked against plain-Python versions."""

import csv
import datetime as dt
import io
import json
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from sentinela.plans import inputs, ingest
from sentinela.sources import stations

NEEDLES = stations.HEADER_NEEDLES


def py_profile(lines):
    """file -> (header_line_no, header, sep) from (file, line_no, line) rows."""
    files = defaultdict(list)
    for f, n, l in set(lines):
        files[f].append((n, l))
    out = {}
    for f, rows in files.items():
        rows.sort()
        hdr = next(((n, l) for n, l in rows if l.replace('"', "").startswith("Data Medicao")), None)
        if hdr is None:
            out[f] = (None, None, None, rows)
            continue
        outside = re.sub(r'"[^"]*"', "", hdr[1])
        sep = ";" if outside.count(";") > outside.count(",") else ","
        out[f] = (hdr[0], hdr[1], sep, rows)
    return out


def py_fields(line, sep):
    return next(csv.reader(io.StringIO(line), delimiter=sep))


def py_measure(name):
    u = name.upper()
    for m, needle in NEEDLES:
        if needle in u:
            return m
    return None


def py_day(t):
    t = t.strip()
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
            return dt.date.fromisoformat(t)
        if re.fullmatch(r"\d{2}/\d{2}/\d{4}", t):
            d, m, y = t.split("/")
            return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None
    return None


def py_number(t, comma):
    if t is None:
        return None
    t = t.strip()
    if comma:
        t = t.replace(",", ".")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    return float(t)


def py_readings(lines):
    best = {}
    for f, (hno, hdr, sep, rows) in py_profile(lines).items():
        if hdr is None:
            continue
        pos = {}
        for i, raw in enumerate(py_fields(hdr, sep)):
            name = raw.strip().replace('"', "").replace("Â°C", "°C").strip()
            m = py_measure(name) if name else None
            if m and m not in pos:
                pos[m] = i
        if not set(pos) - {"date"}:
            continue
        parts = f.split("_")
        for n, l in rows:
            if n <= hno or not l.strip():
                continue
            fields = py_fields(l, sep)
            day = py_day(fields[0]) if fields else None
            if day is None:
                continue
            vals = tuple(
                py_number(fields[pos[m]] if m in pos and pos[m] < len(fields) else None, sep == ";")
                for m in stations.MEASURES
            )
            key = (parts[2], day)
            row = (parts[2], " ".join(parts[3:-1]), day, *vals, f)
            if key not in best or f < best[key][-1]:
                best[key] = row
    return sorted(best.values(), key=str)


def table_lines(spark, data_dir):
    return [tuple(r) for r in spark.read.parquet(os.path.join(data_dir, "station_lines.parquet")).collect()]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_station_readings_match_python(spark, which, request):
    d = request.getfixturevalue(which)
    expected = py_readings(table_lines(spark, d))
    got = sorted((tuple(r) for r in inputs.load_station_weather(spark, d).collect()), key=str)
    assert got == expected


# Made-up station files for the test: a ';' file with a preamble, a trailing ';',
# a mis-encoded degree sign and a footer; a ',' file with quoted headers and
# day-first dates; a file without a header; a file whose header has no measure.
MADE_UP = {
    "METEO_MG_X1_VILA_NOVA_2024.csv": [
        "Nome: VILA NOVA", "Codigo Estacao: X1", "", "Data Medicao;TEMPERATURA MEDIA, DIARIA (AUT)(Â°C);"
        "PRECIPITACAO TOTAL, DIARIO (AUT)(mm);TEMPERATURA DO PONTO DE ORVALHO MEDIA DIARIA (AUT)(°C);",
        "2024-01-01;21,5;0,0;15,1;", "2024-01-02;NA;3,2;-;", "2024-13-01;1;1;1;", "", "# exportacao automatica",
    ],
    "METEO_MG_X2_OLHOS_DAGUA_2024.csv": [
        'Data Medicao,"UMIDADE RELATIVA DO AR, MEDIA DIARIA (AUT)(%)","VENTO, VELOCIDADE MEDIA DIARIA (AUT)(m/s)"',
        "31/01/2024,80.5,2.0", "01/02/2024,null,null", "Fim dos dados",
    ],
    "METEO_MG_X3_SEM_CABECALHO_2024.csv": ["2024-01-01;1;2", "2024-01-02;1;2"],
    "METEO_MG_X4_SO_DATA_2024.csv": ["Data Medicao;", "2024-01-01;"],
}


@pytest.fixture(scope="module")
def made_up_lines(spark):
    rows = [(f, i + 1, l) for f, ls in MADE_UP.items() for i, l in enumerate(ls)]
    rows.append(rows[4])  # a copied line
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_made_up_station_files(spark, made_up_lines):
    r = {(x.station, x.date): x for x in stations.daily_readings(made_up_lines).collect()}
    assert set(r) == {("X1", dt.date(2024, 1, 1)), ("X1", dt.date(2024, 1, 2)),
                      ("X2", dt.date(2024, 1, 31)), ("X2", dt.date(2024, 2, 1))}
    a = r[("X1", dt.date(2024, 1, 1))]
    assert (a.temp_mean, a.precipitation, a.dew_point, a.humidity_mean) == (21.5, 0.0, 15.1, None)
    assert r[("X1", dt.date(2024, 1, 2))].temp_mean is None
    assert (r[("X2", dt.date(2024, 1, 31))].humidity_mean, r[("X2", dt.date(2024, 1, 31))].wind_speed) == (80.5, 2.0)
    assert r[("X2", dt.date(2024, 1, 31))].city == "OLHOS DAGUA"

    dia = {x.file_name: x for x in stations.dialects(made_up_lines).collect()}
    x1 = dia["METEO_MG_X1_VILA_NOVA_2024.csv"]
    assert (x1.header_line_no, x1.separator, x1.decimal_comma, x1.preamble_lines, x1.data_lines, x1.date_style) == (
        4, ";", True, 3, 2, "iso")
    x2 = dia["METEO_MG_X2_OLHOS_DAGUA_2024.csv"]
    assert (x2.separator, x2.decimal_comma, x2.data_lines, x2.date_style) == (",", False, 2, "day_first")
    x3 = dia["METEO_MG_X3_SEM_CABECALHO_2024.csv"]
    assert (x3.header_line_no, x3.separator, x3.data_lines, x3.date_style) == (None, None, 0, None)

    rej = {(x.file_name, x.line_no, x.reason) for x in stations.rejects(made_up_lines).collect()}
    assert rej == {
        ("METEO_MG_X1_VILA_NOVA_2024.csv", 7, "bad_date"),
        ("METEO_MG_X1_VILA_NOVA_2024.csv", 9, "bad_date"),
        ("METEO_MG_X2_OLHOS_DAGUA_2024.csv", 4, "bad_date"),
        ("METEO_MG_X3_SEM_CABECALHO_2024.csv", None, "no_header"),
        ("METEO_MG_X4_SO_DATA_2024.csv", None, "no_measure"),
    }
    hm = {(x.file_name, x.measure): x.header for x in stations.header_mapping(
        stations.file_profiles(made_up_lines)).collect()}
    assert hm[("METEO_MG_X1_VILA_NOVA_2024.csv", "temp_mean")] == "TEMPERATURA MEDIA, DIARIA (AUT)(°C)"
    assert ("METEO_MG_X1_VILA_NOVA_2024.csv", "temp_max") not in hm


def py_display(t):
    t = unicodedata.normalize("NFC", t).replace("_", " ")
    t = re.sub(r"\s+", " ", t).strip()
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), t)


def py_canon(t):
    t = "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"\s+", " ", t.replace("_", " ")).strip().lower()


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_display_names_match_python(spark, which, request):
    d = request.getfixturevalue(which)
    names = [r[0] for r in spark.read.parquet(os.path.join(d, "case_reports.parquet")).select("municipality").collect()]
    counts = Counter(n for n in names if n is not None)
    expected = sorted((n, py_display(n), c) for n, c in counts.items())
    got = sorted(tuple(r) for r in inputs.display_city_names(spark, d).collect())
    assert got == expected


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_dimension_get_or_create_matches_python(spark, which, request):
    d = request.getfixturevalue(which)
    munis = spark.read.parquet(os.path.join(d, "municipalities.parquet")).collect()
    names = [r[0] for r in spark.read.parquet(os.path.join(d, "case_reports.parquet")).select("municipality").collect()]
    known = {py_canon(m.name) for m in munis}
    by_key = defaultdict(Counter)
    for n in names:
        if n is not None and py_canon(n) not in known:
            by_key[py_canon(n)][n] += 1
    top = max(m.city_id for m in munis)
    expected = {(m.city_id, m.name, False) for m in munis}
    for i, k in enumerate(sorted(by_key), start=1):
        text = sorted(by_key[k].items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        expected.add((top + i, py_display(text), True))
    got = {tuple(r) for r in ingest.dimension_get_or_create(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_catalog_selection_matches_python(spark, which, request):
    d = request.getfixturevalue(which)
    word = re.compile(r"(?<![^\W\d_])(semana|municipio|município|se|serie|série)(?![^\W\d_])", re.I)
    kept = defaultdict(list)
    for r in spark.read.parquet(os.path.join(d, "catalog_responses.parquet")).collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(body, dict) or body.get("success") is not True:
            continue
        for pkg in (body.get("result") or {}).get("results") or []:
            for res in pkg.get("resources") or []:
                fmt, name, url = res.get("format"), res.get("name"), (res.get("url") or "").strip()
                if fmt and fmt.strip().lower() in ("csv", "text/csv") and url and name and word.search(name):
                    kept[url].append((r.response_id, name, fmt))
    expected = sorted((u, min(x[1] for x in v), min(x[2] for x in v), len({x[0] for x in v})) for u, v in kept.items())
    got = sorted(tuple(r) for r in inputs.catalog_resource_selection(spark, d).collect())
    assert got == expected


def test_city_from_file_name(spark, sf_small):
    rows = {r.file_name: r for r in inputs.city_from_file_name(spark, sf_small).collect()}
    munis = spark.read.parquet(os.path.join(sf_small, "municipalities.parquet")).collect()
    def key(s):
        return re.sub(r"[^a-z0-9]+", " ", py_canon(s).replace("'", "")).strip()

    for f, r in rows.items():
        parts = f.split("_")[3:-1]
        assert r.city == " ".join(p[:1].upper() + p[1:].lower() for p in parts)
        matches = [m.city_id for m in munis if key(m.name) == key(r.city)]
        assert r.city_id == (matches[0] if len(matches) == 1 else None)


def test_read_lines_from_files_in_mixed_encodings(spark, tmp_path, made_up_lines):
    from sentinela.sources.files import read_lines

    # Made-up export files: one in Latin-1, one in UTF-8 with CRLF endings and a
    # name with a space and parentheses.
    (tmp_path / "METEO_MG_X1_VILA_NOVA_2024.csv").write_bytes(
        "\n".join(MADE_UP["METEO_MG_X1_VILA_NOVA_2024.csv"]).encode("latin-1", "replace") + b"\n"
    )
    (tmp_path / "METEO_MG_X2_OLHOS_DAGUA_2024 (1).csv").write_bytes(
        "\r\n".join(MADE_UP["METEO_MG_X2_OLHOS_DAGUA_2024.csv"]).encode("utf-8")
    )
    got = {(r.file_name, r.line_no): r.line for r in read_lines(spark, str(tmp_path)).collect()}
    x1 = MADE_UP["METEO_MG_X1_VILA_NOVA_2024.csv"]
    x2 = MADE_UP["METEO_MG_X2_OLHOS_DAGUA_2024.csv"]
    assert len(got) == len(x1) + len(x2)
    assert [got[("METEO_MG_X1_VILA_NOVA_2024.csv", i + 1)] for i in range(len(x1))] == x1
    assert [got[("METEO_MG_X2_OLHOS_DAGUA_2024 (1).csv", i + 1)] for i in range(len(x2))] == x2
    days = stations.daily_readings(read_lines(spark, str(tmp_path))).count()
    assert days == 4


def test_odd_payloads_and_short_file_names(spark):
    from sentinela.sources import payloads

    # Made-up polls: a three-hour rain key only, and an error body.
    polls = spark.createDataFrame(
        [(1, "X", None, '{"dt": 1, "main": {"temp": 20, "humidity": 70}, "rain": {"3h": 2.5}}'),
         (2, "X", None, '{"cod": 404}')],
        "poll_id long, city string, polled_at timestamp, payload string",
    )
    rows = payloads.decode_observations(polls).collect()
    assert [(r.poll_id, r.temp, r.humidity, r.rain_1h) for r in rows] == [(1, 20.0, 70.0, 0.0)]
    lines = spark.createDataFrame(
        [("short.csv", 1, "Data Medicao;TEMPERATURA MEDIA"), ("short.csv", 2, "2024-01-01;20,5")],
        "file_name string, line_no long, line string",
    )
    r = stations.daily_readings(lines).first()
    assert (r.station, r.date, r.temp_mean) == (None, dt.date(2024, 1, 1), 20.5)


def test_archive_payload_without_humidity_keeps_rows(spark):
    from sentinela.sources import payloads

    # Made-up archive responses: one lacks the humidity array, one is an error body.
    body = '{"daily": {"time": ["2024-01-01", "2024-01-02"], "temperature_2m_mean": [20.0, null], "precipitation_sum": [1.0, 2.0]}}'
    df = spark.createDataFrame(
        [(1, 10, body), (2, 10, '{"error": true, "reason": "quota"}')], "request_id long, city_id long, payload string"
    )
    rows = sorted(tuple(r) for r in payloads.decode_weather_archive(df).collect())
    assert rows == [(1, 10, dt.date(2024, 1, 1), 20.0, 1.0, None), (1, 10, dt.date(2024, 1, 2), None, 2.0, None)]
