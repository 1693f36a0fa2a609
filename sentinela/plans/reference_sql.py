"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes one job's result over the input tables registered as
views under their own names.  The tests run both sides on the same tables and
compare the rows; the SQL is a statement of the result, not how Spark runs it.
"""

from __future__ import annotations

# Any white-space run, no-break spaces included (RE2 syntax).
_WS = r"[\s\p{Z}\x{85}]+"


def _canon(x: str) -> str:
    """Matching key: accents removed, '_' as space, white space collapsed, trimmed, lower."""
    return f"lower(trim(regexp_replace(replace(strip_accents({x}), '_', ' '), '{_WS}', ' ', 'g')))"


def _trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}|{_WS}$', '', 'g')"


def _pad7(x: str) -> str:
    return f"(CASE WHEN length({x}) < 7 THEN lpad({x}, 7, '0') ELSE {x} END)"


_VALUE = "coalesce(cases, total_cases)"
_VERSION_ORDER = (
    "ingested_at DESC, coalesce(cases, 0) DESC, disease ASC NULLS LAST, onset_date ASC NULLS LAST, "
    "municipality ASC NULLS LAST, ibge_code ASC NULLS LAST, epi_year ASC NULLS LAST, epi_week ASC NULLS LAST, "
    "source_id ASC NULLS LAST, cases ASC NULLS LAST"
)
_MONDAY = "CAST(date_trunc('week', {d}) AS DATE)"

def _clean_records(sfx: str = "", where: str = "") -> str:
    """CTEs for clean case records (latest version per record, city by code, then
    by unique name key); ``sfx`` suffixes the CTE names, ``where`` filters the input."""
    return f"""
lv{sfx} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id
        ORDER BY {_VERSION_ORDER}) AS rn
    FROM case_reports {where}) WHERE rn = 1),
bycode{sfx} AS (SELECT ibge_code AS code, min(city_id) AS city_id FROM municipalities GROUP BY 1),
byname{sfx} AS (SELECT {_canon('name')} AS k, min(city_id) AS city_id FROM municipalities GROUP BY 1
  HAVING count(*) = 1),
res{sfx} AS (
  SELECT lv.*, coalesce(bc.city_id, bn.city_id) AS rcity,
    CASE WHEN lv.onset_date IS NULL THEN 'no_onset'
         WHEN lv.onset_date < DATE '2019-12-29' OR lv.onset_date > DATE '2025-08-02' THEN 'onset_out_of_range'
         WHEN coalesce(bc.city_id, bn.city_id) IS NULL THEN 'unresolved_city' END AS reason
  FROM lv{sfx} lv
  LEFT JOIN bycode{sfx} bc ON bc.code = {_pad7(f"regexp_replace({_trim_ws('lv.ibge_code')}, '[.]0$', '')")}
  LEFT JOIN byname{sfx} bn ON bn.k = {_canon('lv.municipality')}),
clean{sfx} AS (
  SELECT report_id, rcity AS city_id,
    CASE lower(replace({_trim_ws('disease')}, '_', ' '))
      WHEN 'dengue' THEN 'dengue' WHEN 'chikungunya' THEN 'chikungunya' WHEN 'chik' THEN 'chikungunya'
      WHEN 'zika' THEN 'zika' WHEN 'febre amarela' THEN 'yellow_fever' ELSE 'other' END AS disease,
    onset_date, coalesce(cases, 0) AS cases, ingested_at
  FROM res{sfx} WHERE reason IS NULL)
"""


_CLEAN_RECORDS = _clean_records()

LOAD_CASE_REPORTS_SQL = f"WITH {_CLEAN_RECORDS} SELECT * FROM clean"

CASE_RECORD_REJECTS_SQL = f"""WITH {_CLEAN_RECORDS}
SELECT report_id, reason, municipality, ibge_code FROM res WHERE reason IS NOT NULL"""

WEEKLY_DISEASE_BREAKDOWN_SQL = f"""WITH {_CLEAN_RECORDS}
SELECT city_id, {_MONDAY.format(d='onset_date')} AS date,
  CAST(sum(CASE WHEN disease = 'dengue' THEN cases ELSE 0 END) AS BIGINT) AS dengue,
  CAST(sum(CASE WHEN disease = 'chikungunya' THEN cases ELSE 0 END) AS BIGINT) AS chikungunya,
  CAST(sum(CASE WHEN disease = 'zika' THEN cases ELSE 0 END) AS BIGINT) AS zika,
  CAST(sum(CASE WHEN disease = 'yellow_fever' THEN cases ELSE 0 END) AS BIGINT) AS yellow_fever,
  CAST(sum(CASE WHEN disease = 'other' THEN cases ELSE 0 END) AS BIGINT) AS other,
  CAST(sum(cases) AS BIGINT) AS total
FROM clean GROUP BY 1, 2"""

BACKFILL_WEEKLY_CASES_SQL = f"""WITH {_CLEAN_RECORDS},
batch AS (SELECT city_id, {_MONDAY.format(d='onset_date')} AS date, CAST(sum(cases) AS BIGINT) AS cases
          FROM clean GROUP BY 1, 2)
SELECT coalesce(b.city_id, s.city_id) AS city_id, coalesce(b.date, s.date) AS date,
  CASE WHEN b.city_id IS NOT NULL THEN b.cases ELSE s.cases END AS cases,
  CASE WHEN b.city_id IS NOT NULL THEN b.cases ELSE s.total_cases END AS total_cases
FROM weekly_cases s FULL OUTER JOIN batch b ON s.city_id = b.city_id AND s.date = b.date"""

REBUILD_WEEKLY_CASES_SQL = f"""WITH {_CLEAN_RECORDS},
wk AS (SELECT city_id, CAST({_MONDAY.format(d='onset_date')} + 6 AS DATE) AS date, sum(cases) AS total
       FROM clean GROUP BY 1, 2),
bounds AS (SELECT city_id, min(date) AS lo, max(date) AS hi FROM wk GROUP BY 1),
grid AS (SELECT city_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS date FROM bounds)
SELECT g.city_id, g.date, CAST(coalesce(w.total, 0) AS BIGINT) AS total_cases
FROM grid g LEFT JOIN wk w USING (city_id, date)"""

WEEKLY_CASES_AS_OF_SQL = f"""WITH {_CLEAN_RECORDS},
{_clean_records("_past", "WHERE ingested_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00'")},
final AS (SELECT city_id, {_MONDAY.format(d='onset_date')} AS date, sum(cases) AS v FROM clean GROUP BY 1, 2),
past AS (SELECT city_id, {_MONDAY.format(d='onset_date')} AS date, sum(cases) AS v FROM clean_past GROUP BY 1, 2)
SELECT coalesce(f.city_id, p.city_id) AS city_id, coalesce(f.date, p.date) AS date,
  CAST(coalesce(p.v, 0) AS BIGINT) AS cases_as_of, CAST(coalesce(f.v, 0) AS BIGINT) AS cases_final,
  CAST(coalesce(f.v, 0) - coalesce(p.v, 0) AS BIGINT) AS delta
FROM final f FULL OUTER JOIN past p ON f.city_id = p.city_id AND f.date = p.date
WHERE coalesce(f.date, p.date) <= DATE '2025-03-01'"""

CODED_EXTRACT_WEEKLY_UPSERT_SQL = f"""WITH
lv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id
        ORDER BY {_VERSION_ORDER}) AS rn
    FROM case_reports) WHERE rn = 1),
bycode AS (SELECT ibge_code AS code, min(city_id) AS city_id FROM municipalities GROUP BY 1),
batch AS (
  SELECT bc.city_id, {_MONDAY.format(d='lv.onset_date')} AS date, CAST(sum(coalesce(lv.cases, 0)) AS BIGINT) AS cases
  FROM lv JOIN bycode bc ON bc.code = {_pad7(_trim_ws('lv.ibge_code'))}
  WHERE lv.onset_date IS NOT NULL GROUP BY 1, 2
  HAVING {_MONDAY.format(d='lv.onset_date')} >= DATE '2020-08-05')
SELECT coalesce(b.city_id, s.city_id) AS city_id, coalesce(b.date, s.date) AS date,
  CASE WHEN b.city_id IS NOT NULL THEN b.cases ELSE s.cases END AS cases,
  CASE WHEN b.city_id IS NOT NULL THEN b.cases ELSE s.total_cases END AS total_cases
FROM weekly_cases s FULL OUTER JOIN batch b ON s.city_id = b.city_id AND s.date = b.date"""

FEED_WEEKLY_TOTALS_UPSERT_SQL = """WITH
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY geocode, disease, se
        ORDER BY fetched_at DESC, coalesce(casos, 0) DESC, year ASC NULLS LAST, data_ini_se ASC NULLS LAST,
                 casos_est ASC NULLS LAST) AS rn
    FROM disease_feed) WHERE rn = 1),
dated AS (
  SELECT *, se // 100 AS y, se % 100 AS w,
    CAST(date_trunc('week', make_date(se // 100, 1, 4)) AS DATE) + 7 * (se % 100 - 1) AS monday,
    CAST(strftime(make_date(se // 100, 12, 28), '%V') AS INTEGER) AS nweeks
  FROM latest),
bycode AS (SELECT ibge_code AS code, min(city_id) AS city_id FROM municipalities GROUP BY 1),
batch AS (
  SELECT bc.city_id, d.monday AS date, CAST(sum(coalesce(d.casos, 0)) AS BIGINT) AS cases
  FROM dated d JOIN bycode bc ON bc.code = d.geocode
  WHERE d.w BETWEEN 1 AND d.nweeks AND d.monday >= DATE '2020-08-05'
  GROUP BY 1, 2)
SELECT coalesce(b.city_id, s.city_id) AS city_id, coalesce(b.date, s.date) AS date,
  CASE WHEN b.city_id IS NOT NULL THEN b.cases ELSE s.cases END AS cases,
  CASE WHEN b.city_id IS NOT NULL THEN b.cases ELSE s.total_cases END AS total_cases
FROM weekly_cases s FULL OUTER JOIN batch b ON s.city_id = b.city_id AND s.date = b.date"""

_FEED_LATEST = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY geocode, disease, data_ini_se
        ORDER BY fetched_at DESC, coalesce(casos, 0) DESC, se ASC NULLS LAST, year ASC NULLS LAST,
                 casos_est ASC NULLS LAST) AS rn
    FROM disease_feed) WHERE rn = 1),
pv AS (
  SELECT geocode, data_ini_se, min(se) AS se,
    CAST(coalesce(sum(CASE WHEN disease = 'dengue' THEN coalesce(casos, 0) END), 0) AS BIGINT) AS dengue,
    CAST(coalesce(sum(CASE WHEN disease = 'chikungunya' THEN coalesce(casos, 0) END), 0) AS BIGINT) AS chikungunya,
    CAST(coalesce(sum(CASE WHEN disease = 'zika' THEN coalesce(casos, 0) END), 0) AS BIGINT) AS zika
  FROM latest GROUP BY 1, 2)"""

FEED_DISEASE_PIVOT_SQL = f"""WITH {_FEED_LATEST}
SELECT geocode, data_ini_se, se, dengue, chikungunya, zika, dengue + chikungunya + zika AS total FROM pv"""

EXTRACT_SUMMARY_SQL = f"""WITH {_FEED_LATEST}
SELECT count(*) AS n_records, min(data_ini_se) AS first_week, max(data_ini_se) AS last_week,
  list_sort(list(DISTINCT geocode)) AS geocodes,
  CAST(sum(dengue) AS BIGINT) AS dengue, CAST(sum(chikungunya) AS BIGINT) AS chikungunya,
  CAST(sum(zika) AS BIGINT) AS zika, CAST(sum(dengue + chikungunya + zika) AS BIGINT) AS total
FROM pv"""

FEED_REVISION_CHANGES_SQL = """WITH r AS (SELECT DISTINCT * FROM disease_feed WHERE casos IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY geocode, disease, data_ini_se ORDER BY fetched_at ASC, casos DESC) AS a,
             row_number() OVER (PARTITION BY geocode, disease, data_ini_se ORDER BY fetched_at DESC, casos DESC) AS b,
             count(DISTINCT fetched_at) OVER (PARTITION BY geocode, disease, data_ini_se) AS n
      FROM r),
first AS (SELECT geocode, disease, data_ini_se, casos, fetched_at, n FROM f WHERE a = 1),
last AS (SELECT geocode, disease, data_ini_se, casos, fetched_at FROM f WHERE b = 1)
SELECT first.geocode, first.disease, first.data_ini_se, first.casos AS first_casos, last.casos AS last_casos,
  last.casos - first.casos AS delta, first.n AS n_fetches,
  first.fetched_at AS first_fetched_at, last.fetched_at AS last_fetched_at
FROM first JOIN last USING (geocode, disease, data_ini_se)
WHERE first.casos <> last.casos"""

EXTRACTION_GRID_GAPS_SQL = """WITH f AS (
  SELECT geocode, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, disease, year FROM disease_feed),
runs AS (SELECT DISTINCT geocode, fetch_date FROM f),
expected AS (
  SELECT r.geocode, r.fetch_date, d.disease, CAST(y.y AS INTEGER) AS year
  FROM runs r,
       (SELECT unnest(['dengue', 'chikungunya', 'zika']) AS disease) d,
       LATERAL (SELECT unnest(generate_series(year(r.fetch_date) - 5, year(r.fetch_date))) AS y) y)
SELECT * FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.geocode = e.geocode AND f.fetch_date = e.fetch_date
                  AND f.disease = e.disease AND f.year = e.year)"""

DASHBOARD_CITY_SERIES_SQL = f"""SELECT city_id, date, {_VALUE} AS cases,
  CAST(row_number() OVER (PARTITION BY city_id ORDER BY date) AS INTEGER) AS position
FROM weekly_cases"""

NAIVE_FORECAST_SQL = f"""WITH l AS (
  SELECT city_id, max(date) AS d, arg_max_null(coalesce({_VALUE}, 0), date) AS v FROM weekly_cases GROUP BY 1)
SELECT city_id, CAST(k AS INTEGER) AS step, CAST(d + 7 * k AS DATE) AS date, CAST(v AS DOUBLE) AS yhat,
  'naive_repeat_last' AS model, 'very_low' AS confidence
FROM l, (SELECT CAST(unnest(generate_series(1, 12)) AS INTEGER) AS k) t"""

HISTORY_WITH_FORECAST_SQL = f"""WITH h AS (
  SELECT c.city_id, c.date, coalesce(c.cases, c.total_cases) AS cases, w.temp
  FROM weekly_cases c LEFT JOIN weekly_weather w ON c.city_id = w.city_id AND c.date = w.date),
l AS (SELECT city_id, max(date) AS lo, arg_max_null(cases, date) AS lv FROM h GROUP BY 1)
SELECT h.city_id, h.date, h.cases, h.temp, false AS predicted, l.lo AS last_observed FROM h JOIN l USING (city_id)
UNION ALL
SELECT city_id, CAST(lo + 7 * k AS DATE), coalesce(lv, 0), CAST(NULL AS DOUBLE), true, lo
FROM l, (SELECT CAST(unnest(generate_series(1, 12)) AS INTEGER) AS k) t"""

_BACKTEST_PAIRS = f"""s AS (SELECT city_id, date, CAST(coalesce({_VALUE}, 0) AS DOUBLE) AS v FROM weekly_cases),
c AS (SELECT unnest([DATE '2023-07-03', DATE '2024-01-01', DATE '2024-07-01', DATE '2025-01-06']) AS cutoff),
o AS (SELECT s.city_id, c.cutoff, arg_max(s.v, s.date) AS p FROM s JOIN c ON s.date <= c.cutoff GROUP BY 1, 2),
t AS (SELECT o.*, k AS step, CAST(o.cutoff + 7 * k AS DATE) AS d FROM o, (SELECT CAST(unnest(generate_series(1, 12)) AS INTEGER) AS k) g),
pr AS (SELECT t.city_id, t.step, s.v AS y, t.p AS p FROM t JOIN s ON s.city_id = t.city_id AND s.date = t.d)"""

_SMAPE = "100 * avg(CASE WHEN abs(y) + abs(p) = 0 THEN 0 ELSE abs(y - p) / ((abs(y) + abs(p)) / 2) END)"

NAIVE_BACKTEST_SQL = f"""WITH {_BACKTEST_PAIRS}
SELECT city_id, count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse, {_SMAPE} AS smape
FROM pr GROUP BY 1"""

ERROR_BY_HORIZON_STEP_SQL = f"""WITH {_BACKTEST_PAIRS}
SELECT CAST(step AS INTEGER) AS step, count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
  sqrt(avg((y - p) * (y - p))) AS rmse, {_SMAPE} AS smape
FROM pr GROUP BY 1"""

_RANGES = f"""s AS (SELECT city_id, date, coalesce({_VALUE}, 0) AS v, max(date) OVER (PARTITION BY city_id) AS last
      FROM weekly_cases),
p AS (SELECT * FROM (VALUES ('6m', 6), ('12m', 12), ('24m', 24), ('all', NULL)) p(period, months)),
k AS (SELECT s.city_id, p.period, s.date, s.v FROM s, p
      WHERE p.months IS NULL OR s.date >= CAST(s.last - to_months(p.months) AS DATE)),
r AS (SELECT *,
        CAST(floor(avg(v) OVER (PARTITION BY city_id, period ORDER BY date
                                ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) + 0.5) AS BIGINT) AS ma4,
        lag(v) OVER (PARTITION BY city_id, period ORDER BY date) AS prev,
        row_number() OVER (PARTITION BY city_id, period ORDER BY date DESC) AS rn,
        count(*) OVER (PARTITION BY city_id, period) AS n
      FROM k)"""

RANGE_SERIES_WITH_MA4_SQL = f"WITH {_RANGES} SELECT city_id, period, date, v AS cases, ma4 FROM r"

CITY_DASHBOARD_SNAPSHOT_SQL = f"""WITH {_RANGES},
x AS (SELECT *, coalesce(prev, 0) AS pv,
        CASE WHEN coalesce(prev, 0) = 0 THEN CASE WHEN v > 0 THEN 100.0 ELSE 0.0 END
             ELSE (v - prev) / CAST(prev AS DOUBLE) * 100.0 END AS pct
      FROM r WHERE rn = 1)
SELECT city_id, period, date AS last_date, v AS last_cases, CAST(pv AS BIGINT) AS prev_cases, pct AS change_pct,
  CASE WHEN pct > 5 THEN 'alta' WHEN pct < -5 THEN 'queda' ELSE 'estável' END AS trend,
  ma4, n AS n_points, v AS outlook
FROM x"""

WEEKLY_CASES_LEGACY_VIEW_SQL = """SELECT c.city_id, m.name AS city, strftime(c.date, '%Y-%m-%d') AS date, c.cases,
  coalesce(c.total_cases, c.cases) AS total_cases
FROM weekly_cases c JOIN municipalities m ON c.city_id = m.city_id"""

WEATHER_WEEKLY_LEGACY_VIEW_SQL = """SELECT w.city_id, m.name AS city, strftime(w.date, '%Y-%m-%d') AS date,
  w.temp, w.prec, w.umid
FROM weekly_weather w JOIN municipalities m ON w.city_id = m.city_id"""

LAST_N_WEEKS_SQL = f"""SELECT * FROM (
  SELECT city_id, date, {_VALUE} AS cases,
    CAST(row_number() OVER (PARTITION BY city_id ORDER BY date DESC) AS INTEGER) AS rank_from_end
  FROM weekly_cases) WHERE rank_from_end <= 52"""

FIRST_N_BY_KEY_SQL = """SELECT CAST(row_number() OVER (ORDER BY city_id, date) AS INTEGER) AS position,
  city_id, date, cases, total_cases
FROM (SELECT * FROM weekly_cases ORDER BY city_id, date LIMIT 20)"""

COVERAGE_SUMMARY_SQL = """SELECT city_id, false AS is_total, count(*) AS n_rows, min(date) AS first_date,
  max(date) AS last_date FROM weekly_cases GROUP BY city_id
UNION ALL
SELECT NULL, true, count(*), min(date), max(date) FROM weekly_cases"""

MINIMUM_HISTORY_FILTER_SQL = """SELECT city_id, date, cases, total_cases FROM (
  SELECT *, count(*) OVER (PARTITION BY city_id) AS n FROM weekly_cases) WHERE n >= 36"""

CHRONOLOGICAL_SPLIT_SQL = """WITH x AS (
  SELECT city_id, date, CAST(row_number() OVER (PARTITION BY city_id ORDER BY date) AS INTEGER) AS position,
    count(*) OVER (PARTITION BY city_id) AS n FROM weekly_cases),
y AS (SELECT *, n - least(52, n) AS r FROM x)
SELECT city_id, date, position,
  CASE WHEN position > r THEN 'test' WHEN position <= (r * 4) // 5 THEN 'train' ELSE 'validation' END AS split
FROM y"""

GAP_IMPUTATION_SQL = """SELECT city_id, date,
  coalesce(temp, last_value(temp IGNORE NULLS) OVER w1, first_value(temp IGNORE NULLS) OVER w2, 0.0) AS temp,
  coalesce(prec, last_value(prec IGNORE NULLS) OVER w1, first_value(prec IGNORE NULLS) OVER w2, 0.0) AS prec,
  coalesce(umid, last_value(umid IGNORE NULLS) OVER w1, first_value(umid IGNORE NULLS) OVER w2, 0.0) AS umid
FROM weekly_weather
WINDOW w1 AS (PARTITION BY city_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       w2 AS (PARTITION BY city_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

STANDARD_SCALING_SQL = """WITH st AS (
  SELECT city_id, avg(temp) AS tm, stddev_pop(temp) AS ts, avg(prec) AS pm, stddev_pop(prec) AS ps,
         avg(umid) AS um, stddev_pop(umid) AS us
  FROM weekly_weather GROUP BY 1)
SELECT w.city_id, w.date,
  (w.temp - tm) / CASE WHEN ts = 0 THEN 1 ELSE ts END AS temp_z,
  (w.prec - pm) / CASE WHEN ps = 0 THEN 1 ELSE ps END AS prec_z,
  (w.umid - um) / CASE WHEN us = 0 THEN 1 ELSE us END AS umid_z,
  tm AS temp_mean, ts AS temp_sd, pm AS prec_mean, ps AS prec_sd, um AS umid_mean, us AS umid_sd
FROM weekly_weather w JOIN st USING (city_id)"""

MINMAX_SCALING_SQL = f"""WITH s AS (SELECT city_id, date, CAST(coalesce({_VALUE}, 0) AS DOUBLE) AS value FROM weekly_cases),
b AS (SELECT min(value) AS lo, max(value) AS hi FROM s)
SELECT city_id, date, value, lo AS min, hi AS max,
  CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS scaled
FROM s, b"""

COMPACT_FEATURE_TABLE_SQL = """SELECT c.city_id, c.date, c.cases,
  avg(c.cases) OVER (PARTITION BY c.city_id ORDER BY c.date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS mm4,
  w.temp, w.prec, w.umid,
  lag(c.cases, 1) OVER (PARTITION BY c.city_id ORDER BY c.date) AS lag1,
  lag(c.cases, 2) OVER (PARTITION BY c.city_id ORDER BY c.date) AS lag2,
  CAST(weekofyear(c.date) AS INTEGER) AS weekofyear
FROM weekly_cases c LEFT JOIN weekly_weather w ON c.city_id = w.city_id AND c.date = w.date"""


def _feature_table_sql() -> str:
    w = "(PARTITION BY c.city_id ORDER BY c.date)"
    cols = ["c.city_id", "c.date", "c.cases", "w.temp", "w.prec", "w.umid"]
    cols += [f"lag(c.cases, {k}) OVER {w} AS cases_lag{k}" for k in range(1, 13)]
    for m in ("temp", "prec", "umid"):
        cols += [f"lag(w.{m}, {k}) OVER {w} AS {m}_lag{k}" for k in (1, 2, 4, 8)]
    for m, src in (("cases", "c.cases"), ("temp", "w.temp"), ("prec", "w.prec"), ("umid", "w.umid")):
        cols += [
            f"avg({src}) OVER (PARTITION BY c.city_id ORDER BY c.date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
            f" AS {m}_mm{n}"
            for n in (2, 4, 8)
        ]
    wk = "(date_diff('day', o.origin, c.date) / 7.0)"
    cols += [f"sin(2 * pi() * {wk} / 52) AS s_sin", f"cos(2 * pi() * {wk} / 52) AS s_cos",
             "CAST(month(c.date) AS INTEGER) AS month"]
    return (
        "SELECT " + ",\n  ".join(cols) + "\nFROM weekly_cases c LEFT JOIN weekly_weather w "
        "ON c.city_id = w.city_id AND c.date = w.date, (SELECT min(date) AS origin FROM weekly_cases) o"
    )


FEATURE_TABLE_WEEKLY_SQL = _feature_table_sql()

WEEK_LABELS_SQL = """SELECT onset_date, CAST(date_trunc('week', onset_date) AS DATE) AS monday_start,
  CAST(date_trunc('week', onset_date) AS DATE) + 6 AS sunday_end,
  CAST(onset_date - CAST(dayofweek(onset_date) AS INTEGER) AS DATE) AS sunday_start
FROM (SELECT DISTINCT onset_date FROM case_reports WHERE onset_date IS NOT NULL)"""

EPI_WEEK_START_DATES_SQL = """WITH g AS (
  SELECT epi_year, epi_week, count(*) AS n_rows FROM case_reports
  WHERE epi_year IS NOT NULL AND epi_week IS NOT NULL GROUP BY 1, 2),
x AS (SELECT *,
  CAST(date_trunc('week', make_date(epi_year, 1, 4)) AS DATE) AS iso1,
  CAST(strftime(make_date(epi_year, 12, 28), '%V') AS INTEGER) AS iso_n,
  make_date(epi_year, 1, 4) - CAST(dayofweek(make_date(epi_year, 1, 4)) AS INTEGER) AS epi1,
  make_date(epi_year + 1, 1, 4) - CAST(dayofweek(make_date(epi_year + 1, 1, 4)) AS INTEGER) AS epi1_next
  FROM g)
SELECT epi_year, epi_week,
  CASE WHEN epi_week BETWEEN 1 AND iso_n THEN CAST(iso1 + 7 * (epi_week - 1) - 1 AS DATE) END AS iso_rule_date,
  CASE WHEN epi_week BETWEEN 1 AND date_diff('day', epi1, epi1_next) // 7
       THEN CAST(epi1 + 7 * (epi_week - 1) AS DATE) END AS epi_date,
  n_rows
FROM x"""

MUNICIPALITY_CODE_MATCH_SQL = f"""WITH g AS (
  SELECT ibge_code, count(*) AS n_rows, {_pad7(_trim_ws('ibge_code'))} AS padded
  FROM case_reports WHERE ibge_code IS NOT NULL GROUP BY ibge_code)
SELECT g.ibge_code, g.padded, m.city_id, g.n_rows
FROM g LEFT JOIN (SELECT ibge_code, min(city_id) AS city_id FROM municipalities GROUP BY 1) m ON m.ibge_code = g.padded"""

UNKNOWN_CITY_NAMES_SQL = """SELECT municipality, count(*) AS n_rows FROM case_reports c
WHERE NOT EXISTS (SELECT 1 FROM municipalities m WHERE m.name = c.municipality)
GROUP BY municipality"""

CITY_ALLOW_LIST_SQL = f"""SELECT * FROM case_reports
WHERE municipality IS NOT NULL
  AND {_canon('municipality')} IN ({_canon("'São Brás da Ventania Alta'")}, {_canon("'sao_bras_da_ventania_alta'")})"""

SLUG_CITY_RESOLUTION_SQL = """WITH r AS (
  SELECT DISTINCT municipality AS request FROM case_reports WHERE municipality IS NOT NULL),
rs AS (SELECT request, replace(lower(strip_accents(request)), ' ', '_') AS slug FROM r),
ms AS (SELECT replace(lower(strip_accents(name)), ' ', '_') AS slug, min(name) AS name FROM municipalities GROUP BY 1)
SELECT rs.request, rs.slug, coalesce(ms.name, rs.request) AS resolved, ms.name IS NOT NULL AS matched
FROM rs LEFT JOIN ms USING (slug)"""

CITY_LIST_SQL = f"""WITH n AS (
  SELECT DISTINCT m.name AS city FROM municipalities m
  WHERE EXISTS (SELECT 1 FROM weekly_cases c WHERE c.city_id = m.city_id))
SELECT CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS position, city,
  regexp_replace(lower(strip_accents(city)), '{_WS}', '_', 'g') AS slug
FROM n"""

MUNICIPALITY_NAME_KEYS_SQL = f"""SELECT city_id, name,
  coalesce(replace(lower(strip_accents(name)), ' ', '_'), '') AS slug,
  regexp_replace(lower(strip_accents(name)), '{_WS}', '_', 'g') AS client_slug,
  lower(trim(regexp_replace(strip_accents(name), '{_WS}', ' ', 'g'))) AS canon,
  regexp_replace(regexp_replace({_trim_ws('strip_accents(name)')}, '{_WS}', '_', 'g'), '[^A-Za-z0-9_]', '', 'g')
    AS file_key
FROM municipalities"""

DECODE_OBSERVATIONS_SQL = """SELECT poll_id, city, polled_at,
  to_timestamp(CAST(json_extract(payload, '$.dt') AS BIGINT)) AS observed_at,
  CAST(json_extract(payload, '$.main.temp') AS DOUBLE) AS temp,
  CAST(json_extract(payload, '$.main.humidity') AS DOUBLE) AS humidity,
  coalesce(CAST(json_extract(payload, '$.rain."1h"') AS DOUBLE), 0.0) AS rain_1h
FROM weather_observations
WHERE json_extract(payload, '$.main') IS NOT NULL AND json_type(json_extract(payload, '$.main')) <> 'NULL'"""

DECODE_WEATHER_ARCHIVE_SQL = """WITH p AS (
  SELECT request_id, city_id,
    CAST(json_extract(payload, '$.daily.time') AS VARCHAR[]) AS t,
    CAST(json_extract(payload, '$.daily.temperature_2m_mean') AS DOUBLE[]) AS a,
    CAST(json_extract(payload, '$.daily.precipitation_sum') AS DOUBLE[]) AS b,
    CAST(json_extract(payload, '$.daily.relative_humidity_2m_mean') AS DOUBLE[]) AS c
  FROM weather_payloads),
x AS (SELECT request_id, city_id, t, a, b, c, unnest(generate_series(1, len(t))) AS i FROM p WHERE len(t) > 0)
SELECT request_id, city_id, CAST(t[i] AS DATE) AS date, a[i] AS temp, b[i] AS prec, c[i] AS umid FROM x"""

CONSTRAINT_AUDIT_SQL = """
SELECT 'weekly_cases' AS table_name, 'primary_key' AS rule,
  CAST(city_id AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d') AS key, count(*) AS n_rows
FROM weekly_cases WHERE city_id IS NOT NULL AND date IS NOT NULL GROUP BY city_id, date HAVING count(*) > 1
UNION ALL
SELECT 'weekly_cases', 'null_key', '', count(*) FROM weekly_cases WHERE city_id IS NULL OR date IS NULL
  HAVING count(*) > 0
UNION ALL
SELECT 'weekly_cases', 'foreign_key', CAST(city_id AS VARCHAR), count(*) FROM weekly_cases c
WHERE city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM municipalities m WHERE m.city_id = c.city_id) GROUP BY city_id
UNION ALL
SELECT 'weekly_weather', 'primary_key', CAST(city_id AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d'), count(*)
FROM weekly_weather WHERE city_id IS NOT NULL AND date IS NOT NULL GROUP BY city_id, date HAVING count(*) > 1
UNION ALL
SELECT 'weekly_weather', 'null_key', '', count(*) FROM weekly_weather WHERE city_id IS NULL OR date IS NULL
  HAVING count(*) > 0
UNION ALL
SELECT 'weekly_weather', 'foreign_key', CAST(city_id AS VARCHAR), count(*) FROM weekly_weather c
WHERE city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM municipalities m WHERE m.city_id = c.city_id) GROUP BY city_id
UNION ALL
SELECT 'municipalities', 'unique_id', CAST(city_id AS VARCHAR), count(*) FROM municipalities
WHERE city_id IS NOT NULL GROUP BY city_id HAVING count(*) > 1
UNION ALL
SELECT 'municipalities', 'unique_code', ibge_code, count(*) FROM municipalities
WHERE ibge_code IS NOT NULL GROUP BY ibge_code HAVING count(*) > 1
UNION ALL
SELECT 'municipalities', 'unique_slug', s, count(*) FROM (
  SELECT coalesce(replace(lower(strip_accents(name)), ' ', '_'), '') AS s FROM municipalities) GROUP BY s
  HAVING count(*) > 1"""

WEEKLY_CASES_SCHEMA_MIGRATION_SQL = """SELECT city_id, date, coalesce(cases, total_cases) AS cases,
  coalesce(total_cases, cases) AS total_cases FROM weekly_cases"""

WEATHER_FROM_NEAREST_CITY_SQL = """WITH placed AS (
  SELECT city_id, lat, lon FROM municipalities WHERE lat IS NOT NULL AND lon IS NOT NULL),
donors AS (SELECT * FROM placed WHERE city_id IN (SELECT city_id FROM weekly_weather)),
best AS (
  SELECT p.city_id, d.city_id AS donor_id, 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(d.lat - p.lat) / 2), 2)
      + cos(radians(p.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - p.lon) / 2), 2)))) AS km
  FROM placed p JOIN donors d ON d.city_id <> p.city_id
  QUALIFY row_number() OVER (PARTITION BY p.city_id ORDER BY km, donor_id) = 1)
SELECT c.city_id, c.date, coalesce(o.temp, n.temp) AS temp, coalesce(o.prec, n.prec) AS prec,
  coalesce(o.umid, n.umid) AS umid, b.donor_id, b.km AS distance_km
FROM weekly_cases c LEFT JOIN best b USING (city_id)
LEFT JOIN weekly_weather o ON o.city_id = c.city_id AND o.date = c.date
LEFT JOIN weekly_weather n ON n.city_id = b.donor_id AND n.date = c.date"""

_NOWCAST = f"""WITH {_clean_records("", "WHERE ingested_at <= TIMESTAMP '2025-03-01 00:00:00'")},
seen AS (SELECT report_id, min(ingested_at) AS first_seen FROM case_reports GROUP BY 1),
r AS (SELECT city_id, {_MONDAY.format(d='onset_date')} AS date, cases, first_seen FROM clean JOIN seen USING (report_id)),
weeks AS (SELECT DATE '2024-12-02' + 7 * CAST(k AS INT) AS date FROM range(12) t(k)),
share AS (
  SELECT w.date, sum(CASE WHEN first_seen - CAST(r.date AS TIMESTAMP) <= TIMESTAMP '2025-03-01' - CAST(w.date AS TIMESTAMP)
      THEN cases ELSE 0 END) / nullif(sum(cases), 0) AS completeness
  FROM weeks w, r WHERE r.date >= DATE '2023-12-04' AND r.date < DATE '2024-12-02' GROUP BY w.date)"""

RECENT_WEEKS_NOWCAST_SQL = f"""{_NOWCAST}
SELECT city_id, date, CAST(sum(cases) AS BIGINT) AS known, any_value(completeness) AS completeness,
  sum(cases) / nullif(any_value(completeness), 0) AS estimate
FROM r JOIN weeks USING (date) LEFT JOIN share USING (date) GROUP BY city_id, date"""

EPIDEMIOLOGICAL_BULLETIN_SQL = f"""WITH {_CLEAN_RECORDS},
mid AS (SELECT *, onset_date - CAST(dayofweek(onset_date) AS INT) + 3 AS m FROM clean),
r AS (SELECT mid.*, CAST(year(m) AS INT) AS year, CAST((dayofyear(m) + 6) // 7 AS INT) AS week, state
  FROM mid JOIN municipalities USING (city_id)),
d AS (SELECT year, week, city_id, state, cases, unnest([disease, 'all']) AS disease FROM r),
a AS (
  SELECT *, 'country' AS level, '' AS area FROM d UNION ALL SELECT *, 'state', state FROM d
  UNION ALL SELECT *, 'city', CAST(city_id AS VARCHAR) FROM d),
w AS (SELECT year, level, area, disease, week, sum(cases) AS cases FROM a GROUP BY ALL),
peak AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY year, level, area, disease ORDER BY cases DESC, week) = 1),
total AS (SELECT year, level, area, disease, sum(cases) AS cases, count(DISTINCT city_id) AS n_cities FROM a GROUP BY ALL),
reached AS (SELECT year, max(week) AS last_week FROM r GROUP BY 1),
before AS (
  SELECT w.year + 1 AS year, level, area, disease, sum(cases) AS previous
  FROM w JOIN reached ON reached.year = w.year + 1 AND week <= last_week GROUP BY ALL)
SELECT t.year, t.level, t.area, t.disease, CAST(t.cases AS BIGINT) AS cases, t.n_cities, p.week AS peak_week,
  CAST(coalesce(previous, 0) AS BIGINT) AS previous_cases, (t.cases - previous) / nullif(previous, 0) * 100 AS change_pct
FROM total t JOIN peak p USING (year, level, area, disease) LEFT JOIN before USING (year, level, area, disease)"""

ENDEMIC_CHANNEL_SQL = f"""WITH c AS (
  SELECT city_id, date, {_VALUE} AS cases, isoyear(date) AS y, week(date) AS w FROM weekly_cases WHERE {_VALUE} IS NOT NULL),
q AS (
  SELECT c.city_id, c.date, c.cases, count(b.cases) AS n_baseline, quantile_cont(b.cases, 0.25) AS q1,
    quantile_cont(b.cases, 0.5) AS median, quantile_cont(b.cases, 0.75) AS q3
  FROM c LEFT JOIN c b ON b.city_id = c.city_id AND b.w = c.w AND b.y BETWEEN c.y - 5 AND c.y - 1 GROUP BY 1, 2, 3)
SELECT city_id, date, cases, n_baseline, CASE WHEN n_baseline >= 3 THEN q1 END AS q1,
  CASE WHEN n_baseline >= 3 THEN median END AS median, CASE WHEN n_baseline >= 3 THEN q3 END AS q3,
  CASE WHEN n_baseline < 3 THEN NULL WHEN cases > q3 THEN 'epidemic' WHEN cases > median THEN 'alert'
    WHEN cases > q1 THEN 'safety' ELSE 'success' END AS zone
FROM q"""

CLIMATE_LAG_CORRELATION_SQL = f"""WITH m AS (
  SELECT city_id, date, unnest(['temp', 'prec', 'umid']) AS measure, unnest([temp, prec, umid]) AS v FROM weekly_weather),
p AS (
  SELECT c.city_id, measure, CAST(k AS INT) AS lag, {_VALUE} AS y, v
  FROM weekly_cases c, range(13) t(k), m WHERE m.city_id = c.city_id AND m.date = c.date - 7 * CAST(k AS INT)
    AND {_VALUE} IS NOT NULL AND v IS NOT NULL)
SELECT city_id, measure, lag, count(*) AS n,
  CASE WHEN min(y) < max(y) AND min(v) < max(v) THEN corr(y, v) END AS r
FROM p GROUP BY 1, 2, 3 HAVING count(*) >= 3"""

CASE_SOURCE_RECONCILIATION_SQL = f"""WITH {_CLEAN_RECORDS},
fed AS (
  SELECT geocode, data_ini_se AS date, disease, coalesce(casos, 0) AS feed FROM disease_feed
  QUALIFY row_number() OVER (PARTITION BY geocode, disease, data_ini_se ORDER BY fetched_at DESC, coalesce(casos, 0) DESC) = 1),
covered AS (SELECT geocode, min(data_ini_se) AS a, max(data_ini_se) AS b FROM disease_feed GROUP BY 1),
recorded AS (
  SELECT geocode, onset_date - CAST(dayofweek(onset_date) AS INT) AS date, disease, CAST(sum(cases) AS BIGINT) AS records
  FROM clean JOIN municipalities USING (city_id) JOIN covered ON geocode = ibge_code
  WHERE disease IN ('dengue', 'chikungunya', 'zika') AND onset_date - CAST(dayofweek(onset_date) AS INT) BETWEEN a AND b
  GROUP BY ALL)
SELECT geocode, date, disease, records, feed, coalesce(records, 0) - coalesce(feed, 0) AS difference
FROM recorded FULL JOIN fed USING (geocode, date, disease)"""

CITY_NAME_SUGGESTIONS_SQL = f"""WITH {_CLEAN_RECORDS},
lost AS (SELECT {_canon('municipality')} AS name_key, count(*) AS n_records FROM res
  WHERE reason = 'unresolved_city' AND municipality IS NOT NULL GROUP BY 1),
pairs AS (
  SELECT name_key, levenshtein(name_key, {_canon('name')}) AS distance, city_id FROM lost, municipalities
  WHERE levenshtein(name_key, {_canon('name')}) <= 2),
near AS (SELECT name_key, distance, count(*) AS n, min(city_id) AS city_id FROM pairs GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY distance) = 1)
SELECT name_key, n_records, CAST(distance AS INT) AS distance, coalesce(n, 0) AS n_candidates,
  CASE WHEN n = 1 THEN city_id END AS city_id
FROM lost LEFT JOIN near USING (name_key)"""

BEST_FORECAST_PER_CITY_SQL = f"""WITH s AS (
  SELECT city_id, date, coalesce({_VALUE}, 0) AS v,
    avg(coalesce({_VALUE}, 0)) OVER (PARTITION BY city_id ORDER BY date ROWS 3 PRECEDING) AS mean4 FROM weekly_cases),
o AS (
  SELECT city_id, c AS cutoff, true AS past FROM (SELECT DISTINCT city_id FROM s),
    unnest([DATE '2023-07-03', DATE '2024-01-01', DATE '2024-07-01', DATE '2025-01-06']) t(c)
  UNION ALL SELECT city_id, max(date), false FROM s GROUP BY 1),
k AS (SELECT o.*, arg_max(v, date) AS last, arg_max(mean4, date) AS mean4 FROM o JOIN s ON s.city_id = o.city_id AND date <= cutoff GROUP BY ALL),
t AS (SELECT k.*, CAST(i AS INT) AS step, cutoff + 7 * CAST(i AS INT) AS date FROM k, range(1, 13) r(i)),
f AS (
  SELECT t.city_id, past, step, t.date, unnest(['repeat_last', 'recent_mean', 'last_year']) AS model, unnest([1, 2, 3]) AS rank,
    unnest([CAST(last AS DOUBLE), t.mean4, CAST(coalesce(y.v, last) AS DOUBLE)]) AS p
  FROM t LEFT JOIN s y ON y.city_id = t.city_id AND y.date = t.date - 364),
e AS (
  SELECT f.city_id, model, rank, avg(abs(v - p)) AS mae, quantile_cont(v - p, 0.1) AS lo, quantile_cont(v - p, 0.9) AS hi
  FROM f JOIN s USING (city_id, date) WHERE past GROUP BY ALL),
b AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY mae, rank) = 1)
SELECT f.city_id, f.step, f.date, f.model, p AS yhat, CASE WHEN b.model IS NOT NULL THEN greatest(0, p + lo) END AS lower,
  CASE WHEN b.model IS NOT NULL THEN greatest(0, p + hi) END AS upper, mae
FROM f LEFT JOIN b USING (city_id) WHERE NOT past AND f.model = coalesce(b.model, 'repeat_last')"""

OUTBREAK_CLUSTERS_SQL = f"""WITH {_CLEAN_RECORDS},
placed AS (SELECT city_id, lat, lon FROM municipalities WHERE lat IS NOT NULL AND lon IS NOT NULL),
c AS (SELECT city_id, {_MONDAY.format(d='onset_date')} AS date, cases FROM clean JOIN placed USING (city_id)
  WHERE {_MONDAY.format(d='onset_date')} BETWEEN DATE '2024-08-05' AND DATE '2025-07-28'),
near AS (
  SELECT p.city_id, d.city_id AS donor_id, row_number() OVER (PARTITION BY p.city_id ORDER BY p.city_id <> d.city_id,
    2 * 6371 * asin(least(1, sqrt(pow(sin(radians(d.lat - p.lat) / 2), 2)
      + cos(radians(p.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - p.lon) / 2), 2)))), d.city_id) AS n
  FROM placed p, placed d),
w AS (SELECT CAST(k AS INT) AS n_weeks, DATE '2025-08-04' - 7 * CAST(k AS INT) AS since FROM range(1, 9) t(k)),
a AS (SELECT n_weeks, since, sum(cases) FILTER (date >= since) AS recent, sum(cases) AS total FROM w, c GROUP BY ALL),
z AS (
  SELECT s.city_id, CAST(s.n AS INT) AS n_cities, n_weeks, coalesce(sum(cases) FILTER (date >= since), 0) AS observed,
    sum(cases) * any_value(recent) / any_value(total) AS expected, any_value(total) AS total
  FROM near s JOIN near m ON m.city_id = s.city_id AND m.n <= s.n JOIN c ON c.city_id = m.donor_id, a WHERE s.n <= 10 GROUP BY ALL),
r AS (
  SELECT *, observed * ln(observed / expected) + CASE WHEN observed < total
    THEN (total - observed) * ln((total - observed) / (total - expected)) ELSE 0 END AS score FROM z WHERE observed > expected)
SELECT city_id, n_cities, n_weeks, CAST(observed AS BIGINT) AS observed, expected, score FROM r
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY round(score, 9) DESC, n_cities, n_weeks) = 1"""

REFERENCE_SQL: dict[str, str] = {
    "outbreak_clusters": OUTBREAK_CLUSTERS_SQL,
    "city_name_suggestions": CITY_NAME_SUGGESTIONS_SQL,
    "best_forecast_per_city": BEST_FORECAST_PER_CITY_SQL,
    "case_source_reconciliation": CASE_SOURCE_RECONCILIATION_SQL,
    "weather_from_nearest_city": WEATHER_FROM_NEAREST_CITY_SQL,
    "recent_weeks_nowcast": RECENT_WEEKS_NOWCAST_SQL,
    "epidemiological_bulletin": EPIDEMIOLOGICAL_BULLETIN_SQL,
    "endemic_channel": ENDEMIC_CHANNEL_SQL,
    "climate_lag_correlation": CLIMATE_LAG_CORRELATION_SQL,
    "load_case_reports": LOAD_CASE_REPORTS_SQL,
    "case_record_rejects": CASE_RECORD_REJECTS_SQL,
    "weekly_disease_breakdown": WEEKLY_DISEASE_BREAKDOWN_SQL,
    "backfill_weekly_cases": BACKFILL_WEEKLY_CASES_SQL,
    "rebuild_weekly_cases": REBUILD_WEEKLY_CASES_SQL,
    "weekly_cases_as_of": WEEKLY_CASES_AS_OF_SQL,
    "coded_extract_weekly_upsert": CODED_EXTRACT_WEEKLY_UPSERT_SQL,
    "feed_weekly_totals_upsert": FEED_WEEKLY_TOTALS_UPSERT_SQL,
    "feed_disease_pivot": FEED_DISEASE_PIVOT_SQL,
    "extract_summary": EXTRACT_SUMMARY_SQL,
    "feed_revision_changes": FEED_REVISION_CHANGES_SQL,
    "extraction_grid_gaps": EXTRACTION_GRID_GAPS_SQL,
    "dashboard_city_series": DASHBOARD_CITY_SERIES_SQL,
    "naive_forecast": NAIVE_FORECAST_SQL,
    "history_with_forecast": HISTORY_WITH_FORECAST_SQL,
    "naive_backtest": NAIVE_BACKTEST_SQL,
    "error_by_horizon_step": ERROR_BY_HORIZON_STEP_SQL,
    "range_series_with_ma4": RANGE_SERIES_WITH_MA4_SQL,
    "city_dashboard_snapshot": CITY_DASHBOARD_SNAPSHOT_SQL,
    "weekly_cases_legacy_view": WEEKLY_CASES_LEGACY_VIEW_SQL,
    "weather_weekly_legacy_view": WEATHER_WEEKLY_LEGACY_VIEW_SQL,
    "last_n_weeks": LAST_N_WEEKS_SQL,
    "first_n_by_key": FIRST_N_BY_KEY_SQL,
    "coverage_summary": COVERAGE_SUMMARY_SQL,
    "minimum_history_filter": MINIMUM_HISTORY_FILTER_SQL,
    "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
    "gap_imputation": GAP_IMPUTATION_SQL,
    "standard_scaling": STANDARD_SCALING_SQL,
    "minmax_scaling": MINMAX_SCALING_SQL,
    "compact_feature_table": COMPACT_FEATURE_TABLE_SQL,
    "feature_table_weekly": FEATURE_TABLE_WEEKLY_SQL,
    "week_labels": WEEK_LABELS_SQL,
    "epi_week_start_dates": EPI_WEEK_START_DATES_SQL,
    "municipality_code_match": MUNICIPALITY_CODE_MATCH_SQL,
    "unknown_city_names": UNKNOWN_CITY_NAMES_SQL,
    "city_allow_list": CITY_ALLOW_LIST_SQL,
    "slug_city_resolution": SLUG_CITY_RESOLUTION_SQL,
    "city_list": CITY_LIST_SQL,
    "municipality_name_keys": MUNICIPALITY_NAME_KEYS_SQL,
    "decode_observations": DECODE_OBSERVATIONS_SQL,
    "decode_weather_archive": DECODE_WEATHER_ARCHIVE_SQL,
    "constraint_audit": CONSTRAINT_AUDIT_SQL,
    "weekly_cases_schema_migration": WEEKLY_CASES_SCHEMA_MIGRATION_SQL,
}
