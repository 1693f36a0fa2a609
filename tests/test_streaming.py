"""Streaming jobs over made-up batches: late revisions, moved records, replays and restarts."""

import datetime as dt

import pytest

from sentinela.operators.merge import overwrite_upsert
from sentinela.plans.ingest import weekly_case_batch
from sentinela.sources import feed
from sentinela.sources.case_reports import load_case_reports
from sentinela.sources.tables import SCHEMAS, read_table
from sentinela.streaming import jobs

MONDAY = dt.date(2024, 1, 1)


def record(i, city, day, cases, arrived):
    return (i, None, city, "dengue", MONDAY + dt.timedelta(day) if day is not None else None, None, None, cases, None,
            dt.datetime(2024, 3, 1) + dt.timedelta(arrived))


BATCHES = [
    [record(1, "11", 0, 2, 0), record(2, "11", 1, 3, 0), record(3, "22", 8, 4, 0), record(4, "11", 20, 9, 0), record(4, "11", 20, 9, 0)],
    # Record 2 is revised, 3 moves to another week and leaves its own empty, and 4 loses its date.
    [record(2, "11", 1, 5, 1), record(3, "22", 1, 4, 1), record(4, "11", None, 9, 1), record(5, "99", 0, 7, 1)],
    # An older version of record 1 comes late and changes nothing; record 6 opens a week.
    [record(1, "11", 0, 50, -5), record(6, "22", 30, 1, 2)],
]


@pytest.fixture
def municipalities(spark):
    rows = [(1, "Vila Nova", "0000011", "MG", None, None), (2, "Água Boa", "0000022", "MG", None, None)]
    return spark.createDataFrame(rows, SCHEMAS["municipalities"])


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_weeks_follow_every_batch_and_restart(spark, municipalities, tmp_path):
    base = spark.createDataFrame([(2, MONDAY + dt.timedelta(7), 6, None), (1, MONDAY, 1, 1)], SCHEMAS["weekly_cases"])
    source, work, seen = tmp_path / "in", str(tmp_path / "work"), []
    for k, batch in enumerate(BATCHES):
        seen += batch
        spark.createDataFrame(batch, SCHEMAS["case_reports"]).write.parquet(str(source / str(k)))
        got = jobs.weekly_refresh(spark, f"{source}/*", municipalities, base, work, files_per_trigger=None, n_buckets=4)
        clean = load_case_reports(spark.createDataFrame(seen, SCHEMAS["case_reports"]), municipalities)
        assert rows_of(got) == rows_of(overwrite_upsert(base, weekly_case_batch(clean), jobs.KEY, ["cases", "total_cases"]))


def test_a_batch_reads_only_the_buckets_of_its_records(spark, tmp_path):
    log = str(tmp_path / "log")
    columns = SCHEMAS["case_reports"]
    jobs._append(spark.createDataFrame([record(i, "11", 0, 1, 0) for i in range(200)], columns), log, 0, "report_id", 16)
    arrived = jobs._append(spark.createDataFrame([record(7, "11", 0, 2, 1)], columns), log, 1, "report_id", 16)
    bucket = arrived.first().bucket
    stored = jobs._log(spark, log, columns, arrived)
    assert {f"bucket={bucket}"} == {f.split("/")[-2] for f in {r[0] for r in stored.select("_metadata.file_path").collect()}}
    assert "PartitionFilters: [isnotnull(bucket" in stored._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple")
    )


def test_feed_state_follows_later_fetches(spark, sf_small, tmp_path):
    rows = read_table(spark, sf_small, "disease_feed")
    source, work = tmp_path / "in", str(tmp_path / "work")
    last = None
    for k, part in enumerate(rows.randomSplit([1.0, 1.0], seed=3)):
        part.write.parquet(str(source / str(k)))
        last = jobs.feed_state(spark, f"{source}/*", work, files_per_trigger=None, n_buckets=4)
    assert rows_of(last) == rows_of(feed.pivot_latest(rows).select(*last.columns))
