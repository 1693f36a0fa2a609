"""Properties that hold on the real tables: conservation, counts, determinism."""

from pyspark.sql import functions as F

from sentinela.plans import dashboard, features, ingest
from sentinela.sources import case_reports as cr
from sentinela.sources.tables import read_table


def test_weekly_rollups_conserve_case_totals(spark, odd_dir):
    clean = cr.load_case_reports(read_table(spark, odd_dir, "case_reports"), read_table(spark, odd_dir, "municipalities"))
    total = clean.agg(F.sum("cases")).first()[0]
    wide = ingest.weekly_disease_breakdown(spark, odd_dir).agg(F.sum("total")).first()[0]
    dense = ingest.rebuild_weekly_cases(spark, odd_dir).agg(F.sum("total_cases")).first()[0]
    assert total == wide == dense


def test_dense_rebuild_has_no_gaps(spark, sf_small):
    rebuilt = ingest.rebuild_weekly_cases(spark, sf_small)
    g = rebuilt.groupBy("city_id").agg(
        F.count("*").alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi")
    ).collect()
    assert all(r.n == (r.hi - r.lo).days // 7 + 1 for r in g)
    assert rebuilt.filter(F.dayofweek("date") != 1).count() == 0


def test_sample_counts_per_city(spark, sf_small):
    wc = read_table(spark, sf_small, "weekly_cases")
    n = {r.city_id: r["count"] for r in wc.groupBy("city_id").count().collect()}
    got = {r.city_id: r["count"] for r in features.one_step_samples(spark, sf_small).groupBy("city_id").count().collect()}
    assert got == {c: k - 12 for c, k in n.items() if k > 12}


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outs = []
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            outs.append(sorted(tuple(r) for r in ingest.case_record_rejects(spark, odd_dir).collect()))
            outs.append(sorted(tuple(r) for r in dashboard.city_dashboard_snapshot(spark, odd_dir).collect()))
        assert outs[0] == outs[2] and outs[1] == outs[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_seeded_split_is_stable_and_near_target_shares(spark, sf_small):
    a = features.seeded_random_split(spark, sf_small)
    b = features.seeded_random_split(spark, sf_small).repartition(5, "date")
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    shares = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    n = sum(shares.values())
    assert abs(shares["train"] / n - 0.8) < 0.05 and abs(shares["test"] / n - 0.1) < 0.05


def test_forecast_ledger_keeps_stored_rows(spark, sf_small):
    import os

    first = dashboard.forecast_ledger(spark, sf_small)
    path = os.path.dirname(first.inputFiles()[0])
    again = dashboard.forecast_ledger(spark, sf_small, ledger=path)
    key = ["city_id", "run_at", "model_name"]
    assert again.count() == first.count() == first.select(*key).distinct().count()
    assert sorted(tuple(r) for r in again.select(*key, "start_date").collect()) == sorted(
        tuple(r) for r in first.select(*key, "start_date").collect()
    )
    assert first.filter(F.size("yhat") != 12).count() == 0


def test_csv_export_layout(spark, sf_small, tmp_path):
    import glob

    out = str(tmp_path / "export")
    rows = dashboard.weekly_csv_export(spark, sf_small, out_dir=out)
    folders = sorted(glob.glob(out + "/city_id=*"))
    assert len(folders) == rows.select("city_id").distinct().count()
    total = 0
    for folder in folders:
        files = glob.glob(folder + "/*.csv")
        assert len(files) == 1
        lines = open(files[0], encoding="utf-8").read().splitlines()
        assert lines[0] == "date,cases,temp,ma4"
        dates = [line.split(",")[0] for line in lines[1:]]
        assert dates == sorted(dates) and all(len(d) == 10 for d in dates)
        total += len(lines) - 1
    assert total == rows.count()
