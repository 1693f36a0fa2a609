"""Incremental jobs on Structured Streaming.

* ``observation_log`` – current-weather polls decoded and appended to a log
  table.  The file sink's commit log makes it exactly-once across restarts.
* ``weekly_refresh`` – case records keep the weekly case table current.  Each
  micro-batch appends its records to a store in hash buckets, finds the versions
  that they replace in those buckets alone, and writes the weeks that change by
  the difference.
* ``feed_state`` – the latest count per (geocode, disease, week) is a streaming
  aggregation held in Spark's state store; each micro-batch appends the keys it
  updated to a bucketed log and re-pivots only the weeks it touched.

Tables that batches write are logs with one folder for each batch id, and the
newest row of a key counts.  A batch reads only what earlier ones wrote, and a
replayed batch overwrites its own folder from the same inputs, so replays and
restarts change nothing.

No job needs a watermark: no record is ever too late.  All progress lives in the
checkpoint folder given by the caller (a shared folder on a cluster).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sentinela.functions.weeks import monday_start
from sentinela.operators.merge import overwrite_upsert
from sentinela.sources import case_reports as cr
from sentinela.sources import feed
from sentinela.sources.payloads import decode_observations
from sentinela.sources.tables import CASE_WEEK_SUMS, FEED_WEEKS, SCHEMAS

KEY = ["city_id", "date"]


def _stream(spark: SparkSession, source_dir: str, table: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _with(columns: StructType, name: str) -> StructType:
    return StructType([*(f for f in columns if f.name != name), StructField(name, IntegerType())])


def _append(rows: DataFrame, log_dir: str, batch_id: int, bucket_by: str, n_buckets: int) -> DataFrame:
    """Write a batch's rows to its folder of a log, in buckets by the hash of a column, and return them with ``bucket``."""
    folder = f"{log_dir}/batch_id={batch_id}"
    bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64(bucket_by), F.lit(n_buckets)).cast("int"))
    bucketed.repartition("bucket").write.partitionBy("bucket").mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(_with(rows.schema, "bucket")).parquet(folder)


def _log(spark: SparkSession, log_dir: str, columns: StructType, touched: DataFrame | None = None) -> DataFrame:
    """The rows of all batches; with ``touched``, only those in the buckets of its rows, so other buckets are not read."""
    log = spark.read.schema(_with(_with(columns, "bucket"), "batch_id")).parquet(log_dir)
    if touched is None:
        return log
    buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]  # no more than there are buckets
    return log.filter(F.col("bucket").isin(buckets))


def newest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for each key."""
    values = [c for c in log.columns if c not in (*keys, "batch_id", "bucket")]
    last = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_last"))
    return last.select(*keys, *[F.col("_last")[v].alias(v) for v in values])


# --- observation log ----------------------------------------------------------


def observation_log(
    spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str, files_per_trigger: int | None = 1
) -> DataFrame:
    """Append decoded polls from ``source_dir`` to the log at ``log_dir`` and return the log."""
    polls = _stream(spark, source_dir, "weather_observations", files_per_trigger)
    _run(
        decode_observations(polls)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", log_dir)
        .outputMode("append")
    )
    return spark.read.parquet(log_dir)


# --- weekly case refresh --------------------------------------------------------


def _contributions(versions: DataFrame, municipalities: DataFrame, sign: int) -> DataFrame:
    """What the latest of these versions add to their weeks, or take from them."""
    clean = cr.load_case_reports(versions, municipalities)
    return clean.select(
        "city_id", monday_start("onset_date").alias("date"), (F.col("cases") * sign).alias("cases"), F.lit(sign).alias("n_records")
    )


def changed_weeks(stored: DataFrame, batch: DataFrame, batch_id: int, municipalities: DataFrame) -> DataFrame:
    """By how much a batch changes the sum and the number of records of each week.

    ``stored`` holds the records of this batch and all earlier ones in the buckets that the batch touches.  A record that
    the batch brings again leaves the week of its former version and enters that of its latest one.
    """
    versions = stored.join(batch.select("report_id").distinct(), "report_id", "left_semi")
    earlier = versions.filter(F.col("batch_id") < batch_id)
    return (
        _contributions(versions.filter(F.col("batch_id") <= batch_id), municipalities, 1)
        .unionByName(_contributions(earlier, municipalities, -1))
        .groupBy(*KEY)
        .agg(F.sum("cases").alias("cases"), F.sum("n_records").cast("bigint").alias("n_records"))
        .filter("cases <> 0 OR n_records <> 0")
    )


def weekly_refresh(
    spark: SparkSession,
    source_dir: str,
    municipalities: DataFrame,
    base: DataFrame,
    work_dir: str,
    files_per_trigger: int | None = 1,
    n_buckets: int = 32,
) -> DataFrame:
    """Keep the weekly case table current from case records landing in ``source_dir``.

    ``base`` is the stored table before the stream.  ``work_dir`` holds the record store, the log of merged weeks and the
    checkpoint.  Weeks with records hold their sum; the others, also those that have lost all their records, are as in
    ``base``.  Choose ``n_buckets`` once, so that a bucket of the record store fits a task.
    """
    records_dir, changes_dir, weeks_dir = (f"{work_dir}/{name}" for name in ("records", "changes", "weeks"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = _append(batch, records_dir, batch_id, "report_id", n_buckets)
        stored = _log(spark, records_dir, arrived.schema, arrived)
        weeks = _append(changed_weeks(stored, arrived, batch_id, municipalities), changes_dir, batch_id, "city_id", n_buckets)
        if batch_id > 0:
            before = newest(_log(spark, weeks_dir, CASE_WEEK_SUMS, weeks).filter(F.col("batch_id") < batch_id), KEY)
            weeks = weeks.select(*CASE_WEEK_SUMS.names).unionByName(before.join(weeks, KEY, "left_semi"))
        merged = weeks.groupBy(*KEY).agg(F.sum("cases").alias("cases"), F.sum("n_records").alias("n_records"))
        _append(merged, weeks_dir, batch_id, "city_id", n_buckets)

    records = _stream(spark, source_dir, "case_reports", files_per_trigger)
    _run(records.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work_dir}/checkpoint"))
    weeks = newest(_log(spark, weeks_dir, CASE_WEEK_SUMS), KEY).filter("n_records > 0")
    sums = weeks.select(*KEY, "cases", F.col("cases").alias("total_cases"))
    return overwrite_upsert(base, sums, KEY, ["cases", "total_cases"])


# --- feed state -----------------------------------------------------------------------


def _feed_version_key() -> Column:
    """Best version has the greatest key: latest fetch, then larger count (null as 0),
    then smaller se, year and estimate (nulls last)."""
    return F.struct(
        F.col("fetched_at").alias("k1"),
        F.coalesce("casos", F.lit(0)).alias("k2"),
        (-F.col("se")).alias("k3"),
        (-F.col("year")).alias("k4"),
        (-F.col("casos_est")).alias("k5"),
        F.col("se").alias("se"),
        F.coalesce("casos", F.lit(0)).alias("casos"),
    )


def feed_state(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int | None = 1, n_buckets: int = 16
) -> DataFrame:
    """Maintain the latest per-disease weekly counts from feed rows landing in ``source_dir``.

    Returns the pivoted state: one row per geocode and week.  ``work_dir`` holds the log of latest counts, in ``n_buckets``
    buckets by geocode, the log of pivoted weeks and the checkpoint.
    """
    counts_dir, weeks_dir = f"{work_dir}/counts", f"{work_dir}/weeks"
    week = ["geocode", "data_ini_se"]
    rows = _stream(spark, source_dir, "disease_feed", files_per_trigger)
    best = rows.groupBy("geocode", "disease", "data_ini_se").agg(F.max(_feed_version_key()).alias("best"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select("geocode", "disease", "data_ini_se", "best.se", "best.casos")
        updated = _append(counts, counts_dir, batch_id, "geocode", n_buckets)
        log = _log(spark, counts_dir, updated.schema, updated).filter(F.col("batch_id") <= batch_id)
        touched = log.join(updated.select(*week).distinct(), week, "left_semi")
        latest = newest(touched, ["disease", *week])
        pivoted = latest.groupBy(*week).agg(F.min("se").alias("se"), *feed.disease_columns(latest, []))
        _append(pivoted, weeks_dir, batch_id, "geocode", n_buckets)

    _run(
        best.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    )
    return newest(_log(spark, weeks_dir, FEED_WEEKS), week).select(
        *week, "se", "dengue", "chikungunya", "zika", (F.col("dengue") + F.col("chikungunya") + F.col("zika")).alias("total")
    )
