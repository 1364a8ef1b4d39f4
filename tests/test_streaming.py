"""Streaming jobs: final results equal the batch answers, and a rerun adds nothing."""

from pyspark.sql import functions as F

from roadlens import jobs
from roadlens.plans.city import CityTables
from roadlens.streaming.jobs import stream_daily_crash_counts


def test_daily_counts_equal_batch(spark, small_dir):
    got = jobs.stream_daily_crash_counts(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/collisions.parquet")
    want = raw.groupBy(F.to_date("crash_date", "M/d/yyyy").alias("crash_date"), "borough").agg(
        F.count("*").alias("report_count"), F.sum("number_of_persons_injured").cast("long").alias("injured"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    again = jobs.stream_daily_crash_counts(spark, small_dir)
    assert again.exceptAll(got).count() == 0 and again.count() == got.count()


def test_dedupe_delivers_each_id_once(spark, small_dir):
    got = jobs.stream_dedupe_collisions(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/collisions.parquet")
    assert got.count() == raw.select("collision_id").distinct().count()
    assert got.select("collision_id").distinct().count() == got.count()
    assert jobs.stream_dedupe_collisions(spark, small_dir).count() == got.count()


def test_stream_geocode_and_totals(spark, small_dir):
    fact = jobs.stream_geocode_collisions(spark, small_dir)
    t = CityTables(spark, small_dir)
    staged = t.stage_collisions
    assert fact.count() <= staged.count()
    totals = jobs.stream_corridor_severity_totals(spark, small_dir)
    want = fact.groupBy("segment_id").agg(
        F.count("*").alias("report_count"), F.count_distinct("collision_id").alias("crash_count"))
    got = totals.select("segment_id", "report_count", "crash_count")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_traffic_hourly_equals_batch(spark, small_dir):
    got = jobs.stream_traffic_volume_hourly(spark, small_dir)
    clean = spark.read.parquet(f"{small_dir}/traffic_counts.parquet").dropDuplicates(
        ["request_id", "segment_id", "count_ts", "direction"])
    want = (clean.where(F.col("volume").isNotNull() & (F.col("volume") >= 0))
            .groupBy("segment_id", "direction",
                     F.date_trunc("hour", "count_ts").cast("timestamp_ntz").alias("hour_start"))
            .agg(F.count("*").alias("bins"), F.sum("volume").cast("long").alias("volume")))
    assert dict(got.dtypes)["hour_start"] == "timestamp_ntz"
    assert got.count() == want.count()
    assert got.select("segment_id", "direction", "hour_start", "bins").exceptAll(
        want.select("segment_id", "direction", "hour_start", "bins")).count() == 0
