"""Structured Streaming versions of the crash and traffic ingest.

Each job reads its source table as a file stream, keeps progress and operator state in a
checkpoint folder, and writes through ``foreachBatch``:

* appending jobs write every micro-batch into its own ``batch_id=<n>`` folder with
  overwrite, so a batch replayed after a restart replaces its own output instead of
  duplicating it;
* aggregating jobs run in update mode and merge each batch's changed groups into a stored
  table; only the slices that hold them are written again, and all become visible at once.

No watermark is set: late reports must still update their day or hour, and the grouped
state is bounded by the calendar and the street network, not by the stream length. The
dedupe jobs keep every key seen, which exactly-once delivery per key needs. State lies in
RocksDB, on the executors' disks, unless the session names another state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadlens.functions.geometry import make_point
from roadlens.functions.scoring import severity
from roadlens.operators.spatial import CellIndex, closest_edges
from roadlens.plans.staging import CRASH_DATE_FORMAT, stage_collisions
from roadlens.plans.store import TableStore

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Slices of a totals table without a time column.
KEY_SLICES = 64
TRAFFIC_KEY = ["request_id", "segment_id", "count_ts", "direction"]
FACT_COLUMNS = ["collision_id", "crash_date", "crash_time", "crash_point", "segment_id",
                "persons_injured", "persons_killed"]


def read_stream(spark: SparkSession, table_path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A file stream over a Parquet table (file or folder of part files), with its own schema.

    The path is passed as a one-name glob (its last character as a class), which the file
    stream accepts whether the table is a single file or a folder of part files.
    """
    path = table_path.rstrip("/")
    schema = spark.read.parquet(path).schema
    pattern = f"{path[:-1]}[{path[-1]}]"
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(pattern))


def read_batches_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 100) -> DataFrame:
    """A file stream over a folder written one ``batch_id=<n>`` sub-folder per micro-batch."""
    schema = spark.read.parquet(folder).schema
    return (spark.readStream.schema(schema).option("basePath", folder)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(f"{folder}/batch_id=*"))


def _run_available(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    unset = spark.conf.get(STATE_STORE_CONF, None) is None
    if unset:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if unset:
            spark.conf.unset(STATE_STORE_CONF)
    query.awaitTermination()


def match_rows(batch: DataFrame, index: CellIndex) -> DataFrame:
    """The fact columns of every located report row, with its own nearest driveable segment or null."""
    staged = stage_collisions(batch).withColumn("_row", F.monotonically_increasing_id())
    cand = closest_edges(staged.select("_row", "lon", "lat"), index)
    best = cand.groupBy("_row").agg(F.min(F.struct("distance", "segment_id")).alias("_b"))
    return staged.join(best, "_row", "left").select(
        "collision_id", "crash_date", "crash_time",
        make_point(F.col("lon"), F.col("lat")).alias("crash_point"),
        F.col("_b.segment_id").alias("segment_id"), "persons_injured", "persons_killed")


def stream_geocode_collisions(spark: SparkSession, source: str, index: CellIndex, fact_path: str,
                              quarantine_path: str, checkpoint: str) -> DataFrame:
    """Stage and geocode arriving reports; append matches to the fact, the rest to quarantine.

    The quarantine holds ``collision_id, reason`` for rows missing a coordinate and for rows
    with no driveable segment within the radius. A batch is matched once for both outputs.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = match_rows(batch, index).persist()
        no_coord = batch.where(F.col("latitude").isNull() | F.col("longitude").isNull()).select(
            F.col("collision_id").cast("long"), F.lit("missing_coordinate").alias("reason"))
        no_segment = rows.where(F.col("segment_id").isNull()).select(
            "collision_id", F.lit("no_segment_in_radius").alias("reason"))
        rows.where(F.col("segment_id").isNotNull()).write.mode("overwrite").parquet(f"{fact_path}/batch_id={batch_id}")
        no_coord.unionByName(no_segment).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        rows.unpersist()

    _run_available(spark, read_stream(spark, source).writeStream.foreachBatch(write), checkpoint)
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)


def _merge_totals(store: TableStore, name: str, keys: list[str], sums: list[str]):
    """foreachBatch writer adding a batch's per-key sums into the stored totals table.

    Each merged version records the micro-batch it includes; a batch replayed after a
    restart finds itself already applied and changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        applied = store.fingerprint(name)
        if applied is not None and applied.startswith("batch-") and int(applied[6:]) >= batch_id:
            return
        store.merge_slices(
            name, batch.select(*keys, *[F.col(c).cast("long").alias(c) for c in sums]), F.pmod(F.xxhash64(*keys), F.lit(KEY_SLICES)),
            lambda old, new: old.unionByName(new).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]), f"batch-{batch_id}")
    return write


def stream_corridor_severity_totals(spark: SparkSession, fact_path: str, store: TableStore,
                                   checkpoint: str) -> DataFrame:
    """Running casualty totals per segment over the streamed fact rows.

    Row totals are summed per micro-batch and merged into the stored table; distinct
    crashes are counted from a streaming dedupe of (segment, crash id) whose state
    remembers the pairs already counted.
    """
    rows = read_batches_stream(spark, fact_path)
    per_batch = rows.select(
        "segment_id", F.lit(1).alias("report_count"), F.lit(0).alias("crash_count"),
        F.coalesce("persons_injured", F.lit(0)).alias("persons_injured"),
        F.coalesce("persons_killed", F.lit(0)).alias("persons_killed"),
        F.coalesce(severity(F.col("persons_killed"), F.col("persons_injured")), F.lit(0)).alias("severity_score"))
    firsts = rows.select("segment_id", "collision_id").dropDuplicates(["segment_id", "collision_id"]).select(
        "segment_id", F.lit(0).alias("report_count"), F.lit(1).alias("crash_count"),
        F.lit(0).alias("persons_injured"), F.lit(0).alias("persons_killed"), F.lit(0).alias("severity_score"))
    sums = ["report_count", "crash_count", "persons_injured", "persons_killed", "severity_score"]
    merge = _merge_totals(store, "stream_corridor_severity_totals", ["segment_id"], sums)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge(batch.groupBy("segment_id").agg(*[F.sum(c).alias(c) for c in sums]), batch_id)

    _run_available(spark, per_batch.unionByName(firsts).writeStream.foreachBatch(write), checkpoint)
    return store.load("stream_corridor_severity_totals")


def stream_daily_crash_counts(spark: SparkSession, source: str, store: TableStore,
                              checkpoint: str) -> DataFrame:
    """Report counts and injuries per crash day and reported borough, late reports included."""
    rows = read_stream(spark, source)
    daily = rows.groupBy(F.try_to_date("crash_date", CRASH_DATE_FORMAT).alias("crash_date"), "borough").agg(
        F.count("*").alias("report_count"), F.sum("number_of_persons_injured").alias("injured"))

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select("crash_date", "borough", F.col("report_count").cast("long"), F.col("injured").cast("long"))
        _replace_groups(store, "stream_daily_crash_counts", fresh, ["crash_date", "borough"], month_slice("crash_date"))

    _run_available(spark, daily.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return store.load("stream_daily_crash_counts")


def month_slice(time: str) -> Column:
    """Months since year 0, so that late rows rewrite only the months they belong to; 0 without a time."""
    return F.coalesce(F.year(time) * 12 + F.month(time), F.lit(0))


def _replace_groups(store: TableStore, name: str, fresh: DataFrame, keys: list[str], slice_of: Column) -> None:
    """Replace the groups present in ``fresh`` by their new values, in the slices that hold them."""
    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        same = F.struct(*[old[k] for k in keys]).eqNullSafe(F.struct(*[new[k] for k in keys]))
        return old.join(new, same, "left_anti").unionByName(new)

    store.merge_slices(name, fresh, slice_of, merge)


def stream_dedupe_collisions(spark: SparkSession, source: str, out_path: str, checkpoint: str) -> DataFrame:
    """Deliver each collision id once: later reports of a seen id are dropped."""
    rows = read_stream(spark, source).dropDuplicates(["collision_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    _run_available(spark, rows.writeStream.foreachBatch(write), checkpoint)
    return spark.read.parquet(out_path).drop("batch_id")


def stream_traffic_volume_hourly(spark: SparkSession, source: str, store: TableStore,
                                 checkpoint: str) -> DataFrame:
    """Hourly volume per segment and direction from deduplicated count rows, in any order."""
    rows = read_stream(spark, source).dropDuplicates(TRAFFIC_KEY)
    valid = rows.where(F.col("volume").isNotNull() & (F.col("volume") >= 0))
    hour_start = F.make_timestamp_ntz(F.year("count_ts"), F.month("count_ts"), F.dayofmonth("count_ts"),
                                      F.hour("count_ts"), F.lit(0), F.lit(0))
    hourly = valid.groupBy("segment_id", "direction", hour_start.alias("hour_start")).agg(
        F.count("*").alias("bins"), F.sum("volume").alias("volume"))
    keys = ["segment_id", "direction", "hour_start"]

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*keys, F.col("bins").cast("long"), F.col("volume").cast("long"))
        _replace_groups(store, "stream_traffic_volume_hourly", fresh, keys, month_slice("hour_start"))

    _run_available(spark, hourly.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return store.load("stream_traffic_volume_hourly")
