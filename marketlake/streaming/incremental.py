"""Incremental loads and refreshes with Structured Streaming.

Every job reads a table as a file stream with its declared schema and does its
work in ``foreachBatch``, with progress kept in a checkpoint under the cluster's
shared folder. Each batch's writes replace partitions keyed by the batch id or
by month, so a batch replayed after a failure replaces what it wrote before
and a restart neither loses nor double counts rows.

Rollups never read raw rows again. Each batch adds its totals by group, and the number of ids
that no earlier batch had for that group, which Spark's state store knows by key. A late document
so costs what it adds, however old its month. At the end of a run, the months that its batches
touched are published anew from those totals. No watermark is used: it would drop late documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import leading_day, month_key, month_label, utc_date
from marketlake.operators.latest import latest_per_key
from marketlake.operators.rollups import merged_sentiment, month_key_of_label, sentiment_totals
from marketlake.plans.ingest import FEED_SPECS, load_responses, loaded_records
from marketlake.plans.publish import (
    DAILY_SCHEMA,
    MONTHLY_SCHEMA,
    RECOMMENDATIONS_SCHEMA,
    recommendations_result,
)
from marketlake.plans.quotes import BAR_FIELDS, bar_versions
from marketlake.sources.sinks import lake_root, path_exists, read_back, source_key, write_table
from marketlake.sources.tables import SCHEMAS, bound, table_path

# Reference SQL for the response monitor's final counts.
STREAMING_RESPONSE_MONITOR_SQL = """
SELECT feed, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day, status, count(*) AS responses,
  CAST(count(*) FILTER (WHERE body = '') AS BIGINT) AS empty_bodies
FROM feed_responses GROUP BY ALL
"""

UPSERT_SCHEMA = (
    "ticker STRING, day DATE, is_extended_hours BOOLEAN, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume BIGINT, loaded_at TIMESTAMP, _id STRING, month_key INT"
)
PROGRESS_SCHEMA = "kind STRING, batch_id BIGINT"
MONITOR_SCHEMA = "feed STRING, fetch_day DATE, status INT, responses BIGINT, empty_bodies BIGINT"


def _path_exists(spark: SparkSession, path: str) -> tuple[bool, bool]:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return False, False
    return True, fs.getFileStatus(jvm_path).isDirectory()


FILES_PER_BATCH = 64
GROUP_TASK_ROWS = 200_000


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote earlier in the same batch."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def stream_table(spark: SparkSession, root: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read a table as a stream of its files, ``files_per_batch`` at a time.

    A table that is one file is streamed from its folder with a file-name filter.
    """
    path = table_path(root, table)
    reader = bound(spark.readStream, root, table).option("maxFilesPerTrigger", files_per_batch)
    if path is None:
        return reader.load()
    exists, is_dir = _path_exists(spark, path)
    if exists and not is_dir:
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)


def job_dir(spark: SparkSession, root: str, job: str) -> str:
    """Folder of a streaming job's outputs and progress, one per job and source."""
    tag = hashlib.sha1(source_key(root).encode("utf-8")).hexdigest()[:12]
    return f"{lake_root(spark, root)}/streams/{job}-{tag}"


def checkpoint_path(spark: SparkSession, root: str, job: str) -> str:
    """Progress of ``job``, kept beside its output so that the two always move together."""
    return f"{job_dir(spark, root, job)}/_checkpoint"


def run_available(stream: DataFrame, checkpoint: str, batch_fn, output_mode: str = "append", on_disk: bool = False) -> None:
    """Process everything available now, batch by batch, then stop.

    With ``on_disk``, state that grows with the data is kept on the executors' disks."""
    writer = (
        stream.writeStream.foreachBatch(batch_fn)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    if on_disk:
        conf.set(STATE_STORE, ON_DISK)
    try:
        query = writer.start()  # takes the settings of this moment
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _month_filter(months: list) -> Column:
    known = [m for m in months if m is not None]
    cond = F.col("month_key").isin(*known) if known else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col("month_key").isNull()
    return cond


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _first_of_group(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Each id of a group once over all batches."""
    return stream.where(F.col("_id").isNotNull()).dropDuplicates([*keys, "_id"])


def _dealt(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows dealt by ``keys`` over a task for each ``GROUP_TASK_ROWS``.

    Nearly every row may be a group of its own, and an aggregate keeps the groups of its task in
    memory; a task that reads a whole file split would keep millions."""
    return rows.repartition(max(1, -(-rows.count() // GROUP_TASK_ROWS)), *keys)


def _refresh_rollup(
    spark: SparkSession, root: str, job: str, period: str, period_of: Column, month_of: Column, schema: str, files_per_batch: int
) -> DataFrame:
    """Bring a sentiment rollup by ``period``, company and media up to date and return it.

    ``parts`` holds the totals of each batch and the new ids of each batch, as two kinds of rows.
    A replayed batch replaces its own. Months count as published only once their partitions are
    written, so a run that stops before that leaves them to the next one."""
    base, keys = job_dir(spark, root, job), [period, "company", "media"]
    parts, out_path, progress = f"{base}/parts", f"{base}/published", f"{base}/progress"
    rows = stream_table(spark, root, "social_sentiments", files_per_batch).withColumn(period, period_of)

    def keep(kind: str, totals: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        def batch_fn(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist(StorageLevel.DISK_ONLY)
            try:
                found = totals(_dealt(batch, keys)).withColumn("month_key", month_of)
                write_table(found, f"{parts}/kind={kind}/batch_id={batch_id}", replace="table")
            finally:
                batch.unpersist()

        return batch_fn

    ids = _first_of_group(rows.select(*keys, "_id"), keys)
    count = F.count(F.lit(1)).alias("observations")
    run_available(ids, f"{base}/_checkpoint_ids", keep("ids", lambda batch: batch.groupBy(*keys).agg(count)), on_disk=True)
    rows = rows.select(*keys, "mention", "positiveMention", "negativeMention", "positiveScore", "negativeScore", "score")
    run_available(rows, f"{base}/_checkpoint", keep("totals", lambda batch: sentiment_totals(batch, *keys)))
    if not path_exists(spark, parts):
        return spark.createDataFrame([], schema)
    empty = spark.createDataFrame([], SCHEMAS["social_sentiments"]).withColumn(period, period_of)
    stored = sentiment_totals(empty, *keys).withColumn("month_key", month_of).schema.add("observations", "long").add("kind", "string").add("batch_id", "long")
    stored = spark.read.schema(stored).parquet(parts)
    done = {r.kind: r.batch_id for r in read_back(spark, progress, PROGRESS_SCHEMA).collect()}
    fresh = reduce(Column.__or__, ((F.col("kind") == kind) & (F.col("batch_id") > done.get(kind, -1)) for kind in ("ids", "totals")))
    months = [r.month_key for r in stored.where(fresh).select("month_key").distinct().collect()]
    if months:
        latest = stored.where(fresh).groupBy("kind").agg(F.max("batch_id").alias("batch_id")).collect()
        result = merged_sentiment(_dealt(stored.where(_month_filter(months)), [*keys, "month_key"]), *keys, "month_key")
        write_table(result, out_path, ["month_key"], replace="partitions")
        done |= {r.kind: r.batch_id for r in latest}
        write_table(spark.createDataFrame(list(done.items()), PROGRESS_SCHEMA), progress, replace="table")
    return read_back(spark, out_path, schema)


def incremental_daily_sentiment(
    spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keep the published daily sentiment table current as documents arrive, late ones included."""
    day = leading_day(F.col("atTime"))
    return _refresh_rollup(spark, root, "daily_sentiment", "date", day, month_key(F.col("date")), DAILY_SCHEMA, files_per_batch)


def incremental_monthly_sentiment(
    spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keep the published monthly sentiment table current as documents arrive, late ones included."""
    month = month_label(leading_day(F.col("atTime")))
    return _refresh_rollup(spark, root, "monthly_sentiment", "month", month, month_key_of_label("month"), MONTHLY_SCHEMA, files_per_batch)


def incremental_monthly_recommendations(
    spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keep the published monthly recommendation listing current as rows arrive.

    The listing has a row for each document, so a batch adds a part to the months that it touches
    and reads nothing again."""
    job = "monthly_recommendations"
    out_path = f"{job_dir(spark, root, job)}/published"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        rows = recommendations_result(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_table(rows, out_path, ["month_key", "batch_id"], replace="partitions")

    stream = stream_table(spark, root, "recommendations", files_per_batch)
    run_available(stream, checkpoint_path(spark, root, job), batch_fn)
    return read_back(spark, out_path, f"{RECOMMENDATIONS_SCHEMA}, batch_id BIGINT").drop("batch_id")


def upsert_quote_bars(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Merge arriving price bars into a table holding the latest version of each bar.

    A batch reads only the target's month partitions it touches, merges its bars
    into them by key (latest loaded_at, then larger _id), stages the merged
    months and then replaces those partitions. Merging is idempotent, so a
    replayed batch gives the same table.
    """
    job = "upsert_quote_bars"
    base = job_dir(spark, root, job)
    target = f"{base}/bars"
    keys = ["ticker", "day", "is_extended_hours"]
    columns = [*keys, *BAR_FIELDS, "loaded_at", "_id"]

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        incoming = bar_versions(batch).select(*columns).withColumn("month_key", month_key(F.col("day")))
        incoming = incoming.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            months = [r[0] for r in incoming.select("month_key").distinct().collect()]
            if not months:
                return
            staging = f"{base}/staging/batch_id={batch_id}"
            # A complete staging is left from a stop while its months replaced those of the
            # target, which may lack rows since; the staged months have them all.
            resumed = path_exists(spark, f"{staging}/_SUCCESS")
            if not resumed:
                current = read_back(spark, target, UPSERT_SCHEMA).where(_month_filter(months))
                merged = latest_per_key(
                    incoming.unionByName(current), keys, [*BAR_FIELDS, "month_key"], count_as=None
                ).select(*columns, "month_key")
                write_table(merged, staging, replace="table")
            staged = read_back(spark, staging, UPSERT_SCHEMA)
            write_table(staged, target, ["month_key"], replace="partitions")
            if not resumed:
                _remove_own_folder(spark, staging)
        finally:
            incoming.unpersist()

    stream = stream_table(spark, root, "quotes", files_per_batch)
    run_available(stream, checkpoint_path(spark, root, job), batch_fn)
    return read_back(spark, target, UPSERT_SCHEMA).drop("month_key")


def incremental_ingest(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Load landed responses into the raw tables as they arrive, batch by batch.

    Records and rejects are partitioned by batch id as well as run, so a
    replayed batch replaces its own output; the union over batches equals one
    batch load of all responses.
    """
    job = "ingest"
    lake = job_dir(spark, root, job)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        load_responses(spark, batch, lake, batch_id=batch_id)

    stream = stream_table(spark, root, "feed_responses", files_per_batch)
    run_available(stream, checkpoint_path(spark, root, job), batch_fn)
    parts = [
        loaded_records(spark, lake, feed, batched=True).select(
            "response_id", "pos", "feed", "run_id", "request_ticker"
        )
        for feed in FEED_SPECS.values()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def streaming_response_monitor(
    spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Responses and empty bodies per feed, UTC fetch day and status, kept current as rows stream in.

    A streaming aggregation keeps one count per group in its state store (groups
    are bounded by feeds x days x statuses); each batch rewrites the small
    result table in full.
    """
    job = "response_monitor"
    out_path = f"{job_dir(spark, root, job)}/counts"
    counts = stream_table(spark, root, "feed_responses", files_per_batch).groupBy(
        "feed", utc_date(F.col("fetched_at")).alias("fetch_day"), "status"
    ).agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.when(F.col("body") == "", 1).otherwise(0)).cast("long").alias("empty_bodies"),
    )

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, out_path, replace="table")

    run_available(counts, checkpoint_path(spark, root, job), batch_fn, output_mode="complete")
    return read_back(spark, out_path, MONITOR_SCHEMA)
