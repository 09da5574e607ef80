"""Where results are written, and how.

Published and loaded tables go under a *lake root*: one folder per source root
under a base, so that two sources never mix their outputs. The base is the
Spark setting ``spark.marketlake.lake.root`` when given, otherwise a folder
under the cluster's shared ``spark.checkpoint.dir``, or under the warehouse if that is
unset, so a later session finds the same tables.

Partitioned writes replace partitions dynamically: re-running a job replaces
what it wrote for the same partitions and leaves the others alone. A full
publication replaces the whole table.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAKE_ROOT_CONF = "spark.marketlake.lake.root"

# Version of the stored layout and meaning of the lake's tables and stream progress.
# Raise it whenever either changes, so that new code never resumes from, or reads
# back, folders written under the old rules.
LAYOUT_VERSION = 2

#: Most rows of a table that are written by up to ``SMALL_TABLE_TASKS`` tasks whatever their keys.
SMALL_TABLE_ROWS = 500_000
SMALL_TABLE_TASKS = 64
#: A larger load gets a task for so many rows, up to so many tasks, since each row may need a folder of its own.
LOAD_TASK_ROWS, MOST_LOAD_TASKS = SMALL_TABLE_ROWS // SMALL_TABLE_TASKS, 2_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for tables that outlive a session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    # Spark gives each application a checkpoint folder of its own; the warehouse stays.
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def source_key(root: str) -> str:
    """One name for a source root: a URI as it is, a local path made absolute, and any format but Parquet."""
    name = root.rstrip("/") if re.match(r"[A-Za-z][\w+.-]*:", root) else os.path.abspath(root)
    return name if getattr(root, "format", "parquet") == "parquet" else f"{name}#{root.format}"


def lake_root(spark: SparkSession, source_root: str) -> str:
    """Root folder of the tables that jobs write for the data under ``source_root``.

    Each source gets its own folder under the lake base, so ids that repeat
    across sources never mix.
    """
    explicit = spark.conf.get(LAKE_ROOT_CONF, None)
    base = explicit.rstrip("/") if explicit else f"{shared_dir(spark)}/marketlake-lake"
    tag = hashlib.sha1(source_key(source_root).encode("utf-8")).hexdigest()[:12]
    return f"{base}/{tag}-v{LAYOUT_VERSION}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...] = (),
    replace: str = "partitions",
    most_rows: int | None = None,
) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    ``replace="partitions"`` overwrites only the partitions present in ``df``;
    ``replace="table"`` replaces the whole table; ``replace="none"`` appends.
    The row count is observed during the write, so it costs no extra pass.
    ``most_rows`` is a bound of it, if the caller has one.
    """
    obs = Observation()
    if partition_by and most_rows is not None and most_rows <= SMALL_TABLE_ROWS:
        # Adaptive execution would leave few bytes to a few tasks, each writing hundreds of folders.
        df = df.repartition(max(1, min(SMALL_TABLE_TASKS, most_rows)), *partition_by)
    elif partition_by and most_rows is not None:
        # Neighbouring folders go to one task; the rows' own keys let a hot folder go to several.
        own = [c for c in ("response_id", "pos") if c in df.columns]
        df = df.repartitionByRange(min(MOST_LOAD_TASKS, -(-most_rows // LOAD_TASK_ROWS)), *partition_by, *own)
    elif partition_by:
        # Cluster rows by their folder before writing: a folder gets one file when
        # small, and adaptive execution splits a hot folder over several tasks,
        # instead of every task writing a small file into every folder it meets.
        df = df.hint("rebalance", *partition_by)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    mode = "append" if replace == "none" else "overwrite"
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        overwrite_mode = "dynamic" if replace == "partitions" else "static"
        writer = writer.option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def _partition(column: str, value: str | None) -> str:
    """The name that Spark gives a partition's folder."""
    escaped = re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c.group()):02X}", value or "__HIVE_DEFAULT_PARTITION__")
    return f"{column}={escaped}"


def _files(spark: SparkSession, path: str, partition_by: list[str], runs: list[str | None], feeds: tuple[str, ...]) -> set[str]:
    """The data files that ``runs`` have in a table, found by the names of their folders alone."""
    literal = lambda text: re.sub(r"([*?{}\[\],\\])", r"\\\1", text)
    own = {"run_id": runs, "feed": feeds}
    levels = ["{" + ",".join(literal(_partition(c, v)) for v in own[c]) + "}" if c in own else "*" for c in partition_by]
    pattern = spark._jvm.org.apache.hadoop.fs.Path("/".join([literal(path), *levels, "part-*"]))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return {status.getPath().toString() for status in found or ()}


def write_runs(
    df: DataFrame, path: str, partition_by: list[str], runs: list[str | None], feeds: tuple[str, ...] = (), most_rows: int | None = None
) -> int:
    """Write all that ``runs`` have in a table, replacing what they had there.

    In a table partitioned by ``feed`` too, that is what they had of ``feeds``. A run's folders are
    found by their names, so a load costs the same whatever other runs have stored. A partition
    that an earlier try filled and this one does not is left without rows."""
    spark = df.sparkSession
    empty = spark.createDataFrame([], df.drop(*partition_by).schema)
    if len(runs) == 1 and partition_by[0] == "run_id":
        folder = f"{path}/{_partition('run_id', runs[0])}"
        written = write_table(df.drop("run_id"), folder, partition_by[1:], "table", most_rows)
        if not written and partition_by[1:]:  # leaves the schema, for a table that has no other run
            empty.write.mode("overwrite").parquet("/".join([folder, *(f"{c}=__HIVE_DEFAULT_PARTITION__" for c in partition_by[1:])]))
        return written
    before = _files(spark, path, partition_by, runs, feeds)
    written = write_table(df, path, partition_by, most_rows=most_rows)
    if before:
        kept = before & _files(spark, path, partition_by, runs, feeds)
        for folder in {file.rsplit("/", 1)[0] for file in kept}:
            empty.write.mode("overwrite").parquet(folder)
    return written


def of_runs(rows: DataFrame, runs: list[str | None]) -> DataFrame:
    """The rows of ``runs``, read from their partitions alone."""
    known = [run for run in runs if run is not None]
    return rows.where(F.col("run_id").isin(known) | (F.col("run_id").isNull() if None in runs else F.lit(False)))


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table this library wrote; ``schema`` keeps partition column types exact, and a
    table that was never written is then empty."""
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
