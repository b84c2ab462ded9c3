"""Writers for the typed tables: partitioned Parquet, key upserts and CSV snapshots.

Partitioned tables are written with dynamic partition overwrite: a write
replaces exactly the partitions (days) it carries and leaves every other day
untouched, so a reload of a date range rewrites only that range. Upserts
merge a batch into the days that it or older versions of its rows stand on, and
keep, per key, the newest rows.
Merged data is checkpointed into the shared folder first, which cuts its
lineage from the table being replaced and lets a lost executor recompute from
the checkpoint instead of from the overwritten files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuppa.functions.exprs import filter_range
from cuppa.session import shared_dir
from cuppa.sources import files


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to the shared folder only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = shared_dir(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` replacing exactly the partitions it holds (dynamic overwrite).

    Rows are first rebalanced on the partition column: each day is gathered
    into few tasks (so a day gets a few large files instead of one small file
    per upstream task), while adaptive execution splits a day too large for one
    task across several.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def _days(df: DataFrame, partition_col: str) -> set:
    """The distinct days of ``df``: a row a day at most."""
    return {row[0] for row in df.select(partition_col).distinct().collect()}


def write_days(df: DataFrame, path: str, partition_col: str, days: set) -> None:
    """Make ``df`` the content of ``days`` of a table; a day without rows is overwritten with an empty file."""
    write_partitioned(df, path, partition_col)
    for day in days - _days(df, partition_col) if days else ():
        folder = "__HIVE_DEFAULT_PARTITION__" if day is None else day
        df.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_col}={folder}")


def replace_days(df: DataFrame, path: str, partition_col: str, start=None, end=None) -> None:
    """Make ``df`` the content of the days from ``start`` to ``end`` of a table, and keep all other days.

    Without bounds the whole table is replaced. A day in the range that has no
    rows any more is overwritten with an empty file.
    """
    if start is None and end is None:
        df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy(partition_col).parquet(path)
        return
    before = read_table(df.sparkSession, path, df.schema)
    stored = set() if before is None else _days(filter_range(before, partition_col, start, end), partition_col)
    write_days(df, path, partition_col, stored)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole (unpartitioned) table, e.g. a catalogue snapshot or a report."""
    df.write.mode("overwrite").parquet(path)


def run_side_by_side(spark: SparkSession, writes: Iterable[Callable[[], object]], at_once: int = 4) -> None:
    """Run writes or counts that don't depend on each other, a few at once: the last tasks of one leave cores for the next."""
    with ThreadPoolExecutor(at_once) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]:
            done.result()


def read_table(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Read a written table with a known schema; None when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def latest_rows(key: list[str], ts: str = "fetched_at", distinct_on: list[str] | None = None
                ) -> Callable[[DataFrame], DataFrame]:
    """Reducer keeping, per key, all rows of the greatest ``ts`` (e.g. every line of
    the newest fetch of an order), each ``distinct_on`` combination once."""
    def reduce(df: DataFrame) -> DataFrame:
        newest = df.groupBy(*key).agg(F.max(ts).alias(ts))
        kept = df.join(newest, key + [ts], "left_semi")
        return kept.dropDuplicates(distinct_on) if distinct_on else kept.dropDuplicates()
    return reduce


def upsert_partitions(spark: SparkSession, path: str, batch: DataFrame, partition_col: str,
                      reduce: Callable[[DataFrame], DataFrame], key: list[str] | None = None,
                      reduced: bool = False) -> set:
    """Merge ``batch`` into the partitioned table at ``path`` and return the days that were rewritten.

    The batch's own days are merged with it by ``reduce``. A newer version of a
    row may stand on another day than the stored one; with ``key``, the days on
    which the table holds the batch's keys are found first (a scan of the key
    columns alone) and rewritten as well. Without it, the partition column must
    be part of what identifies a row. Replaying a batch after a failure gives the
    same table, because ``reduce`` keeps the newest version of each key whichever
    copy it sees. A batch that is ``reduced`` already is the first content of a
    new table as it stands.
    """
    if not files.exists(spark, path):
        write_partitioned(batch if reduced else reduce(batch), path, partition_col)
        return _days(read_table(spark, path, batch.schema), partition_col)
    ensure_checkpoint_dir(spark)
    batch = batch.checkpoint(eager=True)
    existing, days = read_table(spark, path, batch.schema), _days(batch, partition_col)
    if key:
        days |= _days(existing.join(batch.select(*key).distinct(), key, "left_semi"), partition_col)
    day = F.col(partition_col)
    touched = day.isin([d for d in days if d is not None]) | (day.isNull() if None in days else F.lit(False))
    result = reduce(existing.where(touched).unionByName(batch)).checkpoint(eager=True)
    write_days(result, path, partition_col, days)
    return days


def run_stamp(now: datetime | None = None) -> str:
    """Run timestamp used to name snapshots and reports, e.g. 20250831_203708."""
    return (now or datetime.now(timezone.utc)).strftime("%Y%m%d_%H%M%S")


_CSV = {"header": True, "escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": '""'}


def write_csv_snapshot(df: DataFrame, out_dir: str, prefix: str, stamp: str | None = None) -> str:
    """Write ``df`` as one header CSV named ``<prefix>_<stamp>.csv`` with a UTF-8 byte-order mark.

    One task writes the file, on any file system, with the mark in front of the
    first column's name; the file is then moved out of its work folder. Outer
    blanks stay, an empty text is quoted and a null is not. Timestamps are
    ISO-8601 instants with offset.
    """
    spark = df.sparkSession
    target = f"{out_dir.rstrip('/')}/{prefix}_{stamp or run_stamp()}.csv"
    work = f"{out_dir.rstrip('/')}/_work_{uuid.uuid4().hex}"
    marked = df.withColumnRenamed(df.columns[0], "\ufeff" + df.columns[0])
    marked.repartition(1).write.options(**_CSV).csv(work)
    part = next(name for name in files.names(spark, work) if name.startswith("part-"))
    files.move(spark, f"{work}/{part}", target)
    files.remove_own_folder(spark, work)
    return target


def read_newest_csv_snapshot(spark: SparkSession, folder: str, prefix: str, schema,
                             zone: str | None = None) -> DataFrame:
    """Rows of the ``<prefix>_<stamp>.csv`` in ``folder`` with the greatest stamp; older files are not read.

    The name decides, not the time the file was written. With ``zone``, a column
    ``snapshot_ts`` holds the instant that the stamp means there. A folder
    without snapshots gives no rows.
    """
    found = [name for name in files.names(spark, folder) if re.fullmatch(rf"{re.escape(prefix)}_\d{{8}}_\d{{6}}\.csv", name)]
    newest = max(found, default=None)
    rows = read_csv_snapshot(spark, f"{folder.rstrip('/')}/{newest}", schema) if found else spark.createDataFrame([], schema)
    if zone is None:
        return rows
    stamp = newest and datetime.strptime(newest[len(prefix) + 1:-4], "%Y%m%d_%H%M%S").replace(tzinfo=ZoneInfo(zone))
    return rows.withColumn("snapshot_ts", F.lit(stamp).cast("timestamp"))


def read_csv_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a snapshot written by :func:`write_csv_snapshot` with its schema (byte-order mark skipped)."""
    # Spark takes a field that equals nullValue for null, so it must not be the empty text here.
    return spark.read.schema(schema).options(**_CSV | {"emptyValue": "", "nullValue": "\x00"}).option(
        "multiLine", True).csv(path)
