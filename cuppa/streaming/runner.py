"""Stream plumbing shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cuppa.session import shared_dir
from cuppa.sources import files
from cuppa.sources.schemas import RAW_SCHEMAS


def stream_feed(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed feed as a file stream with its declared schema.

    A feed landed as a folder of part files is streamed file by file; a feed
    landed as one ``<name>.parquet`` file in ``base_dir`` is picked out of that
    folder by name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if files.is_folder(spark, path):
        return reader.parquet(path)
    if not files.exists(spark, base_dir):
        raise FileNotFoundError(base_dir)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The job's output folder: the one given, else a new one in the shared folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/streams/{job}-{uuid.uuid4().hex[:12]}"


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
