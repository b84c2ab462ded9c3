"""Written intermediate tables, bounded membership filters, and batches for Arrow functions."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuppa.session import shared_dir

#: Rows that Spark sends to Python at once. Its default of 10,000 is far too many for whole texts.
BATCH_ROWS = 1_000
#: Text bytes that one vectorised step works on; bounds the memory of a task.
STEP_BYTES = 1 << 18


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the cluster's shared folder that no other run uses; removed when this process ends."""
    path = f"{shared_dir(spark)}/cuppa-{name}-{uuid.uuid4().hex}"
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def remove() -> None:
        try:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
        except Exception:  # the JVM has ended before this process
            return

    atexit.register(remove)
    return path


def small_batches(spark: SparkSession) -> None:
    """Bound the rows per Arrow batch for this session, unless it already asks for fewer."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    Cuts the lineage: a lost executor costs the later steps nothing, and
    expensive rows are computed once however often they are used.
    """
    small_batches(df.sparkSession)
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_steps(batches: Iterator[pa.RecordBatch], column: str = "text",
               step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of one piece hold about ``step_bytes`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes) // step_bytes).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def _bit_positions(keys: np.ndarray, bits: int) -> np.ndarray:
    """Three bit positions for every 64-bit key."""
    x = keys.astype(np.uint64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    step = (x >> np.uint64(32)) | np.uint64(1)
    return np.stack([(x + np.uint64(i) * step) % np.uint64(bits) for i in range(3)])


class KeyFilter:
    """A Bloom filter of fixed size over long keys.

    It only spares work: rows it lets through are still joined with the real
    keys, so its false positives cost time and never change a result. Its size
    does not depend on the data.
    """

    BITS = 1 << 24

    def __init__(self, words: np.ndarray) -> None:
        self.words = words

    @classmethod
    def of(cls, keys: DataFrame) -> KeyFilter:
        """Build from a DataFrame with one long column; the driver receives the filter, never the keys."""
        name, bits = keys.columns[0], cls.BITS

        def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = np.zeros(bits // 64, np.uint64)
            for batch in batches:
                at = _bit_positions(batch[0].to_numpy(zero_copy_only=False), bits).ravel()
                np.bitwise_or.at(words, (at // np.uint64(64)).astype(np.int64), np.uint64(1) << (at % np.uint64(64)))
            used = np.flatnonzero(words)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(words[used].view(np.int64))], ["word", "bits"])

        parts = keys.select(F.col(name)).where(F.col(name).isNotNull()).mapInArrow(positions, "word long, bits long")
        found = parts.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        words = np.zeros(bits // 64, np.uint64)
        words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False where a key is certainly absent."""
        at = _bit_positions(keys, self.BITS)
        hit = (self.words[(at // np.uint64(64)).astype(np.int64)] >> (at % np.uint64(64))) & np.uint64(1)
        return hit.all(axis=0)

    def column(self, key: Column | str) -> Column:
        """:meth:`may_hold` as a column; false for null keys."""
        @F.pandas_udf("boolean")
        def may_hold(keys: pd.Series) -> pd.Series:
            return pd.Series(self.may_hold(keys.to_numpy(np.int64)))

        key = F.col(key) if isinstance(key, str) else key
        return key.isNotNull() & may_hold(F.coalesce(key, F.lit(0)))
