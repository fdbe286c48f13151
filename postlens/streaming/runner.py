"""Starting and draining streaming queries.

Every query gets its own checkpoint folder. Stateful operators keep state
in RocksDB (on local disk, snapshotted into the checkpoint), so state far
larger than memory survives; the state partition count is fixed by the
first run and recorded in the checkpoint.
"""

from __future__ import annotations

import contextlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def sub(folder: str, *parts: str) -> str:
    """A path under a job folder (works for local paths and URIs)."""
    if "://" in folder:
        return "/".join([folder.rstrip("/"), *parts])
    return os.path.join(folder, *parts)


@contextlib.contextmanager
def stream_settings(spark: SparkSession, state_partitions: int | None = None):
    """Settings captured by queries started inside the block.

    ``state_partitions`` (default: the cluster's default parallelism) sets
    how many state partitions a new stateful query gets; RocksDB becomes
    the state store unless the session already names one.
    """
    wanted = {"spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism)}
    if spark.conf.get(STATE_STORE, None) is None:
        wanted[STATE_STORE] = ROCKSDB
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments (default: drain what is
    available now, in as many micro-batches as the source limits allow)."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_foreach(df: DataFrame, handler, checkpoint: str, output_mode: str, trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``handler(batch_df, batch_id)``."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def last_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The last trigger that a query completed, from its checkpoint; null
    before the first. Each completed trigger leaves one file there."""
    try:
        done = spark.read.format("binaryFile").load(sub(checkpoint, "commits", "[0-9]*")).select("path")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return done.agg(F.max(F.regexp_extract("path", r"(\d+)(\.compact)?$", 1).cast("bigint"))).first()[0]


def start_files(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a parquet table; the sink's commit log makes a
    replayed micro-batch land once."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, trigger).start(path)


def drain(*queries: StreamingQuery) -> None:
    """Wait for queries started with an available-now trigger to finish;
    a failed query raises its error."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def serve(*queries: StreamingQuery, poll_seconds: float = 1.0) -> None:
    """Block while continuously triggered queries run; when any of them
    stops, stop the others and raise its error, if it failed. Only these
    queries are watched, not others of the same session."""
    try:
        while all(q.isActive for q in queries):
            queries[0].awaitTermination(poll_seconds)
    finally:
        failed = [q.exception() for q in queries if not q.isActive and q.exception() is not None]
        for q in queries:
            if q.isActive:
                q.stop()
    if failed:
        raise failed[0]
