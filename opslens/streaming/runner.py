"""Structured Streaming plumbing shared by the streaming jobs.

* ``stream_table``      - file stream over one table of a snapshot or landing folder.
* ``stream_parquet``    - file stream over a landing folder with a declared schema.
* ``append_stream``     - exactly-once append to a Parquet table (file sink + checkpoint).
* ``split_stream``      - one micro-batch written to several tables (rows, quarantine);
                          each table gets a ``batch_id`` partition overwritten on
                          replay, so a restart never duplicates or loses rows.
* ``refresh_stream``    - a complete-mode aggregation whose whole result replaces
                          a table after every micro-batch.
* ``upsert_stream``     - an update-mode aggregation merged by key into a
                          versioned table (``v=<batch>``); a replayed batch
                          rewrites its own version from the previous one.
* ``batch_stream``      - each micro-batch handed to a function with its number.

Triggers default to ``availableNow`` (process what has landed, then stop);
pass ``processing_time`` for a continuously running job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opslens.session import DEFAULT_CONF

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, base_dir: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream over the table ``<base_dir>/<name>.parquet``.

    A table stored as a folder of part files (the usual layout) is streamed
    from that folder; a table stored as one file is streamed from its parent
    folder filtered to that file name.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return stream_parquet(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return stream_parquet(spark, base_dir, schema, file_glob=f"{name}.parquet",
                          max_files_per_trigger=max_files_per_trigger)


def stream_parquet(spark: SparkSession, folder: str, schema: str,
                   file_glob: str | None = None, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _trigger(writer, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def append_stream(df: DataFrame, path: str, checkpoint: str,
                  processing_time: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return _trigger(writer, processing_time).start()


def split_stream(df: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]],
                 root: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Write each micro-batch through several transforms into ``<root>/<name>``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch rewrites only the batch folder this query made for it.
        batch = batch.persist()
        for name, fn in outputs.items():
            (fn(batch).write.mode("overwrite")
             .parquet(f"{root}/{name}/batch_id={batch_id}"))
        batch.unpersist()
    writer = df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, processing_time).start()


def read_split(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}").drop("batch_id")


def refresh_stream(df: DataFrame, path: str, checkpoint: str,
                   processing_time: str | None = None,
                   finish: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Complete-mode aggregation; after each micro-batch the table holds the whole result.

    ``finish`` is applied to each batch's complete result before it is
    written, for a roll-up that is cheaper as a batch aggregation than as
    streaming state.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The table is this query's own output; each batch replaces it whole.
        (finish(batch) if finish else batch).write.mode("overwrite").parquet(path)
    writer = (df.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, processing_time).start()


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> str | None:
    """The newest complete ``v=<batch>`` folder under ``root``, if any."""
    jvm = spark.sparkContext._jvm
    root_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = root_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(root_path)] if fs.exists(root_path) else []
    versions = sorted((int(name[2:]) for name in names if name.startswith("v=")), reverse=True)
    for version in versions:
        done = jvm.org.apache.hadoop.fs.Path(f"{root}/v={version}/_SUCCESS")
        if (below is None or version < below) and fs.exists(done):
            return f"{root}/v={version}"
    return None


def upsert_stream(df: DataFrame, root: str, checkpoint: str, key: list[str],
                  processing_time: str | None = None) -> StreamingQuery:
    """Update-mode aggregation merged by ``key`` into ``<root>/v=<batch_id>``.

    Each batch carries only the keys whose aggregate changed; the new version
    is the previous one minus those keys plus the batch.  A replayed batch
    starts again from the version before it, so it is idempotent.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = latest_version(spark, root, below=batch_id)
        merged = batch
        if prev is not None:
            old = spark.read.parquet(prev)
            merged = old.join(batch.select(*key), key, "left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(f"{root}/v={batch_id}")
    writer = (df.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, processing_time).start()


def batch_stream(df: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
                 processing_time: str | None = None) -> StreamingQuery:
    """Hand each micro-batch to ``write_batch`` with its number; the same number may come again after a failure.

    The query holds its keyed state in RocksDB, whatever the session uses.
    """
    spark = df.sparkSession
    own = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    try:
        writer = (df.writeStream.outputMode("update").foreachBatch(write_batch)
                  .option("checkpointLocation", checkpoint))
        return _trigger(writer, processing_time).start()
    finally:
        spark.conf.set(STATE_STORE, own) if own else spark.conf.unset(STATE_STORE)
