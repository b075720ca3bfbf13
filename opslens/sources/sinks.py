"""Writers: Parquet tables (optionally partitioned) and ';' CSV reports."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import and_
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of one owner's report file; some 100 MB.
ROWS_PER_FILE = 500_000

CSV_OPTIONS = {"sep": ";", "quoteAll": "true", "escape": '"'}
#: Characters that Spark writes as %XX in the name of a partition's folder.
ESCAPED_IN_FOLDERS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{[\]^]""")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path``.

    Output paths are write-once: an existing table is never overwritten or
    pruned (``mode="append"`` adds rows to it).  Jobs write to a new path per
    run, so re-running a job on the same input yields an identical new table.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(df: DataFrame, path: str, **kwargs) -> DataFrame:
    """Write ``df`` and return the written table, so later steps start from storage."""
    write_table(df, path, **kwargs)
    return df.sparkSession.read.parquet(path)


def packed_by_owner(rows: DataFrame, owner: list[str], rows_per_file: int) -> DataFrame:
    """Deal rows to write tasks by size: small owners share a task, large ones span several.

    An owner of up to ``rows_per_file`` rows stays in one task, so its folder gets
    one file.  The number of tasks follows the counted rows; there is one for each
    core at least, because creating many folders takes longer than writing them.
    """
    counts = rows.groupBy(*[F.col(name).alias(f"_{name}") for name in owner]).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // rows_per_file))
    large = counts.where(F.col("_rows") > rows_per_file)  # no more than there are tasks
    same = reduce(and_, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in owner])
    pieces = F.coalesce(F.ceil(F.col("_rows") / rows_per_file), F.lit(1))
    piece = F.pmod(F.xxhash64(*[F.col(f"`{name}`") for name in rows.columns]), pieces)
    task = F.pmod(F.xxhash64(*owner) + piece, F.lit(tasks)).cast("int")
    return rows.join(F.broadcast(large), same, "left").repartitionById(tasks, task).select(rows.columns)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a mounted disk; None on any other file system."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return name.toUri().getPath() if urlsplit(files.getUri().toString()).scheme == "file" else None


def _folder(owner: list[str], values: tuple[str | None, ...]) -> str:
    return "/".join(
        f"{name}=" + (ESCAPED_IN_FOLDERS.sub(lambda found: f"%{ord(found[0]):02X}", value) if value
                      else "__HIVE_DEFAULT_PARTITION__") for name, value in zip(owner, values))


def _write_folders(root: str, owner: list[str], header: bytes, run: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{run}.csv"
        unfinished = f".{name}.{task.taskAttemptId()}"
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        for values, own in groupby(rows, key=lambda row: row[:-1]):
            folder = f"{root}/{_folder(owner, values)}"
            os.makedirs(folder, exist_ok=True)
            with open(f"{folder}/{unfinished}", "wb") as file:
                file.write(header)
                file.writelines(row[-1] + b"\n" for row in own)
            os.replace(f"{folder}/{unfinished}", f"{folder}/{name}")  # a repeated task replaces its own file
        yield from ()
    return write


def write_csv_folders(rows: DataFrame, root: str, owner: list[str]) -> None:
    """Write each owner's rows, dealt to tasks before, as CSV into its folder on a mounted disk.

    Folders, header and lines are those of Spark's CSV writer.  That writer
    starts processes to set the rights of each folder and file on such a disk,
    which takes far longer than writing a small owner's rows.
    """
    columns = [name for name in rows.columns if name not in owner]
    names = rows.sparkSession.range(1).select(F.to_csv(F.struct(*[F.lit(c).alias(c) for c in columns]), CSV_OPTIONS))
    header = names.first()[0].encode() + b"\n"
    folders = [F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")).alias(f"owner_{i}") for i, name in enumerate(owner)]
    line = F.to_csv(F.struct(*[F.col(f"`{name}`") for name in columns]), CSV_OPTIONS).cast("binary").alias("line")
    (rows.select(*folders, line).sortWithinPartitions(*[f"owner_{i}" for i in range(len(owner))])
     .mapInArrow(_write_folders(root, owner, header, uuid.uuid4().hex), "done boolean")
     .write.format("noop").mode("overwrite").save())


def report_csv_sink(report: DataFrame, path: str, columns: list[str] | None = None,
                    mode: str = "errorifexists", partition_by: list[str] | None = None,
                    rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write a report as UTF-8 ';' CSV with a header, every field quoted.

    ``columns`` fixes the column order; the default writes a new report and
    fails on an existing path, ``append`` adds rows after an earlier write.
    ``partition_by`` writes one folder per value (for example per owner), with
    one file for some ``rows_per_file`` rows.
    """
    if columns:
        keep = list(columns) + [c for c in (partition_by or []) if c not in columns]
        report = report.select(*keep)
    def save(rows: DataFrame, mode: str, finished: bool = True) -> None:
        writer = rows.write.mode(mode).options(**CSV_OPTIONS, header=True, encoding="UTF-8")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", finished).csv(path)

    if not partition_by:
        save(report, mode)
        return path
    rows = packed_by_owner(report, partition_by, rows_per_file)
    root = mounted_path(report.sparkSession, path)
    if root is None:
        save(rows, mode)
    else:  # Spark checks and makes the report's folder, and marks it as finished in the end
        save(report.limit(0), mode, finished=False)
        write_csv_folders(rows, root, partition_by)
        save(report.limit(0), "append")
    return path
