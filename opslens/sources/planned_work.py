"""Planned-work spreadsheet exports: ';' separated CSV files with Russian headers.

Every column is read as text.  The three schedule columns are required; host,
host group and description columns are optional and become null when a file
lacks them.  Each row gets a ``work_id`` derived from its file and cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spreadsheet headers and the column names used for them: plan name, plan item
# (which holds the schedule text) and work start time.
HEADER_COLUMNS = {
    "Наименование ПГ": "plan_name",
    "Наименование пункта ПГ": "item_text",
    "Время начала работ": "work_start",
}
OPTIONAL_COLUMNS = ["host", "hostgroup", "description"]


def read_planned_work_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read ``;`` CSV exports into the planned-work table layout.

    Quoted cells may hold ``;`` and line breaks.  ``encoding`` names the files'
    character set (for example ``windows-1251``; legacy charsets need
    ``spark.sql.legacy.javaCharsets=true``).
    """
    raw = (spark.read.option("sep", ";").option("header", True).option("multiLine", True)
           .option("quote", '"').option("escape", '"').option("encoding", encoding)
           .option("inferSchema", False).csv(path))
    cols = {c.strip(): c for c in raw.columns}
    missing = [h for h in HEADER_COLUMNS if h not in cols]
    if missing:
        raise ValueError(f"planned-work export lacks columns: {missing}")
    selected = [F.col(f"`{cols[h]}`").alias(name) for h, name in HEADER_COLUMNS.items()]
    for name in OPTIONAL_COLUMNS:
        selected.append(F.col(f"`{cols[name]}`").alias(name) if name in cols
                        else F.lit(None).cast("string").alias(name))
    source = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1)
    rows = raw.select(source.alias("source_file"), *selected)
    # Files are read in parallel and small ones share a task, so a row's position
    # in its file is not known; the id is derived from the file and the cells,
    # which gives repeated rows one id.
    cells = ["source_file", "plan_name", "item_text", "work_start", *OPTIONAL_COLUMNS]
    work_id = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000")) for c in cells])
    return rows.select(
        work_id.alias("work_id"), "source_file", F.lit(None).cast("string").alias("row_number"),
        "plan_name", "item_text", "work_start", "host", "hostgroup", "description",
        F.lit(None).cast("string").alias("executor"))
