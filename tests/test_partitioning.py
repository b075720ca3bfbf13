"""Results do not depend on shuffle partition counts, input order or the session time zone."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from opslens.operators import problems as ops
from opslens.plans import inventory, maintenance, problems
from opslens.sources import sinks
from opslens.sources.sinks import report_csv_sink
from opslens.sources.tables import Tables

JOBS = [problems.problems_from_events, problems.flapping_triggers, problems.top_noisy_hosts,
        problems.problem_counts_cube, inventory.entity_search, maintenance.planned_work_targets,
        maintenance.maintenance_match]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_with_other_partition_counts(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(job(spark, sf001).collect(), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_latest_event_ignores_input_order(spark, sf001):
    events = Tables(spark, sf001).trigger_events
    shuffled = events.repartition(11).sortWithinPartitions("eventid", ascending=False)
    a = sorted(ops.latest_event_per_trigger(events).collect())
    b = sorted(ops.latest_event_per_trigger(shuffled).collect())
    assert a == b


ZONE_JOBS = [problems.current_problems, problems.trigger_state_at, problems.problem_counts_cube,
             maintenance.maintenance_board_legacy, maintenance.range_week_grid,
             maintenance.planned_work_windows]


@pytest.mark.parametrize("job", ZONE_JOBS, ids=lambda j: j.__name__)
def test_same_result_in_any_session_time_zone(spark, sf001, job):
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    def rows():
        df = job(spark, sf001)
        cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType)
                else F.col(f.name) for f in df.schema.fields]
        return sorted(df.select(*cols).collect(), key=repr)

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = rows()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        b = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == b


def test_report_files_follow_the_owners_sizes(spark, tmp_path):
    rows = [("large", f"row {i}") for i in range(1000)] + [(f"small {i}", "row") for i in range(60)] + [(None, "row")]
    path = report_csv_sink(spark.createDataFrame(rows, "owner string, text string").withColumn("folder", F.col("owner")),
                           str(tmp_path / "report"), partition_by=["folder"], rows_per_file=100)
    files = {}
    for file in Path(path).glob("folder=*/*.csv"):
        files.setdefault(file.parent.name, []).append(len(file.read_text().splitlines()) - 1)
    assert len(files) == 62 and sum(map(sum, files.values())) == len(rows)
    assert 5 < len(files.pop("folder=large")) <= 10 and all(own == [1] for own in files.values())


def test_report_folders_on_a_mounted_disk_equal_those_of_sparks_writer(spark, tmp_path, monkeypatch):
    owners = ["a b", "a/b:c", "x=1%{y}[z]^'\"#*?\\", "new\nline", "é", "", None]
    texts = ['say "no"', "semi;colon", "two\nlines", " blank ", "back\\slash", "", None, "ü"]
    rows = [(owner, number, text) for owner in owners for number, text in enumerate(texts)]
    report = spark.createDataFrame(rows, "owner string, number int, text string")

    def written(name):
        path = report_csv_sink(report, str(tmp_path / name), columns=["text", "number"], partition_by=["owner"])
        report_csv_sink(report.where("number = 1"), path, columns=["text", "number"], partition_by=["owner"], mode="append")
        with pytest.raises(AnalysisException):
            report_csv_sink(report, path, partition_by=["owner"])
        assert (Path(path) / "_SUCCESS").exists()
        return sorted((file.parent.name, sorted(file.read_bytes().split(b"\n"))) for file in Path(path).glob("*/*.csv"))

    ours = written("ours")
    assert not list((tmp_path / "ours").glob("*/.*"))  # Spark's writer leaves a checksum file beside each file
    monkeypatch.setattr(sinks, "mounted_path", lambda *_: None)
    assert ours == written("sparks") and len({folder for folder, _ in ours}) == 6
