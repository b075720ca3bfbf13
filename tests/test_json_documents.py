"""What counts as one valid JSON document, and where alert sessions end."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from opslens.functions.text import is_json_document
from opslens.operators.alerts import alert_storm_sessions


def test_documents(spark):
    cases = {'{"a": 1, "a": 2}': True, '{"a": [1, "]"]}': True, "[]": True, '{"a": 1} more': False, '{"a": 1}{"b": 2}': False,
             '{"a": 1': False, "plain text": False, "": False, '{"a": 1}, {"b": 2}': False}
    rows = spark.createDataFrame([(text,) for text in cases], "body string")
    assert {r.body: r.ok for r in rows.withColumn("ok", is_json_document(F.col("body"))).collect()} == cases


def test_large_document(spark):
    text = F.concat(F.lit('{"a": "'), F.repeat(F.lit("x"), 140_000_000), F.lit('"}'))
    assert spark.range(1).select(is_json_document(text)).first()[0]


def test_a_gap_of_full_length_ends_a_session(spark):
    start = datetime(2026, 1, 5, 12)
    times = [start, start + timedelta(minutes=9, seconds=59), start + timedelta(minutes=19, seconds=59)]
    rows = spark.createDataFrame([(t,) for t in times], "received_at timestamp").withColumn(
        "env", F.from_json(F.lit('{"receiver": "r", "alerts": []}'), "receiver string, alerts array<struct<status: string>>"))
    found = [(r.session_end - r.session_start, r.envelopes) for r in
             alert_storm_sessions(rows).orderBy("session_start").collect()]
    assert found == [(timedelta(minutes=19, seconds=59), 2), (timedelta(minutes=10), 1)]
