"""Tables that merge on read, and the problem board and message counts served from them."""

from pyspark.sql import functions as F

from opslens.plans import problems, streams
from opslens.sources.tables import Tables
from opslens.streaming import runner
from opslens.streaming.merged import MergedTable
from opslens.streaming.newest import changed_triggers

AS_OF = 1767225600


def counter(path, **how):
    return MergedTable(str(path), "word string, n long, least long", {"n": F.sum, "least": F.min}, **how)


def test_many_batches_merge_to_the_same_table(spark, tmp_path):
    table, expected = counter(tmp_path, buckets=4), {}
    assert table.read(spark).collect() == []
    for batch in range(20):
        rows = [(f"w{(batch * i) % 23}", i, batch - i) for i in range(batch % 5)]
        frame = spark.createDataFrame(rows, "word string, n long, least long")
        table.add(frame, batch)
        if batch == 7:
            table.add(frame, batch)  # the same batch again, as after a failure
        for word, n, least in rows:
            have = expected.get(word, (0, least))
            expected[word] = (have[0] + n, min(have[1], least))
        if batch in (0, 9, 19):
            assert {r.word: (r.n, r.least) for r in table.read(spark).collect()} == expected
    pieces = table._pieces(spark)
    assert len(pieces) < 4 * 3 * 4  # buckets, pieces of one level, levels


def test_a_batch_writes_only_the_buckets_of_its_keys(spark, tmp_path):
    table = counter(tmp_path)
    frame = lambda words: spark.createDataFrame([(word, 1, 1) for word in words], "word string, n long, least long")
    table.add(frame([f"w{i}" for i in range(500)]), 0)
    again = counter(tmp_path)  # as after a restart
    again.add(frame(["w7"]), 1)
    count = lambda version: len(list(tmp_path.glob(f"rows/{version}-*/bucket=*")))
    assert (count(0), count(1)) == (64, 1) and not (tmp_path / "merged").exists()
    assert again.read(spark).where("n = 2").first().word == "w7"


def _snapshot(spark, source, base):
    tables = Tables(spark, source)
    for name in ("triggers", "host_items", "hosts"):
        getattr(tables, name).write.parquet(f"{base}/{name}.parquet")
    return tables


def test_served_board_follows_every_batch(spark, sf0001, tmp_path):
    base, out = str(tmp_path / "snapshot"), str(tmp_path / "board")
    tables = _snapshot(spark, sf0001, base)
    parts = tables.trigger_events.randomSplit([1.0, 1.0, 1.0], seed=5)
    parts.append(parts[0].limit(40))  # repeated events
    new = dict(source=0, object=0, clock=AS_OF - 60, ns=0, acknowledged=0, severity=4, name="made-up problem")
    firing = tables.triggers.where("value = 1").select(F.col("triggerid").alias("objectid"))
    for value, eventid in ((1, 10**12), (0, 2 * 10**12)):  # every firing trigger fails again, then recovers
        columns = {**new, "value": value, "eventid": eventid, "clock": new["clock"] + 1 - value}
        parts.append(firing.select("*", *[F.lit(v).alias(k) for k, v in columns.items() if k != "eventid"],
                                   (F.col("objectid") + eventid).alias("eventid")))
    query = None
    for number, part in enumerate(parts):
        part.select(tables.trigger_events.columns).select(
            [F.col(f.name).cast(f.dataType) for f in tables.trigger_events.schema]).coalesce(1).write.mode(
            "append").parquet(f"{base}/trigger_events.parquet")
        if query is None or number == 3:  # stop once and go on from the checkpoint
            if query:
                query.stop()
            query = streams.current_problem_stream(spark, base, out_dir=out, processing_time="1 second")
        query.processAllAvailable()
        expected = sorted(problems.current_problems(spark, base).collect())
        assert sorted(streams.served_problems(spark, out, AS_OF).collect()) == expected
        assert bool(expected) == (number < len(parts) - 1)
    query.stop()


def test_message_counts_are_served_while_the_stream_runs(spark, sf0001, tmp_path):
    base, out = str(tmp_path / "snapshot"), str(tmp_path / "out")
    messages = Tables(spark, sf0001).landed_messages
    for part in (messages, messages.limit(30).withColumn("message_id", F.col("message_id") - 10**9)):
        part.coalesce(1).write.mode("append").parquet(f"{base}/landed_messages.parquet")
        query = streams.message_redelivery_dedup(spark, base, out_dir=out, processing_time="1 second")
        query.processAllAvailable()
        query.stop()
        so_far = Tables(spark, base).landed_messages
        expected = so_far.groupBy("path", "body").agg(F.min("message_id"), F.min("received_at"), F.count("*"))
        assert sorted(streams.distinct_messages(spark, out).collect()) == sorted(expected.collect())


def test_only_changed_triggers_leave_the_keyed_state(spark, tmp_path):
    fields = "eventid long, objectid long, clock long, ns int, value int, acknowledged int, severity int, name string"
    event = lambda eventid, trigger, clock, name="made up for the test": (eventid, trigger, clock, 0, 1, 0, 3, name)
    land = lambda rows: spark.createDataFrame(rows, fields).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    batches, query = [], None
    for rows in ([event(1, 7, 100), event(2, 7, 200), event(2, 7, 200), event(3, 8, 100, None), event(4, None, 100)],
                 [event(2, 7, 200), event(1, 7, 100), event(5, 8, 90), event(6, 8, None)],  # copies and older events
                 [event(7, 7, 200), event(8, 8, 99)]):
        land(rows)
        changed = changed_triggers(runner.stream_parquet(spark, f"{tmp_path}/in", fields))
        query = runner.run(runner.batch_stream(changed, lambda batch, _: batches.append(
            {(r.objectid, r.eventid, r.clock, r.name) for r in batch.collect()}), f"{tmp_path}/checkpoint"))
    made_up = "made up for the test"
    assert [b for b in batches if b] == [{(7, 2, 200, made_up), (8, 3, 100, None), (None, 4, 100, made_up)},
                                         {(7, 7, 200, made_up)}]
    # Millions of triggers may change in a batch, so none may cost a call of Python.
    assert query.lastProgress["stateOperators"][0]["operatorName"] == "stateStoreSave"
