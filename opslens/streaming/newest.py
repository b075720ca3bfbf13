"""Keyed state of the problem board: the newest event of each trigger."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT = "clock long, ns int, eventid long, value int, acknowledged int, severity int, name string"
FIELDS = [field.split()[0] for field in EVENT.split(", ")]
ORDER_FIELDS = 3  # clock, ns, eventid

# Python workers may lack the packages of the process that starts the job, so this module's code travels along.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _newest_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep one event per trigger of each Arrow batch, so a flapping trigger sends few rows to its task."""
    for batch in batches:
        keys = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("eventid", "ns", "clock", "objectid")]
        order = np.lexsort(keys)
        last = np.ones(len(order), bool)
        last[:-1] = keys[3][order][1:] != keys[3][order][:-1]
        yield batch.take(pa.array(order[last]))


def changed_triggers(events: DataFrame) -> DataFrame:
    """Stream of triggers whose newest event changed, with that event.

    The state of a trigger is its newest event and the batch that brought it.
    Repeated events and events older than the held one change nothing.
    """
    # All rows of a batch have the same time. Of an event's copies the first to come is held, so later ones rank lower.
    batch = -F.unix_micros(F.current_timestamp())
    newest = F.max(F.struct(*FIELDS[:ORDER_FIELDS], "_batch", "objectid", *FIELDS[ORDER_FIELDS:]))
    # The aggregate sorts its input by trigger: dealt out first, that is a task's share and not a whole file.
    rows = events.select("objectid", *FIELDS).mapInArrow(_newest_of_each, f"objectid long, {EVENT}").repartition("objectid")
    return (rows.withColumn("_batch", batch).groupBy("objectid").agg(newest.alias("newest"))
            .where(F.col("newest._batch") == batch).select("newest.*").drop("_batch"))
