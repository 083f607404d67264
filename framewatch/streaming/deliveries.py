"""Each message of a topic once, however often and however late it is read again.

The offsets that were read are kept as intervals. Offsets of a topic partition are
dealt to stripes by their remainder, so many tasks share one partition, and in
each stripe a topic without gaps is a single interval. State therefore grows with
the number of gaps and not with the number of messages.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

STRIPES = 64
#: The state store that operators with several kinds of state need.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: A micro-batch stores what it changed, not the whole state again.
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

#: Half-open intervals of ``offset div stripes``, in order.
STATE_SCHEMA = T.StructType([T.StructField(name, T.ArrayType(T.LongType())) for name in ("starts", "ends")])


def with_places(starts: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The intervals after adding single places that they don't hold yet."""
    first, last = np.concatenate((starts, places)), np.concatenate((ends, places + 1))
    order = np.argsort(first)
    first, last = first[order], last[order]
    apart = first[1:] != last[:-1]
    return first[np.append(True, apart)], last[np.append(apart, True)]


def unread(starts: np.ndarray, ends: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Positions in ``places`` of those outside all intervals, each place once."""
    distinct, first = np.unique(places, return_index=True)
    before = np.searchsorted(starts, distinct, "right") - 1
    held = before >= 0
    held[held] = distinct[held] < ends[before[held]]
    return np.sort(first[~held])


class _Unread(StatefulProcessor):
    """Passes on the rows of one stripe that were not read before."""

    def __init__(self, offset: str, stripes: int, columns: list[str]):
        self.offset, self.stripes, self.columns = offset, stripes, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.intervals = handle.getValueState("intervals", STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(x, np.int64) for x in self.intervals.get() or ([], []))
        for batch in rows:
            places = batch[self.offset].to_numpy() // self.stripes
            new = unread(starts, ends, places)
            if len(new):
                starts, ends = with_places(starts, ends, places[new])
                yield batch.iloc[new][self.columns]
        self.intervals.update((starts.tolist(), ends.tolist()))

    def close(self) -> None:
        pass


def stripe_of(offset: str = "offset", stripes: int = STRIPES) -> Column:
    """The stripe of a message's offset. Rows dealt by topic, partition and stripe are where their state is."""
    return F.pmod(F.col(offset), F.lit(stripes))


def first_deliveries(rows: DataFrame, offset: str = "offset", stripes: int = STRIPES) -> DataFrame:
    """The rows of a stream whose ``(topic, partition, offset)`` was not read before.

    Rows pass through Python, so leave out columns that nobody needs. ``stripes`` is
    fixed by the first run of a checkpoint.
    """
    times = [f.name for f in rows.schema if isinstance(f.dataType, T.TimestampType)]
    packed = rows.withColumns({c: F.unix_micros(c) for c in times})  # pandas would take them for local times
    columns = packed.columns

    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    rows.sparkSession.conf.set(CHANGELOG, "true")
    # Spark plans this operator in a worker that lacks the files added to the session.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    groups = packed.withColumn("_stripe", stripe_of(offset, stripes)).groupBy("topic", "partition", "_stripe")
    once = groups.transformWithStateInPandas(_Unread(offset, stripes, columns), packed.schema, "Append", "None")
    return once.withColumns({c: F.timestamp_micros(c) for c in times})
