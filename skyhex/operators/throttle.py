"""Throttle events to at most one per key per interval."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    pmod,
    sort_array,
    timestamp_micros,
    unix_micros,
)

from skyhex.functions.clock import micros


def throttle(events: DataFrame, key: str, time: str, cooldown: timedelta) -> DataFrame:
    """Emit each key's first timestamp, then each one more than ``cooldown`` after the last emitted.

    Returns the key, the timestamp and ``number``, a 1-based sequence number within the key.

    Each selection depends on the previous one, so a key is scanned sequentially. To keep the scan
    short, events are pre-aggregated in parallel into a sorted array of distinct timestamps per
    minute. The scan holds one Arrow batch at a time and skips a minute based on its last timestamp.
    """
    cooldown_micros = micros(cooldown)

    def throttle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, seq_num, cooldown_end = None, 0, None
        for batch in batches:
            ts_lists = batch.column("instants")
            timestamps = ts_lists.values.to_numpy()
            offsets = ts_lists.offsets.to_pylist()
            emitted = []
            for row_idx, row_key in enumerate(batch.column(key).to_pylist()):
                minute_ts = timestamps[offsets[row_idx] : offsets[row_idx + 1]]
                if cooldown_end is None or row_key != current_key:
                    current_key = row_key
                    seq_num = 0
                    cooldown_end = minute_ts[0] - 1
                while minute_ts[-1] > cooldown_end:
                    next_ts = minute_ts[
                        minute_ts.searchsorted(cooldown_end, side="right")
                    ]
                    seq_num = seq_num + 1
                    cooldown_end = next_ts + cooldown_micros
                    emitted.append((row_idx, next_ts, seq_num))
            indices, times, seq_nums = (
                np.array(emitted, dtype=np.int64).reshape(-1, 3).T
            )
            yield pa.record_batch(
                {key: batch[key].take(indices), time: times, "number": seq_nums}
            )

    epoch_us = unix_micros(time)
    key_type = events.schema[key].dataType.simpleString()
    return (
        events.filter(col(time).isNotNull())
        .groupBy(
            key,
            (epoch_us - pmod(epoch_us, micros(timedelta(minutes=1)))).alias("minute"),
        )
        .agg(sort_array(collect_set(epoch_us)).alias("instants"))
        .repartition(key)
        .sortWithinPartitions(key, "minute")
        .mapInArrow(
            throttle_partition, f"{key} {key_type}, {time} bigint, number bigint"
        )
        .withColumn(time, timestamp_micros(time))
    )
