"""Throttle events so that each key raises at most one alert per cooldown period."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqgauge.functions.clock import (
    MICROSECOND,
    MINUTE,
    truncate_to_period,
    period_index_col,
    period_start,
)

COOLDOWN = 10 * MINUTE

_Batches = Iterator[pa.RecordBatch]


def apply_cooldown(
    events: DataFrame,
    key: str,
    prior_alerts: DataFrame | None = None,
    cooldown: timedelta = COOLDOWN,
) -> DataFrame:
    """Return the events that raise an alert: those more than `cooldown` after their key's previous alert.

    `events` has at most one row per `key` and `alert_time`; `prior_alerts` holds alerts raised before those events.
    Suppressed events do not extend the cooldown, so each alert depends on the previous one, which a window
    function cannot express. The only step that scales with traffic, sorting timestamps, is therefore distributed
    over time buckets one cooldown wide. The sequential scan of a key takes one binary search per bucket (144 per
    day for a ten-minute cooldown, regardless of traffic) and holds only one batch of buckets in memory at a time.
    """
    if prior_alerts is not None:
        cooldown_ends = prior_alerts.groupBy(key).agg(
            (F.max("alert_time") + F.lit(cooldown)).alias("quiet_until")
        )
        is_eligible = F.col("quiet_until").isNull() | (
            F.col("alert_time") > F.col("quiet_until")
        )
        events = (
            events.join(cooldown_ends, key, "left")
            .filter(is_eligible)
            .select(*events.columns)
        )
    buckets = events.groupBy(
        F.col(key).alias("key"),
        truncate_to_period("alert_time", cooldown).alias("cell"),
    ).agg(
        F.sort_array(F.collect_list(period_index_col("alert_time", MICROSECOND))).alias(
            "ticks"
        )
    )
    alerts = (
        buckets.repartition("key")
        .sortWithinPartitions("key", "cell")
        .mapInArrow(
            _make_cooldown_scanner(cooldown // MICROSECOND), "key string, tick bigint"
        )
        .select(
            F.col("key").alias(key),
            period_start(F.col("tick"), MICROSECOND).alias("alert_time"),
        )
    )
    return events.join(alerts, [key, "alert_time"], "left_semi").select(*events.columns)


def _make_cooldown_scanner(cooldown_ticks: int) -> Callable[[_Batches], _Batches]:
    def scan_partition(batches: _Batches) -> _Batches:
        current_key, cooldown_end = None, -1
        for batch in batches:
            keys, alert_ticks = [], []
            ticks = batch["ticks"].values.to_numpy()
            offsets = batch["ticks"].offsets.to_pylist()
            for key, start, end in zip(batch["key"].to_pylist(), offsets, offsets[1:]):
                if key != current_key:
                    current_key, cooldown_end = key, -1
                index = start + ticks[start:end].searchsorted(
                    cooldown_end, side="right"
                )
                if index < end:
                    keys.append(key)
                    alert_ticks.append(ticks[index])
                    cooldown_end = ticks[index] + cooldown_ticks
            yield pa.record_batch(
                {
                    "key": pa.array(keys, pa.string()),
                    "tick": pa.array(alert_ticks, pa.int64()),
                }
            )

    return scan_partition
