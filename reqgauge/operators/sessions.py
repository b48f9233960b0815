"""Sessionize requests by caller IP."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqgauge.functions.clock import MINUTE, truncate_to_period
from reqgauge.functions.measures import breaches_sla
from reqgauge.operators.skew import prepare_for_skew_join
from reqgauge.schemas import SERVER_ERROR

_SESSION_KEYS = ("ip", "started_at", "ended_at")


def caller_sessions(logs: DataFrame, max_gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Return one row per session, splitting each IP's requests at gaps over `max_gap`. Break timestamp ties by id.

    A gateway may send a third of all requests in one unbounded session, so individual requests are never sorted.
    A time slot of length `max_gap` cannot contain a longer gap, so sessions are derived from each slot's first
    and last request. Requests are then aggregated by session and endpoint.
    """
    slotted = logs.withColumn("slot", truncate_to_period("request_time", max_gap))
    request_time = F.col("request_time")
    start_id, end_id = (
        F.when(request_time == F.col(boundary), F.col("id"))
        for boundary in ("started_at", "ended_at")
    )
    per_endpoint = (
        slotted.join(
            prepare_for_skew_join(_assign_slots_to_sessions(slotted, max_gap)),
            ["ip", "slot"],
        )
        .groupBy(*_SESSION_KEYS, "endpoint")
        .agg(
            F.min(start_id).alias("first_id"),
            F.max(end_id).alias("last_id"),
            F.max_by("status", end_id).alias("exit_status"),
            F.count("*").alias("total_requests"),
            F.count_if(F.col("status") == SERVER_ERROR).alias("error_count"),
            F.count_if(breaches_sla()).alias("sla_breach_count"),
        )
    )
    sessions = per_endpoint.groupBy(*_SESSION_KEYS).agg(
        F.min("first_id").alias("first_id"),
        F.min_by("endpoint", "first_id").alias("entry_endpoint"),
        F.max_by("endpoint", "last_id").alias("exit_endpoint"),
        F.max_by("exit_status", "last_id").alias("exit_status"),
        F.sum("total_requests").alias("total_requests"),
        F.count("*").alias("distinct_endpoints"),
        F.sum("error_count").alias("error_count"),
        F.sum("sla_breach_count").alias("sla_breach_count"),
    )
    return sessions.select("first_id", *sessions.drop("first_id").columns)


def _assign_slots_to_sessions(slotted: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return the session start and end for each IP and time slot.

    Window partitions hold one row per slot, so their size is bounded by the time range.
    """
    ip_window = Window.partitionBy("ip").orderBy("slot")
    session_window = Window.partitionBy("ip", "visit")
    return (
        slotted.groupBy("ip", "slot")
        .agg(F.min("request_time").alias("first"), F.max("request_time").alias("last"))
        .withColumn(
            "after_pause",
            F.col("first") > F.lag("last").over(ip_window) + F.lit(max_gap),
        )
        .withColumn("visit", F.count_if("after_pause").over(ip_window))
        .withColumns(
            {
                "started_at": F.min("first").over(session_window),
                "ended_at": F.max("last").over(session_window),
            }
        )
        .select("slot", *_SESSION_KEYS)
    )
