"""Compare each streaming query with its batch equivalent, injecting failures before and after a commit."""

import os
from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reqgauge.functions.clock import HOUR, MINUTE
from reqgauge.operators.alerts import alert_replay, health_metric_columns
from reqgauge.operators.cooldown import COOLDOWN
from reqgauge.operators.endpoints import endpoint_risk
from reqgauge.operators.totals import aggregate_totals
from reqgauge.plans.ingest import run_etl
from reqgauge.plans.lineage import rejects_by_line, read_requests_with_lineage
from reqgauge.plans.reports import read_report
from reqgauge.schemas import ALERTS_TABLE, LOGS_TABLE, REQUEST_SCHEMA, RUNS_TABLE
from reqgauge.sources.tableset import TableSet
from reqgauge.streaming import alerts, arrivals, metrics
from reqgauge.streaming.ingest import start_ingest
from reqgauge.streaming.runner import read_request_stream
from tests.support import (
    NOW,
    Outage,
    ago,
    make_arrow_table,
    generate_edge_case_requests,
    collect_multiset,
    group_rows,
    make_csv_line,
    make_logs_df,
    request,
    collect_tuples,
    values,
    write_log,
)

ROWS = generate_edge_case_requests(400)


@contextmanager
def crash(after_commit):
    """Fail the stream just before or just after its next micro-batch is committed to the tables."""
    original_commit = TableSet._commit

    def fail_commit(tables, change):
        if after_commit:
            original_commit(tables, change)
        raise Outage

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        patch.setattr(TableSet, "_commit", fail_commit)
        yield


def backdate(path):
    """Set a file's timestamps back 30 days to simulate a restore from backup."""
    backdated_mtime = os.path.getmtime(path) - timedelta(days=30).total_seconds()
    os.utime(path, (backdated_mtime, backdated_mtime))


class StreamHarness:
    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.location = str(folder / "live")
        self.inbox.mkdir()

    def deliver(self, rows):
        """Write `rows` to a new input file, backdating every file after the first."""
        file_index = len(list(self.inbox.iterdir()))
        pq.write_table(
            make_arrow_table(LOGS_TABLE, rows), self.inbox / f"{file_index}.parquet"
        )
        if file_index:
            backdate(self.inbox / f"{file_index}.parquet")

    def catch_up(self, start_query):
        start_query(
            read_request_stream(self.spark, self.inbox), self.location
        ).awaitTermination()

    def play(self, start_query, rows, order=None):
        """Stream `rows` in three batches with injected failures. If `order` is set, sort by it and split within ties."""
        if order:
            rows = sorted(rows, key=lambda row: (row[order], row["id"]))
        split_points = [
            index
            for index in range(1, len(rows))
            if not order or rows[index][order] == rows[index - 1][order]
        ]
        first_split = split_points[len(split_points) // 3]
        second_split = split_points[2 * len(split_points) // 3]
        self.deliver(rows[:first_split])
        self.catch_up(start_query)
        self.deliver(rows[first_split:second_split])
        for after_commit in (False, True):
            with crash(after_commit):
                self.catch_up(start_query)
        self.deliver(rows[second_split:])
        self.catch_up(start_query)

    def read(self, table):
        return TableSet(self.spark, self.location).read(table)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_minute_metrics(spark, feed):
    feed.play(metrics.start_minute_metrics, ROWS)
    minute_totals_df = aggregate_totals(
        make_logs_df(spark, ROWS), F.window("request_time", "1 minute")
    )
    expected_df = minute_totals_df.select("window.start", *health_metric_columns())
    columns = (
        "minute_start",
        "total_requests",
        "error_rate_pct",
        "avg_execution_time_sec",
        "sla_breach_rate_pct",
    )
    assert collect_multiset(
        feed.read(metrics.MINUTE_METRICS_TABLE), *columns
    ) == collect_multiset(expected_df)


def test_trailing_health_matches_sliding_window(spark, feed):
    rows = [*ROWS, request(ago(days=-1, minutes=20), id=9000)]
    feed.play(metrics.start_trailing_health, rows)
    window_totals_df = aggregate_totals(
        make_logs_df(spark, rows), F.window("request_time", "1 hour", "5 minutes")
    )
    actual = collect_tuples(metrics.read_trailing_health(spark, feed.location))
    assert Counter(row[:-1] for row in actual) == collect_multiset(
        window_totals_df.select("window.end", *health_metric_columns())
    )
    assert all(
        violations == (error_rate > 5) + (avg_latency > 1) + (breach_rate > 10)
        for _, _, error_rate, avg_latency, breach_rate, violations in actual
    )


def test_endpoint_risk(spark, feed):
    feed.play(partial(metrics.start_endpoint_risk, buckets=4), ROWS[1:])
    files_before = set(feed.read(metrics.ENDPOINT_RISK_TABLE).inputFiles())
    feed.deliver(ROWS[:1])
    feed.catch_up(metrics.start_endpoint_risk)

    actual_df = read_report(spark, feed.location, metrics.ENDPOINT_RISK_TABLE)

    assert len(files_before - set(actual_df.inputFiles())) == 1 < len(files_before)
    logs_df = make_logs_df(spark, ROWS)
    assert collect_multiset(actual_df.drop("last_request_at")) == collect_multiset(
        endpoint_risk(logs_df)
    )
    assert collect_multiset(
        actual_df, "endpoint", "last_request_at"
    ) == collect_multiset(logs_df.groupBy("endpoint").agg(F.max("request_time")))


def test_distinct_requests(spark, feed):
    feed.play(
        arrivals.start_distinct_requests,
        ROWS + [{**row, "id": 0, "etl_run_id": "again"} for row in ROWS[:40]],
    )
    assert collect_multiset(feed.read(arrivals.DISTINCT_REQUESTS_TABLE)) == Counter(
        {tuple(row[name] for name in REQUEST_SCHEMA) for row in ROWS}
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_distinct_requests_are_written_in_one_pass_without_caching(
    spark, feed, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    cached_columns = []
    original_persist = dataframe_cls.persist
    monkeypatch.setattr(
        dataframe_cls,
        "persist",
        lambda df: cached_columns.extend(df.columns) or original_persist(df),
    )
    feed.deliver(ROWS[:200])
    feed.deliver(ROWS[100:])

    query = arrivals.start_distinct_requests(
        read_request_stream(spark, feed.inbox, files_per_batch=1), feed.location
    )
    query.awaitTermination()

    assert sorted(progress.numInputRows for progress in query.recentProgress) == [
        200,
        300,
    ]
    assert not cached_columns


@pytest.mark.parametrize("seconds", [(1, 2, 3, 4, 5), (3, 3, 3, 3, 3), (3, 4, 4, 2, 3)])
def test_edge_case_requests_are_deduplicated_regardless_of_processing_time(
    feed, configure, monkeypatch, seconds
):
    configure("spark.sql.shuffle.partitions", 2)
    initial_rows = [
        dict.fromkeys(REQUEST_SCHEMA),
        request(rows_scanned=None, id=1),
        request(rows_scanned=0, id=1),
    ]
    new_rows = [request(endpoint=None), request(endpoint=""), request(time=None)]
    for second, rows in zip(
        seconds,
        [
            initial_rows * 2,
            [],
            initial_rows,
            initial_rows + new_rows[:1],
            initial_rows + new_rows,
        ],
    ):
        monkeypatch.setattr(
            F, "current_timestamp", partial(F.timestamp_seconds, F.lit(second))
        )
        feed.deliver(rows)
        feed.catch_up(arrivals.start_distinct_requests)

    expected = Counter(
        tuple(row[name] for name in REQUEST_SCHEMA) for row in initial_rows + new_rows
    )
    assert collect_multiset(feed.read(arrivals.DISTINCT_REQUESTS_TABLE)) == expected


def test_slow_alerts(feed):
    feed.play(alerts.start_slow_alerts, ROWS, order="request_time")
    last_alert_times, expected = {}, []
    for row in sorted(ROWS, key=lambda row: (row["request_time"], row["id"])):
        endpoint = row["endpoint"]
        time = row["request_time"]
        if row["execution_time"] > 5000 and (
            endpoint not in last_alert_times
            or time - last_alert_times[endpoint] > COOLDOWN
        ):
            last_alert_times[endpoint] = time
            expected.append(
                (row["id"], endpoint, time, row["execution_time"] / 1000, "HIGH")
            )
    assert collect_multiset(feed.read(alerts.SLOW_ALERTS_TABLE)) == Counter(expected)


def test_backlog_is_split_into_batches_and_out_of_order_requests_are_recorded(
    spark, feed
):
    feed.deliver([request(ago(hours=5), 6000, id=1)])
    feed.deliver([request(ago(hours=6), id=2), request(NOW, 6000, id=3)])
    for start_query in (alerts.start_slow_alerts, alerts.start_health_alerts):
        start_query(
            read_request_stream(spark, feed.inbox, bytes_per_batch=1), feed.location
        ).awaitTermination()

    assert values(feed.read(alerts.SLOW_ALERTS_TABLE), "request_id") == [3]
    assert values(feed.read(alerts.LATE_SLOW_REQUESTS_TABLE), "id") == [1]
    assert collect_tuples(
        feed.read(alerts.MISSED_TRAFFIC_TABLE), "check_time", "total_requests"
    ) == [(ago(hours=5), 1)]


def test_cooldown_persists_across_batches_and_restarts(feed):
    batches = [
        [(0, "/a")],
        [(5, "/a"), (10, "/b")],
        [],
        [(10, "/a"), (11, "/a"), (11, "/b")],
    ]
    for batch in batches:
        feed.deliver(
            [
                request(NOW + minute * MINUTE, 6000, endpoint=endpoint)
                for minute, endpoint in batch
            ]
        )
        feed.catch_up(alerts.start_slow_alerts)
    alert_rows = collect_tuples(
        feed.read(alerts.SLOW_ALERTS_TABLE), "alert_time", "endpoint"
    )
    assert sorted(
        ((time - NOW) // MINUTE, endpoint) for time, endpoint in alert_rows
    ) == [(0, "/a"), (10, "/b"), (11, "/a")]


@pytest.mark.parametrize(
    "last",
    [ago(hours=-3), ago(hours=-3, seconds=1)],
    ids=["on a check", "before a check"],
)
def test_health_alerts_match_batch_replay(spark, feed, last):
    rows = [*ROWS, request(last, status=500, id=9000)]
    feed.play(alerts.start_health_alerts, rows, order="request_time")
    for _ in range(2):
        alerts.finish_health_alerts(spark, feed.location)

    expected_df = alert_replay(
        make_logs_df(spark, rows), min(row["request_time"] for row in rows), last
    )
    stored_df = feed.read(ALERTS_TABLE)
    assert collect_multiset(stored_df, *expected_df.columns) == collect_multiset(
        expected_df
    )
    assert sorted(values(stored_df, "alert_id")) == list(
        range(1, stored_df.count() + 1)
    )


def test_late_requests_shorten_split_and_retract_traffic_gaps(feed):
    def ingest_and_get_gaps(*minutes):
        feed.deliver([request(NOW + timedelta(minutes=minute)) for minute in minutes])
        feed.catch_up(alerts.start_silences)
        gaps = collect_tuples(
            feed.read(alerts.SILENCES_TABLE), "last_request_at", "silent_minutes"
        )
        return sorted(((start - NOW) / MINUTE, duration) for start, duration in gaps)

    assert ingest_and_get_gaps(0, 60, 300, 400) == [(60, 240), (300, 100)]
    assert ingest_and_get_gaps(120.5, 350) == [(60, 60), (120.5, 179)]
    assert ingest_and_get_gaps(61, 290) == [(120.5, 169)]


def test_late_arrivals(feed):
    def is_late(row):
        return any(
            row["request_time"] + HOUR
            < other["request_time"]
            <= other["ingested_at"]
            < row["ingested_at"]
            for other in ROWS
        )

    feed.play(arrivals.start_late_arrivals, ROWS, order="ingested_at")

    late_ids = {row["id"] for row in ROWS if is_late(row)}
    expected = []
    for hour, rows in group_rows(
        ROWS, lambda row: row["request_time"].replace(minute=0, second=0, microsecond=0)
    ).items():
        late_statuses = [row["status"] for row in rows if row["id"] in late_ids]
        expected.append(
            (
                hour,
                len(rows) - len(late_statuses),
                len(late_statuses),
                late_statuses.count(500),
            )
        )
    assert collect_multiset(feed.read(arrivals.HOURLY_ARRIVALS_TABLE)) == Counter(
        expected
    )
    assert (
        sorted(values(feed.read(arrivals.LATE_REQUESTS_TABLE), "id"))
        == sorted(late_ids)
        != []
    )


def test_tied_ingestion_times_do_not_cause_late_arrivals_across_batches(feed):
    feed.deliver([request(NOW, id=1)])
    feed.catch_up(arrivals.start_late_arrivals)
    feed.deliver(
        [
            request(ago(hours=2), id=2),
            request(ago(hours=2), id=3, ingested_at=NOW + MINUTE),
        ]
    )
    feed.catch_up(arrivals.start_late_arrivals)
    assert values(feed.read(arrivals.LATE_REQUESTS_TABLE), "id") == [3]


def test_rejects_checkpoint_out_of_sync_with_tables(spark, feed):
    feed.deliver(ROWS[:1])
    feed.catch_up(metrics.start_trailing_health)
    with TableSet(spark, feed.location).change() as change:
        change.truncate(metrics.TRAILING_HEALTH_TABLE)
    feed.deliver(ROWS[1:2])
    with pytest.raises(StreamingQueryException, match="its checkpoint is at 1"):
        feed.catch_up(metrics.start_trailing_health)


def test_new_files_are_ingested_exactly_once(spark, tmp_path, store_path):
    input_dir = tmp_path / "inbox"
    write_log(input_dir / "a.csv", make_csv_line(), "")
    run_etl(spark, input_dir, store_path, NOW)
    write_log(input_dir / "b.csv/part-0", make_csv_line())
    write_log(input_dir / "b.csv/part-1", "", header=make_csv_line())
    for after_commit in (False, True):
        with crash(after_commit):
            start_ingest(spark, input_dir, store_path).awaitTermination()
    backdate(write_log(input_dir / "c.csv", "", make_csv_line()))

    query = start_ingest(
        spark, input_dir, store_path, every=timedelta(milliseconds=100)
    )
    query.processAllAvailable()
    query.stop()

    stored_rows = sorted(
        collect_tuples(
            read_requests_with_lineage(spark, store_path),
            "file_name",
            "line_number",
            "id",
        )
    )
    assert [row[:2] for row in stored_rows] == [
        ("a.csv", 2),
        ("b.csv", 2),
        ("b.csv", 3),
        ("c.csv", 3),
    ]
    assert len({row[2] for row in stored_rows}) == 4
    rejected_rows = collect_tuples(
        rejects_by_line(spark, store_path), "file_name", "line_number"
    )
    assert sorted(rejected_rows) == [("a.csv", 3), ("b.csv", 4), ("c.csv", 2)]
    assert TableSet(spark, store_path).read(RUNS_TABLE).count() == 3


def test_multipart_file_is_ingested_intact_when_parts_span_batches(
    spark, tmp_path, store_path
):
    input_dir = tmp_path / "inbox"
    write_log(input_dir / "a.csv/part-0", make_csv_line(execution_time=2))
    backdate(
        write_log(
            input_dir / "a.csv/part-1",
            make_csv_line(execution_time=4),
            header=make_csv_line(execution_time=3),
        )
    )
    write_log(input_dir / "b.csv", make_csv_line(execution_time=2))

    query = start_ingest(spark, input_dir, store_path, bytes_per_batch=1)
    query.awaitTermination()

    assert query.lastProgress["batchId"] >= 2
    stored_rows = collect_tuples(
        read_requests_with_lineage(spark, store_path),
        "file_name",
        "line_number",
        "execution_time",
    )
    assert sorted(stored_rows) == [
        ("a.csv", 2, 2),
        ("a.csv", 3, 3),
        ("a.csv", 4, 4),
        ("b.csv", 2, 2),
    ]
