from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from reqgauge.cli import QUERIES
from reqgauge.plans import reports
from reqgauge.plans.maintenance import compact
from reqgauge.plans.rollups import DAILY_ROLLUP_TABLE, update_daily_rollup
from reqgauge.schemas import ALERTS_TABLE, LOGS_TABLE
from reqgauge.sources.filesystem import Folder
from reqgauge.sources.tableset import TableSet
from tests.support import (
    NOW,
    Outage,
    ago,
    generate_edge_case_requests,
    collect_multiset,
    fail_on_write,
    create_populated_store,
    make_csv_line,
    make_logs_df,
    make_reject,
    request,
    make_run,
    collect_tuples,
    values,
    write_log,
)


@pytest.mark.parametrize(
    ("job", "clock", "count"),
    [
        (reports.basic_analytics_report, [], 5),
        (reports.kpi_report, [NOW], 2),
        (reports.advanced_analytics_report, [], 5),
        (reports.dashboard_feeds, [], 6),
        (reports.diagnostics_report, [NOW], 14),
    ],
)
def test_published_reports_match_standalone_queries(
    spark, store_path, tmp_path, job, clock, count
):
    logs = generate_edge_case_requests(900, span=timedelta(hours=2)) + [
        request(ago(days=9), id=9000)
    ]
    create_populated_store(
        spark,
        store_path,
        system_logs=logs,
        rejected_logs=[make_reject()],
        etl_metrics=[make_run()],
    )

    job(spark, store_path, tmp_path / "out", *clock)

    published = TableSet(spark, tmp_path / "out").snapshot()
    assert len(published.tables) == count
    for name in published.tables.keys() - {"headline_figures", "kpis"}:
        assert collect_multiset(published.read(name)) == collect_multiset(
            QUERIES[name](spark, store_path)
        ), name


def test_multi_file_report_preserves_row_order(spark, tmp_path):
    ranking = spark.range(0, 400, numPartitions=12).selectExpr(
        "id", "repeat(md5(string(id)), int(id)) AS growing"
    )
    reports.publish_reports(spark, tmp_path, ranking=ranking)
    assert compact(spark, tmp_path) == {}
    assert values(reports.read_report(spark, tmp_path, "ranking"), "id") == list(
        range(400)
    )


def test_feeds_are_replaced_atomically(spark, store_path, tmp_path, monkeypatch):
    def read_request_totals():
        feeds = (
            "dashboard_kpis",
            "dashboard_daily_trend",
            "status_distribution",
            "hourly_db_load",
        )
        return {
            sum(
                values(
                    reports.read_report(spark, tmp_path / "out", feed), "total_requests"
                )
            )
            for feed in feeds
        }

    store = create_populated_store(spark, store_path, system_logs=[request()])
    reports.dashboard_feeds(spark, store_path, tmp_path / "out")
    with store.change() as txn:
        txn.append(LOGS_TABLE, make_logs_df(spark, [request(id=2)]))
    with monkeypatch.context() as patch, pytest.raises(Outage):
        fail_on_write(patch, "hourly_db_load")
        reports.dashboard_feeds(spark, store_path, tmp_path / "out")
    assert read_request_totals() == {1}

    reports.dashboard_feeds(spark, store_path, tmp_path / "out")

    assert read_request_totals() == {2}


def test_export_overwrites_feeds_at_stable_paths(
    spark, store_path, tmp_path, monkeypatch
):
    def read_request_totals():
        feed_dirs = [
            path
            for path in (tmp_path / "out").iterdir()
            if not path.name.startswith("_")
        ]
        return [
            sum(pq.read_table(feed_dir)["total_requests"].to_pylist())
            for feed_dir in feed_dirs
        ]

    def raise_outage(*_):
        raise Outage

    store = create_populated_store(spark, store_path, system_logs=[request()] * 10)
    reports.export_dashboard(spark, store_path, tmp_path / "out")
    with store.change() as txn:
        txn.append(LOGS_TABLE, make_logs_df(spark, [request(id=11)]))
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(Folder, "rename", raise_outage)
        reports.export_dashboard(spark, store_path, tmp_path / "out")
    assert read_request_totals() == [10] * 6

    reports.export_dashboard(spark, store_path, tmp_path / "out")

    assert read_request_totals() == [11] * 6
    with pytest.raises(ValueError, match="folder of its own"):
        reports.export_dashboard(spark, store_path, store_path)


def test_end_to_end_pipeline_can_be_retried_after_failure(
    spark, store_path, tmp_path, monkeypatch
):
    path = write_log(
        tmp_path / "a.csv",
        make_csv_line(status=500),
        make_csv_line(execution_time=21),
        make_csv_line(status=999),
    )
    with monkeypatch.context() as patch, pytest.raises(Outage):
        fail_on_write(patch, "top_endpoints")
        reports.files_to_dashboard(spark, path, store_path, tmp_path / "out", NOW)

    trend = reports.files_to_dashboard(spark, path, store_path, tmp_path / "out", NOW)

    assert collect_tuples(trend) == [(ago(days=1).date(), 2, 0.016, 50.0, 0.0)]
    assert values(TableSet(spark, store_path).read(ALERTS_TABLE), "metric_name") == [
        "error_rate_pct"
    ]


def test_rollup_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    rollup = TableSet(spark, tmp_path)
    initial_df = make_logs_df(
        spark, [request(ago(days=9)), request(ago(days=2), ms=600)]
    )
    late_df = make_logs_df(
        spark, [request(ago(days=2), status=500), request(ago(days=2), endpoint="/b")]
    )
    assert update_daily_rollup(initial_df, tmp_path, batch=2)
    initial_files = set(rollup.read(DAILY_ROLLUP_TABLE).inputFiles())
    with monkeypatch.context() as patch, pytest.raises(Outage):
        fail_on_write(patch, DAILY_ROLLUP_TABLE)
        update_daily_rollup(late_df, tmp_path, batch=1)

    assert [update_daily_rollup(late_df, tmp_path, batch=1) for _ in range(2)] == [
        True,
        False,
    ]

    assert sorted(collect_tuples(rollup.read(DAILY_ROLLUP_TABLE))) == [
        (ago(days=9).date(), "/a", 1, 0, 0, 100, 100, 2),
        (ago(days=2).date(), "/a", 2, 1, 1, 700, 600, 2),
        (ago(days=2).date(), "/b", 1, 0, 0, 100, 100, 1),
    ]
    assert len(initial_files & set(rollup.read(DAILY_ROLLUP_TABLE).inputFiles())) == 1
    assert rollup.snapshot().tables[DAILY_ROLLUP_TABLE].marks == {"1": 2}
