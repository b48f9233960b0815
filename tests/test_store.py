import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from reqgauge.operators.requests import CLEAN_VIEW
from reqgauge.plans import maintenance
from reqgauge.plans.maintenance import compact, unused_folders
from reqgauge.plans.setup import attach_tables, import_tables, register_views
from reqgauge.schemas import ALERTS_TABLE, LOGS_TABLE, RUNS_TABLE, STORE_SCHEMAS
from reqgauge.scratch import new_scratch_path, get_scratch_dir
from reqgauge.sources.store import (
    reserve_ids,
    create_tables,
    open_store,
    with_sequential_ids,
)
from reqgauge.sources.tables import read_logs
from reqgauge.sources.tableset import (
    FOLDERS_PER_PARTITION,
    ConcurrentWriteError,
    TableSet,
)
from tests.support import (
    NOW,
    Outage,
    ago,
    collect_multiset,
    write_export,
    create_populated_store,
    make_df,
    make_logs_df,
    request,
    make_run,
    collect_tuples,
    values,
)


def append_requests(store, *rows):
    with store.change() as change:
        change.append(LOGS_TABLE, make_logs_df(store.spark, rows))


def test_new_tables_are_empty_and_match_schema(spark, store_path):
    store = create_tables(spark, store_path)
    for table, schema in STORE_SCHEMAS.items():
        assert (store.read(table).dtypes, store.read(table).count()) == (
            list(schema.items()),
            0,
        )


def test_rows_round_trip_and_create_tables_is_idempotent(spark, tmp_path):
    store_path = str(tmp_path / "odd [name] {1}")
    rows = [
        request(
            datetime(2024, 3, 10, 2, 30, 0, 123_456),
            ip="",
            endpoint=" café ",
            rows_scanned=None,
        ),
        request(datetime(1, 1, 1), etl_run_id=None),
        request(datetime(9999, 12, 31, 23, 59), etl_run_id=""),
    ]
    version = (
        create_populated_store(spark, store_path, system_logs=rows).snapshot().version
    )

    store = create_tables(spark, store_path)

    assert store.snapshot().version == version
    assert collect_multiset(store.read(LOGS_TABLE)) == collect_multiset(
        make_logs_df(spark, rows)
    )


def test_open_store_raises_if_store_is_missing(spark, store_path):
    with pytest.raises(FileNotFoundError):
        open_store(spark, store_path)


def test_import_rejects_non_empty_store(spark, store_path, tmp_path):
    create_populated_store(spark, store_path, etl_metrics=[make_run()])
    with pytest.raises(ValueError, match="in use"):
        import_tables(spark, write_export(tmp_path / "more"), store_path)


def test_failed_transaction_leaves_only_unreferenced_folders(spark, store_path):
    store = create_tables(spark, store_path)
    with pytest.raises(Outage), store.change() as change:
        change.append(LOGS_TABLE, make_logs_df(spark, [request()]))
        assert store.read(LOGS_TABLE).isEmpty()
        raise Outage
    assert store.read(LOGS_TABLE).isEmpty()
    assert len(unused_folders(spark, store_path)) == 1


def test_snapshot_is_isolated_from_later_commits(spark, store_path):
    store = create_populated_store(spark, store_path, system_logs=[request()])
    snapshot = store.snapshot()
    with store.change() as change:
        change.truncate(LOGS_TABLE)
    assert (snapshot.read(LOGS_TABLE).count(), store.read(LOGS_TABLE).count()) == (1, 0)


def delete_all(change):
    change.detach(LOGS_TABLE, change.tables[LOGS_TABLE].folders)


def load_one(change):
    change.append(
        LOGS_TABLE,
        make_logs_df(change.spark, [request(id=reserve_ids(change, LOGS_TABLE, 1))]),
    )


def rewrite_all(change):
    change.replace_rows(LOGS_TABLE, change.read(LOGS_TABLE))


@pytest.mark.parametrize(
    ("slow_job", "quick_job"),
    [(load_one, load_one), (rewrite_all, rewrite_all), (delete_all, load_one)],
)
def test_conflicting_transaction_commits_nothing(
    spark, store_path, slow_job, quick_job
):
    store = create_populated_store(spark, store_path, system_logs=[request()])
    with pytest.raises(ConcurrentWriteError), store.change() as slow_change:
        slow_job(slow_change)
        slow_change.append(RUNS_TABLE, make_df(spark, RUNS_TABLE, [make_run()]))
        with store.change() as quick_change:
            quick_job(quick_change)
    assert store.snapshot().tables == quick_change.tables


def test_folder_count_scales_with_partitions_not_appends(spark, store_path):
    large_batch = [request(ms=index, ip=str(index**5)) for index in range(20_000)]
    store = create_populated_store(spark, store_path, system_logs=large_batch)
    [large_folder] = store.snapshot().tables[LOGS_TABLE].folders
    batches = [
        [
            request(ago(days=days), batch_id, id=-30 * batch_id - days)
            for days in range(30)
        ]
        for batch_id in range(10)
    ]

    for rows in batches:
        append_requests(store, *rows)
        assert (
            len(store.snapshot().tables[LOGS_TABLE].folders)
            <= 30 * FOLDERS_PER_PARTITION
        )

    assert large_folder in store.snapshot().tables[LOGS_TABLE].folders
    assert collect_multiset(store.read(LOGS_TABLE)) == collect_multiset(
        make_logs_df(spark, sum(batches, large_batch))
    )


def test_read_since_prunes_older_partitions(spark, store_path):
    store = create_populated_store(
        spark,
        store_path,
        system_logs=[request(ago(hours=hours)) for hours in (1, 5, 30, 60)],
    )
    recent_df = store.snapshot().read(LOGS_TABLE, since=ago(hours=1))
    assert (len(recent_df.inputFiles()), values(recent_df, "id")) == (1, [1])


def test_store_can_be_moved_queried_and_attached(spark, store_path, tmp_path):
    create_populated_store(spark, store_path, system_logs=[request(ms=501)])
    moved_path = shutil.copytree(store_path, str(tmp_path / "moved"))
    target_path = str(tmp_path / "trial")

    attach_tables(spark, moved_path, target_path)
    append_requests(open_store(spark, target_path), request())
    register_views(spark, target_path)

    assert all("/moved/" in path for path in read_logs(spark, moved_path).inputFiles())
    assert read_logs(spark, moved_path).count() == 1
    assert collect_tuples(
        spark.sql(f"SELECT count(*), sum(is_sla_breach) FROM {CLEAN_VIEW}")
    ) == [(2, 1)]


def test_reserved_ids_start_after_max_live_and_archived_id(spark, store_path):
    archived_rows = [request(id=70, archived_at=NOW)]
    store = create_populated_store(
        spark,
        store_path,
        system_logs=[request(id=5)],
        system_logs_archive=archived_rows,
    )
    start_ids = []
    for _ in range(2):
        with store.change() as change:
            start_ids.append(
                (
                    reserve_ids(change, LOGS_TABLE, 10),
                    reserve_ids(change, ALERTS_TABLE, 1),
                )
            )
    assert start_ids == [(71, 1), (81, 2)]


@pytest.mark.parametrize(("size", "partitions"), [(3, 1), (120_000, 5)])
def test_sequential_ids_are_contiguous_and_ordered_by_key(
    spark, configure, size, partitions
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = with_sequential_ids(
        spark.range(size).toDF("key").repartition(partitions), "id", 2**40, ["key"]
    )
    assert collect_multiset(numbered_df.selectExpr("id - key")) == {(2**40,): size}


def test_compaction_reaches_target_size_and_preserves_concurrent_append(
    spark, store_path, monkeypatch
):
    store = create_tables(spark, store_path)
    rows = [request(ms=index, ip=str(index**7), id=index) for index in range(8000)]
    with store.change() as change:
        change.append(
            LOGS_TABLE, make_logs_df(spark, rows[1:]).repartition(16), rebalance=False
        )
    original_commit = TableSet._commit
    pending_rows = [rows[0]]

    def commit_after_concurrent_append(tables, change):
        while pending_rows:
            append_requests(store, pending_rows.pop())
        original_commit(tables, change)

    monkeypatch.setattr(TableSet, "_commit", commit_after_concurrent_append)
    compact(spark, store_path, target_bytes=80_000)

    file_sizes = [
        Path(path.removeprefix("file://")).stat().st_size
        for path in store.read(LOGS_TABLE).inputFiles()
    ]
    assert len(file_sizes) > 1 and all(40_000 <= size <= 160_000 for size in file_sizes)
    assert collect_multiset(store.read(LOGS_TABLE)) == collect_multiset(
        make_logs_df(spark, rows)
    )


def inject_concurrent_commits(monkeypatch, store, *jobs):
    """Simulate concurrent writers by committing the next of `jobs` before each commit from another TableSet."""
    original_commit = TableSet._commit
    pending_jobs = list(jobs)

    def commit_after_concurrent_job(tables, change):
        if pending_jobs and tables is not store:
            with store.change() as concurrent_change:
                pending_jobs.pop(0)(concurrent_change)
        original_commit(tables, change)

    monkeypatch.setattr(TableSet, "_commit", commit_after_concurrent_job)


def make_append_job(*rows):
    return lambda change: change.append(LOGS_TABLE, make_logs_df(change.spark, rows))


def test_compaction_retry_reuses_compacted_partitions_and_file_listings(
    spark, store_path, monkeypatch
):
    store = create_tables(spark, store_path)
    listed_paths = []
    original_list_files = maintenance.list_files
    for ms in range(2):
        append_requests(store, request(ago(days=1), ms), request(NOW, ms))
    inject_concurrent_commits(
        monkeypatch, store, make_append_job(request()), make_append_job(request())
    )
    monkeypatch.setattr(
        maintenance,
        "list_files",
        lambda *args: listed_paths.extend(args[1:]) or original_list_files(*args),
    )

    assert compact(spark, store_path) == {LOGS_TABLE: 6}

    assert (
        len(list(Path(store_path).glob(f"{LOGS_TABLE}/*/period={ago(days=1).date()}")))
        == 3
    )
    assert len(listed_paths) == len(set(listed_paths))
    assert (
        store.read(LOGS_TABLE).count(),
        len(store.read(LOGS_TABLE).inputFiles()),
    ) == (6, 2)


def test_compaction_retry_preserves_edge_case_rows_and_concurrent_deletes(
    spark, store_path, monkeypatch
):
    store = create_tables(spark, store_path)
    edge_case_rows = [
        request(None, None, endpoint=None, id=None),
        request(ago(days=1), ip="", id=7),
        request(id=7),
    ]
    for _ in range(2):
        append_requests(store, request(ago(days=100)), *edge_case_rows)

    def drop_expired_partitions(change):
        change.detach(
            LOGS_TABLE, change.tables[LOGS_TABLE].folders_between(until=ago(days=90))
        )

    inject_concurrent_commits(
        monkeypatch, store, drop_expired_partitions, make_append_job(edge_case_rows[-1])
    )
    compact(spark, store_path)

    assert collect_multiset(store.read(LOGS_TABLE)) == collect_multiset(
        make_logs_df(spark, [*edge_case_rows, *edge_case_rows, edge_case_rows[-1]])
    )
    assert len(store.read(LOGS_TABLE).inputFiles()) == 3


def test_compaction_retry_does_not_duplicate_attached_export_rows(
    spark, store_path, tmp_path, monkeypatch
):
    rows = [request(id=1), request(ago(days=1), id=2), request(id=3)]
    attach_tables(
        spark,
        write_export(tmp_path / "export", system_logs=rows[:2]),
        store_path,
        [LOGS_TABLE],
    )
    store = open_store(spark, store_path)
    inject_concurrent_commits(
        monkeypatch,
        store,
        lambda change: change.append(
            RUNS_TABLE, make_df(spark, RUNS_TABLE, [make_run()])
        ),
        make_append_job(rows[2]),
    )

    compact(spark, store_path)

    assert collect_multiset(store.read(LOGS_TABLE)) == collect_multiset(
        make_logs_df(spark, rows)
    )
    assert (
        len(store.read(LOGS_TABLE).inputFiles()),
        store.read(RUNS_TABLE).count(),
    ) == (2, 1)


def test_compaction_partitions_attached_export_by_day(spark, tmp_path):
    store_path = str(tmp_path / "odd [name] %20+")
    rows = [request(), request(ago(days=1))]
    attach_tables(
        spark,
        write_export(tmp_path / "export", system_logs=rows, etl_metrics=[make_run()]),
        store_path,
        [LOGS_TABLE, RUNS_TABLE],
    )
    with open_store(spark, store_path).change() as change:
        change.append(RUNS_TABLE, make_df(spark, RUNS_TABLE, [make_run("other")]))

    assert compact(spark, store_path) == {LOGS_TABLE: 1, RUNS_TABLE: 2}

    assert [
        len(open_store(spark, store_path).read(table).inputFiles())
        for table in (LOGS_TABLE, RUNS_TABLE)
    ] == [2, 1]


def test_compaction_rewrites_only_fragmented_partitions(spark, store_path):
    store = create_populated_store(
        spark, store_path, system_logs=[request(ago(days=3)), request()]
    )
    for ms in range(2):
        append_requests(store, request(ms=ms))
    rows_before = collect_multiset(store.read(LOGS_TABLE))

    assert compact(spark, store_path) == {LOGS_TABLE: 3}
    assert compact(spark, store_path) == {}

    unreferenced_folders = {
        Path(folder.removeprefix("file:"))
        for folder in unused_folders(spark, store_path)
    }
    active_folders = {
        Path(path.removeprefix("file://")).parent
        for path in store.read(LOGS_TABLE).inputFiles()
    }
    assert collect_multiset(store.read(LOGS_TABLE)) == rows_before
    assert (len(unreferenced_folders), len(active_folders)) == (3, 2)
    assert not any(
        folder.is_relative_to(unreferenced)
        for folder in active_folders
        for unreferenced in unreferenced_folders
    )


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "store").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
