import pytest

from reqgauge.plans.ingest import run_etl
from reqgauge.plans.lineage import read_requests_with_lineage
from reqgauge.plans.rollback import rollback_loads, undo_runs
from reqgauge.schemas import LOGS_TABLE, REJECTS_TABLE, RUNS_TABLE
from tests.support import (
    NOW,
    Outage,
    ago,
    fail_on_write,
    create_populated_store,
    make_csv_line,
    make_reject,
    request,
    make_run,
    collect_tuples,
    values,
    write_log,
)


def test_rollback_removes_unrecorded_runs_before_deduplicating(spark, store_path):
    logs = [request(etl_run_id=run_id) for run_id in ("RUN", "run", "again", None)]
    logs += [request(ago(days=9), etl_run_id=None)]
    store = create_populated_store(
        spark,
        store_path,
        system_logs=logs,
        system_logs_archive=[
            request(etl_run_id=run_id, archived_at=NOW) for run_id in ("again", "run ")
        ],
        rejected_logs=[
            make_reject(etl_run_id=run_id) for run_id in ("run", "again", "lost")
        ],
        etl_metrics=[make_run("run"), make_run("again")],
    )
    unaffected_files = store.snapshot().read(LOGS_TABLE, until=ago(days=5)).inputFiles()

    row_counts = [row[1:] for row in collect_tuples(rollback_loads(spark, store_path))]

    assert row_counts == [
        (5, 1, 1, 3, 1),
        (2, 1, 1, 0, 0),
        (3, 1, 1, 1, 1),
        (2, 0, 1, 1, 1),
    ]
    assert sorted(values(store.read(LOGS_TABLE), "id")) == [2, 4, 5]
    assert set(unaffected_files) < set(store.read(LOGS_TABLE).inputFiles())
    assert set(
        collect_tuples(
            rollback_loads(spark, store_path), "unrecorded_rows", "duplicate_rows"
        )
    ) == {(0, 0)}


def test_undo_runs_is_atomic_and_ids_are_not_reused(
    spark, store_path, tmp_path, monkeypatch
):
    store = create_populated_store(
        spark,
        store_path,
        system_logs=[request(id=70)],
        rejected_logs=[make_reject()],
        etl_metrics=[make_run()],
    )
    with monkeypatch.context() as patch, pytest.raises(Outage):
        fail_on_write(patch, REJECTS_TABLE)
        undo_runs(spark, store_path, ["run"])

    deleted_counts = undo_runs(spark, store_path, ["run", "unknown"])

    assert [
        deleted_counts[table] for table in (LOGS_TABLE, REJECTS_TABLE, RUNS_TABLE)
    ] == [1, 1, 1]
    path = write_log(tmp_path / "a.csv", make_csv_line())
    undo_runs(
        spark, store_path, values(run_etl(spark, path, store_path, NOW), "run_id")
    )
    run_etl(spark, path, store_path, NOW)
    assert (
        values(store.read(LOGS_TABLE), "id")
        == values(read_requests_with_lineage(spark, store_path), "id")
        == [74]
    )
