import pytest

from reqgauge.plans.retention import archive_old_logs, copy_expired
from reqgauge.queries.traffic import full_history_trend
from reqgauge.schemas import ARCHIVE_TABLE, LOGS_TABLE
from tests.support import (
    NOW,
    Outage,
    ago,
    fail_on_write,
    create_populated_store,
    request,
    collect_tuples,
    values,
)

NOON = ago(hours=-12)
ROW_COUNT_FIELDS = ("archived_rows", "deleted_rows", "live_rows", "archive_rows")


@pytest.fixture
def store(spark, store_path):
    cutoff = {"days": 90, "hours": -12}
    timestamps = [
        ago(days=100),
        ago(days=95),
        ago(**cutoff, milliseconds=1),
        ago(**cutoff),
        ago(days=1),
    ]
    conflicting_archive_rows = [
        request(ago(days=300), ms=7, id=2, archived_at=ago(days=2))
    ]
    return create_populated_store(
        spark,
        store_path,
        system_logs=map(request, timestamps),
        system_logs_archive=conflicting_archive_rows,
    )


def test_archiving_is_idempotent_and_keeps_rows_at_cutoff(spark, store, store_path):
    recent_files = store.snapshot().read(LOGS_TABLE, since=ago(days=5)).inputFiles()

    assert collect_tuples(
        archive_old_logs(spark, store_path, NOON), *ROW_COUNT_FIELDS
    ) == [(2, 3, 2, 3)]
    assert collect_tuples(
        archive_old_logs(spark, store_path, NOON), *ROW_COUNT_FIELDS
    ) == [(0, 0, 2, 3)]

    archived_rows = sorted(
        collect_tuples(store.read(ARCHIVE_TABLE), "id", "execution_time", "archived_at")
    )
    assert archived_rows == [(1, 100, NOON), (2, 7, ago(days=2)), (3, 100, NOON)]
    assert sorted(values(store.read(LOGS_TABLE), "id")) == [4, 5]
    assert set(recent_files) <= set(store.read(LOGS_TABLE).inputFiles())


def test_failed_delete_leaves_both_tables_unchanged(
    spark, store, store_path, monkeypatch
):
    version = store.snapshot().version
    fail_on_write(monkeypatch, LOGS_TABLE)
    with pytest.raises(Outage):
        archive_old_logs(spark, store_path, NOON)
    assert store.snapshot().version == version


def test_archiving_resumes_after_copy_only_run(spark, store, store_path):
    with store.change() as change:
        assert copy_expired(change, NOW) == 1

    assert collect_tuples(
        archive_old_logs(spark, store_path, NOON), *ROW_COUNT_FIELDS
    ) == [(1, 3, 2, 3)]
    assert (
        dict(collect_tuples(store.read(ARCHIVE_TABLE), "id", "archived_at"))[1] == NOW
    )


def test_archiving_preserves_full_history_trend(spark, store_path):
    create_populated_store(
        spark,
        store_path,
        system_logs=[request(ago(days=days), ms=days) for days in (1, 2, 3, 3)],
    )
    rows_before = collect_tuples(
        full_history_trend(spark, store_path).drop("archived_requests")
    )

    archive_old_logs(spark, store_path, NOW, days=2)

    after_df = full_history_trend(spark, store_path)
    assert collect_tuples(after_df.drop("archived_requests")) == rows_before
    assert values(after_df, "archived_requests") == [2, 0, 0]
