import json
import os

import pytest

from reqgauge.plans import ingest, lineage
from reqgauge.plans.recovery import reject_replay
from reqgauge.queries.quality import key_violations, run_reconciliation
from reqgauge.schemas import (
    LOGS_TABLE,
    REJECTS_TABLE,
    REQUEST_SCHEMA,
    RUNS_TABLE,
    STORE_SCHEMAS,
)
from reqgauge.session import concurrently
from reqgauge.sources.store import create_tables, open_store, count_table_rows
from tests.support import (
    HEADER,
    NOW,
    Outage,
    make_alert,
    collect_multiset,
    fail_on_write,
    create_populated_store,
    make_csv_line,
    make_record,
    make_reject,
    request,
    make_run,
    collect_tuples,
    values,
    write_log,
)

COUNT_COLUMNS = ("file_name", "total_rows", "inserted_rows", "rejected_rows")


@pytest.fixture
def inbox(tmp_path):
    # The malformed lines are synthetic test data.
    mixed_lines = (
        make_csv_line(execution_time=2),
        "",
        make_csv_line(status=999),
        make_csv_line(execution_time=5),
        make_csv_line(execution_time=5),
    )
    write_log(tmp_path / "inbox/a.csv", *mixed_lines)
    write_log(tmp_path / "inbox/a-again.csv", *mixed_lines)
    write_log(tmp_path / "inbox/header-only.csv")
    (tmp_path / "inbox/empty.csv").touch()
    return tmp_path / "inbox"


def sizes(spark, store_path):
    return dict(
        collect_tuples(
            count_table_rows(
                open_store(spark, store_path).snapshot(),
                (LOGS_TABLE, REJECTS_TABLE, RUNS_TABLE),
            )
        )
    )


def assert_consistent(spark, store_path):
    assert set(values(run_reconciliation(spark, store_path), "verdict")) == {"ok"}
    assert set(values(key_violations(spark, store_path), "violating_rows")) == {0}


def test_records_one_run_with_row_counts_per_file(spark, inbox, store_path):
    runs = ingest.run_etl(spark, inbox, store_path, NOW)

    expected = [
        ("a-again.csv", 5, 3, 2),
        ("a.csv", 5, 3, 2),
        ("empty.csv", 0, 0, 0),
        ("header-only.csv", 0, 0, 0),
    ]
    assert sorted(collect_tuples(runs, *COUNT_COLUMNS)) == expected
    assert set(collect_tuples(runs, "source_type", "load_time", "notes")) == {
        ("csv", NOW, "Completed successfully")
    }
    assert [len(run_id) for run_id in set(values(runs, "run_id"))] == [36] * 4
    assert_consistent(spark, store_path)


def test_new_ids_exceed_existing_ids_and_trace_to_source_lines(
    spark, inbox, store_path
):
    create_populated_store(spark, store_path, system_logs=[request(id=900)])
    ingest.run_etl(spark, inbox, store_path, NOW)

    lineage_df = lineage.read_requests_with_lineage(spark, store_path)
    actual = sorted(
        collect_tuples(lineage_df, "id", "file_name", "line_number", "execution_time")
    )

    assert actual[0][0] > 900
    expected_lines = [(2, 2), (5, 5), (6, 5)]
    assert [row[1:] for row in actual] == [
        (name, *line) for name in ("a-again.csv", "a.csv") for line in expected_lines
    ]


def test_reject_payloads_use_source_file_header(spark, tmp_path, store_path):
    write_log(tmp_path / "in/a.csv", make_csv_line(endpoint=""), "", 'x,"y,""z"""')
    write_log(
        tmp_path / "in/b.csv",
        make_csv_line(endpoint="/é\\", status=1),
        header='"who",what,who',
    )
    ingest.run_etl(spark, tmp_path / "in", store_path, NOW)

    rejects = lineage.rejects_by_line(spark, store_path)
    actual = collect_tuples(
        rejects, "file_name", "line_number", "payload_kind", "raw_payload"
    )

    assert {
        (name, line_number): (kind, json.loads(payload))
        for name, line_number, kind, payload in actual
    } == {
        ("a.csv", 2): ("object", make_record(endpoint="")),
        ("a.csv", 3): ("array", []),
        ("a.csv", 4): ("array", ["x", 'y,"z"']),
        ("b.csv", 2): ("object", {"who": "1", "what": "/é\\"}),
    }


def test_load_reads_input_files_once(spark, tmp_path, store_path):
    def get_bytes_read():
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return statistics.get("file").getLong("bytesRead")

    path = write_log(
        tmp_path / "a.csv",
        make_csv_line(status=999),
        *[make_csv_line(endpoint="/a" * 100)] * 10_000,
    )
    create_tables(spark, store_path)
    bytes_before = get_bytes_read()

    ingest.run_etl(spark, path, store_path, NOW)

    assert 1 <= (get_bytes_read() - bytes_before) / os.path.getsize(path) < 1.5


def test_first_line_is_header_even_if_blank_or_valid_record(
    spark, tmp_path, store_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 100)
    # The headers and malformed lines are synthetic test data.
    headers = {
        "usual.csv": HEADER,
        "blank.csv": "",
        "valid.csv": make_csv_line(status=" +200", joins_count=""),
    }
    for name, header in headers.items():
        write_log(
            tmp_path / "in" / name,
            make_csv_line(),
            make_csv_line(),
            make_csv_line(status=1),
            "",
            make_csv_line(),
            make_csv_line(status=1),
            header=header,
        )

    runs = ingest.run_etl(spark, tmp_path / "in", store_path, NOW)

    assert set(collect_tuples(runs, *COUNT_COLUMNS)) == {
        (name, 6, 3, 3) for name in headers
    }
    assert collect_multiset(
        lineage.read_requests_with_lineage(spark, store_path), "line_number"
    ) == {(2,): 3, (3,): 3, (6,): 3}
    rejects = sorted(
        collect_tuples(
            lineage.rejects_by_line(spark, store_path),
            "file_name",
            "line_number",
            "raw_payload",
        )
    )
    for name, header in headers.items():
        expected_payload = dict(
            zip(header.split(",") if header else [], make_record(status=1).values())
        )
        payloads = [
            (line_number, json.loads(payload))
            for file_name, line_number, payload in rejects
            if file_name == name
        ]
        assert payloads == [(4, expected_payload), (5, []), (7, expected_payload)]


@pytest.mark.parametrize("table", [LOGS_TABLE, REJECTS_TABLE, RUNS_TABLE])
def test_failed_load_commits_nothing_and_can_be_retried(
    spark, inbox, store_path, monkeypatch, table
):
    with monkeypatch.context() as patch, pytest.raises(Outage):
        fail_on_write(patch, table)
        ingest.run_etl(spark, inbox, store_path, NOW)
    assert sizes(spark, store_path) == {LOGS_TABLE: 0, REJECTS_TABLE: 0, RUNS_TABLE: 0}

    ingest.run_etl(spark, inbox, store_path, NOW)

    assert sizes(spark, store_path) == {LOGS_TABLE: 6, REJECTS_TABLE: 4, RUNS_TABLE: 4}


def test_rerun_loads_only_new_files(spark, inbox, store_path):
    ingest.run_etl(spark, inbox, store_path, NOW, bytes_per_step=400)
    version = open_store(spark, store_path).snapshot().version
    ingest.run_etl(spark, inbox, store_path, NOW)
    assert open_store(spark, store_path).snapshot().version == version > 2

    write_log(inbox / "b.csv", make_csv_line())
    (inbox / "a.csv").touch()
    status = sorted(collect_tuples(lineage.file_status(spark, inbox, store_path)))
    assert status[1:3] == [("a.csv", 1, 3, 2, 12, 3), ("b.csv", 0, 0, 0, 0, None)]
    ingest.run_etl(spark, inbox, store_path, NOW)

    assert sizes(spark, store_path) == {LOGS_TABLE: 7, REJECTS_TABLE: 4, RUNS_TABLE: 5}
    assert_consistent(spark, store_path)


def read_latencies(spark, store_path):
    return sorted(
        values(open_store(spark, store_path).read(LOGS_TABLE), "execution_time")
    )


def test_files_are_identified_by_full_path(spark, tmp_path, store_path):
    for host, ms in (("h1", 11), ("h2", 22)):
        os.utime(
            write_log(
                tmp_path / f"hosts/{host}/access.csv", make_csv_line(execution_time=ms)
            ),
            (1e9, 1e9),
        )
    write_log(tmp_path / "hosts/parts.csv/0", make_csv_line(execution_time=33))

    for path in ("hosts/h1", "hosts/h2/access.csv", "hosts/parts.csv", "hosts/h1/.."):
        ingest.run_etl(spark, tmp_path / path, store_path, NOW)

    assert read_latencies(spark, store_path) == [11, 22, 33]


def test_changed_file_raises_and_loads_once_with_new_run_id(
    spark, tmp_path, store_path
):
    inbox = tmp_path / "inbox"
    ingest.run_etl(
        spark,
        write_log(inbox / "today.csv", make_csv_line(execution_time=1)),
        store_path,
        NOW,
    )
    write_log(inbox / "today.csv", make_csv_line(execution_time=22))
    write_log(inbox / "other.csv", make_csv_line(execution_time=3))
    with pytest.raises(ingest.FileChangedError, match="today.csv"):
        ingest.run_etl(spark, inbox, store_path, NOW)
    assert read_latencies(spark, store_path) == [1, 3]

    ingest.run_etl(spark, inbox, store_path, NOW, run_ids={"today.csv": "second"})
    duplicate_path = write_log(
        tmp_path / "elsewhere/copy.csv", make_csv_line(execution_time=22)
    )
    runs = ingest.run_etl(
        spark, duplicate_path, store_path, NOW, run_ids={"copy.csv": "second"}
    )

    assert collect_tuples(runs, "file_name", "run_id", "total_rows") == [
        ("copy.csv", "second", 1)
    ]
    assert read_latencies(spark, store_path) == [1, 3, 22]


@pytest.mark.parametrize(
    ("run_ids", "error"),
    [
        ({"a.csv": "x" * 37}, ValueError),
        ({"a.csv": "x", "empty.csv": "x"}, ValueError),
        ({"typo.csv": "x"}, FileNotFoundError),
    ],
)
def test_invalid_run_ids_raise_before_any_write(
    spark, inbox, store_path, run_ids, error
):
    with pytest.raises(error):
        ingest.run_etl(spark, inbox, store_path, NOW, run_ids=run_ids)
    assert not os.path.exists(store_path)


def test_bulk_load_runs_in_batches_without_caching_lines(
    spark, inbox, store_path, monkeypatch
):
    df_class = type(spark.range(0))
    cached_columns = []
    original_persist = df_class.persist
    monkeypatch.setattr(
        df_class,
        "persist",
        lambda df: cached_columns.extend(df.columns) or original_persist(df),
    )
    monkeypatch.setattr(ingest, "BYTES_PER_STEP", 1)

    assert ingest.bulk_load_logs(spark, inbox, store_path, NOW) == (6, 4)

    assert not {"line_text", *REQUEST_SCHEMA} & set(cached_columns)
    assert len(set(values(open_store(spark, store_path).read(LOGS_TABLE), "id"))) == 6


def test_line_numbers_and_ids_are_stable_after_cache_eviction(
    spark, tmp_path, configure, monkeypatch
):
    def evict_cache_then_write(session, writes):
        java_context = session.sparkContext._jsc
        for rdd_id in list(java_context.getPersistentRDDs()):
            java_context.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return concurrently(session, writes)

    monkeypatch.setattr(ingest, "concurrently", evict_cache_then_write)
    configure("spark.sql.files.maxPartitionBytes", 2000)
    path = write_log(
        tmp_path / "a.csv",
        *(make_csv_line(execution_time=number) for number in range(2, 400)),
    )

    ingest.run_etl(spark, path, tmp_path / "store", NOW)

    stored_rows = collect_tuples(
        lineage.read_requests_with_lineage(spark, tmp_path / "store"),
        "line_number",
        "execution_time",
    )
    assert sorted(stored_rows) == [(number, number) for number in range(2, 400)]


def test_bulk_load_counts_skipped_rows_without_recording_rejects_or_runs(
    spark, tmp_path, store_path
):
    lines = (
        make_csv_line(endpoint='""', joins_count=""),
        make_csv_line(status=503),
        "",
        make_csv_line(ip="x" * 46),
    )
    path = write_log(tmp_path / "export.csv", *lines)

    assert ingest.bulk_load_logs(spark, path, store_path, NOW) == (1, 3)

    stored_df = open_store(spark, store_path).read(LOGS_TABLE)
    assert collect_tuples(
        stored_df, "endpoint", "joins_count", "etl_run_id", "ingested_at"
    ) == [("", None, None, NOW)]
    assert sizes(spark, store_path) == {LOGS_TABLE: 1, REJECTS_TABLE: 0, RUNS_TABLE: 0}


def test_full_refresh_is_atomic(spark, inbox, store_path, monkeypatch):
    store = create_populated_store(
        spark,
        store_path,
        system_logs=[request(ms=77)],
        etl_metrics=[make_run()],
        alerts=[make_alert("x", NOW)],
    )
    with monkeypatch.context() as patch, pytest.raises(Outage):
        fail_on_write(patch, LOGS_TABLE)
        ingest.reset_and_reload(spark, inbox, store_path, NOW)

    report = {
        name: tuple(counts)
        for name, *counts in collect_tuples(
            ingest.reset_and_reload(spark, inbox, store_path, NOW)
        )
    }
    first_load_rows = collect_multiset(store.read(LOGS_TABLE), *REQUEST_SCHEMA)
    ingest.reset_and_reload(spark, inbox, store_path, NOW)

    assert report == {
        **dict.fromkeys(STORE_SCHEMAS, (0, 0, 0)),
        LOGS_TABLE: (1, 6, 4),
        RUNS_TABLE: (1, 0, 0),
        "alerts": (1, 0, 0),
    }
    assert collect_multiset(store.read(LOGS_TABLE), *REQUEST_SCHEMA) == first_load_rows


def test_rejects_are_recovered_once_under_a_manual_run(spark, store_path, monkeypatch):
    invalid_fields = [
        {"status": 503},
        {"status": 503},
        {"status": 204, "execution_time": -9},
        {"status": 301},
    ]
    rejects = [
        make_reject("any", json.dumps(make_record(**overrides)))
        for overrides in invalid_fields
    ]
    store = create_populated_store(
        spark,
        store_path,
        rejected_logs=rejects,
        etl_metrics=[make_run(counts=(4, 0, 4))],
    )
    with monkeypatch.context() as patch, pytest.raises(Outage):
        fail_on_write(patch, RUNS_TABLE)
        reject_replay(spark, store_path, NOW)

    recovered = collect_tuples(
        reject_replay(spark, store_path, NOW), "reject_id", "status", "execution_time"
    )

    assert sorted(recovered) == [(1, 500, 10), (2, 500, 10), (3, 200, 0)]
    assert reject_replay(spark, store_path, NOW).isEmpty()
    assert sorted(
        collect_tuples(store.read(RUNS_TABLE), "source_type", "inserted_rows")
    ) == [("csv", 0), ("manual", 3)]
    assert_consistent(spark, store_path)
