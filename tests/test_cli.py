import pyarrow.parquet as pq
import pytest

from reqgauge.cli import COMMANDS, main
from reqgauge.schemas import LOGS_TABLE
from reqgauge.sources.tableset import TableSet
from reqgauge.streaming.metrics import MINUTE_METRICS_TABLE
from tests.support import make_arrow_table, make_csv_line, request, values, write_log


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"reqgauge {command}" in capsys.readouterr().out


def test_stream_command_processes_available_files_and_exits(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for file_index in range(2):
        pq.write_table(
            make_arrow_table(LOGS_TABLE, [request()]),
            tmp_path / f"inbox/{file_index}.parquet",
        )

    main(
        [
            "stream",
            "minute-metrics",
            str(tmp_path / "inbox"),
            str(tmp_path / "live"),
            "--files-per-batch",
            "1",
        ]
    )

    snapshot = TableSet(spark, tmp_path / "live").snapshot()
    assert snapshot.tables[MINUTE_METRICS_TABLE].marks == {"last_batch": 1}
    assert values(snapshot.read(MINUTE_METRICS_TABLE), "total_requests") == [2]


def test_cli_end_to_end(spark, tmp_path, store_path, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    path = write_log(
        tmp_path / "a.csv", make_csv_line(status=500), make_csv_line(status=999)
    )
    as_of_midnight = ("--as-of", "2024-01-31T01:00:00+01:00")

    assert "alert_threshold_config" in run_cli("create-tables", store_path)
    assert "Completed successfully" in run_cli(
        "load", path, store_path, "--load-time", "2024-01-30 23:40"
    )
    assert "health_check_completed" in run_cli(
        "health-check", store_path, *as_of_midnight
    )
    assert "error_rate_pct" in run_cli(
        "sql", store_path, "SELECT metric_name FROM alerts"
    )
    assert "DELAYED" in run_cli("query", "etl_delay", store_path, *as_of_midnight)
    assert "CRITICAL_DELAY" in run_cli("query", "etl_delay", store_path)
    run_cli("--save", tmp_path / "saved", "query", "endpoint_risk", store_path)
    assert values(spark.read.parquet(str(tmp_path / "saved")), "endpoint") == ["/a"]
