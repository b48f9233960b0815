import gzip

import pytest
from py4j.protocol import CALL_COMMAND_NAME

from reqgauge.sources.log_files import find_log_files, read_raw_logs
from tests.support import HEADER, make_csv_line, collect_tuples, write_log


def make_numbered_lines(line_numbers):
    return [make_csv_line(execution_time=number) for number in line_numbers]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 3000)
    configure("spark.sql.files.openCostInBytes", 0)
    line_counts = {"big.csv": 1500, "small.csv": 3, "middle.csv": 70}
    for name, line_count in line_counts.items():
        write_log(tmp_path / name, *make_numbered_lines(range(2, line_count + 1)))
    assert find_log_files(spark, tmp_path).scan().rdd.getNumPartitions() > 20

    actual = collect_tuples(
        read_raw_logs(spark, tmp_path), "file_name", "line_number", "execution_time"
    )

    assert sorted(actual) == sorted(
        (name, n, str(n))
        for name, line_count in line_counts.items()
        for n in range(2, line_count + 1)
    )


def test_line_numbers_are_stable_when_parallelism_changes_between_count_and_read(
    spark, tmp_path, configure
):
    configure("spark.sql.files.openCostInBytes", 0)
    records = read_raw_logs(
        spark, write_log(tmp_path / "a.csv", *make_numbered_lines(range(2, 500)))
    )
    configure("spark.sql.leafNodeDefaultParallelism", 31)

    assert sorted(collect_tuples(records, "line_number", "execution_time")) == [
        (n, str(n)) for n in range(2, 500)
    ]
    assert records.sparkSession is spark


def test_multipart_file_has_one_header_and_continuous_line_numbers(spark, tmp_path):
    write_log(tmp_path / "day.csv/part-0", *make_numbered_lines([2, 3]))
    write_log(
        tmp_path / "day.csv/part-2",
        *make_numbered_lines([5]),
        header=make_csv_line(execution_time=4),
    )
    (tmp_path / "day.csv/part-1").touch()
    (tmp_path / "day.csv/_SUCCESS").write_text("hidden")

    actual = collect_tuples(
        read_raw_logs(spark, tmp_path), "file_name", "line_number", "execution_time"
    )

    assert sorted(actual) == [("day.csv", n, str(n)) for n in range(2, 6)]


def test_malformed_lines_are_preserved(spark, tmp_path):
    path = write_log(
        tmp_path / "a.csv", "", "a,b", make_csv_line() + ",extra", ",,,,,,", header=""
    )
    actual = collect_tuples(
        read_raw_logs(spark, path), "file_name", "line_number", "field_count", "ip"
    )
    assert sorted(actual) == [
        ("a.csv", 2, 0, None),
        ("a.csv", 3, 2, None),
        ("a.csv", 4, 8, None),
        ("a.csv", 5, 7, ""),
    ]


def test_handles_line_endings_compression_and_special_characters_in_paths(
    spark, tmp_path
):
    inbox = tmp_path / "in box [1]%20+"
    text = f"{HEADER}\r\n{make_csv_line()}\r\n{make_csv_line()}"
    (inbox / "day=1").mkdir(parents=True)
    (inbox / "day=1/a b+c%41{*}.log").write_bytes(text.encode("utf-8-sig"))
    (inbox / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))

    actual = collect_tuples(
        read_raw_logs(spark, inbox), "file_name", "line_number", "joins_count"
    )

    assert sorted(actual) == [
        (name, n, "1")
        for name in ("day=1/a b+c%41{*}.log", "packed.csv.gz")
        for n in (2, 3)
    ]


def test_listing_includes_empty_files_and_skips_hidden_ones(spark, tmp_path):
    for name in ("empty.csv", ".uploading.csv", "_notes"):
        (tmp_path / name).touch()
    assert collect_tuples(find_log_files(spark, tmp_path).listing()) == [
        ("empty.csv", 0)
    ]
    assert read_raw_logs(spark, tmp_path).isEmpty()


def test_listing_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    for number in range(3000):
        (tmp_path / f"{number}.csv").write_text("x" * (number % 2))
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: commands.append(command)
        or original_send(command, **kwargs),
    )

    assert find_log_files(spark, tmp_path).listing().count() == 3000
    assert 0 < sum(command.startswith(CALL_COMMAND_NAME) for command in commands) < 1000


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        find_log_files(spark, tmp_path / "nowhere")
