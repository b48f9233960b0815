"""Read CSV log files in parallel while preserving exact line numbers.

The input is a single file or a folder that is searched recursively. A subfolder whose name ends in
`.csv` is treated as one multipart log file: its parts are concatenated in name order, and only the
first has a header.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reqgauge.operators.validation import drop_header, split_fields
from reqgauge.schemas import REQUEST_SCHEMA
from reqgauge.scratch import materialize_as_parquet
from reqgauge.sources.filesystem import Folder, list_files, escape_glob, relative_path
from reqgauge.sources.tableset import create_empty_df

_PART_SUFFIX_PATTERN = r"(?s)(?<=\.csv)/.*"
_SPLIT_SCHEMA = {"part": "string", "split_start": "bigint"}
_SCANNED_LINE_SCHEMA = {"line_text": "string", **_SPLIT_SCHEMA, "position": "bigint"}


class LogFiles(NamedTuple):
    """The log files at `location`, identified by their paths relative to `root`."""

    spark: SparkSession
    location: str
    root: str

    def listing(self, file_names: Iterable[str] | None = None) -> DataFrame:
        """Return `file_name` and `file_bytes` for the given files (all by default), including empty ones."""
        files_df = list_files(self.spark, *self._paths(file_names))
        return files_df.groupBy(file_name("url", self.root)).agg(
            F.sum("size").alias("file_bytes")
        )

    def scan(self, file_names: Iterable[str] | None = None) -> DataFrame:
        """Read each line with its file split and position, both of which are deterministic across reads."""
        paths = [escape_glob(path) for path in self._paths(file_names)]
        text_df = _fixed_split_session(self.spark).read.text(
            paths, recursiveFileLookup=True
        )
        # The union rebinds the result to the caller's session.
        return create_empty_df(self.spark, _SCANNED_LINE_SCHEMA).union(
            _with_split_positions(text_df)
        )

    def _paths(self, file_names: Iterable[str] | None) -> list[str]:
        return (
            [self.location]
            if file_names is None
            else [f"{self.root}/{name}" for name in file_names]
        )


def _fixed_split_session(spark: SparkSession) -> SparkSession:
    """Create a session with deterministic file splits. By default, splits depend on the number of live executors."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    for conf_key in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    ):
        session.conf.set(conf_key, spark.conf.get(conf_key))
    return session


def find_log_files(spark: SparkSession, path: str) -> LogFiles:
    """Return the log files at `path`, or raise FileNotFoundError if it does not exist."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"No log file or folder at {path}")
    is_single_file = folder.is_file() or folder.location.endswith(".csv")
    return LogFiles(
        spark,
        folder.location,
        folder.location.rpartition("/")[0] if is_single_file else folder.location,
    )


def file_name(url_col: str, root: str) -> Column:
    """Extract the log file name from `url_col`. All parts of a multipart file map to the same name."""
    return F.regexp_replace(
        relative_path(url_col, root), _PART_SUFFIX_PATTERN, ""
    ).alias("file_name")


def _with_split_positions(text_df: DataFrame) -> DataFrame:
    """Tag each line with its file split and a position that is consecutive within that split."""
    return text_df.select(
        F.make_valid_utf8("value").alias("line_text"),
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
    )


def index_splits(lines_df: DataFrame, root: str, *aggregates: Column) -> DataFrame:
    """Return one row per file split, with the line offsets of the split and its file within the whole input.

    Only the per-split counts are shuffled and sorted, about one row per million lines in large files. The lines
    themselves are not shuffled; `number_lines` adds each split's offset to their positions.
    Any extra `aggregates` are computed per split in the same pass.
    """
    global_window = Window.orderBy("file_name", "part", "split_start")
    file_window = Window.partitionBy("file_name")
    return (
        lines_df.groupBy(*_SPLIT_SCHEMA)
        .agg(
            F.count("*").alias("split_lines"),
            F.min("position").alias("first_position"),
            *aggregates,
        )
        .withColumn("file_name", file_name("part", root))
        .withColumn(
            "split_offset",
            F.sum("split_lines").over(global_window) - F.col("split_lines"),
        )
        .withColumn("file_offset", F.min("split_offset").over(file_window))
    )


def number_lines(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add `file_name`, `line_number` (1-based per file) and `ordinal` (0-based across the whole input)."""
    ordinal = F.col("split_offset") + F.col("position") - F.col("first_position")
    return (
        lines_df.join(splits_df, list(_SPLIT_SCHEMA))
        .withColumns(
            {"ordinal": ordinal, "line_number": ordinal - F.col("file_offset") + 1}
        )
        .drop(
            *_SPLIT_SCHEMA,
            "position",
            "first_position",
            "split_lines",
            "split_offset",
            "file_offset",
        )
    )


def read_raw_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV logs as numbered records of seven string fields, keeping blank lines and wrong field counts."""
    log_files = find_log_files(spark, path)
    lines_df = log_files.scan()
    splits_df = materialize_as_parquet(index_splits(lines_df, log_files.root))
    records_df = split_fields(drop_header(number_lines(lines_df, splits_df)))
    return records_df.select("file_name", "line_number", "field_count", *REQUEST_SCHEMA)
