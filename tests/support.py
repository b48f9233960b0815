"""Builders for small test inputs. All addresses, paths and failures in the tests are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reqgauge.plans.setup import import_tables
from reqgauge.schemas import EXPORT_SCHEMAS, LOGS_TABLE, STORE_SCHEMAS, to_ddl
from reqgauge.sources.tableset import Transaction, TableSet

NOW = datetime(2024, 1, 31)
HEADER = "ip,endpoint,status,timestamp,execution_time,rows_scanned,joins_count"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def ago(**span):
    return NOW - timedelta(**span)


def request(time=NOW, ms=100, status=200, endpoint="/a", **others):
    defaults = {
        "ip": "192.0.2.1",
        "rows_scanned": 10,
        "joins_count": 1,
        "etl_run_id": "run",
        "ingested_at": NOW,
    }
    return {
        **defaults,
        "request_time": time,
        "execution_time": ms,
        "status": status,
        "endpoint": endpoint,
        **others,
    }


def make_run(run_id="run", load_time=NOW, counts=(0, 0, 0), **others):
    row_counts = dict(zip(("total_rows", "inserted_rows", "rejected_rows"), counts))
    return {
        "run_id": run_id,
        "source_type": "csv",
        "load_time": load_time,
        **row_counts,
        **others,
    }


def make_reject(reason="Missing endpoint", payload="[]", **others):
    defaults = {
        "etl_run_id": "run",
        "source_type": "csv",
        "line_number": 2,
        "created_at": NOW,
    }
    return {**defaults, "reason": reason, "raw_payload": payload, **others}


def make_alert(metric_name, time, endpoint=None):
    return {
        "metric_name": metric_name,
        "alert_time": time,
        "endpoint": endpoint,
        "metric_value": Decimal(1),
    }


def make_record(**overrides):
    """Return the raw fields of a valid record with `overrides` applied."""
    defaults = ("192.0.2.1", "/a", "200", "2024-01-30 23:30:00.000", "10", "5", "1")
    return {
        **dict(zip(HEADER.split(","), defaults)),
        **{name: str(value) for name, value in overrides.items()},
    }


def make_csv_line(**overrides):
    return ",".join(make_record(**overrides).values())


def make_arrow_table(table, rows):
    """Build an Arrow table with the schema of `table`. Missing columns are null; ids default to 1-based row numbers."""
    columns = EXPORT_SCHEMAS[table]
    rows_with_ids = [
        {next(iter(columns)): row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        rows_with_ids,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(
        make_arrow_table(table, rows), to_ddl(EXPORT_SCHEMAS[table])
    )


def make_logs_df(spark, rows):
    return make_df(spark, LOGS_TABLE, rows)


def write_export(folder, **tables):
    """Write every export table to `folder` as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in EXPORT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def create_populated_store(spark, store_path, **tables):
    import_tables(
        spark,
        write_export(Path(f"{store_path}-export"), **tables),
        store_path,
        tables.keys() & STORE_SCHEMAS,
    )
    return TableSet(spark, store_path)


def write_log(path, *lines, header=HEADER):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8")
    return str(path)


def collect_tuples(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df, *columns):
    return Counter(collect_tuples(df, *columns))


def values(df, column):
    return [value for (value,) in collect_tuples(df, column)]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the exported tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in EXPORT_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


class Outage(Exception):
    """A failure injected by a test."""


def fail_on_write(monkeypatch, table):
    """Make every write to `table` fail after its files are on disk."""
    original_append = Transaction.append

    def failing_append(transaction, name, df, **options):
        result = original_append(transaction, name, df, **options)
        if name == table:
            raise Outage(table)
        return result

    monkeypatch.setattr(Transaction, "append", failing_append)


def generate_edge_case_requests(count, seed=1, span=timedelta(hours=6)):
    """Generate requests near thresholds and time boundaries, with similar names, duplicates, nulls and a hot endpoint."""
    rng = random.Random(seed)
    endpoints = ["/hot"] * 6 + [
        "/a",
        "/A",
        "/a ",
        "/a/",
        " ",
        "null",
        "/café",
        "/café",
        "/Ａ",
        "/\U0001f9f6",
    ]
    endpoints += ["/o/7/81?x=1", "/o/8/9", "12", "?q"]
    step, rows = timedelta(seconds=30), []
    while len(rows) < count:
        time = NOW - step * rng.choice([1, 10, 10]) * rng.randint(
            -2, span // (10 * step)
        )
        time += timedelta(milliseconds=rng.choice([0, 0, 0, 1, -1]))
        row = request(
            time,
            ms=rng.choice(
                [
                    0,
                    100,
                    101,
                    300,
                    301,
                    500,
                    500,
                    501,
                    700,
                    701,
                    2999,
                    3000,
                    5000,
                    5001,
                    9000,
                ]
            ),
            status=rng.choice([200, 200, 200, 404, 500, 500]),
            endpoint=rng.choice(endpoints),
            ip=rng.choice(["", "unknown", "192.0.2.1", "192.0.2.1"]),
            rows_scanned=rng.choice([None, 0, 1999, 4999, 5000, 2**31 - 1]),
            joins_count=rng.choice([None, 0, 2, 3, 5]),
            etl_run_id=rng.choice([None, "run", "RUN", "run ", "lost"]),
            ingested_at=time.replace(microsecond=0)
            + timedelta(minutes=rng.choice([-1, 0, 15, 16, 60, 61, 180])),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return [
        {**row, "id": row_id}
        for row, row_id in zip(rows, rng.sample(range(1, 3 * count), count))
    ]
