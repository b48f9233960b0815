"""Reprocess repairable records from the quarantine table."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqgauge.functions.clock import timestamp_lit, to_naive_utc
from reqgauge.operators.rejects import recoverable_rejects
from reqgauge.schemas import LOGS_TABLE, REJECTS_TABLE, REQUEST_SCHEMA, RUNS_TABLE
from reqgauge.sources.store import append_with_ids, open_store
from reqgauge.sources.tableset import Table

RECOVERED_REJECTS_TABLE = "recovered_rejects"


def reject_replay(
    spark: SparkSession, store_path: str, load_time: datetime | None = None
) -> DataFrame:
    """Repair and revalidate rejected records, load those that pass as one `manual` run, and return them.

    The quarantine table is left unchanged because run records count its rows. Recovered rejects are tracked in a
    separate table that is committed in the same transaction as the requests, so no reject is loaded twice.
    """
    run_id = F.lit(str(uuid.uuid4()))
    loaded_at = timestamp_lit(to_naive_utc(load_time))
    with open_store(spark, store_path).change() as change:
        change.declare(
            RECOVERED_REJECTS_TABLE,
            Table({"reject_id": "bigint", **REQUEST_SCHEMA, "etl_run_id": "string"}),
        )
        pending_df = change.read(REJECTS_TABLE).join(
            change.read(RECOVERED_REJECTS_TABLE),
            F.col("id") == F.col("reject_id"),
            "left_anti",
        )
        written_folders = change.append(
            RECOVERED_REJECTS_TABLE,
            recoverable_rejects(pending_df).withColumn("etl_run_id", run_id),
        )
        recovered_df = change.read_folders(RECOVERED_REJECTS_TABLE, written_folders)
        recovered_count = append_with_ids(
            change,
            LOGS_TABLE,
            recovered_df.withColumn("ingested_at", loaded_at),
            ["reject_id"],
        ).row_count
        if recovered_count:
            run_record_df = spark.range(0, 1, numPartitions=1).select(
                run_id.alias("run_id"),
                F.lit("manual").alias("source_type"),
                F.lit(recovered_count).alias("total_rows"),
                F.lit(recovered_count).alias("inserted_rows"),
                F.lit(0).alias("rejected_rows"),
                loaded_at.alias("load_time"),
                F.lit("Recovered from the quarantine").alias("notes"),
            )
            change.append(RUNS_TABLE, run_record_df)
        else:
            change.detach(RECOVERED_REJECTS_TABLE, written_folders)
    return recovered_df.drop("etl_run_id")
