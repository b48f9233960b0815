"""Source data quality reports and record recovery for quarantined rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqgauge.functions.exact import percentage
from reqgauge.functions.measures import PERCENT, Measure
from reqgauge.functions.parsing import parse_json_string_fields, parse_integer
from reqgauge.functions.rules import impact_level, first_match_with_recommendation
from reqgauge.operators.requests import union_live_and_archived
from reqgauge.operators.totals import grand_total
from reqgauge.operators.validation import validate_fields, filter_valid_records
from reqgauge.schemas import REQUEST_SCHEMA, SERVER_ERROR, SUCCESS

_REJECTED_SHARE = Measure(
    "rejected_share_pct", "rejected_count", PERCENT, denominator="all_rejects"
)

# Payloads are keyed by the CSV header, where `request_time` is named `timestamp`.
_PAYLOAD_FIELDS = [
    "timestamp" if name == "request_time" else name for name in REQUEST_SCHEMA
]


def rejection_actions(rejects: DataFrame) -> DataFrame:
    """Return rejection reasons, most frequent first, each with a recommended upstream fix."""
    reason = F.lower("reason")
    impact = impact_level(high=_REJECTED_SHARE >= 30, medium=_REJECTED_SHARE >= 15)
    recommendation_columns = first_match_with_recommendation(
        ("advice_topic", "recommended_solution"),
        (reason.contains("status"), "status"),
        (reason.contains("execution"), "execution"),
        (reason.contains("endpoint"), "endpoint"),
        otherwise=["other"],
    )
    counts = rejects.groupBy("reason").agg(F.count("*").alias("rejected_count"))
    return (
        counts.withColumn("all_rejects", grand_total(counts, "rejected_count"))
        .select(
            "reason",
            "rejected_count",
            _REJECTED_SHARE.rounded(),
            impact,
            *recommendation_columns,
        )
        .orderBy(F.desc("rejected_count"), "reason")
    )


def reject_rate_by_endpoint(
    rejects: DataFrame, logs: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return each endpoint's rejection rate and most frequent rejection reason.

    Payloads without an endpoint are grouped under the empty string.
    """
    endpoint = F.get(parse_json_string_fields(F.col("raw_payload"), ["endpoint"]), 0)[
        "endpoint"
    ]
    rejected = (
        rejects.groupBy(F.coalesce(endpoint, F.lit("")).alias("endpoint"), "reason")
        .count()
        .groupBy("endpoint")
        .agg(
            F.sum("count").alias("rejected_count"),
            F.min_by("reason", F.struct(-F.col("count"), "reason")).alias("top_reason"),
        )
    )
    accepted = (
        union_live_and_archived(logs, archive)
        .groupBy("endpoint")
        .agg(F.count("*").alias("accepted_count"))
    )
    rejected_pct = percentage("rejected_count", "rejected_count + accepted_count")
    return (
        rejected.join(accepted, "endpoint", "left")
        .fillna(0, ["accepted_count"])
        .select(
            "endpoint",
            "rejected_count",
            "accepted_count",
            rejected_pct.alias("rejected_pct"),
            "top_reason",
        )
    )


def reject_sample(rejects: DataFrame, size: int = 20, seed: int = 42) -> DataFrame:
    """Return a uniform, deterministic sample of up to `size` rejects per `reason_kind`.

    Selects the rows with the lowest seeded hash of their id. Spark applies the limit in each task
    before the shuffle, so a dominant `reason_kind` does not cause skew.
    """
    categorized = rejects.withColumn("reason_kind", F.substring_index("reason", ":", 1))
    counts = categorized.groupBy("reason_kind").agg(F.count("*").alias("kind_count"))
    sample_window = Window.partitionBy("reason_kind").orderBy(
        F.xxhash64(F.lit(seed), "id"), "id"
    )
    return (
        categorized.withColumn("sample_number", F.row_number().over(sample_window))
        .filter(F.col("sample_number") <= size)
        .join(counts, "reason_kind")
        .select(
            "reason_kind", "sample_number", "kind_count", "id", "reason", "raw_payload"
        )
    )


def recoverable_rejects(rejects: DataFrame) -> DataFrame:
    """Return the rejects that pass validation after repair, as `reject_id` plus typed request columns.

    Any 2xx status becomes 200 and any 5xx status 500; a negative execution time becomes 0.
    """
    payload = parse_json_string_fields(F.col("raw_payload"), _PAYLOAD_FIELDS)
    records = (
        rejects.select("id", F.inline(payload))
        .toDF("reject_id", *REQUEST_SCHEMA)
        .dropna()
    )
    status = parse_integer(F.col("status"))
    mapped_status = F.when(status.between(200, 299), str(SUCCESS)).when(
        status.between(500, 599), str(SERVER_ERROR)
    )
    clamped_time = F.when(parse_integer(F.col("execution_time")) < 0, "0")
    repaired = records.withColumns(
        {
            "status": F.coalesce(mapped_status, "status"),
            "execution_time": F.coalesce(clamped_time, "execution_time"),
            "reason": F.lit(None).cast("string"),
        }
    )
    return filter_valid_records(validate_fields(repaired)).select(
        "reject_id", *REQUEST_SCHEMA
    )
