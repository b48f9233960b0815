"""Models trained on the request log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reqgauge.functions.clock import DAY, WEEK
from reqgauge.models import advisor, breach, clusters, cost, forecast, shifts
from reqgauge.queries.common import AS_OF
from reqgauge.sources.tables import read_logs, read_methods


def latency_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each endpoint's latency cost per scanned row and per join."""
    return cost.latency_cost_model(read_logs(spark, data_dir))


def latency_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return endpoints with a sustained increase or decrease in latency, with the change point date."""
    return shifts.latency_shifts(read_logs(spark, data_dir))


def sla_breach_prediction(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict the SLA breach probability of each request in the last 30 days, training on earlier data."""
    return breach.sla_breach_prediction(
        read_logs(spark, data_dir), split=as_of - 30 * DAY
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast the last week's hourly request volume from earlier data and compare it with the actuals."""
    return forecast.traffic_forecast(read_logs(spark, data_dir), start=as_of - WEEK)


def endpoint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group endpoints into five clusters by latency, errors and database load."""
    return clusters.endpoint_clusters(read_logs(spark, data_dir))


def tuning_advisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend indexing, caching and join changes per endpoint, ranked by the estimated reduction in SLA breaches."""
    return advisor.tuning_advisor(
        read_logs(spark, data_dir), read_methods(spark, data_dir)
    )
