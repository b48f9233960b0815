"""Test models against exact solutions, synthetic data with known patterns, and held-out data."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from reqgauge.functions.clock import timestamp_lit
from reqgauge.models.advisor import tuning_advisor
from reqgauge.models.breach import sla_breach_prediction
from reqgauge.models.clusters import endpoint_clusters
from reqgauge.models.cost import latency_cost_model, weighted_costs
from reqgauge.models.forecast import traffic_forecast
from reqgauge.models.shifts import latency_shifts
from reqgauge.schemas import METHODS_TABLE
from reqgauge.sources.tables import read_logs
from tests.support import (
    NOW,
    ago,
    generate_edge_case_requests,
    make_df,
    make_logs_df,
    request,
    collect_tuples,
    values,
)


@pytest.fixture(scope="module")
def typical(spark, data_root):
    return read_logs(spark, data_root / "sf0.01")


def make_workload(endpoint, points):
    return [
        request(ms=ms, endpoint=endpoint, rows_scanned=rows, joins_count=joins)
        for rows, joins, ms in points
    ]


def test_cost_coefficients_are_exact_or_null_without_unique_fit(spark):
    near_int_max = 2**31 - 100
    logs = make_logs_df(
        spark,
        make_workload(
            "/plane",
            [(near_int_max + n, n % 3, 5 + 2 * n + 30 * (n % 3)) for n in range(10)]
            + [(None, 1, 9), (1, None, 9)],
        )
        + make_workload("/flat", [(n, n % 3, 40) for n in range(10)])
        + make_workload("/same joins", [(n, 2, 3 * n) for n in range(10)])
        + make_workload(
            "/on a line", [(near_int_max - 7 * n, n, n * n) for n in range(10)]
        )
        + make_workload("/few", [(n, n % 3, n) for n in range(9)]),
    )
    assert sorted(collect_tuples(latency_cost_model(logs))) == [
        ("/flat", 10, 40.0, 0.0, 0.0, None),
        ("/on a line", 10, None, None, None, None),
        ("/plane", 10, 5.0 - 2 * near_int_max, 2.0, 30.0, 1.0),
        ("/same joins", 10, None, None, None, None),
    ]
    assert ("/same joins", 10, 0.0, 3.0, 0.0, 1.0) in collect_tuples(
        latency_cost_model(logs, allow_constant=True)
    )


def test_cost_model_matches_numpy_least_squares(typical):
    groups = dict(
        list(
            typical.toPandas()
            .dropna(subset=["rows_scanned", "joins_count"])
            .groupby("endpoint")
        )
    )
    actual = collect_tuples(latency_cost_model(typical))
    assert {row[0] for row in actual} == {
        name for name, rows in groups.items() if len(rows) >= 10
    }
    for endpoint, _, *coefficients, r_squared in actual:
        rows = groups[endpoint]
        design_matrix = np.column_stack(
            [np.ones(len(rows)), rows.rows_scanned, rows.joins_count]
        )
        scale = np.maximum(design_matrix.max(axis=0), 1)
        solution, residual, rank, _ = np.linalg.lstsq(
            design_matrix / scale, rows.execution_time
        )
        if rank < 3:
            assert coefficients == [None] * 3
        else:
            assert coefficients == pytest.approx(solution / scale, rel=1e-6, abs=1e-9)
            assert r_squared == pytest.approx(
                1 - residual[0] / rows.execution_time.var(ddof=0) / len(rows), abs=1e-9
            )


def approx_ms(ms):
    return pytest.approx(ms, rel=0.1)


def test_detects_only_sustained_latency_shifts_on_correct_dates(spark):
    rng = random.Random(6)
    latency_profiles = {
        "/slower": lambda days_ago: 200 if days_ago <= 12 else 100,
        "/faster": lambda days_ago: 50 if days_ago <= 30 else 400,
        "/steady": lambda days_ago: 100,
        "/barely slower": lambda days_ago: 110 if days_ago <= 20 else 100,
        "/incident under way": lambda days_ago: 5000 if days_ago <= 1 else 100,
        "/incident long over": lambda days_ago: 900 if days_ago == 20 else 100,
        "/incident of four days": lambda days_ago: 3000 if 3 <= days_ago <= 6 else 100,
        "/slower, then an incident": lambda days_ago: (
            5000 if days_ago <= 1 else 200 if days_ago <= 20 else 100
        ),
        "/warning, then slower": lambda days_ago: (
            200 if days_ago <= 15 or days_ago == 20 else 100
        ),
        "/there and back": lambda days_ago: 300 if 10 <= days_ago <= 29 else 100,
    }
    rows = [
        request(
            ago(days=days_ago),
            round(latency_fn(days_ago) * rng.lognormvariate(0, 0.2)),
            endpoint=name,
        )
        for name, latency_fn in latency_profiles.items()
        for days_ago in list(range(40)) * 8
    ]
    rows += [
        request(ms=0, endpoint="/once"),
        *(request(ago(days=days_ago), 0, endpoint="/zero") for days_ago in range(40)),
    ]

    assert sorted(collect_tuples(latency_shifts(make_logs_df(spark, rows)))) == [
        ("/faster", ago(days=30).date(), 72, 248, approx_ms(400), approx_ms(50)),
        ("/slower", ago(days=12).date(), 216, 104, approx_ms(100), approx_ms(200)),
        (
            "/slower, then an incident",
            ago(days=20).date(),
            152,
            168,
            approx_ms(100),
            approx_ms(200),
        ),
        (
            "/there and back",
            ago(days=29).date(),
            80,
            160,
            approx_ms(100),
            approx_ms(300),
        ),
        (
            "/there and back",
            ago(days=9).date(),
            160,
            80,
            approx_ms(300),
            approx_ms(100),
        ),
        (
            "/warning, then slower",
            ago(days=15).date(),
            192,
            128,
            approx_ms(100),
            approx_ms(200),
        ),
    ]


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def predictions_and_baseline(logs, split_time):
    logs_pdf = (
        logs.toPandas()
        .set_index("id")
        .assign(breach=lambda pdf: pdf.execution_time > 500)
    )
    train = logs_pdf[logs_pdf.request_time < split_time]
    test = logs_pdf[logs_pdf.request_time >= split_time]
    breaches_by_endpoint = train.groupby("endpoint").breach
    smoothed_rates = (breaches_by_endpoint.sum() + 10 * train.breach.mean()) / (
        breaches_by_endpoint.size() + 10
    )
    predictions = sla_breach_prediction(logs, split_time).toPandas().set_index("id")
    assert sorted(predictions.index) == sorted(test.index)
    assert (predictions.is_sla_breach[test.index] == test.breach).all()
    assert predictions.breach_probability.between(0, 1).all()
    return (
        predictions.breach_probability[test.index],
        test.endpoint.map(smoothed_rates).fillna(train.breach.mean()),
        test.breach,
    )


def test_breach_predictions_beat_endpoint_rates_on_held_out_requests(typical):
    predicted, baseline, labels = predictions_and_baseline(typical, ago(days=30))
    assert ((predicted - labels) ** 2).mean() < ((baseline - labels) ** 2).mean()
    assert roc_auc(predicted, labels) > roc_auc(baseline, labels) + 0.02


def test_breach_prediction_error_stays_near_baseline_without_signal(spark):
    rows = generate_edge_case_requests(400) + [
        request(endpoint="/unseen", rows_scanned=None, joins_count=None, id=9000)
    ]
    predicted, baseline, labels = predictions_and_baseline(
        make_logs_df(spark, rows), ago(hours=3)
    )
    assert ((predicted - labels) ** 2).mean() <= 1.1 * ((baseline - labels) ** 2).mean()


def test_breach_rate_on_training_grid_boundary_is_predicted_accurately(spark):
    rows = [
        request(time, 900 if i < 1330 else 100)
        for time in (ago(days=1), NOW)
        for i in range(10_000)
    ]
    predicted, _, _ = predictions_and_baseline(make_logs_df(spark, rows), NOW)
    assert predicted.between(0.128, 0.138).all()


def test_breach_predictions_have_no_target_leakage(spark):
    rows = generate_edge_case_requests(300)
    split_time = ago(hours=1)
    altered_rows = [
        (
            row
            if row["request_time"] < split_time
            else {**row, "execution_time": 1, "status": 404}
        )
        for row in rows
    ]
    results = (
        sla_breach_prediction(make_logs_df(spark, dataset), split_time)
        for dataset in (rows, altered_rows)
    )
    original_scores, altered_scores = (
        dict(collect_tuples(result, "id", "breach_probability")) for result in results
    )
    assert original_scores == pytest.approx(altered_scores)


@pytest.mark.parametrize(
    ("past", "probability"), [([], 0.5), ([100], 0.0), ([900], 1.0)]
)
def test_breach_predictions_with_empty_or_single_class_training_data(
    spark, past, probability
):
    logs = make_logs_df(spark, [*(request(ago(days=1), ms) for ms in past), request()])
    assert values(sla_breach_prediction(logs, NOW), "breach_probability") == [
        probability
    ]


@pytest.mark.parametrize("start", [ago(days=7), ago(days=21)])
def test_forecast_beats_hour_of_week_means_on_held_out_week(typical, start):
    counts = typical.toPandas().request_time.dt.floor("h").value_counts()
    history = counts.reindex(
        pd.date_range(counts.index.min(), start, freq="h", inclusive="left"),
        fill_value=0,
    )
    holdout = counts.reindex(pd.date_range(start, periods=168, freq="h"), fill_value=0)
    means = history.groupby([history.index.dayofweek, history.index.hour]).mean()
    baseline = means[list(zip(holdout.index.dayofweek, holdout.index.hour))].to_numpy()

    hours, actual, forecast = zip(*collect_tuples(traffic_forecast(typical, start)))

    assert (list(hours), list(actual)) == (list(holdout.index), list(holdout))
    assert np.abs(holdout - forecast).mean() < np.abs(holdout - baseline).mean()
    history_only_forecast = traffic_forecast(
        typical.where(F.col("request_time") < timestamp_lit(start)), start
    )
    assert values(history_only_forecast, "forecast_requests") == pytest.approx(forecast)


@pytest.mark.parametrize(("hours_of_history", "level"), [(0, 0), (30, 2), (400, 2)])
def test_constant_traffic_produces_constant_forecast(spark, hours_of_history, level):
    rows = [
        request(ago(hours=hours_ago)) for hours_ago in range(hours_of_history + 1)
    ] * 2
    assert values(
        traffic_forecast(make_logs_df(spark, rows), NOW), "forecast_requests"
    ) == pytest.approx([level] * 168)


def test_clusters_are_compact_and_assign_endpoints_to_nearest_centroid(typical):
    logs_pdf = typical.toPandas().fillna({"rows_scanned": 0, "joins_count": 0})
    logs_pdf = logs_pdf.assign(
        error=logs_pdf.status == 500, breach=logs_pdf.execution_time > 500
    )
    log_scale_columns = ["execution_time", "rows_scanned", "joins_count"]
    per_endpoint = logs_pdf.groupby("endpoint")
    profiles = per_endpoint[["error", "breach", *log_scale_columns]].mean()[
        per_endpoint.size() >= 10
    ]
    profiles[log_scale_columns] = np.log1p(profiles[log_scale_columns])
    scaled = (profiles - profiles.mean()) / profiles.std(ddof=0)

    actual = endpoint_clusters(typical).toPandas().set_index("endpoint").sort_index()

    centroids = scaled.groupby(actual.cluster_id).mean()
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (list(actual.index), list(centroids.index)) == (
        list(scaled.index),
        [1, 2, 3, 4, 5],
    )
    assert list(distances.argmin(axis=1) + 1) == list(actual.cluster_id)
    assert list(actual.centre_distance) == pytest.approx(distances.min(axis=1))
    assert (actual.centre_distance**2).sum() <= 0.6 * (scaled.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    "latencies",
    [[], [5], [5, 5], [5, 50, 50, 900], [1, 2, 3, 4, 5, 5], [1] * 30 + [2, 3, 4, 5, 6]],
)
def test_no_empty_clusters_with_few_distinct_profiles(spark, latencies):
    rows = [request(ms=ms, endpoint=f"/{i}") for i, ms in enumerate(latencies)] * 10
    cluster_ids = values(endpoint_clusters(make_logs_df(spark, rows)), "cluster_id")
    assert len(cluster_ids) == len(latencies)
    assert set(cluster_ids) == set(range(1, min(len(set(latencies)), 5) + 1))


def test_empty_kmeans_clusters_are_filled(spark, monkeypatch):
    monkeypatch.setattr(
        KMeansModel,
        "clusterCenters",
        lambda _: [np.zeros(5), np.zeros(5), np.full(5, 99.0)],
    )
    rows = [request(ms=2**power, endpoint=f"/{power}") for power in range(9)] * 10
    assert set(values(endpoint_clusters(make_logs_df(spark, rows)), "cluster_id")) == {
        1,
        2,
        3,
        4,
        5,
    }


def test_advisor_detects_each_injected_bottleneck(spark):
    rng = random.Random(4)

    def with_hourly_timestamps(rows):
        return [
            {**row, "request_time": ago(hours=hours_ago)}
            for hours_ago, row in enumerate(rows)
        ]

    scan_heavy = with_hourly_timestamps(
        make_workload(
            "/scans", [(100 * n, 1, 10 * n + rng.randrange(5)) for n in range(1, 101)]
        )
    )
    join_heavy = with_hourly_timestamps(
        make_workload(
            "/joins",
            [(rng.randrange(50), n % 8, 100 * (n % 8) + 50) for n in range(80)],
        )
    )
    repeated = [
        request(NOW + timedelta(seconds=n), 800, endpoint="/repeats") for n in range(21)
    ]
    always_slow = with_hourly_timestamps([request(ms=900, endpoint="/slow")] * 20)

    recommendations = tuning_advisor(
        make_logs_df(spark, scan_heavy + join_heavy + repeated + always_slow)
    )

    scan_breach_count = sum(row["execution_time"] > 500 for row in scan_heavy)
    assert collect_tuples(
        recommendations, "gain_rank", "endpoint", "change", "breaches_removed"
    ) == [
        (1, "/scans", "index", scan_breach_count),
        (2, "/joins", "simplify_joins", 30),
        (3, "/repeats", "cache", 20),
    ]


def test_weighted_costs_match_weighted_least_squares(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(1, 900, (40, 3))
    sqrt_weights = np.sqrt(1 / np.arange(1, 41))
    solution, *_ = np.linalg.lstsq(
        np.column_stack([points[:, :2], np.ones(40)]) * sqrt_weights[:, None],
        points[:, 2] * sqrt_weights,
    )

    [actual] = collect_tuples(
        weighted_costs(
            make_logs_df(spark, make_workload("/a", points.tolist())).withColumn(
                "weight", 1 / F.col("id")
            )
        )
    )

    assert actual[1:] == pytest.approx(solution[:2], rel=1e-6)


def test_index_recommendation_is_robust_to_scan_outlier(spark):
    rows = make_workload(
        "/scans", [*((100 * n, 1, 10 * n) for n in range(1, 101)), (2**31 - 1, 1, 20)]
    )
    assert collect_tuples(
        tuning_advisor(make_logs_df(spark, rows)), "change", "breaches_removed"
    ) == [("index", 50)]


def test_cache_hits_count_only_reads_after_a_completed_response(spark):
    duplicates = [
        request(ago(hours=hours_ago), 900, endpoint="/twice") for hours_ago in range(10)
    ] * 2
    overlapping_reads = [
        request(ago(milliseconds=-ms), 800, endpoint="/read")
        for ms in (0, 0, 799, *[800] * 7)
    ]
    writes = [{**row, "endpoint": "/written"} for row in overlapping_reads]
    methods = make_df(
        spark,
        METHODS_TABLE,
        [{"http_method": " get"}] * 30 + [{"http_method": "POST"}] * 10,
    )

    recommendations = tuning_advisor(
        make_logs_df(spark, duplicates + overlapping_reads + writes), methods
    )

    assert collect_tuples(
        recommendations, "endpoint", "change", "breaches_removed"
    ) == [("/read", "cache", 7)]
