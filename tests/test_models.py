"""Test the models against brute-force references and simple baselines on held-out days."""

import math
from collections import Counter

import numpy as np
import pytest

from beaconlake.models import smoothing
from beaconlake.models.click_model import ClickModel
from beaconlake.plans import models
from beaconlake.sinks.batches import latest_version_folder
from tests.comparison import assert_same_rows, query_duckdb
from tests.inputs import make_timestamp, make_event, make_traffic_row, uuid_of

IMPRESSIONS_QUERY = (
    "SELECT ad_id, hour(occurred_at), is_clicked, occurred_at FROM flagged_impressions"
)


def build_hourly_matrices(impressions):
    ad_ids = sorted({impression[0] for impression in impressions})
    impression_counts, click_counts = np.zeros((2, len(ad_ids), 24))
    for ad_id, hour, is_clicked, _ in impressions:
        impression_counts[ad_ids.index(ad_id), hour] += 1
        click_counts[ad_ids.index(ad_id), hour] += is_clicked
    return ad_ids, impression_counts, click_counts


def test_fitted_prior_maximizes_likelihood(spark, medium_data):
    rows = models.smoothed_ad_clickthrough(spark, medium_data).collect()
    counts_query = """
        SELECT ad_id, count(DISTINCT impression_id), count(DISTINCT c.impression_id)
        FROM raw_impressions LEFT JOIN raw_clicks c USING (ad_id, impression_id)
        WHERE ad_id IS NOT NULL AND impression_id IS NOT NULL GROUP BY ad_id
    """
    assert_same_rows([row[:3] for row in rows], query_duckdb(medium_data, counts_query))

    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(a, b):
        return sum(log_beta(k + a, n - k + b) - log_beta(a, b) for _, n, k, *_ in rows)

    alpha = rows[0].alpha
    beta = rows[0].beta
    scale_factors = (0.995, 1, 1.005)
    assert log_likelihood(alpha, beta) == max(
        log_likelihood(alpha * a, beta * b)
        for a in scale_factors
        for b in scale_factors
    )
    for _, n, k, _, _, rate in rows:
        assert rate == pytest.approx((k + alpha) / (n + alpha + beta))


def test_binned_prior_approximates_unbinned_prior(spark, monkeypatch):
    rng = np.random.default_rng(0)
    impression_counts = rng.integers(1_000, 2_000_000, size=3000)
    click_counts = rng.binomial(impression_counts, rng.beta(8, 20, size=3000))
    ads_df = spark.createDataFrame(
        zip(impression_counts.tolist(), click_counts.tolist()),
        ["impressions", "clicked"],
    )
    binned = smoothing.fit_prior(ads_df)
    monkeypatch.setattr(smoothing, "_BINS_PER_LOG_UNIT", 10**9)
    unbinned = smoothing.fit_prior(ads_df)
    assert (binned.alpha, binned.beta) == pytest.approx(
        (unbinned.alpha, unbinned.beta), rel=0.001
    )


def test_prior_stays_within_bounds_without_clicks(spark, tables):
    tables.add(
        "raw_impressions",
        *(make_event(str(i), "a", make_timestamp("10:00")) for i in range(5)),
    )
    row = models.smoothed_ad_clickthrough(spark, tables.path).first()
    assert (row.alpha, row.beta) == pytest.approx((0.01, 1000), rel=0.01)


def test_hour_adjusted_rates_match_brute_force(spark, small_data):
    ad_ids, impression_counts, click_counts = build_hourly_matrices(
        query_duckdb(small_data, IMPRESSIONS_QUERY)
    )

    def safe_divide(a, b):
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    hour_factors = np.ones(24)
    for _ in range(10):
        rates = safe_divide(click_counts.sum(axis=1), impression_counts @ hour_factors)
        hour_factors = safe_divide(click_counts.sum(axis=0), rates @ impression_counts)
    totals = (
        matrix.sum(axis=1).astype(int).tolist()
        for matrix in (impression_counts, click_counts)
    )
    expected = list(zip(ad_ids, *totals, rates.tolist()))
    assert_same_rows(models.hour_adjusted_clickthrough(spark, small_data), expected)


def test_click_model_beats_smoothed_baseline_on_held_out_days(spark, medium_data):
    training_rows = [
        row
        for row in query_duckdb(medium_data, IMPRESSIONS_QUERY)
        if row[3] < make_timestamp("00:00")
    ]
    impression_counts = Counter(ad_id for ad_id, *_ in training_rows)
    click_counts = Counter(
        ad_id for ad_id, _, is_clicked, _ in training_rows if is_clicked
    )
    predictions = models.click_prediction(spark, medium_data).collect()

    def log_loss(predict):
        return -sum(
            row.clicked * math.log(predict(row))
            + (row.impressions - row.clicked) * math.log(1 - predict(row))
            for row in predictions
        )

    def predict_baseline(row):
        return (
            click_counts[row.ad_id]
            + 10 * click_counts.total() / impression_counts.total()
        ) / (impression_counts[row.ad_id] + 10)

    assert sum(row.impressions for row in predictions) + len(training_rows) == len(
        query_duckdb(medium_data, IMPRESSIONS_QUERY)
    )
    assert log_loss(lambda row: row.probability) < log_loss(predict_baseline)


def test_held_out_clicks_do_not_leak_into_saved_model(spark, tables, workspace):
    def predict():
        predictions_df = models.click_prediction(
            spark, tables.path, workspace=workspace.root.path
        )
        return predictions_df.select("ad_id", "hour_of_day", "probability").collect()

    training_events = [
        make_event(str(i), "a", make_timestamp("2019-06-05 10:00")) for i in range(9)
    ]
    held_out_events = [
        make_event("x", "a", make_timestamp("10:00")),
        make_event("y", "unseen", make_timestamp("03:00")),
    ]
    tables.add("raw_impressions", *training_events, *held_out_events)
    tables.add("raw_clicks", *training_events[:3])
    initial_predictions = predict()
    tables.add("raw_clicks", *held_out_events)
    assert_same_rows(predict(), initial_predictions)
    model = ClickModel.load(latest_version_folder(workspace.output("click_model")))
    features_df = spark.createDataFrame(
        [("a", 10), ("unseen", 3)], "ad_id string, hour_of_day int"
    )
    assert_same_rows(model.score(features_df), initial_predictions)


def test_forecasts_beat_mean_baseline(spark, medium_data):
    query = """
        SELECT ad_id, avg(impressions + clicks) FROM dated_traffic
        WHERE day BETWEEN '2019-04-29' AND '2019-05-26' GROUP BY ad_id HAVING count(*) >= 7
    """
    means = dict(query_duckdb(medium_data, query))
    rows = models.ad_traffic_forecast(spark, medium_data).collect()
    assert Counter(row.ad_id for row in rows) == dict.fromkeys(means, 7)
    rows_with_actuals = [row for row in rows if row.actual is not None]
    forecast_error = sum(abs(row.actual - row.forecast) for row in rows_with_actuals)
    assert forecast_error < sum(
        abs(row.actual - means[row.ad_id]) for row in rows_with_actuals
    )


def test_held_out_actuals_do_not_leak_into_forecasts(spark, tables):
    training_rows = (
        make_traffic_row("a", f"2019-05-{day}", 10, None) for day in range(20, 27)
    )
    tables.add(
        "ad_traffic", *training_rows, make_traffic_row("a", "2019-05-27", 900, 99)
    )
    forecasts_df = models.ad_traffic_forecast(spark, tables.path).select(
        "actual", "forecast"
    )
    assert_same_rows(forecasts_df, [(999, 10.0)] + [(None, 10.0)] * 6)


def test_daypart_clusters_are_compact_converged_and_deterministic(spark, medium_data):
    ad_ids, impression_counts, _ = build_hourly_matrices(
        query_duckdb(medium_data, IMPRESSIONS_QUERY)
    )
    eligible_mask = impression_counts.sum(axis=1) >= 20
    profiles = impression_counts[eligible_mask] / impression_counts[eligible_mask].sum(
        axis=1, keepdims=True
    )
    rows = sorted(models.ad_daypart_clusters(spark, medium_data).collect())
    assert [row.ad_id for row in rows] == [
        ad_id for ad_id, is_eligible in zip(ad_ids, eligible_mask) if is_eligible
    ]

    def compute_centroid_distances(labels):
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in range(4)]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        return distances[np.arange(len(profiles)), labels], distances.min(axis=1)

    assigned_distances, nearest_distances = compute_centroid_distances(
        np.array([row.segment for row in rows])
    )
    baseline_distances, _ = compute_centroid_distances(
        impression_counts[eligible_mask].reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (assigned_distances**2).sum() <= (baseline_distances**2).sum() + 1e-9
    assert (assigned_distances > nearest_distances + 1e-9).mean() <= 0.02
    assert_same_rows(models.ad_daypart_clusters(spark, medium_data), rows)


def test_burst_and_orphan_clicks_are_invalid_but_resends_are_valid(spark, tables):
    def make_ad_event(name, offset_seconds=0):
        timestamp = make_timestamp("10:00", seconds=offset_seconds)
        return make_event(
            uuid_of(name), uuid_of("ad"), timestamp, click_id=uuid_of(offset_seconds)
        )

    tables.add(
        "raw_impressions",
        make_ad_event("resent"),
        make_ad_event("double"),
        make_ad_event("burst"),
    )
    burst_clicks = (make_ad_event("burst", second) for second in range(1, 9))
    double_clicks = make_ad_event("double", 2), make_ad_event("double", 3)
    tables.add(
        "raw_clicks",
        *[make_ad_event("resent", 2)] * 9,
        *double_clicks,
        *burst_clicks,
        make_ad_event("orphan"),
    )
    grouped_clicks = models.invalid_click_scoring(spark, tables.path).groupBy(
        "impression_id", "invalid"
    )
    expected = [
        ("resent", False, 9),
        ("double", False, 2),
        ("burst", True, 8),
        ("orphan", True, 1),
    ]
    assert_same_rows(
        grouped_clicks.count(), [(uuid_of(name), *rest) for name, *rest in expected]
    )
