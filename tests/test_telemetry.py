"""Test boundary conditions for service metrics and alerts."""

import math
from datetime import timedelta

from ledgercast.plans.telemetry import alerts, instances, metrics
from ledgercast.sources.schemas import LOG_SCHEMAS
from tests.builders import make_timestamp, make_df, make_request, make_request_log
from tests.compare import assert_rows


def test_metric_equal_to_threshold_is_not_a_breach(spark):
    log = [make_request(request_id, duration_seconds=1.0) for request_id in range(19)]
    log += [make_request(19, status=500, duration_seconds=60.0)] * 2 + [
        make_request(20, path="/metrics", status=500)
    ]
    log = make_request_log(spark, log)
    assert_rows(
        metrics.ERROR_RATE.over(log).drop("window_end"), [(20, 1, 0.05, False)] * 20
    )
    assert_rows(
        metrics.LATENCY_QUANTILES.over(log).select("n", "p95", "breached"),
        [(20, 1.0, False)] * 20,
    )


def test_invalid_values_are_skipped(spark):
    served = {"not_found": -3, "predicted": [None, math.nan, -1.0, 500.0, math.inf]}
    log = make_request_log(
        spark,
        [
            make_request(1, duration_seconds=math.nan, served=served),
            make_request(2, 7200),
        ],
    )
    assert metrics.LATENCY_QUANTILES.over(log).isEmpty()
    assert_rows(
        metrics.NOT_FOUND_RATIO.over(log).select("not_found", "predictions"),
        [(0, 5)] * 40,
    )
    nonempty_buckets_df = metrics.FORECAST_HISTOGRAM.over(log).filter(
        "bucket_count > 0"
    )
    assert_rows(
        nonempty_buckets_df,
        [
            (make_timestamp(), "0", 1, 1),
            (make_timestamp(), "500", 1, 2),
            (make_timestamp(), "+Inf", 1, 3),
        ],
    )


def test_alert_fires_only_if_breach_persists_for_required_duration(spark):
    windows = [
        (make_timestamp(second), second != 30, float(second))
        for second in (0, 15, 30, 45, 60, 75, 105)
    ]
    windows_df = make_df(
        spark, "window_end timestamp_ntz, breached boolean, level double", windows
    )
    alert = alerts.Alert("test", metrics.ERROR_RATE, "level", timedelta(seconds=30))
    expected = [
        (make_timestamp(0), None, make_timestamp(30), 15.0),
        (make_timestamp(45), make_timestamp(75), make_timestamp(90), 75.0),
        (make_timestamp(105), None, make_timestamp(120), 105.0),
    ]
    assert_rows(
        alerts.compute_alert_episodes(lambda metric: windows_df, (alert,)).drop(
            "alert"
        ),
        expected,
    )


def test_counters_reset_independently_and_deltas_span_scrape_gaps(spark):
    counters = [(-7200, 100, 5), (0, 10, 7), (1, None, 9), (20, 14, 1)]
    probes = [
        (1, make_timestamp(second), True, None, None, *totals)
        for second, *totals in counters
    ]
    scrapes_df = make_df(spark, LOG_SCHEMAS["api_scrapes"], probes * 2)
    rates_df = instances.compute_fleet_rates(scrapes_df).select(
        "instances", "requests", "errors", "restarts"
    )
    assert_rows(rates_df, [(1, 10, 2, 1), *[(1, 14, 3, 1)] * 19, (1, 4, 1, 0)])


def test_instance_summary_does_not_forward_fill_missing_model(spark):
    versions = enumerate([1, None, 1, 2, None])
    probes = [
        (
            1,
            make_timestamp(hour * 3600),
            version is not None,
            version,
            version and make_timestamp(),
        )
        for hour, version in versions
    ]
    summary_df = instances.summarize_instances(
        make_df(spark, LOG_SCHEMAS["api_scrapes"], probes)
    )
    assert_rows(summary_df, [(1, make_timestamp(14400), False, None, None, 5, 0.6, 1)])


def test_empty_log_has_no_traffic_gaps(spark):
    assert alerts.find_traffic_gaps(make_request_log(spark, [])).isEmpty()
