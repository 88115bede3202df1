"""Request log alerts for sustained threshold breaches and traffic gaps."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import session_window

from ledgercast.functions.calendar import seconds_between
from ledgercast.functions.sql import columns, literal
from ledgercast.operators.frames import union_all
from ledgercast.operators.timeline import gaps
from ledgercast.plans.telemetry.metrics import (
    ERROR_RATE,
    LATENCY_QUANTILES,
    NOT_FOUND_RATIO,
    WINDOW_SLIDE,
    Metric,
    select_metric_inputs,
    filter_tracked_requests,
)
from ledgercast.sources.scratch import stage


@dataclass(frozen=True)
class Alert:
    """An alert rule that fires once ``metric`` has breached its threshold continuously for the ``needs`` duration."""

    name: str
    metric: Metric
    value: str
    needs: timedelta


ALERTS = (
    Alert("HighServerErrorRate", ERROR_RATE, "error_share", timedelta(minutes=5)),
    Alert("HighPredictLatency", LATENCY_QUANTILES, "p95", timedelta(minutes=5)),
    Alert(
        "HighAccountsNotFoundRate",
        NOT_FOUND_RATIO,
        "not_found_share",
        timedelta(minutes=10),
    ),
)


def compute_alert_episodes(
    get_metric_windows: Callable[[Metric], DataFrame],
    alerts: tuple[Alert, ...] = ALERTS,
) -> DataFrame:
    """Group consecutive breached windows into episodes with start, fire (if any) and resolve times and a peak value.

    ``get_metric_windows`` returns a metric's rows, from either a static log or a stream's output table. The row count
    depends on the time range, not on traffic volume.
    """
    breaches = union_all(
        get_metric_windows(alert.metric)
        .filter("breached")
        .select(
            "window_end",
            *columns(
                alert=literal(alert.name), needs=literal(alert.needs), value=alert.value
            ),
        )
        for alert in alerts
    )
    episode = session_window("window_end", f"{WINDOW_SLIDE.seconds} seconds").alias(
        "episode"
    )
    return (
        breaches.groupBy("alert", "needs", episode)
        .agg(*columns(peak_value="max(value)"))
        .selectExpr(
            "alert",
            "episode.start AS pending_since",
            "IF(episode.start + needs < episode.end, episode.start + needs, NULL) AS fired_at",
            "episode.end AS resolved_at",
            "peak_value",
        )
    )


def compute_episodes_from_log(
    log: DataFrame, alerts: tuple[Alert, ...] = ALERTS
) -> DataFrame:
    """Run ``compute_alert_episodes`` on a static log, reading and deduplicating it once for all alerts."""
    requests = stage(
        select_metric_inputs(log, (alert.metric for alert in alerts)).distinct()
    )
    return compute_alert_episodes(
        lambda metric: metric.finish(metric.tally(requests)), alerts
    )


def find_traffic_gaps(
    log: DataFrame, gap_threshold: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find periods within the log's time range where a route had no requests for longer than ``gap_threshold``."""
    start, end = map(literal, log.selectExpr("min(ts)", "max(ts)").first())
    return gaps(
        filter_tracked_requests(log), "route", "ts", gap_threshold, start, end
    ).selectExpr(
        "route",
        "since AS silent_from",
        f"coalesce(until, {end}) AS silent_until",
        f"{seconds_between('since', f'coalesce(until, {end})')} AS silent_seconds",
        "until IS NOT NULL AS resumed",
    )
