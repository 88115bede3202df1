"""Dashboard metrics over the request log.

Each metric has two steps: ``tally`` aggregates requests into additive counters, and ``derived`` computes rates,
ratios and quantiles from them. A batch job applies both once. A streaming job adds each micro-batch's counters to
the stored totals, so late-arriving requests update the windows they belong to.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from ledgercast.functions.calendar import tumbling_window
from ledgercast.functions.sql import columns, literal, sql_literals, stack
from ledgercast.operators.timeline import histogram_quantile, sliding_window_totals
from ledgercast.plans.serving.requests import MODE, PREDICT_PATH

WINDOW_SLIDE = timedelta(seconds=15)
SHORT_WINDOW = timedelta(minutes=5)
LONG_WINDOW = timedelta(minutes=10)

EXCLUDED_PATHS = ("/metrics", "/static")
UNMATCHED_ROUTE = "não-encontrada"

# Upper bounds of the histogram buckets: request durations in seconds, and forecasts in currency units.
LATENCY_BOUNDS = (0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0)
FORECAST_BOUNDS = (0, 500, 1000, 2500, 5000, 10000, 20000, 50000, 100000, 300000)

# Thresholds above which a window is flagged as breached.
MAX_ERROR_SHARE = 0.05
MAX_NOT_FOUND_SHARE = 0.2
MAX_PREDICT_P95_SECONDS = 1.0

_IS_PREDICT = f"path = {literal(PREDICT_PATH)}"
_FORECAST_COUNT = "coalesce(array_size(served.predicted), 0)"
_LATENCY_COUNTERS = {
    bound: f"within_{round(bound * 1000)}_ms" for bound in LATENCY_BOUNDS
}


@dataclass(frozen=True)
class Metric:
    """A metric table keyed by ``keys``, the first of which is a timestamp. ``inputs`` are the log columns it reads."""

    name: str
    inputs: tuple[str, ...]
    keys: tuple[str, ...]
    tally: Callable[[DataFrame], DataFrame]
    derived: Mapping[str, str]
    hidden: tuple[str, ...] = ()

    def finish(self, counters: DataFrame) -> DataFrame:
        """Add the derived columns to the aggregated counters."""
        return counters.select("*", *columns(self.derived))

    def over(self, log: DataFrame) -> DataFrame:
        """Compute the metric over a static log, ignoring duplicate rows."""
        return self.finish(
            self.tally(select_metric_inputs(log, [self]).distinct())
        ).drop(*self.hidden)


def select_metric_inputs(log: DataFrame, metrics: Iterable[Metric]) -> DataFrame:
    """Select the log columns required by the given metrics."""
    return log.select(
        "request_id",
        "ts",
        *dict.fromkeys(name for metric in metrics for name in metric.inputs),
    )


def filter_tracked_requests(requests: DataFrame) -> DataFrame:
    """Add a ``route`` column and filter out requests to excluded paths."""
    with_route = requests.selectExpr(
        "*", f"coalesce(path, {literal(UNMATCHED_ROUTE)}) AS route"
    )
    return with_route.filter(f"route NOT IN ({sql_literals(EXCLUDED_PATHS)})")


def per_second(count_expr: str) -> str:
    """Return SQL that converts a count over ``SHORT_WINDOW`` to a per-second rate."""
    return f"{count_expr} / {SHORT_WINDOW.seconds}"


def _aggregate_routes(requests: DataFrame) -> DataFrame:
    return sliding_window_totals(
        filter_tracked_requests(requests),
        "ts",
        ["route"],
        {"requests": "count(*)"},
        SHORT_WINDOW,
        WINDOW_SLIDE,
    )


def _aggregate_errors(requests: DataFrame) -> DataFrame:
    counters = {
        "requests": "count(*)",
        "errors": "count_if(status BETWEEN 500 AND 599)",
    }
    return sliding_window_totals(
        filter_tracked_requests(requests),
        "ts",
        [],
        counters,
        SHORT_WINDOW,
        WINDOW_SLIDE,
    )


def _aggregate_latencies(requests: DataFrame) -> DataFrame:
    timed_requests = filter_tracked_requests(requests).filter(
        "duration_seconds IS NOT NULL AND NOT isnan(duration_seconds)"
    )
    buckets = {
        name: f"count_if(duration_seconds <= {literal(bound)})"
        for bound, name in _LATENCY_COUNTERS.items()
    }
    return sliding_window_totals(
        timed_requests,
        "ts",
        ["route"],
        {"n": "count(*)", **buckets},
        SHORT_WINDOW,
        WINDOW_SLIDE,
    )


def _aggregate_not_found(requests: DataFrame) -> DataFrame:
    not_found_count = "greatest(served.not_found, 0)"
    served_requests = requests.filter(
        f"{_IS_PREDICT} AND ({not_found_count} > 0 OR {_FORECAST_COUNT} > 0)"
    )
    counters = {
        "not_found": f"sum({not_found_count})",
        "predictions": f"sum({_FORECAST_COUNT})",
    }
    return sliding_window_totals(
        served_requests, "ts", [], counters, LONG_WINDOW, WINDOW_SLIDE
    )


def _aggregate_calls(requests: DataFrame) -> DataFrame:
    calls = requests.filter(f"{_IS_PREDICT} AND status IN (200, 404)").selectExpr(
        "*", f"{MODE} AS mode"
    )
    counters = {"calls": "count(*)", "predictions": f"sum({_FORECAST_COUNT})"}
    return sliding_window_totals(
        calls, "ts", ["mode"], counters, SHORT_WINDOW, WINDOW_SLIDE
    )


def _aggregate_forecasts(requests: DataFrame) -> DataFrame:
    counters = {
        **{f"le_{bound}": f"count_if(value <= {bound})" for bound in FORECAST_BOUNDS},
        "le_inf": "count(*)",
    }
    bounds = [*map(str, FORECAST_BOUNDS), "+Inf"]
    buckets = [
        (literal(bound), f"{cumulative} - {previous_cumulative}", cumulative)
        for bound, previous_cumulative, cumulative in zip(
            bounds, ["0", *counters], counters
        )
    ]
    return (
        requests.filter(_IS_PREDICT)
        .selectExpr(
            f"{tumbling_window('ts', timedelta(hours=1))}.start AS hour_start", "served"
        )
        .selectExpr("hour_start", "explode(served.predicted) AS value")
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("hour_start")
        .agg(*columns(counters))
        .selectExpr(
            "hour_start", stack(buckets, "le", "bucket_count", "cumulative_count")
        )
    )


REQUEST_RATE = Metric(
    "request_rate",
    inputs=("path",),
    keys=("window_end", "route"),
    tally=_aggregate_routes,
    derived={
        "per_second": per_second("requests"),
        "total_per_second": per_second("sum(requests) OVER (PARTITION BY window_end)"),
    },
)
ERROR_RATE = Metric(
    "error_rate",
    inputs=("path", "status"),
    keys=("window_end",),
    tally=_aggregate_errors,
    derived={
        "error_share": "errors / requests",
        "breached": f"errors / requests > {literal(MAX_ERROR_SHARE)}",
    },
)
LATENCY_QUANTILES = Metric(
    "latency_quantiles",
    inputs=("path", "duration_seconds"),
    keys=("window_end", "route"),
    tally=_aggregate_latencies,
    derived={
        "p50": histogram_quantile(50, _LATENCY_COUNTERS, "n"),
        "p95": histogram_quantile(95, _LATENCY_COUNTERS, "n"),
        "breached": f"route = {literal(PREDICT_PATH)} AND 100 * {_LATENCY_COUNTERS[MAX_PREDICT_P95_SECONDS]} < 95 * n",
    },
    hidden=tuple(_LATENCY_COUNTERS.values()),
)
NOT_FOUND_RATIO = Metric(
    "not_found_ratio",
    inputs=("path", "served"),
    keys=("window_end",),
    tally=_aggregate_not_found,
    derived={
        "not_found_share": "not_found / (not_found + predictions)",
        "breached": f"not_found / (not_found + predictions) > {literal(MAX_NOT_FOUND_SHARE)}",
    },
)
CALLS_BY_MODE = Metric(
    "calls_by_mode",
    inputs=("path", "status", "reference_month", "served"),
    keys=("window_end", "mode"),
    tally=_aggregate_calls,
    derived={
        "calls_per_second": per_second("calls"),
        "predictions_per_second": per_second("predictions"),
    },
)
FORECAST_HISTOGRAM = Metric(
    "forecast_histogram",
    inputs=("path", "served"),
    keys=("hour_start", "le"),
    tally=_aggregate_forecasts,
    derived={},
)

METRICS = (
    REQUEST_RATE,
    ERROR_RATE,
    LATENCY_QUANTILES,
    NOT_FOUND_RATIO,
    CALLS_BY_MODE,
    FORECAST_HISTOGRAM,
)
