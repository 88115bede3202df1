"""Sliding windows, histogram quantiles and gaps over event times."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from ledgercast.functions.calendar import tumbling_window
from ledgercast.functions.sql import columns, case_when, literal


def explode_window_ends(bucket_end: str, length: timedelta, slide: timedelta) -> str:
    """Build SQL that explodes the time bucket ending at ``bucket_end`` into the ends of its sliding windows."""
    return f"explode(array({', '.join(f'{bucket_end} + {literal(slide * i)}' for i in range(length // slide))}))"


def sliding_window_totals(
    events: DataFrame,
    time_col: str,
    keys: Sequence[str],
    aggs: Mapping[str, str],
    length: timedelta,
    slide: timedelta,
) -> DataFrame:
    """Compute additive ``aggs`` (counts and sums) per key and ``window_end``, for non-empty windows.

    Windows end on every multiple of ``slide`` and are start-inclusive and end-exclusive. Events are pre-aggregated
    per slide interval, and only those totals are replicated across the overlapping windows; Spark's sliding ``window``
    would replicate every event.
    """
    return (
        events.selectExpr("*", f"{tumbling_window(time_col, slide)}.end AS _slot_end")
        .groupBy("_slot_end", *keys)
        .agg(*columns(aggs))
        .selectExpr(
            f"{explode_window_ends('_slot_end', length, slide)} AS window_end",
            *keys,
            *aggs,
        )
        .groupBy("window_end", *keys)
        .agg(*columns({name: f"sum({name})" for name in aggs}))
    )


def histogram_quantile(
    percentile: int, cumulative_counts: Mapping[float, str], total: str
) -> str:
    """Build SQL that interpolates a quantile within its bucket, from cumulative counts keyed by upper bound.

    The first bucket starts at 0, and a quantile beyond the last bound is clamped to that bound. Ranks are compared
    as integers, so one that falls exactly on a bucket's boundary stays in that bucket.
    """
    bounds = [0.0, *map(float, cumulative_counts)]
    counts = ["0", *cumulative_counts.values()]
    cases = [
        (
            f"100 * {upper_count} >= {percentile} * {total}",
            f"{literal(lower)} + {literal(upper - lower)} * ({percentile} * {total} - 100 * {lower_count})"
            f" / (100 * ({upper_count} - {lower_count}))",
        )
        for lower, upper, lower_count, upper_count in zip(
            bounds, bounds[1:], counts, counts[1:]
        )
    ]
    return case_when(cases, literal(bounds[-1]))


def gaps(
    events: DataFrame,
    key: str,
    time_col: str,
    threshold: timedelta,
    start: str,
    end: str,
) -> DataFrame:
    """Find each key's periods of inactivity strictly longer than ``threshold``, as ``since`` and ``until``.

    The expressions ``start`` and ``end`` bound the observation period. If ``start`` is null, it begins at each key's
    first event. ``until`` is null for a gap still open at the end. No such gap fits inside a time bucket of length
    ``threshold``, so only the first and last event of each bucket are compared, however many events a key has.
    """
    window = f"OVER (PARTITION BY {key} ORDER BY earliest)"
    return (
        events.selectExpr(
            key, time_col, f"{tumbling_window(time_col, threshold)}.end AS _slot_end"
        )
        .groupBy(key, "_slot_end")
        .agg(*columns(earliest=f"min({time_col})", latest=f"max({time_col})"))
        .selectExpr(
            "*",
            f"IF(row_number() {window} = 1, CAST({start} AS timestamp_ntz), NULL) AS opening",
            f"lead(earliest) {window} AS following",
        )
        .selectExpr(
            key, "stack(2, opening, earliest, latest, following) AS (since, until)"
        )
        .filter(f"coalesce(until, {end}) > since + {literal(threshold)}")
    )
