"""Server instance status, traffic and outages, derived from probes.

Each instance's probes are processed in 15-minute buckets, so task size stays bounded regardless of how long the
instance has been running.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from ledgercast.functions.calendar import seconds_between, tumbling_window
from ledgercast.functions.numbers import safe_divide
from ledgercast.functions.sql import columns, literal, stack
from ledgercast.operators.ordered import assign_episode_ids, with_neighbours
from ledgercast.operators.timeline import explode_window_ends
from ledgercast.plans.telemetry.metrics import SHORT_WINDOW, WINDOW_SLIDE, per_second
from ledgercast.sources.scratch import materialize

# Alert name -> (probe condition, how long it must hold before the alert fires).
INSTANCE_ALERTS = {
    "ServingDown": ("NOT up", timedelta(minutes=1)),
    "NoChampionLoaded": ("model_version IS NULL", timedelta(minutes=2)),
}
EPISODE_KEY = ["instance_id", "alert", "pending_since"]
HAS_FIRED = "fired_at IS NOT NULL"
_TIME_BUCKET = f"{tumbling_window('ts', timedelta(minutes=15))}.start"


def _deduplicate_probes(scrapes: DataFrame, *cols: str) -> DataFrame:
    return scrapes.select("instance_id", "ts", *cols).distinct()


def summarize_instances(scrapes: DataFrame) -> DataFrame:
    """Return each instance's latest status and model, availability, and number of model changes."""
    probes = _deduplicate_probes(scrapes, "up", "model_version", "model_loaded_at")
    latest = probes.groupBy("instance_id").agg(
        *columns(
            last_seen="max(ts)",
            up="max_by(up, ts)",
            model_version="max_by(model_version, ts)",
            model_age_seconds=seconds_between("max_by(model_loaded_at, ts)", "max(ts)"),
            probes="count(*)",
            availability="avg(int(up))",
        )
    )
    probes_with_model = _deduplicate_probes(
        scrapes.filter("model_version IS NOT NULL"), "model_version"
    )
    model_changes = (
        with_neighbours(
            probes_with_model, ["instance_id"], ["ts"], ["model_version"], _TIME_BUCKET
        )
        .filter("model_version != previous.model_version")
        .groupBy("instance_id")
        .count()
    )
    joined = latest.join(model_changes, "instance_id", "left")
    return joined.selectExpr(*latest.columns, "coalesce(count, 0) AS model_changes")


def _counter_increase_expr(counter: str) -> str:
    """Return SQL for a counter's increase since the previous probe, treating a decrease as a reset to zero."""
    return (
        f"IF({counter} < previous.{counter}, {counter}, {counter} - previous.{counter})"
    )


def compute_fleet_rates(scrapes: DataFrame) -> DataFrame:
    """Compute fleet-wide requests, errors and restarts per sliding window from cumulative counters.

    Each instance is counted once per window, at its last counter delta before the window ends. The distinct instance
    count is therefore a plain sum, which avoids a distinct aggregation over exploded rows.
    """
    counters = ["requests_total", "errors_total"]
    probes = _deduplicate_probes(
        scrapes.filter("requests_total IS NOT NULL AND errors_total IS NOT NULL"),
        *counters,
    )
    slotted_probes = probes.selectExpr(
        "*", f"{tumbling_window('ts', WINDOW_SLIDE)}.end AS slot_end"
    )
    increases = {
        "requests": f"sum({_counter_increase_expr('requests_total')})",
        "errors": f"sum({_counter_increase_expr('errors_total')})",
        "restarts": "count_if(requests_total < previous.requests_total)",
    }
    return (
        with_neighbours(
            slotted_probes,
            ["instance_id"],
            ["ts"],
            [*counters, "slot_end"],
            _TIME_BUCKET,
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "*",
            f"least(next.slot_end, slot_end + {literal(SHORT_WINDOW)}) AS superseded_at",
        )
        .groupBy("slot_end", "superseded_at")
        .agg(*columns(increases, steps="count(*)"))
        .selectExpr(
            "*",
            f"{explode_window_ends('slot_end', SHORT_WINDOW, WINDOW_SLIDE)} AS window_end",
        )
        .groupBy("window_end")
        .agg(
            *columns(instances="sum(IF(window_end < superseded_at, steps, 0))"),
            *columns({name: f"sum({name})" for name in increases}),
        )
        .select(
            "*",
            *columns(
                per_second=per_second("requests"),
                error_share=safe_divide("errors", "requests"),
            ),
        )
    )


def evaluate_alert_conditions(scrapes: DataFrame) -> DataFrame:
    """Return a row per distinct probe and alert, with the condition result (``holds``) and required duration (``needs``)."""
    conditions = [
        (literal(name), condition, literal(duration))
        for name, (condition, duration) in INSTANCE_ALERTS.items()
    ]
    probes = _deduplicate_probes(scrapes, "up", "model_version")
    return probes.selectExpr(
        "instance_id", "ts", stack(conditions, "alert", "holds", "needs")
    )


def instance_episodes(evaluations: DataFrame) -> DataFrame:
    """Group consecutive probes that meet an alert condition into episodes. ``fired_at`` is null if too short to fire."""
    with_episode_ids = materialize(
        assign_episode_ids(evaluations, ["instance_id", "alert"], ["ts"], _TIME_BUCKET)
    )
    episode_cols = ["instance_id", "alert", "episode"]
    episode_bounds = (
        with_episode_ids.groupBy(*episode_cols)
        .agg(
            *columns(
                pending_since="min(ts)",
                resolved_at="max(ts) FILTER (WHERE NOT holds)",
                held="any(holds)",
            )
        )
        .filter("held")
    )
    fired_at = "min(ts) FILTER (WHERE ts >= pending_since + needs)"
    return (
        with_episode_ids.filter("holds")
        .join(materialize(episode_bounds), episode_cols)
        .groupBy(*EPISODE_KEY)
        .agg(
            *columns(
                fired_at=fired_at, resolved_at="max(resolved_at)", probes="count(*)"
            )
        )
    )


def instance_alerts(scrapes: DataFrame) -> DataFrame:
    """Return the episodes in which an instance was down or had no model for long enough to fire an alert."""
    return instance_episodes(evaluate_alert_conditions(scrapes)).filter(HAS_FIRED)
