"""Throttle events: keep an event only if a cooldown has elapsed since the last kept event."""

from datetime import timedelta

from pyspark.sql import DataFrame

from ledgercast.functions.sql import columns, literal
from ledgercast.operators.frames import top_n_per_key, union_all
from ledgercast.sources.scratch import materialize

# The largest per-key rank limit that Spark still applies before the shuffle.
LOOKAHEAD = 1000


def apply_cooldown(
    events: DataFrame,
    key: str,
    time_col: str,
    cooldown: timedelta,
    lookahead: int = LOOKAHEAD,
) -> DataFrame:
    """Keep each key's first event, then the next one at least ``cooldown`` (must be positive) later, and so on.

    Each decision depends on the previous one, so a window function cannot express it. Each iteration processes only a
    key's next ``lookahead`` events, then drops everything within the cooldown of the last kept event. Most keys finish
    in one iteration. A hot key advances by at least one cooldown per iteration, and its events are never all collected
    in one task. Timestamp ties are broken by the remaining columns.
    """
    fields = ", ".join(
        [time_col, *(name for name in events.columns if name not in (key, time_col))]
    )
    cooldown_end = f"element_at(kept, -1).{time_col} + {literal(cooldown)}"
    merge_expr = f"(kept, event) -> IF(event.{time_col} >= {cooldown_end}, concat(kept, array(event)), kept)"
    pending = events.filter(f"{time_col} IS NOT NULL")
    results = []
    while True:
        batch = materialize(
            top_n_per_key(pending, [key], fields, lookahead)
            .groupBy(key)
            .agg(*columns(upcoming=f"sort_array(collect_list(struct({fields})))"))
            .selectExpr(
                key,
                f"aggregate(upcoming, slice(upcoming, 1, 1), {merge_expr}) AS kept",
                f"size(upcoming) = {lookahead} AS unfinished",
            )
        )
        results.append(batch.selectExpr(key, "inline(kept)"))
        resume_times = batch.filter("unfinished").selectExpr(
            key, f"{cooldown_end} AS _resume_at"
        )
        if resume_times.isEmpty():
            return union_all(results)
        pending = materialize(
            pending.join(resume_times, key)
            .filter(f"{time_col} >= _resume_at")
            .drop("_resume_at")
        )
