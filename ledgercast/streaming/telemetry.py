"""Streaming jobs that update the service's metrics and instance alerts as its logs arrive."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from ledgercast.functions.sql import columns, literal
from ledgercast.operators.partitioning import materialize_lookup, range_filter
from ledgercast.plans.telemetry.instances import (
    EPISODE_KEY,
    HAS_FIRED,
    instance_episodes,
    evaluate_alert_conditions,
)
from ledgercast.plans.telemetry.metrics import Metric, select_metric_inputs
from ledgercast.session import parallel_map
from ledgercast.sources.scratch import materialize
from ledgercast.sources.tables import Batch, Table
from ledgercast.sources.warehouse import Warehouse
from ledgercast.streaming.job import StreamJob


def get_metric_table(warehouse: Warehouse, metric: Metric) -> Table:
    """Return the metric's table, keyed by time only because a derived column may depend on all rows of a window."""
    return warehouse.table("telemetry", metric.name, key=metric.keys[:1])


def _get_episode_table(warehouse: Warehouse) -> Table:
    return warehouse.table("telemetry", "instance_episodes", key=EPISODE_KEY)


def read_fired_instance_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the fired alert episodes written by the job from ``build_instance_alerts_job``."""
    return _get_episode_table(warehouse).read().filter(HAS_FIRED)


def _read_matching_rows(table: Table, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Read the rows whose ``join_key`` occurs in ``keys_df``. The range filter lets the scan skip all older files."""
    return (
        table.read()
        .filter(range_filter(keys_df, join_key))
        .join(keys_df, join_key, "left_semi")
    )


def build_metrics_job(
    request_log: DataFrame, metrics: Sequence[Metric], warehouse: Warehouse
) -> StreamJob:
    """Build a job that maintains the metric tables from a request log stream.

    The only streaming state is the set of request ids used for deduplication. Counters are stored in the tables:
    each batch increments them for the affected windows and recomputes those windows' derived columns.
    """

    def update_metric(metric: Metric, requests: DataFrame, batch: Batch) -> None:
        table = get_metric_table(warehouse, metric)
        counters = metric.tally(requests)
        if table.exists():
            increments = materialize(counters)
            stored_counters = _read_matching_rows(
                table, increments, metric.keys[0]
            ).selectExpr(*increments.columns)
            sum_exprs = {
                name: f"sum({name})"
                for name in increments.columns
                if name not in metric.keys
            }
            counters = (
                stored_counters.unionByName(increments)
                .groupBy(*metric.keys)
                .agg(*columns(sum_exprs))
            )
        table.upsert(metric.finish(counters), batch=batch)

    def process_batch(requests: DataFrame, batch: Batch) -> None:
        requests = materialize(requests) if len(metrics) > 1 else requests
        parallel_map(
            warehouse.spark,
            lambda metric: update_metric(metric, requests, batch),
            metrics,
        )

    name = "-".join(sorted(metric.name for metric in metrics))
    return StreamJob(
        name,
        select_metric_inputs(request_log, metrics).dropDuplicates(["request_id"]),
        process_batch,
        warehouse,
    )


def build_instance_alerts_job(scrapes: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that maintains the instance alerts from a stream of probes.

    A late probe can split, extend or cancel an episode, so all probes and episodes are retained. Each batch
    re-evaluates an instance's probes from its earliest probe in the batch, or from the start of the episode that was
    open at that time. Earlier date partitions are not read.
    """
    probe_table = warehouse.table("telemetry", "probes")
    episode_table = _get_episode_table(warehouse)
    series_keys = ["instance_id", "alert"]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        probe_table.append(batch_df, batch)
        start_times = materialize_lookup(
            evaluate_alert_conditions(batch_df)
            .groupBy(*series_keys)
            .agg(*columns(since="min(ts)"))
        )
        stale_episodes = None
        if episode_table.exists():
            stale_episodes = materialize(
                episode_table.read()
                .join(start_times, series_keys)
                .filter("(resolved_at < since) IS NOT TRUE")
            )
            candidate_starts = start_times.union(stale_episodes.select(*EPISODE_KEY))
            start_times = materialize_lookup(
                candidate_starts.groupBy(*series_keys).agg(*columns(since="min(since)"))
            )
        min_ts = start_times.selectExpr("min(since)").first()[0] or datetime.max
        recent_probes = probe_table.read(
            [day for day in probe_table.partitions() if day >= str(min_ts.date())]
        )
        conditions = evaluate_alert_conditions(
            recent_probes.filter(f"ts >= {literal(min_ts)}")
        )
        episode_table.upsert(
            instance_episodes(
                conditions.join(start_times, series_keys).filter("ts >= since")
            ),
            stale_episodes,
            batch,
        )

    return StreamJob(
        "instance_alerts",
        scrapes.select("instance_id", "ts", "up", "model_version"),
        process_batch,
        warehouse,
    )
