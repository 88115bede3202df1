"""Test that streaming matches batch results regardless of batching, duplicates, late data, restarts and failures."""

import os
import time
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from ledgercast.plans.telemetry.instances import instance_alerts
from ledgercast.plans.telemetry.metrics import LATENCY_QUANTILES, REQUEST_RATE
from ledgercast.sources.inputs import read_parquet_stream
from ledgercast.sources.schemas import LOG_SCHEMAS
from ledgercast.sources.tables import Table
from ledgercast.streaming import telemetry
from tests.builders import (
    make_timestamp,
    make_df,
    month,
    make_request,
    make_request_log,
)
from tests.compare import assert_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes a new batch to the landing folder and returns a stream over all batches."""
    batch_ids = count()

    def write_batch(schema, rows):
        make_df(spark, schema, rows).write.parquet(
            str(tmp_path / "landing" / str(next(batch_ids)))
        )
        return read_parquet_stream(spark, str(tmp_path / "landing"), schema)

    return write_batch


@pytest.fixture
def crash_once(monkeypatch):
    """Provide a helper that fails a job just before it commits to the named table, then reruns it."""

    def fail_and_retry(job, table_name):
        original_change = Table.change

        def change_or_fail(table, *args, **kwargs):
            if table.path.endswith(table_name):
                raise OSError("made-up storage failure")
            original_change(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "change", change_or_fail)
            job.drain()
        job.drain()

    return fail_and_retry


def test_metrics_count_late_and_duplicate_requests_exactly_once(
    spark, warehouse, deliver, crash_once
):
    metrics = [REQUEST_RATE, LATENCY_QUANTILES]
    first_batch = [
        make_request(1, 0, duration_seconds=0.2),
        make_request(2, 86_400, path=None, duration_seconds=0.02),
    ]
    late_batch = [
        first_batch[0],
        make_request(3, 20, duration_seconds=3.0),
        make_request(4, 30, path="/health"),
    ]

    def make_job(rows):
        return telemetry.build_metrics_job(
            deliver(LOG_SCHEMAS["api_requests"], rows), metrics, warehouse
        )

    make_job(first_batch).drain()
    crash_once(make_job(late_batch), LATENCY_QUANTILES.name)
    make_job(late_batch).drain()
    for metric in metrics:
        stored_df = (
            telemetry.get_metric_table(warehouse, metric).read().drop(*metric.hidden)
        )
        assert_rows(
            stored_df,
            metric.over(make_request_log(spark, first_batch + late_batch)).collect(),
        )


def test_late_probe_retracts_or_resolves_alert(warehouse, deliver):
    def process_probes(probes):
        rows = [
            (instance, make_timestamp(second), is_up, 1)
            for instance, second, is_up in probes
        ]
        telemetry.build_instance_alerts_job(
            deliver(LOG_SCHEMAS["api_scrapes"], rows), warehouse
        ).drain()
        return telemetry.read_fired_instance_alerts(warehouse).drop(
            "alert", "pending_since"
        )

    failed_probes = [
        (instance, second, False) for instance in (1, 2, 3) for second in (-30, 30)
    ]
    assert_rows(
        process_probes(failed_probes),
        [(instance, make_timestamp(30), None, 2) for instance in (1, 2, 3)],
    )
    late_probes = [(1, 0, True), (2, 45, True), (2, 30, False)]
    assert_rows(
        process_probes(late_probes),
        [
            (2, make_timestamp(30), make_timestamp(45), 2),
            (3, make_timestamp(30), None, 2),
        ],
    )


def test_alert_recomputation_skips_partitions_before_open_episode(
    spark, warehouse, deliver, partitions_read
):
    def make_probes(*states):
        return [(1, make_timestamp(30, days=day), is_up, 1) for day, is_up in states]

    first_batch = make_probes((0, False), (1, False), (2, True), (3, False), (4, False))
    second_batch = make_probes((5, False), (6, True))
    for rows in (first_batch, second_batch):
        partitions_read.clear()
        telemetry.build_instance_alerts_job(
            deliver(LOG_SCHEMAS["api_scrapes"], rows), warehouse
        ).drain()
    assert partitions_read["probes"] == {
        str(make_timestamp(days=day).date()) for day in (3, 4, 5, 6)
    }
    expected = instance_alerts(
        make_df(spark, LOG_SCHEMAS["api_scrapes"], first_batch + second_batch)
    ).collect()
    assert len(expected) == 2
    assert_rows(telemetry.read_fired_instance_alerts(warehouse), expected)


def test_stream_uses_rocksdb_state_store(spark, warehouse, deliver):
    query = telemetry.build_metrics_job(
        deliver(LOG_SCHEMAS["api_requests"], [make_request(1)]),
        [REQUEST_RATE],
        warehouse,
    ).start()
    query.awaitTermination()
    state_operator = query.lastProgress["stateOperators"][0]
    assert any(name.startswith("rocksdb") for name in state_operator["customMetrics"])
    assert state_operator["numShufflePartitions"] == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
