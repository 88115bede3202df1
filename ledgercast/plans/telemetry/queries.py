"""Batch queries for alerts and summaries over the logs in a source folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.plans.telemetry import alerts, instances
from ledgercast.sources.inputs import read_log


def sustained_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return every episode of high error rate, slow predictions or missing features, and whether its alert fired."""
    return alerts.compute_episodes_from_log(read_log(spark, source, "api_requests"))


def route_silences(spark: SparkSession, source: str) -> DataFrame:
    """Return the periods longer than five minutes in which a route received no requests."""
    return alerts.find_traffic_gaps(read_log(spark, source, "api_requests"))


def counter_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute fleet-wide request and error rates from the scraped counters."""
    return instances.compute_fleet_rates(read_log(spark, source, "api_scrapes"))


def instance_status(spark: SparkSession, source: str) -> DataFrame:
    """Return each instance's status, model version and time since the model was loaded."""
    return instances.summarize_instances(read_log(spark, source, "api_scrapes"))
