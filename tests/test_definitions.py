"""Tests that built-in queries match their SQL definitions, where defined, on the sample tables."""

import importlib
from pathlib import Path

import pytest

from ledgercast import plans
from ledgercast.definitions import load_sql_definition
from ledgercast.plans.telemetry.instances import instance_alerts
from ledgercast.plans.telemetry.metrics import METRICS
from ledgercast.sources.inputs import read_log
from tests.compare import assert_matches_sql


def discover_queries():
    for sql_path in sorted(Path(plans.__file__).parent.glob("*/sql/*.sql")):
        module = importlib.import_module(
            f"{plans.__name__}.{sql_path.parent.parent.name}.queries"
        )
        query = getattr(module, sql_path.stem, None)
        if query and query.__module__ == module.__name__:
            yield query


@pytest.mark.parametrize("query", list(discover_queries()))
def test_query_matches_sql_definition(spark, source, query):
    assert_matches_sql(
        query(spark, source), load_sql_definition(query.__name__), source
    )


@pytest.mark.parametrize("metric", METRICS, ids=lambda metric: metric.name)
def test_metric_matches_sql_definition(spark, source, metric):
    assert_matches_sql(
        metric.over(read_log(spark, source, "api_requests")),
        load_sql_definition(metric.name),
        source,
    )


def test_instance_alerts_match_sql_definition(spark, source):
    assert_matches_sql(
        instance_alerts(read_log(spark, source, "api_scrapes")),
        load_sql_definition("instance_alerts"),
        source,
    )
