"""Tests that built-in approximate and sampling queries stay within their error bounds on the sample tables."""

import math

import pytest

from ledgercast.definitions import load_sql_definition
from ledgercast.plans.datasets.queries import outflow_percentiles_approx
from ledgercast.plans.serving.queries import account_sample
from tests.compare import connect


@pytest.fixture(scope="module")
def defined(source):
    with connect(source) as conn:
        yield lambda name: conn.sql(
            load_sql_definition(name)
        ).to_arrow_table().to_pylist()


def test_approximate_percentiles_fall_within_neighbouring_ranks(spark, source, defined):
    labels = defined("outflow_labels")
    for row in outflow_percentiles_approx(spark, source).collect():
        values = sorted(
            label["next_month_outflow"]
            for label in labels
            if label["event_timestamp"] == row.event_timestamp
        )
        assert (row.n, row.max_outflow) == (len(values), values[-1])
        for quantile, estimate in ((0.5, row.p50), (0.99, row.p99)):
            assert (
                estimate
                in values[
                    max(math.floor(quantile * row.n) - 2, 0) : math.ceil(
                        quantile * row.n
                    )
                    + 1
                ]
            )


def test_account_sample_reports_pool_size_and_position(spark, source, defined):
    accounts_by_month = {}
    for label in sorted(
        defined("outflow_labels"),
        key=lambda row: (int(row["account_id"]), row["account_id"]),
    ):
        accounts_by_month.setdefault(label["event_timestamp"], []).append(
            label["account_id"]
        )
    sample = account_sample(spark, source).collect()
    assert len(sample) == sum(min(5, len(pool)) for pool in accounts_by_month.values())
    for month, account_id, pool_size, position in sample:
        assert (
            len(accounts_by_month[month]),
            accounts_by_month[month][position - 1],
        ) == (pool_size, account_id)
