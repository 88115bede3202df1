"""Test account search and sampling in the serving catalog."""

from datetime import date

import pytest
from ledgercast.plans.datasets.periods import Period
from ledgercast.plans.serving import catalog
from tests.builders import make_df, month
from tests.compare import assert_rows


def test_search_paginates_ids_in_numeric_order(spark):
    rows = [
        (account_id, month(1), month(2)) for account_id in ("10", "9", "010", "21")
    ] + [("1", None, None)]
    catalog_df = make_df(
        spark, "account_id string, first_month date, last_month date", rows
    )
    searches = [
        catalog.AccountSearch("1", offset=1, page_size=2),
        catalog.AccountSearch("", month(2), 3),
        catalog.AccountSearch("%"),
    ]
    results_df = catalog.paginate_searches(catalog_df, searches).drop(
        "first_month", "last_month"
    )
    assert_rows(results_df, [(1, 2, 4, "010"), (1, 3, 4, "10"), (2, 4, 4, "21")])


def test_accounts_are_sampled_uniformly_per_month(spark):
    rows = [
        (str(account_id), month(month_number))
        for month_number in range(1, 61)
        for account_id in range(1, 3 * month_number + 1)
    ]
    sample = catalog.sample_accounts(
        make_df(spark, "account_id string, event_timestamp date", rows)
    ).collect()
    assert len(sample) == 3 + 59 * 5
    assert all(row.pool_position == int(row.account_id) for row in sample)
    assert all(month(row.pool_size // 3) == row.event_timestamp for row in sample)
    assert sum((row.pool_position - 0.5) / row.pool_size for row in sample) / len(
        sample
    ) == pytest.approx(0.5, abs=0.06)
