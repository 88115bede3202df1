"""Tests for the feature store."""

from dataclasses import replace
from datetime import date

import pytest

from ledgercast.errors import MissingInputError, SchemaMismatchError
from ledgercast.plans.features import checks, jobs
from ledgercast.plans.features.offline import (
    historical_features,
    get_point_in_time_products,
    with_prior_features,
)
from ledgercast.plans.features.views import (
    MODEL_FEATURES,
    MONTHLY_VIEW,
    OUTFLOW_SERVICE,
    REGISTRY,
    STATIC_VIEW,
)
from ledgercast.sources.schemas import GOLD_SCHEMAS
from tests.builders import LEDGER_ROWS, make_df, ledger, month, make_linear_series
from tests.compare import assert_rows

FEATURES = ["closing_balance", "avg_transaction_amount"]
SERIES_SCHEMA = "account_id string, reference_month date, closing_balance double, avg_transaction_amount double"


@pytest.fixture
def monthly(spark):
    rows = [
        ("1", month(1), 700, 650),
        ("1", month(2), 700, None),
        ("1", month(3), 1200, 450),
        ("2", month(2), 50, 50),
    ]
    return make_df(spark, SERIES_SCHEMA, rows)


@pytest.fixture
def accounts(spark):
    products = {
        "card_issued_date": month(2),
        "card_type": "gold",
        "loan_date": date(1993, 3, 1),
        "loan_amount": 10,
    }
    return make_df(
        spark,
        GOLD_SCHEMAS["account"],
        [{"account_id": "1", "account_open_date": date(1993, 1, 2), **products}],
    )


def test_registry_resolves_service_and_rejects_unknown_features():
    assert REGISTRY.resolve(OUTFLOW_SERVICE) == {
        MONTHLY_VIEW.name: list(MODEL_FEATURES)
    }
    with pytest.raises(
        SchemaMismatchError, match="account_monthly:next_month_outflow, nowhere:x"
    ):
        REGISTRY.resolve(
            [*MONTHLY_VIEW.refs("year", "next_month_outflow"), "nowhere:x"]
        )


def test_registry_is_stored_only_if_it_matches_gold_schemas(spark, warehouse):
    gold = {name: make_df(spark, schema, []) for name, schema in GOLD_SCHEMAS.items()}
    wrong_type_df = gold["monthly"].selectExpr("* EXCEPT (year)", "int(year) AS year")
    with pytest.raises(SchemaMismatchError, match="year is int, declared bigint"):
        jobs.register_views(gold | {"monthly": wrong_type_df}, warehouse)
    with pytest.raises(SchemaMismatchError):
        jobs.register_views(
            gold,
            warehouse,
            replace(REGISTRY, services={"broken": ["account_static:year"]}),
        )
    with pytest.raises(MissingInputError):
        jobs.load_registry(warehouse)
    jobs.register_views(gold, warehouse)
    assert jobs.load_registry(warehouse) == REGISTRY


def test_historical_features_are_available_from_month_end_without_expiry(
    spark, monthly, accounts
):
    expected = [
        ("1", date(1993, 1, 15), "gold", None, None),
        ("1", date(1993, 2, 15), "gold", 700.0, 650.0),
        ("1", date(1993, 3, 30), "gold", 700.0, None),
        ("1", date(1993, 3, 31), "gold", 1200.0, 450.0),
        ("2", date(1999, 1, 1), None, 50.0, 50.0),
    ]
    unmatched = [("1", date(1993, 1, 1)), ("2", date(1993, 1, 15)), ("999", month(3))]
    entity_df = make_df(
        spark, "account_id string, event_timestamp date", expected + unmatched
    )
    sources = {STATIC_VIEW.name: accounts, MONTHLY_VIEW.name: monthly}
    actual_df = historical_features(
        entity_df, sources, STATIC_VIEW.refs("card_type") + MONTHLY_VIEW.refs(*FEATURES)
    )
    assert_rows(actual_df.drop(STATIC_VIEW.timestamp, MONTHLY_VIEW.timestamp), expected)


def test_transaction_joins_current_month_features_only_at_month_end(spark, monthly):
    days = [date(1993, 1, 30), month(1), date(1993, 3, 1)]
    actual_df = with_prior_features(
        make_df(spark, "account_id string, date date", [("1", day) for day in days]),
        monthly,
    )
    assert_rows(
        actual_df.select("date", "features_as_of"),
        [(days[1], month(1)), (days[2], month(2))],
    )


def test_products_are_masked_before_their_effective_dates(monthly, accounts):
    actual_df = get_point_in_time_products(monthly, accounts).select(
        "has_card", "card_type", "has_loan", "loan_amount"
    )
    assert_rows(
        actual_df,
        [
            (False, None, False, None),
            (True, "gold", False, None),
            (True, "gold", True, 10.0),
        ],
    )


def test_parity_check_distinguishes_incorrect_from_stale_features(spark, monthly):
    online_df = make_df(
        spark,
        SERIES_SCHEMA,
        [
            ("1", month(2), 700, None),
            ("2", month(2), 50.01, 50),
            ("3", month(2), 1, None),
        ],
    )
    expected = [
        ("1", month(3), 1, 0, 2),
        ("2", month(2), 0, 1, 1),
        ("3", None, None, 1, 1),
    ]
    assert_rows(
        checks.check_serving_parity(online_df, monthly, FEATURES).drop("stored_month"),
        expected,
    )


def test_parity_check_retrieves_only_compared_months(spark, monkeypatch):
    source_row_counts = []
    series_df = make_linear_series(spark)

    def historical_features_spy(entity_df, sources, *args, **kwargs):
        source_row_counts.append(sources[MONTHLY_VIEW.name].count())
        return historical_features(entity_df, sources, *args, **kwargs)

    monkeypatch.setattr(checks, "historical_features", historical_features_spy)
    online_df = series_df.filter(f"reference_month = '{month(10)}'")
    assert_rows(
        checks.check_serving_parity(online_df, series_df),
        [("1", month(10), month(30), 20, 0, 2)],
    )
    assert source_row_counts == [2]


def test_features_do_not_leak_future_transactions(spark):
    restated_rows = [
        (*row[:5], row[5] * 3, row[6] * 3) if row[2] > month(2) else row
        for row in LEDGER_ROWS
    ]
    effects_df = checks.restatement_effects(ledger(spark), ledger(spark, restated_rows))
    assert_rows(
        effects_df, [(month(1), 1, 0, 0), (month(2), 2, 0, 1), (month(3), 1, 1, 0)]
    )
