"""Tests for gold-layer balances, monthly features, data quality checks and incremental updates."""

from datetime import date

import pytest

from ledgercast.operators.frames import top_n_per_key
from ledgercast.plans.datasets.jobs import publish_labels
from ledgercast.plans.datasets.labels import build_validated_labels
from ledgercast.plans.gold import jobs, measures
from ledgercast.plans.gold.checks import check_gold
from ledgercast.plans.gold.ledger import (
    compute_daily_balances,
    order_daily_transactions,
    to_postings,
)
from ledgercast.plans.gold.monthly import (
    compute_monthly_features,
    reconcile_balances,
    add_calendar_features,
)
from ledgercast.plans.silver.tables import validate_tables, build_silver_tables
from ledgercast.sources.schemas import GOLD_SCHEMAS
from ledgercast.sources.scratch import stage, stage_all
from ledgercast.sources.tables import Table
from tests.builders import LEDGER_ROWS, make_bronze_tables, ledger, month
from tests.compare import assert_rows

DAY = date(1995, 6, 1)


@pytest.fixture(scope="module")
def silver(spark):
    return stage_all(
        build_silver_tables(validate_tables(make_bronze_tables(spark)))
        | {"trans": ledger(spark)}
    )


@pytest.fixture(scope="module")
def gold(silver):
    return stage_all(jobs.build_gold_tables(silver))


def test_gold_tables_match_declared_schemas(gold):
    assert {name: df.dtypes for name, df in gold.items()} == {
        name: list(GOLD_SCHEMAS[name].items()) for name in gold
    }


def test_accounts_are_enriched_with_owner_dependents_card_and_loan(gold):
    actual_df = gold["account"].select(
        "owner_gender",
        "district_name",
        "dependent_count",
        "has_card",
        "loan_payment_ratio",
    )
    assert_rows(
        actual_df,
        [("F", "Praha", 0, False, 8033 / 96396), ("M", "Praha", 1, True, None)],
    )


def test_monthly_features_include_inactive_months(gold):
    expected = {
        "reference_month": [month(1), month(2), month(3)],
        "account_age_months": [0, 1, 2],
        "transaction_count": [2, 0, 2],
        "active_days": [2, 0, 1],
        "inflow_amount": [1000, 0, 700],
        "net_flow": [700, 0, 500],
        "avg_transaction_amount": [650, None, 450],
        "cash_withdrawal_amount": [300, 0, 0],
        "transfer_transaction_count": [0, 0, 2],
        "loan_payment_amount": [0, 0, 200],
        "opening_balance": [0, 700, 700],
        "closing_balance": [700, 700, 1200],
        "avg_balance": [850, 700, 850],
        "previous_month_outflow": [None, 300, 0],
        "outflow_3m_sum": [300, 300, 500],
        "outflow_3m_avg": [300, 150, 500 / 3],
        "outflow_mom_change": [None, -1, None],
        "balance_mom_change": [None, 0, 500],
    }
    rows = (
        gold["monthly"].filter("account_id = '1'").orderBy("reference_month").collect()
    )
    assert {name: [row[name] for row in rows] for name in expected} == expected
    assert gold["monthly"].filter("account_id = '2'").count() == 1


def steps(account_id, *balance_changes):
    """Build one day's transaction rows from (transaction ID, balance before, balance after) tuples."""
    return [
        (
            trans_id,
            account_id,
            DAY,
            "CREDITO" if after > before else "DEBITO",
            None,
            abs(after - before),
            after,
        )
        for trans_id, before, after in balance_changes
    ]


def test_daily_balances_fall_back_to_id_order_only_without_balance_chain_endpoint(
    spark,
):
    rows = [
        *steps("1", ("3", 10, 20), ("2", 20, 5), ("1", 5, 8)),
        *steps("2", ("10", 50, 40), ("9", 40, 50)),
        *steps("3", ("20", 7, 7)),
        *steps("4", ("30", 1, 2), ("030", 3, 4)),
    ]
    actual_df = compute_daily_balances(to_postings(ledger(spark, rows))).drop(
        "reference_month", "date", "transaction_count"
    )
    expected = [
        ("1", 10.0, 8.0, True),
        ("2", 40.0, 40.0, False),
        ("3", 7.0, 7.0, False),
        ("4", 3.0, 4.0, True),
    ]
    assert_rows(actual_df, [(*row, row[-1]) for row in expected])


def test_daily_transaction_order_follows_balance_chain_and_preserves_leading_zeros(
    spark,
):
    rows = [
        *steps("1", ("003", 10, 20), ("2", 20, 5)),
        *steps("2", ("10", 50, 40), ("9", 40, 50)),
    ]
    actual_df = order_daily_transactions(ledger(spark, rows)).drop("account_id", "date")
    assert_rows(
        actual_df,
        [
            ("003", "003", 1, 2),
            ("2", "003", 2, 2),
            ("10", None, None, None),
            ("9", None, None, None),
        ],
    )


def test_monthly_features_support_custom_definitions(spark):
    rule = measures.SpendingRule("deposit", "operation", ("DEPOSITO_DINHEIRO",))
    definitions = measures.build_spending_measures([rule]) | {
        "deposit_2m": measures.rolling_money_sum("deposit_amount", 2)
    }
    actual_df = compute_monthly_features(
        ledger(spark, LEDGER_ROWS[:4]), ["deposit_2m"], definitions
    )
    assert_rows(
        actual_df,
        [("1", month(1), 1000.0), ("1", month(2), 1000.0), ("1", month(3), 0.0)],
    )


def make_column_override(column, value_expr):
    return lambda df: df.selectExpr(
        f"* EXCEPT ({column})",
        f"IF(account_id = '2', {value_expr}, {column}) AS {column}",
    )


@pytest.mark.parametrize(
    ("table", "damage", "broken"),
    [
        ("account", lambda df: df.union(df), {"account_key": 2}),
        (
            "account",
            lambda df: df.filter("account_id = '1'"),
            {"account_set": 1, "monthly_orphans": 1},
        ),
        ("account", make_column_override("owner_gender", "NULL"), {"account_nulls": 1}),
        (
            "monthly",
            lambda df: df.union(df.filter("account_id = '2'")),
            {"monthly_key": 1, "contiguous": 1},
        ),
        (
            "monthly",
            lambda df: df.filter("transaction_count > 0"),
            {"contiguous": 1, "lag": 1},
        ),
        (
            "monthly",
            make_column_override("closing_balance", "NULL"),
            {"monthly_nulls": 1},
        ),
        ("monthly", make_column_override("outflow_3m_sum", "-1"), {"rolling_sum": 1}),
        ("monthly", make_column_override("previous_month_outflow", "999"), {"lag": 1}),
        (
            "monthly",
            make_column_override("reference_month", "reference_month - 1"),
            {"month_end": 1},
        ),
    ],
)
def test_quality_checks_detect_each_violation_type(silver, gold, table, damage, broken):
    corrupted_tables = gold | {table: damage(gold[table])}
    assert (
        check_gold(
            corrupted_tables["account"], corrupted_tables["monthly"], silver["account"]
        ).broken
        == broken
    )


def test_failed_validation_leaves_published_tables_unchanged(silver, gold, warehouse):
    assert jobs.publish_if_valid(gold, silver["account"], warehouse).passed
    assert not jobs.publish_if_valid(
        gold | {"account": gold["account"].limit(1)}, silver["account"], warehouse
    ).passed
    assert [warehouse.table("gold", name).version() for name in gold] == [1, 1]


def assert_equals_rebuild(spark, warehouse, rows):
    rebuilt_df = stage(
        add_calendar_features(compute_monthly_features(ledger(spark, rows)))
    )
    assert_rows(warehouse.table("gold", "monthly").read(), rebuilt_df.collect())
    assert_rows(
        warehouse.table("silver", "trans").read(), ledger(spark, rows).collect()
    )
    latest_df = top_n_per_key(rebuilt_df, ["account_id"], "reference_month DESC")
    assert_rows(
        warehouse.table("online", "account_monthly").read(), latest_df.collect()
    )
    if (labels_table := warehouse.table("gold", "labels")).exists():
        assert_rows(labels_table.read(), build_validated_labels(rebuilt_df).collect())


def test_monthly_totals_exceeding_int64_micros_reconcile(spark, gold):
    max_amount = 999_999_999_999.0
    rows = [
        (str(day), "1", date(1995, 6, day), "CREDITO", None, max_amount, max_amount)
        for day in range(1, 13)
    ]
    monthly_df = stage(compute_monthly_features(ledger(spark, rows)))
    assert_rows(
        reconcile_balances(monthly_df).select("total_gap", "max_gap"),
        [(11 * max_amount, 11 * max_amount)],
    )
    summary_df = jobs.summarize_accounts(gold["account"], monthly_df).select(
        "account_id", "inflow_amount"
    )
    assert_rows(summary_df, [("1", 12 * max_amount), ("2", 0.0)])
