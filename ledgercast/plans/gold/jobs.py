"""Jobs that build, validate and publish the gold layer."""

from pyspark.sql import DataFrame

from ledgercast.functions.numbers import to_decimal
from ledgercast.functions.sql import columns
from ledgercast.operators.rules import Report
from ledgercast.plans.gold.accounts import build_account_table
from ledgercast.plans.gold.checks import check_gold
from ledgercast.plans.gold.monthly import build_monthly_table
from ledgercast.plans.silver.tables import Tables
from ledgercast.sources.scratch import stage_all
from ledgercast.sources.warehouse import Warehouse

SILVER_INPUTS = ("account", "client", "district", "trans")


def build_gold_tables(silver: Tables) -> dict[str, DataFrame]:
    """Return the ``account`` and ``monthly`` tables as lazy DataFrames."""
    return {
        "account": build_account_table(
            silver["account"], silver["client"], silver["district"]
        ),
        "monthly": build_monthly_table(silver["trans"], silver["account"]),
    }


def publish_if_valid(
    gold: Tables, silver_accounts: DataFrame, warehouse: Warehouse
) -> Report:
    """Publish both gold tables only if all checks pass. Return the validation report either way."""
    gold = stage_all(gold)
    report = check_gold(gold["account"], gold["monthly"], silver_accounts)
    if report.passed:
        warehouse.publish("gold", gold)
    return report


def publish_gold(warehouse: Warehouse) -> None:
    """Build and publish gold from stored silver. A rule violation fails the job and leaves existing tables intact."""
    silver = warehouse.read("silver", *SILVER_INPUTS)
    publish_if_valid(build_gold_tables(silver), silver["account"], warehouse).enforce(
        "gold"
    )


def summarize_accounts(accounts: DataFrame, monthly: DataFrame) -> DataFrame:
    """Aggregate the monthly series to one row per account as a sanity check on the published layer."""
    aggregates = {
        "months": "count(reference_month)",
        "idle_months": "count_if(transaction_count = 0)",
        "first_month": "min(reference_month)",
        "last_month": "max(reference_month)",
        "transaction_count": "coalesce(sum(transaction_count), 0)",
        "inflow_amount": f"coalesce(double(sum({to_decimal('inflow_amount')})), 0)",
        "outflow_amount": f"coalesce(double(sum({to_decimal('outflow_amount')})), 0)",
        "closing_balance": "max_by(closing_balance, reference_month)",
        "outflow_3m_avg": "max_by(outflow_3m_avg, reference_month)",
    }
    joined_df = accounts.join(monthly, "account_id", "left")
    return joined_df.groupBy("account_id", "account_open_date", "owner_client_id").agg(
        *columns(aggregates)
    )
