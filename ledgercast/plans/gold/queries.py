"""Queries that build gold tables and ledger analyses directly from a source directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgercast.plans.gold import jobs, ledger, measures
from ledgercast.plans.gold.accounts import build_account_table
from ledgercast.plans.gold.monthly import (
    RECONCILIATION_COLUMNS,
    compute_monthly_features,
    build_monthly_table,
    reconcile_balances,
)
from ledgercast.plans.silver.queries import read_ledger, read_silver
from ledgercast.sources.inputs import read_bronze
from ledgercast.sources.warehouse import Warehouse


def read_monthly(
    spark: SparkSession, source: str, features: Iterable[str]
) -> DataFrame:
    """Return a lazy DataFrame with only the requested monthly features."""
    return compute_monthly_features(read_ledger(spark, source), features)


def gold_account(spark: SparkSession, source: str) -> DataFrame:
    """Return each account with its owner, dependents, district statistics, card and loan."""
    silver = read_silver(spark, source, "account", "client", "district")
    return build_account_table(silver["account"], silver["client"], silver["district"])


def daily_balances(spark: SparkSession, source: str) -> DataFrame:
    """Return daily opening and closing balances per account, and whether they were derived from the balance chain."""
    return ledger.compute_daily_balances(
        ledger.repartition_by_account_month(read_ledger(spark, source))
    ).drop("reference_month")


def ledger_day_order(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct the intraday order of each account's transactions."""
    return ledger.order_daily_transactions(read_ledger(spark, source))


def monthly_flows(spark: SparkSession, source: str) -> DataFrame:
    """Return counts, inflow, outflow and amount statistics per account and month, including idle months."""
    return read_monthly(spark, source, measures.FLOW_MEASURES)


def monthly_spending_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's monthly amounts and counts by operation type and payment purpose."""
    return read_monthly(spark, source, measures.SPENDING_MEASURES)


def monthly_balances(spark: SparkSession, source: str) -> DataFrame:
    """Return opening, closing, mean, min and max balances per account and month, forward-filling idle months."""
    return read_monthly(spark, source, measures.BALANCE_MEASURES)


def monthly_history(spark: SparkSession, source: str) -> DataFrame:
    """Return lags, rolling means and month-over-month changes per account and month."""
    return read_monthly(spark, source, measures.HISTORY_FEATURES)


def gold_monthly_movements(spark: SparkSession, source: str) -> DataFrame:
    """Build the full monthly feature table: calendar, flows, spending mix, balances and history."""
    silver = read_silver(spark, source, "trans", "account")
    return build_monthly_table(silver["trans"], silver["account"])


def ledger_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the ledger's balance discrepancies per month."""
    return reconcile_balances(read_monthly(spark, source, RECONCILIATION_COLUMNS))
