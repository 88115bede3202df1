"""Feature retrieval and online store queries that read directly from a source directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgercast.functions.sql import columns
from ledgercast.functions.text import trim_whitespace
from ledgercast.plans.features import checks, jobs, offline
from ledgercast.plans.features.views import MODEL_FEATURES, MONTHLY_VIEW, STATIC_VIEW
from ledgercast.plans.gold.jobs import SILVER_INPUTS, build_gold_tables
from ledgercast.plans.gold.monthly import compute_monthly_features
from ledgercast.plans.gold.queries import gold_account, read_monthly
from ledgercast.plans.silver.queries import read_ledger, read_silver
from ledgercast.session import parallel_map
from ledgercast.sources.inputs import read_log
from ledgercast.sources.scratch import stage_all, stage_compressed
from ledgercast.sources.warehouse import Warehouse


def _build_gold(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return build_gold_tables(read_silver(spark, source, *SILVER_INPUTS))


def _read_requested_accounts(spark: SparkSession, source: str) -> DataFrame:
    requests = read_log(spark, source, "api_requests").selectExpr(
        "*", "explode(account_ids) AS sent"
    )
    trimmed_df = requests.selectExpr(
        "request_id", "reference_month", f"{trim_whitespace('sent')} AS account_id"
    )
    return trimmed_df.filter("account_id != ''")


def register_feature_views(spark: SparkSession, source: str) -> DataFrame:
    """Validate and save the registry, then return coverage statistics for every registered feature."""
    gold = _build_gold(spark, source)
    warehouse = Warehouse.scratch(spark)
    jobs.register_views(gold, warehouse)
    return checks.feature_coverage(
        jobs.load_registry(warehouse), jobs.get_view_sources(gold)
    )


def point_in_time_features(spark: SparkSession, source: str) -> DataFrame:
    """Return point-in-time static and monthly features for each account and date in the request log."""
    static_features = ["district_region", "owner_gender", "dependent_count"]
    monthly_features = [
        "closing_balance",
        "outflow_amount",
        "avg_transaction_amount",
        "outflow_3m_avg",
        "outflow_mom_change",
    ]
    requests = _read_requested_accounts(spark, source).filter(
        "reference_month IS NOT NULL"
    )
    entities = requests.selectExpr(
        "account_id", "reference_month AS event_timestamp"
    ).distinct()
    sources = {
        STATIC_VIEW.name: gold_account(spark, source),
        MONTHLY_VIEW.name: read_monthly(spark, source, monthly_features),
    }
    features_df = offline.historical_features(
        entities,
        sources,
        STATIC_VIEW.refs(*static_features) + MONTHLY_VIEW.refs(*monthly_features),
        unique=True,
    )
    return features_df.selectExpr(
        "account_id",
        "event_timestamp",
        *static_features,
        "reference_month AS features_as_of",
        *monthly_features,
    )


def transaction_prior_features(spark: SparkSession, source: str) -> DataFrame:
    """Return transactions with the monthly features available as of each transaction date."""
    features = [
        "closing_balance",
        "avg_transaction_amount",
        "outflow_3m_avg",
        "previous_month_outflow",
    ]
    ledger = read_ledger(spark, source)
    joined_df = offline.with_prior_features(
        ledger, compute_monthly_features(ledger, features)
    )
    return joined_df.selectExpr(
        "trans_id", "account_id", "date", "amount", "features_as_of", *features
    )


def masked_static_features(spark: SparkSession, source: str) -> DataFrame:
    """Return card and loan attributes per account and month, masked to prevent data leakage in training."""
    return offline.get_point_in_time_products(
        read_monthly(spark, source, ["transaction_count"]), gold_account(spark, source)
    )
