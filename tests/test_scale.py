"""Test query plan properties required for large and skewed inputs, with broadcast thresholds disabled."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ledgercast.operators import partitioning
from ledgercast.operators.frames import top_n_per_key
from ledgercast.plans.datasets.queries import training_dataset
from ledgercast.plans.features.checks import restatement_effects
from ledgercast.plans.features.offline import historical_features, with_prior_features
from ledgercast.plans.features.views import STATIC_VIEW
from ledgercast.plans.gold import queries as gold
from ledgercast.plans.gold.checks import _series_rules
from ledgercast.plans.gold.monthly import compute_monthly_features
from ledgercast.plans.silver.tables import reject_invalid_account_rows
from ledgercast.plans.telemetry.queries import sustained_alerts
from ledgercast.sources.schemas import GOLD_SCHEMAS, to_ddl

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_CELLS", 0)
    original_conf = {name: spark.conf.get(name) for name in LARGE_DATA_CONF}
    for name, value in LARGE_DATA_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def final_plan(capsys):
    def execute_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.fixture
def skewed_ledger(spark):
    """Return a ledger in which a third of all transactions share the same account and date."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "string(id) AS trans_id",
        "string(IF(id % 3 = 0, 7, id % 500)) AS account_id",
        "date_add(DATE '1995-03-15', int(IF(id % 3 = 0, 0, id % 365 - 60))) AS date",
        "'DEBITO' AS type",
        "double(id) AS amount",
        "double(-id) AS balance",
        "string(NULL) AS reason",
    )


def test_monthly_features_use_single_scan_and_hash_aggregates(
    spark, source, final_plan
):
    plan = final_plan(gold.monthly_history(spark, source))
    assert plan.count("FileScan") == 1
    assert not re.search(
        "SortAggregate|ObjectHashAggregate|Python|Cartesian|NestedLoop|SinglePartition",
        plan,
    )


def test_monthly_flows_skip_balance_chain_and_joins(spark, source, final_plan):
    plan = final_plan(gold.monthly_flows(spark, source))
    assert plan.count("Exchange") == 3 and "Join" not in plan


def test_prior_features_use_skew_join(skewed_ledger, final_plan):
    monthly_df = compute_monthly_features(skewed_ledger, ["closing_balance"])
    assert "skew=true" in final_plan(with_prior_features(skewed_ledger, monthly_df))


def test_lookup_too_large_to_broadcast_uses_skew_join(skewed_ledger, final_plan):
    accounts_lookup = partitioning.materialize_lookup(
        skewed_ledger.select("account_id").distinct()
    )
    plan = final_plan(reject_invalid_account_rows(skewed_ledger, accounts_lookup))
    assert "skew=true" in plan and "Broadcast" not in plan


def test_top_n_per_key_applies_partial_limit_before_shuffle(skewed_ledger, final_plan):
    plan = final_plan(top_n_per_key(skewed_ledger, ["account_id"], "trans_id", 1000))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_static_view_join_avoids_window_functions(spark, final_plan):
    accounts_df = spark.range(9).selectExpr(
        "string(id) AS account_id", "DATE '1995-01-01' + int(id) AS account_open_date"
    )
    entities_df = accounts_df.selectExpr(
        "account_id", "DATE '1995-01-03' AS event_timestamp"
    )
    sources = {STATIC_VIEW.name: accounts_df.selectExpr("*", "TRUE AS has_loan")}
    features_df = historical_features(
        entities_df, sources, STATIC_VIEW.refs("has_loan")
    )
    assert features_df.count() == 3 and "Window" not in final_plan(features_df)


@pytest.mark.parametrize(
    ("query", "most_exchanges"), [(training_dataset, 7), (sustained_alerts, 1)]
)
def test_input_is_scanned_and_staged_only_once(
    spark, source, final_plan, monkeypatch, query, most_exchanges
):
    staged_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        staged_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    assert not any(source in file for file in query(spark, source).inputFiles())
    [plan] = map(final_plan, staged_dfs)
    assert plan.count("FileScan") == 1 and plan.count("- Exchange") <= most_exchanges


def test_balances_and_flows_share_one_shuffle_by_account_and_month(
    spark, source, final_plan
):
    plan = final_plan(
        gold.read_monthly(spark, source, ["closing_balance", "card_withdrawal_amount"])
    )
    assert plan.count("- Exchange") == 3 and plan.count("ReusedExchange") == 1


def test_restatement_comparison_avoids_extra_shuffles(skewed_ledger, final_plan):
    effects_df = restatement_effects(
        skewed_ledger, skewed_ledger.filter("amount > 9"), ["closing_balance"]
    )
    assert final_plan(effects_df).count("- Exchange") == 5


def test_gold_rules_check_nulls_before_shuffle(spark, capsys):
    _series_rules(spark.createDataFrame([], to_ddl(GOLD_SCHEMAS["monthly"]))).explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split(
        "Exchange hashpartitioning"
    )
    assert "net_flow" in pre_shuffle_plan and "net_flow" not in post_shuffle_plan
