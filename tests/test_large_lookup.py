"""Tests for monthly feature lookups on a ledger too large for the session's shuffle partition count."""

import math
import re

from ledgercast.plans.features import offline
from ledgercast.plans.gold.monthly import compute_monthly_features
from ledgercast.session import configured
from ledgercast.sources.files import get_input_size_bytes
from ledgercast.sources.scratch import stage
from tests.builders import ledger, random_ledger_rows
from tests.compare import assert_rows


def test_partition_counts_of_both_join_sides_scale_with_ledger_size(
    spark, monkeypatch, capsys
):
    transactions_df = stage(ledger(spark, random_ledger_rows(accounts=3, months=6)))
    monthly_df = compute_monthly_features(transactions_df, ["outflow_amount"])
    expected = offline.with_prior_features(transactions_df, monthly_df).collect()
    monkeypatch.setattr(
        offline,
        "LOOKUP_BYTES_PER_TASK",
        math.ceil(get_input_size_bytes(transactions_df) / 7),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        repartitioned_df = offline.with_prior_features(transactions_df, monthly_df)
        repartitioned_df.explain()
    assert re.findall(
        r"Exchange hashpartitioning\(.*features_as_of.*, (\d+)\)",
        capsys.readouterr().out,
    ) == ["7", "7"]
    assert_rows(repartitioned_df, expected)
