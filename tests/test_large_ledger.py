"""Tests for building monthly features from a ledger too large for the session's shuffle partition count."""

import math
import re

import pytest

from ledgercast.plans.gold.monthly import compute_monthly_features
from tests.builders import ledger
from tests.compare import assert_rows


@pytest.fixture
def stored(spark, tmp_path):
    """Return a Parquet-backed ledger DataFrame and its size on disk in bytes."""
    ledger_dir = tmp_path / "two words"
    ledger(spark).write.parquet(str(ledger_dir))
    return spark.read.parquet(str(ledger_dir)), sum(
        file.stat().st_size for file in ledger_dir.glob("*.parquet")
    )


def test_partition_counts_of_both_shuffles_scale_with_ledger_size(
    stored, monkeypatch, capsys
):
    transactions_df, size_bytes = stored
    expected = compute_monthly_features(transactions_df).collect()
    monkeypatch.setattr(
        "ledgercast.plans.gold.ledger.LEDGER_BYTES_PER_TASK", math.ceil(size_bytes / 11)
    )
    monkeypatch.setattr(
        "ledgercast.plans.gold.monthly.SERIES_BYTES_PER_TASK", math.ceil(size_bytes / 9)
    )
    repartitioned_df = compute_monthly_features(transactions_df)
    repartitioned_df.explain()
    assert set(
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out)
    ) == {"11", "9"}
    assert_rows(repartitioned_df, expected)
