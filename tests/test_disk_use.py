"""Tests for the shuffle volume and disk usage of jobs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ledgercast.operators import partitioning
from ledgercast.plans.gold.ledger import repartition_by_account_month
from ledgercast.session import configured
from ledgercast.sources.scratch import stage, stage_all
from tests.builders import make_df, ledger

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.fixture
def plan_of(spark, capsys):
    def explain_without_auto_broadcast(df):
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain()
        return capsys.readouterr().out

    return explain_without_auto_broadcast


def test_staging_enables_shuffle_cleanup_and_restores_session_config(
    spark, monkeypatch
):
    cleanup_settings = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        cleanup_settings.append(spark.conf.get(SHUFFLE_CLEANUP_KEY))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    stage_all({name: spark.range(9) for name in "abcd"})
    assert (cleanup_settings[0], spark.conf.get(SHUFFLE_CLEANUP_KEY)) == (
        "true",
        "false",
    )


@pytest.mark.parametrize(("words", "most_passing"), [(1 << 20, 700), (1, 5000)])
def test_key_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr(partitioning, "MAX_FILTER_WORDS", words)
    df = spark.range(5000).selectExpr("int(id) AS id")
    keys_df = spark.range(0, 5000, 10)
    candidate_ids, excluded_ids = (
        {row.id for row in subset_df.collect()}
        for subset_df in partitioning.prefilter_by_keys(df, keys_df, ["id"])
    )
    assert (
        candidate_ids >= set(range(0, 5000, 10)) and len(candidate_ids) <= most_passing
    )
    assert excluded_ids == set(range(5000)) - candidate_ids


@pytest.fixture
def as_if_long(monkeypatch):
    monkeypatch.setattr(partitioning, "MIN_ROWS_TO_SPLIT", 0)


@pytest.mark.parametrize("words", [1 << 20, 1])
def test_duplicate_candidates_include_all_duplicates(
    spark, as_if_long, monkeypatch, words
):
    monkeypatch.setattr(partitioning, "MAX_FILTER_WORDS", words)
    duplicate_keys = [
        "5",
        "70",
        "70",
        "130",
        "130",
        "130",
        "x",
        "x",
        None,
        None,
        "-9",
        "-9",
        *["9" * 18] * 3,
    ]
    keys = [
        *map(str, range(640)),
        *(str(7**power) for power in range(5, 20)),
        "y",
        *duplicate_keys,
    ]
    df = stage(make_df(spark, "id string", zip(keys)))
    candidate_keys, unique_keys = (
        [row.id for row in subset_df.collect()]
        for subset_df in partitioning.split_duplicate_candidates(df, "id")
    )
    assert sorted(candidate_keys + unique_keys, key=str) == sorted(keys, key=str)
    assert not set(unique_keys) & set(duplicate_keys) and (
        words == 1 or len(unique_keys) > 500 and "6" in unique_keys
    )


def test_repartition_by_account_month_does_not_sort_full_scan(spark, plan_of):
    assert "Sort" not in plan_of(repartition_by_account_month(stage(ledger(spark))))


def test_stage_all_uses_zstd_compression(spark):
    assert all(
        file.endswith(".zstd.parquet")
        for file in stage_all({"a": spark.range(9)})["a"].inputFiles()
    )
