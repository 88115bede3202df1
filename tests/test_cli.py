"""End-to-end CLI tests, from CSV ingestion to forecast serving and monitoring."""

import csv

import pytest

from ledgercast.cli import main
from ledgercast.operators.frames import top_n_per_key
from ledgercast.plans.gold.jobs import build_gold_tables
from ledgercast.plans.refresh import compute_table_counts
from ledgercast.plans.silver.layouts import TRANSACTION_TYPES
from ledgercast.sources.schemas import BRONZE_SCHEMAS
from ledgercast.sources.warehouse import Warehouse
from tests.builders import (
    RAW_ROWS,
    make_df,
    month,
    random_ledger_rows,
    make_raw_transaction,
)
from tests.compare import assert_rows

LEDGER = random_ledger_rows(accounts=2, months=40)


def write_exports(export_dir, tables):
    export_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        with (export_dir / f"{name}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            header = (
                [column.upper() for column in BRONZE_SCHEMAS[name]]
                if name == "district"
                else list(BRONZE_SCHEMAS[name])
            )
            csv.writer(file, delimiter=";").writerows([header, *rows])
    return str(export_dir)


def run(warehouse, *args):
    return main(["--warehouse", warehouse.root, *args])


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Return a warehouse whose refresh was stopped after the silver stage and then resumed."""
    base_dir = tmp_path_factory.mktemp("flow")
    type_codes = {label: code for code, label in TRANSACTION_TYPES.items()}
    transactions = [
        (*row[:2], f"{row[2]:%y%m%d}", type_codes[row[3]], *row[4:], "", "", "")
        for row in LEDGER
    ]
    raw_dir = write_exports(base_dir / "raw", RAW_ROWS | {"trans": transactions})
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    assert run(warehouse, "refresh", "--raw", raw_dir, "--stop-after", "silver") == 0
    assert not warehouse.table("gold", "monthly").exists()
    assert run(warehouse, "refresh") == 0
    return warehouse


def test_resumed_refresh_runs_each_stage_once(refreshed):
    row_counts = {
        (row.layer, row.table_name): row.row_count
        for row in compute_table_counts(refreshed).collect()
    }
    assert {refreshed.table(*table_key).version() for table_key in row_counts} == {1}
    assert row_counts["bronze", "trans"] == row_counts["silver", "trans"] == len(LEDGER)
    assert (
        row_counts["gold", "monthly"]
        == row_counts["gold", "labels"] + row_counts["online", "account_monthly"]
    )
    assert run(refreshed, "refresh", "--stage", "labels") == 0
    assert (
        refreshed.table("gold", "labels").read().count() == row_counts["gold", "labels"]
    )


def test_failed_stage_skips_downstream_stages(warehouse, tmp_path, caplog):
    assert (
        run(
            warehouse,
            "refresh",
            "--raw",
            write_exports(tmp_path / "raw", {"card": RAW_ROWS["card"]}),
        )
        == 1
    )
    assert "account, client, disp, district, loan, order, trans" in caplog.text
    assert warehouse.document("refresh", "progress").read() == {"finished": ["bronze"]}


@pytest.mark.parametrize(
    "command",
    "refresh train tune promote describe predict drift decide publish-gauges".split(),
)
def test_commands_exit_non_zero_on_missing_input(warehouse, command):
    assert run(warehouse, command) == 1


def test_monitoring_respects_settings_file(refreshed, tmp_path, caplog):
    (tmp_path / "settings.toml").write_text("[monitoring]\nretrain_enabled = false")
    assert (
        run(
            refreshed,
            "--settings",
            str(tmp_path / "settings.toml"),
            "monitor",
            "--retrain",
        )
        == 0
    )
    assert "reason='disabled'" in caplog.text
    assert (
        refreshed.table("monitoring", "gauges")
        .read()
        .filter("top_rank IS NOT NULL")
        .count()
        == 10
    )


def test_ledger_stream_applies_incremental_updates_after_batch_refresh(
    spark, refreshed, tmp_path
):
    def read_online_table():
        return refreshed.table("online", "account_monthly").read()

    before = read_online_table().filter("account_id = '1'").first()
    late_row = make_raw_transaction(
        "9000", date=f"{month(38):%y%m%d}", type="VYDAJ", amount="600"
    )
    duplicate_row = tuple(refreshed.table("bronze", "trans").read().first())
    make_df(spark, BRONZE_SCHEMAS["trans"], [late_row, duplicate_row]).write.parquet(
        str(tmp_path / "landing")
    )
    assert run(refreshed, "stream-ledger", str(tmp_path / "landing")) == 0

    after = read_online_table().filter("account_id = '1'").first()
    assert after.reference_month == before.reference_month
    assert after.outflow_6m_avg == pytest.approx(before.outflow_6m_avg + 100)
    assert refreshed.table("silver", "trans").read().count() == len(LEDGER) + 1
    recomputed_df = build_gold_tables(refreshed.read("silver"))["monthly"]
    assert_rows(
        read_online_table(),
        top_n_per_key(recomputed_df, ["account_id"], "reference_month DESC").collect(),
    )
