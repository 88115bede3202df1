"""Test cleaning, merging and publishing the silver layer. The invalid rows are synthetic test data."""

import json
from collections import Counter
from datetime import date

import pytest
from ledgercast.errors import DataQualityError
from ledgercast.plans.bronze import audit
from ledgercast.plans.silver.checks import check_silver
from ledgercast.plans.silver.queries import quarantine_summary
from ledgercast.plans.silver.tables import (
    validate_tables,
    build_quarantine,
    build_silver_tables,
)
from ledgercast.sources.schemas import BRONZE_SCHEMAS, SILVER_SCHEMAS
from tests.builders import make_bronze_tables, make_df, make_raw_transaction
from tests.compare import assert_rows, connect


def test_clean_tables_are_typed_translated_and_merged(spark):
    silver = build_silver_tables(validate_tables(make_bronze_tables(spark)))
    assert {name: dict(df.dtypes) for name, df in silver.items()} == SILVER_SCHEMAS
    assert_rows(
        silver["client"],
        [
            ("1", "1", "TITULAR", "1", "F", date(1970, 12, 13), None, None, None),
            (
                "2",
                "2",
                "TITULAR",
                "2",
                "M",
                date(1945, 2, 4),
                "9",
                "gold",
                date(1993, 11, 7),
            ),
            ("3", "2", "DEPENDENTE", "2", "M", date(1980, 12, 31), None, None, None),
        ],
    )
    assert_rows(
        silver["account"],
        [
            (
                "1",
                "1",
                "MENSAL",
                date(1993, 1, 1),
                "7",
                date(1993, 7, 5),
                96396.0,
                12,
                8033.0,
                "A",
            ),
            (
                "2",
                "2",
                "SEMANAL",
                date(1995, 3, 15),
                None,
                None,
                None,
                None,
                None,
                None,
            ),
        ],
    )
    assert_rows(
        silver["trans"].select("type", "operation", "k_symbol", "account"),
        [
            ("CREDITO", "DEPOSITO_DINHEIRO", None, None),
            ("DEBITO", "TRANSFERENCIA_ENVIADA", "PAGAMENTO_DOMESTICO", "0123"),
        ],
    )
    district_stats_df = silver["district"].select(
        "urban_population_ratio", "crimes_1995", "crimes_1996"
    )
    assert_rows(district_stats_df, [(46.7, None, 20)] * 2)


def test_transactions_are_accepted_or_quarantined_with_reason(spark):
    invalid_cases = [
        (make_raw_transaction(" 3"), "bad_key"),
        (make_raw_transaction("3\n"), "bad_key"),
        (make_raw_transaction(None), "bad_key"),
        (make_raw_transaction("1" * 19), "bad_key"),
        (make_raw_transaction("4", bank="x", account=None), "conflicting_key"),
        (make_raw_transaction("4", bank=None, account="x"), "conflicting_key"),
        (make_raw_transaction("5"), "conflicting_key"),
        (make_raw_transaction("5", amount="700.00 "), "conflicting_key"),
        (make_raw_transaction("6", account_id="7a"), "bad_id:account_id"),
        (make_raw_transaction("7", date="930230"), "bad_date:date"),
        (make_raw_transaction("8", type="?"), "unknown_code:type"),
        (make_raw_transaction("9", operation="vklad"), "unknown_code:operation"),
        (make_raw_transaction("10", balance=None), "bad_number:balance"),
    ]
    valid_rows = [
        make_raw_transaction("1"),
        make_raw_transaction("01", account_id="007", type="\xa0PRIJEM", operation=None),
    ]
    bronze = {
        "trans": make_df(
            spark,
            BRONZE_SCHEMAS["trans"],
            [*valid_rows, *(row for row, _ in invalid_cases)] * 2,
        )
    }
    validated_tables = validate_tables(bronze)
    assert_rows(
        build_silver_tables(validated_tables)["trans"].select("trans_id", "account_id"),
        [("1", "1"), ("01", "007")],
    )
    quarantined_rows = build_quarantine(bronze, validated_tables).collect()
    records = [
        (tuple(map(json.loads(row.record).get, BRONZE_SCHEMAS["trans"])), row.reason)
        for row in quarantined_rows
    ]
    assert Counter(records) == Counter(invalid_cases)


@pytest.fixture
def inconsistent(spark):
    """Return bronze tables with a card issued to account 2's dependent and a transaction with no matching account."""
    return make_bronze_tables(
        spark,
        card=[("10", "3", "940101", "junior")],
        trans=[make_raw_transaction("3", account_id="999")],
    )


def test_all_violations_are_reported_together(spark):
    rows = {
        "district": [("1",), ("1",)],
        "account": [("1", None)],
        "client": [(None, "2")],
        "order": [("1",)],
    }
    report = check_silver(
        {
            name: make_df(spark, SILVER_SCHEMAS[name], rows.get(name, []))
            for name in SILVER_SCHEMAS
        }
    )
    rules_violated_once = (
        "key_client",
        "account_district",
        "client_district",
        "client_account",
        "order_account",
        "one_owner",
    )
    with pytest.raises(DataQualityError) as exc_info:
        report.enforce("silver")
    assert exc_info.value.violations == {
        "key_district": 2,
        **dict.fromkeys(rules_violated_once, 1),
    }


def test_strict_validation_reports_invalid_values(spark):
    with pytest.raises(DataQualityError, match=r"bronze_trans.type='NOVO' \(2\)"):
        audit.require_valid_values(
            {
                "trans": make_df(
                    spark,
                    BRONZE_SCHEMAS["trans"],
                    [make_raw_transaction("1", type="NOVO")] * 2,
                )
            }
        )


def test_key_audit_distinguishes_duplicates_from_conflicts(spark):
    rows = [
        ("1", "a"),
        ("1", "a"),
        ("2", "a"),
        ("2", None),
        ("2", None),
        ("", "a"),
        (None, "a"),
        (None, "a"),
    ]
    assert_rows(
        audit.audit_key(make_df(spark, "key string, x string", rows), "key"),
        [(8, 3, 3, 2, 1, 3, False)],
    )
    assert_rows(
        audit.audit_key(make_df(spark, "key string, x string", []), "key"),
        [(0, 0, 0, 0, 0, 0, True)],
    )
