"""Explicit schemas for every input and storage layer. Schemas are never inferred from the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgercast.errors import SchemaMismatchError

type Schema = Mapping[str, str]


def _columns_of_type(dtype: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), dtype)


# All raw export columns are strings; the first column is the intended primary key.
BRONZE_SCHEMAS = {
    "account": _columns_of_type("string", "account_id district_id date frequency"),
    "card": _columns_of_type("string", "card_id disp_id issued type"),
    "client": _columns_of_type("string", "client_id district_id birth_number"),
    "disp": _columns_of_type("string", "disp_id client_id account_id type"),
    "district": {f"a{number}": "string" for number in range(1, 17)},
    "loan": _columns_of_type(
        "string", "loan_id account_id date amount duration payments status"
    ),
    "order": _columns_of_type(
        "string", "order_id account_id bank_to account_to amount k_symbol"
    ),
    "trans": _columns_of_type(
        "string",
        "trans_id account_id date type operation amount balance k_symbol bank account",
    ),
}

SILVER_SCHEMAS = {
    "district": {
        **_columns_of_type("string", "district_id district_name region"),
        **_columns_of_type(
            "bigint", "population municipalities_under_499 municipalities_500_1999"
        ),
        **_columns_of_type(
            "bigint", "municipalities_2000_9999 municipalities_over_10000 cities"
        ),
        "urban_population_ratio": "double",
        "average_salary": "bigint",
        **_columns_of_type("double", "unemployment_rate_1995 unemployment_rate_1996"),
        **_columns_of_type("bigint", "entrepreneurs_per_1000 crimes_1995 crimes_1996"),
    },
    "account": {
        **_columns_of_type("string", "account_id district_id frequency"),
        "date": "date",
        "loan_id": "string",
        "loan_date": "date",
        "loan_amount": "double",
        "loan_duration": "bigint",
        "loan_payments": "double",
        "loan_status": "string",
    },
    "client": {
        **_columns_of_type(
            "string", "client_id account_id relationship_type district_id gender"
        ),
        "birth_date": "date",
        **_columns_of_type("string", "card_id card_type"),
        "card_issued": "date",
    },
    "order": {
        **_columns_of_type("string", "order_id account_id bank_to account_to"),
        "amount": "double",
        "k_symbol": "string",
    },
    "trans": {
        **_columns_of_type("string", "trans_id account_id"),
        "date": "date",
        **_columns_of_type("string", "type operation"),
        **_columns_of_type("double", "amount balance"),
        **_columns_of_type("string", "k_symbol bank account"),
    },
}

GOLD_SCHEMAS = {
    "account": {
        "account_id": "string",
        "account_open_date": "date",
        **_columns_of_type(
            "string", "account_frequency district_id district_name district_region"
        ),
        "district_population": "bigint",
        "district_urban_ratio": "double",
        "district_average_salary": "bigint",
        **_columns_of_type(
            "double", "district_unemployment_1995 district_unemployment_1996"
        ),
        **_columns_of_type(
            "bigint",
            "district_entrepreneurs_per_1000 district_crimes_1995 district_crimes_1996",
        ),
        **_columns_of_type("string", "owner_client_id owner_gender"),
        "owner_birth_date": "date",
        "owner_district_id": "string",
        "dependent_count": "bigint",
        "has_card": "boolean",
        "card_type": "string",
        "card_issued_date": "date",
        "has_loan": "boolean",
        "loan_date": "date",
        "loan_amount": "double",
        "loan_duration": "bigint",
        **_columns_of_type("double", "loan_payments loan_payment_ratio"),
        "loan_status": "string",
    },
    "monthly": {
        "account_id": "string",
        "reference_month": "date",
        **_columns_of_type("bigint", "account_age_months year month"),
        **_columns_of_type(
            "bigint",
            "transaction_count active_days credit_transaction_count debit_transaction_count",
        ),
        **_columns_of_type("double", "inflow_amount outflow_amount net_flow"),
        **_columns_of_type(
            "double",
            "avg_transaction_amount min_transaction_amount max_transaction_amount",
        ),
        **_columns_of_type(
            "bigint", "withdrawal_transaction_count transfer_transaction_count"
        ),
        "cash_withdrawal_amount": "double",
        "cash_withdrawal_count": "bigint",
        "card_withdrawal_amount": "double",
        "card_withdrawal_count": "bigint",
        "transfer_out_amount": "double",
        "transfer_out_count": "bigint",
        "transfer_in_amount": "double",
        "transfer_in_count": "bigint",
        "loan_payment_amount": "double",
        "loan_payment_count": "bigint",
        **_columns_of_type(
            "double",
            "insurance_payment_amount domestic_payment_amount interest_amount penalty_interest_amount",
        ),
        **_columns_of_type(
            "double",
            "opening_balance closing_balance avg_balance min_balance max_balance",
        ),
        **_columns_of_type(
            "double",
            "previous_month_outflow previous_month_inflow outflow_3m_avg outflow_3m_sum",
        ),
        **_columns_of_type(
            "double",
            "outflow_6m_avg inflow_3m_avg avg_balance_3m transaction_count_3m_avg",
        ),
        **_columns_of_type(
            "double", "outflow_mom_change inflow_mom_change balance_mom_change"
        ),
    },
    "labels": {
        "account_id": "string",
        "event_timestamp": "date",
        "next_month_outflow": "double",
    },
}

LAYER_SCHEMAS = {
    "bronze": BRONZE_SCHEMAS,
    "silver": SILVER_SCHEMAS,
    "gold": GOLD_SCHEMAS,
}

# Logs written by the forecast service and model tracking. Timestamps are in UTC.
LOG_SCHEMAS = {
    "api_requests": {
        "request_id": "bigint",
        **_columns_of_type("timestamp_ntz", "ts logged_at"),
        **_columns_of_type("string", "method path"),
        "status": "int",
        "duration_seconds": "double",
        "account_ids": "array<string>",
        "reference_month": "date",
        "history_months": "int",
        "include_features": "boolean",
        "served": "struct<model_version:int,not_found:int,predicted:array<double>>",
    },
    "api_scrapes": {
        "instance_id": "bigint",
        "ts": "timestamp_ntz",
        "up": "boolean",
        "model_version": "int",
        "model_loaded_at": "timestamp_ntz",
        **_columns_of_type("bigint", "requests_total errors_total"),
    },
    "model_runs": {
        "run_id": "string",
        "experiment_id": "bigint",
        **_columns_of_type("string", "run_name parent_run_id"),
        "start_time": "timestamp_ntz",
        **_columns_of_type("string", "model_kind test_window params"),
        **_columns_of_type("double", "val_mae test_mae default_cv_mae"),
        "fold_maes": "array<double>",
        "promoted_at": "timestamp_ntz",
    },
    "drift_runs": {
        **_columns_of_type("bigint", "report_id experiment_id"),
        "generated_at": "timestamp_ntz",
        **_columns_of_type("string", "reference_window current_window"),
        **_columns_of_type("bigint", "reference_rows current_rows"),
        **_columns_of_type("double", "feature_threshold drift_share_threshold"),
        **_columns_of_type("boolean", "retrain_enabled dry_run"),
        "features": "array<struct<name:string,score:double>>",
    },
}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def get_column_types(schema: StructType) -> dict[str, str]:
    """Convert a Spark schema to a mapping of column names to type strings."""
    return {column.name: column.dataType.simpleString() for column in schema}


def validate_schema(df: DataFrame, expected_schema: Schema, dataset_name: str) -> None:
    """Raise unless ``df`` has exactly the expected columns and types, ignoring order and, like Spark, name case."""
    actual = {name.lower(): dtype for name, dtype in df.dtypes}
    expected = {name.lower(): dtype for name, dtype in expected_schema.items()}
    differences = [
        f"{name} is {actual.get(name, 'absent')}, declared {expected.get(name, 'absent')}"
        for name in sorted(actual.keys() | expected.keys())
        if actual.get(name) != expected.get(name)
    ]
    if differences:
        raise SchemaMismatchError(f"{dataset_name}: {'; '.join(differences)}")
