"""Builders for small test datasets. All accounts, people and requests are synthetic."""

import calendar
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.sources.schemas import (
    BRONZE_SCHEMAS,
    GOLD_SCHEMAS,
    LOG_SCHEMAS,
    SILVER_SCHEMAS,
    Schema,
    to_ddl,
)

BASE_TIME = datetime(2026, 9, 25, 12)


def make_df(
    spark: SparkSession, schema: Schema | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling omitted values with null."""
    struct = StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def month(month_number: int, first_year: int = 1993) -> date:
    """Return the last day of the given month, where month 1 is January of ``first_year``."""
    year = first_year + (month_number - 1) // 12
    month_of_year = (month_number - 1) % 12 + 1
    return date(year, month_of_year, calendar.monthrange(year, month_of_year)[1])


def make_timestamp(seconds: float = 0, days: float = 0) -> datetime:
    return BASE_TIME + timedelta(days=days, seconds=seconds)


RAW_ROWS = {
    "district": [
        (
            district_id,
            "Praha",
            "Prague",
            "1000",
            "1",
            "2",
            "3",
            "4",
            "5",
            "46.7",
            "12000",
            "?",
            "0.4",
            "167",
            "?",
            "20.0",
        )
        for district_id in "12"
    ],
    "account": [
        ("1", "1", "930101", "POPLATEK MESICNE"),
        ("2", "2", "950315", "POPLATEK TYDNE"),
    ],
    "client": [("1", "1", "706213"), ("2", "2", "450204"), ("3", "2", "801231")],
    "disp": [
        ("1", "1", "1", "OWNER"),
        ("2", "2", "2", "OWNER"),
        ("3", "3", "2", "DISPONENT"),
    ],
    "card": [("9", "2", "931107 00:00:00", "gold")],
    "loan": [("7", "1", "930705", "96396", "12", "8033.00", "A")],
    "order": [
        ("1", "1", "YZ", "08", "2452.00", "SIPO"),
        ("2", "2", "AB", "9", "10.50", " "),
    ],
    "trans": [
        ("1", "1", "930101", "PRIJEM", "VKLAD", "700.00", "700.00", "", "", ""),
        (
            "2",
            "1",
            "930202",
            "VYDAJ",
            "PREVOD NA UCET",
            "50.00",
            "650.00",
            "SIPO",
            "AB",
            "0123",
        ),
    ],
}


def make_bronze_tables(
    spark: SparkSession, **extra_rows: list[tuple]
) -> dict[str, DataFrame]:
    """Build a consistent set of bronze tables, appending any ``extra_rows`` by table name."""
    return {
        name: make_df(spark, BRONZE_SCHEMAS[name], rows + extra_rows.get(name, []))
        for name, rows in RAW_ROWS.items()
    }


def make_raw_transaction(trans_id: str, **overrides: str | None) -> tuple:
    """Build a valid raw credit transaction, then apply the column overrides."""
    return tuple(
        (
            dict(zip(BRONZE_SCHEMAS["trans"], RAW_ROWS["trans"][0]))
            | {"trans_id": trans_id, **overrides}
        ).values()
    )


# Account 1 has no transactions in February, and its ids on 10 March are in reverse chronological order.
LEDGER_ROWS = [
    ("1", "1", date(1993, 1, 5), "CREDITO", "DEPOSITO_DINHEIRO", 1000.0, 1000.0),
    ("2", "1", date(1993, 1, 20), "SAQUE", "SAQUE_DINHEIRO", 300.0, 700.0),
    (
        "6",
        "1",
        date(1993, 3, 10),
        "DEBITO",
        "TRANSFERENCIA_ENVIADA",
        200.0,
        500.0,
        "PAGAMENTO_EMPRESTIMO",
    ),
    ("5", "1", date(1993, 3, 10), "CREDITO", "TRANSFERENCIA_RECEBIDA", 700.0, 1200.0),
    ("8", "2", date(1993, 2, 3), "CREDITO", "DEPOSITO_DINHEIRO", 50.0, 50.0),
]


def ledger(
    spark: SparkSession, rows: Iterable[tuple] = tuple(LEDGER_ROWS)
) -> DataFrame:
    return make_df(spark, SILVER_SCHEMAS["trans"], rows)


def random_ledger_rows(accounts: int, months: int, seed: int = 1) -> list[tuple]:
    """Generate rows with a different spending level per account, a few transactions in most months and none in some."""
    rng, rows = random.Random(seed), []
    for account in range(1, accounts + 1):
        balance_cents = 0
        for month_number in range(1, months + 1):
            for trans_type in ("CREDITO", "DEBITO", "SAQUE")[
                : rng.choice((0, 2, 3, 3, 3, 3))
            ]:
                amount = round(account * rng.uniform(50_000, 100_000))
                balance_cents += amount if trans_type == "CREDITO" else -amount
                day = month(month_number).replace(day=rng.choice((1, 1, 28)))
                rows.append(
                    (
                        str(len(rows) + 1),
                        str(account),
                        day,
                        trans_type,
                        None,
                        amount / 100,
                        balance_cents / 100,
                    )
                )
    return rows


def make_request(
    request_id: int,
    seconds: float = 0,
    path: str | None = "/predict",
    status: int = 200,
    **fields,
) -> dict:
    return {
        "request_id": request_id,
        "ts": make_timestamp(seconds),
        "path": path,
        "status": status,
        **fields,
    }


def make_request_log(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, LOG_SCHEMAS["api_requests"], rows)


SIGNAL_FEATURES = (
    "outflow_amount",
    "outflow_3m_avg",
    "inflow_amount",
    "net_flow",
    "active_days",
    "min_balance",
)


def make_signal_examples(spark: SparkSession) -> DataFrame:
    """Generate 30 months of examples for 40 accounts, where the target is 0.6 times the three-month mean plus noise.

    ``net_flow`` is collinear with two other features, ``active_days`` is constant and ``min_balance`` is often null.
    """
    rng, rows = random.Random(5), []
    for month_number in range(1, 31):
        for account in range(40):
            mean = rng.uniform(2_000, 30_000)
            inflow = rng.uniform(0, 30_000)
            outflow = mean * rng.uniform(0.5, 1.5)
            min_balance = rng.choice([None, rng.gauss(0, 1)])
            target = 0.6 * mean + rng.gauss(0, 200)
            rows.append(
                (
                    str(account),
                    month(month_number),
                    outflow,
                    mean,
                    inflow,
                    inflow - outflow,
                    3,
                    min_balance,
                    target,
                )
            )
    schema = {"account_id": "string", "event_timestamp": "date"}
    return make_df(
        spark,
        schema | dict.fromkeys([*SIGNAL_FEATURES, "next_month_outflow"], "double"),
        rows,
    )


def make_linear_series(spark: SparkSession) -> DataFrame:
    """Build account series of 30, 2 and 1 months whose outflow and three-month mean are 100 times the month number."""
    rows = [
        {
            "account_id": account,
            "reference_month": month(n),
            "outflow_amount": 100 * n,
            "outflow_3m_avg": 100 * n,
        }
        for account, months in {"1": 30, "2": 2, "3": 1}.items()
        for n in range(1, months + 1)
    ]
    return make_df(spark, GOLD_SCHEMAS["monthly"], rows)
