"""Infer intraday transaction order from running balances.

Transaction IDs do not reflect the true order within a day, but balances do: each transaction's opening balance
equals the previous transaction's closing balance.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ledgercast.functions.ids import id_order, encode_id, unpack_id
from ledgercast.functions.numbers import to_cents, to_micros
from ledgercast.functions.sql import columns, stack
from ledgercast.operators.chains import ROWS_PER_TASK, order_chains
from ledgercast.operators.partitioning import estimate_partitions
from ledgercast.plans.silver.layouts import IS_CREDIT

ACCOUNT_MONTH_KEY = ["account_id", "reference_month"]
# About 500,000 transactions on disk, so a task's balance, daily and monthly hash aggregates fit in memory together.
LEDGER_BYTES_PER_TASK = 6_000_000
SIGNED_MICROS = "IF(is_credit, amount_micros, -amount_micros)"
_OPEN_CENTS = to_cents(f"balance_micros - {SIGNED_MICROS}")
_CLOSE_CENTS = to_cents("balance_micros")
_BASE_COLUMNS = ("amount", "balance", "id_order", "date")


def repartition_by_account_month(
    transactions: DataFrame, extra_cols: Iterable[str] = ()
) -> DataFrame:
    """Repartition ``to_postings`` output by account and month, keeping only required columns and ``extra_cols``.

    Downstream aggregations within a month need no further shuffle. Most days have one or two transactions, so
    map-side aggregation by balance, day and month barely reduces the data, and each would otherwise shuffle more
    than the ledger itself. High-volume accounts are spread across months to reduce skew; each account-month is
    processed by one task, using aggregations that can spill to disk.
    """
    extra_fields = ", ".join(
        name
        for name in dict.fromkeys(["type", *extra_cols])
        if name not in (*ACCOUNT_MONTH_KEY, *_BASE_COLUMNS)
    )
    payload_fields = f"{', '.join(_BASE_COLUMNS)}, {extra_fields}"
    # Packing into an array prevents column pruning, so all downstream consumers reuse the same shuffle.
    packed_df = to_postings(transactions).selectExpr(
        *ACCOUNT_MONTH_KEY, f"array(struct({payload_fields})) AS carried"
    )
    # Rows take far more space in a hash table than in a shuffle, so AQE must not coalesce these partitions by size.
    repartitioned_df = packed_df.repartition(
        estimate_partitions(transactions, LEDGER_BYTES_PER_TASK), *ACCOUNT_MONTH_KEY
    )
    # With plain ``inline``, Spark infers a filter that would parse IDs before cleaning has rejected invalid rows.
    return to_postings(
        repartitioned_df.selectExpr(*ACCOUNT_MONTH_KEY, "inline_outer(carried)")
    )


def to_postings(transactions: DataFrame) -> DataFrame:
    """Add the month, credit flag, exact amounts in micros and ID sort key to silver transactions, if missing."""
    derived_columns = {
        "reference_month": "last_day(date)",
        "is_credit": IS_CREDIT,
        "amount_micros": to_micros("amount"),
        "balance_micros": to_micros("balance"),
        "id_order": id_order("trans_id"),
    }
    missing_exprs = (
        f"{expr} AS {name}"
        for name, expr in derived_columns.items()
        if name not in transactions.columns
    )
    return transactions.selectExpr("*", *missing_exprs)


def compute_daily_balances(postings: DataFrame) -> DataFrame:
    """Compute each account's opening and closing balance per active day from ``to_postings`` output.

    A day's opening balance is one that is not any transaction's closing balance, and vice versa. Ties are broken by
    lowest ID. If none qualifies, e.g. on a day with zero net change, the first and last IDs are used instead.
    Grouping by balance finds both without a self-join or collecting a day's transactions into one row.
    """
    day_keys = [*ACCOUNT_MONTH_KEY, "date"]
    unpivot_expr = stack(
        [(_OPEN_CENTS, "id_order", "NULL"), (_CLOSE_CENTS, "NULL", "id_order")],
        "cents",
        "opener",
        "closer",
    )
    balances = (
        postings.selectExpr(*day_keys, unpivot_expr)
        .groupBy(*day_keys, "cents")
        .agg(
            *columns(
                first_opener="min(opener)",
                first_closer="min(closer)",
                last_closer="max(closer)",
                closers="count(closer)",
            )
        )
    )
    opening_expr = "min_by(cents, IF(first_closer IS NULL, first_opener, NULL))"
    closing_expr = "min_by(cents, IF(first_opener IS NULL, first_closer, NULL))"
    return balances.groupBy(*day_keys).agg(
        *columns(
            transaction_count="sum(closers)",
            opening_balance=f"coalesce({opening_expr}, min_by(cents, first_opener)) / 100",
            closing_balance=f"coalesce({closing_expr}, max_by(cents, last_closer)) / 100",
            opening_by_chain=f"{opening_expr} IS NOT NULL",
            closing_by_chain=f"{closing_expr} IS NOT NULL",
        )
    )


def order_daily_transactions(
    transactions: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each transaction's ``chain_head``, ``position`` and ``chain_length`` in its daily balance chain.

    A chain breaks at an ambiguous or inconsistent balance. A cyclic chain has no first transaction, so all three
    columns are null.
    """
    edges = to_postings(transactions).selectExpr(
        "account_id",
        "date",
        f"{encode_id('trans_id')} AS id",
        f"{_OPEN_CENTS} AS entry",
        f"{_CLOSE_CENTS} AS exit",
    )
    return order_chains(edges, ["account_id", "date"], rows_per_task).selectExpr(
        f"{unpack_id('id')} AS trans_id",
        "account_id",
        "date",
        f"{unpack_id('head')} AS chain_head",
        "position",
        "length AS chain_length",
    )
