"""Monthly feature definitions. To add a feature, add an entry here and a column to the gold schema."""

from collections.abc import Iterable
from dataclasses import dataclass

from ledgercast.functions.numbers import round_money, money_sum, safe_divide
from ledgercast.functions.sql import sql_literals
from ledgercast.plans.gold.ledger import SIGNED_MICROS

MONTHLY_WINDOW = "PARTITION BY account_id ORDER BY reference_month"
CARRIED_BALANCE = "closing_balance"


@dataclass(frozen=True)
class Measure:
    """An aggregate per account and month over ``to_postings``, or ``compute_daily_balances`` if ``daily`` is set.

    ``when_idle`` is the fill value for months without transactions. It may name a measure to carry forward from the
    last active month.
    """

    aggregate: str
    when_idle: str = "0"
    daily: bool = False


@dataclass(frozen=True)
class WindowFeature:
    """A window expression over one ``measure``, using only the current and earlier months (no lookahead)."""

    measure: str
    expression: str


@dataclass(frozen=True)
class SpendingRule:
    """A rule defining ``<name>_amount`` and/or ``<name>_count`` for transactions whose ``column`` is in ``labels``."""

    name: str
    column: str
    labels: tuple[str, ...]
    amount: bool = True
    count: bool = True


SPENDING_RULES = (
    SpendingRule(
        "withdrawal_transaction",
        "operation",
        ("SAQUE_DINHEIRO", "SAQUE_CARTAO"),
        amount=False,
    ),
    SpendingRule(
        "transfer_transaction",
        "operation",
        ("TRANSFERENCIA_ENVIADA", "TRANSFERENCIA_RECEBIDA"),
        amount=False,
    ),
    SpendingRule("cash_withdrawal", "operation", ("SAQUE_DINHEIRO",)),
    SpendingRule("card_withdrawal", "operation", ("SAQUE_CARTAO",)),
    SpendingRule("transfer_out", "operation", ("TRANSFERENCIA_ENVIADA",)),
    SpendingRule("transfer_in", "operation", ("TRANSFERENCIA_RECEBIDA",)),
    SpendingRule("loan_payment", "k_symbol", ("PAGAMENTO_EMPRESTIMO",)),
    SpendingRule("insurance_payment", "k_symbol", ("SEGURO",), count=False),
    SpendingRule("domestic_payment", "k_symbol", ("PAGAMENTO_DOMESTICO",), count=False),
    SpendingRule("interest", "k_symbol", ("JUROS",), count=False),
    SpendingRule("penalty_interest", "k_symbol", ("JUROS_PENALIDADE",), count=False),
)


def build_spending_measures(rules: Iterable[SpendingRule]) -> dict[str, Measure]:
    """Build the amount and count measures for the given spending rules."""
    measures = {}
    for rule in rules:
        condition = f"{rule.column} IN ({sql_literals(rule.labels)})"
        if rule.amount:
            measures[f"{rule.name}_amount"] = Measure(
                money_sum(f"IF({condition}, amount_micros, 0)")
            )
        if rule.count:
            measures[f"{rule.name}_count"] = Measure(f"count_if({condition})")
    return measures


FLOW_MEASURES = {
    "transaction_count": Measure("count(*)"),
    # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
    "active_days": Measure("bigint(bit_count(bit_or(shiftleft(1L, day(date)))))"),
    "credit_transaction_count": Measure("count_if(is_credit)"),
    "debit_transaction_count": Measure("count_if(NOT is_credit)"),
    "inflow_amount": Measure(money_sum("IF(is_credit, amount_micros, 0)")),
    "outflow_amount": Measure(money_sum("IF(is_credit, 0, amount_micros)")),
    "net_flow": Measure(money_sum(SIGNED_MICROS)),
    "avg_transaction_amount": Measure(
        f"{money_sum('amount_micros')} / count(*)", "NULL"
    ),
    "min_transaction_amount": Measure("min(amount)", "NULL"),
    "max_transaction_amount": Measure("max(amount)", "NULL"),
}
SPENDING_MEASURES = build_spending_measures(SPENDING_RULES)
BALANCE_MEASURES = {
    "opening_balance": Measure(
        "min_by(opening_balance, date)", CARRIED_BALANCE, daily=True
    ),
    "closing_balance": Measure(
        "max_by(closing_balance, date)", CARRIED_BALANCE, daily=True
    ),
    "avg_balance": Measure(
        f"{money_sum('balance_micros')} / count(*)", CARRIED_BALANCE
    ),
    "min_balance": Measure("min(balance)", CARRIED_BALANCE),
    "max_balance": Measure("max(balance)", CARRIED_BALANCE),
}


def previous(measure: str) -> str:
    """Return SQL for the measure's value in the previous month, which is null in an account's first month."""
    return f"lag({measure}) OVER ({MONTHLY_WINDOW})"


def _rolling_aggregate(aggregate: str, months: int) -> str:
    return f"{aggregate} OVER ({MONTHLY_WINDOW} ROWS {months - 1} PRECEDING)"


def lagged(measure: str) -> WindowFeature:
    return WindowFeature(measure, previous(measure))


def rolling_mean(measure: str, months: int) -> WindowFeature:
    return WindowFeature(measure, _rolling_aggregate(f"avg({measure})", months))


def rolling_money_sum(measure: str, months: int) -> WindowFeature:
    return WindowFeature(
        measure, round_money(_rolling_aggregate(f"sum({measure})", months))
    )


def money_change(measure: str) -> WindowFeature:
    return WindowFeature(measure, round_money(f"{measure} - {previous(measure)}"))


def relative_change(measure: str) -> WindowFeature:
    return WindowFeature(
        measure, safe_divide(money_change(measure).expression, previous(measure))
    )


HISTORY_FEATURES = {
    "previous_month_outflow": lagged("outflow_amount"),
    "previous_month_inflow": lagged("inflow_amount"),
    "outflow_3m_avg": rolling_mean("outflow_amount", 3),
    "outflow_3m_sum": rolling_money_sum("outflow_amount", 3),
    "outflow_6m_avg": rolling_mean("outflow_amount", 6),
    "inflow_3m_avg": rolling_mean("inflow_amount", 3),
    "avg_balance_3m": rolling_mean("avg_balance", 3),
    "transaction_count_3m_avg": rolling_mean("transaction_count", 3),
    "outflow_mom_change": relative_change("outflow_amount"),
    "inflow_mom_change": relative_change("inflow_amount"),
    "balance_mom_change": money_change("closing_balance"),
}

FEATURE_DEFINITIONS: dict[str, Measure | WindowFeature] = {
    **FLOW_MEASURES,
    **SPENDING_MEASURES,
    **BALANCE_MEASURES,
    **HISTORY_FEATURES,
}
