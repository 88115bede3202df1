"""The monthly feature table.

Transactions are only combined in aggregations, after a single shuffle by account and month. Window functions then run
on one row per account and month, so high-volume accounts do not skew them.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from ledgercast.functions.calendar import calendar_months_between, month_end_offset
from ledgercast.functions.numbers import to_decimal
from ledgercast.functions.sql import columns
from ledgercast.operators.partitioning import (
    estimate_partitions,
    get_shuffle_partitions,
)
from ledgercast.plans.gold.ledger import (
    ACCOUNT_MONTH_KEY,
    repartition_by_account_month,
    compute_daily_balances,
    to_postings,
)
from ledgercast.plans.gold.measures import (
    MONTHLY_WINDOW,
    FEATURE_DEFINITIONS,
    Measure,
    WindowFeature,
    previous,
)
from ledgercast.sources.schemas import GOLD_SCHEMAS

type Definitions = Mapping[str, Measure | WindowFeature]

RECONCILIATION_COLUMNS = (
    "transaction_count",
    "net_flow",
    "opening_balance",
    "closing_balance",
)
# This many bytes of stored ledger data yield about as many monthly rows as one task can sort in memory.
SERIES_BYTES_PER_TASK = 24_000_000


def _get_required_measures(
    features: Iterable[str], definitions: Definitions
) -> dict[str, Measure]:
    required = {
        (
            definitions[name].measure
            if isinstance(definitions[name], WindowFeature)
            else name
        )
        for name in features
    }
    required |= {definitions[name].when_idle for name in required}
    return {name: measure for name, measure in definitions.items() if name in required}


def aggregate_active_months(
    transactions: DataFrame,
    features: Iterable[str] = FEATURE_DEFINITIONS,
    definitions: Definitions = FEATURE_DEFINITIONS,
) -> DataFrame:
    """Aggregate the measures required by ``features`` for each account and month that has transactions."""
    measures = _get_required_measures(features, definitions)
    posting_aggs = {
        name: measure.aggregate
        for name, measure in measures.items()
        if not measure.daily
    }
    daily_aggs = {
        name: measure.aggregate for name, measure in measures.items() if measure.daily
    }
    if daily_aggs:
        sql_tokens = set(re.findall(r"\w+", " ".join(posting_aggs.values()).lower()))
        postings = repartition_by_account_month(
            transactions,
            [name for name in transactions.columns if name.lower() in sql_tokens],
        )
    else:
        postings = to_postings(transactions)
    agg_dfs = (
        [postings.groupBy(*ACCOUNT_MONTH_KEY).agg(*columns(posting_aggs))]
        if posting_aggs
        else []
    )
    if daily_aggs:
        agg_dfs.append(
            compute_daily_balances(postings)
            .groupBy(*ACCOUNT_MONTH_KEY)
            .agg(*columns(daily_aggs))
        )
    return (
        agg_dfs[0]
        if len(agg_dfs) == 1
        else agg_dfs[0].join(agg_dfs[1].hint("merge"), ACCOUNT_MONTH_KEY)
    )


def build_monthly_series(
    active_months: DataFrame,
    features: Iterable[str] = FEATURE_DEFINITIONS,
    definitions: Definitions = FEATURE_DEFINITIONS,
) -> DataFrame:
    """Fill the gaps between each account's active months and add the window features, in a single shuffle.

    Each row from ``aggregate_active_months`` is exploded up to the next active month, which avoids both a calendar
    join and a separate forward fill.
    """
    features = list(features)
    measures = _get_required_measures(features, definitions)
    if (
        num_partitions := estimate_partitions(active_months, SERIES_BYTES_PER_TASK)
    ) > get_shuffle_partitions(active_months):
        active_months = active_months.repartition(num_partitions, "account_id")
    next_active_month = f"lead(reference_month) OVER ({MONTHLY_WINDOW})"
    gap_filled = (
        active_months.selectExpr(
            "*",
            f"coalesce({calendar_months_between('reference_month', next_active_month)} - 1, 0) AS idle_months",
        )
        .selectExpr("*", "explode(sequence(0, idle_months)) AS months_on")
        .selectExpr(
            "account_id",
            f"{month_end_offset('reference_month', 'months_on')} AS reference_month",
            *(
                f"IF(months_on = 0, {name}, {measure.when_idle}) AS {name}"
                for name, measure in measures.items()
            ),
        )
    )
    return gap_filled.selectExpr(
        *ACCOUNT_MONTH_KEY,
        *(
            name if name in measures else f"{definitions[name].expression} AS {name}"
            for name in features
        ),
    )


def compute_monthly_features(
    transactions: DataFrame,
    features: Iterable[str] = FEATURE_DEFINITIONS,
    definitions: Definitions = FEATURE_DEFINITIONS,
) -> DataFrame:
    """Compute the requested features for every month from each account's first transaction to its last."""
    features = list(features)
    return build_monthly_series(
        aggregate_active_months(transactions, features, definitions),
        features,
        definitions,
    )


def add_calendar_features(
    series: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    """Add calendar columns to a series containing all features and select the gold schema's columns.

    Account age is null for accounts that are not in the given silver ``accounts``.
    """
    if accounts is None:
        with_open_date = series.selectExpr("*", "date(NULL) AS opened")
    else:
        with_open_date = series.join(
            accounts.selectExpr("account_id", "date AS opened"), "account_id", "left"
        )
    calendar_exprs = {
        "account_age_months": calendar_months_between("opened", "reference_month"),
        "year": "year(reference_month)",
        "month": "month(reference_month)",
    }
    with_calendar = with_open_date.selectExpr(
        "*", *(f"bigint({sql}) AS {name}" for name, sql in calendar_exprs.items())
    )
    return with_calendar.selectExpr(*GOLD_SCHEMAS["monthly"])


def build_monthly_table(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the gold monthly table, keeping rows for accounts missing from the silver account table."""
    return add_calendar_features(compute_monthly_features(transactions), accounts)


def reconcile_balances(monthly: DataFrame) -> DataFrame:
    """Summarize mismatches between opening balance plus net flow and closing balance per month, to the cent.

    ``carry_breaks`` counts accounts whose opening balance differs from the previous month's closing balance.
    """
    rounded = monthly.selectExpr(
        *ACCOUNT_MONTH_KEY,
        "transaction_count",
        *(
            f"bround({to_decimal(name)}, 2) AS {name}"
            for name in RECONCILIATION_COLUMNS[1:]
        ),
    )
    balance_checks = rounded.selectExpr(
        "*",
        "abs(closing_balance - opening_balance - net_flow) AS gap",
        f"opening_balance != {previous('closing_balance')} AS is_break",
    )
    return balance_checks.groupBy("reference_month").agg(
        *columns(
            accounts="count(*)",
            idle_accounts="count_if(transaction_count = 0)",
            unbalanced_accounts="count_if(gap != 0)",
            unbalanced_share="count_if(gap != 0) / count(*)",
            total_gap="double(sum(gap))",
            max_gap="double(max(gap))",
            carry_breaks="count_if(is_break)",
        )
    )
