"""Data quality rules that the gold tables must pass before publishing."""

from pyspark.sql import DataFrame

from ledgercast.functions.calendar import calendar_months_between
from ledgercast.functions.sql import columns
from ledgercast.operators import rules
from ledgercast.operators.frames import union_all
from ledgercast.plans.gold.measures import BALANCE_MEASURES, MONTHLY_WINDOW, previous

# Non-nullable columns.
REQUIRED_STATIC_COLUMNS = (
    "account_open_date",
    "account_frequency",
    "district_id",
    "owner_client_id",
    "owner_gender",
    "owner_birth_date",
)
REQUIRED_MONTHLY_COLUMNS = (
    "account_age_months",
    "transaction_count",
    "inflow_amount",
    "outflow_amount",
    "net_flow",
    *BALANCE_MEASURES,
    "outflow_3m_avg",
    "outflow_3m_sum",
    "outflow_6m_avg",
    "inflow_3m_avg",
    "avg_balance_3m",
    "transaction_count_3m_avg",
)


def _any_null(cols: tuple[str, ...]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in cols)


def _coverage_rules(
    accounts: DataFrame, monthly: DataFrame, silver_accounts: DataFrame
) -> DataFrame:
    """Check account uniqueness, coverage and referential integrity using row counts per account ID and table."""
    tables = {
        "in_account": accounts,
        "in_monthly": monthly,
        "in_silver": silver_accounts,
    }
    tagged_ids = union_all(
        df.selectExpr("account_id", f"'{name}' AS found") for name, df in tables.items()
    )
    return rules.totals(
        tagged_ids.groupBy("account_id").agg(
            *columns({name: f"count_if(found = '{name}')" for name in tables})
        ),
        {
            "account_key": "sum(greatest(in_account - 1, 0))",
            "account_set": "count_if((in_account > 0) != (in_silver > 0))",
            "monthly_orphans": "count_if(in_monthly > 0 AND in_account = 0)",
        },
    )


def _series_rules(monthly: DataFrame) -> DataFrame:
    """Validate each monthly row and compare it with the account's previous row, in one pass over the needed columns."""
    lagged_df = monthly.selectExpr(
        "*", f"{_any_null(REQUIRED_MONTHLY_COLUMNS)} AS has_nulls"
    ).selectExpr(
        "*",
        f"row_number() OVER ({MONTHLY_WINDOW}) > 1 AS has_preceding",
        f"{previous('reference_month')} AS preceding_month",
        f"coalesce({previous('outflow_amount')}, 0) AS preceding_outflow",
    )
    lag_tolerance = "1e-8 + 1e-5 * abs(preceding_outflow)"
    return rules.rows_where(
        lagged_df,
        {
            "monthly_key": "has_preceding AND preceding_month <=> reference_month",
            "monthly_nulls": "has_nulls",
            "contiguous": f"{calendar_months_between('preceding_month', 'reference_month')} != 1",
            "lag": f"abs(coalesce(previous_month_outflow, 0) - preceding_outflow) > {lag_tolerance}",
            "rolling_sum": "outflow_3m_sum < outflow_amount - 0.01D",
            "month_end": "reference_month != last_day(reference_month)",
        },
    )


def check_gold(
    accounts: DataFrame, monthly: DataFrame, silver_accounts: DataFrame
) -> rules.Report:
    """Check key uniqueness, account coverage, required values, month continuity and window feature consistency."""
    return rules.evaluate(
        [
            _coverage_rules(accounts, monthly, silver_accounts),
            rules.rows_where(
                accounts, {"account_nulls": _any_null(REQUIRED_STATIC_COLUMNS)}
            ),
            _series_rules(monthly),
        ]
    )
