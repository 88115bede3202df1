"""Recent monthly history for account charts."""

from pyspark.sql import DataFrame

from ledgercast.functions.calendar import month_end_offset
from ledgercast.operators.asof import asof_join
from ledgercast.plans.datasets.labels import TARGET, with_target
from ledgercast.plans.gold.ledger import ACCOUNT_MONTH_KEY
from ledgercast.plans.gold.measures import previous

CHART_FEATURES = ("inflow_amount", "outflow_amount", "closing_balance")


def build_history_responses(requests_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Return one row per history request and month, with the features as of that month's end.

    ``actual`` is the account's outflow in the month after the request's ``last_month``, if known. Accounts with no
    labels cannot be charted and produce no rows.
    """
    labelled_df = (
        with_target(monthly_df.selectExpr(*ACCOUNT_MONTH_KEY, *CHART_FEATURES))
        .selectExpr("*", f"{previous('reference_month')} AS month_before")
        .filter(f"{TARGET} IS NOT NULL OR month_before IS NOT NULL")
        .drop("month_before")
    )
    spine_df = requests_df.selectExpr(
        "*", "explode(sequence(1 - months, 0)) AS shift"
    ).selectExpr(
        "request_id",
        "account_id",
        "last_month",
        f"{month_end_offset('last_month', 'shift')} AS month",
    )
    actual = f"max(IF(reference_month = last_month, {TARGET}, NULL)) OVER (PARTITION BY request_id)"
    joined_df = asof_join(
        spine_df, labelled_df, "account_id", "month", "reference_month"
    ).filter("reference_month IS NOT NULL")
    return joined_df.selectExpr(
        "request_id",
        "month",
        "account_id",
        "reference_month AS features_as_of",
        *CHART_FEATURES,
        f"{actual} AS actual",
    )
