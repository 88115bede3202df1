"""The regression target: an account's outflow in the following month."""

from pyspark.sql import DataFrame

from ledgercast.functions.calendar import month_end_offset
from ledgercast.operators import rules
from ledgercast.plans.gold.measures import MONTHLY_WINDOW
from ledgercast.sources.scratch import materialize

TARGET = "next_month_outflow"
EXAMPLE_KEY = ["account_id", "event_timestamp"]


def with_target(monthly: DataFrame) -> DataFrame:
    """Add the target to a monthly series with no gaps. It is null in each account's last month."""
    return monthly.selectExpr(
        "*", f"lead(outflow_amount) OVER ({MONTHLY_WINDOW}) AS {TARGET}"
    )


def build_validated_labels(monthly: DataFrame) -> DataFrame:
    """Build one label per account and month, excluding each account's last month.

    Raise if an account's months are not consecutive, since a label would then come from the wrong month.
    """
    with_next = with_target(monthly).selectExpr(
        "*", f"lead(reference_month) OVER ({MONTHLY_WINDOW}) AS next_month"
    )
    labels = materialize(
        with_next.filter("next_month IS NOT NULL").selectExpr(
            "account_id",
            "reference_month AS event_timestamp",
            TARGET,
            f"next_month != {month_end_offset('reference_month', 1)} AS skips",
        )
    )
    rules.evaluate([rules.rows_where(labels, {"consecutive_months": "skips"})]).enforce(
        "the monthly series"
    )
    return labels.drop("skips")
