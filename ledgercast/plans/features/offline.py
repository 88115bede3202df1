"""Point-in-time feature retrieval that prevents leakage of future data."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from ledgercast.operators.asof import asof_join, since_join
from ledgercast.operators.partitioning import (
    estimate_partitions,
    get_shuffle_partitions,
)
from ledgercast.plans.features.views import REGISTRY, FeatureRegistry, Selection

# About two million transactions on disk, few enough for one task to sort in memory for the join.
LOOKUP_BYTES_PER_TASK = 24_000_000
# Maps each product flag to its effective date column in gold and the attributes available from that date.
# Loan status is excluded because it records the final outcome and would leak future data.
DATED_PRODUCTS = {
    "has_card": ("card_issued_date", ("card_type",)),
    "has_loan": (
        "loan_date",
        ("loan_amount", "loan_duration", "loan_payments", "loan_payment_ratio"),
    ),
}


def historical_features(
    entities: DataFrame,
    sources: Mapping[str, DataFrame],
    selection: Selection,
    registry: FeatureRegistry = REGISTRY,
    unique: bool = False,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join the selected features to entity rows as of each row's ``event_timestamp``.

    ``sources`` maps view names to DataFrames. Each view also adds its timestamp column to identify the matched row.
    Entity rows with no match in any view are dropped unless ``keep_unmatched`` is set. Set ``unique`` only if the
    entity rows are unique by key and date.
    """
    features_by_view = registry.resolve(selection)
    for name, features in features_by_view.items():
        view = registry.views[name]
        history = sources[name].selectExpr(view.key, view.timestamp, *features)
        join_fn = since_join if view.static else partial(asof_join, unique=unique)
        entities = join_fn(
            entities, history, view.key, "event_timestamp", view.timestamp
        )
    has_match = " OR ".join(
        f"{registry.views[name].timestamp} IS NOT NULL" for name in features_by_view
    )
    return entities if keep_unmatched else entities.filter(has_match)


def with_prior_features(transactions: DataFrame, monthly: DataFrame) -> DataFrame:
    """Join each transaction to its account's latest complete ``monthly`` row as of the transaction date.

    The series is contiguous and covers every transaction's month, so ``features_as_of`` can be derived from the date
    alone. This allows an equi-join on account and month, which avoids sorting by time and reduces skew by spreading
    high-volume accounts across months. Transactions before the account's first month end are dropped.
    """
    keyed_df = transactions.selectExpr(
        "*", "date_sub(trunc(date_add(date, 1), 'month'), 1) AS features_as_of"
    )
    features_df = monthly.withColumnRenamed("reference_month", "features_as_of")
    join_keys = ["account_id", "features_as_of"]
    if (
        num_partitions := estimate_partitions(transactions, LOOKUP_BYTES_PER_TASK)
    ) > get_shuffle_partitions(transactions):
        keyed_df = keyed_df.repartition(num_partitions, *join_keys)
        features_df = features_df.repartition(num_partitions, *join_keys)
    return keyed_df.join(features_df, join_keys)


def get_point_in_time_products(months: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return card and loan attributes for each month an account is open, masked before their effective dates.

    The static table holds each account's final state, so training on it directly would leak future data.
    """
    masked_exprs = []
    for flag, (effective_date_col, attributes) in DATED_PRODUCTS.items():
        has_product = f"coalesce({effective_date_col} <= reference_month, FALSE)"
        masked_exprs += [
            f"{has_product} AS {flag}",
            *(f"IF({has_product}, {name}, NULL) AS {name}" for name in attributes),
        ]
    return (
        months.select("account_id", "reference_month")
        .join(accounts, "account_id")
        .filter("account_open_date <= reference_month")
        .selectExpr("account_id", "reference_month", *masked_exprs)
    )
