"""Feature quality checks for coverage, online/offline parity and data leakage."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgercast.functions.calendar import calendar_months_between
from ledgercast.functions.numbers import differs
from ledgercast.functions.sql import columns, literal, stack
from ledgercast.operators.asof import asof_join
from ledgercast.operators.frames import union_all
from ledgercast.operators.partitioning import prefilter_by_keys
from ledgercast.plans.datasets.labels import TARGET, with_target
from ledgercast.plans.features.offline import historical_features
from ledgercast.plans.features.views import (
    MODEL_FEATURES,
    MONTHLY_VIEW,
    FeatureRegistry,
    FeatureView,
)
from ledgercast.plans.gold.ledger import ACCOUNT_MONTH_KEY
from ledgercast.plans.gold.monthly import compute_monthly_features
from ledgercast.sources.scratch import materialize


def _count_mismatches(left: str, right: str) -> str:
    """Return a SQL expression counting element-wise mismatches between two feature arrays."""
    return f"bigint(size(filter(zip_with({left}, {right}, (a, b) -> {differs('a', 'b')}), differing -> differing)))"


def _as_array(features: Sequence[str]) -> str:
    return f"array({', '.join(f'double({name})' for name in features)})"


def feature_coverage(
    registry: FeatureRegistry, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per view and feature with its reference, type, service usage, and row and null counts."""
    service_refs = {ref for refs in registry.services.values() for ref in refs}

    def compute_view_coverage(view: FeatureView) -> DataFrame:
        null_counts = {
            feature: f"count_if({feature} IS NULL)" for feature in view.features
        }
        feature_rows = [
            (
                *map(literal, (view.name, feature, ref, dtype, ref in service_refs)),
                "_rows",
                feature,
            )
            for (feature, dtype), ref in zip(
                view.features.items(), view.refs(*view.features)
            )
        ]
        output_cols = (
            "view_name",
            "feature",
            "feature_ref",
            "feature_type",
            "in_service",
            "row_count",
            "null_count",
        )
        return (
            sources[view.name]
            .agg(*columns(null_counts, _rows="count(*)"))
            .selectExpr(stack(feature_rows, *output_cols))
        )

    return union_all(map(compute_view_coverage, registry.views.values()))


def check_serving_parity(
    online_df: DataFrame, monthly: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compare each row of ``online_df`` with point-in-time features retrieved from ``monthly``.

    ``mismatched_features`` counts differences at the stored month, which indicate an error. ``stale_features`` counts
    differences at the account's latest month, which only mean the online store needs a refresh.

    ``monthly`` should be materialized: its months are matched first so that only matching feature rows are shuffled.
    """
    lookup_dates = [("reference_month", "FALSE"), (literal(date.max), "TRUE")]
    entities = online_df.selectExpr(
        "account_id",
        "reference_month AS stored_month",
        f"{_as_array(features)} AS served",
        stack(lookup_dates, "event_timestamp", "is_latest"),
    )
    entity_keys = entities.select("account_id", "event_timestamp")
    monthly_keys = monthly.select(*ACCOUNT_MONTH_KEY)
    matched_keys = materialize(
        asof_join(
            entity_keys,
            monthly_keys,
            "account_id",
            "event_timestamp",
            "reference_month",
            unique=True,
        )
    )
    filtered_monthly, _ = prefilter_by_keys(monthly, matched_keys, ACCOUNT_MONTH_KEY)
    comparison_df = historical_features(
        entities,
        {MONTHLY_VIEW.name: filtered_monthly},
        MONTHLY_VIEW.refs(*features),
        unique=True,
        keep_unmatched=True,
    )
    return (
        comparison_df.selectExpr(
            "*", f"{_count_mismatches('served', _as_array(features))} AS different"
        )
        .groupBy("account_id", "stored_month")
        .agg(
            *columns(
                latest_month="max(reference_month)",
                months_behind=f"bigint({calendar_months_between('stored_month', 'max(reference_month)')})",
                mismatched_features="max(different) FILTER (WHERE NOT is_latest)",
                stale_features="max(different) FILTER (WHERE is_latest)",
            )
        )
    )


def restatement_effects(
    original_df: DataFrame,
    restated_df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Build features and labels from two versions of a ledger and count the changed rows per month.

    If the versions are identical up to a given date, a changed feature row before that date indicates data leakage.
    """

    def build_features_and_labels(transactions: DataFrame, version: str) -> DataFrame:
        monthly = with_target(
            compute_monthly_features(
                transactions, dict.fromkeys([*features, "outflow_amount"])
            )
        )
        return monthly.selectExpr(
            f"account_id AS {version}_account",
            f"reference_month AS {version}_month",
            f"{_as_array(features)} AS {version}",
            f"{TARGET} AS {version}_label",
        )

    # Both sides are already partitioned by account. Using month as a second join key would trigger another shuffle.
    join_condition = expr(
        "original_account = restated_account AND datediff(original_month, restated_month) = 0"
    )
    joined_df = build_features_and_labels(original_df, "original").join(
        build_features_and_labels(restated_df, "restated"), join_condition, "full"
    )
    is_changed = f"original IS NULL OR restated IS NULL OR {_count_mismatches('original', 'restated')} > 0"
    return joined_df.groupBy(
        *columns(reference_month="coalesce(original_month, restated_month)")
    ).agg(
        *columns(
            accounts="count(*)",
            changed_rows=f"count_if({is_changed})",
            changed_labels=f"count_if({differs('original_label', 'restated_label')})",
        )
    )
