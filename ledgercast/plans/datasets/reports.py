"""Summary statistics for dataset splits, cross-validation folds and the target."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgercast.functions.sql import columns, literal
from ledgercast.operators.frames import union_all
from ledgercast.plans.datasets.examples import get_feature_names
from ledgercast.plans.datasets.labels import TARGET
from ledgercast.plans.datasets.periods import Fold, Split, assign_periods

_DATE_RANGE_AGGREGATES = {
    "first_month": "min(event_timestamp)",
    "last_month": "max(event_timestamp)",
}
_COUNT_AGGREGATES = {"row_count": "count(*)", "accounts": "count(DISTINCT account_id)"}


def describe_months(monthly_counts: DataFrame, split: Split) -> DataFrame:
    """Add the cumulative row share and split name to the output of ``count_rows_by_month``."""
    share_expr = (
        "sum(row_count) OVER (ORDER BY event_timestamp) / sum(row_count) OVER ()"
    )
    return monthly_counts.selectExpr(
        "*", f"{share_expr} AS cumulative_share", f"{split.name_of()} AS split"
    )


def describe_sets(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Return each split's date range, size, mean target and count of rows with null features."""

    def add_summary_columns(split_name: str, examples: DataFrame) -> DataFrame:
        has_null_feature = " OR ".join(
            f"{feature} IS NULL" for feature in get_feature_names(examples)
        )
        return examples.selectExpr(
            "*", f"{literal(split_name)} AS split", f"{has_null_feature} AS incomplete"
        )

    return (
        union_all(
            add_summary_columns(split_name, examples)
            for split_name, examples in splits.items()
        )
        .groupBy("split")
        .agg(
            *columns(
                _DATE_RANGE_AGGREGATES | _COUNT_AGGREGATES,
                mean_target=f"avg({TARGET})",
                incomplete_rows="count_if(incomplete)",
            )
        )
        .selectExpr(
            "*",
            "concat(first_month, '..', last_month, ' (', row_count, ' linhas)') AS window_text",
        )
    )


def describe_folds(examples: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return the date range and size of each fold's ``train`` and ``val`` sets."""
    periods = {
        (fold_number, role, len(period)): period
        for fold_number, fold in enumerate(folds, 1)
        for role, period in (("train", fold.train), ("val", fold.validation))
    }
    tagged_df = assign_periods(examples, periods, "fold", "role", "months")
    fold_stats = tagged_df.groupBy("fold", "role", "months").agg(
        *columns(_DATE_RANGE_AGGREGATES | _COUNT_AGGREGATES)
    )
    return fold_stats.selectExpr(
        "fold", "role", *_DATE_RANGE_AGGREGATES, "months", *_COUNT_AGGREGATES
    )


def target_percentiles(labels: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return the target's monthly count, maximum, and approximate median and 99th percentile. The percentiles have a
    relative rank error of ``1 / accuracy`` and use fixed-size sketches that support map-side aggregation.
    """
    quantiles_expr = f"percentile_approx({TARGET}, array(0.5, 0.99), {accuracy})"
    return labels.groupBy("event_timestamp").agg(
        *columns(
            n="count(*)",
            max_outflow=f"max({TARGET})",
            p50=f"{quantiles_expr}[0]",
            p99=f"{quantiles_expr}[1]",
        )
    )
