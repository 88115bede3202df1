"""Training examples: each label with its point-in-time features, cast to double with nulls preserved."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgercast.operators import rules
from ledgercast.plans.datasets.labels import EXAMPLE_KEY, TARGET, with_target
from ledgercast.plans.features.offline import historical_features
from ledgercast.plans.features.views import (
    MODEL_FEATURES,
    OUTFLOW_SERVICE,
    REGISTRY,
    FeatureRegistry,
    Selection,
)
from ledgercast.sources.scratch import stage, stage_compressed


def _example_columns(features: Sequence[str]) -> list[str]:
    return [*EXAMPLE_KEY, *(f"double({name}) AS {name}" for name in features), TARGET]


def get_feature_names(examples: DataFrame) -> list[str]:
    """Return the names of the feature columns in ``examples``."""
    return [name for name in examples.columns if name not in (*EXAMPLE_KEY, TARGET)]


def join_examples(
    labels: DataFrame,
    sources: Mapping[str, DataFrame],
    selection: Selection = OUTFLOW_SERVICE,
    registry: FeatureRegistry = REGISTRY,
) -> DataFrame:
    """Join stored labels to feature views. Raise if a label is unmatched, duplicated or has only null features."""
    features_by_view = registry.resolve(selection)
    features = [name for names in features_by_view.values() for name in names]
    joined = stage(
        historical_features(
            labels, sources, selection, registry, unique=True, keep_unmatched=True
        )
    )
    is_unmatched = " AND ".join(
        f"{registry.views[view].timestamp} IS NULL" for view in features_by_view
    )
    return _validate_examples(joined, features, {"lost_labels": is_unmatched})


def _validate_examples(
    examples: DataFrame, features: Sequence[str], extra_checks: Mapping[str, str]
) -> DataFrame:
    all_null = " AND ".join(f"{name} IS NULL" for name in features)
    checks = [
        rules.rows_where(examples, {**extra_checks, "featureless_labels": all_null}),
        rules.surplus_rows("doubled_labels", examples, EXAMPLE_KEY),
    ]
    rules.evaluate(checks).enforce("the training dataset")
    return examples.selectExpr(*_example_columns(features))


def build_series_examples(
    monthly: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Build the same examples as ``join_examples`` directly from a freshly built monthly series, without a join."""
    return select_labelled_examples(with_target(monthly), features)


def select_labelled_examples(
    monthly: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Select examples from the output of ``with_target``. If it is materialized, no shuffle or extra copy is needed."""
    labelled = monthly.filter(f"{TARGET} IS NOT NULL")
    return labelled.withColumnRenamed("reference_month", "event_timestamp").selectExpr(
        *_example_columns(features)
    )


def build_validated_examples(monthly: DataFrame) -> DataFrame:
    """Stage and validate the output of ``build_series_examples``.

    Raise if a label is duplicated or has only null features. There is no join, so no label can be unmatched.
    """
    return _validate_examples(
        stage_compressed(build_series_examples(monthly)), MODEL_FEATURES, {}
    )
