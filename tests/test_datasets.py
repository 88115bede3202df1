"""Tests for labels, training examples, splits, cross-validation folds and forecast evaluation."""

import math

import pytest

from ledgercast.config import SplitSettings
from ledgercast.errors import MissingInputError, PeriodError, DataQualityError
from ledgercast.plans.datasets import jobs
from ledgercast.plans.datasets.examples import join_examples, build_series_examples
from ledgercast.plans.datasets.labels import build_validated_labels
from ledgercast.plans.datasets.periods import Period, Split, expanding_folds
from ledgercast.plans.datasets.queries import read_dataset
from ledgercast.plans.datasets.reports import target_percentiles
from ledgercast.plans.evaluation.forecasts import DAMPED_MEAN, forecast
from ledgercast.plans.features.views import MONTHLY_VIEW
from ledgercast.sources.schemas import BRONZE_SCHEMAS, GOLD_SCHEMAS
from tests.builders import make_df, month, make_raw_transaction
from tests.compare import assert_rows

SERIES_ROWS = [
    ("1", month(1), 10),
    ("1", month(2), 20),
    ("1", month(3), 0),
    ("2", month(2), 5),
    ("3", month(3), 7),
]
LABEL_ROWS = [("1", month(1), 20.0), ("1", month(2), 0.0)]


def make_series_df(spark, rows):
    return make_df(
        spark, "account_id string, reference_month date, outflow_amount double", rows
    )


def make_period(*row_counts):
    return Period(
        tuple(
            (month(month_number), count)
            for month_number, count in enumerate(row_counts, 1)
        )
    )


def test_label_is_next_month_outflow_of_same_account(spark):
    assert_rows(build_validated_labels(make_series_df(spark, SERIES_ROWS)), LABEL_ROWS)


def test_publish_labels_rejects_missing_or_non_consecutive_series(spark, warehouse):
    with pytest.raises(MissingInputError):
        jobs.publish_labels(warehouse)
    warehouse.publish(
        "gold", {"monthly": make_series_df(spark, [SERIES_ROWS[0], SERIES_ROWS[2]])}
    )
    with pytest.raises(DataQualityError, match="consecutive_months"):
        jobs.publish_labels(warehouse)
    assert not warehouse.table("gold", "labels").exists()


def make_joined_examples(spark, label_rows, series_rows):
    sources = {MONTHLY_VIEW.name: make_series_df(spark, series_rows)}
    return join_examples(
        make_df(spark, GOLD_SCHEMAS["labels"], label_rows),
        sources,
        MONTHLY_VIEW.refs("outflow_amount"),
    )


def test_joined_examples_match_series_examples(spark):
    assert_rows(
        make_joined_examples(spark, LABEL_ROWS, SERIES_ROWS),
        build_series_examples(
            make_series_df(spark, SERIES_ROWS), ["outflow_amount"]
        ).collect(),
    )


def test_join_rejects_unmatched_duplicate_and_featureless_labels(spark):
    with pytest.raises(DataQualityError) as exc_info:
        make_joined_examples(
            spark,
            [*LABEL_ROWS, LABEL_ROWS[0], ("2", month(1), 1), ("4", month(1), 1)],
            [*SERIES_ROWS, ("4", month(1), None)],
        )
    assert exc_info.value.violations == {
        "lost_labels": 1,
        "doubled_labels": 1,
        "featureless_labels": 2,
    }


def test_split_includes_first_boundary_and_excludes_second():
    split = Split.cut(make_period(*[10] * 30))
    assert (len(split.train), len(split.validation), len(split.test)) == (21, 4, 3)
    assert split.gaps.months == [month(22), month(27)]
    assert split.train.description == "1993-01-31..1994-09-30 (210 linhas)"


def test_split_counts_rows_rather_than_months():
    assert (
        len(
            Split.cut(
                make_period(*[100] * 6, *[10] * 12), SplitSettings(gap_months=0)
            ).train
        )
        == 5
    )


def test_expanding_folds_keep_gap_and_reach_period_end():
    folds = expanding_folds(make_period(*[3] * 22), folds=3)
    assert [
        (len(fold.train), fold.validation.months[0], len(fold.validation))
        for fold in folds
    ] == [
        (4, month(6), 5),
        (9, month(11), 5),
        (14, month(16), 7),
    ]


@pytest.mark.parametrize(
    ("cut", "months"), [(Split.cut, 0), (Split.cut, 3), (expanding_folds, 9)]
)
def test_too_few_months_raises_period_error(cut, months):
    with pytest.raises(PeriodError):
        cut(make_period(*[10] * months))


def test_approximate_percentiles_are_within_rank_error_bound(spark):
    range_df = spark.range(1, 200_001)
    labels_df = range_df.selectExpr(
        "DATE '1993-01-31' AS event_timestamp", "double(id) AS next_month_outflow"
    )
    stats = target_percentiles(labels_df.repartition(5)).first()
    assert (stats.n, stats.max_outflow) == (200_000, 200_000)
    assert (stats.p50, stats.p99) == pytest.approx((100_000, 198_000), abs=40)


def make_predictions_df(spark, rows):
    return make_df(
        spark,
        "actual double, predicted double, baseline double, event_timestamp date",
        rows,
    )


def test_forecasts_are_clipped_and_baseline_falls_back_to_current_outflow(spark):
    df = make_df(
        spark, "outflow_3m_avg double, outflow_amount double", [(-10, 5), (None, 100)]
    )
    assert_rows(
        forecast(df, DAMPED_MEAN).select("baseline", "predicted"),
        [(-10.0, 0.0), (100.0, 90.0)],
    )


def test_dataset_is_stored_with_zstd_compression(spark, tmp_path):
    days = [f"{year}{month:02}15" for year in (95, 96, 97) for month in range(1, 13)]
    rows = [
        make_raw_transaction(str(trans_id), date=day)
        for trans_id, day in enumerate(days)
    ]
    make_df(spark, BRONZE_SCHEMAS["trans"], rows).write.parquet(
        str(tmp_path / "bronze_trans.parquet")
    )
    files = read_dataset(spark, str(tmp_path), ["outflow_amount"]).examples.inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)
