"""Partition examples into whole-month periods for the chronological split and cross-validation folds.

Boundaries depend only on monthly row counts. This small aggregate (one row per month) is collected to the driver,
and each period then selects its rows with a literal filter that supports predicate pushdown.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame

from ledgercast.config import DEFAULT_SETTINGS, SplitSettings
from ledgercast.errors import PeriodError
from ledgercast.functions.sql import columns, case_when, literal, sql_literals

# User-facing split names.
TRAIN = "treino"
VALIDATION = "validacao"
TEST = "teste"
GAP = "folga"


def count_rows_by_month(examples: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each ``event_timestamp``."""
    return examples.groupBy("event_timestamp").agg(*columns(row_count="count(*)"))


@dataclass(frozen=True)
class Period:
    """Chronologically ordered months and their row counts. Supports slicing and concatenation."""

    counts: tuple[tuple[date, int], ...]

    @classmethod
    def of(cls, examples: DataFrame) -> "Period":
        """Build a period from all months present in ``examples``."""
        return cls.from_counts(count_rows_by_month(examples))

    @classmethod
    def from_counts(cls, monthly_counts: DataFrame) -> "Period":
        return cls(tuple(sorted(map(tuple, monthly_counts.collect()))))

    def __len__(self) -> int:
        return len(self.counts)

    def __getitem__(self, index: slice) -> "Period":
        return Period(self.counts[index])

    def __add__(self, later: "Period") -> "Period":
        return Period(self.counts + later.counts)

    @property
    def months(self) -> list[date]:
        return [month for month, _ in self.counts]

    @property
    def rows(self) -> int:
        return sum(row_count for _, row_count in self.counts)

    @property
    def span(self) -> str:
        """The formatted date range, e.g. ``1994-01-31..1995-06-30``."""
        return f"{self.months[0]}..{self.months[-1]}"

    @property
    def description(self) -> str:
        """The formatted date range and row count, e.g. ``1994-01-31..1995-06-30 (12345 linhas)``."""
        return f"{self.span} ({self.rows} linhas)"

    def holds(self, month_col: str = "event_timestamp") -> str:
        """Return a SQL predicate that tests whether ``month_col`` is in this period."""
        return f"{month_col} IN ({sql_literals(self.months)})" if self else "FALSE"

    def select(self, examples: DataFrame) -> DataFrame:
        return examples.filter(self.holds())


@dataclass(frozen=True)
class Split:
    """A chronological train/validation/test split. Labels look one month ahead, so ``gaps`` prevent leakage."""

    train: Period
    validation: Period
    test: Period
    gaps: Period

    @classmethod
    def cut(
        cls, period: Period, settings: SplitSettings = DEFAULT_SETTINGS.split
    ) -> "Split":
        """Split by cumulative share of rows rather than months, since later months have more accounts."""
        total_rows = period.rows
        shares = [
            running_total / total_rows
            for running_total in accumulate(count for _, count in period.counts)
        ]
        train_end = sum(share <= settings.train_end for share in shares)
        validation_end = sum(share < settings.validation_end for share in shares)
        validation_start = train_end + settings.gap_months
        test_start = validation_end + settings.gap_months
        splits = (
            period[:train_end],
            period[validation_start:validation_end],
            period[test_start:],
        )
        if not all(splits):
            raise PeriodError(
                f"{len(period)} months leave the training, validation or test set empty"
            )
        return cls(
            *splits,
            period[train_end:validation_start] + period[validation_end:test_start],
        )

    @property
    def sets(self) -> dict[str, Period]:
        return {TRAIN: self.train, VALIDATION: self.validation, TEST: self.test}

    @property
    def fitting(self) -> Period:
        """The training and validation months used to fit the final model, excluding gaps."""
        return self.train + self.validation

    def name_of(self, month_col: str = "event_timestamp") -> str:
        """Return a SQL expression mapping each month to its split name, or null if it has no examples."""
        return case_when(
            (period.holds(month_col), literal(name))
            for name, period in {**self.sets, GAP: self.gaps}.items()
        )


@dataclass(frozen=True)
class Fold:
    """A cross-validation fold with a training period and a later validation period."""

    train: Period
    validation: Period


def expanding_folds(
    period: Period,
    folds: int = DEFAULT_SETTINGS.tuning.folds,
    gap_months: int = DEFAULT_SETTINGS.split.gap_months,
) -> list[Fold]:
    """Build expanding-window folds from ``folds + 1`` blocks. Each block after the first is a validation set, paired
    with all earlier months except the gap for training. The last block includes any remaining months.
    """
    block_size = len(period) // (folds + 1)
    if block_size <= gap_months:
        raise PeriodError(
            f"{len(period)} months are too few for {folds} folds with a gap of {gap_months}"
        )
    starts = [block_size * fold for fold in range(1, folds + 1)]
    return [
        Fold(period[: start - gap_months], period[start:end])
        for start, end in zip(starts, [*starts[1:], None])
    ]


def assign_periods(
    examples: DataFrame, periods: Mapping[tuple, Period], *tag_cols: str
) -> DataFrame:
    """Return one row per example and matching period, with the period's key values in ``tag_cols``."""

    def build_tag_struct(values: tuple) -> str:
        return f"struct({', '.join(f'{literal(value)} AS {name}' for name, value in zip(tag_cols, values))})"

    tags = ", ".join(
        f"IF({period.holds()}, {build_tag_struct(values)}, NULL)"
        for values, period in periods.items()
    )
    return examples.selectExpr("*", f"inline(array({tags}))").filter(
        f"{tag_cols[0]} IS NOT NULL"
    )


@dataclass(frozen=True)
class Dataset:
    """Examples with their period and chronological split. The examples should be cheap to re-read."""

    examples: DataFrame
    period: Period
    split: Split

    @classmethod
    def of(
        cls, examples: DataFrame, settings: SplitSettings = DEFAULT_SETTINGS.split
    ) -> "Dataset":
        period = Period.of(examples)
        return cls(examples, period, Split.cut(period, settings))

    @property
    def validation(self) -> DataFrame:
        return self.split.validation.select(self.examples)

    @property
    def test(self) -> DataFrame:
        return self.split.test.select(self.examples)
