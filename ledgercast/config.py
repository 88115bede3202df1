"""Job settings and their defaults. A TOML file can override any of them, section by section."""

import tomllib
from dataclasses import dataclass, field, fields
from datetime import timedelta

from ledgercast.errors import SettingsError


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class SplitSettings:
    """Training and validation cutoffs as cumulative row fractions, and the gap in months after each set."""

    train_end: float = 0.7
    validation_end: float = 0.9
    gap_months: int = 1

    def __post_init__(self):
        _require(
            0 < self.train_end < self.validation_end < 1,
            "split shares must satisfy 0 < train < validation < 1",
        )
        _require(self.gap_months >= 0, "gap_months cannot be negative")


@dataclass(frozen=True)
class TrainingSettings:
    """Model training settings. Untuned models also try ``random_draws`` random hyperparameter combinations."""

    seed: int = 42
    log_target: bool = True
    random_draws: int = 0
    experiment_id: int = 1

    def __post_init__(self):
        _require(self.random_draws >= 0, "random_draws cannot be negative")


@dataclass(frozen=True)
class TuningSettings:
    """Hyperparameter search limits per model: ``trials`` trials or ``budget_minutes``, whichever comes first.

    All models are tuned in parallel, with at most ``concurrent_fits`` fits running on the cluster at a time.
    """

    trials: int = 30
    folds: int = 4
    budget_minutes: float = 20.0
    concurrent_fits: int = 8

    def __post_init__(self):
        _require(
            min(self.trials, self.folds, self.concurrent_fits) >= 1,
            "tuning needs a trial, a fold and a fit",
        )
        _require(self.budget_minutes >= 0, "budget_minutes cannot be negative")


@dataclass(frozen=True)
class ServingSettings:
    """Per-request limits."""

    max_accounts: int = 100
    history_months: int = 12
    max_history_months: int = 36

    def __post_init__(self):
        _require(self.max_accounts >= 1, "max_accounts must be at least 1")
        _require(
            1 <= self.history_months <= self.max_history_months,
            "history_months is out of range",
        )


@dataclass(frozen=True)
class MonitoringSettings:
    """Feature and dataset drift thresholds, and the cooldown between drift-triggered retraining runs."""

    current_months: int = 3
    feature_threshold: float = 0.1
    drift_share_threshold: float = 0.5
    retrain_enabled: bool = True
    cooldown_days: int = 14

    def __post_init__(self):
        _require(self.current_months >= 1, "current_months must be at least 1")
        _require(
            0 < self.drift_share_threshold <= 1,
            "drift_share_threshold must be in (0, 1]",
        )
        _require(self.cooldown_days >= 1, "cooldown_days must be at least 1")

    @property
    def cooldown(self) -> timedelta:
        return timedelta(days=self.cooldown_days)


@dataclass(frozen=True)
class Settings:
    """Top-level configuration, with one field per section."""

    split: SplitSettings = field(default_factory=SplitSettings)
    training: TrainingSettings = field(default_factory=TrainingSettings)
    tuning: TuningSettings = field(default_factory=TuningSettings)
    serving: ServingSettings = field(default_factory=ServingSettings)
    monitoring: MonitoringSettings = field(default_factory=MonitoringSettings)

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        """Parse settings from TOML. Unknown sections and keys raise, so a typo can't silently select a default."""
        section_types = {section.name: section.type for section in fields(cls)}
        try:
            return cls(
                **{
                    name: section_types[name](**values)
                    for name, values in tomllib.loads(text).items()
                }
            )
        except (KeyError, TypeError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot read the settings: {error}") from error


DEFAULT_SETTINGS = Settings()
