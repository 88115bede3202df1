"""Queries for detecting drift in a source directory's ledger and analyzing its stored drift reports."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgercast.config import MonitoringSettings, Settings
from ledgercast.functions.calendar import utc_now
from ledgercast.plans.datasets.queries import read_dataset, read_examples
from ledgercast.plans.models.candidates import CANDIDATES, LINEAR, ModelCandidate
from ledgercast.plans.models.fitting import FittingSet
from ledgercast.plans.models.registry import CHAMPION, ModelRegistry
from ledgercast.session import run_concurrently
from ledgercast.sources.inputs import read_log
from ledgercast.sources.scratch import stage_compressed
from ledgercast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class WeeklyRunSettings:
    """Settings for one scheduled weekly run of the monitoring job."""

    share_threshold: float
    dry_run: bool = False

    @property
    def settings(self) -> Settings:
        return Settings(
            monitoring=MonitoringSettings(drift_share_threshold=self.share_threshold)
        )
